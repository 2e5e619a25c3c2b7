"""Language identification with unigram models, marginalising over segmentations.

Every language has its own probabilities for the pieces of one fixed public vocabulary. The likelihood of a text is
the sum, over all of its segmentations, of the product of the piece probabilities. Pieces never span whitespace, so
that sum factorises over words, and the forward algorithm runs once per distinct word. The probabilities are learned
by expectation-maximisation (EM) from the word counts of all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.arrays import (
    SPACE,
    StringBuffer,
    byte_lengths,
    members,
    lengths_to_offsets,
    chunk_slices,
    split_words,
)
from stayline.llm.corpus import (
    CHUNK_BYTES,
    nest_rows,
    map_text,
    broadcast_by_value,
    text_or_empty,
)
from stayline.llm.lattice import PieceTrie, Segmenter, read_pieces
from stayline.runtime import stored

UNDETERMINED = "und"
# The broadcast model takes 8 bytes per language and piece: at most 64 MB for 32,000 pieces.
MAX_LANGUAGES = 256
# Longer words are split into chunks of this many bytes. Together with smoothing, this prevents underflow.
MAX_WORD_BYTES = 32
# Fraction of each language's probability mass that is spread uniformly over the vocabulary.
SMOOTHING = 1e-3
MAX_LATTICE_CELLS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Unigram ``probabilities[piece, language]``, with each language's fraction of training documents as its prior."""

    languages: tuple[str, ...]
    priors: np.ndarray
    trie: PieceTrie
    probabilities: np.ndarray

    def prediction(self, spark: SparkSession) -> Column:
        """Predict ``lang_pred`` and its posterior probability ``score`` using only the ``text`` column.

        Null texts and texts without letters get 'und' and 0, as does every text if the model has no languages.
        Ties go to the language that sorts first.
        """
        get_model = broadcast_by_value(spark, self)
        return map_text(
            lambda: _Predictor(get_model()), "lang_pred string, score double"
        )


def train_language_model(
    docs: DataFrame, vocabulary_path: str, *, iterations: int = 3
) -> LanguageModel:
    """Train on the full ``text`` of every row with a ``lang`` label, using a SentencePiece vocabulary.

    Rows are not deduplicated, and texts without letters are ignored.
    """
    if iterations < 1:
        raise ValueError("Training needs at least one iteration")
    trie = PieceTrie.of(read_pieces(vocabulary_path))
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"Expected at most {MAX_LANGUAGES} languages")
    languages = tuple(doc_counts)
    counts = np.array(list(doc_counts.values()), float)
    probabilities = np.full((trie.size, len(languages)), 1 / trie.size)
    if languages:
        words = labelled.mapInArrow(
            lambda batches: _count_words(batches, languages),
            "language int, word binary, n long",
        )
        words = stored(
            words.groupBy("language", "word").agg(F.sum("n").alias("n")), "word-counts"
        )
        for _ in range(iterations):
            probabilities = _run_em_step(words, trie, probabilities)
    return LanguageModel(languages, counts / max(counts.sum(), 1), trie, probabilities)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row; see ``LanguageModel.prediction``."""
    return docs.select(
        F.col("doc_id").cast("long"), model.prediction(docs.sparkSession)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep the rows predicted as one of ``languages`` (default: all in the model) with at least ``min_score``.

    Rows are returned unchanged. Texts without letters are always dropped; a model with no languages keeps the rest.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    allowed = [name for name in languages or model.languages if name != UNDETERMINED]
    scored = nest_rows(docs, model.prediction(docs.sparkSession))
    return scored.filter(
        F.col("lang_pred").isin(allowed) & (F.col("score") >= min_score)
    ).select("row.*")


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct space-prefixed words, each occurrence's dictionary index, and the word count per text."""
    words, offsets = split_words(texts)
    chunks_per_word = -(-np.diff(words.offsets) // MAX_WORD_BYTES)
    word_indices, chunk_indices = members(chunks_per_word)
    chunk_offsets = np.append(
        words.offsets[word_indices] + chunk_indices * MAX_WORD_BYTES, len(words.data)
    )
    distinct, codes = StringBuffer(
        np.insert(words.data, 0, SPACE), chunk_offsets
    ).distinct()
    return distinct, codes, np.diff(lengths_to_offsets(chunks_per_word)[offsets])


def _count_words(
    batches: Iterator[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        for chunk in chunk_slices(byte_lengths(batch["text"]), CHUNK_BYTES):
            words, codes, lengths = _dictionary_encode_words(batch["text"][chunk])
            pairs = codes.astype(np.int64) * len(languages) + np.repeat(
                language_ids[chunk], lengths
            )
            pairs, counts = np.unique(pairs, return_counts=True)
            codes, language = np.divmod(pairs, len(languages))
            word = words.take(codes).cast(pa.binary())
            yield pa.record_batch(
                {"language": language.astype(np.int32), "word": word, "n": counts}
            )


def _run_em_step(
    words: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration. Only one sum per language and piece is collected to the driver."""
    get_model = broadcast_by_value(words.sparkSession, (trie, probabilities))

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_trie, current_probs = get_model()
        segmenter = Segmenter(piece_trie)
        counts = np.zeros_like(current_probs)
        for batch in batches:
            language = batch["language"].to_numpy()
            weight = batch["n"].to_numpy()
            counts += segmenter.expected_counts(
                StringBuffer.of(batch["word"]), language, weight, current_probs
            )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    sums = (
        words.mapInArrow(run_e_step, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros_like(probabilities)
    counts.flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / trie.size


class _Predictor:
    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.segmenter = Segmenter(model.trie)

    def __call__(self, texts: pa.Array) -> dict:
        labels = pa.array([*self.model.languages, UNDETERMINED])
        predictions = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        )
        if self.model.languages and len(valid_rows):
            log_joint = self._log_likelihoods(texts.take(valid_rows)) + np.log(
                self.model.priors
            )
            predictions[valid_rows] = log_joint.argmax(axis=1)
            scores[valid_rows] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return {"lang_pred": labels.take(predictions), "score": scores}

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Compute log-likelihoods per text and language, in batches of languages. Each text must contain a word."""
        words, codes, lengths = _dictionary_encode_words(texts)
        starts = lengths_to_offsets(lengths)[:-1]
        sums = []
        for batch_start in range(0, len(self.model.languages), 8):
            probs = np.ascontiguousarray(
                self.model.probabilities[:, batch_start : batch_start + 8]
            )
            chunks = chunk_slices(
                byte_lengths(words), MAX_LATTICE_CELLS // probs.shape[1]
            )
            word_probs = np.vstack(
                [
                    self.segmenter.likelihoods(StringBuffer.of(words[chunk]), probs)
                    for chunk in chunks
                ]
            )
            sums += [
                np.add.reduceat(column[codes], starts)
                for column in np.log(word_probs.T.copy())
            ]
        return np.column_stack(sums)
