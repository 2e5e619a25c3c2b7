"""Exact BPE token counts with a whole-token shortcut.

Being in the vocabulary does not make a string one token: merges go by rank and may never arrive at it. So each
vocabulary string is encoded once, before any text is read, and those that come out whole are recorded. A pre-token in
that set counts as one without being merged; only the rest go through the merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from stayline.llm.arrays import lengths_to_offsets
from stayline.llm.corpus import select_keyed_text, map_text, broadcast_by_value
from stayline.llm.vocabulary import FragmentCache, TokenizerFile


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the tokens of each text as the ``tokenizers`` library would for a BPE file.

    No tokens are added, and nothing is truncated or padded. The string of a special token in a text is that one
    token. Null and empty texts have no tokens. Rows are counted one by one, whatever their ids, without a shuffle.

    Returns per row ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole``, the tokens that took the shortcut.
    """
    file = TokenizerFile.read(tokenizer_path)
    proven = broadcast_by_value(
        docs.sparkSession, (file, single_token_strings(file.load()))
    )
    counts = map_text(lambda: TokenCounter(*proven()), "n_tokens long, n_whole long")
    return select_keyed_text(docs).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), counts
    )


def single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """The pre-tokens that are proven, by encoding them, to be one token."""
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    if not isinstance(model, models.BPE) or model.dropout:
        raise ValueError("The shortcut needs a BPE tokenizer without dropout")
    if any(
        token.single_word or token.lstrip or token.rstrip or token.normalized
        for token in added
    ):
        raise ValueError(
            "Added tokens must be plain strings that are matched before normalisation"
        )
    ending = model.end_of_word_suffix or ""
    entries = (
        entry.removesuffix(ending)
        for entry in tokenizer.get_vocab(False)
        if entry.endswith(ending)
    )
    return frozenset(entry for entry in entries if len(model.tokenize(entry)) == 1)


class TokenCounter:
    """Counts the tokens of arrays of texts within one task."""

    def __init__(self, file: TokenizerFile, whole: frozenset[str]) -> None:
        self.file = file
        self.whole = whole
        self.tokenizer = file.load()
        added = sorted(
            (
                token.content
                for token in self.tokenizer.get_added_tokens_decoder().values()
            ),
            key=len,
        )
        self.added = re.compile("|".join(map(re.escape, reversed(added))) or "(?!)")
        self.memo = FragmentCache(self._count_fragments)

    def __call__(self, texts: pa.Array) -> dict:
        fragments, codes, offsets = self.file.fragments(texts)
        packed = np.array(self.memo(fragments), np.int64)[codes]
        whole, others = (
            np.diff(lengths_to_offsets(counts)[offsets])
            for counts in np.divmod(packed, 1 << 32)
        )
        return {"n_tokens": whole + others, "n_whole": whole}

    def _count_fragments(self, fragments: list[str]) -> Iterator[int]:
        """For each fragment, its whole tokens in the upper half of an integer and its other tokens in the lower."""
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        model = self.tokenizer.model
        for fragment in fragments:
            parts = self.added.split(fragment)
            packed = len(parts) - 1
            for part in filter(None, parts):
                part = normalizer.normalize_str(part) if normalizer else part
                for pre_token, _ in (
                    splitter.pre_tokenize_str(part) if splitter else [(part, None)]
                ):
                    packed += (
                        1 << 32
                        if pre_token in self.whole
                        else len(model.tokenize(pre_token))
                    )
            yield packed
