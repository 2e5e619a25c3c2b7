"""Test lattice forward-backward sums against enumerated segmentations, and the language model on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from stayline.llm.arrays import StringBuffer
from stayline.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from stayline.llm.lattice import PieceTrie, Segmenter
from stayline.llm.queries import LANGUAGE_VOCABULARY, languages_report
from stayline.llm.vocabulary import resolve_tokenizer_path
from stayline.runtime import create_local_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_rows,
    to_multiset,
    with_colliding_columns,
)

PIECES = [b"a", b"b", b"ab", b"ba", b"abab", b"bbb"]
ALPHABETS = {"latin": "abcdefgh", "greek": "αβγδεζηθ", "han": "漢字語言文本"}


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def train(spark, rows):
    labelled_df = with_colliding_columns(
        create_local_df(spark, rows, "lang string, text string")
    )
    return train_language_model(
        labelled_df, resolve_tokenizer_path(LANGUAGE_VOCABULARY), iterations=2
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(seed, 100, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(3)
    ]
    return train(
        spark,
        [
            *rows,
            rows[0],
            (None, "unlabelled"),
            ("latin", None),
            ("mute", ""),
            ("mute", "123"),
        ],
    )


def test_forward_backward_sums_over_all_segmentations():
    words = [b"a", b"ababab", b"bbbbab", b"abba"]
    columns = np.array([0, 1, 0, 1])
    weights = np.array([1, 2, 3, 4])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    likelihoods = np.array(
        [
            sum(probabilities[path].prod(axis=0) for path in segmentations(word))
            for word in words
        ]
    )
    counts = np.zeros_like(probabilities)
    for word, column, weight, likelihood in zip(words, columns, weights, likelihoods):
        for path in segmentations(word):
            np.add.at(
                counts[:, column],
                path,
                weight * probabilities[path, column].prod() / likelihood[column],
            )

    segmenter = Segmenter(PieceTrie.of(PIECES))
    strings = StringBuffer.of(pa.array(words))
    assert segmenter.likelihoods(strings, probabilities) == pytest.approx(likelihoods)
    assert segmenter.expected_counts(
        strings, columns, weights, probabilities
    ) == pytest.approx(counts)


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == (
        "greek",
        "han",
        "latin",
    ) and model.priors == pytest.approx([0.3, 0.3, 0.4])
    assert model.probabilities.sum(axis=0) == pytest.approx(1)


def test_handles_edge_case_rows(spark, model):
    result = identify_languages(documents(spark, edge_case_rows()), model).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in edge_case_rows()
    ]
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in result
    ) == to_multiset(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in result
    )


def test_language_filter_uses_full_text(spark, model):
    mostly_greek = f"{random_text(7, 2000, ALPHABETS['latin'])} {random_text(8, 9000, ALPHABETS['greek'])}"
    rows = [
        (1, mostly_greek),
        (2, "漢字語言" * 500),
        (3, random_text(9, 20, ALPHABETS["latin"])),
        (4, None),
        (5, "42"),
    ]
    docs_df = documents(spark, rows)
    filtered_df = filter_by_language(docs_df, model, languages=("greek", "han"))
    assert filtered_df.dtypes == docs_df.dtypes and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(rows[:2])


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train(spark, [])
    docs_df = documents(spark, [(1, "words"), (2, "123")])
    assert to_multiset(identify_languages(docs_df, empty_model)) == to_multiset(
        [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert [
        row.doc_id for row in filter_by_language(docs_df, empty_model).collect()
    ] == [1]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(read_rows(medium_dir, columns=["doc_id", "lang"]))
    result = languages_report(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.97
    )
