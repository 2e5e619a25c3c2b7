"""Tests for token counting and per-fragment encoding against the tokenizers library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from stayline.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    token_counts_report,
)
from stayline.llm.token_counts import TokenCounter, count_tokens, single_token_strings
from stayline.llm.vocabulary import (
    FragmentEncoder,
    FragmentCache,
    TokenizerFile,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_rows,
    to_multiset,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　́.,'!1éİΣ漢😀sA",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    "</w>",
]


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, PACKING_TOKENIZER])
def counter(request):
    tokenizer_file = TokenizerFile.read(resolve_tokenizer_path(request.param))
    return TokenCounter(tokenizer_file, single_token_strings(tokenizer_file.load()))


def reference_token_counts(rows, path):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        yield doc_id, len((text or "").encode()), len(
            tokenizer.encode(text or "", add_special_tokens=False)
        )


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_fragment_tokens_and_counts_match_full_text_encoding(counter, texts):
    def encode(text):
        return counter.tokenizer.encode(text, add_special_tokens=False).ids

    assert counter.file.is_divisible
    fragments, codes, offsets = counter.file.fragments(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert [
            token for code in codes[start:end] for token in encode(fragments[code])
        ] == encode(text)
    assert counter(pa.array(texts))["n_tokens"].tolist() == [
        len(encode(text)) for text in texts
    ]


def test_fragment_encoder_matches_library_on_latin_characters():
    encoder = FragmentEncoder(
        TokenizerFile.read(resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    fragments = [f"a{c}1{c}{c}!{c} {c}'s  {c}" for c in map(chr, range(0x260))] + [
        "x<|endoftext|>",
        "\n<|endoftext|>",
    ]
    fragments += random_text(0, 5000).split()
    expected = [
        encoding.ids
        for encoding in encoder.file.load().encode_batch(
            fragments, add_special_tokens=False
        )
    ]
    assert (
        encoder.ranks
        and [np.frombuffer(ids, "<u4").tolist() for ids in encoder.prepare()(fragments)]
        == expected
    )


def test_fast_path_excludes_tokens_unreachable_by_bpe_merges(spark, tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(path := str(tmp_path / "tiny.json"))
    assert single_token_strings(tokenizer) == {"a", "b", "c", "ab", "bc"}
    assert to_multiset(
        count_tokens(documents(spark, [(1, "abc bc")]), path)
    ) == to_multiset([(1, 6, 3, 1)])


def test_fragment_cache_stays_bounded_and_returns_correct_values():
    cache = FragmentCache(lambda fragments: map(len, fragments), max_bytes=400)
    for size in range(1, 20):
        assert cache(["a" * size, "bb"]) == [size, 2] and len(cache.known) <= 4


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "none"])
def test_edge_case_rows_and_empty_input(spark, rows):
    path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    assert to_multiset(
        count_tokens(documents(spark, rows), path).drop("n_whole")
    ) == to_multiset(reference_token_counts(rows, path))


def test_report_matches_reference_counts(spark, small_dir):
    expected = [
        (*row, row[2] > 2048)
        for row in reference_token_counts(
            read_rows(small_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
        )
    ]
    assert to_multiset(
        token_counts_report(spark, small_dir).drop("n_whole")
    ) == to_multiset(expected)
