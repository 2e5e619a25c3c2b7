"""Test the corpus pipeline end to end on synthetic documents. The credential in this file is fake."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from stayline.llm.queries import PACKING_TOKENIZER
from stayline.llm.vocabulary import resolve_tokenizer_path
from stayline.runtime import create_local_df
from tests.llm.corpora import edge_case_rows, random_text, with_colliding_columns

BENCHMARK_ITEM = random_text(50, 20)


def write_tables(spark, data_dir, rows):
    doc_rows = [
        (doc_id, text, "xx" if doc_id else None, None, text and len(text) or None)
        for doc_id, text in rows
    ]
    docs_df = with_colliding_columns(
        create_local_df(
            spark,
            doc_rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        )
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df.dtypes


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path, monkeypatch):
    clean_text = random_text(1, 3000)
    rows = [
        (1, clean_text),
        (2, clean_text),
        (3, f"{clean_text} more"),
        (4, f"{random_text(2, 300)} {BENCHMARK_ITEM} {random_text(3, 300)}"),
        (5, f"{random_text(4, 50)} password = 'k9Zq7xW2m4'"),
        (6, "1234 5678"),
    ]
    input_dtypes = write_tables(spark, tmp_path, rows + edge_case_rows())
    stage_dfs = []
    original_stored = corpus_pipeline.stored

    def capture_stage(df, name):
        stage_dfs.append(original_stored(df, name))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", capture_stage)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()

    assert all(df.dtypes == input_dtypes for df in stage_dfs[:-1])
    doc_ids_by_stage = [
        sorted(row.doc_id for row in df.filter("doc_id BETWEEN 1 AND 6").collect())
        for df in stage_dfs[:-1]
    ]
    assert doc_ids_by_stage == [[1, 2, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    assert stage_dfs[3].filter("n_chars != length(text)").count() == 0
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in [
        (1, clean_text),
        (5, f"{random_text(4, 50)} password = '<SECRET>'"),
        (9005, random_text(903, 120)),
    ]:
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        ).tolist()
        assert tokenizer.decode(token_ids[:-1]) == text and token_ids[-1] == 0


def test_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
