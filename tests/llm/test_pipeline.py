"""End-to-end tests for the corpus pipeline, using synthetic documents that each target one stage."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    requires_vocabularies,
    with_conflicting_columns,
)
from voltrail.llm.queries import tokenizer_file

pytestmark = requires_vocabularies

FOOTER = "All rights reserved."


def random_article(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrstß", k=rng.randrange(3, 9)))
        for _ in range(n_words)
    )


def write_documents(spark, data_dir, rows: list[tuple]) -> str:
    docs_df = documents(spark, rows, "source").selectExpr(
        "doc_id", "text", "'en' AS lang", "source", "0L AS n_chars"
    )
    with_conflicting_columns(
        docs_df.selectExpr("*", "'own' AS n_removed")
    ).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.fixture
def stage_outputs(monkeypatch) -> list:
    """Capture the DataFrame written by each stage, in execution order."""
    outputs = []
    write_table = corpus_pipeline.write_table

    def write_and_capture(*args):
        outputs.append(write_table(*args))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "write_table", write_and_capture)
    return outputs


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, stage_outputs
):
    long_text = random_article(20, 3000)
    passage = random_article(21, 60)
    rows = [
        (doc_id, f"{random_article(doc_id)}\n{FOOTER}", f"site{doc_id}")
        for doc_id in range(10)
    ]
    rows += [
        (20, long_text, None),
        (20, long_text, None),
        (21, long_text, "a"),
        (22, f"{long_text} postscript", "b"),
    ]
    rows += [
        (30, f"{random_article(30)}\n{passage}", "a"),
        (31, f"{random_article(31)} {passage}", "a"),
        (None, random_article(32), "a"),
    ]
    rows += [
        (40, None, "a"),
        (41, "", "a"),
        (42, "too short", "a"),
        (43, random_article(43).replace(" ", " ### "), "a"),
    ]
    pieces = (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, rows))
        .orderBy("start")
        .collect()
    )

    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    expected = {doc_id: random_article(doc_id) for doc_id in range(10)}
    expected |= {
        0: rows[0][1],
        20: long_text,
        30: f"{random_article(30)}\n{passage}",
        31: f"{random_article(31)} ",
        None: random_article(32),
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected

    input_dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    assert [(df.dtypes, df.count()) for df in stage_outputs[:-1]] == [
        (input_dtypes, n) for n in (17, 17, 14, 14)
    ]
    deduplicated_rows = stage_outputs[-2].collect()
    assert all(
        (row.n_chars, row.n_removed) == (len(row.text), "own")
        for row in deduplicated_rows
    )
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).collect() == []
    )


def test_downstream_stages_handle_invalid_rows_without_quality_filter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1:])
    rows = [
        (1, None, None),
        (2, "", "a"),
        (None, None, None),
        (3, "hi", None),
        (3, "hi", None),
    ]
    pieces = corpus_pipeline.run(
        spark, write_documents(spark, tmp_path, rows)
    ).collect()
    assert sorted((piece.doc_id, piece.doc_tokens) for piece in pieces) == [
        (1, 1),
        (3, 2),
    ]
