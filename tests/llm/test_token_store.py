"""Test writing token ids to ORC and reading them back."""

from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.builders import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    requires_vocabularies,
    with_conflicting_columns,
)
from voltrail.llm.queries import tokenizer_file
from voltrail.llm.token_store import read_token_store, write_token_store
from voltrail.llm.tokenizing import load_encoder

pytestmark = requires_vocabularies

VOCABULARY = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder(spark):
    return load_encoder(spark, tokenizer_file(VOCABULARY), end_id=2)


def test_edge_case_documents_round_trip_in_order(spark, encoder, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long text " * 50_000], -3),
        (2**40, "twice"),
        (2**40, "twice"),
        (None, "no id"),
    ]
    write_token_store(
        with_conflicting_columns(documents(spark, rows[::-1])),
        str(tmp_path),
        encoder,
        n_files=4,
    )

    reference = Tokenizer.from_file(str(tokenizer_file(VOCABULARY)))
    ids = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    expected = list(
        zip(
            accumulate(map(len, ids), initial=0),
            [doc_id for doc_id, _ in rows],
            map(len, ids),
            ids,
        )
    )
    assert (
        to_sorted_tuples(
            read_token_store(spark, str(tmp_path)),
            "start",
            "doc_id",
            "n_tokens",
            "token_ids",
        )
        == expected
    )
    files = sorted(tmp_path.glob("tokens/*.orc"))
    assert [
        token_ids
        for file in files
        for token_ids in orc.read_table(file)["token_ids"].to_pylist()
    ] == ids


def test_stripes_are_read_in_parallel_and_pruned_by_their_indexes(
    spark, encoder, tmp_path, configure
):
    docs = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    write_token_store(docs, str(tmp_path), encoder, n_files=1, stripe_bytes=100_000)
    assert orc.ORCFile(next(tmp_path.glob("tokens/*.orc"))).nstripes > 3
    configure({"spark.sql.files.maxPartitionBytes": "200k"})
    assert (
        read_token_store(spark, str(tmp_path))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 3
    )

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = spark.read.orc(str(tmp_path / "tokens")).filter(
            f"doc_id = {doc_id}"
        )
        filtered_df.collect()
        return (
            filtered_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    assert count_scanned_rows(20_000) <= 1024
    assert count_scanned_rows(20_001) == 0
    assert to_sorted_tuples(
        read_token_store(spark, str(tmp_path), [20_000, 20_001]), "doc_id"
    ) == [(20_000,)]


def test_empty_store_can_be_read_but_not_overwritten(spark, encoder, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), encoder)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, []), str(tmp_path), encoder)
