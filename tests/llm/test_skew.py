"""Skewed keys are spread across tasks, even with broadcast joins disabled. All texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    sha2,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from voltrail.llm import (
    line_dedup,
    packing,
    pigeonring,
    shards,
    simhash,
    suffix_array_dedup,
    token_store,
)
from voltrail.llm.batches import flat_bytes


@pytest.fixture(autouse=True)
def as_on_a_large_corpus(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.fixture
def byte_encoder():
    def encode(texts):
        data, offsets = flat_bytes(texts)
        return data.astype(np.int32), offsets

    return encode


def make_skewed_documents(spark, doc_id: str = "-1", text: str = "sha('again')"):
    """Build 6,000 documents of 40 bytes, where every third row uses the given doc_id and text SQL expressions."""
    return spark.range(6000, numPartitions=8).selectExpr(
        f"IF(id % 3 = 0, {doc_id}, id) AS doc_id",
        f"IF(id % 3 = 0, {text}, sha(string(id))) AS text",
        "id AS serial",
    )


def has_skew_join(df, capsys, join_type: str = "") -> bool:
    df.collect()
    df.explain()
    return any(
        "skew=true" in line and join_type in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_boilerplate_detection_uses_skew_join_for_frequent_line_near_threshold(
    spark, capsys
):
    lines = spark.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 50 = 0, id, -1) AS line", "hash(id) % 5 AS site"
    )
    assert has_skew_join(line_dedup.find_boilerplate_lines(lines, min_sites=9), capsys)


def test_hamming_links_uses_skew_join_for_oversized_bucket(spark, configure, capsys):
    configure({"spark.sql.shuffle.partitions": "32"})
    same_high_bits_df = spark.range(6000).select(
        shiftrightunsigned(xxhash64("id"), 32).alias("fingerprint")
    )
    assert has_skew_join(pigeonring.hamming_links(same_high_bits_df), capsys)


def test_suffixes_of_shared_line_are_split_across_tasks(spark, monkeypatch):
    line = "a footer that every single page of this corpus has, and that is just too short to be removed"
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", f"concat(sha(string(id)), '{line}', sha(string(~id))) AS text"
    )
    merge_level = suffix_array_dedup._merge_level
    max_task_bytes = []

    def measure_and_merge(messages, *args):
        max_task_bytes.append(
            max(
                size or 0
                for _, size in messages.groupBy("task")
                .agg(F.sum(length("run")))
                .collect()
            )
        )
        return merge_level(messages, *args)

    monkeypatch.setattr(suffix_array_dedup, "_merge_level", measure_and_merge)
    for skew_threshold in (10**9, 100):
        suffix_array_dedup.remove_repeated_bytes(
            docs, shard_bytes=20_000, crowd=skew_threshold
        )
    unsplit_bytes, split_bytes = max_task_bytes
    assert split_bytes < unsplit_bytes / 20


@pytest.mark.parametrize(
    "hot", [{}, {"text": "sha(string(id))"}, {"doc_id": "NULL", "text": "NULL"}]
)
def test_duplicate_ids_do_not_skew_shards(spark, hot):
    corpus = shards.shard_documents(
        make_skewed_documents(spark, **hot), shard_bytes=8000, break_ties=True
    )
    assert max(size for _, size in corpus.by_shard().count().collect()) < 300


def test_duplicate_rows_do_not_skew_packing_groups(spark, byte_encoder):
    pieces = packing.pack_documents(
        make_skewed_documents(spark), byte_encoder, capacity=80, group_pieces=500
    )
    groups = (
        pieces.groupBy(shiftright("sequence_id", 32))
        .agg(count("*"), F.sum("length"))
        .collect()
    )
    assert max(n_pieces for _, n_pieces, _ in groups) <= 500
    assert sum(n_tokens for _, _, n_tokens in groups) == 6000 * 40


def test_token_store_scales_file_count_and_spreads_duplicate_rows(
    spark, byte_encoder, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "_TEXT_BYTES_PER_FILE", 500 * 40)
    token_store.write_token_store(
        make_skewed_documents(spark), str(tmp_path), byte_encoder
    )
    token_counts = [
        file.n_tokens for file in spark.read.orc(str(tmp_path / "files")).collect()
    ]
    assert len(token_counts) == 12 and max(token_counts) <= 1000 * 40
    stored_rows = (
        token_store.read_token_store(spark, str(tmp_path))
        .orderBy("doc_id", "start")
        .collect()
    )
    assert [row.start for row in stored_rows] == list(range(0, 6000 * 40, 40))


def test_boilerplate_removal_uses_skew_join_for_duplicate_rows(spark, capsys):
    docs = make_skewed_documents(spark).withColumn(
        "source", sha2(col("serial").cast("string"), 512)
    )
    assert has_skew_join(line_dedup.remove_boilerplate_lines(docs), capsys, "LeftOuter")


def test_simhash_keeps_one_copy_of_heavily_duplicated_row(spark):
    deduplicated_rows = simhash.drop_near_duplicates(
        make_skewed_documents(spark)
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [
        -1,
        *(serial for serial in range(6000) if serial % 3),
    ]
