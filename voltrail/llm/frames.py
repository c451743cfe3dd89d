"""DataFrame helpers shared by the document operators."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def restore_row(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Unpack the struct created by :func:`pack_row`, adding ``output_cols`` or replacing columns of the same name."""
    row = col("row")
    for name, value in output_cols.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def document_key() -> Column:
    """Return a key that distinguishes documents even with null or duplicate ids, and sorts by id with nulls last."""
    return struct(
        col("doc_id").isNull().alias("no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def document_rank() -> Column:
    """Return ``doc_id`` as a rank. Documents with a null id rank last, ordered deterministically by text hash."""
    return coalesce(
        col("doc_id").cast("long"),
        lit(2**63 - 1) - shiftrightunsigned(xxhash64("text"), 8),
    )


class CorpusSize(NamedTuple):
    """Total rows and text bytes, plus the maximum of each within one rank, excluding that rank's longest row."""

    n_rows: int
    n_bytes: int
    tied_rows: int
    tied_bytes: int


def corpus_size(docs: DataFrame) -> CorpusSize:
    """Compute corpus size statistics in a single scan, without shuffling the text."""
    sizes = docs.select(
        document_rank().alias("rank"), octet_length("text").alias("size")
    )
    by_rank = (
        sizes.groupBy("rank")
        .agg(count("*"), F.sum("size"), F.max("size"))
        .toDF("rank", "n", "size", "longest")
    )
    totals = by_rank.selectExpr(
        "sum(n)", "sum(size)", "max(n - 1)", "max(size - longest)"
    ).first()
    return CorpusSize(*(total or 0 for total in totals))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
