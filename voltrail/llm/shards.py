"""Partition documents into task-sized shards and remove spans from them.

Both span deduplication methods make several passes over the same shards and exchange only positions between passes.
A position is a symbol (byte or word) offset into a shard's concatenated documents. It stays valid across passes and
after executor loss, because shard membership and document order are determined by content.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltrail.llm.frames import (
    corpus_size,
    document_rank,
    restore_row,
    get_shuffle_partitions,
    pack_row,
)
from voltrail.storage import materialize_as_parquet, shuffles_freed

_MIN_SHARD_BYTES = 128 << 10
# Approximate per-row memory overhead in a task, excluding the text.
_ROW_BYTES = 64

Span = tuple[int, int]


class Shard:
    """A task-local view of one shard's distinct documents, sorted by ``ranks`` and then ``texts``."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("rank", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        ranks = self.rows["rank"].to_numpy()
        texts = self.rows["text"].combine_chunks().fill_null(b"")
        is_new_doc = np.ones(len(rows), bool)
        is_new_doc[1:] = (ranks[1:] != ranks[:-1]) | pc.not_equal(
            texts[1:], texts[:-1]
        ).to_numpy(zero_copy_only=False)
        self.ranks = ranks[is_new_doc]
        self.texts = texts.filter(is_new_doc)
        self.document_of_row = np.cumsum(is_new_doc) - 1


class ShardedCorpus(NamedTuple):
    """Rows of ``shard``, ``rank``, binary ``text`` and the original ``row``. Passes in one query reuse a shuffle.

    If the original rows are stored separately in ``set_aside``, the shards hold only their ``document`` join key.
    """

    rows: DataFrame
    n_shards: int
    set_aside: DataFrame | None = None

    def by_shard(self) -> GroupedData:
        return self.rows.alias("visit").groupBy("shard")

    def cut(
        self,
        spans: DataFrame,
        count_symbols: Callable[[bytes], int],
        remove_spans: Callable[[bytes, list[Span]], tuple],
        length_col: str,
        output_ddl: str,
    ) -> DataFrame:
        """Return the original rows with ``spans`` (``shard``, ``start``, ``end``) removed. Spans may overlap.

        ``remove_spans`` takes a text and its merged spans and returns the columns declared in ``output_ddl``, which
        must include UTF-8 ``text``. Also adds ``length_col``, ``n_removed`` and the document-relative ``spans``.
        """
        result_ddl = f"{output_ddl}, {length_col} long, n_removed long, spans array<struct<start: long, end: long>>"
        schema = StructType([self.rows.schema["row"]]).add(
            "result", StructType.fromDDL(result_ddl)
        )
        arrow_schema = to_arrow_schema(schema)

        def remove_shard_spans(rows: pa.Table, shard_spans: pa.Table) -> pa.Table:
            shard = Shard(rows)
            texts = shard.texts.to_pylist()
            offsets = np.cumsum([0, *map(count_symbols, texts)])
            merged = np.column_stack(
                merge_spans(
                    shard_spans["start"].to_numpy(),
                    shard_spans["end"].to_numpy(),
                    offsets,
                )
            )
            spans_by_doc = np.split(
                merged, np.searchsorted(merged[:, 0], offsets[1:-1])
            )
            results = []
            for text, offset, length, doc_spans in zip(
                texts, offsets, np.diff(offsets), spans_by_doc
            ):
                doc_spans = [
                    (start, end) for start, end in (doc_spans - offset).tolist()
                ]
                results.append(
                    (
                        *remove_spans(text, doc_spans),
                        length,
                        sum(end - start for start, end in doc_spans),
                        doc_spans,
                    )
                )
            result = pa.array(results, arrow_schema.field("result").type).take(
                shard.document_of_row
            )
            return pa.table([shard.rows["row"], result], schema=arrow_schema)

        result_df = (
            self.by_shard()
            .cogroup(spans.groupBy("shard"))
            .applyInArrow(remove_shard_spans, schema)
        )
        if self.set_aside is not None:
            result_df = self.set_aside.join(
                result_df.toDF("document", "result").hint("merge"), "document"
            )
        result_cols = {
            name: col("result")[name] for name in schema["result"].dataType.names
        }
        result_cols["text"] = when(
            col("row.text").isNotNull(), result_cols["text"].cast("string")
        )
        return restore_row(result_df, **result_cols)


def shard_documents(
    docs: DataFrame, shard_bytes: int, break_ties: bool
) -> ShardedCorpus:
    """Partition documents evenly into shards of about ``shard_bytes`` of text, regardless of id, source or content.

    Rows with the same rank are co-located in a shard, where they are sorted and deduplicated at no extra cost. If they
    would exceed the shard size, documents are deduplicated first and assigned to shards individually. In that case
    ``break_ties`` gives them unique ranks, for callers that depend on their order.
    """
    size = corpus_size(docs)
    target_parallelism = min(
        4 * get_shuffle_partitions(docs), size.n_bytes // _MIN_SHARD_BYTES
    )
    n_shards = max(1, target_parallelism, math.ceil(size.n_bytes / shard_bytes))

    def assign_shards(df: DataFrame, key_col: str) -> DataFrame:
        return df.select(
            pmod(xxhash64(key_col), lit(n_shards)).alias("shard"), "rank", "text", "row"
        )

    rows = docs.select(
        document_rank().alias("rank"),
        col("text").cast("binary").alias("text"),
        # Truncate the packed row's copy of the text, preserving only whether it is null.
        pack_row().withField("text", left("text", lit(0))).alias("row"),
    )
    if size.tied_bytes + _ROW_BYTES * size.tied_rows <= shard_bytes:
        return ShardedCorpus(assign_shards(rows, "rank"), n_shards)

    rows = rows.withColumn("text", coalesce("text", lit(b"")))
    join_key = struct("rank", unhex(sha2("text", 256)).alias("digest"))
    distinct_docs = rows.select("rank", "text").distinct().withColumn("row", join_key)
    if break_ties:
        distinct_docs = distinct_docs.orderBy("rank", "text").withColumn(
            "rank", monotonically_increasing_id()
        )
    with shuffles_freed(docs.sparkSession):
        distinct_docs = materialize_as_parquet(distinct_docs)
    return ShardedCorpus(
        assign_shards(distinct_docs, "row"),
        n_shards,
        rows.select(join_key.alias("document"), "row"),
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent spans, without merging across the document boundaries in ``offsets``."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    doc_idx = np.searchsorted(offsets, starts, "right")
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[1:] > running_max_end[:-1]) | (
        doc_idx[1:] != doc_idx[:-1]
    )
    return starts[is_run_start], running_max_end[np.roll(is_run_start, -1)]
