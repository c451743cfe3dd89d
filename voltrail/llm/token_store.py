"""ORC storage for a tokenised corpus, sorted by ascending document id.

``tokens/`` has one row per document. ORC stores each stripe's token ids as one run-length encoded integer stream, and
Spark reads stripes in parallel. Row indexes and Bloom filters on ``doc_id`` let lookups skip files, stripes and row
groups that cannot contain the requested documents. ``files/`` records the global token offset of each file.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from voltrail.llm.batches import bounded_slices
from voltrail.llm.frames import corpus_size, document_key, get_shuffle_partitions
from voltrail.llm.tokenizing import Encoder, to_list_array
from voltrail.operators.lookup import join_lookup

_TOKENS_SCHEMA = (
    "doc_id long, file_no int, file_offset long, n_tokens long, token_ids array<int>"
)
_FILES_SCHEMA = (
    "file_no int, first_doc_id long, last_doc_id long, n_tokens long, file_start long"
)
_MAX_BROADCAST_FILES = 2_000_000
_TEXT_BYTES_PER_FILE = 512 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    n_files: int | None = None,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenise every document and write it under ``path``, which must be new. Extra columns are not stored.

    Null text is treated as empty. Rows with duplicate ids are all kept and stored adjacently, and null ids sort last.
    Writes ``n_files`` files (by default one per 512 MB of text, and at least one per shuffle partition), with a row
    index entry every ``row_index_stride`` documents.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_no = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                ids, offsets = encoded = encoder(batch["text"][row_slice])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "file_no": np.full(len(offsets) - 1, file_no, np.int32),
                        "file_offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_list_array(encoded),
                    }
                )
                tokens_written += len(ids)

    # Sort before encoding, because raw text is smaller than its token ids.
    n_files = n_files or max(
        get_shuffle_partitions(docs),
        math.ceil(corpus_size(docs).n_bytes / _TEXT_BYTES_PER_FILE),
    )
    sorted_docs = _sort_into_files(docs, n_files)
    orc_options = {
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1000,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded_docs = sorted_docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_partition, _TOKENS_SCHEMA
    )
    encoded_docs.write.options(**orc_options).orc(f"{path}/tokens")

    # The file manifest is written last, so it also serves as the completion marker.
    manifest = (
        _read_store_part(docs.sparkSession, path, "tokens", _TOKENS_SCHEMA)
        .groupBy("file_no")
        .agg(F.min("doc_id"), F.max("doc_id"), F.sum("n_tokens"))
        .toDF("file_no", "first_doc_id", "last_doc_id", "n_tokens")
    )
    file_start = F.sum("n_tokens").over(Window.orderBy("file_no")) - col("n_tokens")
    manifest.withColumn("file_start", file_start).write.orc(f"{path}/files")


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``, optionally filtered by id."""
    tokens = _read_store_part(spark, path, "tokens", _TOKENS_SCHEMA)
    if doc_ids is not None:
        tokens = tokens.filter(col("doc_id").isin(list(doc_ids)))
    file_starts = _read_store_part(spark, path, "files", _FILES_SCHEMA).select(
        "file_no", "file_start"
    )
    joined = join_lookup(tokens, file_starts, "file_no", _MAX_BROADCAST_FILES)
    return joined.selectExpr(
        "doc_id", "file_start + file_offset AS start", "n_tokens", "token_ids"
    )


def _sort_into_files(docs: DataFrame, n_files: int) -> DataFrame:
    """Range-partition and sort by document key. The input partition id breaks ties, so duplicates can span files."""
    keyed = docs.select(document_key().alias("key"), col("text").cast("binary"))
    keyed = keyed.select("key.*", spark_partition_id().alias("origin"), "text")
    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    return keyed.repartitionByRange(n_files, *sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )


def _read_store_part(
    spark: SparkSession, path: str, part: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).orc(f"{path}/{part}")
