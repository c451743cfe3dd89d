"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes a full table in that directory.

Queries that tokenise also take the tokenizer directory, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
import zlib
from importlib.resources import files
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from voltrail.llm.batches import flatten_lists
from voltrail.llm.knn_join import quantize, top_inner_products
from voltrail.llm.line_dedup import remove_boilerplate_lines
from voltrail.llm.packing import pack_documents
from voltrail.llm.quality_rules import BASE_POLICY, apply_policy, write_ledger
from voltrail.llm.sentence_pieces import encode_and_verify, load_piece_model
from voltrail.llm.simhash import near_duplicate_groups
from voltrail.llm.substring_dedup import remove_repeated_words
from voltrail.llm.suffix_array_dedup import remove_repeated_bytes
from voltrail.llm.token_store import read_token_store, write_token_store
from voltrail.llm.tokenizing import load_encoder
from voltrail.storage import new_scratch_path


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents, and return counts and a hash of each remaining text."""
    deduped = remove_repeated_words(_read_document_texts(spark, data_dir), min_words=13)
    normalized_text = trim(regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bits and outcomes under the base and current policies."""
    ledger = apply_policy(
        write_ledger(
            _read_document_texts(spark, data_dir), new_scratch_path(spark, "ledger")
        )
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = ~BASE_POLICY.keeps(col("failure_bits"))
    return ledger.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept", "failure_bits"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate group at Hamming distance <= 3."""
    groups = near_duplicate_groups(
        _read_document_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector whose id is a multiple of 50."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, a hash of the decoded text, and whether the text round-trips."""
    model = load_piece_model(
        spark, tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    return encode_and_verify(_read_document_texts(spark, data_dir), model).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(col("decoded")).alias("decoded_sha256"),
        expr("decoded = coalesce(text, '')").alias("round_trip"),
    )


def token_store(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset, length and checksum."""
    path = new_scratch_path(spark, "token-store")
    encoder = load_encoder(
        spark, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    write_token_store(_read_document_texts(spark, data_dir), path, encoder)
    checksum = arrow_udf(_crc32_of_lists, "long")("token_ids")
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier, and return counts and a hash of each remaining text."""
    deduped = remove_repeated_bytes(
        _read_document_texts(spark, data_dir), min_bytes=100
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more distinct sources from each document."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return remove_boilerplate_lines(docs, site="source", min_sites=10).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    return pack_for_training(_read_document_texts(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and return the same columns as :func:`packed_pieces`, followed by the token ``ids``."""
    encoder = load_encoder(
        docs.sparkSession, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    return pack_documents(docs, encoder, capacity=1024).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sql_definition(query_name: str) -> str:
    """Return a query's reference DuckDB SQL for independent validation. It expects views named after the tables."""
    return (files("voltrail.llm") / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def _crc32_of_lists(id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    ids = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.int64(),
    )
