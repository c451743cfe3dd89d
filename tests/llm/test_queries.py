"""Tests for the built-in corpus queries on the sample tables, against SQL, brute force or reference tokenizers."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.builders import to_sorted_tuples
from tests.comparison import assert_same_rows
from tests.llm.test_simhash import reference_hamming_groups, reference_fingerprint
from tests.llm.test_span_dedup import brute_force_bytes
from voltrail.llm import queries


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def docs(data_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def reference_token_ids(
    vocab_file: str, docs: list[tuple[int, str]], end_id: int
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file(vocab_file)))
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for doc_id, text in docs
    }


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    "name", ["substring_dedup", "quality_ledger", "nearest_vectors", "line_dedup"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.sql_definition(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, data_dir).toArrow(), expected)


def test_simhash_groups(spark, data_dir, docs):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    groups = reference_hamming_groups(set(fingerprints.values()), 3)
    assert to_sorted_tuples(queries.simhash_groups(spark, data_dir)) == [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_suffix_array_dedup(spark, data_dir, docs):
    assert to_sorted_tuples(queries.suffix_array_dedup(spark, data_dir)) == [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, retained_bytes, n_bytes, n_removed, spans in brute_force_bytes(
            docs, 100
        )
    ]


def test_sentence_piece_ids(spark, data_dir, docs):
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(queries.tokenizer_file("piece_bpe_32k.model"))
    )
    result = to_sorted_tuples(
        queries.sentence_piece_ids(spark, data_dir), "doc_id", "token_ids", "round_trip"
    )
    assert result == [
        (doc_id, reference_tokenizer.encode(text), True) for doc_id, text in docs
    ]


def test_token_store(spark, data_dir, docs):
    ids = reference_token_ids("word_bpe_49k.json", docs, end_id=2)
    lengths = list(map(len, ids.values()))
    expected = list(
        zip(ids, accumulate(lengths, initial=0), lengths, map(crc32, ids.values()))
    )
    assert to_sorted_tuples(queries.token_store(spark, data_dir)) == expected


def test_packed_pieces(spark, data_dir, docs):
    ids = reference_token_ids("byte_bpe_50k.json", docs, end_id=0)
    pieces = queries.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        doc_token_ids = ids[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            crc32(doc_token_ids[piece.start :][: piece.length]),
            len(doc_token_ids),
        )
        assert piece.offset + piece.length <= 1024
    n_tokens = sum(map(len, ids.values()))
    assert (
        sum(piece.length for piece in pieces)
        == n_tokens
        > 0.98 * 1024 * len({piece.sequence_id for piece in pieces})
    )
