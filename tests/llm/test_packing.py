"""Tests for Karmarkar-Karp differencing and lossless sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import documents, with_conflicting_columns
from voltrail.llm.batches import flat_bytes
from voltrail.llm.differencing import difference, assign_windows
from voltrail.llm.packing import assemble_sequences, pack_documents

CAPACITY = 128


@pytest.fixture(scope="module")
def byte_encoder():
    def encode(texts: pa.Array):
        data, offsets = flat_bytes(texts)
        return data.astype(np.int32), offsets

    return encode


def decode_ids(ids: bytes) -> str:
    return "".join(map(chr, np.frombuffer(ids, "<u4")))


def test_differencing_matches_known_partitions():
    lengths = [8, 7, 6, 5, 4]
    for n_windows, expected_loads in ((2, [14, 16]), (3, [8, 11, 11])):
        assignments, max_load = difference(lengths, n_windows)
        assert (sorted(np.bincount(assignments, lengths)), max_load) == (
            expected_loads,
            expected_loads[-1],
        )


@given(st.lists(st.integers(1, 20), min_size=1))
def test_window_count_increases_only_until_all_lengths_fit(lengths):
    loads = np.bincount(assign_windows(lengths, capacity=20), lengths)
    assert 0 < loads.min() and loads.max() <= 20
    assert len(loads) == 1 or difference(lengths, len(loads) - 1)[1] > 20


@pytest.mark.parametrize(
    "lengths", [range(1, 400), [75]], ids=["mixed", "just over half"]
)
def test_packs_every_token_exactly_once_with_low_padding(spark, byte_encoder, lengths):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("abcdefgh", k=n))
        for n in [*rng.choices(lengths, k=900), CAPACITY, 30_000]
    ]
    docs_df = with_conflicting_columns(
        documents(spark, list(enumerate([*texts, "", None])))
    )
    packed_df = pack_documents(docs_df, byte_encoder, CAPACITY, group_pieces=800)

    reconstructed = defaultdict(str)
    sequences = defaultdict(list)
    for piece in sorted(packed_df.collect()):
        assert (piece.start, piece.doc_tokens) == (
            len(reconstructed[piece.doc_id]),
            len(texts[piece.doc_id]),
        )
        reconstructed[piece.doc_id] += decode_ids(piece.ids)
        sequences[piece.sequence_id].append(
            (piece.offset, piece.length, decode_ids(piece.ids))
        )
    assert list(reconstructed.values()) == texts
    assert sum(map(len, texts)) > 0.98 * CAPACITY * len(sequences)

    for sequence in assemble_sequences(packed_df, CAPACITY, pad_id=ord("_")).collect():
        offsets, piece_lengths, piece_texts = zip(
            *sorted(sequences.pop(sequence.sequence_id))
        )
        assert [*sequence.offsets, sequence.n_tokens] == list(
            accumulate(piece_lengths, initial=0)
        )
        assert (sequence.offsets, decode_ids(sequence.ids)) == (
            list(offsets),
            "".join(piece_texts).ljust(CAPACITY, "_"),
        )
    assert not sequences


def test_packs_without_splitting_and_handles_duplicate_and_null_doc_ids(
    spark, byte_encoder
):
    rows = [(1, "a" * 75), (1, "a" * 75), (1, "b" * 70), (None, "c" * 50)]
    pieces = pack_documents(
        documents(spark, rows), byte_encoder, CAPACITY, max_padding=1
    ).collect()
    assert Counter(
        (piece.doc_id, decode_ids(piece.ids)) for piece in pieces
    ) == Counter(rows)
    assert len({piece.sequence_id for piece in pieces}) == 3
    assert pack_documents(documents(spark, []), byte_encoder).collect() == []
