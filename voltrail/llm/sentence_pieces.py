"""SentencePiece encoding and decoding, using a single Viterbi pass driven by an Aho-Corasick automaton.

The automaton contains all pieces. At each character, its output links list the pieces ending there, and each match
relaxes the best score for that position. This is sufficient for unigram models. BPE scores are merge priorities and
are not additive, so a BPE piece scores 0 if merging would leave it intact next to the previous piece, and negative
infinity otherwise. Exactly one path consists solely of such pairs, and it is the standard BPE segmentation.
"""

import math
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from voltrail.llm.batches import (
    flat_bytes,
    flatten_lists,
    from_flat_bytes,
    map_texts,
    lengths_to_offsets,
    broadcast_per_worker,
)
from voltrail.llm.frames import restore_row, pack_row
from voltrail.llm.tokenizing import (
    Encoded,
    FragmentCache,
    to_list_array,
    with_token_ids,
)

_SPACE = "▁"
_UNKNOWN_SURFACE = " ⁇ "

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = _ADD_DUMMY_PREFIX = 3
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 1, 2, 3, 4, 6
_UNIGRAM, _BPE = 1, 2


class PieceModel:
    """A worker-local unigram or BPE model. Only text normalisation is delegated to ``sentencepiece``."""

    def __init__(self, model_proto: bytes):
        fields = list(_iter_protobuf_fields(model_proto))
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        if trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        self._is_bpe = trainer.get(_MODEL_TYPE) == _BPE
        self._dummy_prefix = " " if normalizer.get(_ADD_DUMMY_PREFIX, True) else ""
        self._normalize = SentencePieceProcessor(model_proto=model_proto).normalize
        self._read_pieces(
            [
                dict(_iter_protobuf_fields(value))
                for field_number, value in fields
                if field_number == _PIECE
            ]
        )

        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(piece, (piece, 0.0 if self._is_bpe else score))
        self._automaton.make_automaton()
        self._inside_a_piece = np.zeros((256, 256), bool)
        self._inside_a_piece[:, 0x80:0xC0] = True
        for piece in (*self._ids, *self._user_ids):
            for pair in pairwise(piece.encode()):
                self._inside_a_piece[pair] = True
        self._user_piece = re.compile(
            "|".join(map(re.escape, sorted(self._user_ids, key=len, reverse=True)))
        )
        self._may_follow = (
            lru_cache(1 << 18)(self._survive_merging)
            if self._is_bpe
            else lambda left, right: True
        )
        self._cache = FragmentCache(self._encode_fragment)

    def _read_pieces(self, pieces: list[dict]) -> None:
        self._ids, self._scores, self._byte_ids, self._user_ids, surfaces = (
            {},
            {},
            {},
            {},
            [],
        )
        for piece_id, piece in enumerate(pieces):
            text = piece[_PIECE_TEXT].decode()
            piece_type = piece.get(_PIECE_TYPE, _NORMAL)
            if piece_type == _NORMAL:
                self._ids[text] = piece_id
                (self._scores[text],) = struct.unpack(
                    "<f", piece.get(_PIECE_SCORE, bytes(4))
                )
                surfaces.append(text.replace(_SPACE, " ").encode())
            elif piece_type == _USER_DEFINED:
                self._user_ids[text] = piece_id
                surfaces.append(text.replace(_SPACE, " ").encode())
            elif piece_type == _BYTE:
                self._byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(text[3:-1]))
            elif piece_type == _UNKNOWN:
                self._unknown_id = piece_id
                surfaces.append(_UNKNOWN_SURFACE.encode())
            elif piece_type == _CONTROL:
                surfaces.append(b"")
            else:
                raise ValueError(f"Unused pieces, such as {text!r}, are not supported.")
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._alphabet = {piece for piece in self._ids if len(piece) == 1}

    def encode(self, texts: pa.Array) -> Encoded:
        normalized = [
            self._normalize((text or b"").decode(errors="replace")).encode()
            for text in texts.to_pylist()
        ]
        encoded = self._cache.encode(
            pa.array(normalized, pa.large_binary()), self._between_pieces
        )
        return encoded if self._byte_ids else self._merge_unknown(encoded)

    def decode(self, encoded: Encoded) -> pa.Array:
        ids, offsets = encoded
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id
        ).astype(np.int32)
        data, piece_offsets = flat_bytes(self._surfaces.take(ids))
        texts = from_flat_bytes(data, piece_offsets[offsets]).to_pylist()
        return pa.array(
            [
                text.decode(errors="replace").removeprefix(self._dummy_prefix)
                for text in texts
            ],
            pa.string(),
        )

    def _between_pieces(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries: positions whose adjacent byte pair occurs in no piece."""
        return ~self._inside_a_piece.ravel()[
            np.roll(data, 1).astype(np.uint16) << 8 | data
        ]

    def _merge_unknown(self, encoded: Encoded) -> Encoded:
        ids, offsets = encoded
        is_unknown = ids == self._unknown_id
        keep_mask = np.append(~(is_unknown & np.roll(is_unknown, 1)), True)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]

    def _encode_fragment(self, fragment: str) -> list[int]:
        ids, start = [], 0
        for match in self._user_piece.finditer(fragment) if self._user_ids else ():
            ids += [
                *self._encode_plain(fragment[start : match.start()]),
                self._user_ids[match[0]],
            ]
            start = match.end()
        return ids + self._encode_plain(fragment[start:])

    def _encode_plain(self, fragment: str) -> list[int]:
        if self._alphabet.issuperset(fragment):
            return self._best_path(fragment)
        ids = []
        for is_known, characters in groupby(fragment, self._alphabet.__contains__):
            if is_known:
                ids += self._best_path("".join(characters))
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in "".join(characters).encode()]
            else:
                ids += [self._unknown_id for _ in characters]
        return ids

    def _best_path(self, text: str) -> list[int]:
        # Both lists are indexed by the position of a piece's last character. Index -1 is the start-of-text sentinel.
        best_score = [-math.inf] * len(text) + [0.0]
        last_piece = [""] * (len(text) + 1)
        for end, (piece, score) in self._automaton.iter(text):
            prev_end = end - len(piece)
            if best_score[prev_end] + score > best_score[end] and self._may_follow(
                last_piece[prev_end], piece
            ):
                best_score[end], last_piece[end] = best_score[prev_end] + score, piece
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(self._ids[last_piece[end]])
            end -= len(last_piece[end])
        return ids[::-1]

    def _survive_merging(self, left: str, right: str) -> bool:
        parts = list(left + right)
        while priorities := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)
        ]:
            merge_idx = priorities.index(max(priorities))
            if priorities[merge_idx] == -math.inf:
                break
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return parts == ([left, right] if left else [right])


def load_piece_model(
    spark: SparkSession, model_file: str | Path
) -> Callable[[], PieceModel]:
    """Read and broadcast a ``.model`` file, returning a model getter for the encode and decode functions below."""
    return broadcast_per_worker(spark, Path(model_file).read_bytes(), PieceModel)


def encode_pieces(docs: DataFrame, get_model: Callable[[], PieceModel]) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column. Null or empty text produces no tokens.

    A run of out-of-vocabulary characters uses byte fallback, or a single unknown id if the model has no byte pieces.
    User-defined pieces are never split and are matched left to right, longest first.
    """
    return with_token_ids(docs, lambda texts: get_model().encode(texts))


def decode_pieces(df: DataFrame, get_model: Callable[[], PieceModel]) -> DataFrame:
    """Decode ``token_ids`` into ``text``. Null lists count as empty; null or out-of-range ids decode as unknown."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return get_model().decode(flatten_lists(id_lists))

    return df.withColumn("text", arrow_udf(decode, "string")("token_ids"))


def encode_and_verify(
    docs: DataFrame, get_model: Callable[[], PieceModel]
) -> DataFrame:
    """Encode like :func:`encode_pieces` and add the ``decoded`` text, to reveal lossy tokenisation."""

    def round_trip(texts: pa.Array) -> pa.Array:
        encoded = get_model().encode(texts)
        return pa.StructArray.from_arrays(
            [to_list_array(encoded), get_model().decode(encoded)],
            ["token_ids", "decoded"],
        )

    round_trip_df = docs.select(
        pack_row(),
        map_texts(round_trip, "token_ids array<int>, decoded string").alias("both"),
    )
    return restore_row(
        round_trip_df, token_ids=col("both.token_ids"), decoded=col("both.decoded")
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while message[position] & 0x80:
            value, shift, position = (
                value | (message[position] & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
        position += 1
        return value | message[position - 1] << shift

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
