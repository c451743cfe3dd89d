"""Fast tokenisation backed by a per-worker cache.

Most words in a corpus are repeats. Texts are split into *fragments* at guaranteed token boundaries. Each worker
encodes a distinct fragment once and copies the cached token ids for later occurrences.
"""

import json
import re
from array import array
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from voltrail.llm.batches import (
    flat_bytes,
    from_flat_bytes,
    map_texts,
    broadcast_per_worker,
)

# The concatenated int32 token ids of a batch of texts, and the offsets that delimit each text.
Encoded = tuple[np.ndarray, np.ndarray]
Encoder = Callable[[pa.Array], Encoded]
ID_BYTES = 4

_CACHE_BYTES = 48 << 20
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Normalisers and pre-tokenizers that are known never to merge across the boundaries found by ``_word_ends``.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPLIT_WORDS = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORDWISE_PIPELINES = [
    (None, {**_BYTE_LEVEL, "use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _COLLAPSE_WHITESPACE,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [_SPLIT_WORDS, {**_BYTE_LEVEL, "use_regex": False}],
        },
    ),
]


def load_encoder(
    spark: SparkSession, tokenizer_file: str | Path, end_id: int | None = None
) -> Encoder:
    """Read and broadcast a ``tokenizers`` file, and return an encoder for use on executors.

    Null text is treated as empty. ``end_id``, if set, is appended to every text; no other special tokens are added.
    """
    get_tokenizer = broadcast_per_worker(
        spark, Path(tokenizer_file).read_bytes(), CachingTokenizer
    )

    def encode(texts: pa.Array) -> Encoded:
        ids, offsets = get_tokenizer().encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return encode


def with_token_ids(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add a ``token_ids`` column by encoding ``text``."""
    return docs.withColumn(
        "token_ids",
        map_texts(lambda texts: to_list_array(encoder(texts)), "array<int>"),
    )


def to_list_array(encoded: Encoded) -> pa.Array:
    """Convert an encoded batch to an Arrow array with one list of token ids per text."""
    ids, offsets = encoded
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


class FragmentCache:
    """Encodes texts by fragment, using a size-bounded cache of each fragment's token ids."""

    def __init__(self, encode_fragment: Callable[[str], Sequence[int]]):
        self._encode_fragment = encode_fragment
        self._fragments = self._ids = pa.array([], pa.large_binary())

    def encode(
        self, texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
    ) -> Encoded:
        """Encode ``texts``. ``find_boundaries`` returns a mask of the bytes at which a fragment may start."""
        data, offsets = flat_bytes(texts)
        is_boundary = np.append(find_boundaries(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = from_flat_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = flat_bytes(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        return (
            ids.view(np.int32),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_BYTES,
        )

    def _ids_of(self, distinct_fragments: pa.Array) -> pa.Array:
        # Probe the batch with the cached fragments, so the hash table is built on the smaller side.
        batch_indices = (
            pc.index_in(self._fragments, distinct_fragments)
            .fill_null(len(distinct_fragments))
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_fragments) + 1, -1)
        cache_indices[batch_indices] = np.arange(len(self._fragments))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._fragments) + np.arange(
            len(cache_misses)
        )

        new = distinct_fragments.take(cache_misses)
        new_ids = [
            array("i", self._encode_fragment(raw.decode(errors="replace"))).tobytes()
            for raw in new.to_pylist()
        ]
        self._fragments = pa.concat_arrays([self._fragments, new])
        self._ids = pa.concat_arrays([self._ids, pa.array(new_ids, pa.large_binary())])
        ids = self._ids.take(cache_indices[:-1])
        if self._fragments.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newest entries, because frequent fragments tend to be cached first.
            n_retained = (len(self._ids) - len(new)) // 2
            self._fragments, self._ids = (
                self._fragments[:n_retained],
                self._ids[:n_retained],
            )
        return ids


class CachingTokenizer:
    """Wraps a ``tokenizers`` model in a :class:`FragmentCache`. Texts are not split for unrecognised pipelines."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._is_wordwise = _is_wordwise(json.loads(tokenizer_json))
        self._cache = FragmentCache(self._encode_fragment)
        if self._is_wordwise:
            self._split_word = self._tokenizer.model.tokenize
            self._spelling = [self._prepared(chr(code)) for code in range(256)]

    def encode(self, texts: pa.Array) -> Encoded:
        return self._cache.encode(
            texts,
            _word_ends if self._is_wordwise else lambda data: np.zeros(len(data), bool),
        )

    def _encode_fragment(self, fragment: str) -> list[int]:
        if self._is_wordwise and _LATIN_WORD.fullmatch(fragment):
            # Fast path for a single word: preprocessing it with a character translation table saves 75% of the time.
            return [
                token.id
                for token in self._split_word(fragment.translate(self._spelling))
            ]
        return self._tokenizer.encode(fragment, add_special_tokens=False).ids

    def _prepared(self, text: str) -> str:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return "".join(
            word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )


def _is_wordwise(config: dict) -> bool:
    added_tokens_are_safe = all(
        re.fullmatch(r"<[^\s.,]+>", token["content"])
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in config["added_tokens"]
    )
    requires_full_text = (
        config["truncation"] or config["padding"] or config["model"].get("dropout")
    )
    is_known_pipeline = (
        config["normalizer"],
        config["pre_tokenizer"],
    ) in _WORDWISE_PIPELINES
    return is_known_pipeline and added_tokens_are_safe and not requires_full_text


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Mark word boundaries: a space or line feed after non-whitespace, or a period or comma after an ASCII letter."""
    is_boundary = (
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("."))
        | (data == ord(","))
    )
    positions = np.flatnonzero(is_boundary)
    prev1, prev2, prev3 = (
        data.take(positions - offset, mode="clip") for offset in (1, 2, 3)
    )
    # In UTF-8, two-byte whitespace starts with C2 and three-byte whitespace starts with E1 to E3.
    may_be_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | (prev3 >= 0xE1) & (prev3 <= 0xE3)
    )
    is_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_boundary[
        positions[np.where(data[positions] <= ord(" "), may_be_space, ~is_letter)]
    ] = False
    return is_boundary
