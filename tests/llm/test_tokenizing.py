"""Test that the caching tokenizers and the SentencePiece encoder produce the same ids as their reference libraries."""

import json
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.builders import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    requires_vocabularies,
    with_conflicting_columns,
)
from voltrail.llm import tokenizing
from voltrail.llm.queries import tokenizer_file
from voltrail.llm.sentence_pieces import (
    PieceModel,
    decode_pieces,
    encode_and_verify,
    encode_pieces,
    load_piece_model,
)
from voltrail.llm.tokenizing import CachingTokenizer, FragmentCache

pytestmark = requires_vocabularies

# Synthetic user-defined pieces; one is a prefix of another.
MARKERS = ["<sep>", "<sep>2", "«turn»"]
EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'sAzé7▁İΣ\u00a0\u0085\u2003\u0301",
    "  ",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
    "<se",
    *MARKERS,
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join),
    max_size=4,
)


def encode(model, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = model.encode(pa.array(texts, pa.string()).cast(pa.binary()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json", "unfamiliar"]
)
def bpe(request) -> tuple[CachingTokenizer, Tokenizer]:
    if request.param == "unfamiliar":
        config = json.loads(tokenizer_file("byte_bpe_50k.json").read_bytes())
        config["pre_tokenizer"]["add_prefix_space"] = True
        definition = json.dumps(config).encode()
    else:
        definition = tokenizer_file(request.param).read_bytes()
    return CachingTokenizer(definition), Tokenizer.from_buffer(definition)


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_fragment_encoding_matches_whole_text_encoding(bpe, texts):
    caching_tokenizer, reference = bpe
    texts = [*texts, *EDGE_CASE_TEXTS[:-2]]
    assert encode(caching_tokenizer, texts) == [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_fragment_cache_is_correct_after_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 200)
    cache = FragmentCache(lambda fragment: [int(fragment)])
    for start in range(0, 40, 3):
        numbers = [0, *range(start, start + 5), 0]
        ids, _ = cache.encode(
            pa.array([" ".join(map(str, numbers))]), lambda data: data == ord(" ")
        )
        assert ids.tolist() == numbers


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def serialize_piece(text: str, piece_type: int, score: float = 0) -> bytes:
    return field(
        1,
        field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type]),
    )


def build_unigram_model(byte_fallback: bool) -> bytes:
    """Build a serialized unigram model with a few synthetic pieces. No two segmentations have the same score."""
    words = ["▁the", "hein", "▁t", "he", "ng", "ings", "the", "in", *"▁theings"]
    normal_pieces = [
        serialize_piece(text, 1, -((i + 2) ** 0.5)) for i, text in enumerate(words)
    ]
    trainer_spec = field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    normalizer_spec = field(3, b"\x20\x00")
    byte_pieces = [
        serialize_piece(f"<0x{byte:02X}>", 6) for byte in range(256) if byte_fallback
    ]
    return b"".join(
        [
            serialize_piece("<unk>", 2),
            *byte_pieces,
            *normal_pieces,
            trainer_spec,
            normalizer_spec,
        ]
    )


@pytest.fixture(
    scope="module",
    params=[
        "bpe",
        "unigram",
        "unigram without bytes",
        "bpe with markers",
        "unigram with markers",
    ],
)
def pieces(request) -> tuple[PieceModel, SentencePieceProcessor]:
    if "bpe" in request.param:
        model_proto = tokenizer_file("piece_bpe_32k.model").read_bytes()
    else:
        model_proto = build_unigram_model(
            byte_fallback="without bytes" not in request.param
        )
    if "markers" in request.param:
        model_proto += b"".join(serialize_piece(marker, 4) for marker in MARKERS)
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_viterbi_segmentation_matches_sentencepiece(pieces, texts):
    model, reference = pieces
    texts = [*texts, *EDGE_CASE_TEXTS, "the<sep>2<sep>things «turn»<se"]
    expected = [reference.encode(text or "") for text in texts]
    assert encode(model, texts) == expected
    encoded = model.encode(pa.array(texts, pa.string()).cast(pa.binary()))
    assert model.decode(encoded).to_pylist() == [
        reference.decode(ids) for ids in expected
    ]


def test_pieces_round_trip_through_spark(spark):
    model = load_piece_model(spark, tokenizer_file("piece_bpe_32k.model"))
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, "a very long text, " * 500_000]),
        (99, "twice"),
        (99, "twice"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    decoded_df = decode_pieces(encode_pieces(docs, model).drop("text"), model)
    assert to_sorted_tuples(decoded_df, "doc_id", "text") == [
        (doc_id, text or "") for doc_id, text in rows
    ]

    verified_rows = encode_and_verify(docs.filter("doc_id < 9"), model).collect()
    assert all(row.decoded == (row.text or "") for row in verified_rows)
    assert_conflicting_columns_preserved(verified_rows)
    assert encode_and_verify(documents(spark, []), model).collect() == []

    edge_case_ids_df = spark.sql(
        "SELECT explode(array(NULL, array(1, 2), array(262, NULL, -1, 32000))) AS token_ids"
    )
    assert to_sorted_tuples(decode_pieces(edge_case_ids_df, model), "text") == [
        ("",),
        ("",),
        ("in ⁇  ⁇  ⁇ ",),
    ]
