"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

requires_vocabularies = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two Words",
    "no\u00a0break\u2003space\x1fand\u0085more \u00a0 \u3000 x",
    "ÄÖ İstanbul ΟΔΟΣ e\u0301 \u0301a 漢字 😀😀 ﬁ",
    "nul\x00\x00 bytes\x00",
    "it's we'll 'quoted', 3.14, a.b,c... 1,000 \n\n  indented\r\n\ttabs  ",
    "ha " * 300,
    "z" * 700,
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "shard",
    "rank",
    "document",
    "line",
    "site",
    "fingerprint",
    "group",
    "key",
    "result",
    "a.b",
]


def random_text(rng: random.Random, n_words: int, vocabulary: int = 500) -> str:
    return " ".join(
        f"{'wé'[word_id % 7 == 0]}{word_id}"
        for word_id in rng.choices(range(vocabulary), k=n_words)
    )


def generate_overlapping_documents(
    seed: int, n_docs: int = 60
) -> list[tuple[int | None, str | None]]:
    """Generate exact and near duplicates, shared passages and edge cases. About a third share a boilerplate line."""
    rng = random.Random(seed)
    boilerplate_line, texts = random_text(rng, 12), []
    for _ in range(n_docs):
        words = random_text(
            rng, rng.randrange(5, 120), vocabulary=rng.choice([2, 500, 500])
        ).split()
        if texts and rng.random() < 0.5:
            source_words = rng.choice(texts).split()
            start = rng.randrange(len(source_words))
            words.insert(
                rng.randrange(len(words)),
                " ".join(source_words[start : start + rng.randrange(5, 80)]),
            )
        if rng.random() < 0.35:
            words.insert(rng.randrange(len(words)), f"\n{boilerplate_line}\n")
        texts.append(
            rng.choice(texts) if texts and rng.random() < 0.1 else " ".join(words)
        )
    texts += EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-50, 2**40, 2**31), len(texts)), texts))
    return [
        *rows,
        rows[0],
        rows[0],
        (rows[1][0], texts[1] + " reused id"),
        (None, texts[2]),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def by_age(row: tuple) -> tuple:
    """Return a sort key that orders documents by ID (nulls last), then by text."""
    return row[0] is None, row[0] or 0, (row[1] or "").encode()
