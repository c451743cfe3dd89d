"""Tests that the chunked operators match a sequential scan of each full sequence."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tests.builders import make_dataframe, to_sorted_tuples
from voltrail.operators.ordering import (
    Ordering,
    with_running_aggregates,
    group_consecutive_rows,
    with_blocks,
    with_lag_lead,
)

ORDERINGS = {
    "single rows": Ordering(("k",), ("t",), ("t",)),
    "small chunks": Ordering(("k",), ("t",), ("shiftright(t, 4)",)),
    "two levels": Ordering(
        ("k",), ("t",), ("shiftright(t, 3)",), ("shiftright(t, 6)",)
    ),
}
parametrize_orderings = pytest.mark.parametrize(
    "ordering", ORDERINGS.values(), ids=ORDERINGS
)


@pytest.fixture(scope="module")
def sequences() -> dict:
    rng = random.Random(3)
    sizes = {"busy": 400, "sparse": 25, "pair": 2, "lone": 1}
    timestamps = {
        k: sorted(rng.sample(range(-300, 300), size)) for k, size in sizes.items()
    }
    return {k: [(t, rng.choice([0, 0, 0, 1])) for t in timestamps[k]] for k in sizes}


@pytest.fixture(scope="module")
def rows(spark, sequences):
    reversed_rows = [
        (k, *row) for k, sequence in sequences.items() for row in reversed(sequence)
    ]
    return make_dataframe(spark, reversed_rows, "k string, t int, x int")


@parametrize_orderings
@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 1), (2, 2)])
def test_lag_and_lead_cross_chunk_boundaries(rows, sequences, ordering, before, after):
    offsets = [*range(-1, -before - 1, -1), *range(1, after + 1)]
    expected = [
        (
            k,
            t,
            x,
            *(
                sequence[i + offset][0] if 0 <= i + offset < len(sequence) else None
                for offset in offsets
            ),
        )
        for k, sequence in sorted(sequences.items())
        for i, (t, x) in enumerate(sequence)
    ]
    assert (
        to_sorted_tuples(with_lag_lead(rows, ordering, ["t"], before, after))
        == expected
    )


@parametrize_orderings
def test_running_aggregates_carry_over_between_chunks(rows, sequences, ordering):
    running_totals = {
        k: list(accumulate(x for _, x in sequence))
        for k, sequence in sorted(sequences.items())
    }
    for inclusive in (True, False):
        result = to_sorted_tuples(
            with_running_aggregates(
                rows, ordering, {"total": (F.sum, col("x"))}, inclusive
            ),
            "k",
            "t",
            "total",
        )
        expected = [
            total
            for sums in running_totals.values()
            for total in (sums if inclusive else [None, *sums[:-1]])
        ]
        assert [total for _, _, total in result] == expected


@parametrize_orderings
def test_consecutive_rows_are_grouped_across_chunks(rows, sequences, ordering):
    expected = [
        (k, run[0][0], run[-1][0], len(run), sum(t for t, _ in run))
        for k, sequence in sorted(sequences.items())
        for run in (
            list(group) for _, group in groupby(sequence, key=lambda row: row[1])
        )
    ]
    runs_df = group_consecutive_rows(
        rows.withColumn("weight", col("t")),
        ordering,
        ["x"],
        expr("x = prev_x"),
        sums=["weight"],
    )
    assert to_sorted_tuples(runs_df, "k", "t", "last_t", "n_rows", "weight") == expected


@parametrize_orderings
def test_is_last_flags_only_final_row_per_key(rows, sequences, ordering):
    last_rows_df = with_running_aggregates(
        rows, ordering, {"total": (F.sum, col("x"))}
    ).filter("is_last")
    assert to_sorted_tuples(last_rows_df, "k", "t") == [
        (k, sequence[-1][0]) for k, sequence in sorted(sequences.items())
    ]


def test_only_long_sequences_are_split_into_blocks(rows):
    blocks_df = with_blocks(rows, ORDERINGS["small chunks"], block_rows=50)
    blocks = to_sorted_tuples(
        blocks_df.groupBy("k", "block_no", "n_blocks").agg(
            count("*"), F.min("t"), F.max("t")
        )
    )
    hot_key_blocks = [block for block in blocks if block[0] == "busy"]
    assert [block[:4] for block in blocks[len(hot_key_blocks) :]] == [
        ("lone", 0, 1, 1),
        ("pair", 0, 1, 2),
        ("sparse", 0, 1, 25),
    ]
    assert [block[1:3] for block in hot_key_blocks] == [
        (block_no, len(hot_key_blocks)) for block_no in range(len(hot_key_blocks))
    ]
    assert sum(block[3] for block in hot_key_blocks) == 400
    assert max(block[3] for block in hot_key_blocks) <= 50 + 16
    assert all(
        earlier[5] < later[4]
        for earlier, later in zip(hot_key_blocks, hot_key_blocks[1:])
    )
