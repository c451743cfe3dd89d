"""Tests for the time join, graph, percentile and interval operators against brute-force results."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.builders import make_dataframe, to_sorted_tuples
from voltrail.operators.graph import connected_components, neighbour_counts
from voltrail.operators.grouped import apply_to_sorted_groups
from voltrail.operators.intervals import merge_intervals
from voltrail.operators.lookup import join_lookup
from voltrail.operators.ordering import Ordering
from voltrail.operators.quantiles import exact_percentiles
from voltrail.operators.time_joins import (
    join_as_of,
    aggregate_forward_window,
    join_within_intervals,
)

BY_TIME = Ordering(("k",), ("t",), ("shiftright(t, 3)",))


def test_as_of_join_takes_latest_value_at_or_before_each_row(spark):
    left_df = make_dataframe(
        spark,
        [("a", None), ("a", 4), ("a", 5), ("a", 5), ("a", 900), ("b", 5)],
        "k string, t bigint",
    )
    right_df = make_dataframe(
        spark,
        [("a", 5, 1, 10), ("a", 20, 2, None), ("a", 901, 3, 30)],
        "k string, t bigint, x int, y int",
    )
    assert to_sorted_tuples(
        join_as_of(left_df, right_df, BY_TIME, ["x", "y"]), "k", "t", "x", "x_ms", "y"
    ) == [
        ("a", None, None, None, None),
        ("a", 4, None, None, None),
        ("a", 5, 1, 5, 10),
        ("a", 5, 1, 5, 10),
        ("a", 900, 2, 20, 10),
        ("b", 5, None, None, None),
    ]


def test_row_on_shared_boundary_matches_both_intervals(spark):
    intervals = [
        ("a", 3, 20),
        ("a", 20, 21),
        ("a", 21, 25),
        ("a", 40, 41),
        ("b", 0, 50),
    ]
    df = make_dataframe(spark, [("a", t) for t in range(45)], "k string, t bigint")
    matched_df = join_within_intervals(
        df,
        make_dataframe(spark, intervals, "k string, start_ms bigint, end_ms bigint"),
        BY_TIME,
    )
    expected = [
        (t, start)
        for t in range(45)
        for k, start, end in intervals
        if k == "a" and start <= t <= end
    ]
    assert to_sorted_tuples(matched_df, "t", "start_ms") == expected


def test_forward_window_aggregates_rows_within_inclusive_bounds(spark):
    rng = random.Random(5)
    keyed_timestamps = [
        (k, t) for k in "ab" for t in sorted(rng.sample(range(-60, 60), 70))
    ]
    rows = [(k, t, rng.randrange(9), rng.randrange(99)) for k, t in keyed_timestamps]
    df = make_dataframe(spark, rows, "k string, t bigint, n bigint, low int")
    expected = [
        (k, t, sum(row[2] for row in window_rows), min(row[3] for row in window_rows))
        for k, t, n, _ in rows
        if n > 2
        for window_rows in [
            [row for row in rows if row[0] == k and t <= row[1] <= t + 6]
        ]
    ]
    assert (
        to_sorted_tuples(
            aggregate_forward_window(
                df, ["k"], "t", col("n") > 2, 6, {"n": F.sum, "low": F.min}
            )
        )
        == expected
    )


@pytest.fixture
def tiny_arrow_batches(configure):
    """Reduce the Arrow batch size so that groups and graphs span many batches."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})


def test_group_function_receives_complete_sorted_groups(spark, tiny_arrow_batches):
    group_sizes = {("a", 0): 11, ("a", 1): 1, ("b", 1): 4, ("", 0): 2}
    reversed_rows = [
        (*key, t) for key, size in group_sizes.items() for t in range(size, 0, -1)
    ]
    df = make_dataframe(spark, reversed_rows, "k string, j int, t int")
    result_df = apply_to_sorted_groups(
        df, ["k", "j"], ["t"], lambda times: [(times.tolist(),)], "times array<int>"
    )
    assert to_sorted_tuples(result_df) == [
        (*key, list(range(1, size + 1))) for key, size in sorted(group_sizes.items())
    ]


@pytest.mark.parametrize("task_edges", [4, 1000])
def test_connected_components_of_chain_star_and_pair(
    spark, tiny_arrow_batches, task_edges
):
    chain_edges = [(f"chain{i:03}", f"chain{i + 1:03}") for i in range(150)]
    edges = (
        chain_edges
        + [("hub", f"hub{i}") for i in range(100)]
        + [("pair1", "pair2"), ("pair2", "pair1")]
    )
    components_df = connected_components(
        make_dataframe(spark, edges, "a string, b string"), task_edges
    )
    sizes_df = components_df.groupBy("component").agg(
        F.min("node").alias("first"), F.max("node").alias("last"), count("*")
    )
    expected = [
        ("chain000", "chain150", 151),
        ("hub", "hub99", 101),
        ("pair1", "pair2", 2),
    ]
    assert to_sorted_tuples(sizes_df.drop("component")) == expected


def test_neighbour_counts_deduplicate_across_overlapping_sets(spark):
    rng = random.Random(7)
    sets = [set(rng.sample(range(300), size)) for size in (200, 90, 90, 5, 2, 2, 2)]
    rows = [
        (set_id, len(members), node)
        for set_id, members in enumerate(sets)
        for node in members
    ]
    expected = [
        (node, len(set().union(*(s for s in sets if node in s))) - 1)
        for node in sorted(set().union(*sets))
    ]
    assert (
        to_sorted_tuples(
            neighbour_counts(
                make_dataframe(spark, rows, "set_id int, set_size int, node int")
            )
        )
        == expected
    )


def test_percentiles_are_exact_across_buckets(spark):
    rng = random.Random(11)
    groups = {
        "wide": [rng.randrange(-300_000, 300_000) for _ in range(201)],
        "same": [7] * 40,
        "two": [-(2**40), 3],
    }
    rows = [(k, value) for k, values in groups.items() for value in [*values, None]]
    expected = [
        (
            k,
            len(values),
            *(
                sorted(values)[math.ceil(percent * len(values) / 100) - 1]
                for percent in (50, 95)
            ),
        )
        for k, values in sorted(groups.items())
    ]
    percentiles_df = exact_percentiles(
        make_dataframe(spark, rows, "k string, x bigint"),
        "k",
        "x",
        {"p50": 50, "p95": 95},
    )
    assert to_sorted_tuples(percentiles_df) == expected


def test_nested_interval_does_not_truncate_merged_interval(spark):
    intervals = [
        ("a", 0, 100, 1),
        ("a", 0, 3, 1),
        ("a", 10, 20, 1),
        ("a", 105, 106, 1),
        ("a", 112, 112, 1),
    ]
    df = make_dataframe(
        spark, intervals, "k string, start_ms bigint, end_ms bigint, n bigint"
    )
    assert to_sorted_tuples(merge_intervals(df, ["k"], 5, ["n"])) == [
        ("a", 0, 106, 4),
        ("a", 112, 112, 1),
    ]


@pytest.mark.parametrize("max_broadcast_rows", [1, 10])
def test_broadcast_and_salted_lookup_joins_return_same_rows(spark, max_broadcast_rows):
    df = make_dataframe(
        spark, [(None,), ("absent",), *[("busy",)] * 20], "k string"
    ).repartition(5)
    lookup_df = make_dataframe(spark, [("busy", 1), ("unused", 2)], "k string, v int")
    expected = [(None, None), ("absent", None), *[("busy", 1)] * 20]
    assert (
        to_sorted_tuples(join_lookup(df, lookup_df, "k", max_broadcast_rows))
        == expected
    )


def test_groups_are_not_split_after_adaptive_broadcast_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "10k",
        }
    )
    df = spark.range(400_000, numPartitions=4).selectExpr("id % 50 AS k", "id AS t")
    joined_df = df.join(spark.range(50).toDF("k"), "k")
    sizes_df = apply_to_sorted_groups(
        joined_df, ["k"], ["t"], lambda times: [(len(times),)], "n bigint"
    )
    assert to_sorted_tuples(sizes_df.repartition("n")) == [(k, 8000) for k in range(50)]
