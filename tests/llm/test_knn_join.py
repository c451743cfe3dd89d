"""Tests for the k-nearest-neighbour join against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import to_sorted_tuples
from tests.llm.corpora import with_conflicting_columns
from voltrail.llm.knn_join import quantize, route_by_pivots, top_inner_products


def make_vectors_df(
    spark,
    rows: list[tuple],
    column: str = "vector",
    element_type: pa.DataType = pa.int64(),
):
    ids, vectors = ([row[index] for row in rows] for index in (0, 1))
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            column: pa.array(vectors, pa.list_(element_type)),
        }
    )
    return spark.createDataFrame(table)


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def generate_clustered_vectors(n_rows: int) -> list[tuple]:
    rng = np.random.default_rng(4)
    centroids = np.vstack([np.eye(6, dtype=int), -np.eye(6, dtype=int)]) * 200
    return list(
        enumerate(
            (
                centroids[rng.integers(12, size=n_rows)]
                + rng.integers(-6, 7, (n_rows, 6))
            ).tolist()
        )
    )


def test_matches_brute_force_with_clusters_ties_and_skew(spark):
    rows = (
        generate_clustered_vectors(600)
        + [(vec_id, [200, 3, 0, 0, 0, 0]) for vec_id in range(600, 900)]
        + [(900, [0] * 6)]
    )
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::6]),
        make_vectors_df(spark, rows),
        k=5,
        block_rows=40,
    )
    assert to_sorted_tuples(result_df) == brute_force_top_k(rows[::6], rows, 5)


def test_routing_limits_replication_and_block_size_for_clustered_candidates(spark):
    rows = generate_clustered_vectors(2400)
    _, candidates_df = route_by_pivots(
        make_vectors_df(spark, rows[::5]),
        make_vectors_df(spark, rows),
        5,
        max_pivots=64,
        block_rows=50,
    )
    routed = candidates_df.toArrow()
    n_groups = len(routed["group"].unique())
    assert n_groups >= 10 and len(routed) < len(rows) * n_groups / 3
    block_sizes = routed.group_by(
        ["group", "query_block", "candidate_block"]
    ).aggregate([([], "count_all")])
    assert max(block_sizes["count_all"].to_pylist()) < 100


def test_scores_are_unnormalized_and_exact_beyond_double_precision(spark):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate(
            (
                rng.integers(-(2**29), 2**29, (80, 3)) >> rng.integers(0, 12, (80, 1))
            ).tolist()
        )
    )
    result_df = top_inner_products(
        make_vectors_df(spark, rows[:20]),
        make_vectors_df(spark, rows),
        k=3,
        block_rows=8,
    )
    assert to_sorted_tuples(result_df) == brute_force_top_k(rows[:20], rows, 3)


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (2, [2.0]),
        (3, []),
        *invalid_rows,
    ]
    quantized_df = with_conflicting_columns(
        quantize(
            with_conflicting_columns(
                make_vectors_df(spark, rows, "embedding", pa.float32())
            )
        )
    )
    valid_rows = [(1, [128, -1]), (2, [256]), (3, [])]
    assert to_sorted_tuples(
        top_inner_products(quantized_df, quantized_df, k=5)
    ) == brute_force_top_k(valid_rows, valid_rows, 5)


def test_empty_candidates_return_no_rows_and_overflow_raises(spark):
    overflow_df = make_vectors_df(spark, [(1, [2**40])])
    assert (
        top_inner_products(overflow_df, make_vectors_df(spark, []), k=5).collect() == []
    )
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(overflow_df, overflow_df, k=5)
