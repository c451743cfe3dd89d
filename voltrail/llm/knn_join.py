"""Exact top-k inner-product search as a Voronoi-partitioned nearest-neighbour join (Lu, Shen, Chen and Ooi, 2012).

Vectors are projected onto a unit sphere, where a higher inner product means a shorter distance, and assigned to the
cell of their nearest pivot. Per-cell summary statistics bound the search radius of each cell's queries. A candidate
is replicated only to cell groups whose search radius covers it, and each task scores one query block against one
candidate block. Pruning efficiency depends on how clustered the vectors are, but the result is always exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, pmod, sequence

from voltrail.llm.batches import expand_counts, flatten_lists
from voltrail.operators.ranking import top_per_key
from voltrail.storage import empty_table, materialize_as_parquet

# Well above the floating-point error of a unit-sphere distance, so that rounding never prunes a true neighbour.
_DISTANCE_TOLERANCE = 1e-5
_QUERY_BATCH_SIZE = 128
_SAMPLE_PER_PIVOT = 4


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Embeddings that are null or contain a null, NaN or infinity are dropped.
    """
    finite = embeddings.filter(
        "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    )
    return finite.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    max_pivots: int = 1024,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates (all, if fewer) as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and self-matches by id are
    excluded. Rows with a null id, vector or component are dropped, and ids are deduplicated by keeping the minimum
    vector. Shorter vectors are zero-padded. Raises ``ValueError`` if scores could overflow 64 bits.
    Each task holds at most roughly ``block_rows`` rows per side, even if all vectors are equal.
    """
    sides = route_by_pivots(queries, candidates, k, max_pivots, block_rows)
    if sides is None:
        return empty_table(
            queries.sparkSession, "query_id long, rank int, vec_id long, score long"
        )

    def score_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _block_top_k(query_block, candidate_block, k)

    query_blocks, candidate_blocks = (
        side.groupBy("group", "query_block", "candidate_block") for side in sides
    )
    local_top_k = query_blocks.cogroup(candidate_blocks).applyInArrow(
        score_block, "query_id long, vec_id long, score long"
    )
    ranked = top_per_key(local_top_k, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def route_by_pivots(
    queries: DataFrame, candidates: DataFrame, k: int, max_pivots: int, block_rows: int
) -> tuple[DataFrame, DataFrame] | None:
    """Return both join sides with each row replicated for every task that needs it, or None if either is empty."""
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    projection = _choose_pivots(queries, candidates, max_pivots)
    if projection is None:
        return None
    queries = _assign_cells(queries, projection, True)
    candidates = _assign_cells(candidates, projection, False)
    plan = _plan_routes(queries, candidates, projection, k, block_rows)

    def replicate_to_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            in_radius = (
                projection.to_pivots(projection.lift(batch["vector"], False))
                <= plan.reach
            )
            for group in range(len(plan.query_blocks)):
                group_batch = batch.filter(
                    in_radius[:, plan.group_of_cell == group].any(axis=1)
                )
                yield group_batch.append_column(
                    "group", pa.array(np.full(len(group_batch), group, np.int32))
                )

    def hash_to_block(n_blocks: np.ndarray) -> Column:
        return pmod(F.hash("vec_id"), _array_lookup(n_blocks, "group"))

    def explode_blocks(n_blocks: np.ndarray) -> Column:
        return explode(sequence(lit(0), _array_lookup(n_blocks, "group") - 1))

    queries = queries.select(
        "vec_id", "vector", _array_lookup(plan.group_of_cell, "cell").alias("group")
    )
    candidates = candidates.select("vec_id", "vector").mapInArrow(
        replicate_to_groups, queries.schema
    )
    return (
        queries.withColumns(
            {
                "query_block": hash_to_block(plan.query_blocks),
                "candidate_block": explode_blocks(plan.data_blocks),
            }
        ),
        candidates.withColumns(
            {
                "query_block": explode_blocks(plan.query_blocks),
                "candidate_block": hash_to_block(plan.data_blocks),
            }
        ),
    )


@dataclass(frozen=True)
class _SphereProjection:
    width: int
    longest_candidate: float
    pivots: np.ndarray | None = None

    def lift(self, vectors: pa.Array, is_query: bool) -> np.ndarray:
        """Normalise queries. Scale candidates by their maximum norm and add a dimension that gives them unit length."""
        points = _to_matrix(vectors, self.width + 1).astype(float)
        if is_query:
            return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
        points /= max(self.longest_candidate, 1)
        points[:, -1] = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
        return points

    def to_pivots(self, points: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each point to each pivot."""
        squared = points @ (-2 * self.pivots.T)
        squared += 1 + np.square(points).sum(axis=1, keepdims=True)
        return np.sqrt(np.maximum(squared, 0, out=squared), out=squared)


@dataclass(frozen=True)
class _RoutingPlan:
    """Each cell's group and search radius around its pivot, and each group's query and candidate block counts."""

    group_of_cell: np.ndarray
    reach: np.ndarray
    query_blocks: np.ndarray
    data_blocks: np.ndarray


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )


def _choose_pivots(
    queries: DataFrame, candidates: DataFrame, max_pivots: int
) -> _SphereProjection | None:
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    agg_exprs = [
        count("*").alias("n"),
        F.max(F.size("vector")).alias("width"),
        F.max(norm).alias("longest"),
    ]
    query_stats, candidate_stats = (
        side.agg(*agg_exprs).first() for side in (queries, candidates)
    )
    if not query_stats.n or not candidate_stats.n:
        return None
    if query_stats.longest * candidate_stats.longest >= 2**62:
        raise ValueError(
            "These vectors are so long that their inner products may not fit 64 bits."
        )
    # Pivot choice does not affect the result. Oversample so that the sample is never empty.
    n_pivots = min(max_pivots, math.isqrt(candidate_stats.n))
    sample = candidates.sample(
        min(1.0, (_SAMPLE_PER_PIVOT * n_pivots + 100) / candidate_stats.n), seed=0
    ).toArrow()
    projection = _SphereProjection(
        max(query_stats.width, candidate_stats.width), candidate_stats.longest
    )
    return replace(
        projection,
        pivots=_farthest_point_sample(
            projection.lift(sample["vector"].combine_chunks(), False), n_pivots
        ),
    )


def _farthest_point_sample(points: np.ndarray, n_pivots: int) -> np.ndarray:
    """Greedily pick the point farthest from the selected pivots, as a cluster with no pivot would widen other cells."""
    selected = []
    min_distances = np.full(len(points), np.inf)
    while len(selected) < n_pivots and min_distances.max() > _DISTANCE_TOLERANCE:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(min_distances, 1 - points @ points[selected[-1]])
    return points[selected]


def _assign_cells(
    df: DataFrame, projection: _SphereProjection, is_query: bool
) -> DataFrame:
    def add_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = projection.to_pivots(projection.lift(batch["vector"], is_query))
            cells = pa.array(distances.argmin(axis=1), pa.int32())
            yield batch.append_column("cell", cells).append_column(
                "distance", pa.array(distances.min(axis=1))
            )

    deduplicated = df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return materialize_as_parquet(
        deduplicated.mapInArrow(
            add_nearest_pivot,
            "vec_id long, vector array<long>, cell int, distance double",
        )
    )


def _plan_routes(
    queries: DataFrame,
    candidates: DataFrame,
    projection: _SphereProjection,
    k: int,
    block_rows: int,
) -> _RoutingPlan:
    """Build the routing plan from cell summaries, collecting at most ``k + 3`` rows per pivot to the driver."""
    pivot_distances = projection.to_pivots(projection.pivots)
    n_queries, query_radius = _summarise_cells(queries, len(pivot_distances))
    n_candidates, candidate_radius = _summarise_cells(candidates, len(pivot_distances))

    # At least k + 1 candidates (one may be the query itself) lie within ``knn_bound`` of a pivot. By the triangle
    # inequality, a query's neighbours are within its cell's radius plus ``knn_bound`` of the query, and within one
    # more radius of the pivot.
    nearest = top_per_key(
        candidates.select("cell", "distance"), ["cell"], ["distance"], k + 1
    ).toArrow()
    cell = nearest["cell"].to_numpy()
    distance = nearest["distance"].to_numpy()
    knn_bound = np.array(
        [
            np.partition(row[cell] + distance, k)[k] if len(cell) > k else np.inf
            for row in pivot_distances
        ]
    )
    search_radius = 2 * query_radius + knn_bound + _DISTANCE_TOLERANCE

    group_of_cell = _group_nearby_cells(pivot_distances, n_queries, block_rows)
    group_masks = group_of_cell == np.arange(group_of_cell.max() + 1)[:, None]
    in_radius = pivot_distances - candidate_radius <= search_radius[:, None]
    max_candidates = np.array(
        [n_candidates[in_radius[mask].any(axis=0)].sum() for mask in group_masks]
    )
    query_blocks = np.ceil(group_masks @ n_queries / block_rows)
    rows_per_core = math.ceil(
        max_candidates
        @ query_blocks
        / queries.sparkSession.sparkContext.defaultParallelism
    )
    return _RoutingPlan(
        group_of_cell,
        search_radius,
        query_blocks,
        np.ceil(max_candidates / min(block_rows, rows_per_core)),
    )


def _summarise_cells(df: DataFrame, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.zeros(n_cells)
    radii = np.zeros(n_cells)
    for cell, size, radius in (
        df.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    return sizes, radii


def _group_nearby_cells(
    pivot_distances: np.ndarray, n_queries: np.ndarray, block_rows: int
) -> np.ndarray:
    """Greedily group each seed cell with the nearest cells that fit in one block. Cells without queries get -1."""
    group_of_cell = np.full(len(pivot_distances), -1)
    remaining = np.flatnonzero(n_queries)
    while len(remaining):
        remaining = remaining[np.argsort(pivot_distances[remaining[0], remaining])]
        size = max(
            1, np.searchsorted(np.cumsum(n_queries[remaining]), block_rows, "right")
        )
        group_of_cell[remaining[:size]] = group_of_cell.max() + 1
        remaining = remaining[size:]
    return group_of_cell


def _block_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return a small superset of each query's top ``k`` candidates within this block."""
    matches = [np.empty((3, 0), np.int64)]
    if queries and candidates:
        sides = [queries, candidates.sort_by("vec_id")]
        n_dims = max(
            pc.max(pc.list_value_length(side["vector"])).as_py() for side in sides
        )
        query_ids, candidate_ids = (side["vec_id"].to_numpy() for side in sides)
        query_matrix, candidate_matrix = (
            _to_matrix(side["vector"].combine_chunks(), n_dims) for side in sides
        )
        if (
            np.linalg.norm(query_matrix, axis=1).max()
            * np.linalg.norm(candidate_matrix, axis=1).max()
            < 2**52
        ):
            # float64 represents these sums exactly, and its matrix multiplication is much faster than int64's.
            query_matrix = query_matrix.astype(float)
            candidate_matrix = candidate_matrix.astype(float)
        cutoff_index = -min(k + 1, len(candidate_ids))
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            scores = (
                query_matrix[start : start + _QUERY_BATCH_SIZE] @ candidate_matrix.T
            )
            cutoff = np.partition(scores, cutoff_index, axis=1)[:, [cutoff_index]]
            tied = scores == cutoff
            row, column = np.nonzero(
                (scores > cutoff) | tied & (tied.cumsum(axis=1) <= k + 1)
            )
            matches.append(
                np.stack(
                    [
                        query_ids[start + row],
                        candidate_ids[column],
                        scores[row, column].astype(np.int64),
                    ]
                )
            )
    query_id, vec_id, score = np.concatenate(matches, axis=1)
    return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score}).filter(
        query_id != vec_id
    )


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[expand_counts(np.diff(offsets))] = values
    return matrix


def _array_lookup(values: np.ndarray, index_col: str) -> Column:
    return expr(
        f"array({', '.join(str(int(value)) for value in values)})[`{index_col}`]"
    )
