"""Skew-resistant window operations over ordered rows.

A plain ``Window.partitionBy(key)`` sorts all rows of a hot key in a single task. These operators split each
key's sequence into chunks of bounded size, process the chunks in parallel, and pass only a few rows per chunk
to a second stage that merges results across chunk boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    expr,
    floor,
    lag,
    lead,
    lit,
    row_number,
)

from voltrail.storage import materialize_as_parquet

AggregateSpec = tuple[Callable[[str], Column], Column]


@dataclass(frozen=True)
class Ordering:
    """Defines how rows are partitioned into sequences, sorted and split into chunks.

    Attributes:
        keys: Partition columns that identify a sequence.
        order: Ascending sort columns. They must not produce ties within a sequence.
        chunk: SQL expressions that identify a chunk. They must be non-decreasing along the sequence, with a
            bounded number of rows per value.
        coarse_chunk: Optional expressions for larger chunks, for when ``chunk`` can produce single-row chunks.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    chunk: tuple[str, ...]
    coarse_chunk: tuple[str, ...] = ()

    @property
    def levels(self) -> list[tuple[str, ...]]:
        """The chunk expressions for each level, from finest to coarsest."""
        return [self.chunk, self.coarse_chunk] if self.coarse_chunk else [self.chunk]

    def then_by(self, *columns: str) -> "Ordering":
        return replace(self, order=(*self.order, *columns))

    def window(self, *chunk_cols: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *chunk_cols).orderBy(*self.order)


def with_lag_lead(
    rows: DataFrame,
    ordering: Ordering,
    columns: Sequence[str],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add ``lag`` and ``lead`` columns named ``prev_x``, ``prev2_x``, ..., ``next_x``, ... for each column ``x``.

    Rows whose neighbours are all in the same chunk are resolved locally. Only boundary rows pass to the next stage.
    """
    offsets = {
        "prev" if offset == 1 else f"prev{offset}": offset
        for offset in range(1, before + 1)
    }
    offsets |= {
        "next" if offset == 1 else f"next{offset}": -offset
        for offset in range(1, after + 1)
    }
    lag_exprs = {
        f"{prefix}_{name}": lag(name, offset)
        for prefix, offset in offsets.items()
        for name in columns
    }

    def build_lag_lead_columns(window: WindowSpec) -> list[Column]:
        return [
            lag_expr.over(window).alias(name) for name, lag_expr in lag_exprs.items()
        ]

    is_interior = f"(_place > {before} AND _size - _place >= {after})"
    near_boundary = f"least(_place - 1, _size - _place) < {before + after}"
    resolved = []
    pending = rows.withColumn("_open", lit(True))
    for level in ordering.levels:
        chunked, chunk_cols = _with_chunk(pending, level)
        window = ordering.window(*chunk_cols)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        position = row_number().over(window).alias("_place")
        size = count("*").over(full_window).alias("_size")
        ranked = chunked.select("*", position, size, *build_lag_lead_columns(window))
        resolved.append(ranked.filter(f"_open AND {is_interior}"))
        pending = ranked.filter(near_boundary).select(
            *rows.columns, expr(f"_open AND NOT {is_interior}").alias("_open")
        )
    resolved.append(
        pending.select("*", *build_lag_lead_columns(ordering.window())).filter("_open")
    )
    return _union(resolved, [*rows.columns, *lag_exprs])


def with_running_aggregates(
    rows: DataFrame,
    ordering: Ordering,
    specs: Mapping[str, AggregateSpec],
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates, each specified as ``(F.sum, F.min or F.max, input)``, and an ``is_last`` flag.

    In a multi-chunk sequence, each chunk is seeded with an extra row holding the aggregate of all preceding
    chunks. This reads ``rows`` twice, so checkpoint or cache an input that is expensive to compute.
    """
    inputs = rows.withColumns({name: value for name, (_, value) in specs.items()})
    chunked, chunk_cols = _with_chunk(inputs, ordering.chunk)
    aggregates = {name: agg_func(name) for name, (agg_func, _) in specs.items()}

    by_chunk = Window.partitionBy(*ordering.keys).orderBy(*chunk_cols)
    preceding_chunks = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    seed_rows = (
        chunked.groupBy(*ordering.keys, *chunk_cols)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {name: agg.over(preceding_chunks) for name, agg in aggregates.items()}
        )
        .withColumns(
            {"_place": row_number().over(by_chunk), "_last_chunk": _is_last(by_chunk)}
        )
        .filter("_place > 1 OR NOT _last_chunk")
        .drop("_place")
    )
    # The seed row sorts first because its order columns are null.
    window = ordering.window(*chunk_cols)
    running_window = window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    is_last = _is_last(window) & coalesce(
        F.max("_last_chunk").over(running_window), lit(True)
    )
    return (
        chunked.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: agg.over(running_window) for name, agg in aggregates.items()}
            | {"is_last": is_last}
        )
        .filter(f"{ordering.order[0]} IS NOT NULL")
        .drop(*chunk_cols, "_last_chunk")
    )


def group_consecutive_rows(
    rows: DataFrame,
    ordering: Ordering,
    columns: Sequence[str],
    continues_run: Column,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each maximal run of consecutive rows into one row (gaps and islands).

    ``continues_run`` is true when a row extends the previous row's run. It may reference the order columns and
    ``columns``, and their previous values as ``prev_x``. Each output row has these columns from the run's first row,
    ``last_x`` from its last row, ``n_rows``, and the totals of ``sums``. Interior runs are resolved within their
    chunk; only each chunk's first and last runs pass to the next stage to be merged.
    """
    tracked_cols = [*ordering.order, *columns]
    sum_cols = ["n_rows", *sums]
    last_exprs = [f"{name} AS last_{name}" for name in tracked_cols]
    partial_runs = rows.selectExpr(
        *ordering.keys,
        *tracked_cols,
        *last_exprs,
        "1L AS n_rows",
        *sums,
        "true AS _open",
    )
    result_cols = partial_runs.columns[:-1]
    aggregates = [
        *(expr(f"min_by({name}, _place) AS {name}") for name in tracked_cols),
        *(expr(f"max_by(last_{name}, _place) AS last_{name}") for name in tracked_cols),
        *(expr(f"sum({name}) AS {name}") for name in sum_cols),
        expr("max(_is_last) AS _is_last"),
    ]

    def merge_runs(runs: DataFrame, chunk_cols: Sequence[str]) -> DataFrame:
        # Only a chunk's first run is _open; the others have already been compared with their preceding row.
        window = ordering.window(*chunk_cols)
        prev_values = [
            lag(f"last_{name}").over(window).alias(f"prev_{name}")
            for name in tracked_cols
        ]
        position = row_number().over(window).alias("_place")
        is_last = _is_last(window).alias("_is_last")
        starts_run = ~coalesce(expr("_open AND _place > 1") & continues_run, lit(False))
        return (
            runs.select("*", position, is_last, *prev_values)
            .withColumn(
                "_run",
                count_if(starts_run).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*ordering.keys, *chunk_cols, "_run")
            .agg(*aggregates)
        )

    resolved = []
    for level in ordering.levels:
        merged = merge_runs(*_with_chunk(partial_runs, level))
        resolved.append(merged.filter("_run > 1 AND NOT _is_last"))
        partial_runs = merged.filter("_run = 1 OR _is_last").selectExpr(
            *result_cols, "_run = 1 AS _open"
        )
    resolved.append(merge_runs(partial_runs, ()))
    return _union(resolved, result_cols)


def with_blocks(rows: DataFrame, ordering: Ordering, block_rows: int) -> DataFrame:
    """Group consecutive chunks into task-sized blocks, adding a zero-based ``block_no`` and ``n_blocks``.

    A block holds at most ``block_rows`` rows plus one chunk, so a typical sequence fits in a single block.
    This reads ``rows`` twice.
    """
    chunked, chunk_cols = _with_chunk(rows, ordering.chunk)
    key_window = Window.partitionBy(*ordering.keys)
    row_offset = F.sum("count").over(key_window.orderBy(*chunk_cols)) - col("count")
    block_assignments = (
        chunked.groupBy(*ordering.keys, *chunk_cols)
        .count()
        .withColumn("block_no", floor(row_offset / block_rows))
        .withColumn("block_no", dense_rank().over(key_window.orderBy("block_no")) - 1)
        .withColumn("n_blocks", F.max("block_no").over(key_window) + 1)
        .filter("n_blocks > 1")
        .drop("count")
    )
    joined = chunked.join(
        materialize_as_parquet(block_assignments), [*ordering.keys, *chunk_cols], "left"
    )
    return joined.fillna({"block_no": 0, "n_blocks": 1}).drop(*chunk_cols)


def _is_last(window: WindowSpec) -> Column:
    return lead(lit(False), 1, True).over(window)


def _with_chunk(
    rows: DataFrame, chunk_exprs: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    columns = {
        f"_chunk{index}": expr(expression)
        for index, expression in enumerate(chunk_exprs)
    }
    return rows.withColumns(columns), list(columns)


def _union(dfs: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    return reduce(DataFrame.union, [df.select(*columns) for df in dfs])
