"""Temporal joins implemented as sorted scans, so their cost does not grow with the number of matching pairs.

The ordering passed to these operators must have a single order column: a timestamp in milliseconds.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    inline,
    lit,
    struct,
)

from voltrail.functions.clock import EARLIEST_MS, floor_to
from voltrail.operators.ordering import Ordering, with_running_aggregates
from voltrail.storage import checkpoint


def join_as_of(
    left: DataFrame, right: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Add the latest non-null value of each of the right side's ``columns`` at or before each left row's timestamp.

    The timestamp of value ``x`` is returned as ``x_ms``. Left rows with a null timestamp match nothing.
    """
    (ts_col,) = ordering.order
    structs = [
        F.expr(
            f"IF({name} IS NULL, NULL, struct({ts_col} AS ms, {name} AS value)) AS {name}"
        )
        for name in columns
    ]
    probes = left.select(
        *ordering.keys,
        coalesce(ts_col, lit(EARLIEST_MS)).alias(ts_col),
        struct("*").alias("_left"),
    )
    merged = probes.unionByName(
        right.select(*ordering.keys, ts_col, *structs), allowMissingColumns=True
    )
    # On equal timestamps, left rows sort after right rows, unless their original timestamp is null.
    tiebreaker = F.expr(
        f"CASE WHEN _left IS NULL THEN 0 WHEN _left.{ts_col} IS NULL THEN -1 ELSE 1 END"
    )
    forward_filled = with_running_aggregates(
        checkpoint(merged).withColumn("_turn", tiebreaker),
        ordering.then_by("_turn"),
        {name: (F.max, col(name)) for name in columns},
    )
    output_exprs = [
        expr
        for name in columns
        for expr in (f"{name}.value AS {name}", f"{name}.ms AS {name}_ms")
    ]
    return forward_filled.filter("_turn != 0").selectExpr("_left.*", *output_exprs)


def join_within_intervals(
    df: DataFrame, intervals: DataFrame, ordering: Ordering
) -> DataFrame:
    """Join each row to the ``start_ms`` and ``end_ms`` of every interval for its key that contains its timestamp.

    Intervals are inclusive at both ends and must not overlap, except that one may start exactly when another ends.
    """
    (ts_col,) = ordering.order
    bounds = "struct(start_ms, end_ms)"
    # Emit each interval again 1 ms after its start, so a row on a shared boundary also matches the earlier interval.
    stack_expr = f"stack(2, start_ms, {bounds}, NULL, try_add(start_ms, 1), NULL, {bounds}) AS ({ts_col}, _started, _entered)"
    start_events = intervals.selectExpr(*ordering.keys, stack_expr).dropna(
        subset=[ts_col]
    )
    matched = join_as_of(df, start_events, ordering, ["_started", "_entered"])
    candidates = inline(array_distinct(array("_started", "_entered")))
    return matched.select(*df.columns, candidates).filter(col(ts_col) <= col("end_ms"))


def aggregate_forward_window(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    is_window_start: Column,
    window_ms: int,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each row at time ``t`` matching ``is_window_start``, aggregate its key's rows in ``[t, t + window_ms]``.

    ``df`` must have one row per key and timestamp. ``agg_funcs`` maps its columns to ``F.sum``, ``F.min`` or ``F.max``.
    Time is split into window-sized buckets, so every window is a suffix of one bucket plus a prefix of the next
    (van Herk, 1992). One forward and one backward scan cover all windows, and each scan is limited to one bucket.
    """
    bucket_ms = window_ms + 1
    values = ", ".join(agg_funcs)
    nulls = ", ".join("NULL" for _ in agg_funcs)
    stack_expr = f"""
        stack(3, 'tail', _bucket,           -{ts_col},          _wanted, {values},
                 'head', _bucket,           {ts_col},           false,   {values},
                 'head', _bucket + {bucket_ms}, {ts_col} + {window_ms}, nullif(_wanted, false), {nulls})
        AS (_side, _bucket, _place, _asks, {values})"""
    bucket_window = Window.partitionBy(*keys, "_side", "_bucket").orderBy(
        "_place", "_asks"
    )
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumns(
            {
                "_bucket": floor_to(ts_col, bucket_ms),
                "_wanted": coalesce(is_window_start, lit(False)),
            }
        )
        .selectExpr(*keys, ts_col, stack_expr)
        .filter("_asks IS NOT NULL")
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .filter("_asks")
        .groupBy(*keys, ts_col)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
    )
