"""Boilerplate removal: drop lines that appear on many distinct sites.

Raw line frequency is a poor signal because a single site may repeat a line, so distinct sites are counted instead. A
HyperLogLog sketch per line estimates that count in constant space, and only lines whose estimate is too close to the
threshold to be reliable are counted exactly. Uses only built-in Spark functions.
"""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    md5,
    posexplode,
    split,
    unhex,
    when,
    xxhash64,
)

from voltrail.llm.frames import document_key, restore_row, pack_row
from voltrail.storage import materialize_as_parquet

# Estimates within this many standard errors of the threshold fall back to an exact count.
_MAX_STANDARD_ERRORS = 8


def remove_boilerplate_lines(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    sketch_bits: int = 10,
) -> DataFrame:
    """Return all rows, removing lines from ``text`` that appear on at least ``min_sites`` distinct sites.

    Lines are split on line feeds and matched exactly. Blank lines are always kept, and null sites are not counted.
    Adds ``n_lines`` and ``n_removed``. A null text stays null and has zero lines; a text with all lines removed
    becomes empty. With ``keep_first``, each line is kept in the lowest-id document that contains it (nulls last), so
    widely syndicated articles are not lost entirely. Duplicate rows get identical results.
    """
    # Compute the key in a separate select. In the same select as the explode, Spark would rehash the text per line.
    site_hash = when(col(site).isNotNull(), xxhash64(site))
    lines = materialize_as_parquet(
        docs.select(document_key().alias("document"), site_hash.alias("site"), "text")
        .select(
            "document", "site", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(col("line").rlike(r"\S"))
        .withColumn("line", unhex(md5("line")))
    )
    lines_to_remove = lines.join(
        materialize_as_parquet(find_boilerplate_lines(lines, min_sites, sketch_bits)),
        "line",
    )
    if keep_first:
        first_docs = materialize_as_parquet(
            _group_by_line(lines_to_remove).agg(
                F.min("document").alias("first_document")
            )
        )
        lines_to_remove = lines.join(first_docs, "line").filter(
            "document != first_document"
        )
    # Rebalance to drop the aggregate's partitioning, so AQE can split skew from duplicate rows in the join below.
    removed_by_doc = (
        lines_to_remove.groupBy("document")
        .agg(collect_set("line_no").alias("removed"))
        .hint("rebalance")
    )

    kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), line_no -> lines[line_no])"
    return restore_row(
        docs.select(pack_row(), document_key().alias("document"))
        .join(removed_by_doc, "document", "left")
        .withColumn("lines", split("row.text", "\n")),
        text=expr(
            f"if(removed IS NULL, row.text, array_join({kept_lines_sql}, '\\n'))"
        ),
        n_lines=expr("coalesce(array_size(lines), 0L)"),
        n_removed=expr("coalesce(array_size(removed), 0L)"),
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return each ``line`` with at least ``min_sites`` distinct ``site`` values. Scans ``lines`` twice."""
    margin = 1 + _MAX_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimates = materialize_as_parquet(
        lines.groupBy("line")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites"))
        .filter(col("n_sites") >= math.floor(min_sites / margin))
    )
    is_above_margin = col("n_sites") > min_sites * margin
    confirmed = (
        _group_by_line(
            lines.join(estimates.filter(~is_above_margin), "line", "left_semi")
        )
        .agg(count_distinct("site").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    return estimates.filter(is_above_margin).union(confirmed).select("line")


def _group_by_line(joined: DataFrame) -> GroupedData:
    """Rebalance and group by ``line``. AQE only splits a skewed join if nothing downstream needs its partitioning."""
    return joined.hint("rebalance").groupBy("line")
