"""Connected components and neighbour counts for nodes linked by shared set membership."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from voltrail.storage import materialize_as_parquet


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return ``(node, component)`` for edges ``(a, b)`` without self-loops. Each component's label is one of its nodes.

    Each iteration relabels every node with its lowest-hash neighbour. This merges a constant fraction of the nodes
    regardless of topology, so even long chains converge in O(log n) iterations (randomised
    contraction; Bögeholz, Brand and Todor, 2020). Before relabelling, each task runs a local union-find on batches
    of about ``edges_per_task`` edges, so an iteration with at most that many edges is the last. All join inputs are
    materialised, so adaptive query execution can split the skewed partitions of high-degree nodes.
    """
    label_mappings = []
    for seed in count():
        edges = materialize_as_parquet(edges)
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        stars = materialize_as_parquet(
            _build_local_stars(edges.coalesce(n_tasks), seed, edges_per_task)
        )
        label_mappings.append(materialize_as_parquet(_min_rank_neighbours(stars, seed)))
        if n_tasks == 1:
            break
        edges = _contract_edges(stars, label_mappings[-1])

    # A label missing from the next iteration had no remaining edges, so its component is final.
    components = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        final_labels = components.toDF("component", "_final")
        components = label_mapping.join(final_labels, "component", "left").select(
            "node", coalesce("_final", "component").alias("component")
        )
    return components


def neighbour_counts(memberships: DataFrame) -> DataFrame:
    """``(node, n_neighbours)``: how many other nodes share a set with each, from ``(set_id, set_size, node)``.

    Sets are not expanded into pairs. A node counts its largest set by its size, and adds what its other sets hold
    beyond that. Those are united as bitmaps, in which nodes with the same largest set sit side by side, 64 to a word,
    and only once for all nodes that have the same sets. ``memberships`` is read more than once.
    """
    # Two independent hashes fingerprint a node's sets without collecting them. A window partition holds at most one set.
    signature = struct(
        *(
            bit_xor(xxhash64(lit(seed), "set_id")).alias(f"hash{seed}")
            for seed in range(2)
        )
    )
    bit_index = (
        row_number().over(Window.partitionBy("largest.set_id").orderBy("node")) - 1
    )
    nodes = materialize_as_parquet(
        memberships.groupBy("node")
        .agg(
            F.max(struct("set_size", "set_id")).alias("largest"),
            signature.alias("signature"),
        )
        .withColumn("place", bit_index)
    )
    word = expr("struct(largest.set_id, place DIV 64) AS word")
    bits = expr("bit_or(shiftleft(1L, place % 64))")
    bitmaps = (
        memberships.join(nodes, "node").groupBy("set_id", word).agg(bits.alias("bits"))
    )
    representatives = nodes.groupBy(
        "signature", col("largest.set_id").alias("largest_id")
    ).agg(F.min("node").alias("node"))
    extra_neighbour_counts = (
        memberships.join(representatives, "node")
        .where("set_id != largest_id")
        .join(bitmaps, "set_id")
        .groupBy("signature", "largest_id", "word")
        .agg(bit_or("bits").alias("bits"))
        .join(
            bitmaps.toDF("largest_id", "word", "counted"),
            ["largest_id", "word"],
            "left",
        )
        .groupBy("signature")
        .agg(expr("sum(bit_count(bits & ~nvl(counted, 0))) AS n_more"))
    )
    joined = nodes.join(extra_neighbour_counts.hint("rebalance"), "signature", "left")
    return joined.selectExpr(
        "node", "largest.set_size - 1 + nvl(n_more, 0) AS n_neighbours"
    )


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each pair ``a[i], b[i]`` in place. Invariant: ``roots`` maps each node to its set's minimum."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _node_rank(endpoint: str, seed: int) -> Column:
    return xxhash64(lit(seed), endpoint)


def _build_local_stars(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    """Replace each bounded batch of edges with equivalent star graphs rooted at the lowest-ranked nodes (union-find)."""

    def coalesce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield pd.concat(buffer)
                buffer = []
        if buffer:
            yield pd.concat(buffer)

    def build_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in coalesce_batches(batches):
            endpoints = pd.concat(
                [batch.set_index(f"rank_{side}")[side] for side in ("a", "b")]
            )
            nodes = pd.Index(endpoints.drop_duplicates().sort_index())
            roots = np.arange(len(nodes))
            union_sets(
                roots, nodes.get_indexer(batch["a"]), nodes.get_indexer(batch["b"])
            )
            yield pd.DataFrame({"a": nodes[roots], "b": nodes})[
                roots != np.arange(len(nodes))
            ]

    ranked = edges.withColumns(
        {"rank_a": _node_rank("a", seed), "rank_b": _node_rank("b", seed)}
    )
    return ranked.mapInPandas(build_stars, edges.schema)


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(_node_rank(side, seed).alias("rank"), col(side).alias("name"))
        for side in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("component"))


def _contract_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(label_mapping.toDF("a", "new_a"), "a").join(
        label_mapping.toDF("b", "new_b"), "b"
    )
    remaining_edges = relabelled.where("new_a != new_b")
    return remaining_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
