"""Hamming-distance similarity search over fingerprints using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of ``m`` segments. If two fingerprints differ in at most ``t`` bits, some segment starts
a chain whose first ``n`` segments contain at most ``n * t / m`` differing bits, for every ``n``. Most segments of such
a chain therefore match exactly and serve as blocking keys for candidate generation. The per-prefix error budgets then
prune candidates before the full fingerprints are compared.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, broadcast, col, collect_list, struct

from voltrail.llm.batches import expand_counts, flatten_lists
from voltrail.llm.frames import get_shuffle_partitions
from voltrail.operators.graph import union_sets
from voltrail.storage import materialize_as_parquet

_BITS = 64
_BUCKET_KEYS = ["chain", "key"]


class Chain(NamedTuple):
    """A match pattern within the error budgets: bitmasks for the chain's prefixes and for the bits that must match."""

    prefixes: list[int]
    equal: int


class Ring:
    """Segments and error budgets for a distance. Distance 3 gives chains of 5 of 8 segments and 24 32-bit keys."""

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        self.n_segments = 2 * (max_distance + 1)
        self.budgets = [
            length * max_distance // self.n_segments
            for length in range(1, max_distance + 3)
        ]

    def chains(self, agreed: int) -> Iterator[Chain]:
        """Yield chains over the bits outside the ``agreed`` mask.

        Any pair within ``max_distance`` that matches on ``agreed`` satisfies at least one chain.
        """
        free_bits = [1 << bit for bit in range(_BITS) if not agreed >> bit & 1]
        segments = [
            sum(part)
            for part in np.array_split(np.array(free_bits, object), self.n_segments)
        ]
        for start in range(self.n_segments):
            chain = (segments[start:] + segments[:start])[: len(self.budgets)]
            for mismatches in combinations(range(len(chain)), self.budgets[-1]):
                if all(
                    count <= self.budgets[position]
                    for count, position in enumerate(mismatches, 1)
                ):
                    equal_mask = sum(
                        mask
                        for position, mask in enumerate(chain)
                        if position not in mismatches
                    )
                    yield Chain(list(accumulate(chain)), agreed | equal_mask)


def hamming_links(
    fingerprints: DataFrame, max_distance: int = 3, bucket_rows: int = 2048
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values within ``max_distance`` of each other.

    Each bucket emits a spanning forest instead of all matching pairs, which preserves the connected components exactly.
    Buckets with more than ``bucket_rows`` members are never collected: their members already match on the key bits, so
    the search recurses on them with a ring over the remaining bits. Recursion stops at the latest when too few bits
    remain for a bucket to have many distinct members.
    """
    ring = Ring(max_distance)
    pending = fingerprints.selectExpr("fingerprint", "0L AS agreed")
    agreed_masks, edge_dfs = [0], []
    while agreed_masks:
        agreed, chains = zip(
            *(
                (mask, chain)
                for mask in agreed_masks
                for chain in ring.chains(mask % 2**_BITS)
            )
        )
        equal_masks = np.array([chain.equal for chain in chains], np.uint64).view(
            np.int64
        )
        # The number of chains depends only on the distance and recursion depth, not on the data.
        chain_table = pa.table(
            {"agreed": agreed, "chain": range(len(chains)), "equal": equal_masks}
        )
        # The join fans out each row, so repartition even small inputs across all tasks.
        entries = (
            materialize_as_parquet(
                pending.repartition(
                    get_shuffle_partitions(pending), "fingerprint"
                ).distinct()
            )
            .join(
                broadcast(pending.sparkSession.createDataFrame(chain_table)), "agreed"
            )
            .selectExpr("chain", "fingerprint & equal AS key", "fingerprint", "equal")
            # Joining on this struct but grouping by its two fields lets AQE split skewed joins.
            .withColumn("bucket", struct(*_BUCKET_KEYS))
        )
        bucket_sizes = (
            entries.filter(_BITS - bit_count("equal") > ring.n_segments)
            .groupBy(_BUCKET_KEYS)
            .count()
        )
        oversized = materialize_as_parquet(
            bucket_sizes.filter(col("count") > bucket_rows).select(
                struct(*_BUCKET_KEYS).alias("bucket")
            )
        )
        edge_dfs.append(
            _link_buckets(entries.join(oversized, "bucket", "left_anti"), ring, chains)
        )
        pending = entries.join(oversized, "bucket", "left_semi").selectExpr(
            "fingerprint", "equal AS agreed"
        )
        agreed_masks = sorted(
            {
                int(equal_masks[row.chain])
                for row in oversized.select("bucket.chain").distinct().collect()
            }
        )
    return reduce(DataFrame.union, edge_dfs)


def _link_buckets(
    entries: DataFrame, ring: Ring, chains: tuple[Chain, ...]
) -> DataFrame:
    prefixes = np.array([chain.prefixes for chain in chains], np.uint64).T

    def find_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        members, offsets = flatten_lists(batch["members"])
        bucket_idx, positions = expand_counts(np.diff(offsets))
        chain_idx = batch["chain"].to_numpy()[bucket_idx]
        nodes, node_idx = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        right_idx = np.arange(len(members))
        for lag in range(1, positions.max(initial=0) + 1):
            right_idx = right_idx[positions[right_idx] >= lag]
            candidates = right_idx
            diff_bits = (members[right_idx] ^ members[right_idx - lag]).view(np.uint64)
            for prefix, budget in zip(prefixes[::-1], ring.budgets[::-1]):
                within_budget = (
                    np.bitwise_count(diff_bits & prefix[chain_idx[candidates]])
                    <= budget
                )
                candidates = candidates[within_budget]
                diff_bits = diff_bits[within_budget]
            matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
            union_sets(roots, node_idx[matches], node_idx[matches - lag])
        has_parent = roots != np.arange(len(nodes))
        return pa.record_batch({"a": nodes[roots[has_parent]], "b": nodes[has_parent]})

    buckets = (
        entries.groupBy(_BUCKET_KEYS)
        .agg(collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )
    return buckets.mapInArrow(
        lambda batches: map(find_edges, batches), "a long, b long"
    ).distinct()
