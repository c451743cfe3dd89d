"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.builders import make_dataframe
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_overlapping_documents,
    random_text,
    with_conflicting_columns,
)
from voltrail.llm.pigeonring import Ring, hamming_links
from voltrail.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_hamming_groups(
    nodes: set[int], max_distance: int
) -> dict[int, frozenset]:
    return reference_components(
        nodes,
        (
            (a, b)
            for a, b in combinations(nodes, 2)
            if (a ^ b).bit_count() <= max_distance
        ),
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    words = random_text(rng, 900).split()
    near_duplicates = [
        " ".join(words[:start] + words[start + 3 :]) for start in range(0, 900, 60)
    ]
    return [
        *generate_overlapping_documents(seed=2),
        *enumerate(
            [*near_duplicates, near_duplicates[0].upper(), random_text(rng, 20_000)], 1
        ),
    ]


def test_groups_match_brute_force(spark, rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_hamming_groups(
        {fingerprint for _, fingerprint in fingerprints}, 3
    )
    assert max(map(len, groups.values())) > 3
    expected = Counter(
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in fingerprints
                    if other_fp in groups[fp] and other_id is not None
                )
            ),
        )
        for doc_id, fp in fingerprints
    )
    result = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
        )
        == expected
    )

    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    min_id_by_group = {
        groups[fingerprint]: min_id for _, fingerprint, min_id in expected
    }
    assert Counter(
        (groups[reference_fingerprint(row.text)], row.doc_id)
        for row in deduplicated_rows
    ) == Counter(min_id_by_group.items())
    assert_conflicting_columns_preserved(deduplicated_rows)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_every_bit_difference_pattern_has_viable_chain(max_distance):
    ring = Ring(max_distance)
    patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in combinations(range(64), max_distance)
        ],
        np.uint64,
    )
    has_viable_chain = np.zeros(len(patterns), bool)
    for prefix_masks, equality_mask in ring.chains(agreed=0):
        prefix_distances = np.bitwise_count(
            patterns[:, None] & np.array(prefix_masks, np.uint64)
        )
        has_viable_chain |= (prefix_distances <= ring.budgets).all(axis=1) & (
            patterns & np.uint64(equality_mask) == 0
        )
    assert has_viable_chain.all()


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(3, 2048), (3, 12), (5, 2048)]
)
def test_hamming_links_connect_dense_cluster_without_emitting_all_pairs(
    spark, max_distance, bucket_rows
):
    rng = random.Random(max_distance)
    centroids = [rng.getrandbits(64) for _ in range(40)]
    nodes = {
        centroid
        ^ sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randrange(7)))
        for centroid in centroids * 6 + centroids[:1] * 250
    }
    signed_fingerprints_df = make_dataframe(
        spark,
        [((node + 2**63) % 2**64 - 2**63,) for node in nodes],
        "fingerprint bigint",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in hamming_links(
            signed_fingerprints_df, max_distance, bucket_rows
        ).collect()
    ]
    assert reference_components(nodes, edges) == reference_hamming_groups(
        nodes, max_distance
    )
    assert len(edges) < 10 * len(nodes)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
