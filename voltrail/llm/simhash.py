"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from voltrail.llm.batches import map_texts
from voltrail.llm.frames import document_key, restore_row, pack_row
from voltrail.llm.pigeonring import hamming_links
from voltrail.operators.graph import connected_components
from voltrail.operators.lookup import join_summary
from voltrail.storage import materialize_as_parquet


def simhash(shingle_words: int = 3) -> Column:
    """Compute the SimHash of ``text``: the bits set in more than half of its shingles' XXH64 hashes (seed 42).

    Text is split on ASCII whitespace, with A to Z lowercased. The words of a shingle are joined by spaces, and shingles
    are weighted by frequency. A text shorter than ``shingle_words`` is a single shingle; a null or blank text has
    fingerprint 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), np.int64)
        )

    return map_texts(hash_batch, "long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Assign every row to a near-duplicate group, returning only ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all of its ids are null.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group: the one with the smallest id, nulls last."""
    duplicates = (
        _with_group_representative(docs, shingle_words, max_distance)
        .filter("document != first")
        .select("document")
    )
    keyed = docs.select(pack_row(), document_key().alias("document"))
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        # Deduplicate repeated rows map-side first so that they cannot skew the join.
        keyed = keyed.dropDuplicates(["document"])
        duplicates = duplicates.distinct()
    return restore_row(
        keyed.join(materialize_as_parquet(duplicates), "document", "left_anti")
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key and fingerprint, with the smallest key in its group as ``first``.

    Equal fingerprints are collapsed into one node before the search, so exact duplicates add no search cost.
    """
    rows = materialize_as_parquet(
        docs.select(
            document_key().alias("document"),
            simhash(shingle_words).alias("fingerprint"),
        )
    )
    nodes = materialize_as_parquet(
        rows.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    components = connected_components(hamming_links(nodes, max_distance)).toDF(
        "fingerprint", "component"
    )
    members = materialize_as_parquet(
        nodes.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    representatives = members.groupBy("component").agg(F.min("document").alias("first"))
    return rows.join(
        join_summary(members.drop("document"), representatives, ["component"]),
        "fingerprint",
    )
