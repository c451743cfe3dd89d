"""Filter a corpus down to candidate duplicate windows, with no false negatives.

A window's *anchor* is its minimizer: the fixed-length substring with the lowest hash (winnowing; Schleimer, Wilkerson
and Aiken, 2003). Equal windows have equal anchors, and a *segment* of consecutive windows shares one anchor. Counting
a small number of fingerprints is therefore enough to rule out most of the corpus as unique.

A second pass refines the remaining candidates. Short anchors often repeat by chance, so each window is fingerprinted
by its anchor plus half of its other symbols. If the anchor is a hot key (*crowded*), as in very common boilerplate,
the whole window is fingerprinted instead to avoid skew. Hashes are only used for routing: a collision adds work but
never changes the result.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, when

from voltrail.llm.batches import expand_counts
from voltrail.llm.shards import Shard, ShardedCorpus

# A segment covers all windows within ``[start, end)``. Equal windows have the same ``family``, and their ``anchor`` at
# the same offset. They also have the same ``home``: the first block of symbols, across all shards, that contains their
# fingerprint. The segments of one repeated passage therefore mostly share a home. For a window split from a segment
# with a hot anchor, ``crowded_anchor`` holds that anchor's fingerprint; otherwise it is 0.
_INT_FIELDS = (
    "document",
    "document_start",
    "start",
    "end",
    "anchor",
    "fingerprint",
    "family",
    "home",
    "crowded_anchor",
)
SEGMENT_DTYPE = np.dtype(
    [*((name, np.int64) for name in _INT_FIELDS), ("is_marked", bool)], align=True
)

_HOME_SYMBOLS = 128
_CHUNK_WINDOWS = 1 << 15
_BATCH_SEGMENTS = 1 << 18
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class DuplicateCandidateFilter:
    """Two-pass filter that finds candidate duplicate windows.

    Attributes:
        symbols: Maps an array of texts to their concatenated integer symbols and the boundary offsets of each text.
        window: Window length in symbols.
        anchor: Anchor length in symbols. Shorter anchors are fewer in number, but repeat more often by chance.
        within_documents: Whether to count duplicates within a single document.
        crowd: Minimum number of occurrences for an anchor to be treated as hot.
        variety: Approximate number of distinct segments a hot anchor must also have. One in ``variety`` segments is
            sampled by hash (``is_marked``), so an anchor with no sampled segment is unlikely to have many more.
    """

    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    window: int
    anchor: int
    within_documents: bool
    crowd: int
    variety: int = 1

    def apply(
        self,
        corpus: ShardedCorpus,
        process_shard: Callable[[Shard, Iterator[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``process_shard`` with each shard and its candidate segments, in order and in bounded batches."""

        def count_anchors(rows: pa.Table) -> pa.Table:
            shard = Shard(rows)
            return self._census(
                shard, (segments for segments, _ in self._chunks(shard)), "is_marked"
            )

        def count_refined_fingerprints(
            rows: pa.Table, duplicates: pa.Table
        ) -> pa.Table:
            shard = Shard(rows)
            anchors = _ShardDuplicates(duplicates)
            chunks = self._chunks(shard)
            subsegments = (
                self._split(anchors.among(chunk), hashes, anchors.crowded)
                for chunk, hashes in chunks
            )
            return self._census(shard, subsegments, "crowded_anchor")

        def process_candidates(rows: pa.Table, duplicates: pa.Table) -> pa.Table:
            shard = Shard(rows)
            lookup = _ShardDuplicates(duplicates)
            subsegments = (
                self._split(chunk, hashes, lookup.crowded)
                for chunk, hashes in self._chunks(shard)
            )
            return process_shard(shard, _batch_chunks(map(lookup.among, subsegments)))

        def apply_cogrouped(
            duplicates: DataFrame, func: Callable, result_schema: str
        ) -> DataFrame:
            grouped = duplicates.select(
                "shard", "fingerprint", "home", "crowded_anchor"
            ).groupBy("shard")
            return corpus.by_shard().cogroup(grouped).applyInArrow(func, result_schema)

        count_schema = "fingerprint long, place long, copies int"
        anchors = _find_duplicate_fingerprints(
            corpus.by_shard().applyInArrow(
                count_anchors, f"{count_schema}, is_marked boolean"
            )
        )
        is_hot = F.max("is_marked").over(Window.partitionBy("fingerprint")) & (
            col("copies") >= self.crowd
        )
        hot_anchor = when(is_hot, col("fingerprint")).otherwise(0)
        anchors = anchors.withColumns({"crowded_anchor": hot_anchor, "home": lit(0)})
        return apply_cogrouped(
            _find_duplicate_fingerprints(
                apply_cogrouped(
                    anchors,
                    count_refined_fingerprints,
                    f"{count_schema}, crowded_anchor long",
                )
            ),
            process_candidates,
            schema,
        )

    def _census(
        self, shard: Shard, chunks: Iterable[np.ndarray], max_field: str
    ) -> pa.Table:
        """Aggregate per batch and fingerprint: first location, occurrence count and the maximum of ``max_field``."""
        batch_counts = []
        for segments in _batch_chunks(chunks):
            order = np.argsort(segments["fingerprint"], kind="stable")
            is_first = _change_mask(segments["fingerprint"][order]) | _change_mask(
                segments["crowded_anchor"][order]
            )
            is_counted = (
                is_first
                | _change_mask(segments["document"][order])
                | self.within_documents
            )
            group_starts = np.flatnonzero(is_first)
            columns = {
                "fingerprint": segments["fingerprint"][order[group_starts]],
                "place": shard.number << 32
                | segments["anchor"][order[group_starts]] // _HOME_SYMBOLS,
                "copies": np.add.reduceat(is_counted, group_starts, dtype=np.int32),
                max_field: np.maximum.reduceat(
                    segments[max_field][order], group_starts
                ),
            }
            batch_counts.append(pa.table(columns))
        return pa.concat_tables(batch_counts)

    def _chunks(self, shard: Shard) -> Iterator[tuple[np.ndarray, "_RangeHashes"]]:
        """Yield a shard's segments in chunks, each with the range hashes of its symbols."""
        symbols, offsets = self.symbols(shard.texts)
        hashes = _RangeHashes(symbols, _CHUNK_WINDOWS + self.window - 1)
        # Positions where windows start or stop fitting within a single document.
        boundaries = np.union1d(offsets, offsets - self.window + 1)
        for base in range(0, len(symbols) - self.window + 1, _CHUNK_WINDOWS):
            hashes.move_to(base)
            anchors = _minimizer_indices(
                hashes.of_all(self.anchor), self.window - self.anchor + 1
            )
            is_start = np.append(True, anchors[1:] != anchors[:-1])
            is_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))
                ]
                - base
            ] = True
            start_indices = np.flatnonzero(is_start)

            segments = np.zeros(len(start_indices), SEGMENT_DTYPE)
            segments["start"] = start = base + start_indices
            segments["end"] = end = (
                start + np.diff(start_indices, append=len(anchors)) - 1 + self.window
            )
            segments["anchor"] = anchor = base + anchors[start_indices].astype(np.int64)
            segments["document"] = document = (
                np.searchsorted(offsets, start, "right") - 1
            )
            segments["document_start"] = offsets[document]
            segments["fingerprint"] = hashes.of(anchor, anchor + self.anchor)
            segments["is_marked"] = (hashes.of(start, end) >> 32) % self.variety == 0
            yield segments.compress(end <= offsets[document + 1]), hashes

    def _split(
        self, segments: np.ndarray, hashes: "_RangeHashes", hot_anchors: np.ndarray
    ) -> np.ndarray:
        """Split segments and recompute their fingerprints for the second pass.

        A segment with a hot anchor is split into individual windows. Any other is split into at most two parts: the
        windows that extend further before the anchor than after it, and the rest.
        """
        lookback = (self.window - self.anchor + 1) // 2
        is_hot = _isin_sorted(segments["fingerprint"], hot_anchors)
        start = segments["start"]
        stop = segments["end"] - self.window + 1
        split_at = segments["anchor"] - lookback + 1
        parent, part_index = expand_counts(
            np.where(is_hot, stop - start, 1 + ((start < split_at) & (split_at < stop)))
        )
        subsegments = segments.take(parent)
        is_hot = is_hot[parent]
        split_at = split_at[parent]
        stop = stop[parent]

        subsegments["start"] = start = np.where(
            is_hot | (part_index == 0), subsegments["start"] + part_index, split_at
        )
        conditions = [is_hot, start < split_at]
        subsegments["end"] = (
            np.select(conditions, [start + 1, np.minimum(split_at, stop)], stop)
            + self.window
            - 1
        )
        fingerprint = hashes.of(
            np.select(conditions, [start, split_at - 1], subsegments["anchor"]),
            np.select(
                conditions,
                [subsegments["end"], subsegments["anchor"] + self.anchor],
                split_at + self.window,
            ),
        )
        subsegments["crowded_anchor"] = is_hot * subsegments["fingerprint"]
        subsegments["family"] = np.where(
            is_hot, fingerprint, subsegments["fingerprint"]
        )
        subsegments["anchor"] = np.where(is_hot, start, subsegments["anchor"])
        subsegments["fingerprint"] = fingerprint
        return subsegments


def merge_consecutive_segments(
    segments: np.ndarray, window: int, *group_keys: np.ndarray
) -> np.ndarray:
    """Merge adjacent segments whose windows are consecutive and whose document and ``group_keys`` all match."""
    is_start = segments["start"] != np.roll(segments["end"], 1) - window + 1
    for key in (segments["document"], *group_keys):
        is_start |= _change_mask(key)
    merged = segments.compress(is_start)
    merged["end"] = segments["end"][np.roll(is_start, -1)]
    return merged


def _find_duplicate_fingerprints(counts: DataFrame) -> DataFrame:
    """Return rows with a duplicate fingerprint, with its first location (``home``) and total count (``copies``).

    The input is pre-aggregated, so each fingerprint has roughly one row per shard.
    """
    by_fingerprint = Window.partitionBy("fingerprint")
    totals = {
        "home": F.min("place").over(by_fingerprint),
        "copies": F.sum("copies").over(by_fingerprint),
    }
    return counts.withColumns({"shard": shiftright("place", 32), **totals}).filter(
        "copies > 1"
    )


class _ShardDuplicates:
    """Lookup of the duplicate fingerprints and hot anchors that a counting pass found for one shard."""

    def __init__(self, duplicates: pa.Table):
        sorted_rows = duplicates.sort_by("fingerprint")
        self._fingerprints = sorted_rows["fingerprint"].to_numpy()
        self._homes = sorted_rows["home"].to_numpy()
        self.crowded = np.setdiff1d(
            duplicates["crowded_anchor"].unique().to_numpy(), [0]
        )

    def among(self, segments: np.ndarray) -> np.ndarray:
        """Return the segments that have a duplicate fingerprint, with ``home`` populated."""
        segments = segments.compress(
            _isin_sorted(segments["fingerprint"], self._fingerprints)
        )
        segments["home"] = self._homes[
            np.searchsorted(self._fingerprints, segments["fingerprint"])
        ]
        return segments


class _RangeHashes:
    """Computes a nonzero polynomial hash of any range within a chunk of symbols in constant time."""

    def __init__(self, symbols: np.ndarray, chunk_length: int):
        self._symbols = symbols
        length = min(len(symbols), chunk_length)
        self._powers = np.cumprod(np.full(length, _HASH_MULTIPLIER, np.uint64))
        self._inverses = np.cumprod(
            np.full(length, pow(_HASH_MULTIPLIER, -1, 2**64), np.uint64)
        ) * np.uint64(_HASH_MULTIPLIER)

    def move_to(self, base: int) -> None:
        chunk = self._symbols[base : base + len(self._powers)]
        self._base, self._sums = base, np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * self._powers[: len(chunk)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        starts = starts - self._base
        ends = ends - self._base
        return ((self._sums[ends] - self._sums[starts]) * self._inverses[starts]).view(
            np.int64
        ) | 1

    def of_all(self, length: int) -> np.ndarray:
        return (self._sums[length:] - self._sums[:-length]) * self._inverses[
            : len(self._sums) - length
        ]


def _minimizer_indices(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


def _batch_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate chunks into batches of bounded size. The last batch may be empty."""
    pending, size = [], 0
    for chunk in chunks:
        pending.append(chunk)
        size += len(chunk)
        if size >= _BATCH_SEGMENTS:
            yield np.concatenate(pending)
            pending, size = [], 0
    yield np.concatenate([*pending, np.empty(0, SEGMENT_DTYPE)])


def _change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always True."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
