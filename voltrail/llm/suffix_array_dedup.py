"""Remove byte strings that occur earlier in the corpus, using a distributed merge sort of suffixes.

Sorting the suffix at every byte would shuffle a hundred times the corpus size. Equal windows have their anchor at the
same offset, so it is enough to sort the suffixes at the duplicate anchors found by :class:`DuplicateCandidateFilter`.
Each sort key is the suffix, truncated at the end of its last window, followed by the bytes that its windows cover
before the anchor.

Every shard sorts its suffixes and sends front-coded runs to their anchors' buckets, where loser trees merge them. With
many shards the merge takes several levels, which keeps runs long and bounds each task's fan-in. Keys are deduplicated
at every step. Finally, the longest common prefixes (LCPs) of each bucket's suffix array identify the equal windows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from voltrail.llm.batches import equal_value_slices, flat_bytes
from voltrail.llm.shards import Shard, Span, shard_documents, merge_spans
from voltrail.llm.sieve import DuplicateCandidateFilter, merge_consecutive_segments
from voltrail.llm.sorted_runs import (
    Run,
    common_prefix_lengths,
    front_code,
    merge_runs,
    sort_order,
)

# Tasks exchange two kinds of rows: a sorted run for a merge task, or a span to remove from a shard.
_MESSAGE_SCHEMA = "task long, run binary, start long, end long"
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {"task": pa.int64(), "run": pa.binary(), "start": pa.int64(), "end": pa.int64()}
)

# A suffix's target bucket and source location. Its windows cover the bytes in ``[anchor - before, anchor + after)``.
_LOCATION_DTYPE = np.dtype(
    [
        ("bucket", "<i4"),
        ("rank", "<i8"),
        ("shard", "<i4"),
        ("anchor", "<i4"),
        ("before", "<i2"),
        ("after", "<i2"),
    ]
)
_RUN_SUFFIXES = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 4 << 20,
    fan_in: int = 512,
    crowd: int = 4096,
) -> DataFrame:
    """Remove from ``text`` every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    All rows are returned. Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Substrings are matched against the original UTF-8 input, may overlap, and never cross document boundaries. ``kept``
    holds the remaining bytes, and ``text`` holds the same with partial characters dropped. Adds ``n_bytes``,
    ``n_removed`` and the maximal removed ``spans``. A null text stays null and has no bytes. Duplicate rows count as
    one document and get identical results; other rows that share an id are ordered by text, and null ids sort last.

    The remaining parameters only affect performance. A task merges runs from at most ``fan_in`` other tasks. For
    ``crowd``, see :class:`DuplicateCandidateFilter`.
    """
    if not 0 < min_bytes < 2**15 or fan_in < 2:
        raise ValueError("min_bytes must be from 1 to 32767, and fan_in at least 2.")
    corpus = shard_documents(docs, shard_bytes, break_ties=True)
    levels = next(levels for levels in count(1) if fan_in**levels >= corpus.n_shards)
    sort = _SuffixSort(
        min_bytes,
        max(1, min_bytes // 3),
        math.ceil(corpus.n_shards ** (1 / levels)),
        levels,
    )
    candidate_filter = DuplicateCandidateFilter(
        flat_bytes,
        sort.window,
        sort.anchor,
        within_documents=True,
        crowd=crowd,
        variety=crowd,
    )

    messages = candidate_filter.apply(corpus, sort.sort_shard, _MESSAGE_SCHEMA)
    for level in range(1, levels + 1):
        messages = _merge_level(messages, sort, level)
    spans = messages.selectExpr("task AS shard", "start", "end")
    return corpus.cut(
        spans, len, _remove_byte_spans, "n_bytes", "text binary, kept binary"
    )


def _merge_level(messages: DataFrame, sort: "_SuffixSort", level: int) -> DataFrame:
    return messages.groupBy("task").applyInArrow(
        lambda group: sort.merge(group, level), _MESSAGE_SCHEMA
    )


@dataclass(frozen=True)
class _SuffixSort:
    """Executor-side steps of the distributed suffix sort.

    Each level routes a suffix by replacing one more base-``radix`` digit of its task id with that of its bucket.
    """

    window: int
    anchor: int
    radix: int
    levels: int

    @property
    def reach(self) -> int:
        """Maximum number of bytes by which a window can start before its anchor."""
        return self.window - self.anchor

    def sort_shard(self, shard: Shard, batches: Iterator[np.ndarray]) -> pa.Table:
        data, offsets = flat_bytes(shard.texts)
        contexts = sliding_window_view(
            np.pad(data, (self.reach, self.window)), self.reach + self.window
        )
        messages = [_ARROW_MESSAGE_SCHEMA.empty_table()]
        for batch in batches:
            suffixes = merge_consecutive_segments(
                batch, self.window, batch["anchor"], batch["family"]
            )
            for segments in np.split(
                suffixes, range(_RUN_SUFFIXES, len(suffixes), _RUN_SUFFIXES)
            ):
                locations = self._places(shard, segments)
                keys = self._keys(contexts[locations["anchor"]], locations)
                order = sort_order(keys)
                keys, locations = keys[order], locations[order]
                is_duplicate = common_prefix_lengths(keys) == keys.shape[1]
                duplicates = segments[order[is_duplicate]]
                messages.append(
                    _span_messages(
                        shard.number,
                        *merge_spans(duplicates["start"], duplicates["end"], offsets)
                    )
                )
                messages.append(
                    self._run_messages(
                        keys[~is_duplicate],
                        locations[~is_duplicate],
                        shard.number,
                        level=0,
                    )
                )
        return pa.concat_tables(messages)

    def merge(self, incoming: pa.Table, level: int) -> pa.Table:
        passthrough = incoming.filter(incoming["run"].is_null())
        if len(passthrough) == len(incoming):
            return passthrough
        runs, locations = zip(
            *map(_deserialize_run, incoming["run"].drop_null().to_pylist())
        )
        keys, lcps, source_indices = merge_runs(runs, self.window + self.reach + 4)
        locations = np.concatenate(locations)[source_indices]

        is_new_key = lcps < keys.shape[1]
        corpus_order = np.lexsort(
            [locations["anchor"], locations["shard"], locations["rank"]]
        )
        is_duplicate = np.empty(len(keys), bool)
        is_duplicate[corpus_order] = _duplicate_mask(
            np.cumsum(is_new_key)[corpus_order]
        )
        duplicates = locations[is_duplicate]
        anchors = locations["anchor"][is_duplicate]
        removals = _span_messages(
            duplicates["shard"],
            anchors - duplicates["before"],
            anchors + duplicates["after"],
        )

        keys = keys[is_new_key]
        lcps = lcps[is_new_key]
        locations = locations[~is_duplicate]
        if level < self.levels:
            outgoing = self._run_messages(
                keys, locations, incoming["task"][0].as_py(), level
            )
        else:
            outgoing = self._repeated_windows(keys, lcps, locations)
        return pa.concat_tables([passthrough, removals, outgoing])

    def _places(self, shard: Shard, segments: np.ndarray) -> np.ndarray:
        locations = np.empty(len(segments), _LOCATION_DTYPE)
        locations["bucket"] = (segments["family"] >> 16) % self.radix**self.levels
        locations["rank"], locations["shard"] = (
            shard.ranks[segments["document"]],
            shard.number,
        )
        locations["anchor"] = anchors = segments["anchor"]
        locations["before"], locations["after"] = (
            anchors - segments["start"],
            segments["end"] - anchors,
        )
        return locations

    def _keys(self, contexts: np.ndarray, locations: np.ndarray) -> np.ndarray:
        """Build sort keys: the bytes from the anchor on, the preceding bytes reversed (both padded), and both lengths."""
        after = contexts[:, self.reach :] * (
            np.arange(self.window, dtype=np.int16) < locations["after"][:, None]
        )
        before = contexts[:, : self.reach][:, ::-1]
        before = before * (
            np.arange(self.reach, dtype=np.int16) < locations["before"][:, None]
        )
        return np.hstack(
            [
                after,
                before,
                np.column_stack([locations["after"], locations["before"]]).view(
                    np.uint8
                ),
            ]
        )

    def _run_messages(
        self, keys: np.ndarray, locations: np.ndarray, task: int, level: int
    ) -> pa.Table:
        stride = self.radix**level
        targets = (
            task
            + (
                locations["bucket"] // stride % self.radix - task // stride % self.radix
            ).astype(np.int64)
            * stride
        )
        order = np.argsort(targets, kind="stable")
        keys, locations, targets = keys[order], locations[order], targets[order]
        compressor = zstandard.ZstdCompressor(level=1)
        rows = [
            {
                "task": targets[part.start],
                "run": compressor.compress(
                    _serialize_run(front_code(keys[part]), locations[part])
                ),
            }
            for part in equal_value_slices(targets)
        ]
        return pa.Table.from_pylist(rows, _ARROW_MESSAGE_SCHEMA)

    def _repeated_windows(
        self, keys: np.ndarray, lcps: np.ndarray, locations: np.ndarray
    ) -> pa.Table:
        """Return the spans of windows that duplicate an earlier window.

        Two windows that start ``offset`` bytes before their anchors are equal if the forward and backward LCPs of
        their keys cover the whole window.
        """
        shares_anchor = (lcps >= self.anchor) | (np.roll(lcps, -1) >= self.anchor)
        keys = keys[shares_anchor]
        forward_lcps = lcps[shares_anchor]
        locations = locations[shares_anchor]
        backward_keys = np.hstack(
            [keys[:, : self.anchor], keys[:, self.window : self.window + self.reach]]
        )
        backward_order = sort_order(backward_keys)
        backward_lcps = common_prefix_lengths(backward_keys[backward_order])
        backward_ranks = np.argsort(backward_order)

        corpus_order = np.lexsort(
            [locations["anchor"], locations["shard"], locations["rank"]]
        )
        before = locations["before"][corpus_order]
        after = locations["after"][corpus_order]
        # All windows of a suffix contain its anchor, so the outermost duplicate windows bound a single span.
        min_offset = np.full(len(keys), self.reach)
        max_offset = np.full(len(keys), -1)
        for offset in range(self.reach + 1):
            candidates = corpus_order[
                (before >= offset) & (after >= self.window - offset)
            ]
            forward_groups = np.cumsum(forward_lcps < self.window - offset)[candidates]
            backward_groups = np.cumsum(backward_lcps < self.anchor + offset)[
                backward_ranks[candidates]
            ]
            duplicates = candidates[
                _duplicate_mask(forward_groups * (len(keys) + 1) + backward_groups)
            ]
            min_offset[duplicates], max_offset[duplicates] = (
                np.minimum(min_offset[duplicates], offset),
                offset,
            )
        has_duplicate = max_offset >= 0
        starts = locations["anchor"] - max_offset
        ends = locations["anchor"] - min_offset + self.window
        return _span_messages(
            locations["shard"][has_duplicate],
            starts[has_duplicate],
            ends[has_duplicate],
        )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.unique(values, return_index=True)[1]] = False
    return is_duplicate


def _span_messages(
    shards: np.ndarray | int, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    return pa.table(
        [np.full(len(starts), shards), pa.nulls(len(starts)), starts, ends],
        schema=_ARROW_MESSAGE_SCHEMA,
    )


def _serialize_run(run: Run, locations: np.ndarray) -> bytes:
    return b"".join(
        [
            len(locations).to_bytes(4, "little"),
            locations.tobytes(),
            run.shares.tobytes(),
            run.tails,
        ]
    )


def _deserialize_run(compressed: bytes) -> tuple[Run, np.ndarray]:
    payload = zstandard.decompress(compressed)
    locations = np.frombuffer(
        payload, _LOCATION_DTYPE, int.from_bytes(payload[:4], "little"), offset=4
    )
    lcps = np.frombuffer(
        payload, np.uint16, len(locations), offset=4 + locations.nbytes
    )
    return Run(lcps, payload[4 + locations.nbytes + lcps.nbytes :]), locations


def _remove_byte_spans(text: bytes, spans: list[Span]) -> tuple[bytes, bytes]:
    if not spans:
        return text, text
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    pieces = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    return "".join(
        piece.decode(errors="ignore") for piece in pieces
    ).encode(), b"".join(pieces)
