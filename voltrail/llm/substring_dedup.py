"""Remove word sequences that occur in an earlier document, using matching statistics on suffix automata.

Matching every document against an automaton for every part of the corpus would take quadratic time. Instead,
:class:`DuplicateCandidateFilter` first finds candidate passages, and those that could match each other are routed to
the same *reference shard*. A suffix automaton is built for each reference shard and sent to the tasks that match its
passages.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod, struct, xxhash64

from voltrail.llm.batches import equal_value_slices, flat_bytes
from voltrail.llm.shards import Shard, Span, shard_documents
from voltrail.llm.sieve import DuplicateCandidateFilter, merge_consecutive_segments
from voltrail.llm.suffix_automaton import SuffixAutomaton
from voltrail.storage import materialize_as_parquet, shuffles_freed

_PASSAGE_SCHEMA = (
    "shard long, rank long, start long, n_words long, home long, passage binary"
)
_MAX_PASSAGE_LENGTH = 2048
_HASH_MULTIPLIER = np.uint64(0xFF51AFD7ED558CCD)

# Besides its text, a word adds at most two states and three transitions to a serialized automaton.
_MAX_BYTES_PER_WORD = 100


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 13,
    shard_bytes: int = 4 << 20,
    automaton_words: int = 150_000,
    max_broadcast_bytes: int = 128 << 20,
    crowd: int = 1024,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also occurs under a smaller ``doc_id``.

    All rows are returned. Words are split on ASCII whitespace and compared exactly, against the original input rather
    than the deduplicated text. A word is removed together with its trailing whitespace. Adds ``n_words``, ``n_removed``
    and the maximal removed ``spans``, as word offsets. A null text stays null and has no words. Rows that share an id
    are not deduplicated against each other, and null ids sort last.

    The remaining parameters only affect performance. ``automaton_words`` is the approximate maximum number of words per
    automaton. The automata are broadcast if their total size cannot exceed ``max_broadcast_bytes``; otherwise each is
    sent only to the tasks that need it. For ``crowd``, see :class:`DuplicateCandidateFilter`.
    """
    corpus = shard_documents(docs, shard_bytes, break_ties=False)
    candidate_filter = DuplicateCandidateFilter(
        _word_hashes,
        min_words,
        anchor=max(1, min_words // 2),
        within_documents=False,
        crowd=crowd,
    )

    def extract_passages(shard: Shard, batches: Iterator[np.ndarray]) -> pa.Table:
        return pa.concat_tables(
            _build_passages(shard, segments, min_words) for segments in batches
        )

    with shuffles_freed(docs.sparkSession):
        passages = materialize_as_parquet(
            candidate_filter.apply(corpus, extract_passages, _PASSAGE_SCHEMA)
        )
    n_words, n_bytes = passages.selectExpr(
        "nvl(sum(n_words), 0)", "nvl(sum(length(passage)), 0)"
    ).first()
    n_references = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_words / automaton_words),
    )
    passages = passages.withColumn(
        "reference", pmod(xxhash64("home"), lit(n_references))
    )

    can_broadcast = n_bytes + _MAX_BYTES_PER_WORD * n_words <= max_broadcast_bytes
    automata = _build_automata(passages, automaton_words).hint(
        "broadcast" if can_broadcast else "merge"
    )
    spans = _match_passages(passages, automata, min_words)
    return corpus.cut(
        spans,
        lambda text: len(text.split()),
        _remove_word_spans,
        "n_words",
        "text binary",
    )


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in a buffer of concatenated texts."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.append(in_word & np.roll(in_word, 1), False)
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash per word and the boundary offsets of each text, in words.

    Hashing is vectorized for words that fit in two 64-bit integers, as nearly all do. The rest are hashed one by one.
    """
    data, offsets = flat_bytes(texts)
    starts, ends = _word_bounds(data, offsets)
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    unused_bits = (64 - 8 * np.minimum(ends - starts, 8)).astype(np.uint64)
    hashes = (ends - starts).astype(np.uint64)
    for block_starts in (starts, np.maximum(starts, ends - 8)):
        hashes = (
            hashes ^ uint64_view[block_starts] << unused_bits >> unused_bits
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    long_idx = np.flatnonzero(ends - starts > 16)
    hashes[long_idx] = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts[long_idx], ends[long_idx])
    ]
    return hashes, np.searchsorted(starts, offsets)


def _build_passages(shard: Shard, segments: np.ndarray, min_words: int) -> pa.Table:
    """Merge consecutive segments with the same ``home`` into passages, to avoid repeating text for each anchor."""
    merged = merge_consecutive_segments(
        segments, min_words, segments["home"], segments["start"] // _MAX_PASSAGE_LENGTH
    )
    passages = []
    for rows in equal_value_slices(merged["document"]):
        document, base = merged[rows.start][["document", "document_start"]].tolist()
        words = shard.texts[document].as_py().split()
        bounds = zip(
            (merged["start"][rows] - base).tolist(),
            (merged["end"][rows] - base).tolist(),
        )
        passages += [b" ".join(words[start:end]) for start, end in bounds]
    return pa.table(
        {
            "shard": np.full(len(merged), shard.number),
            "rank": shard.ranks[merged["document"]],
            "start": merged["start"],
            "n_words": merged["end"] - merged["start"],
            "home": merged["home"],
            "passage": pa.array(passages, pa.binary()),
        }
    )


def _build_automata(passages: DataFrame, automaton_words: int) -> DataFrame:
    """Build an automaton from each reference shard's distinct passages, or several if they exceed the word limit."""

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for reference, group in groupby(rows, lambda row: row["reference"]):
            for automaton in _iter_automata(group, automaton_words):
                yield pa.record_batch(
                    {"reference": [reference], "automaton": [automaton.to_bytes()]}
                )

    distinct_passages = passages.groupBy("reference", "passage").agg(
        F.min("rank").alias("rank")
    )
    sorted_passages = distinct_passages.repartition("reference").sortWithinPartitions(
        "reference", "rank"
    )
    return sorted_passages.mapInArrow(
        build_partition, "reference long, automaton binary"
    )


def _iter_automata(
    rows: Iterator[dict], automaton_words: int
) -> Iterator[SuffixAutomaton]:
    automaton, n_words = SuffixAutomaton(), 0
    for row in rows:
        if n_words >= automaton_words:
            yield automaton
            automaton, n_words = SuffixAutomaton(), 0
        words = row["passage"].split()
        automaton.add(words, row["rank"])
        n_words += len(words)
    yield automaton


def _match_passages(
    passages: DataFrame, automata: DataFrame, min_words: int
) -> DataFrame:
    """Return the spans of all maximal matches of at least ``min_words`` words.

    Passages are joined to automata in bounded bundles, so a skewed reference shard can be spread across many tasks.
    """

    def bundle_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
        starts = [
            rows.start for rows in equal_value_slices(batch["reference"].to_numpy())
        ]
        bundles = pa.ListArray.from_arrays([*starts, len(batch)], batch["located"])
        return pa.record_batch(
            {"reference": batch["reference"].take(starts), "bundle": bundles}
        )

    def match_bundle(automaton: SuffixAutomaton, bundle: list[dict]) -> pa.RecordBatch:
        matches = []
        for row in bundle:
            lengths = automaton.matching_statistics(
                row["passage"].split(), before=row["rank"]
            )
            for end, (length, next_length) in enumerate(
                zip(lengths, [*lengths[1:], 0]), row["start"] + 1
            ):
                if next_length <= length >= min_words:
                    matches.append((row["shard"], end - length, end))
        return pa.record_batch(
            list(np.array(matches, np.int64).reshape(-1, 3).T),
            ["shard", "start", "end"],
        )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deserialize = lru_cache(maxsize=1)(SuffixAutomaton.from_bytes)
        for batch in batches:
            for automaton, bundle in zip(batch["automaton"], batch["bundle"]):
                yield match_bundle(deserialize(automaton.as_py()), bundle.as_py())

    packed = passages.select(
        "reference", struct("shard", "rank", "start", "passage").alias("located")
    )
    bundles = (
        packed.hint("rebalance", "reference")
        .sortWithinPartitions("reference")
        .mapInArrow(
            lambda batches: map(bundle_passages, batches),
            packed.select("reference", array("located")).schema,
        )
        .toDF("reference", "bundle")
    )
    return bundles.join(automata, "reference").mapInArrow(
        match_partition, "shard long, start long, end long"
    )


def _remove_word_spans(text: bytes, spans: list[Span]) -> tuple[bytes]:
    if not spans:
        return (text,)
    word_starts = np.append(
        _word_bounds(np.frombuffer(text, np.uint8), np.array([0]))[0], len(text)
    )
    bounds = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return (b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),)
