"""Pack tokenised documents into fixed-length training sequences, with little padding and few splits.

Long documents are first chunked into as many full sequences as possible. The remainders are hash-partitioned into
groups of bounded size, and each group is bin-packed into the fewest sequences the differencing method can achieve.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from voltrail.llm.batches import (
    bounded_slices,
    expand_counts,
    flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
)
from voltrail.llm.differencing import difference, assign_windows
from voltrail.llm.frames import CorpusSize, corpus_size
from voltrail.llm.tokenizing import ID_BYTES, Encoder
from voltrail.storage import materialize_as_parquet

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

# Fractions of a group's pieces to split, tried in order until the padding target is met.
_SPLIT_FRACTIONS = (0, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1)
# A piece is split into chunks of half the capacity, then a quarter and so on, skipping sizes larger than the remainder.
_HALVINGS = 4


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 1024,
    max_padding: float = 0.01,
    group_pieces: int = 8192,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece. Every input token is in exactly one piece.

    A piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its token
    ``ids`` as little-endian 32-bit integers, and its ``offset`` in sequence ``sequence_id``. Sequence ids are not
    contiguous. Null text is treated as empty, and documents without tokens produce no pieces. Rows with a null or
    duplicate ``doc_id`` are packed like any other.

    Pieces that fit in a sequence are split further only if the padding ratio would otherwise exceed ``max_padding``,
    starting with the tails of already split documents; a value of 1 disables this. Each task holds at most roughly
    ``group_pieces`` pieces.
    """

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch["text"]):
                ids, offsets = encoder(batch["text"][rows])
                doc_tokens = np.diff(offsets)
                doc_idx, piece_idx = expand_counts(-(-doc_tokens // capacity))
                lengths = np.minimum(
                    capacity, doc_tokens[doc_idx] - piece_idx * capacity
                )
                yield _build_piece_batch(
                    batch["doc_id"][rows].take(doc_idx),
                    piece_idx * capacity,
                    lengths,
                    doc_tokens[doc_idx],
                    ids,
                )

    def pack_group(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
        )
        pieces = _split_to_fit(
            sorted_group.drop_columns("group").combine_chunks().to_batches()[0],
            capacity,
            max_padding,
        )
        windows, offsets = _assign_window_offsets(pieces["length"].to_numpy(), capacity)
        sequence_ids = group["group"][0].as_py() << 32 | windows
        return pa.table(
            [*pieces.columns, sequence_ids, offsets],
            [*pieces.column_names, "sequence_id", "offset"],
        )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    grouped = _assign_groups(
        texts.mapInArrow(tokenize_and_chunk, _PIECE_SCHEMA),
        corpus_size(docs),
        capacity,
        group_pieces,
    )
    return grouped.groupBy("group").applyInArrow(
        pack_group, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return each sequence's ``ids`` padded to ``capacity``, its unpadded ``n_tokens`` and its piece ``offsets``."""
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    concatenated_ids = expr(
        "aggregate(pieces.ids, X'', (ids, piece) -> concat(ids, piece))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            rpad(concatenated_ids, capacity * ID_BYTES, padding).alias("ids"),
            "n_tokens",
            col("pieces.offset").alias("offsets"),
        )
    )


def _assign_groups(
    pieces: DataFrame, size: CorpusSize, capacity: int, group_pieces: int
) -> DataFrame:
    # A token covers roughly one byte or more, which gives an upper bound on the piece count before tokenising.
    n_groups = lit(
        max(1, math.ceil((size.n_rows + size.n_bytes / capacity) / group_pieces))
    )
    if size.tied_rows <= group_pieces // 2:
        return pieces.withColumn(
            "group", pmod(xxhash64("doc_id", "start", "ids"), n_groups)
        )
    # This many duplicates would skew a group, so hash a generated row id. Materialise it to keep retries deterministic.
    return materialize_as_parquet(
        pieces.withColumn(
            "group", pmod(xxhash64(monotonically_increasing_id()), n_groups)
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array,
    starts: np.ndarray,
    lengths: np.ndarray,
    doc_tokens: np.ndarray,
    ids: np.ndarray,
) -> pa.RecordBatch:
    """Build a record batch of pieces from consecutive slices of ``ids``."""
    ids_per_piece = from_flat_bytes(ids, lengths_to_offsets(lengths) * ID_BYTES).cast(
        pa.binary()
    )
    columns = {
        "doc_id": doc_ids,
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens,
        "ids": ids_per_piece,
    }
    return pa.record_batch(columns)


def _split_to_fit(
    pieces: pa.RecordBatch, capacity: int, max_padding: float
) -> pa.RecordBatch:
    starts = pieces["start"].to_numpy()
    lengths = pieces["length"].to_numpy()
    partial_idx = np.flatnonzero(lengths < capacity)
    if not len(partial_idx) or max_padding >= 1:
        return pieces
    max_sequences = max(
        math.ceil(lengths.sum() / capacity),
        int(lengths.sum() / capacity / (1 - max_padding)),
    )
    max_windows = max_sequences - (len(pieces) - len(partial_idx))

    split_order = partial_idx[np.argsort(starts[partial_idx] == 0, kind="stable")]
    for fraction in _SPLIT_FRACTIONS:
        split_idx = split_order[: math.ceil(fraction * len(partial_idx))]
        part_lengths = np.zeros((len(pieces), _HALVINGS + 1), int)
        part_lengths[:, -1] = lengths
        for step in range(_HALVINGS):
            size = capacity >> step + 1
            part_lengths[split_idx, step] = np.where(
                part_lengths[split_idx, -1] >= size, size, 0
            )
            part_lengths[:, -1] -= part_lengths[:, step]
        if (
            difference(
                part_lengths[(part_lengths > 0) & (part_lengths < capacity)].tolist(),
                max_windows,
            )[1]
            <= capacity
        ):
            break

    parent_idx, step = np.nonzero(part_lengths)
    part_offsets = (part_lengths.cumsum(axis=1) - part_lengths)[parent_idx, step]
    doc_ids = pieces["doc_id"].take(parent_idx)
    doc_tokens = pieces["doc_tokens"].take(parent_idx)
    return _build_piece_batch(
        doc_ids,
        starts[parent_idx] + part_offsets,
        part_lengths[parent_idx, step],
        doc_tokens,
        flat_bytes(pieces["ids"])[0],
    )


def _assign_window_offsets(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's window index and its offset within that window."""
    is_full = lengths == capacity
    windows = np.cumsum(is_full) - 1
    windows[~is_full] = is_full.sum() + assign_windows(
        lengths[~is_full].tolist(), capacity
    )
    order = np.argsort(windows, kind="stable")
    global_offsets = lengths_to_offsets(lengths[order])
    offsets = np.empty_like(lengths)
    offsets[order] = (
        global_offsets[:-1]
        - global_offsets[np.searchsorted(windows[order], windows[order])]
    )
    return windows, offsets
