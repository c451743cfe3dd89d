"""A grouped map operator for running a sequential algorithm over many small groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

_OUTPUT_BATCH_ROWS = 10_000


def apply_to_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each group's ``columns`` as arrays, sorted by the first column. Group size must be bounded.

    Returns the key columns followed by the output of ``func``, which must match ``schema``. Many groups share one
    Arrow batch, avoiding the milliseconds of overhead that ``applyInPandas`` incurs per group.
    """
    result_schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(schema)])

    def split_by_key(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[tuple[tuple, list[np.ndarray]]]:
        for batch in batches:
            key_arrays, arrays = (
                [batch[name].to_numpy() for name in names] for names in (keys, columns)
            )
            group_starts = (
                np.flatnonzero(
                    np.any([key[1:] != key[:-1] for key in key_arrays], axis=0)
                )
                + 1
            )
            for start, stop in pairwise([0, *group_starts, len(batch)]):
                yield tuple(key[start] for key in key_arrays), [
                    array[start:stop] for array in arrays
                ]

    def process_groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for key, segments in groupby(
            split_by_key(batches), key=lambda segment: segment[0]
        ):
            group_arrays = map(np.concatenate, zip(*(arrays for _, arrays in segments)))
            yield from ((*key, *row) for row in func(*group_arrays))

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        output_rows = process_groups(batches)
        while batch := list(islice(output_rows, _OUTPUT_BATCH_ROWS)):
            yield pd.DataFrame(batch, columns=result_schema.names)

    # Repartition by a hash of the keys: after a join on the same keys, Spark skips a shuffle on the raw keys,
    # even if that join is converted to a broadcast join.
    sorted_df = (
        df.select(*keys, *columns)
        .repartition(xxhash64(*keys))
        .sortWithinPartitions(*keys, columns[0])
    )
    return sorted_df.mapInPandas(process_partition, result_schema)
