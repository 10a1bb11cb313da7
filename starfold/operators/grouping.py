"""Vectorized processing of many small groups per Arrow batch."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``kernel(batch, group_sizes)`` to batches of complete groups in ascending key order.

    Spark sorts by a single integer key without comparing rows, which is several times faster
    than a multi-column sort. Each task holds one batch and one group in memory at a time.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            yield kernel(batch, _group_sizes(batch[key]))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Align batches to group boundaries.

    The last group of each batch is buffered because it may continue in the next batch.
    """
    buffered = []
    for batch in filter(len, batches):
        if last_group_start := len(batch) - int(_group_sizes(batch[key])[-1]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _group_sizes(keys: pa.Array) -> np.ndarray:
    return np.diff(pc.run_end_encode(keys).run_ends.to_numpy(), prepend=0)
