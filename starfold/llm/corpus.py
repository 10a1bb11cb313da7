"""Helpers for reading corpus tables and batching their texts into size-limited blocks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from starfold.sources import files

MIB = 1 << 20
_BYTES_PER_CORE = 16 * MIB


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table at ``<directory>/<name>.parquet``."""
    return spark.read.parquet(files.join(directory, f"{name}.parquet"))


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a table of a few small files, whose scan would leave most cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    is_small = size_bytes < cores * _BYTES_PER_CORE and len(df.inputFiles()) < cores
    return df.repartition(min(cores, 1 + 4 * size_bytes // MIB)) if is_small else df


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD in a text column."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, the full ``text`` and ``extra_cols``, to avoid name collisions."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text(), *extra_cols)


def text_hash() -> Column:
    """Hash the text to distinguish rows with the same ``doc_id`` but different text."""
    return xxhash64(sanitize_text()).alias("text_hash")


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not exist in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def batch_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield evenly sized slices of whole texts, each at most ``target_bytes`` plus one text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    if len(ends):
        split_offsets = np.linspace(0, ends[-1], ends[-1] // target_bytes + 2)[1:-1]
        boundaries = sorted(
            {0, *np.searchsorted(ends, split_offsets).tolist(), len(ends)}
        )
        yield from (slice(start, stop) for start, stop in pairwise(boundaries))


def blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks by applying ``batch_slices`` to its ``text`` column."""
    return (
        batch[span]
        for batch in batches
        for span in batch_slices(batch["text"], target_bytes)
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and each text's offset."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
