"""Order-dependent operations that never send a whole table or key to a single task."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    histogram_numeric,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from starfold.functions.columns import typed_literal
from starfold.sources.checkpoints import materialize_with_metrics

# monotonically_increasing_id stores the row offset within a partition in its low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1
# With more bins than partitions, the histogram never merges bins, so its counts are exact.
_MAX_SLICES = 1 << 24


def first_per_key(df: DataFrame, key_cols: list[str], order: list[str]) -> DataFrame:
    """Return the first row per key. Rows that tie on ``order`` must be exact duplicates.

    Partial aggregation reduces hot keys before the shuffle.
    """
    return _one_per_key(df, key_cols, order, min_by)


def last_per_key(df: DataFrame, key_cols: list[str], order: list[str]) -> DataFrame:
    """Return the last row per key. Rows that tie on ``order`` must be exact duplicates."""
    return _one_per_key(df, key_cols, order, max_by)


def _one_per_key(
    df: DataFrame, key_cols: list[str], order: list[str], agg_func
) -> DataFrame:
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    agg_exprs = [
        agg_func(name, sort_key).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(key_cols).agg(*agg_exprs).select(df.columns)


def highest(df: DataFrame, column: str) -> int:
    """Return the maximum of an id column, or 0 if it has no values."""
    return df.agg(coalesce(F.max(column), lit(0))).first()[0]


def range_partition_rows(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """Range-partition and sort, adding ``slice`` (partition id) and ``place`` (global row index).

    The index is 0-based. The result is materialized so that downstream steps and retries see
    the same partition boundaries. The same pass collects the row count of each partition.
    """
    partitioned, metrics = materialize_with_metrics(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
        ),
        sizes=histogram_numeric("slice", lit(_MAX_SLICES)),
    )
    sizes = {
        int(partition_id): int(size) for partition_id, size in metrics["sizes"] or []
    }
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = typed_literal(list(offsets), "array<bigint>")[col("slice")]
    return partitioned.withColumn(
        "place", offset + col("place").bitwiseAND(_ROW_OFFSET_MASK)
    )


def number_rows(
    df: DataFrame, order: list[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order``, starting at ``after + 1``."""
    partitioned = range_partition_rows(df, order)
    return partitioned.withColumn(output_col, col("place") + after + 1).drop(
        "slice", "place"
    )


def running_sum(
    df: DataFrame, key_cols: list[str], order: list[str], value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row.

    Each partition computes a local running sum and adds the key's total from earlier partitions.
    """
    partitioned = range_partition_rows(df, [*key_cols, *order])
    group_cols = [*key_cols, "slice"]
    preceding_window = (
        Window.partitionBy(key_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = (
        partitioned.groupBy(group_cols)
        .agg(F.sum(value).alias("total"))
        .select(
            *group_cols,
            coalesce(F.sum("total").over(preceding_window), lit(0)).alias("carried")
        )
    )
    local_window = (
        Window.partitionBy(group_cols)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = col("carried") + F.sum(value).over(local_window)
    return partitioned.join(prefix_sums, group_cols).select(
        *df.columns, total.alias(output_col)
    )
