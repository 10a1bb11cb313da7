"""Cogroup batches of queries with the blocks of candidates they need to search.

A tile pairs one batch with one block. Both are hash-partitioned on a unique id, never on a
movie, so tile sizes stay bounded and balanced however skewed movie popularity is.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from starfold.functions.columns import hash_bucket, typed_literal

# Schedule several tasks per core to reduce stragglers when tiles differ in cost.
_TASKS_PER_CORE = 3


@dataclass(frozen=True)
class SectionShape:
    """The number of candidate blocks in a section and of query batches routed to it."""

    blocks: float
    batches: float


def group_by_tile(df: DataFrame, tile_ids: Column, n_tiles: int) -> GroupedData:
    """Replicate each row to its ``tile_ids`` and group by tile, assigning tiles to tasks round-robin."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = min(
        n_tiles,
        _TASKS_PER_CORE * (shuffle_partitions + spark.sparkContext.defaultParallelism),
    )
    # Re-alias the columns, because a cogroup drops those that both sides inherit from one table.
    aliased_cols = [col(name).alias(name) for name in df.columns]
    return (
        df.select(*aliased_cols, explode(tile_ids).alias("tile"))
        .withColumn("task", (col("tile") % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
    )


def meet(
    queries: DataFrame,
    candidates: DataFrame,
    sections: list[SectionShape],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Run ``kernel(batch, block)`` on the tiles of every section.

    Both DataFrames must have their id as the first column, and a ``section`` column that indexes
    ``sections``. Candidates in a section without queries are filtered out before the shuffle.
    """
    # Use batches below the size limit when cores would otherwise stay idle.
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    target_tiles = n_cores if len(sections) == 1 else n_cores * _TASKS_PER_CORE
    total_cost = sum(section.blocks * section.batches for section in sections) or 1.0
    grid, n_tiles = [], 0
    for section in sections:
        n_blocks = max(1, ceil(section.blocks))
        n_batches = ceil(
            max(
                section.batches,
                target_tiles
                * (section.blocks * section.batches / total_cost)
                / n_blocks,
            )
        )
        grid.append({"first": n_tiles, "blocks": n_blocks, "batches": n_batches})
        n_tiles += n_blocks * n_batches

    grid_schema = "array<struct<first: bigint, blocks: bigint, batches: bigint>>"
    shape = typed_literal(grid, grid_schema)[col("section")]
    first_tile = shape["first"]
    n_blocks = shape["blocks"]
    n_batches = shape["batches"]
    row_start = first_tile + hash_bucket(n_batches, queries.columns[0]) * n_blocks
    column_start = first_tile + hash_bucket(n_blocks, candidates.columns[0])
    query_tiles = sequence(row_start, row_start + n_blocks - 1)
    candidate_tiles = sequence(
        column_start, column_start + (n_batches - 1) * n_blocks, n_blocks
    )
    left = group_by_tile(queries.where(n_batches > 0), query_tiles, max(1, n_tiles))
    right = group_by_tile(
        candidates.where(n_batches > 0), candidate_tiles, max(1, n_tiles)
    )
    return left.cogroup(right).applyInArrow(kernel, from_arrow_schema(schema))
