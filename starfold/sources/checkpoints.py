"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from starfold.sources import files

_WORD_BYTES = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starfold-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect the aggregate metrics in ``totals`` in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in totals.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count, estimated size and any requested metrics."""

    rows: DataFrame
    count: int
    bytes: int
    totals: dict[str, Any]

    def renamed(self, **new_names: str) -> "Measured":
        """Return a copy with the given columns renamed."""
        names = [new_names.get(name, name) for name in self.rows.columns]
        return replace(self, rows=self.rows.toDF(*names))

    def only(self, *columns: str) -> "Measured":
        """Return a copy with only the given columns. ``bytes`` becomes an upper bound."""
        return replace(self, rows=self.rows.select(*columns))


def measure(rows: DataFrame, **totals: Column) -> Measured:
    """Materialize ``rows``, collecting the row count, size and ``totals`` in the same pass."""
    df, metrics = materialize_with_metrics(
        rows, count=F.count("*"), bytes=F.sum(estimate_row_bytes(rows)), **totals
    )
    return Measured(
        df,
        metrics["count"],
        metrics["bytes"] or 0,
        {name: metrics[name] for name in totals},
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's size in bytes as one word per field plus variable-length data."""
    return lit(_estimate_bytes(col, rows.schema))


def _estimate_bytes(
    get_column: Callable[[str], Column], schema: StructType
) -> Column | int:
    size = _WORD_BYTES * (1 + len(schema))
    for field in schema:
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            field_bytes = octet_length(get_column(field.name))
        elif isinstance(data_type, AtomicType):
            continue
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            field_bytes = array_size(get_column(field.name)) * _WORD_BYTES
        elif isinstance(data_type, StructType):
            field_bytes = lit(
                _estimate_bytes(get_column(field.name).getField, data_type)
            )
        else:
            field_bytes = octet_length(to_json(get_column(field.name))) * 2
        size += coalesce(field_bytes.cast("bigint"), lit(0))
    return size
