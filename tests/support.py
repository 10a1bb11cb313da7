"""Helpers for building small tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from starfold import schemas

# Force large-data query plans on small inputs, and use a time zone with daylight saving time.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(schemas.TABLES[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, **rows: list[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def query_table(query: str, tables_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return pa.table(connection.sql(query))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last so rounding error can't reorder them."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    column_order = sorted(
        range(table.num_columns), key=lambda i: "double" in str(table.schema[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in column_order]
    )


def query_rows(query: str, tables_dir: str) -> list[tuple]:
    return collect_sorted_rows(query_table(query, tables_dir))


def is_same(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(is_same, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    mismatches = [pair for pair in zip(actual, expected) if not is_same(*pair)]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, query: str, tables_dir: str, allow_empty=False
) -> None:
    expected = query_table(query, tables_dir)
    assert result.columns == expected.column_names
    assert allow_empty or expected.num_rows
    assert_same_rows(collect_sorted_rows(result), collect_sorted_rows(expected))
