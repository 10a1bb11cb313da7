"""Table store that jobs read their input from and commit their output to.

Every write goes to a new directory of plain Parquet or text files. A small manifest, written
last, lists the directories that make up each table. As a result, multi-table commits are
atomic, a failed job leaves the previous snapshot readable, and no files are ever deleted.

    <store>/<table>/<write id>/[_bucket=<n>/]...   data files
    <store>/_commits/<number>.json                 manifests; the highest number is current

Tables that are updated by key are hash-bucketed on the first key column. An upsert rewrites
only the affected buckets, and readers can prune the buckets they don't need.
"""

import json
import threading
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starfold import schemas
from starfold.functions.columns import hash_bucket
from starfold.operators.joins import lookup_join
from starfold.operators.ordering import highest
from starfold.session import run_concurrently
from starfold.sources import files
from starfold.sources.checkpoints import Measured, measure, new_checkpoint_path

# A table's bucket count doubles when its average bucket size reaches this threshold.
_BUCKET_BYTES = 256 << 20
_COMMIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table, optionally bucketing it on the ``by`` column."""

    rows: DataFrame
    by: str | None = None


@dataclass(frozen=True)
class Upsert:
    """Delete the existing rows that match ``keys``, then insert ``rows``."""

    rows: DataFrame
    keys: DataFrame | Measured


@dataclass(frozen=True)
class Export:
    """Export ``rows`` as a directory of text or CSV files for external consumers."""

    rows: DataFrame
    format: str
    options: Mapping[str, str] = field(default_factory=dict)


Change = Replace | Append | Upsert | Export


class ConflictError(RuntimeError):
    """Raised when another job modified a table between this job's read and its commit."""


class Store:
    """Snapshot of the latest commit under ``root``, backed by the input directory ``tables``.

    A table that no job has written yet is read from ``<tables>/<name>.parquet``, which is
    never modified. If ``root`` is omitted, output goes to a new directory next to the
    checkpoints.
    """

    def __init__(
        self, spark: SparkSession, tables: str | None, root: str | None = None
    ):
        if tables is not None and not files.exists(spark, str(tables)):
            raise FileNotFoundError(f"there is no input folder {tables}")
        self.spark = spark
        self.tables = tables
        self.root = root or new_checkpoint_path(spark, "store")
        self._version = 0
        self._manifest = {"tables": {}, "notes": {}}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        self._version, self._manifest = self._latest()

    def has(self, name: str) -> bool:
        """Return whether the table has been committed to the store."""
        return name in self._manifest["tables"]

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small metadata value that was committed with the tables."""
        return self._manifest["notes"].get(name, default)

    def folders(self, name: str) -> list[str]:
        """Return the data directories of a committed table or export."""
        buckets = self._manifest["tables"][name]["buckets"]
        return [
            files.join(self.root, folder) for folders in buckets for folder in folders
        ]

    def last_id(self, name: str) -> int:
        """Return the highest ID assigned in a stored table. Only input tables require a scan."""
        if self.has(name):
            return self._manifest["tables"][name]["last_id"]
        return highest(self.read_or_empty(name), schemas.STORED_TABLES[name].names[0])

    def version_of(self, name: str) -> str:
        """Return a version string that changes whenever the table does."""
        if self.has(name):
            return self._manifest["tables"][name]["version"]
        return files.fingerprint(self.spark, self.input_path(name))

    def input_path(self, name: str) -> str:
        """Return the table's path in the input directory."""
        if self.tables is None:
            raise FileNotFoundError(
                f"{name} is not in the store, and no input folder was given"
            )
        return files.join(self.tables, f"{name}.parquet")

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally pruned to the buckets that the keys in ``near`` hash to."""
        if self.has(name):
            table = self._manifest["tables"][name]
            return self._rows(table, _find_buckets(table, near))
        if name not in schemas.TABLES:
            raise FileNotFoundError(f"no job has written {name} to {self.root}")
        return self.spark.read.schema(schemas.TABLES[name]).parquet(
            self.input_path(name)
        )

    def read_or_empty(
        self,
        name: str,
        schema: StructType | str | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table doesn't exist yet."""
        if self.has(name) or self._is_input(name):
            return self.read(name, near)
        return empty_table(self.spark, schema or schemas.TABLES[name])

    def put(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, commit, and read the result back."""
        self.commit({name: Replace(rows)})
        return self.read(name)

    def commit(
        self, changes: Mapping[str, Change], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Write all changes, then publish them atomically together with ``notes``."""
        base_entries = {name: self._manifest["tables"].get(name) for name in changes}
        entries = run_concurrently(
            self.spark, lambda name: self._write(name, changes[name]), changes
        )
        with _COMMIT_LOCK:
            version, latest = self._latest()
            conflicts = [
                name
                for name in changes
                if latest["tables"].get(name) != base_entries[name]
            ]
            if conflicts:
                raise ConflictError(
                    f"changed by another job meanwhile: {', '.join(conflicts)}"
                )
            update = {"tables": dict(zip(changes, entries)), "notes": dict(notes or {})}
            manifest = {key: latest[key] | update[key] for key in update}
            files.create_text(
                self.spark, self._manifest_path(version + 1), json.dumps(manifest)
            )
            self._manifest = {key: self._manifest[key] | update[key] for key in update}

    def _is_input(self, name: str) -> bool:
        is_known = self.tables is not None and name in schemas.TABLES
        return is_known and files.exists(self.spark, self.input_path(name))

    def _manifest_path(self, version: int) -> str:
        return files.join(self.root, "_commits", f"{version:012d}.json")

    def _latest(self) -> tuple[int, dict]:
        """Find the latest manifest by exponential search, as listings grow with each commit."""
        version, step = self._version, 1
        while step:
            if files.exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == self._version:
            return version, self._manifest
        return version, json.loads(
            files.read_text(self.spark, self._manifest_path(version))
        )

    def _write(self, name: str, change: Change) -> dict:
        """Write one change to new directories and return the table's manifest entry."""
        rows = change.rows
        if isinstance(change, Replace):
            return self._add(name, _new_manifest_entry(rows.schema), rows)
        if isinstance(change, Export):
            write_options = {"format": change.format, **change.options}
            return self._add(
                name, _new_manifest_entry(rows.schema) | {"form": write_options}, rows
            )

        keys = change.keys if isinstance(change, Upsert) else None
        keys = measure(keys) if isinstance(keys, DataFrame) else keys
        table = self._manifest["tables"].get(name, {"by": None, "buckets": []})
        bucket_col = table["by"] or (
            change.by if keys is None else keys.rows.columns[0]
        )
        n_buckets = (
            1 << (self._size(name) // _BUCKET_BYTES).bit_length() if bucket_col else 1
        )
        if n_buckets > len(table["buckets"]):
            rows = _apply_upsert(self.read_or_empty(name, rows.schema), rows, keys)
            table = (
                _new_manifest_entry(rows.schema) | table | {"buckets": [{}] * n_buckets}
            )
        elif keys is not None:
            affected = set(_find_buckets(table, keys.rows))
            rows = _apply_upsert(self._rows(table, affected), rows, keys)
            retained = [
                {} if i in affected else bucket
                for i, bucket in enumerate(table["buckets"])
            ]
            table = table | {"buckets": retained}
        return self._add(
            name,
            table | {"by": bucket_col},
            rows.to(StructType.fromJson(table["schema"])),
        )

    def _add(self, name: str, table: dict, rows: DataFrame) -> dict:
        """Write ``rows`` to a new directory and register it in the buckets that received data."""
        folder = f"{name}/{uuid.uuid4().hex}"
        n_buckets = len(table["buckets"])
        path = files.join(self.root, folder)
        id_stats = Observation()
        if name in schemas.STORED_TABLES:
            rows = rows.observe(
                id_stats, F.max(schemas.STORED_TABLES[name].names[0]).alias("last")
            )
        if n_buckets == 1:
            rows.write.save(path, **table["form"])
            bucket_folders = {0: folder}
        else:
            bucketed_df = rows.withColumn(
                "_bucket", hash_bucket(n_buckets, table["by"])
            )
            bucketed_df.hint("rebalance", "_bucket").write.parquet(
                path, partitionBy="_bucket"
            )
            bucket_folders = {
                int(child.removeprefix("_bucket=")): f"{folder}/{child}"
                for child in files.list_subdirectories(self.spark, path)
            }
        buckets = list(table["buckets"])
        for i, subdir in bucket_folders.items():
            buckets[i] = buckets[i] | {
                subdir: files.size(self.spark, files.join(self.root, subdir))
            }
        if bucket_folders and name in schemas.STORED_TABLES:
            table = table | {
                "last_id": max(table["last_id"], id_stats.get["last"] or 0)
            }
        return table | {"buckets": buckets, "version": folder}

    def _size(self, name: str) -> int:
        if self.has(name):
            return sum(
                sum(sizes.values())
                for sizes in self._manifest["tables"][name]["buckets"]
            )
        return (
            files.size(self.spark, self.input_path(name)) if self._is_input(name) else 0
        )

    def _rows(self, table: dict, buckets: Iterable[int]) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        folders = [
            files.join(self.root, folder)
            for i in buckets
            for folder in table["buckets"][i]
        ]
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).load(folders, **table["form"])


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame, built so that the optimizer can eliminate joins against it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(column.dataType).alias(column.name) for column in fields
    ]
    return spark.range(0).select(null_columns).limit(0)


def _apply_upsert(
    target_df: DataFrame, rows: DataFrame, keys: Measured | None
) -> DataFrame:
    if keys is not None:
        target_df = lookup_join(target_df, keys, keys.rows.columns, "left_anti").select(
            target_df.columns
        )
    return target_df.unionByName(rows)


def _new_manifest_entry(schema: StructType) -> dict:
    """Create an empty table's manifest entry. Each bucket maps its directories to their sizes."""
    write_options = {"format": "parquet"}
    schema_json = schema.toNullable().jsonValue()
    return {
        "schema": schema_json,
        "form": write_options,
        "by": None,
        "buckets": [{}],
        "last_id": 0,
    }


def _find_buckets(table: dict, rows: DataFrame | None) -> Iterable[int]:
    """Return the bucket IDs that ``rows`` hash to, or all of them if pruning isn't possible."""
    n_buckets = len(table["buckets"])
    bucket_col = table["by"]
    if rows is None or n_buckets == 1 or bucket_col not in rows.columns:
        return range(n_buckets)
    key = col(bucket_col).cast(
        StructType.fromJson(table["schema"])[bucket_col].dataType
    )
    return sorted(
        i for (i,) in rows.select(hash_bucket(n_buckets, key)).distinct().collect()
    )
