"""Tests for the table store, ordered text file reads and checkpoints."""

import gzip
import random
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from starfold.plans.feedback import build_feedback_changes
from starfold.sources import store as store_module
from starfold.sources.checkpoints import measure, get_checkpoint_dir
from starfold.sources.lines import read_lines
from starfold.sources.store import Append, ConflictError, Export, Upsert, Replace, Store
from tests.support import collect_sorted_rows


def make_key_value_df(spark, rows):
    return spark.createDataFrame(list(rows), "key bigint, value bigint")


def test_appends_and_upserts_stay_correct_as_bucket_count_grows(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "_BUCKET_BYTES", 1000)
    rng, table_store, expected = random.Random(0), Store(spark, None, store), []
    for step in range(9):
        rows = [(key, step) for key in rng.sample(range(8), 3)]
        if step % 3 == 1:
            table_store.commit({"table": Append(make_key_value_df(spark, rows))})
        else:
            deleted_keys = rng.sample(range(8), 3)
            keys_df = make_key_value_df(spark, zip(deleted_keys, deleted_keys)).select(
                "key"
            )
            table_store.commit(
                {"table": Upsert(make_key_value_df(spark, rows), keys_df)}
            )
            expected = [row for row in expected if row[0] not in deleted_keys]
        expected += rows
        assert collect_sorted_rows(Store(spark, None, store).read("table")) == sorted(
            expected
        )
    assert (
        len({folder.partition("=")[2] for folder in table_store.folders("table")}) > 2
    )


def test_one_event_reads_and_rewrites_one_bucket(
    spark, sample_tables, store, monkeypatch
):
    table_store = Store(spark, sample_tables, store)
    events_df = table_store.read("feedback_events")
    with monkeypatch.context() as patch:
        patch.setattr(store_module, "_BUCKET_BYTES", 10_000)
        table_store.commit(build_feedback_changes(table_store, events_df))
    folders_before = set(table_store.folders("user_ratings"))
    last_id = table_store.last_id("user_ratings")
    new_event_df = spark.createDataFrame(
        [(-1, datetime(2030, 1, 1), 7, -7, "rate", 3.0)], events_df.schema
    )
    input_files = table_store.read("user_ratings", near=new_event_df).inputFiles()
    table_store.commit(build_feedback_changes(table_store, new_event_df))
    assert (
        len({path.rpartition("/")[0] for path in input_files})
        == 1
        < len(folders_before)
    )
    assert len(folders_before - set(table_store.folders("user_ratings"))) == 1
    assert (
        table_store.read("user_ratings").filter("movie_id = -7").first()["rating_id"]
        == last_id + 1
    )
    assert table_store.last_id("user_ratings") == last_id + 1


def test_concurrent_commits_conflict_only_on_same_table(spark, store):
    left_writer, right_writer, stale_writer = (
        Store(spark, None, store) for _ in range(3)
    )
    left_writer.commit({"left": Replace(make_key_value_df(spark, [(1, 1)]))})
    right_writer.commit({"right": Replace(make_key_value_df(spark, [(2, 2)]))})
    with pytest.raises(ConflictError, match="left"):
        stale_writer.commit({"left": Replace(make_key_value_df(spark, [(3, 3)]))})
    stale_writer.refresh()
    assert collect_sorted_rows(
        stale_writer.read("left").union(stale_writer.read("right"))
    ) == [(1, 1), (2, 2)]


def test_reader_snapshot_is_isolated_from_later_commits(spark, store):
    table_store = Store(spark, None, store)
    snapshot_df = table_store.put("table", make_key_value_df(spark, [(1, 1)]))
    table_store.put("table", make_key_value_df(spark, [(2, 2)]))
    assert collect_sorted_rows(snapshot_df) == [(1, 1)]


def test_missing_input_table_raises_unless_using_read_or_empty(spark, tmp_path):
    table_store = Store(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        table_store.read("movies")
    assert table_store.read_or_empty("movies").isEmpty()


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no input folder"):
        Store(spark, str(tmp_path / "mistyped"))


def test_exports_can_be_read_back_as_tables(spark, store):
    table_store = Store(spark, None, store)
    table_store.commit(
        {
            "file": Export(
                make_key_value_df(spark, [(1, None)]), "csv", {"header": "true"}
            )
        }
    )
    assert collect_sorted_rows(table_store.read("file")) == [(1, None)]


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} {n}" if n % 9 else "" for n in range(300)] for name in "cab"
    }
    (tmp_path / "c.csv").write_text("\n".join(lines_by_file["c"]))
    (tmp_path / "a.csv").write_text("\r\n".join(lines_by_file["a"]) + "\r\n")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(lines_by_file["b"]).encode())
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        lines = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines == list(
        enumerate(lines_by_file["a"] + lines_by_file["b"] + lines_by_file["c"], 1)
    )


def test_checkpoint_dir_uses_session_config(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_measured_size_includes_string_and_array_contents(spark):
    wide_df = spark.range(10).selectExpr(
        "repeat('é', 500) AS text", "sequence(1L, 1000L) AS numbers"
    )
    measured = measure(wide_df)
    assert measured.count == 10
    assert 90_000 <= measured.bytes <= 91_000
