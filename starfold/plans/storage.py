"""Audit, snapshot, sample and publish the stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starfold import schemas
from starfold.functions.columns import deterministic_uniform
from starfold.operators.accounts import with_email_key
from starfold.operators.catalog import get_catalog_ids
from starfold.operators.ratings import deduplicate_ratings, count_ratings
from starfold.operators.repairing import NATURAL_KEYS, assign_repair_actions
from starfold.plans.inputs import load_corpus
from starfold.sources import files
from starfold.sources.lines import build_text_export, build_ratings_csv_export
from starfold.sources.publications import publish
from starfold.sources.store import Append, Replace, Store


def read_table(
    spark: SparkSession, tables: str | None, store: str | None = None, *, name: str
) -> DataFrame:
    """Return the current rows of a table for inspection or downstream use."""
    return Store(spark, tables, store).read(name)


def integrity_audit(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Count null keys, duplicate keys, and orphaned movie and user IDs in each stored table."""
    data = Store(spark, tables, store)
    reference_ids = {
        "movie": get_catalog_ids(data.read("movies")),
        "user": data.read("app_users").select("user_id"),
    }

    def sum_or_zero(value: Column) -> Column:
        return coalesce(F.sum(value), lit(0))

    def summarize_checks(name: str, df: DataFrame, **failures: Column) -> DataFrame:
        failure_counts = [
            sum_or_zero(n_failed).alias(check) for check, n_failed in failures.items()
        ]
        return (
            df.agg(sum_or_zero(row_count).alias("n_rows"), *failure_counts)
            .unpivot("n_rows", list(failures), "check_name", "n_failed")
            .select(lit(name).alias("table_name"), "check_name", "n_failed", "n_rows")
        )

    row_count, audits = col("count"), []
    for name, key_columns in NATURAL_KEYS.items():
        table = (
            with_email_key(data.read(name)) if name == "app_users" else data.read(name)
        )
        has_null = array_contains(
            array([isnull(column) for column in key_columns]), True
        )
        key_failures = {
            "null_key": when(has_null, row_count),
            "repeated_key": when(~has_null, row_count - 1),
        }
        audits.append(
            summarize_checks(name, table.groupBy(key_columns).count(), **key_failures)
        )
        for entity, ids in reference_ids.items():
            column = f"{entity}_id"
            if column in key_columns and name != "movies":
                id_counts = table.groupBy(column).count()
                flagged_counts = id_counts.join(
                    ids.withColumn("known", lit(True)), column, "left"
                )
                orphan_count = when(isnotnull(column) & isnull("known"), row_count)
                audits.append(
                    summarize_checks(
                        name, flagged_counts, **{f"unknown_{entity}": orphan_count}
                    )
                )
    return reduce(DataFrame.union, audits)


def snapshot_tables(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    target: str | None = None,
) -> DataFrame:
    """Copy the five stored tables to the store at ``target``, and profile the written copies.

    The copies are committed atomically, so an interrupted run leaves the previous snapshot current.
    Without a target they replace the tables in ``store``, which compacts them.
    """
    data = Store(spark, tables, store)
    snapshot = Store(spark, None, target) if target else data
    snapshot.commit({name: Replace(data.read(name)) for name in schemas.STORED_TABLES})

    def profile_table(name: str) -> DataFrame:
        table = snapshot.read(name)
        column_stats = [
            struct(
                lit(column).alias("column_name"),
                count("*").alias("n_rows"),
                count_if(isnull(column)).alias("n_nulls"),
                count_distinct(column).alias("n_distinct"),
            )
            for column in table.columns
        ]
        table_stats = table.agg(array(column_stats).alias("columns"))
        return table_stats.select(lit(name).alias("table_name"), inline("columns"))

    return reduce(DataFrame.union, map(profile_table, schemas.STORED_TABLES))


def publish_dataset(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    target: str | None = None,
) -> DataFrame:
    """Publish small and full variants of the movie, link and rating files, and return their sizes.

    Files are written to ``<variant>/<kind>`` under ``target``, which defaults to ``store``.
    Both variants copy the release's movie and link lines. Small ratings come from the release
    and full ratings from the stored corpus. Each publication fully replaces the previous one.
    """
    data = Store(spark, tables, store)
    output_root = target or data.root
    movies, links, ratings = (
        build_text_export(data.read(f"{kind}_lines"))
        for kind in ("movie", "link", "rating")
    )
    exports = {
        "small/movies": movies,
        "small/links": links,
        "small/ratings": ratings,
        "full/movies": movies,
        "full/links": links,
        "full/ratings": build_ratings_csv_export(
            data.read("corpus_ratings").orderBy("rating_id")
        ),
    }
    publish(spark, output_root, exports)

    def compute_export_stats(name: str) -> DataFrame:
        if exports[name].format == "csv":
            records = spark.read.csv(
                files.join(output_root, name), schemas.RATING_FILE, header=True
            )
            sizes = records.agg(count("*"), lit(None).cast("bigint"))
        else:
            # Take sizes from file metadata, because the text reader strips the byte order mark.
            lines = spark.read.text(files.join(output_root, name), lineSep="\n")
            per_file = lines.groupBy(
                "_metadata.file_path", "_metadata.file_size"
            ).count()
            sizes = per_file.agg(F.sum("count"), F.sum(col("file_size") - col("count")))
            sizes = sizes.fillna(0)
        variant, kind = name.split("/")
        stats = sizes.select(lit(variant), lit(kind), "*")
        return stats.toDF("variant", "file_kind", "n_records", "n_bytes")

    return reduce(DataFrame.union, map(compute_export_stats, exports))


def sample_small_corpus(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    share: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Export all ratings of randomly sampled raters to ``small_corpus``, for cheaper scoring.

    Returns all raters with a deterministic ``is_sampled`` flag that new ratings don't affect.
    """
    data = Store(spark, tables, store)
    is_sampled = deterministic_uniform("sample", seed, "rater_id") < share
    sampled_ratings = deduplicate_ratings(
        data.read("corpus_ratings").filter(is_sampled), "rater_id"
    )
    data.commit({"small_corpus": build_ratings_csv_export(sampled_ratings)})
    return count_ratings(load_corpus(data), "rater_id").withColumn(
        "is_sampled", is_sampled
    )


def repair_stored_tables(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Merge accounts whose emails differ only in case, and quarantine invalid rows.

    Merged, incomplete, orphaned and duplicate rows are moved intact to ``removed_<table>``, and
    a merged account's ratings are reassigned to the surviving account. All tables change in one
    commit. Returns the action applied to each affected row and the ``kept_id`` that replaced it.
    """
    data = Store(spark, tables, store)
    action = col("action")
    is_retained = action.isNull() | (action == "moved")
    changes, reports = {}, []
    for name, df in assign_repair_actions(
        {name: data.read(name) for name in NATURAL_KEYS}
    ).items():
        changes[name] = Replace(df.filter(is_retained).drop("action", "kept_id"))
        changes[f"removed_{name}"] = Append(df.filter(~is_retained))
        id_columns = lit(name).alias("table_name"), col(df.columns[0]).alias("row_id")
        reports.append(
            df.filter(action.isNotNull()).select(*id_columns, "action", "kept_id")
        )
    data.commit(changes)
    return reduce(DataFrame.union, reports)
