"""Determine which rows of the stored tables to keep, reassign or delete."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
)

from starfold.functions.columns import first_match
from starfold.functions.numbers import is_finite
from starfold.operators.accounts import accounts_by_email, with_email_key
from starfold.operators.catalog import get_catalog_ids
from starfold.operators.joins import lookup_join
from starfold.session import run_concurrently
from starfold.sources.checkpoints import materialize

# Columns that should uniquely identify a row. The tables do not enforce these constraints.
NATURAL_KEYS = {
    "movies": ["movie_id"],
    "movie_genres": ["movie_id", "genre"],
    "app_users": ["email_key"],
    "corpus_ratings": ["rater_id", "movie_id"],
    "user_ratings": ["user_id", "movie_id"],
}


def assign_repair_actions(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add ``action`` and ``kept_id`` to each of the five tables; both are null for valid rows.

    Ratings marked ``moved`` already carry their new user_id. All other rows keep their values.
    """
    users = tables["app_users"]
    survivors = accounts_by_email(users).select(
        "email_key", col("user_id").alias("survivor")
    )
    resolved_users = lookup_join(
        with_email_key(users), survivors, ["email_key"], "left"
    )
    resolved_users = materialize(
        resolved_users.withColumn("survivor", coalesce("survivor", "user_id"))
    )
    is_merged = col("survivor") != col("user_id")
    has_rating = is_finite(col("rating"))

    def assign_table_actions(table_name: str) -> DataFrame:
        df = tables[table_name]
        key_cols = NATURAL_KEYS[table_name]
        if table_name == "app_users":
            updates = {"action": lit("merged"), "kept_id": col("survivor")}
            df = resolved_users.withColumns(
                {name: when(is_merged, value) for name, value in updates.items()}
            )
        elif table_name == "user_ratings":
            df = lookup_join(
                df, resolved_users.select("user_id", "survivor"), ["user_id"], "left"
            )
            violation = _violation_reason(key_cols, has_rating, isnull("survivor"))
            should_move = isnull("action") & is_merged
            df = _flag_duplicates(df, ["survivor", "movie_id"], "rating_id", violation)
            updates = {
                "action": lit("moved"),
                "kept_id": df.survivor,
                "user_id": df.survivor,
            }
            df = df.withColumns(
                {
                    name: when(should_move, value).otherwise(col(name))
                    for name, value in updates.items()
                }
            )
        elif table_name == "movie_genres":
            catalog_ids = get_catalog_ids(tables["movies"]).withColumn(
                "known", lit(True)
            )
            df = lookup_join(df, catalog_ids, ["movie_id"], "left")
            violation = _violation_reason(key_cols, col("genre") != "", isnull("known"))
            df = _flag_duplicates(df, key_cols, "genre_row_id", violation)
        else:
            violation = _violation_reason(
                key_cols,
                lit(True) if table_name == "movies" else has_rating,
                lit(False),
            )
            df = _flag_duplicates(df, key_cols, df.columns[0], violation)
        return materialize(df.select(*tables[table_name].columns, "action", "kept_id"))

    return dict(
        zip(tables, run_concurrently(users.sparkSession, assign_table_actions, tables))
    )


def _violation_reason(
    key_cols: list[str], has_value: Column, is_orphan: Column
) -> Column:
    has_null_key = array_contains(array([isnull(column) for column in key_cols]), True)
    return first_match(incomplete=has_null_key | ~has_value, orphan=is_orphan)


def _flag_duplicates(
    df: DataFrame, key_cols: list[str], id_col: str, violation: Column
) -> DataFrame:
    """Set ``action`` to the row's violation, or ``repeat`` if an earlier valid row has its key."""
    first_id = when(count("*") > 1, F.min(id_col)).alias("first")
    duplicate_keys = (
        df.filter(violation.isNull()).groupBy(key_cols).agg(first_id).dropna()
    )
    is_duplicate = violation.isNull() & (col(id_col) > col("first"))
    updates = {"action": when(is_duplicate, "repeat").otherwise(violation)}
    updates["kept_id"] = when(is_duplicate, col("first"))
    return lookup_join(df, duplicate_keys, key_cols, "left").withColumns(updates)
