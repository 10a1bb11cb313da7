"""Top-k selection: per group, overall, and per user from a shared ranked list."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from starfold.operators.joins import lookup_join
from starfold.sources.checkpoints import measure

# List positions per run. A user's skipped positions are collected into one row per run.
_RUN_LENGTH = 1 << 16


def ranking_order(score_col: str = "score", tie: str = "movie_id") -> list[Column]:
    """Return the standard ranking order: score descending, with ties broken by ascending id."""
    return [desc(score_col), asc(tie)]


def top_per_group(
    rows: DataFrame,
    group_col: str,
    order: list[Column],
    k: int,
    rank_col: str = "list_rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies the limit in each task before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def top_overall(
    rows: DataFrame, sort_keys: list[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows in ascending order of ``sort_keys``, ranked from 1."""
    key_fields = [key.alias(f"key_{i}") for i, key in enumerate(sort_keys)]
    entry = struct(*key_fields, struct(*rows.columns).alias("row"))
    return (
        rows.orderBy(sort_keys)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries.row").alias("at", "row"))
        .select("row.*", (col("at") + 1).alias(rank_col))
    )


def top_n_unseen(
    users: DataFrame, ranked_lists: DataFrame, seen: DataFrame, n: int, by: list[str]
) -> DataFrame:
    """Return each user's first ``n`` unseen movies from a shared ranked list.

    ``ranked_lists`` has ``movie_id`` and a contiguous 1-based ``position``; the ``by`` columns
    are the join key from a user to their list. ``seen`` holds distinct (user, movie) pairs. The
    result has the list's columns and a 1-based ``slot`` per user.

    To avoid a cross join of users and list rows, the positions to fetch are derived from those
    each user skips. This costs ``n`` rows per user plus two per rating. Skipped positions are
    bucketed into fixed-length runs, so no task holds a user's entire history.
    """
    list_lookup = measure(ranked_lists)
    run_length = max(n, _RUN_LENGTH)
    user_key = ["user_id", *by]
    run_index = expr(f"(position - 1) div {run_length}")
    # A run with no skips can fill a page. The first such run is run 0 or follows one with skips.
    candidate_runs = explode(array(run_index, run_index + 1)).alias("run")
    seen_positions = lookup_join(
        seen.join(users, "user_id"), list_lookup, [*by, "movie_id"]
    )
    runs_with_unseen = (
        seen_positions.select(*user_key, "position", candidate_runs)
        .unionByName(
            users.select(*user_key, lit(0).alias("run")), allowMissingColumns=True
        )
        .groupBy(*user_key, "run")
        .agg(
            collect_list(when(run_index == col("run"), col("position"))).alias(
                "skipped"
            )
        )
        .filter(size("skipped") < run_length)
    )

    user_window = Window.partitionBy("user_id").orderBy("run")
    n_unseen = run_length - size("skipped")
    n_filled = col("filled").cast("int")
    offset = col("run") * run_length
    candidate_positions = sequence(
        offset + 1, offset + least(size("skipped") + n, lit(run_length))
    )
    selected_positions = F.slice(
        array_except(candidate_positions, "skipped"), 1, n - n_filled
    )
    slots = (
        top_per_group(runs_with_unseen, "user_id", [col("run")], n)
        .withColumn("filled", F.sum(n_unseen).over(user_window) - n_unseen)
        .filter(col("filled") < n)
        .select(
            *user_key, "filled", posexplode(selected_positions).alias("at", "position")
        )
        .select(*user_key, "position", (n_filled + col("at") + 1).alias("slot"))
    )
    return lookup_join(slots, list_lookup, [*by, "position"])
