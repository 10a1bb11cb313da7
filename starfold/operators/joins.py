"""Joins that keep partitions balanced when join keys are skewed."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, sequence, when, xxhash64

from starfold.functions.columns import hash_bucket
from starfold.sources.checkpoints import Measured, measure

# Keys with more than this fraction of the rows are salted, so there are at most 1 / fraction
# hot keys. Adaptive query execution (AQE) handles any milder skew that remains.
_HOT_KEY_FRACTION = 0.005


def fits_broadcast(table: Measured) -> bool:
    """Whether the measured size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = table.rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return table.bytes <= int(amount) * 1024 ** "bkmgtp".index(unit or "b")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    join_keys: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with few rows per key.

    The lookup table is measured first and broadcast if small enough, to avoid shuffling ``df``.
    Otherwise hot keys are salted across all partitions, and only the lookup rows for those
    keys are replicated. ``how`` must be inner, left, left_semi or left_anti.
    """
    lookup = lookup if isinstance(lookup, Measured) else measure(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup.rows), join_keys, how)

    key_hash = xxhash64(*join_keys)
    hot_hashes = (
        df.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = when(key_hash.isin(hot_hashes), n_partitions).otherwise(1)
    # Spark does not allow hashing map columns.
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salted = df.withColumn("salt", hash_bucket(n_salts, *hashable_cols))
    replicated = lookup.rows.withColumn(
        "salt", explode(sequence(lit(0).cast("bigint"), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "salt"], how).drop("salt")


def adaptive_lookup_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    join_keys: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join like ``lookup_join`` but skip the hot key detection pass, for use in iterative steps.

    A large lookup table is joined directly from its checkpoint. This plan shape lets AQE split
    skewed partitions automatically.
    """
    lookup = lookup if isinstance(lookup, Measured) else measure(lookup)
    return df.join(
        broadcast(lookup.rows) if fits_broadcast(lookup) else lookup.rows,
        join_keys,
        how,
    )


def anti_join_existing(
    df: DataFrame, existing: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing``. Expects one row per key.

    Only existing files within the incoming key range are read. If ``df`` is small enough to
    broadcast, its keys are matched during that scan, without shuffling the existing table.
    """
    incoming = measure(df, low=F.min(join_keys[0]), high=F.max(join_keys[0]))
    existing_keys = existing.select(join_keys).filter(
        col(join_keys[0]).between(*map(lit, incoming.totals.values()))
    )
    if fits_broadcast(incoming):
        existing_keys = existing_keys.join(
            broadcast(incoming.rows.select(join_keys)), join_keys, "left_semi"
        )
    return incoming.rows.join(existing_keys.distinct(), join_keys, "left_anti")
