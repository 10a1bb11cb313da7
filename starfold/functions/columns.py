"""General helpers for building expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of SQL type ``data_type`` as one plan node, regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def first_match(otherwise: str | None = None, **conditions: Column) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none match."""
    labels = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise).cast("string"))


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def deterministic_uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1), determined by the salt, seed and keys.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    num_buckets = 1 << 53
    return hash_bucket(num_buckets, lit(f"{salt}:{seed}"), *keys) / lit(
        float(num_buckets)
    )
