"""Running totals persisted in a store table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.operators.joins import lookup_join
from starfold.sources.checkpoints import materialize, measure
from starfold.sources.store import Store


def accumulate_totals(
    data: Store, table: str, deltas: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return updated totals for the keys in ``deltas`` by adding it to the stored totals."""
    measured_deltas = measure(deltas)
    if not data.has(table):
        return measured_deltas.rows
    stored_totals = data.read(table, near=measured_deltas.rows)
    previous_totals = lookup_join(
        stored_totals, measured_deltas, key_cols, "left_semi"
    ).select(deltas.columns)
    sums = [
        F.sum(column).alias(column)
        for column in deltas.columns
        if column not in key_cols
    ]
    return materialize(
        previous_totals.union(measured_deltas.rows).groupBy(key_cols).agg(*sums)
    )
