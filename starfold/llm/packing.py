"""Pack tokenized documents into training sequences with little padding.

Token ids are stored as one binary value of little-endian unsigned 32-bit integers per row.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from starfold.llm.corpus import lengths_to_offsets, unused_column_name
from starfold.llm.cutting_stock import plan_patterns
from starfold.llm.tokenizing import ID_BYTES
from starfold.operators.ordering import number_rows
from starfold.sources.checkpoints import materialize


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split documents every ``capacity`` tokens. Documents that already fit are not split.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` and the document's ``doc_tokens``.
    """
    doc_tokens = col("doc_tokens")
    start = col("start")
    ids = substring("ids", (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES)
    length = least(doc_tokens - start, lit(capacity))
    return (
        tokenized.withColumn("doc_tokens", (F.length("ids") / ID_BYTES).cast("bigint"))
        .withColumn("start", explode(sequence(lit(0), doc_tokens - 1, lit(capacity))))
        .select(
            "doc_id", "start", length.alias("length"), ids.alias("ids"), "doc_tokens"
        )
    )


def assign_sequences(
    pieces: DataFrame, capacity: int, length_bits: int = 7
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Lengths are rounded up to ``length_bits`` significant bits, which by default wastes about
    0.5% and yields a histogram of a few hundred rows. Only the histogram is collected to the
    driver. A linear program chooses how many sequences use each pattern of lengths, and the
    n-th piece of a length is assigned the n-th slot of that length. Ranking uses evenly sized
    partitions, so it tolerates skewed lengths.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Ties are broken by the
    remaining columns, and duplicate rows each get a slot. Existing ``sequence_id`` and
    ``offset`` columns are replaced and all others preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = col("length").cast("bigint")
    step = F.pow(2, greatest(F.length(F.bin(length)) - length_bits, lit(0))).cast(
        "bigint"
    )
    slot_size = least(ceil(length / step) * step, lit(capacity))
    slot_size = when(length.between(1, capacity), slot_size).alias("size")
    sized_pieces = materialize(pieces.select(slot_size, struct("*").alias("piece")))
    histogram = dict(sized_pieces.groupBy("size").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots = pieces.sparkSession.createDataFrame(_plan_slots(histogram, capacity))
    ranked = number_rows(sized_pieces, ["size", "piece"], "rank", after=-1)
    join_condition = (ranked["size"] == slots["size"]) & col("rank").between(
        slots["first"], slots["last"]
    )
    sequence_id = expr("first_sequence + (rank - first) div per_sequence")
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("rank"))
    offset = F.sum("piece.length").over(sequence_window) - col("piece.length")
    assigned = ranked.join(broadcast(slots), join_condition).withColumn(
        "sequence_id", sequence_id
    )
    return assigned.select("piece.*", "sequence_id", offset.alias("offset"))


def pack_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Assemble the output of ``split_into_pieces`` into sequences, each padded to ``capacity``.

    Returns ``sequence_id``, ``n_tokens`` before padding, ``ids``, and the ``doc_ids`` and
    ``offsets`` of its pieces. Token ids are excluded from planning and joined back afterwards.
    """
    join_key = unused_column_name(pieces)
    pieces = materialize(pieces.withColumn(join_key, monotonically_increasing_id()))
    assignments = assign_sequences(
        pieces.select("doc_id", "start", "length", join_key), capacity
    )
    members = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = (
        assignments.join(pieces.select(join_key, "ids"), join_key)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), members.alias("members"))
    )
    packed_ids = array_join(col("members.ids").cast("array<string>"), "").cast("binary")
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(packed_ids, capacity * ID_BYTES, padding).alias("ids"),
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
    )


def _plan_slots(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Return the range of piece ranks for each (size, pattern) pair, at most one row per pair."""
    sizes, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    plan = plan_patterns(sizes, demand, capacity)
    counts = np.array([pattern for pattern, _ in plan], np.int64).reshape(
        len(plan), len(sizes)
    )
    sequence_counts = np.array([n_sequences for _, n_sequences in plan], np.int64)
    size_indices, pattern_indices = counts.T.nonzero()
    per_sequence = counts[pattern_indices, size_indices]
    rank_offsets = lengths_to_offsets(per_sequence * sequence_counts[pattern_indices])
    return pa.table(
        {
            "size": sizes[size_indices],
            "first": rank_offsets[:-1],
            "last": rank_offsets[1:] - 1,
            "per_sequence": per_sequence,
            "first_sequence": lengths_to_offsets(sequence_counts)[pattern_indices],
        }
    )
