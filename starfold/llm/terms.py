"""Build corpus vocabularies and sum per-term values over each document.

A term is the unit a splitter produces: a word, a pre-token or a byte n-gram.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    octet_length,
)

from starfold.llm.corpus import MIB, blocks, segment_sums, text_hash, select_texts
from starfold.sources.checkpoints import materialize, estimate_row_bytes

BROADCAST_BYTES = 24 * MIB
_BLOCK_BYTES = 4 * MIB


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded terms for a batch of texts.

    Entry ``i`` represents ``times[i]`` occurrences of ``distinct[index[i]]``. The entries of
    text ``t`` range from ``starts[t]`` (inclusive) to ``starts[t + 1]`` (exclusive).
    """

    distinct: pa.Array
    index: np.ndarray
    times: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, sequence: pa.Array, starts: np.ndarray) -> "Terms":
        """Dictionary-encode the texts' flattened term sequence, with one entry per occurrence."""
        encoded = sequence.dictionary_encode()
        ones = np.broadcast_to(1, len(encoded))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), ones, starts)

    def per_entry(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once for each of its entries."""
        return np.repeat(text_values, np.diff(self.starts))

    def frequencies(self) -> "Terms":
        """Aggregate term sequences into term frequencies, with one entry per (text, term)."""
        text_keys = np.arange(len(self.starts), dtype=np.int64) << 32
        pairs, counts = np.unique(
            self.per_entry(text_keys[:-1]) | self.index, return_counts=True
        )
        return Terms(
            self.distinct,
            pairs.astype(np.int32),
            counts,
            np.searchsorted(pairs, text_keys),
        )


Splitter = Callable[[pa.Array], Terms]


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts without words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def extract_word_terms(texts: pa.Array) -> Terms:
    """Split texts into word terms, lowercasing ASCII letters only."""
    word_lists = split_words(pc.ascii_lower(texts))
    return Terms.of(word_lists.values, word_lists.offsets.to_numpy())


def build_vocabulary(
    docs: DataFrame,
    splitter: Splitter,
    term_type: str = "string",
    counted: Column | bool = True,
) -> DataFrame:
    """Return each distinct ``term``, of SQL type ``term_type``, with ``uses`` and ``count``.

    ``uses`` counts occurrences in all documents, and ``count`` only those in documents for which
    ``counted`` is true.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            terms = splitter(block["text"])
            is_counted = terms.per_entry(
                block["counted"].to_numpy(zero_copy_only=False)
            )
            bins = np.bincount(
                2 * terms.index + is_counted, terms.times, 2 * len(terms.distinct)
            )
            excluded, count = bins.astype(np.int64).reshape(-1, 2).T
            yield pa.record_batch(
                {"term": terms.distinct, "uses": excluded + count, "count": count}
            )

    flagged = select_texts(docs, lit(counted).eqNullSafe(True).alias("counted"))
    partial_counts = flagged.mapInArrow(
        count_terms, f"term {term_type}, uses bigint, count bigint"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def select_most_frequent(vocabulary: DataFrame, budget_bytes: int) -> DataFrame:
    """Return the rows with the highest ``uses`` whose estimated total size fits ``budget_bytes``."""
    frequency_bucket = floor(8 * log2("uses"))
    bucket_sizes = (
        vocabulary.groupBy(frequency_bucket)
        .agg(F.sum(estimate_row_bytes(vocabulary)))
        .collect()
    )
    for bucket, size in sorted(bucket_sizes, reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            return vocabulary.where(frequency_bucket > bucket)
    return vocabulary


def sum_over_terms(
    docs: DataFrame,
    splitter: Splitter,
    vocabulary: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join each document's terms to ``vocabulary`` and sum its value columns.

    ``vocabulary`` has one row per ``term``, with ``uses`` and any bigint or double value columns.
    The result has one row per input row: ``doc_id``, ``text_hash``, ``n_bytes`` and the sums.

    The most frequent terms, up to ``broadcast_bytes``, are broadcast and joined map-side.
    They include every hot key. All other terms go through a shuffle join.
    """
    dtypes = dict(vocabulary.dtypes)
    value_cols = [name for name in dtypes if name not in ("term", "uses")]
    vocabulary = materialize(vocabulary)
    frequent_terms = select_most_frequent(vocabulary, broadcast_bytes).toArrow()
    # Unmatched terms get index -1, which selects the zero appended to each array.
    value_arrays = {
        name: np.append(frequent_terms[name].to_numpy(), 0) for name in value_cols
    }
    sc = docs.sparkSession.sparkContext
    broadcast_lookup = sc.broadcast(
        (pd.Index(frequent_terms["term"].to_numpy()), value_arrays)
    )

    def join_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_index, lookup_values = broadcast_lookup.value
        for block in blocks(batches, _BLOCK_BYTES):
            terms = splitter(block["text"])
            positions = term_index.get_indexer(
                terms.distinct.to_numpy(zero_copy_only=False)
            )
            result = block.drop_columns("text")
            for name, values in lookup_values.items():
                weighted = values[positions].take(terms.index) * terms.times
                result = result.append_column(
                    name, pa.array(segment_sums(weighted, terms.starts))
                )
            unmatched = np.flatnonzero((positions < 0).take(terms.index))
            entries = [
                terms.distinct.take(terms.index[unmatched]),
                pa.array(terms.times[unmatched]),
            ]
            rare_terms = pa.StructArray.from_arrays(entries, ["term", "times"])
            rare_per_doc = pa.ListArray.from_arrays(
                np.searchsorted(unmatched, terms.starts), rare_terms
            )
            yield result.append_column("rare", rare_per_doc)

    key_cols = ["doc_id", "text_hash"]
    sum_cols = ["n_bytes", *value_cols]
    fields = [f"{name} {dtypes.get(name, 'bigint')}" for name in key_cols + sum_cols]
    fields.append(f"rare array<struct<term: {dtypes['term']}, times: bigint>>")
    docs_with_size = select_texts(docs).select(
        "doc_id",
        text_hash(),
        octet_length("text").cast("bigint").alias("n_bytes"),
        "text",
    )
    partial_sums = materialize(
        docs_with_size.mapInArrow(join_frequent_terms, ", ".join(fields))
    )
    rare_values = (
        partial_sums.select(*key_cols, inline("rare"))
        .join(vocabulary, "term")
        .select(
            *key_cols, *[(col("times") * col(name)).alias(name) for name in value_cols]
        )
    )

    def average_over_duplicates(name: str) -> Column:
        division_op = "/" if dtypes.get(name) == "double" else "div"
        return expr(f"sum({name}) {division_op} sum(copies)").alias(name)

    return (
        partial_sums.select(*key_cols, *sum_cols, lit(1).alias("copies"))
        .unionByName(rare_values, allowMissingColumns=True)
        .groupBy(key_cols)
        .agg(*map(average_over_duplicates, sum_cols), F.sum("copies").alias("copies"))
        .withColumn("copies", explode(F.sequence(lit(1), "copies")))
        .drop("copies")
    )
