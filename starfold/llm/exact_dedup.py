"""Exact deduplication using Patricia tries keyed on the full text."""

import hashlib
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    sha2,
    substr,
    substring,
)

from starfold.llm.corpus import (
    MIB,
    as_list,
    batch_slices,
    text_hash,
    select_texts,
    unused_column_name,
)
from starfold.llm.patricia import Entry, PatriciaTrie
from starfold.operators.joins import adaptive_lookup_join
from starfold.session import run_concurrently
from starfold.sources.checkpoints import measure

# A key is a text prefixed with its length and content hash, which set its partition and subtree.
_HEADER_FORMAT = ">IQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_ENTRY_SCHEMA = "key binary, owner bigint, copies bigint"
_ENTRY_ARROW_TYPE = pa.struct(
    {"key": pa.binary(), "owner": pa.int64(), "copies": pa.int64()}
)


def find_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    keep_largest: bool = False,
    trie_bytes: int = 16 * MIB,
) -> DataFrame:
    """Map every row to the canonical id of its duplicate group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Texts are
    compared byte for byte, after ASCII lowercasing if ``fold_case`` is set. The canonical id is
    the smallest in the group, or the largest if ``keep_largest`` is set.

    Each scan task first deduplicates its own rows in a trie, so even a heavily duplicated text is
    shuffled only a few times per task. The partial results are merged in tries partitioned by
    length and content hash. A trie that exceeds ``trie_bytes`` spills its subtrees downstream.

    Null text is treated as empty. Exactly one row is kept per text, even when entire rows are
    duplicated. Non-null ids take precedence over null ids. Other columns are ignored.
    """
    assigned = _assign_canonical_ids(docs, fold_case, keep_largest, trie_bytes)
    rows = assigned.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    is_kept = (col("is_owner") & (col("repeat") == 1)).alias("kept")
    return rows.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    keep_largest: bool = False,
    trie_bytes: int = 16 * MIB,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with columns unchanged."""
    key_col = unused_column_name(docs)
    canonical = _assign_canonical_ids(docs, fold_case, keep_largest, trie_bytes).filter(
        "is_owner"
    )
    canonical = canonical.select(F.struct("doc_id", "text_hash").alias(key_col))
    join_key = F.struct(col("doc_id").cast("bigint").alias("doc_id"), text_hash())
    matched = docs.withColumn(key_col, join_key).join(canonical, key_col, "left_semi")
    return matched.dropDuplicates([key_col]).drop(key_col)


def _assign_canonical_ids(
    docs: DataFrame, fold_case: bool, keep_largest: bool, trie_bytes: int
) -> DataFrame:
    """Return one row per (id, text) pair, with its ``repeats`` count and canonical id."""

    def apply_id_order(ids: Column) -> Column:
        return bitwise_not(ids) if keep_largest else ids

    def encode_texts(texts: pa.Array) -> Iterator[bytes]:
        for span in batch_slices(texts, MIB):
            chunk = pc.ascii_lower(texts[span]) if fold_case else texts[span]
            yield from as_list(chunk.cast(pa.binary()))

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            (
                struct.pack(_HEADER_FORMAT, len(text), xxhash.xxh3_64_intdigest(text))
                + text,
                doc_id,
                1,
            )
            for batch in batches
            for text, doc_id in zip(
                encode_texts(batch["text"]), batch["owner"].to_pylist()
            )
        )
        return map(_to_record_batch, _aggregate_entries(entries, trie_bytes))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            (key.as_py(), doc_id.as_py(), count.as_py())
            for batch in batches
            for key, doc_id, count in zip(*batch.columns)
        )
        for spilled in _aggregate_entries(entries, trie_bytes):
            yield _to_record_batch(
                [(key, doc_id, count) for key, doc_id, count in spilled if count > 1]
            )

    @arrow_udf("string")
    def sha256(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(text).hexdigest() for text in encode_texts(texts)],
            pa.string(),
        )

    texts = select_texts(docs)
    header = substring("key", 1, _HEADER_BYTES)
    # Sort by header so that each subtree is complete before it is spilled.
    groups = (
        texts.select(apply_id_order(col("doc_id")).alias("owner"), "text")
        .mapInArrow(pre_aggregate, _ENTRY_SCHEMA)
        .repartition(header)
        .sortWithinPartitions(header)
        .mapInArrow(merge_partials, _ENTRY_SCHEMA)
        .select(
            sha2(substr("key", lit(_HEADER_BYTES + 1)), 256).alias("text_sha256"),
            apply_id_order(col("owner")).alias("keep_id"),
            col("copies").alias("group_size"),
        )
    )
    members = (
        texts.select("doc_id", sha256("text").alias("text_sha256"), text_hash())
        .groupBy("doc_id", "text_sha256")
        .agg(F.count("*").alias("repeats"), F.min("text_hash").alias("text_hash"))
    )
    groups, members = run_concurrently(docs.sparkSession, measure, [groups, members])
    singleton_defaults = {"keep_id": col("doc_id"), "group_size": lit(1)}
    return (
        adaptive_lookup_join(members.rows, groups, ["text_sha256"], "left")
        .withColumns(
            {name: coalesce(name, value) for name, value in singleton_defaults.items()}
        )
        .withColumn("is_owner", col("doc_id").eqNullSafe(col("keep_id")))
    )


def _aggregate_entries(
    entries: Iterable[Entry], trie_bytes: int
) -> Iterator[list[Entry]]:
    """Aggregate entries by key in a trie, spilling all but the current subtree when it is full."""
    trie = PatriciaTrie()
    for key, doc_id, count in entries:
        trie.insert(key, doc_id, count)
        if trie.bytes_added > trie_bytes:
            yield list(trie.spill(keep=key[:_HEADER_BYTES]))
    yield list(trie.spill())


def _to_record_batch(entries: list[Entry]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(entries, _ENTRY_ARROW_TYPE))
