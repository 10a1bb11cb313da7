"""An exact n-gram Jaccard self-join that clusters near duplicates.

1. Under any global shingle order, two matching documents share several shingles in their
   prefixes (prefix filtering; Wang, Li and Feng 2012). Known frequent shingles sort last, so
   boilerplate does not generate candidate pairs.
2. Documents that share a prefix shingle form a candidate group keyed by one of them, the anchor.
   A document skips groups it shares only a few shingles with, as such overlaps occur by chance.
   Groups are split into bands by set size, and bands into tiles of bounded size.
3. Within a tile, bitmap signatures bound each overlap before sets are intersected.
4. If a band spans several tiles, a second pass compares members still in different components.
   The first pass already connects a group of duplicates, so its cost is linear in its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from starfold.functions.columns import hash_bucket
from starfold.llm.corpus import MIB, blocks, lengths_to_offsets, select_texts
from starfold.llm.shingles import (
    min_overlap,
    cluster_similar_sets,
    compute_shingle_sets,
)
from starfold.llm.terms import BROADCAST_BYTES, select_most_frequent
from starfold.operators.components import find_connected_components
from starfold.operators.joins import adaptive_lookup_join
from starfold.sources.checkpoints import materialize, measure

_BLOCK_BYTES = 4 * MIB
_GROUP_KEY = ["anchor", "band"]

# One in N members of a tile is replicated to a second tile, to connect the tiles of a band.
_REPRESENTATIVE_DIVISOR = 16

# A document may ignore 1/N of the shingles it must share with a match. Prefixes are extended by
# twice that amount, so a matching pair always shares a shingle that neither document ignores.
_IGNORED_SHINGLE_DIVISOR = 24


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity and partitioning settings. Only ``width`` and ``threshold`` affect results.

    ``width``            number of words per shingle
    ``threshold``        minimum Jaccard similarity for two documents to match
    ``tile_docs``        maximum average number of documents on one side of a tile
    ``tile_shingles``    maximum average number of shingles on one side of a tile
    ``broadcast_bytes``  size limit for the broadcast table of frequent shingles
    """

    width: int = 5
    threshold: float = 0.8
    tile_docs: int = 256
    tile_shingles: int = 1 << 20
    broadcast_bytes: int = BROADCAST_BYTES

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10_000)


def find_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Assign every row to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.
    Text is ASCII-lowercased and split on ASCII whitespace. No matching pair is missed, and
    shingles are compared by their 64-bit hashes.

    Null or blank text has no shingles and matches nothing. Rows with the same id belong to the
    same component. A row with a null id matches nothing and has a null component. Other columns
    are ignored, and empty input returns no rows.
    """
    sizes, roots = _find_components(docs, config)
    joined = sizes.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return the rows whose id is null or the smallest in its component, with columns unchanged."""
    _, roots = _find_components(docs, config)
    return docs.join(roots, docs["doc_id"] == roots["node"], "left_anti")


def _find_components(
    docs: DataFrame, config: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle count, and the component ``root`` of each non-root ``node``."""
    stats = materialize(_compute_shingle_stats(select_texts(docs), config))
    texts = select_texts(docs).where(col("doc_id").isNotNull())
    frequent = stats.select(inline("common")).groupBy("shingle")
    frequent = frequent.agg(
        F.sum("uses").alias("uses"), F.min("anchor").alias("anchor")
    )
    prefixes = _explode_prefixes(
        texts, select_most_frequent(frequent, config.broadcast_bytes).toArrow(), config
    )
    doc_bands = _assign_bands(_collect_anchors(prefixes, config), config).hint(
        "shuffle_hash"
    )
    banded = measure(
        texts.join(doc_bands, "doc_id"), tiles=F.max(array_max("seats.tiles"))
    )
    members = banded.rows.select("doc_id", "text", inline("seats"))
    roots = find_connected_components(
        materialize(_find_edges(_assign_first_pass_tiles(members), config))
    )
    if (banded.totals["tiles"] or 0) > 1:
        new_edges = measure(
            _find_edges(_assign_second_pass_tiles(members, roots.rows, config), config)
        )
        if new_edges.count:
            roots = find_connected_components(
                roots.rows.toDF("high", "low").union(new_edges.rows)
            )
    return stats.drop("common"), roots.rows


def _compute_shingle_stats(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Count each row's shingles. A block's first row also lists the block's repeated shingles."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            sets = compute_shingle_sets(block["text"], config.width)
            sizes = np.array([len(hashes) for hashes in sets])
            shingles = np.concatenate(sets)
            ordered = np.sort(shingles)
            repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
            idx = pd.Index(repeated).get_indexer(shingles)
            doc_ids = np.repeat(block["doc_id"].fill_null(0).to_numpy(), sizes)[
                idx >= 0
            ]
            anchors = np.full(len(repeated), np.iinfo(np.int64).max)
            np.minimum.at(anchors, idx[idx >= 0], doc_ids)
            stats = {
                "shingle": repeated,
                "uses": np.bincount(idx[idx >= 0]),
                "anchor": anchors,
            }
            offsets = [0] + [len(repeated)] * len(sets)
            frequent = pa.ListArray.from_arrays(
                offsets, pa.record_batch(stats).to_struct_array()
            )
            columns = {
                "doc_id": block["doc_id"],
                "n_shingles": sizes,
                "common": frequent,
            }
            yield pa.record_batch(columns)

    stats_type = "array<struct<shingle: bigint, uses: bigint, anchor: bigint>>"
    return texts.mapInArrow(
        compute_stats, f"doc_id bigint, n_shingles bigint, common {stats_type}"
    )


def _explode_prefixes(
    texts: DataFrame, frequent: pa.Table, config: JaccardJoinConfig
) -> DataFrame:
    """Emit one row per prefix shingle, with the shingle as its ``key``.

    A run of ``n_common`` frequent shingles is collapsed into one row keyed by their anchor.
    """
    lookup_arrays = [
        np.append(frequent[name].to_numpy(), 0) for name in ("uses", "anchor")
    ]
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        (pd.Index(frequent["shingle"].to_numpy()), *lookup_arrays)
    )

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (shingle_index, count_lookup, anchor_lookup), ratio = (
            broadcast_lookup.value,
            config.ratio,
        )
        for block in blocks(batches, _BLOCK_BYTES):
            sets = compute_shingle_sets(block["text"], config.width)
            sizes, shingles = np.array(
                [len(hashes) for hashes in sets]
            ), np.concatenate(sets)
            idx = shingle_index.get_indexer(shingles)
            counts = count_lookup[idx]
            overlaps = min_overlap(sizes, ratio)
            lengths = np.minimum(
                sizes, sizes - overlaps + 1 + 2 * overlaps // _IGNORED_SHINGLE_DIVISOR
            )
            rarest_per_doc = [
                start + counts[start:stop].argsort(kind="stable")[:length]
                for (start, stop), length in zip(
                    pairwise(lengths_to_offsets(sizes).tolist()), lengths
                )
            ]
            prefix_positions = np.concatenate(rarest_per_doc)
            idx = idx[prefix_positions]
            keys = np.where(idx >= 0, anchor_lookup[idx], shingles[prefix_positions])
            row_idx = np.repeat(np.arange(len(sets)), lengths)
            run_starts = np.flatnonzero(
                np.diff(keys, prepend=0) | np.diff(row_idx, prepend=-1)
            )
            row_idx = row_idx[run_starts]
            n_common = np.add.reduceat(idx >= 0, run_starts, dtype=np.int64)
            columns = {
                "key": keys[run_starts],
                "n_common": n_common,
                "size": sizes[row_idx],
            }
            yield pa.record_batch(columns | {"doc_id": block["doc_id"].take(row_idx)})

    return texts.mapInArrow(
        compute_prefixes, "key bigint, n_common bigint, size bigint, doc_id bigint"
    )


def _collect_anchors(prefixes: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each document's anchors, pruning low-overlap ones within its ignored-shingle budget.

    Frequent shingles are hot keys. Their anchor is already known, so they are also partitioned
    by document to avoid skew.
    """
    is_frequent = col("n_common") > 0
    key_window = Window.partitionBy("key", when(is_frequent, col("doc_id")))
    min_id = F.min("doc_id").over(key_window)
    max_id = F.max("doc_id").over(key_window)
    anchor = when(is_frequent, col("key")).when(min_id != max_id, min_id)
    overlap_window = Window.partitionBy("doc_id", "size").orderBy("shingles", "anchor")
    return (
        prefixes.withColumn("anchor", anchor)
        .where(col("anchor").isNotNull())
        .groupBy("anchor", "doc_id", "size")
        .agg(F.sum(greatest("n_common", lit(1))).alias("shingles"))
        .withColumn("so_far", F.sum("shingles").over(overlap_window))
        .where(col("so_far") * _IGNORED_SHINGLE_DIVISOR > _min_overlap(config))
        .select("anchor", "doc_id", "size")
    )


def _assign_bands(candidates: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Collect into ``seats`` the bands where each document has candidates, with their tile counts.

    Bands are power-of-two buckets of set size. A pair is compared in the band of its smaller set.
    """

    def size_to_band(size: Column) -> Column:
        return F.length(F.bin(size))

    bands = explode(
        sequence(size_to_band(_min_overlap(config)), size_to_band(col("size")))
    )
    members = materialize(candidates.withColumn("band", bands))
    has_pairs = (count("*") > 1) & (size_to_band(F.min("size")) == col("band"))
    n_tiles = _num_blocks(count("*"), F.sum("size"), config)
    groups = (
        members.groupBy(_GROUP_KEY)
        .agg(when(has_pairs, n_tiles).alias("tiles"))
        .dropna()
    )
    doc_bands = collect_list(struct(*_GROUP_KEY, "tiles", "size"))
    return (
        adaptive_lookup_join(members, groups, _GROUP_KEY)
        .groupBy("doc_id")
        .agg(doc_bands.alias("seats"))
    )


def _assign_first_pass_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each band into tiles. Replicated members link the tiles in a binary tree."""
    tile = hash_bucket(col("tiles"), "doc_id")
    is_representative = (tile > 0) & (
        hash_bucket(_REPRESENTATIVE_DIVISOR, "doc_id", "anchor") == 0
    )
    tiles = when(is_representative, array(tile, shiftright(tile, 1))).otherwise(
        array(tile)
    )
    tiled = members.withColumn("left", explode(tiles))
    return tiled.withColumns({"right": col("left"), "label": col("doc_id")})


def _assign_second_pass_tiles(
    members: DataFrame, roots: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Pair up the blocks of each multi-tile band, skipping pairs within its largest component."""
    labelled = (
        members.where(col("tiles") > 1)
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            *_GROUP_KEY,
            "doc_id",
            "size",
            "text",
            coalesce("root", "doc_id").alias("label"),
        )
    )
    labelled = materialize(labelled)
    components = labelled.groupBy(*_GROUP_KEY, "label")
    components = components.agg(count("*").alias("docs"), F.sum("size").alias("size"))
    largest = F.max(struct("docs", "size", "label"))
    groups = components.groupBy(_GROUP_KEY).agg(
        largest["label"].alias("main"),
        _num_blocks(largest["docs"], largest["size"], config).alias("settled"),
        _num_blocks(
            F.sum("docs") - largest["docs"], F.sum("size") - largest["size"], config
        ).alias("loose"),
    )
    n_other = col("loose")
    n_main = col("settled")
    is_main = col("label") == col("main")
    block_id = when(is_main, n_other + hash_bucket(n_main, "doc_id")).otherwise(
        hash_bucket(n_other, "doc_id")
    )
    paired_blocks = sequence(
        lit(0), when(is_main, n_other).otherwise(n_other + n_main) - 1
    )
    return (
        adaptive_lookup_join(labelled, groups.where(n_other > 0), _GROUP_KEY)
        .withColumn("partner", explode(array_remove(paired_blocks, block_id)))
        .withColumns(
            {"left": least(block_id, "partner"), "right": greatest(block_id, "partner")}
        )
    )


def _find_edges(tiled: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return (``high``, ``low``) edges between labels that connect all matches within each tile."""
    tile_key = [*_GROUP_KEY, "left", "right"]

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for block in blocks(batches, _BLOCK_BYTES)
            for row in zip(
                zip(*[block[name].to_numpy().tolist() for name in tile_key]),
                block["label"].to_numpy().tolist(),
                compute_shingle_sets(block["text"], config.width),
            )
            if len(row[2])
        )
        edges, ratio = set(), config.ratio
        for _, members in groupby(rows, itemgetter(0)):
            _, old_labels, sets = zip(*sorted(members, key=lambda row: len(row[2])))
            new_labels = cluster_similar_sets(
                sets, np.array(old_labels), ratio
            ).tolist()
            edges.update(
                (high, low) for high, low in zip(old_labels, new_labels) if high != low
            )
            if len(edges) > config.tile_shingles // 16:
                yield _edges_to_batch(edges)
                edges = set()
        yield _edges_to_batch(edges)

    partitioned = (
        tiled.select(*tile_key, "label", "text")
        .repartition(*tile_key)
        .sortWithinPartitions(*tile_key)
    )
    return partitioned.mapInArrow(compute_edges, "high bigint, low bigint")


def _edges_to_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    arrow_type = pa.struct({"high": pa.int64(), "low": pa.int64()})
    return pa.RecordBatch.from_struct_array(pa.array(list(edges), arrow_type))


def _min_overlap(config: JaccardJoinConfig) -> Column:
    """Return the overlap a set of this ``size`` needs, which is also a match's minimum size."""
    return _ceil_div(col("size") * config.ratio.numerator, config.ratio.denominator)


def _num_blocks(
    n_docs: Column, n_shingles: Column, config: JaccardJoinConfig
) -> Column:
    return greatest(
        _ceil_div(n_docs, config.tile_docs), _ceil_div(n_shingles, config.tile_shingles)
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    """Return ``dividend / divisor``, rounded up."""
    return call_function("div", dividend + (divisor - 1), lit(divisor))
