"""Byte-level BPE encoding and decoding as Spark expressions.

During merging, a word is a byte array with four bytes per token: the UTF-8 encoding of the
code point ``U+10000 + rank``. Byte order therefore matches rank order, a token pair is a slice,
and ``replace`` merges every occurrence of a pair from left to right.
"""

import base64
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    col,
    crc32,
    flatten,
    greatest,
    inline,
    length,
    lit,
    replace,
    sequence,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

from starfold.functions.columns import typed_literal, let
from starfold.llm.corpus import MIB, blocks, select_texts
from starfold.llm.pretokens import pretokens
from starfold.llm.terms import BROADCAST_BYTES, select_most_frequent, build_vocabulary
from starfold.sources.checkpoints import materialize

_SYMBOL_CODEPOINT_OFFSET = 0x10000
_SYMBOL_BYTES = 4
_MERGES_PER_BUCKET = 3
_BLOCK_BYTES = 4 * MIB
_BLOCK_SCHEMA = """
    words array<binary>, known_ids array<array<int>>,
    docs array<struct<doc_id: bigint, word_at: array<int>>>
"""


@dataclass(frozen=True)
class Ranks:
    """A BPE vocabulary: the bytes of each token id, and the merged id for each mergeable pair."""

    pieces: list[bytes]
    merges: dict[tuple[int, int], int]

    @classmethod
    def read(cls, path: str) -> "Ranks":
        """Read a ``.tiktoken`` file. Each multi-byte piece must be a merge of two earlier ones."""
        with open(path, "rb") as file:
            ranks = {
                base64.b64decode(text): int(rank)
                for text, rank in map(bytes.split, file)
            }
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError(f"the ranks of {path} have gaps")
        merges = {
            _find_last_merge(piece, ranks): rank
            for piece, rank in ranks.items()
            if piece[1:]
        }
        return cls(sorted(ranks, key=ranks.get), merges)


def encode(
    docs: DataFrame, ranks: Ranks, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Tokenize each row and return its ``doc_id`` and token ``ids``, without special tokens.

    The most frequent words in the corpus, up to ``broadcast_bytes``, are encoded once and
    broadcast with their ids. Any other word is encoded once per block of documents that
    contains it. Documents look up their ids within their block and are never shuffled.

    Null or empty text yields no ids. Duplicate rows and null ids are encoded like any other
    row, other columns are ignored, and an empty table yields no rows.
    """
    frequent_terms = select_most_frequent(
        materialize(build_vocabulary(docs, pretokens).drop("count")), broadcast_bytes
    )
    token_ids = encode_word(col("term").cast("binary"), ranks)
    cache = frequent_terms.select("term", token_ids.alias("ids")).toArrow()
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(cache["term"].to_numpy()), cache["ids"].combine_chunks())
    )

    def pretokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_terms, cached_ids = broadcast_cache.value
        for block in blocks(batches, _BLOCK_BYTES):
            terms = pretokens(block["text"])
            cache_indices = cached_terms.get_indexer(
                terms.distinct.to_numpy(zero_copy_only=False)
            )
            word_indices = pa.ListArray.from_arrays(terms.starts, terms.index)
            block_docs = pa.record_batch(
                {"doc_id": block["doc_id"], "word_at": word_indices}
            )
            columns = {
                "words": terms.distinct.cast(pa.binary()),
                "known_ids": cached_ids.take(
                    pa.array(cache_indices, mask=cache_indices < 0)
                ),
                "docs": block_docs.to_struct_array(),
            }
            yield pa.record_batch(
                {
                    name: _to_single_list_array(values)
                    for name, values in columns.items()
                }
            )

    def assemble_documents(ids_by_word: Column) -> Column:
        def assemble_document(doc: Column) -> Column:
            ids = flatten(transform(doc["word_at"], lambda i: ids_by_word[i]))
            return struct(doc["doc_id"].alias("doc_id"), ids.alias("ids"))

        return transform("docs", assemble_document)

    encoded = zip_with(
        "known_ids", "words", lambda ids, word: coalesce(ids, encode_word(word, ranks))
    )
    return (
        select_texts(docs)
        .mapInArrow(pretokenize_batches, _BLOCK_SCHEMA)
        .select(inline(let(encoded, assemble_documents)))
    )


def encode_word(word: Column, ranks: Ranks) -> Column:
    """Encode a non-empty binary word as ids by repeatedly applying its lowest-ranked merge."""
    rank_map, num_buckets = _build_rank_map(ranks)

    def lookup_merge(pair: Column) -> Column:
        return rank_map[crc32(pair) % num_buckets][pair]

    def make_state(symbols: Column, is_done: Column) -> Column:
        return struct(symbols.cast("binary").alias("symbols"), is_done.alias("is_done"))

    def merge_step(state: Column, _: Column) -> Column:
        def apply_merge(merge: Column) -> Column:
            text = state["symbols"].cast("string")
            merged = replace(text, substring(merge, 2, 2), substring(merge, 1, 1))
            return make_state(coalesce(merged, text), merge.isNull())

        best_merge = array_min(
            transform(_sliding_windows(state["symbols"], 2), lookup_merge)
        )
        return when(state["is_done"], state).otherwise(let(best_merge, apply_merge))

    byte_ranks = {
        piece: rank for rank, piece in enumerate(ranks.pieces) if len(piece) == 1
    }
    alphabet = b"".join(byte_ranks).decode("ISO-8859-1")
    unmerged = translate(
        F.decode(word, "ISO-8859-1"), alphabet, _ranks_to_symbols(*byte_ranks.values())
    )
    return aggregate(
        array_repeat(lit(0), length(word) - 1),
        make_state(unmerged, lit(False)),
        merge_step,
        lambda final_state: transform(
            _sliding_windows(final_state["symbols"], 1),
            lambda symbol: F.ascii(symbol.cast("string")) - _SYMBOL_CODEPOINT_OFFSET,
        ),
    )


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. Null yields null; an unknown id raises an error."""
    return concat_pieces(ids, ranks.pieces)


def concat_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Concatenate ``pieces[id]`` for each of the ids."""
    lookup = typed_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    # array_join only accepts strings. Casting between binary and string preserves the bytes.
    lookup = lookup.cast("array<string>")
    return array_join(transform(ids, lambda token_id: lookup[token_id]), "").cast(
        "binary"
    )


def _build_rank_map(ranks: Ranks) -> tuple[Column, int]:
    """Return a literal mapping each pair to its merged token plus the pair, and the bucket count.

    Spark map lookups are linear scans, so the map is split into small buckets by key checksum.
    """
    buckets = [{} for _ in range(len(ranks.merges) // _MERGES_PER_BUCKET + 1)]
    for pair, rank in sorted(ranks.merges.items(), key=lambda merge: merge[1]):
        key = _ranks_to_symbols(*pair)
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = _ranks_to_symbols(
            rank, *pair
        )
    literal = typed_literal(buckets, "array<map<string, string>>").cast(
        "array<map<binary, string>>"
    )
    return literal, len(buckets)


def _sliding_windows(symbols: Column, size: int) -> Column:
    """Return all windows of ``size`` tokens. A shorter word is returned as a single window."""
    last_start = greatest(length(symbols) - size * _SYMBOL_BYTES + 1, lit(1))
    starts = sequence(lit(1), last_start, lit(_SYMBOL_BYTES))
    return transform(
        starts, lambda start: substring(symbols, start, size * _SYMBOL_BYTES)
    )


def _ranks_to_symbols(*ranks: int) -> str:
    return "".join([chr(_SYMBOL_CODEPOINT_OFFSET + rank) for rank in ranks])


def _find_last_merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Run BPE on the bytes of ``piece`` to find the only pair of ids that can merge into it."""
    piece_rank = ranks[piece]
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, piece_rank) for left, right in pairwise(parts)
        ]
        i = pair_ranks.index(min(pair_ranks))
        if pair_ranks[i] >= piece_rank:
            raise ValueError(f"{piece!r} is not a merge of earlier pieces")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
