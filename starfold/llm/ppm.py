"""Language model scoring: byte-level prediction by partial matching (PPM) and a unigram baseline.

Both models lowercase ASCII letters, split the text into words and append an end-of-text marker.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, shiftright

from starfold.llm.corpus import get_bytes_and_offsets
from starfold.llm.terms import (
    BROADCAST_BYTES,
    Terms,
    sum_over_terms,
    build_vocabulary,
    split_words,
    extract_word_terms,
)
from starfold.sources.checkpoints import materialize, measure

# This byte never occurs in UTF-8. It marks the end of a text and pads its initial contexts.
_END_BYTE = 0xFF
_END_WORD = " "
_ALPHABET = 256
_SMOOTHING = 0.5
_SLOT_BITS = 18

# Contexts below this order are few enough to broadcast. Each context of this order is the root
# of a subtree processed by a single task.
_SUBTREE_ORDER = 2


class ContextLevel:
    """The nodes at one depth of the context trie, stored as sorted arrays.

    An n-gram is packed into an integer: the lowest byte is the symbol and the higher bytes are
    its context, most recent first. A node's parent is its context without the oldest byte.
    """

    def __init__(
        self,
        order: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        parent: "ContextLevel | None",
    ):
        self.mask = _ngram_mask(order)
        self.parent = parent
        self.grams, ngram_indices = np.unique(
            ngrams[counts > 0] & self.mask, return_inverse=True
        )
        self.counts = np.bincount(ngram_indices, counts[counts > 0])
        self.contexts, node_indices = np.unique(self.grams >> 8, return_inverse=True)
        self.totals = np.bincount(node_indices, self.counts)
        self.symbols = np.bincount(node_indices)
        # Total count of each node's symbols in its parent, where they are excluded after an escape.
        self.ruled_out = np.bincount(
            node_indices, parent.count(self.grams) if parent else None
        )

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        """Return how often each n-gram's symbol followed its context at this order."""
        return np.append(self.counts, 0)[
            _find_positions(self.grams, ngrams & self.mask)
        ]

    def probabilities(
        self, ngrams: np.ndarray, excluded_counts: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's probability, subtracting ``excluded_counts`` from context totals.

        A context's escape count is its number of distinct symbols (Moffat's method C).
        """
        node_indices = _find_positions(self.contexts, (ngrams & self.mask) >> 8)
        totals, n_symbols, parent_excluded = (
            np.append(values, 0)[node_indices]
            for values in (self.totals, self.symbols, self.ruled_out)
        )
        weights = self.count(ngrams).astype(float)
        is_escape = weights == 0
        if self.parent:
            backoff_probs = self.parent.probabilities(
                ngrams[is_escape], parent_excluded[is_escape]
            )
        else:
            backoff_probs = 1 / (_ALPHABET - parent_excluded[is_escape])
        weights[is_escape] = np.maximum(n_symbols[is_escape], 1) * backoff_probs
        return weights / np.maximum(totals - excluded_counts + n_symbols, 1)


def compute_ppm_scores(
    docs: DataFrame,
    is_train: Column,
    order: int = 4,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Score every row with a PPM model trained on the rows where ``is_train`` is true.

    Returns ``doc_id``, ``text_hash``, ``score`` (log10 probability of the words joined by
    single spaces, plus the end marker) and the equivalent code length as ``bits_per_byte``.

    The trie holds every training context of up to ``order`` bytes and is never pruned. It is
    partitioned by subtree, and each distinct n-gram in the corpus is scored once. A subtree
    has at most ``256 ** (order - 1)`` n-grams, regardless of corpus size.

    A null or empty text is scored as just the end marker. Without training rows, every byte
    costs 8 bits. Duplicate rows and rows with null ids are each counted and scored. Other
    columns are ignored.
    """
    if not _SUBTREE_ORDER <= order <= 6:
        raise ValueError(f"order must be from {_SUBTREE_ORDER} to 6")
    extract_ngrams = partial(_byte_ngrams, order=order)
    ngrams = materialize(build_vocabulary(docs, extract_ngrams, "bigint", is_train))
    low_order_ngram = col("term").bitwiseAND(_ngram_mask(_SUBTREE_ORDER - 1))
    low_order_counts = ngrams.groupBy(low_order_ngram).sum("count").toArrow()
    base_level = _extend_context_levels(
        None,
        range(_SUBTREE_ORDER),
        low_order_counts[0].to_numpy(),
        low_order_counts[1].to_numpy(),
    )

    def score_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subtrees in _rebatch_by_subtree(batches):
            terms = subtrees["term"].to_numpy()
            counts = subtrees["count"].to_numpy()
            leaf_level = _extend_context_levels(
                base_level, range(_SUBTREE_ORDER, order + 1), terms, counts
            )
            score = np.log10(leaf_level.probabilities(terms, np.zeros(len(terms))))
            yield subtrees.select(["term", "uses"]).append_column(
                "score", pa.array(score)
            )

    subtree_root = shiftright(col("term").bitwiseAND(_ngram_mask(_SUBTREE_ORDER)), 8)
    ngram_scores = (
        ngrams.withColumn("root", subtree_root)
        .repartition("root")
        .sortWithinPartitions("root")
        .mapInArrow(score_ngrams, "term bigint, uses bigint, score double")
        .withColumn("n_symbols", lit(1).cast("bigint"))
    )
    bits_per_byte = (-col("score") * float(np.log2(10)) / col("n_symbols")).alias(
        "bits_per_byte"
    )
    scored = sum_over_terms(docs, extract_ngrams, ngram_scores, broadcast_bytes)
    return scored.select("doc_id", "text_hash", "score", bits_per_byte)


def compute_unigram_scores(
    docs: DataFrame, is_train: Column, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Score every row with a unigram model fit on the training rows, using add-0.5 smoothing.

    Returns ``doc_id``, ``text_hash``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and ``base_score`` (log10 probability). Nulls, empty texts and duplicates
    are handled as in ``compute_ppm_scores``.
    """
    is_known = col("count") > 0
    counts = measure(
        build_vocabulary(docs, _word_tokens, counted=is_train),
        tokens=F.sum("count"),
        distinct=count_if(is_known),
    )
    total_tokens = counts.totals["tokens"] or 0
    vocab_size = counts.totals["distinct"]
    probability = (col("count") + _SMOOTHING) / (
        total_tokens + _SMOOTHING * (vocab_size + 1)
    )
    term_scores = counts.rows.select(
        "term",
        "uses",
        lit(1).cast("bigint").alias("n_tokens"),
        is_known.cast("bigint").alias("n_known"),
        log10(probability).alias("base_score"),
    )
    train_tokens = lit(total_tokens).cast("bigint").alias("train_tokens")
    scored = sum_over_terms(docs, _word_tokens, term_scores, broadcast_bytes)
    return scored.select(
        "doc_id", "text_hash", "n_tokens", "n_known", train_tokens, "base_score"
    )


def _word_tokens(texts: pa.Array) -> Terms:
    words = extract_word_terms(texts)
    indices = np.insert(words.index, words.starts[1:], len(words.distinct))
    vocabulary = pa.concat_arrays([words.distinct, pa.array([_END_WORD])])
    sequence = pa.DictionaryArray.from_arrays(indices, vocabulary, safe=False)
    return Terms.of(sequence, words.starts + np.arange(len(words.starts)))


def _byte_ngrams(texts: pa.Array, order: int) -> Terms:
    """Return an n-gram for each byte and end marker, with ``order`` bytes of preceding context."""
    normalized = pc.binary_join(split_words(pc.ascii_lower(texts)), " ").fill_null("")
    data, starts = get_bytes_and_offsets(normalized)
    padded = np.insert(
        data, np.concatenate([np.zeros(7, np.int32), starts[1:]]), _END_BYTE
    )
    starts = starts + np.arange(len(starts))
    ngrams = np.ndarray(starts[-1], ">i8", padded, strides=(1,)) & _ngram_mask(order)
    for offset in range(order):
        positions = (starts[:-1] + offset)[np.diff(starts) > offset]
        ngrams[positions] |= _ngram_mask(order) ^ _ngram_mask(offset)
    return Terms.of(_dictionary_encode(ngrams), starts)


def _dictionary_encode(ngrams: np.ndarray) -> pa.DictionaryArray:
    """Dictionary-encode at twice Arrow's speed, falling back to Arrow only on hash collisions."""
    slots = (ngrams * 0x5851F42D4C957F2D).view(np.uint64)
    slots >>= 64 - _SLOT_BITS
    slots = slots.view(np.int64)
    hash_table = np.full(1 << _SLOT_BITS, -1)
    hash_table[slots] = ngrams
    collisions = np.flatnonzero(hash_table.take(slots) != ngrams)
    overflow = pa.array(ngrams[collisions]).dictionary_encode()
    stored_ngrams = hash_table[hash_table >= 0]
    indices = (np.cumsum(hash_table >= 0, dtype=np.int32) - 1).take(slots)
    indices[collisions] = len(stored_ngrams) + overflow.indices.to_numpy()
    return pa.DictionaryArray.from_arrays(
        indices, np.append(stored_ngrams, overflow.dictionary), safe=False
    )


def _ngram_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def _extend_context_levels(
    level: ContextLevel | None, orders: range, ngrams: np.ndarray, counts: np.ndarray
) -> ContextLevel:
    for order in orders:
        level = ContextLevel(order, ngrams, counts, level)
    return level


def _find_positions(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is absent."""
    positions = np.searchsorted(sorted_values, targets)
    return np.where(np.append(sorted_values, -1)[positions] == targets, positions, -1)


def _rebatch_by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``root`` so that no subtree spans multiple batches."""
    buffered = []
    for batch in batches:
        roots = batch["root"].to_numpy()
        if last_root_start := int(np.searchsorted(roots, roots[-1])):
            yield pa.concat_batches([*buffered, batch[:last_root_start]])
            buffered = []
        buffered.append(batch[last_root_start:])
    if buffered:
        yield pa.concat_batches(buffered)
