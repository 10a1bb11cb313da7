"""Build word shingle sets as sorted arrays and cluster the similar sets within a tile."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from starfold.llm.corpus import as_list
from starfold.llm.terms import extract_word_terms

_BITS_PER_SHINGLE = 8


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words. A text without words yields none.
    """
    terms = extract_word_terms(texts)
    term_bytes = as_list(terms.distinct.cast(pa.binary()))
    term_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, term_bytes), np.uint64, len(term_bytes)
    )
    word_hashes = term_hashes.view(np.int64).take(terms.index)
    factors = np.cumprod(np.full(width, 0x5851F42D4C957F2D, np.int64))
    window_hashes = np.zeros(max(0, len(word_hashes) - width + 1), np.int64)
    for offset, factor in enumerate(factors):
        window_hashes += word_hashes[offset : offset + len(window_hashes)] * factor

    def get_shingles(start: int, stop: int) -> np.ndarray:
        if start == stop:
            return word_hashes[:0]
        if stop - start < width:
            return (word_hashes[start:stop] * factors[: stop - start]).sum(
                keepdims=True
            )
        sorted_hashes = np.sort(window_hashes[start : stop - width + 1])
        duplicates = (sorted_hashes[1:] == sorted_hashes[:-1]).nonzero()[0]
        return (
            np.delete(sorted_hashes, duplicates) if len(duplicates) else sorted_hashes
        )

    return [get_shingles(*span) for span in pairwise(terms.starts.tolist())]


def min_overlap(size, threshold: Fraction):
    """Return the minimum overlap a set of ``size`` shingles needs to reach ``threshold``."""
    return -(-size * threshold.numerator // threshold.denominator)


def cluster_similar_sets(
    sets: list[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the cluster labels of sets whose Jaccard similarity is at least ``threshold``.

    ``sets`` must be sorted by ascending size. Merged clusters keep the smaller label.

    Each bit that differs between two signatures implies a shingle found in only one set, so bit
    counts give an upper bound on the overlap (Sandes, Teodoro and Melo 2020). Exact intersections
    are computed only for pairs that pass this filter and are not already in the same cluster.
    """
    labels = labels.copy()
    sizes = np.array([len(shingles) for shingles in sets])
    signatures = _build_signatures(
        sets, max(6, int(_BITS_PER_SHINGLE * sizes[-1]).bit_length())
    )
    candidate_starts = np.searchsorted(sizes, min_overlap(sizes, threshold))
    overlap_ratio = threshold / (1 + threshold)
    for current in range(1, len(sets)):
        start = candidate_starts[current]
        others = start + (labels[start:current] != labels[current]).nonzero()[0]
        if not len(others):
            continue
        size_sums = sizes[others] + sizes[current]
        hamming = np.bitwise_count(signatures[others] ^ signatures[current]).sum(
            1, dtype=np.int64
        )
        slack = (size_sums - hamming) // 2 - min_overlap(size_sums, overlap_ratio)
        candidates = others[np.argsort(-slack)[: np.count_nonzero(slack >= 0)]]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            required_overlap = min_overlap(
                sizes[candidate] + sizes[current], overlap_ratio
            )
            if _intersection_size(sets[candidate], sets[current]) >= required_overlap:
                min_label, max_label = sorted([labels[candidate], labels[current]])
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]
    return labels


def _build_signatures(sets: list[np.ndarray], hash_bits: int) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, setting a bit for each shingle."""

    def build_signature(shingles: np.ndarray) -> np.ndarray:
        bits = np.zeros(1 << hash_bits, bool)
        bits[shingles >> (64 - hash_bits)] = True
        return np.packbits(bits).view(np.uint64)

    return np.array([build_signature(shingles) for shingles in sets])


def _intersection_size(small: np.ndarray, large: np.ndarray) -> int:
    return np.count_nonzero(large.take(large.searchsorted(small), mode="clip") == small)
