"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from starfold.llm import jobs
from starfold.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.samples import (
    make_documents_df,
    lowercase_ascii,
    generate_text,
    read_rows,
    split_words,
)


def brute_force_clusters(rows, width=5, threshold=Fraction(4, 5)):
    shingle_sets = []
    for doc_id, text in rows:
        words = split_words(lowercase_ascii(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append((doc_id, {" ".join(words[i : i + width]) for i in starts}))
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            overlap
            and None not in (left_id, right_id)
            and overlap >= threshold * len(left | right)
        ):
            low, high = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return Counter(
        (doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in shingle_sets
    )


def generate_near_duplicates():
    """Generate groups of edited texts above and below the threshold, with shared boilerplate."""
    rng, texts = random.Random(0), []
    for seed, (length, n_variants) in enumerate(
        [(12, 15), (34, 30), (66, 90), (130, 60), (260, 30)]
    ):
        variants = [generate_text(seed, length).split()]
        for _ in range(n_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 40)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = generate_text(
                    rng.random(), 1
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{generate_text(77, 50)} {generate_text(100 + i, 2 + i % 14)}"
        for i in range(70)
    ]
    texts += [generate_text(78, 40)] * 120
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_brute_force(spark, corpus):
    actual = jobs.near_duplicates(spark, corpus).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(read_rows(corpus))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(tile_docs=6),
        JaccardJoinConfig(tile_shingles=900, broadcast_bytes=0),
        JaccardJoinConfig(width=2, threshold=0.4, tile_docs=20, broadcast_bytes=3000),
        JaccardJoinConfig(threshold=1),
    ],
)
def test_clusters_match_brute_force_across_join_configs(spark, as_on_a_cluster, join):
    rows = generate_near_duplicates()
    docs = make_documents_df(
        spark, rows, "size", "label", "anchor", "component_id"
    ).repartition(3)
    actual = find_near_duplicates(docs, join).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(
        rows, join.width, join.ratio
    )


def test_pair_at_threshold_is_deduplicated_across_bands(spark):
    words = generate_text(1, 39).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:32]).upper()),
        (3, " ".join(words[8:])),
    ]
    deduplicated = drop_near_duplicates(
        make_documents_df(spark, [*rows, (4, None), (5, "")], "node", "root")
    )
    assert deduplicated.columns == ["doc_id", "text", "node", "root"]
    assert sorted(row["doc_id"] for row in deduplicated.collect()) == [1, 3, 4, 5]
