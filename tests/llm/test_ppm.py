"""Tests for language model scores against reference byte-level PPM and unigram models."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starfold.llm import jobs
from starfold.llm.ppm import ContextLevel, compute_ppm_scores
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lowercase_ascii,
    in_fold,
    generate_text,
    read_rows,
    split_words,
)


def extract_ngrams(text, order):
    data = (
        b"\xff" * order
        + " ".join(split_words(lowercase_ascii(text))).encode()
        + b"\xff"
    )
    return [data[i : i + order + 1] for i in range(len(data) - order)]


def reference_ppm(train_texts, order):
    counts_by_context = defaultdict(Counter)
    for ngram, count in Counter(
        ngram for text in train_texts for ngram in extract_ngrams(text, order)
    ).items():
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += count

    @cache
    def log_prob(ngram):
        escape_prob, excluded = 1, set()
        for start in range(order + 1):
            if next_byte_counts := counts_by_context[ngram[start:-1]]:
                allowed = next_byte_counts.keys() - excluded
                total = len(next_byte_counts) + sum(
                    next_byte_counts[byte] for byte in allowed
                )
                if ngram[-1] in next_byte_counts:
                    return math.log10(escape_prob * next_byte_counts[ngram[-1]] / total)
                escape_prob *= len(next_byte_counts) / total
                excluded |= set(next_byte_counts)
        return math.log10(escape_prob / (256 - len(excluded)))

    return lambda text: sum(map(log_prob, extract_ngrams(text, order)))


def assert_close(actual, expected):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (row[0] is None, row[0], row[-1]))

    assert len(actual) == len(expected)
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert row[0] == expected_row[0] and row[1:] == pytest.approx(
            expected_row[1:], rel=1e-9
        )


def test_unigram_and_ppm_scores_match_reference(spark, corpus):
    rows = read_rows(corpus)
    train_texts = [text for doc_id, text in rows if not in_fold(doc_id, 1, of=5)]
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(lowercase_ascii(text)), None]
    )
    total = counts.total()
    ppm = reference_ppm(train_texts, 4)
    expected = []
    for doc_id, text in rows:
        token_freqs = np.array(
            [counts[token] for token in [*split_words(lowercase_ascii(text)), None]]
        )
        unigram_score = np.log10(
            (token_freqs + 0.5) / (total + 0.5 * (len(counts) + 1))
        ).sum()
        n_in_vocab = np.count_nonzero(token_freqs)
        expected.append(
            (
                doc_id,
                in_fold(doc_id, 1, 5),
                len(token_freqs),
                n_in_vocab,
                total,
                unigram_score,
                ppm(text),
            )
        )
    assert_close([row[:7] for row in jobs.lm_scores(spark, corpus).collect()], expected)


@pytest.mark.parametrize("order, broadcast_bytes", [(2, 0), (6, 20_000)])
def test_shuffle_join_scores_match_reference_across_orders(
    spark, as_on_a_cluster, order, broadcast_bytes
):
    docs = make_documents_df(spark, EDGE_CASE_ROWS, "score", "term", "count", "counted")
    actual = compute_ppm_scores(docs, col("doc_id") > 11, order, broadcast_bytes)
    ppm = reference_ppm(
        [text for doc_id, text in EDGE_CASE_ROWS if (doc_id or 0) > 11], order
    )
    expected = [(doc_id, ppm(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_close(actual.select("doc_id", "score").collect(), expected)


@pytest.mark.parametrize("context", [b"ren", b"lo ", b"zzo", b"zzz"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = np.array(
        [int.from_bytes(ngram) for ngram in extract_ngrams(generate_text(1, 200), 3)]
    )
    level = None
    for order in range(4):
        level = ContextLevel(order, ngrams, np.ones(len(ngrams)), level)
    candidate_ngrams = np.arange(256) + (int.from_bytes(context) << 8)
    assert level.probabilities(candidate_ngrams, np.zeros(256)).sum() == pytest.approx(
        1
    )


def test_bits_per_byte_is_lower_in_domain_and_eight_when_untrained(spark):
    docs = make_documents_df(
        spark,
        [
            (1, generate_text(1, 2000)),
            (2, generate_text(2, 50)),
            (3, generate_text(2, 50)[::-1]),
        ],
    )
    bits = dict(
        compute_ppm_scores(docs, col("doc_id") == 1)
        .select("doc_id", "bits_per_byte")
        .collect()
    )
    assert bits[2] < 2 < 6 < bits[3]
    untrained = compute_ppm_scores(docs, lit(False)).collect()
    assert [row["bits_per_byte"] for row in untrained] == pytest.approx([8] * 3)
