"""Tests for quality statistics against plain Python, and learned rules against held-out labels."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from starfold.llm import jobs, quality
from starfold.llm.corpus import read_table
from starfold.llm.decision_lists import Condition, Rule, learn_rules
from tests.llm.samples import make_documents_df, generate_text, read_rows, split_words


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_and_base_rules_match_reference(spark, corpus):
    evaluated = jobs.quality_rules(spark, corpus).collect()
    expected = Counter(
        (doc_id, *reference_statistics(text)) for doc_id, text in read_rows(corpus)
    )
    assert Counter(row[:7] for row in evaluated) == expected
    assert all(row["kept"] == (row["reason"] is None) for row in evaluated)
    assert not any(row["kept"] and row["base_failed"] for row in evaluated)


def test_base_rules_at_threshold_boundaries(spark):
    repetitive_prefix = "a b c d e x a b c d e "
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        repetitive_prefix + generate_text(1, 39),
        repetitive_prefix + generate_text(1, 38),
    ]
    evaluated = quality.evaluate_quality(
        make_documents_df(spark, list(enumerate(texts))), []
    )
    reasons = [row["reason"] for row in evaluated.orderBy("doc_id").collect()]
    assert reasons == ["too few words", None, None, "too repetitive"]


def test_learned_rules_generalize_to_held_out_documents(spark, large_tables):
    docs, labels = (
        read_table(spark, large_tables, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    rules = quality.learn_quality_rules(
        docs, labels.filter(~is_held_out), sample_size=1500
    )
    evaluated = quality.evaluate_quality(
        docs.join(labels.filter(is_held_out), "doc_id"), rules
    )
    pass_rate = avg(col("kept").cast("int"))
    pass_rate_by_label = dict(
        evaluated.filter("not base_failed").groupBy("quality").agg(pass_rate).collect()
    )
    assert 1 <= len(rules) <= 6
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.3


def test_recovers_known_decision_list_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (
        features["c"] > 0.9
    )
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.03))
    assert (
        np.mean(np.any([rule.holds(features) for rule in rules], 0) == true_labels)
        > 0.99
    )
    assert len(rules) <= 4


def test_reports_first_matching_rule_and_preserves_extra_columns(spark):
    is_long = Condition("n_words", True, 20)
    is_mostly_uppercase = Condition("capital_share", True, 0.5)
    rules = [Rule((is_long, is_mostly_uppercase)), Rule((is_mostly_uppercase,))]
    rows = [
        (1, generate_text(1, 30).upper()),
        (2, generate_text(2, 15).upper()),
        (3, generate_text(3, 30)),
    ]
    docs = make_documents_df(spark, rows, "kept", "n_words", "_", "a.b")
    evaluated = quality.evaluate_quality(docs, rules).orderBy("doc_id").collect()
    assert [row["reason"] for row in evaluated] == [*map(str, rules), None]
    assert quality.drop_low_quality(docs, rules).collect() == [
        (*rows[2], *["extra"] * 4)
    ]


def test_learns_no_rules_from_invalid_labels(spark):
    docs = make_documents_df(
        spark,
        [
            (1, generate_text(1, 30).upper()),
            (2, generate_text(2, 30)),
            (3, generate_text(3, 30)),
        ],
    )
    labels = [(1, 0), (1, 1), (2, 1), (3, None), (None, 0), (9, 0)]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    assert quality.learn_quality_rules(docs, labels) == []


def test_filter_computes_statistics_once_without_python_udf_or_shuffle(
    spark, sample_tables, capsys
):
    rules = [Rule((Condition("symbol_share", True, 0.1),))]
    quality.drop_low_quality(
        read_table(spark, sample_tables, "documents"), rules
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
