"""Tests for CRF inference against brute force, and language identification on held-out texts."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from starfold.llm import jobs, language
from starfold.llm.crf import Crf
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    in_fold,
    generate_text,
    read_rows,
    write_corpus,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 80, lang), lang)
        for seed in range(15)
        for lang in SYLLABLES
    ]
    rows += [(None, "aa"), ("", "dd"), (generate_text(0, 9), None)]
    return language.fit_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )


def test_crf_inference_matches_brute_force():
    rng = np.random.default_rng(0)
    crf = Crf(
        *[rng.normal(size=shape).astype(np.float32) for shape in ((3, 9), (3, 3))]
    )
    offsets = np.array([0, 2, 2, 7, 8, 11])
    features = pa.array(rng.integers(0, 9, (11, 2)).tolist())
    scores = crf.scores(features)
    marginals = crf.forward_backward(crf.potentials(features), offsets)
    best_labels = crf.viterbi(features, offsets)
    for start, stop in pairwise(np.unique(offsets)):
        paths = np.array(list(product(range(3), repeat=stop - start)))
        transition_scores = crf.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        weights = np.exp(
            scores[np.arange(start, stop), paths].sum(1) + transition_scores
        )
        expected = [np.bincount(labels, weights) / weights.sum() for labels in paths.T]
        assert np.allclose(marginals[start:stop], expected, atol=1e-5)
        assert list(best_labels[start:stop]) == list(paths[weights.argmax()])


def test_held_out_accuracy(spark, sample_tables):
    true_langs = dict(read_rows(sample_tables, columns=("doc_id", "lang")))
    predictions = jobs.language_id(spark, sample_tables).collect()
    assert len(predictions) == len(true_langs) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert all(
        row["held_out"] == in_fold(row["doc_id"], 2, of=4) for row in predictions
    )
    is_correct = [
        row["lang_pred"] == true_langs[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, generate_text(i, 40), "zz" if in_fold(i, 2, of=4) else "aa")
        for i in range(40)
    ]
    predictions = jobs.language_id(spark, write_corpus(tmp_path, documents=rows))
    assert {row["lang_pred"] for row in predictions.collect()} == {"aa"}


def test_detects_language_switches_within_document(spark, model):
    spans = [("aa", 12), ("cc", 5), ("bb", 9), ("aa", 4)]
    text = " 42, ".join(generate_text(99, length, lang) for lang, length in spans)
    docs = make_documents_df(spark, [(1, text)])
    labelled = language.label_words(docs, model).first()["words"]
    assert [word["lang"] for word in labelled] == [
        lang for lang, n in spans for _ in range(n)
    ]
    prediction = language.identify_languages(docs, model).first()
    assert (prediction["lang_pred"], prediction["score"]) == (
        "aa",
        pytest.approx(16 / 30, abs=0.02),
    )
    assert language.drop_unidentified(docs, model, min_score=0.6).count() == 0


def test_unknown_word_is_labelled_from_context(spark, model):
    rows = [
        (1, f"{generate_text(7, 3, lang)} qq {generate_text(8, 3, lang)}")
        for lang in SYLLABLES
    ]
    labelled = language.label_words(make_documents_df(spark, rows), model).collect()
    assert [row["words"][3]["lang"] for row in labelled] == list(SYLLABLES)


def test_handles_edge_case_rows(spark, model):
    docs = make_documents_df(spark, EDGE_CASE_ROWS, "score", "lang_pred", "_")
    predictions = language.identify_languages(docs, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert (0.33 < row["score"] <= 1) if has_letter else row["score"] == 0
    assert language.drop_unidentified(docs, model).columns == docs.columns


def test_language_is_undetermined_without_labels(spark, odd_corpus, empty_corpus):
    assert {row[2:] for row in jobs.language_id(spark, odd_corpus).collect()} == {
        ("und", 0)
    }
    assert jobs.language_id(spark, empty_corpus).collect() == []
