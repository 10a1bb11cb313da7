"""Tests that the corpus pipeline drops injected bad records and keeps all others."""

import pytest

import corpus_pipeline
from starfold.llm.corpus import read_table
from tests.llm.samples import EDGE_CASE_ROWS, SYLLABLES, generate_text, write_corpus


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean = [
        (i, generate_text(i, 90, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 20)
    ]
    # Synthetic bad records that the pipeline should drop.
    multilingual_text = " ".join(generate_text(7, 30, lang) for lang in SYLLABLES)
    noisy = [
        (200 + i, generate_text(200 + i, 60).replace(" ", "### "), "aa")
        for i in range(12)
    ]
    bad_rows_by_stage = {
        "language_id": [
            (100, None, "aa"),
            (101, "12 34 " * 20, "aa"),
            (102, multilingual_text, None),
        ],
        "quality_rules": [
            *noisy,
            (220, "kalo " * 50, "aa"),
            (221, generate_text(1, 4), "aa"),
        ],
        "exact_dedup": [(-1, clean[0][1].upper(), "aa"), (-2, *clean[1][1:]), clean[2]],
        "jaccard_join": [
            (300, clean[3][1] + " kalo", "aa"),
            (301, "kalo " + clean[3][1], "aa"),
        ],
    }
    rows = clean + [row for rows in bad_rows_by_stage.values() for row in rows]
    labels = [(row[0], 1) for row in clean[:30]] + [(row[0], 0) for row in noisy[:6]]
    tables = write_corpus(tmp_path, documents=rows, labels=labels)

    pieces = corpus_pipeline.run(spark, tables, str(tmp_path / "out"))
    for stage, bad_rows in bad_rows_by_stage.items():
        for row in bad_rows:
            rows.remove(row)
        assert sorted(
            spark.read.parquet(str(tmp_path / "out" / stage)).collect()
        ) == sorted(rows)
    assert sorted(piece["doc_id"] for piece in pieces.collect()) == list(range(60))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_column_collisions(
    spark, odd_corpus, name, stage
):
    colliding_columns = (
        "score kept keep_id node root length start size _ ____________".split()
    )
    docs = read_table(spark, odd_corpus, "documents").selectExpr(
        "doc_id",
        "text",
        "'aa' as lang",
        *[f"'extra' as {column}" for column in colliding_columns],
    )
    result = stage(spark, docs, odd_corpus)
    assert name == "packing" or result.schema == docs.schema
    assert (
        {50, 51}
        <= {row["doc_id"] for row in result.collect()}
        <= {row[0] for row in EDGE_CASE_ROWS}
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
