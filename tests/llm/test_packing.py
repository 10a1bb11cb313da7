"""Tests that packing preserves all tokens, respects the sequence length and adds little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starfold.llm import jobs, packing
from starfold.llm.cutting_stock import plan_patterns, solve_relaxation
from starfold.llm.pretokens import load_tokenizer, tokenizer_path
from starfold.llm.tokenizing import WordEncoder, tokenize
from tests.llm.samples import make_documents_df, generate_text, read_rows


def reference_token_ids(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.WORD_TOKENIZER_FILE))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, np.array([*ids, 1], "<u4")


def sequence_lengths(assigned_pieces):
    lengths = defaultdict(int)
    for piece in sorted(assigned_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_every_token_is_packed_exactly_once(spark, corpus):
    assigned_pieces = jobs.packed_pieces(spark, corpus).collect()
    expected = Counter(
        (doc_id, start, len(piece), zlib.crc32(piece), len(ids))
        for doc_id, ids in reference_token_ids(read_rows(corpus))
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    )
    assert Counter(row[:5] for row in assigned_pieces) == expected
    lengths = sequence_lengths(assigned_pieces)
    assert max(lengths, default=0) <= 2048
    assert len(lengths) <= 1.015 * sum(lengths) / 2048 + 1


def test_fast_merges_match_reference_on_vocab_and_random_words():
    encoder = WordEncoder.of(load_tokenizer(tokenizer_path(jobs.WORD_TOKENIZER_FILE)))
    vocab = sorted(
        token.removesuffix("</w>") for token in encoder.tokenizer.get_vocab()
    )
    rng = random.Random(0)
    random_words = [
        "".join(rng.choices([*"éÜßЖяaaee", *vocab[::997]], k=6)) for _ in range(9000)
    ]
    random_words += ["".join(rng.choices(vocab, k=3)) for _ in range(9000)]
    texts = [" ".join(vocab), " ".join(random_words)]
    assert encoder.merges is not None
    expected = [ids.tobytes() for _, ids in reference_token_ids(enumerate(texts))]
    assert encoder.encode(pa.array(texts), 1).to_pylist() == expected


def test_packed_sequences_preserve_document_token_ids(spark):
    rows = [(i, generate_text(i, i % 30)) for i in range(90)]
    docs = make_documents_df(spark, rows, "ids", "length")
    tokenized = tokenize(docs, tokenizer_path(jobs.WORD_TOKENIZER_FILE), end_id=1)
    actual = Counter()
    for row in packing.pack_sequences(
        packing.split_into_pieces(tokenized, 50), 50, pad_id=7
    ).collect():
        ids = np.frombuffer(row["ids"], "<u4")
        assert len(ids) == 50 and set(ids[row["n_tokens"] :]) <= {7}
        pieces = np.split(ids[: row["n_tokens"]], row["offsets"][1:])
        actual.update(zip(row["doc_ids"], map(tuple, pieces)))
    assert actual == Counter(
        (doc_id, tuple(ids[start : start + 50]))
        for doc_id, ids in reference_token_ids(rows)
        for start in range(0, len(ids), 50)
    )


def test_handles_skewed_lengths_duplicate_rows_and_column_collisions(
    spark, as_on_a_cluster
):
    rows = [(3, "x", "x", "x", "x")] * 3000 + [(7, "y", "y", "y", "y")] * 1500
    pieces = spark.createDataFrame(rows, ["length", "size", "rank", "piece", "offset"])
    assigned_pieces = packing.assign_sequences(pieces, 13).collect()
    assert sequence_lengths(assigned_pieces) == [13] * 1500
    assert {piece[:4] for piece in assigned_pieces} == {row[:4] for row in rows}


def test_rejects_null_or_oversized_piece_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.assign_sequences(
            spark.createDataFrame([(5,), (None,), (14,)], "length int"), 13
        )


def test_lp_relaxation_reaches_known_optimum():
    lengths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, counts = solve_relaxation(lengths, demand, 100, gap=0)
    assert counts.sum() == pytest.approx(452.25) and counts @ patterns == pytest.approx(
        demand
    )


def test_pattern_plan_beats_first_fit_decreasing():
    # First-fit decreasing needs 11,000 sequences for this input.
    plan = plan_patterns(
        np.array([23, 26, 27, 51]), np.array([12_000, 6000, 6000, 6000]), 100
    )
    assert sum(count for _, count in plan) == 9000


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 10**11), min_size=1))
def test_pattern_plan_meets_demand_exactly(histogram):
    lengths, demand = np.array(sorted(histogram.items())).T
    plan = plan_patterns(lengths, demand, 60)
    assert all(pattern @ lengths <= 60 for pattern, _ in plan)
    assert list(sum(pattern * count for pattern, count in plan)) == list(demand)
