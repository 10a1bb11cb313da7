"""Tests for BPE encoding and token counts against the reference tokenizer libraries."""

import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from starfold.llm import bpe, jobs
from starfold.llm.pretokens import SPLIT_PATTERN, pretokens, tokenizer_path
from starfold.llm.token_counts import count_tokens
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, read_rows

EDGE_CASE_TEXT_STRATEGY = st.text("aZé日1's.|<> \n\r\t  　", max_size=14)


def reference_encoding(ranks):
    rank_by_token = {token: rank for rank, token in enumerate(ranks.pieces)}
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=rank_by_token, special_tokens={}
    )


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.BYTE_TOKENIZER_FILE))
    for doc_id, text in rows:
        tokens = tokenizer.encode(text or "", add_special_tokens=False)
        yield doc_id, len((text or "").encode()), len(tokens)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
def test_pretokens_match_regex_split(texts):
    pre_tokenizer = Split(Regex(SPLIT_PATTERN), "isolated")
    terms = pretokens(pa.array(["skipped", *texts])[1:])
    actual = pa.ListArray.from_arrays(
        terms.starts, terms.distinct.take(terms.index)
    ).to_pylist()
    assert actual == [
        [match for match, _ in pre_tokenizer.pre_tokenize_str(text)] for text in texts
    ]


def test_round_trip_matches_tiktoken_ids_and_restores_text(spark, corpus):
    encoding = reference_encoding(bpe.Ranks.read(tokenizer_path(jobs.BYTE_RANKS_FILE)))
    expected = Counter()
    for doc_id, text in read_rows(corpus):
        ids = encoding.encode_ordinary(text or "")
        payloads = [struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()]
        expected[
            doc_id, len(ids), *[hashlib.sha256(data).hexdigest() for data in payloads]
        ] += 1
    assert Counter(map(tuple, jobs.bpe_round_trip(spark, corpus).collect())) == expected


def test_encoding_matches_tiktoken_on_vocab_and_random_concatenations(spark):
    ranks = bpe.Ranks.read(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    vocab = [token.decode(errors="ignore") for token in ranks.pieces]
    rng = random.Random(0)
    texts = vocab + ["".join(rng.choices(vocab, k=5)) for _ in range(3000)]
    docs = make_documents_df(spark, list(enumerate(texts)), "ids", "words", "docs")
    actual = dict(bpe.encode(docs, ranks, broadcast_bytes=200_000).collect())
    assert actual == dict(
        enumerate(map(reference_encoding(ranks).encode_ordinary, texts))
    )


def test_rejects_ranks_not_derivable_from_merges(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 1\nYWJh 2\n")
    with pytest.raises(ValueError, match="not a merge"):
        bpe.Ranks.read(str(tmp_path / "ranks"))


def test_token_counts_match_reference(spark, corpus):
    expected = [
        (*row, row[2] > 512) for row in reference_token_counts(read_rows(corpus))
    ]
    assert Counter(map(tuple, jobs.token_counts(spark, corpus).collect())) == Counter(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 5_000])
def test_token_counts_are_independent_of_broadcast_size(
    spark, as_on_a_cluster, broadcast_bytes
):
    docs = make_documents_df(
        spark, EDGE_CASE_ROWS, "term", "n_tokens", "uses", "text_hash"
    )
    counts = count_tokens(
        docs, tokenizer_path(jobs.BYTE_TOKENIZER_FILE), broadcast_bytes
    )
    assert Counter(map(tuple, counts.collect())) == Counter(
        reference_token_counts(EDGE_CASE_ROWS)
    )


def test_count_tokens_rejects_unsupported_pre_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []), tokenizer_path(jobs.WORD_TOKENIZER_FILE)
        )
