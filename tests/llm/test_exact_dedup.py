"""Test the Patricia trie against a dict, and exact deduplication against its reference SQL."""

from collections import Counter

import duckdb
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starfold.llm import jobs, jobs_sql
from starfold.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from starfold.llm.patricia import PatriciaTrie
from tests.llm.samples import make_documents_df, generate_text
from tests.support import collect_sorted_rows

KEY_STRATEGY = st.text("ab", max_size=6).map(str.encode)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(KEY_STRATEGY, st.integers())), KEY_STRATEGY.filter(len))
def test_trie_spill_retains_only_prefix_subtree(entries, prefix):
    trie = PatriciaTrie()
    for key, doc_id in entries:
        trie.insert(key, doc_id)
    canonical_ids = dict(sorted(entries, reverse=True))
    key_counts = Counter(key for key, _ in entries)
    expected = sorted((key, canonical_ids[key], n) for key, n in key_counts.items())
    assert sorted(trie.spill(prefix)) == [
        row for row in expected if not row[0].startswith(prefix)
    ]
    assert sorted(trie.spill()) == [
        row for row in expected if row[0].startswith(prefix)
    ]


def test_canonical_ids_match_reference_sql(spark, corpus):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'")
    expected = pa.table(conn.sql(jobs_sql.CANONICAL_IDS_SQL))
    actual = jobs.exact_duplicates(spark, corpus)
    assert actual.columns == expected.column_names
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_spills_and_skew_do_not_affect_results(spark, as_on_a_cluster):
    rows = [(i, generate_text(0 if i % 3 == 0 else i % 200, 20)) for i in range(1500)]
    docs = make_documents_df(spark, rows, "kept", "owner", "key").repartition(5)
    text_counts = Counter(text for _, text in rows)
    canonical_ids = {text: doc_id for doc_id, text in reversed(rows)}
    expected = [
        (doc_id, canonical_ids[text], text_counts[text], doc_id == canonical_ids[text])
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(
            find_exact_duplicates(docs, trie_bytes=1000).drop("text_sha256")
        )
        == expected
    )


def test_keeps_one_row_per_distinct_text(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (3, "A"),
        (4, None),
        (5, ""),
        (None, "a"),
    ]
    docs = make_documents_df(spark, [*rows, (None, "c")], "text_hash")
    expected = [(1, "a"), (1, "b"), (3, "A"), (4, None), (None, "c")]
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == [
        (*row, "extra") for row in expected
    ]
