"""Quality rules: text statistics, fixed base rules, and a decision list learned from labels.

All per-document processing uses built-in Spark expressions.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starfold.functions.columns import let
from starfold.llm.corpus import select_texts, unused_column_name, sanitize_text
from starfold.llm.decision_lists import Rule, first_matching_rule, learn_rules

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

REPORTED_STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rule features other than the word count, as (numerator, denominator) pairs of statistics.
_RATIO_FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "mean_word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_size: int = 10_000
) -> list[Rule]:
    """Learn rejection rules from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Samples at most ``sample_size`` labelled documents by id hash and collects their features,
    not their text, to the driver. Null and conflicting labels are excluded, as are documents
    that fail the base rules. Returns an empty list unless both classes are represented.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .filter(col("worst") == col("best"))
        .orderBy(sample_key)
        .limit(sample_size)
    )
    examples = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    examples = examples.select(
        "doc_id", "best", _compute_text_stats(col("text")).alias("of_text")
    )
    features = _extract_features(col("of_text"))
    sample = (
        examples.filter(_base_rejection_reason(col("of_text")).isNull())
        .orderBy(sample_key, "of_text")
        .limit(sample_size)
        .select("best", *features.values())
        .collect()
    )
    quality, *feature_values = np.array(sample, float).reshape(-1, 1 + len(features)).T
    return learn_rules(dict(zip(features, feature_values)), quality == 0)


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add text statistics and rule results to each row, in one pass and without a shuffle.

    ``n_words``         runs of characters other than ASCII whitespace
    ``word_chars``      code points in those words
    ``n_symbols``       characters among ``#*$%&|<>``
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words covered by a five-word window that occurs more than once
    ``base_failed``     fewer than 10 words, or more than 20% of words repeated
    ``kept``            no base rule and none of ``rules`` matches
    ``reason``          the first matching rule, or null if the document is kept

    A null or empty text gets 0 for all statistics and fails the base rules. Rows, including
    duplicates, are evaluated independently. Existing columns with these names are replaced and
    all others preserved.
    """
    temp_col = unused_column_name(docs)
    stats = col(temp_col)
    reason = _rejection_reason(stats, rules)
    output_columns = {stat_name: stats[stat_name] for stat_name in REPORTED_STATS}
    output_columns |= {
        "base_failed": _base_rejection_reason(stats).isNotNull(),
        "kept": reason.isNull(),
    }
    docs_with_stats = docs.withColumn(temp_col, _compute_text_stats(sanitize_text()))
    return docs_with_stats.withColumns(output_columns | {"reason": reason}).drop(
        temp_col
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with their columns unchanged."""
    temp_col = unused_column_name(docs)
    docs_with_stats = docs.withColumn(temp_col, _compute_text_stats(sanitize_text()))
    return docs_with_stats.filter(
        _rejection_reason(col(temp_col), rules).isNull()
    ).drop(temp_col)


def _rejection_reason(stats: Column, rules: Sequence[Rule]) -> Column:
    return coalesce(
        _base_rejection_reason(stats),
        first_matching_rule(rules, _extract_features(stats)),
    )


def _base_rejection_reason(stats: Column) -> Column:
    n_words = stats["n_words"]
    n_repeat_words = stats["n_repeat_words"]
    too_short = when(n_words < MIN_WORDS, "too few words")
    return too_short.when(
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words, "too repetitive"
    )


def _extract_features(stats: Column) -> dict[str, Column]:
    ratios = {
        name: stats[numerator] / greatest(stats[denominator], lit(1))
        for name, (numerator, denominator) in _RATIO_FEATURES.items()
    }
    return ratios | {"n_words": stats["n_words"]}


def _compute_text_stats(text: Column) -> Column:
    """Return the statistics struct as a one-row generator, so it isn't inlined into filters."""

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return explode(zip_with(array(words), array(lines), build_stats))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, sorting to make duplicates adjacent.

    Most texts have no repeats, so a cheaper check for distinct window hashes runs first.
    """
    n_windows = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), n_windows - 1)

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def count_covered_words(duplicate_starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return least(get(duplicate_starts, i + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(duplicate_starts, non_overlapping_length),
            lit(0),
            lambda acc, x: acc + x,
        )

    def count_from_hashes(hashes: Column) -> Column:
        candidate_starts = _duplicate_window_starts(
            transform(hashes, lambda key, start: _window_struct(key, start))
        )
        candidates = transform(
            candidate_starts,
            lambda start: _window_struct(concat_ws(" ", *get_window(start)), start),
        )
        exact_count = let(
            sort_array(_duplicate_window_starts(candidates)), count_covered_words
        )
        return when(size(array_distinct(hashes)) == n_windows, 0).otherwise(exact_count)

    window_hashes = transform(starts, lambda start: xxhash64(*get_window(start)))
    return when(n_windows < 2, 0).otherwise(let(window_hashes, count_from_hashes))


def _window_struct(key: Column, start: Column) -> Column:
    return struct(key.alias("key"), start.alias("start"))


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the start offsets of windows whose key occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = get(sorted_windows, i - 1)
            next_window = get(sorted_windows, i + 1)
            return (window["key"] == prev_window["key"]) | (
                window["key"] == next_window["key"]
            )

        return F.filter(sorted_windows, is_duplicate)["start"]

    return let(sort_array(windows), find_duplicate_starts)
