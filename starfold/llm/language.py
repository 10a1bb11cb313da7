"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its byte n-grams, its affixes and its entry in a learned lexicon. Learned
transitions disambiguate words from their context, and a text may switch language at any word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    greatest,
    lit,
    substring,
    xxhash64,
)

from starfold.functions.columns import hash_bucket, typed_literal, deterministic_uniform
from starfold.llm.corpus import (
    MIB,
    get_bytes_and_offsets,
    segment_sums,
    batch_slices,
    lengths_to_offsets,
    unused_column_name,
    sanitize_text,
)
from starfold.llm.crf import Crf, fit_crf
from starfold.llm.terms import Terms, extract_word_terms

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_HASH_BITS = 17
_NGRAM_BYTES = (2, 3)
_AFFIX_BYTES = (4, 6)
_LEXICON_MIN_COUNT = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# Words per training chain, and the mean run length between language switches.
_CHAIN_WORDS = 24
_RUN_WORDS = 16
# Fraction of training words masked, so their language must be inferred from transitions alone.
_DROPOUT_RATE = 0.1

# Budget per inference batch: bytes of text multiplied by the number of languages.
_BLOCK_BYTES = 24 * MIB


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model: the languages in label order, the lexicon and the CRF."""

    languages: list[str]
    lexicon: pa.Array
    field: Crf

    def probabilities(self, texts: pa.Array) -> tuple[Terms, np.ndarray]:
        """Return the words that contain a letter and their per-language probabilities."""
        terms = _normalize_words(texts)
        potentials = self.field.potentials(
            _extract_features(terms.distinct, self.lexicon)
        )
        return terms, self.field.forward_backward(
            potentials.take(terms.index, 0), terms.starts
        )


def fit_language_model(
    docs: DataFrame, texts_per_language: int = 300, excerpt_chars: int = 800
) -> LanguageModel:
    """Fit a model on the rows that have both ``text`` and ``lang``.

    Samples about ``texts_per_language`` distinct texts per language, capped at twice the target
    overall, and takes ``excerpt_chars`` characters from a random offset in each. Labels are
    document-level, so runs of words from different texts are shuffled together to simulate
    code-switching. Without training data, the model predicts ``und`` for every text.
    """
    sample = _sample_training_texts(docs, texts_per_language, excerpt_chars)
    languages = sorted(set(sample["lang"].to_pylist())) or [UNDETERMINED]
    terms = _normalize_words(sample["text"].combine_chunks())
    labels = terms.per_entry(
        pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    )
    doc_freqs = np.bincount(terms.frequencies().index, minlength=len(terms.distinct))
    lexicon = terms.distinct.filter(doc_freqs >= _LEXICON_MIN_COUNT)

    rng = np.random.default_rng(0)
    run_ids = np.cumsum(rng.random(len(labels)) < 1 / _RUN_WORDS)
    shuffle_order = np.argsort(rng.permutation(len(labels) + 1)[run_ids], kind="stable")
    vocabulary = pa.concat_arrays([terms.distinct, pa.array([""])])
    is_masked = rng.random(len(labels)) < _DROPOUT_RATE
    word_ids = np.where(is_masked, len(terms.distinct), terms.index[shuffle_order])
    features = _extract_features(vocabulary, lexicon).take(word_ids)
    chain_offsets = np.append(np.arange(0, len(labels), _CHAIN_WORDS), len(labels))
    shape = len(languages), (1 << _HASH_BITS) + len(lexicon) + 1
    return LanguageModel(
        languages,
        lexicon,
        fit_crf(features, labels[shuffle_order], chain_offsets, shape),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the dominant language) and ``score`` (its expected fraction of words).

    Predictions use only the text. Ties are broken by language name. A text that is null or has
    no letters gets ``und`` with score 0. Rows, including duplicates, are labelled independently
    without a shuffle. Existing columns with these names are replaced and all others preserved.
    """
    temp_col = unused_column_name(docs)
    output_columns = {field: col(temp_col)[field] for field in ("lang_pred", "score")}
    return (
        docs.withColumn(temp_col, _predict_main_language(model))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose identified language scores at least ``min_score``, columns unchanged."""
    temp_col = unused_column_name(docs)
    prediction = col(temp_col)
    is_confident = (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["score"] >= min_score
    )
    return (
        docs.withColumn(temp_col, _predict_main_language(model))
        .filter(is_confident)
        .drop(temp_col)
    )


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``words``: the normalized form, language and probability of each word with a letter."""

    def label_batch(texts: pa.Array) -> pa.Array:
        terms, probs = model.probabilities(texts)
        fields = {
            "word": terms.distinct.take(terms.index),
            "lang": pa.array(model.languages).take(probs.argmax(1)),
            "probability": pa.array(probs.max(1)),
        }
        return pa.ListArray.from_arrays(
            terms.starts, pa.record_batch(fields).to_struct_array()
        )

    return_type = "array<struct<word: string, lang: string, probability: float>>"
    return docs.withColumn("words", _apply_in_blocks(model, label_batch, return_type))


def _predict_main_language(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        terms, probs = model.probabilities(texts)
        expected_counts = np.stack(
            [
                segment_sums(lang_probs.astype(float), terms.starts)
                for lang_probs in probs.T
            ],
            1,
        )
        languages = np.array([*model.languages, UNDETERMINED], object)
        predictions = languages[
            np.where(np.diff(terms.starts) > 0, expected_counts.argmax(1), -1)
        ]
        scores = np.zeros(len(texts))
        np.divide(
            expected_counts.max(1),
            expected_counts.sum(1),
            out=scores,
            where=predictions != UNDETERMINED,
        )
        fields = {
            "lang_pred": pa.array(predictions, pa.string()),
            "score": scores.round(5),
        }
        return pa.record_batch(fields).to_struct_array()

    return _apply_in_blocks(model, predict, "struct<lang_pred: string, score: double>")


def _apply_in_blocks(model: LanguageModel, batch_fn, return_type: str) -> Column:
    batch_bytes = _BLOCK_BYTES // max(4, len(model.languages))

    @arrow_udf(return_type)
    def label_languages(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[span]) for span in batch_slices(texts, batch_bytes)]
        )

    return label_languages(sanitize_text())


def _sample_training_texts(
    docs: DataFrame, texts_per_language: int, excerpt_chars: int
) -> pa.Table:
    labelled = docs.select(col("lang").cast("string"), sanitize_text())
    labelled = labelled.filter(col("lang").isNotNull() & (col("text") != ""))
    lang_counts = labelled.groupBy("lang").agg(approx_count_distinct("text"))
    lang_counts = lang_counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sample_rates = {lang: texts_per_language / count for lang, count in lang_counts}
    is_sampled = (
        deterministic_uniform("language", 0, "text")
        < typed_literal(sample_rates, "map<string, double>")[col("lang")]
    )
    n_offsets = greatest(F.length("text") - excerpt_chars, lit(0)) + 1
    excerpt = substring(
        "text", (hash_bucket(n_offsets, "text") + 1).cast("int"), excerpt_chars
    )
    sampled = (
        labelled.filter(is_sampled).select("lang", excerpt.alias("text")).distinct()
    )
    ordered = sampled.orderBy(xxhash64("text"), "lang")
    return ordered.limit(2 * texts_per_language * len(lang_counts)).toArrow()


def _normalize_words(texts: pa.Array) -> Terms:
    """Return the words that contain a letter, lowercased and stripped of digits and punctuation."""
    raw_terms = extract_word_terms(texts)
    lowercased = pc.utf8_lower(raw_terms.distinct)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_alpha), r"^\PL+|[^\pL\pM]\PL*", ""
    )
    stripped = pc.if_else(pc.equal(stripped, ""), None, stripped)
    encoded = pc.replace_with_mask(
        lowercased, has_non_alpha, stripped
    ).dictionary_encode()
    indices = encoded.indices.fill_null(-1).to_numpy().take(raw_terms.index)
    valid_positions = np.flatnonzero(indices >= 0)
    sequence = pa.DictionaryArray.from_arrays(
        indices[valid_positions], encoded.dictionary, safe=False
    )
    return Terms.of(sequence, np.searchsorted(valid_positions, raw_terms.starts))


def _extract_features(words: pa.Array, lexicon: pa.Array) -> pa.ListArray:
    """Return each word's feature ids: n-grams at every byte, then lexicon and affix features."""
    data, starts = get_bytes_and_offsets(
        pc.binary_join_element_wise("^", words, "$", "")
    )
    word_lengths = np.diff(starts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    remaining = np.repeat(starts[1:], word_lengths) - np.arange(
        len(data), dtype=np.int32
    )

    def hash_window(window: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (
            (window & _LOW_BYTE_MASKS.take(length)) * _HASH_MULTIPLIER
            >> (64 - _HASH_BITS)
        ).astype(np.int32)

    ngram_features = [
        hash_window(windows, np.minimum(remaining, size)) for size in _NGRAM_BYTES
    ]
    lexicon_ids = pc.index_in(words, lexicon).fill_null(len(lexicon)).to_numpy()
    word_features = [lexicon_ids + (1 << _HASH_BITS)]
    for size in _AFFIX_BYTES:
        length = np.minimum(word_lengths, size)
        word_features += [
            hash_window(windows[starts[:-1]], length),
            hash_window(windows[starts[1:] - length], length),
        ]

    offsets = lengths_to_offsets(
        len(ngram_features) * word_lengths + len(word_features)
    )
    is_ngram = np.ones(offsets[-1], bool)
    is_ngram[offsets[1:, None] - 1 - np.arange(len(word_features))] = False
    features = np.empty(offsets[-1], np.int32)
    features[is_ngram] = np.stack(ngram_features, 1).ravel()
    features[~is_ngram] = np.stack(word_features, 1).ravel()
    return pa.ListArray.from_arrays(offsets, features)
