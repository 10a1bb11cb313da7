"""Strict JSON parsing and serialization helpers for recommendation results.

A result is a JSON object mapping movie id to score. The user table stores it double-encoded,
as a JSON string containing the serialized object.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from starfold.functions.columns import let
from starfold.functions.numbers import is_finite, parse_integer
from starfold.functions.text import without_ends

STRING_MARKER = "_"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column, data_type: str) -> Column:
    """Parse exactly one JSON value as SQL type ``data_type``; return null for any other input.

    ``from_json`` ignores trailing content after the first value. Wrapping the text in an array
    with an extra element turns trailing content into a syntax error.
    """
    wrapped = concat(lit("["), text, lit(",null]"))
    parsed = from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS)
    return let(parsed, lambda values: when(size(values) == 2, get(values, 0)))


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string in the text, including keys, with ``STRING_MARKER``.

    Any JSON value can be parsed as a string, which yields its text. The marker then
    distinguishes actual strings from numbers, arrays and objects.
    """
    return regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"', f'"{STRING_MARKER}$1"')


def marked_string(value: Column) -> Column:
    """Strip the marker added by ``mark_strings``, or return null if the value is not a string."""
    return when(value.startswith(STRING_MARKER), substr(value, lit(2)))


def decode_string(text: Column) -> Column:
    """Decode a JSON string; return null for any other input."""
    return when(text.rlike(r'\A\s*"'), parse_json(text, "string"))


def encode_string(text: Column) -> Column:
    """Encode text as a JSON string."""
    return let(to_json(array(text)), without_ends)


def extract_member_json(document: Column, name: str) -> Column:
    """Extract one member of an object as JSON text, preserving any duplicate keys inside it."""
    text = parse_json(document, f"struct<{name}: string>")[name]
    # Parsing as text strips the quotes, so a string containing JSON would look like an object.
    variant_json = to_json(parse_json(document, f"struct<{name}: variant>")[name])
    quoted_string = let(variant_json, lambda value: when(value.startswith('"'), value))
    return coalesce(quoted_string, text, lit("null"))


def parse_result_entries(result: Column) -> Column:
    """Parse a result into an array of (movie_id, score), by descending score, then ascending id.

    Members without an integer key and a numeric value are skipped. Duplicate movies keep their
    highest score. Input that is not a JSON object yields an empty array.
    """

    def to_sort_key(member: Column) -> Column:
        score = member["value"].try_cast("double") + 0.0
        movie_id = parse_integer(substr(member["key"], lit(2)))
        return struct((-score).alias("minus"), movie_id.alias("movie_id"))

    def is_valid_entry(member: Column) -> Column:
        return member["movie_id"].isNotNull() & is_finite(member["minus"])

    def deduplicate_by_movie(ranked: Column) -> Column:
        ids = ranked["movie_id"]
        deduped = F.filter(
            ranked, lambda x, i: array_position(ids, x["movie_id"]) == i + 1
        )
        return when(size(array_distinct(ids)) == size(ids), ranked).otherwise(deduped)

    def to_entry(member: Column) -> Column:
        return struct(
            member["movie_id"].alias("movie_id"), (-member["minus"]).alias("score")
        )

    parsed = parse_json(mark_strings(result), "map<string, string>")
    members = transform(map_entries(parsed), to_sort_key)
    ranked = let(sort_array(F.filter(members, is_valid_entry)), deduplicate_by_movie)
    return coalesce(transform(ranked, to_entry), array())
