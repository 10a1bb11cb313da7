"""String helpers for CSV records, movie titles, genre lists, emails and links."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    right,
    split,
    substring,
    when,
)

from starfold import rules

# One RFC 4180 field. Possessive quantifiers prevent a stack overflow on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_AND_COMMA_PATTERN = rf"\G({_FIELD_PATTERN}),"

_YEAR_SUFFIX_LENGTH = len(" (1999)")
_YEAR_DIGITS = 4


def split_csv_fields(line: Column) -> Column:
    """Split an RFC 4180 record into fields, keeping quotes; null if the quoting is malformed.

    Spark's CSV reader repairs malformed quoting and cannot distinguish a missing field from an
    empty one. Import jobs must reject lines with those errors, so they use this function instead.
    """
    quoted = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted
    )


def without_ends(text: Column) -> Column:
    """Drop the first and the last character."""
    return substring(text, 2, length(text) - 2)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field returned by ``split_csv_fields``."""
    unescaped = replace(without_ends(field), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return btrim(text, lit(" \t\n\v\f\r"))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def clean_title(title: Column) -> Column:
    """Trim a title, then drop its first and last characters if it starts with a double quote."""
    stripped = strip(title)
    return when(stripped.startswith('"'), without_ends(stripped)).otherwise(stripped)


def extract_title_name(title: Column) -> Column:
    """Extract ``Name`` from ``Name (1999)`` by position."""
    return left(title, length(title) - _YEAR_SUFFIX_LENGTH)


def extract_title_year(title: Column) -> Column:
    """Extract the string ``1999`` from ``Name (1999)`` by position."""
    return right(left(title, length(title) - 1), lit(_YEAR_DIGITS))


def parse_genres(genres: Column) -> Column:
    """Split ``A|B|C`` into non-empty genres; null if the first is the no-genres placeholder."""
    genre_names = split(genres, r"\|")
    return when(genre_names[0] != rules.NO_GENRES, array_remove(genre_names, ""))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return text.isNull() | (strip(text) == "")


def build_imdb_link(imdb_id: Column, base_url: str = "") -> Column:
    """Build a movie's IMDb path, or its full URL if ``base_url`` is given; null for a null id."""
    return concat(lit(base_url + rules.IMDB_PATH), imdb_id)
