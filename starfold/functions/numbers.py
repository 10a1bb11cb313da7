"""Strict numeric parsing and plain decimal formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    concat,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    rpad,
    sqrt,
    substring_index,
    when,
)

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def finite_or_null(number: Column) -> Column:
    """Return the number if it is finite, otherwise null."""
    return when(is_finite(number), number)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits as a bigint, allowing a sign and surrounding spaces; null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional fractional part. Exponents and NaN yield null."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def format_decimal(number: Column) -> Column:
    """Format a double without an exponent or trailing zeros: ``4``, ``3.5``, ``0.00001``."""
    text = F.abs(number).cast("string")
    digits = regexp_replace(text, r"\.|0*E.*", "")
    decimal_pos = substring_index(text, "E", -1).try_cast("int") + 1
    unsigned = (
        when(text.endswith(".0"), substring_index(text, ".", 1))
        .when(~text.contains("E"), text)
        .when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(decimal_pos >= length(digits), rpad(digits, decimal_pos, "0"))
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
    )
    return concat(when(number < 0, "-").otherwise(""), unsigned)


def squared_norm(vector: Column) -> Column:
    """Return the sum of squares of an array's elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)


def root_mean_square(error: Column) -> Column:
    """Aggregate errors into their root mean square; null if there are none."""
    return sqrt(avg(error * error))
