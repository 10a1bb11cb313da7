"""Parse and validate CSV lines, producing typed values or a rejection reason for each.

Every validator returns line_no, raw_line, ``status`` and the file's value columns. The status
is ``ok``, ``header`` or the first validation error found.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    isnull,
    lit,
    min_by,
    when,
)
from pyspark.sql.types import StructType

from starfold import schemas
from starfold.functions import text
from starfold.functions.columns import first_match
from starfold.functions.numbers import parse_decimal, parse_integer
from starfold.functions.times import from_epoch_seconds
from starfold.operators.catalog import get_catalog_ids
from starfold.operators.joins import lookup_join
from starfold.sources.checkpoints import measure

_PARSERS = {
    schemas.LONG: parse_integer,
    schemas.DOUBLE: parse_decimal,
    schemas.TEXT: lambda x: x,
}


def read_header(lines: DataFrame) -> str | None:
    """Return the header line. It appears more than once when files are concatenated."""
    return lines.agg(min_by("raw_line", "line_no")).first()[0]


def parse_records(
    lines: DataFrame, schema: StructType, exact: bool = False
) -> DataFrame:
    """Parse lines into the typed fields of ``schema``, with null for unparseable values.

    Adds ``is_whole``, which is true if the line is correctly quoted and has at least the
    expected number of fields, or exactly that number if ``exact`` is set.
    """
    n_fields = coalesce(array_size("fields"), lit(0))
    is_well_formed = n_fields == len(schema) if exact else n_fields >= len(schema)
    raw_values = {
        name: text.unquote(get("fields", i)) for i, name in enumerate(schema.names)
    }
    return (
        lines.withColumn("fields", text.split_csv_fields(col("raw_line")))
        .withColumns({"is_whole": is_well_formed, **raw_values})
        .withColumns(
            {field.name: _PARSERS[field.dataType](col(field.name)) for field in schema}
        )
    )


def _validate_records(
    records: DataFrame,
    value_cols: list[str],
    error_conditions: dict[str, Column],
    header: str | None = None,
) -> DataFrame:
    """Assign a status to each record, materializing the records so they are parsed only once.

    The same pass detects the header if none is given.
    """
    validation_status = first_match(
        "ok", bad_fields=~col("is_whole"), **error_conditions
    )
    parsed = measure(
        records.select(
            "line_no", "raw_line", validation_status.alias("status"), *value_cols
        ),
        header=min_by("raw_line", "line_no"),
    )
    is_header = col("raw_line") == lit(
        parsed.totals["header"] if header is None else header
    )
    status = when(is_header, "header").otherwise(col("status"))
    valid_values = {name: when(col("status") == "ok", col(name)) for name in value_cols}
    return parsed.rows.withColumn("status", status).withColumns(valid_values)


def validate_movie_lines(lines: DataFrame) -> DataFrame:
    """Validate a movie file. Value columns: movie_id, movie_name, release_year and genres (as text)."""
    title = col("title")
    records = (
        parse_records(lines, schemas.MOVIE_FILE)
        .withColumn("title", text.clean_title(title))
        .withColumns(
            {
                "movie_name": text.extract_title_name(title),
                "release_year": parse_integer(text.extract_title_year(title)).cast(
                    "int"
                ),
                "genres": text.empty_to_null(col("genres")),
            }
        )
    )
    value_cols = ["movie_id", "movie_name", "release_year", "genres"]
    error_conditions = {
        "bad_id": isnull("movie_id"),
        "bad_year": isnull("release_year"),
    }
    return _validate_records(records, value_cols, error_conditions)


def _rating_error_conditions() -> dict[str, Column]:
    return {
        "bad_id": isnull("rater_id") | isnull("movie_id"),
        "bad_rating": isnull("rating"),
    }


def validate_rating_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Validate a rating file. Value columns: rater_id, movie_id, rating, epoch_seconds and rated_at."""
    records = parse_records(lines, schemas.RATING_FILE)
    error_conditions = _rating_error_conditions() | {
        "bad_time": isnull("epoch_seconds")
    }
    validated = _validate_records(
        records, schemas.RATING_FILE.names, error_conditions, header
    )
    return validated.withColumn("rated_at", from_epoch_seconds(col("epoch_seconds")))


def validate_scoring_lines(lines: DataFrame) -> DataFrame:
    """Validate a rating file for scoring. Timestamps are unused, so they are not checked."""
    records = parse_records(lines, schemas.SCORING_FILE)
    return _validate_records(
        records, schemas.SCORING_FILE.names, _rating_error_conditions()
    )


def validate_link_lines(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Validate a link file against the catalog. Value columns: movie_id, imdb_id and tmdb_id.

    Only the last parseable line for each known movie is ``ok``. Lines with status
    ``superseded`` or ``unknown_movie`` also keep their values.
    """
    records = parse_records(lines, schemas.LINK_FILE, exact=True).withColumns(
        {name: text.empty_to_null(col(name)) for name in ("imdb_id", "tmdb_id")}
    )
    validated = _validate_records(
        records, schemas.LINK_FILE.names, {"bad_id": isnull("movie_id")}
    )
    last_lines = (
        get_accepted_lines(validated)
        .groupBy("movie_id")
        .agg(F.max("line_no").alias("last_line"))
        .join(get_catalog_ids(movies), "movie_id")
    )
    link_status = first_match(
        "ok",
        unknown_movie=isnull("last_line"),
        superseded=col("line_no") < col("last_line"),
    )
    status = when(col("status") == "ok", link_status).otherwise(col("status"))
    joined = lookup_join(validated, last_lines, ["movie_id"], "left")
    return joined.withColumn("status", status).select(validated.columns)


def get_accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the line number and values of each valid line."""
    return validated.filter(col("status") == "ok").drop("status", "raw_line")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the line number, reason and raw text of each rejected line, excluding headers."""
    rejected = validated.filter(~col("status").isin("ok", "header"))
    return rejected.select("line_no", col("status").alias("reason"), "raw_line")


def find_titles_without_year(lines: DataFrame) -> DataFrame:
    """Return the lines of a movie file whose stripped title doesn't end in a closing parenthesis."""
    records = parse_records(lines, schemas.MOVIE_FILE[:2])
    return (
        records.filter(col("is_whole") & (col("raw_line") != lit(read_header(lines))))
        .select("line_no", "movie_id", text.strip(col("title")).alias("title"))
        .filter(~col("title").endswith(")"))
    )
