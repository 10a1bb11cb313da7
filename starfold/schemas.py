"""Explicit schemas for the input tables and CSV files. Schema inference is never used.

Raters (``rater_id``) come from an imported corpus, while users (``user_id``) are the service's
own accounts. The two ID spaces are independent: matching IDs do not identify the same person.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT, TIME = StringType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Persistent service state. The first column of each table is its unique key.
STORED_TABLES = {
    "movies": _build_schema(
        catalog_pos=LONG,
        movie_id=LONG,
        movie_name=TEXT,
        release_year=INT,
        imdb_id=TEXT,
        tmdb_id=TEXT,
    ),
    "movie_genres": _build_schema(genre_row_id=LONG, movie_id=LONG, genre=TEXT),
    "app_users": _build_schema(user_id=LONG, email=TEXT, recommendations=TEXT),
    "corpus_ratings": _build_schema(
        rating_id=LONG, rater_id=LONG, movie_id=LONG, rating=DOUBLE, epoch_seconds=LONG
    ),
    "user_ratings": _build_schema(
        rating_id=LONG, user_id=LONG, movie_id=LONG, rating=DOUBLE, epoch_seconds=LONG
    ),
}

LINES = _build_schema(line_no=LONG, raw_line=TEXT)

# External inputs: files to import, logs and messages. Timestamps are in UTC.
INCOMING_TABLES = {
    "movie_lines": LINES,
    "link_lines": LINES,
    "rating_lines": LINES,
    "feedback_events": _build_schema(
        event_id=LONG, ts=TIME, user_id=LONG, movie_id=LONG, kind=TEXT, rating=DOUBLE
    ),
    "account_requests": _build_schema(request_id=LONG, ts=TIME, kind=TEXT, email=TEXT),
    "result_posts": _build_schema(post_id=LONG, ts=TIME, user_id=LONG, body=TEXT),
    "profile_docs": _build_schema(fetch_id=LONG, body=TEXT),
}

TABLES = STORED_TABLES | INCOMING_TABLES

# CSV file schemas. Fields are matched by position.
MOVIE_FILE = _build_schema(movie_id=LONG, title=TEXT, genres=TEXT)
LINK_FILE = _build_schema(movie_id=LONG, imdb_id=TEXT, tmdb_id=TEXT)
RATING_FILE = _build_schema(
    rater_id=LONG, movie_id=LONG, rating=DOUBLE, epoch_seconds=LONG
)
SCORING_FILE = _build_schema(rater_id=LONG, movie_id=LONG, rating=DOUBLE)

# JSON profile fields used for scoring, read after the document's strings have been marked.
# Rating pairs are kept as strings so that each can be parsed individually.
PROFILE_DOCUMENT = "struct<_id: bigint, _ratings: array<string>>"
