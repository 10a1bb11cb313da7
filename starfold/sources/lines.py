"""Line-numbered text I/O, for jobs that keep the first or last occurrence of a record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from starfold import schemas
from starfold.functions.numbers import format_decimal
from starfold.operators.joins import lookup_join
from starfold.operators.ordering import running_sum
from starfold.sources.checkpoints import materialize
from starfold.sources.store import Export, Store


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as (line_no, raw_line), concatenating files in name order.

    Splits are read in parallel. Only the per-split line counts are sorted, not the lines.
    """
    split_keys = ["file", "split_start"]
    lines = materialize(
        spark.read.schema("raw_line string")
        .text(path)
        .select(
            "raw_line",
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("read_no"),
        )
    )
    split_stats = lines.groupBy(split_keys).agg(
        count("*").alias("n"), F.max("read_no").alias("last_read")
    )
    offsets = running_sum(split_stats, [], split_keys, col("n"), "last_line").select(
        *split_keys, (col("last_line") - col("last_read")).alias("shift")
    )
    line_no = col("read_no") + col("shift")
    return lookup_join(lines, offsets, split_keys).select(
        line_no.alias("line_no"), "raw_line"
    )


def load_lines(store: Store, table: str, path: str | None) -> DataFrame:
    """Load numbered lines from ``path``, or from ``table`` if no path is given."""
    return read_lines(store.spark, path) if path else store.read(table)


def load_profile_documents(store: Store, path: str | None) -> DataFrame:
    """Load profiles as (fetch_id, body) from JSON Lines files or the ``profile_docs`` table."""
    return load_lines(store, "profile_docs", path).toDF(
        *schemas.TABLES["profile_docs"].names
    )


def build_text_export(lines: DataFrame) -> Export:
    """Build a text export whose part files preserve line order when sorted by name."""
    return Export(lines.orderBy("line_no").select("raw_line"), "text")


def build_ratings_csv_export(ratings: DataFrame) -> Export:
    """Build a ratings CSV export with a header, in the layout used by import and scoring jobs."""
    formatted = ratings.withColumn("rating", format_decimal(col("rating")))
    return Export(
        formatted.select(schemas.RATING_FILE.names), "csv", {"header": "true"}
    )
