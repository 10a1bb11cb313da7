"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the output of the previous stage, and the directory of input
tables. All stages but the last only filter rows and leave every column unchanged, regardless
of its name. Every stage accepts an empty table.

    spark-submit corpus_pipeline.py <tables> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starfold.llm import jobs
from starfold.llm.corpus import read_table, repartition_small_table
from starfold.llm.exact_dedup import drop_exact_duplicates
from starfold.llm.jaccard import drop_near_duplicates
from starfold.llm.language import drop_unidentified
from starfold.llm.quality import drop_low_quality, learn_quality_rules
from starfold.session import build_session
from starfold.sources import files
from starfold.sources.checkpoints import new_checkpoint_path


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language covering half the words.

    The language ID model is trained on the documents' own ``lang`` column. Unlabelled rows are
    classified like any other, and duplicate rows are kept or dropped together.
    """
    return drop_unidentified(
        repartition_small_table(docs), jobs.train_language_id_model(docs)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base or learned quality rules, including null and empty texts.

    Rules are learned from these documents' ``labels``. Duplicate rows are kept or dropped together.
    """
    docs = repartition_small_table(docs)
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id.

    Null text is treated as empty, and null ids have the lowest priority.
    """
    return drop_exact_duplicates(
        repartition_small_table(docs), fold_case=True, keep_largest=True
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows with the smallest id in each cluster of near duplicates.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(repartition_small_table(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the pieces into sequences. Null text is treated as empty."""
    return jobs.build_piece_layout(repartition_small_table(docs))


STAGES = [
    ("language_id", keep_identified),
    ("quality_rules", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_duplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents`` and return the packed pieces.

    Each stage is written as Parquet to ``<output_dir>/<stage>`` and read back, so losing an
    executor never recomputes an earlier stage. ``output_dir`` defaults to a new directory next
    to the checkpoints.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(files.join(output_dir, name))
        docs = spark.read.schema(result.schema).parquet(files.join(output_dir, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the output of every stage")
    options = parser.parse_args()
    run(build_session("starfold corpus"), options.tables, options.output)
