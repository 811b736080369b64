"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory, and fits any
model it needs on its own input. All stages but the last preserve the input columns, regardless of
the names of any extra columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.llm.columns import restore_columns, stash_columns
from tripclock.llm.jaccard import drop_near_duplicates
from tripclock.llm.language_id import fit_language_classifier, identify_languages
from tripclock.llm.queries import score_quality_from_labels, build_packing_plan
from tripclock.sources.inputs import read_table
from tripclock.sources.tables import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or unlike the good examples in ``labels``."""
    stashed_df = stash_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    scored_df = score_quality_from_labels(
        stashed_df, read_table(spark, sf_dir, "labels")
    )
    return restore_columns(scored_df.filter("kept"), docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a labelled language.

    A document with a null or incorrect ``lang`` is kept if its language is identified from the text.
    """
    stashed_df = stash_columns(docs, text=F.col("text"))
    return restore_columns(
        identify_languages(stashed_df, fit_language_classifier(docs)).filter(
            "accepted"
        ),
        docs,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate texts, keeping the smallest id per group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece a sequence and an offset. A null text counts as one token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as plain Parquet to ``export/<stage>``.

    If ``out_dir`` is omitted, output goes to a new directory under ``spark.checkpoint.dir``.
    """
    workspace = Workspace.open(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        with workspace.exporting(name) as path:
            stage_df.write.parquet(path, compression="zstd")
        docs = spark.read.schema(stage_df.schema).parquet(
            workspace.path_of(f"export/{name}")
        )
    return docs
