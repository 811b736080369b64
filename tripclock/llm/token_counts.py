"""Token count statistics computed from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Suffix sums over those rows give
totals, quantiles and the tokens retained at any context limit, without rescanning the text. A
corpus of ``T`` tokens has at most ``sqrt(2 T) + 1`` distinct lengths.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripclock.llm.execution import CachedBroadcast, checkpoint_and_free_shuffles
from tripclock.llm.tokenizing import TextEncoder
from tripclock.llm.words import map_texts

_LENGTHS_PER_BLOCK = 4096


def with_token_counts(
    documents: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full text (0 if null or empty)."""
    encoder = CachedBroadcast(documents.sparkSession, TextEncoder(tokenizer_file))

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encoder.value.encode(texts)[1]))

    return documents.withColumn("n_tokens", map_texts(text_col, count_tokens, "long"))


def length_histogram(
    documents: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with these columns:

    - ``n_docs``: the number of documents of exactly this length.
    - ``docs_longer``, ``tokens_longer``: the number of longer documents and their total tokens.
    - ``truncated_tokens``: the corpus size if every document were truncated to this length.
    - ``quantile``: the fraction of documents of this length or shorter.
    - ``total_docs``, ``total_tokens``: totals for the whole corpus.

    All rows are counted, including duplicates, and null text has length 0. Only ``text_col`` is
    read. Empty input produces no rows.
    """
    token_counts = with_token_counts(
        documents.select(text_col), tokenizer_file, text_col
    )
    length_counts = checkpoint_and_free_shuffles(
        token_counts.groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs"))
        .withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
        .withColumn("block", F.floor(F.col("n_tokens") / _LENGTHS_PER_BLOCK))
    )

    # Compute suffix sums per block of lengths, so only the block totals go to a single partition.
    cross_block_window = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    global_window = cross_block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = (
        length_counts.groupBy("block")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("tokens").alias("tokens"))
        .select(
            "block",
            F.zeroifnull(F.sum("n_docs").over(cross_block_window)).alias(
                "carried_docs"
            ),
            F.zeroifnull(F.sum("tokens").over(cross_block_window)).alias(
                "carried_tokens"
            ),
            F.sum("n_docs").over(global_window).alias("total_docs"),
            F.sum("tokens").over(global_window).alias("total_tokens"),
        )
    )
    in_block_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    in_block_window = in_block_window.rowsBetween(Window.unboundedPreceding, -1)
    docs_longer = F.col("carried_docs") + F.zeroifnull(
        F.sum("n_docs").over(in_block_window)
    )
    tokens_longer = F.col("carried_tokens") + F.zeroifnull(
        F.sum("tokens").over(in_block_window)
    )
    return (
        length_counts.join(block_totals, "block")
        .withColumns({"docs_longer": docs_longer, "tokens_longer": tokens_longer})
        .selectExpr(
            "n_tokens",
            "n_docs",
            "docs_longer",
            "tokens_longer",
            "total_tokens - tokens_longer + n_tokens * docs_longer AS truncated_tokens",
            "(total_docs - docs_longer) / total_docs AS quantile",
            "total_docs",
            "total_tokens",
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents.

    ``n_tokens`` is null for an empty corpus.
    """

    def build_quantile_struct(probability: float):
        cumulative_docs = F.col("total_docs") - F.col("docs_longer")
        meets_quantile = cumulative_docs >= F.col("total_docs") * F.lit(
            Decimal(str(probability))
        )
        length = F.min(F.when(meets_quantile, F.col("n_tokens")))
        return F.struct(
            F.lit(float(probability)).alias("share"), length.alias("n_tokens")
        )

    return histogram.agg(
        F.array(*map(build_quantile_struct, probabilities)).alias("rows")
    ).select(F.inline("rows"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the documents truncated and the tokens retained at each ``context_limit``."""

    def build_totals_struct(limit: int):
        # Among lengths within the limit, the longest has the smallest suffix sums.
        def sum_above_limit(suffix_col: str, total_col: str):
            suffix_sums = F.when(F.col("n_tokens") <= limit, F.col(suffix_col))
            return F.coalesce(F.min(suffix_sums), F.max(total_col), F.lit(0))

        truncated_docs = sum_above_limit("docs_longer", "total_docs")
        untruncated_tokens = F.zeroifnull(F.max("total_tokens")) - sum_above_limit(
            "tokens_longer", "total_tokens"
        )
        return F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            truncated_docs.alias("docs_cut"),
            (untruncated_tokens + limit * truncated_docs).alias("truncated_tokens"),
        )

    return histogram.agg(
        F.array(*map(build_totals_struct, limits)).alias("rows")
    ).select(F.inline("rows"))
