"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.llm.execution import join_lookup, checkpoint_and_free_shuffles


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node ID in its connected component.

    The input is an edge list with two numeric columns. Roots themselves have no output row.
    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014) until every component is a star. The edge count never grows, and a
    path graph converges in a logarithmic number of iterations.
    """
    node, root = F.col("node"), F.col("root")
    endpoints = F.greatest(*edges_df.columns).alias("node"), F.least(
        *edges_df.columns
    ).alias("root")
    edges_df = checkpoint_and_free_shuffles(
        edges_df.select(*endpoints).filter(node != root).distinct()
    )
    while not _has_converged(edges_df):
        edges_df = checkpoint_and_free_shuffles(
            _small_star(checkpoint_and_free_shuffles(_large_star(edges_df)))
        )
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined_df = join_lookup(edges_df, min_neighbours_df, "root")
    return joined_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    new_edges_df = join_lookup(edges_df, min_neighbours_df, "node").select(
        F.explode(F.array("node", "root")), "lowest"
    )
    return (
        new_edges_df.toDF("node", "root")
        .filter(F.col("node") != F.col("root"))
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return not degrees_df.filter((F.col("is_upper") == 1) & (F.col("n") > 1)).count()
