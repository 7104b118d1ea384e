"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import work_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _to_smallest(pairs: DataFrame, wanted) -> DataFrame:
    """Link the neighbours that `wanted` selects, and each node, to the node's smallest neighbour."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    smallest = smallest.select("u", F.least("u", "m").alias("m"))
    linked = pairs.join(smallest, "u").where(wanted).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return (
        linked.unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))
        .where("a <> b").distinct()
    )


def _are_stars(links: DataFrame) -> bool:
    """Whether each node `a` has one link and is no other node's `b`."""
    ends = links.select("a", F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("a"), F.lit(0).alias("up")))
    return not ends.groupBy("a").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 0 and n > 1").count()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of `edges` (columns a, b) to the smallest node it can reach.

    Returns (node, component). Each round links a node's larger neighbours, then its
    smaller ones, to its smallest neighbour, until every component is a star around its
    smallest node. Every round is an aggregation and a join, so a node with very many
    neighbours is never gathered in one task. Loops and repeated edges do not matter; rows
    with a null end are ignored, and an empty table gives an empty result.
    """
    work_dir(edges.sparkSession)
    # From the larger node to the smaller, as the rounds return them: links that are stars already need none.
    # A null end counts as the other one, so that its row is a loop and goes.
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = ends.where("a <> b").distinct().checkpoint()
    while not _are_stars(state):
        larger = _to_smallest(_both_ways(state), F.col("v") > F.col("u"))
        down = larger.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        state = _to_smallest(down, F.lit(True)).checkpoint()
    stars = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
