"""Connected components of an edge table, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import write_stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (long columns ``a`` and ``b``).

    Returns ``node, component`` for every node that has an edge to another
    node. Each round hooks every node to its smallest neighbour, flattens the
    resulting trees and replaces the edges by those between their roots; a
    round at least halves the roots that still have edges. Joins read written
    tables on both sides, so adaptive execution can split a node that many
    edges share.
    """
    links = write_stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        parents = _flatten(_hook(links))
        labels = parents if labels is None else write_stage(_follow(labels, parents).unionByName(
            parents.join(labels, "node", "left_anti")), "labels")
        ends = _replace(_replace(links, "a", parents), "b", parents)
        links = write_stage(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                            .where("a > b").distinct(), "links")
    if labels is None:
        return edges.sparkSession.createDataFrame([], "node long, component long")
    return labels


def _hook(links: DataFrame) -> DataFrame:
    """Each node with its smallest neighbour, or itself where no neighbour is smaller."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return write_stage(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("node"), F.min("b")).alias("component")), "parents")


def _flatten(parents: DataFrame) -> DataFrame:
    """Let every node point at its root, doubling the distance covered each time."""
    while True:
        further = write_stage(_follow(parents, parents, mark=True), "parents")
        parents = further.drop("moved")
        if further.where("moved").isEmpty():
            return parents


def _follow(labels: DataFrame, parents: DataFrame, mark: bool = False) -> DataFrame:
    """Replace each component by that component's own parent."""
    above = parents.select(F.col("node").alias("component"), F.col("component").alias("above"))
    moved = [(F.coalesce("above", "component") != F.col("component")).alias("moved")] if mark else []
    return labels.join(above, "component", "left").select(
        "node", F.coalesce("above", "component").alias("component"), *moved)


def _replace(links: DataFrame, end: str, parents: DataFrame) -> DataFrame:
    return links.join(parents.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("component", end)
