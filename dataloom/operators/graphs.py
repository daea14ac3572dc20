"""Connected components of a link table, for turning pairs that belong together into groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataloom.session import written


def _relink(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` with the smallest neighbour of ``a``.

    The small side goes through an exchange of its own, so that both join inputs are shuffles and
    adaptive execution can split a node with very many links.
    """
    return edges.join(smallest.hint("rebalance").withColumnRenamed("a", "_a"), F.col("a") == F.col("_a"), "inner")


def connected_components(links: DataFrame) -> DataFrame:
    """Groups of nodes reachable from each other.

    ``links`` has two columns of one ordered type; the direction and repeats of a link do not
    matter. Returns ``node, component`` for every node with a link to another one, where
    ``component`` is the smallest node reachable. Self-links and links with a null are ignored;
    no links give no rows.

    Each round runs a large-star and a small-star step: every node passes its smallest neighbour
    to its larger neighbours, then to its smaller ones. The links end as one star per group after
    about the logarithm of the longest path. Each round is one shuffle table; the Spark driver only sees
    a flag.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x <> y")
    # larger node first
    edges = written(links.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _relink(both.where("b > a"), least).select(F.col("b").alias("a"), F.col("m").alias("b"))
        # nodes that are their own smallest neighbour keep their links through the rows of the others
        large = written(large.where("a <> b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = _relink(large, least).select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        edges = written(small.where("a <> b").union(least.select("a", "m")).distinct(), "links")
        # done when every node points to one root and no root points on
        roots = edges.select(F.col("b").alias("a"), F.lit(0).alias("out")).distinct()
        open_nodes = (edges.select("a", F.lit(1).alias("out")).union(roots).groupBy("a")
                      .agg(F.sum("out").alias("out"), F.count(F.lit(1)).alias("n")).where("out > 1 or (out = 1 and n > 1)"))
        if open_nodes.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
