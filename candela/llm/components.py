"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.session import shared_dir


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) of every linked node, the component being its smallest node.

    ``links`` has the columns ``a`` and ``b`` of one sortable type. Each round points every node's
    larger neighbours, then its smaller ones, at the smallest node around, until nothing changes;
    the rounds grow with the logarithm of the longest chain. Each round's links are checkpointed in
    the shared folder, and no node's neighbours are ever gathered in one row. Links with a null
    end and links of a node to itself are left out.
    """
    shared_dir(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    state = _state(edges)
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        edges = (large.join(lowest, "a")
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        previous, state = state, _state(edges)
        if state == previous:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
