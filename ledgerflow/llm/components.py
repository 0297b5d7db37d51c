"""Connected components of a graph given as links, without gathering it anywhere.

Alternates two steps that replace links by links to smaller neighbours until
every node points at the smallest node of its component.  Links of a node
with many neighbours are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.skew import join_unique
from ledgerflow.session import checkpoint_dir


def _to_smallest(neighbours: DataFrame, keep: str, with_self: bool) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` that satisfy ``keep`` to the smallest of them and ``u``."""
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    linked = join_unique(neighbours.where(keep), smallest, "u", spread_by=["v"]).select("v", "low")
    if with_self:
        linked = linked.unionByName(smallest.select(F.col("u").alias("v"), "low"))
    return linked.where("v != low").distinct().select(F.col("v").alias("a"), F.col("low").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it is connected with, as ``node, component``.

    ``links`` has two columns of one type, in any order and with repeats;
    nodes without links do not appear.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    current = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct().checkpoint()
    seen = None
    while True:
        both = current.selectExpr("a AS u", "b AS v").union(current.selectExpr("b AS u", "a AS v"))
        larger = _to_smallest(both, "v > u", with_self=False).checkpoint()
        downward = larger.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        current = _to_smallest(downward, "true", with_self=True).checkpoint()
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    nodes = current.selectExpr("a AS node", "b AS component")
    return nodes.union(current.selectExpr("b AS node", "b AS component").distinct())
