"""The top of each chain of links, found by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_dir


def chain_ends(links: DataFrame, node: str, parent: str, end: str = "end") -> DataFrame:
    """Follow each node's parents to the last one, as ``node, end``.

    ``links`` has each ``node`` once.  A chain ends at a node that has no
    parent, is its own parent, or has no row in ``links``.  A chain that runs
    into a cycle ends at the cycle's smallest node.

    Each round doubles the number of links followed, so a chain of a million
    links takes twenty rounds.  ``low`` is the smallest node among those
    already passed, starting with the node itself.
    """
    checkpoint_dir(links.sparkSession)
    own, up = F.col(node), F.coalesce(F.col(parent), F.col(node))
    steps = links.select(own.alias("node"), up.alias("at"), own.alias("low"), (up == own).alias("done")).checkpoint()
    reach, before, still_open = 1, None, steps.where("NOT done").count()
    # A round that finishes no chain leaves only those that run into a cycle; they are followed once around it.
    while still_open and (still_open != before or reach < still_open):
        ahead = steps.selectExpr("node AS at", "at AS next_at", "low AS next_low", "done AS next_done")
        jumped = steps.where("NOT done").join(ahead, "at", "left").select(
            "node",
            F.coalesce("next_at", "at").alias("at"),
            F.least("low", "next_low").alias("low"),
            F.coalesce("next_done", F.lit(True)).alias("done"),
        )
        steps = steps.where("done").unionByName(jumped).checkpoint()
        reach, before, still_open = 2 * reach, still_open, steps.where("NOT done").count()
    cycles = steps.where("NOT done").selectExpr("node AS at", "low AS smallest")
    return steps.join(cycles, "at", "left").select(F.col("node").alias(node), F.coalesce("smallest", "at").alias(end))
