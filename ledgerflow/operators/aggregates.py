"""Aggregations.  All are hash or sort aggregates that Spark splits into a
map-side partial step and a final step, so a hot key (one customer with a
tenth of all lines) is combined inside each task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, key: str, edges: Sequence[int]) -> DataFrame:
    """Keys by their row count in bins ``[edges[i], edges[i+1])``; the last bin is closed.

    Counts outside ``[edges[0], edges[-1]]`` are left out.  One row per
    non-empty bin with ``bin_low``, ``bin_high`` and ``accounts``.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    first, last = edges[0], edges[-1]
    rules = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (n >= lo) & ((n <= hi) if hi == last else (n < hi))
        rules = F.when(cond, F.lit(lo)) if rules is None else rules.when(cond, F.lit(lo))
    binned = counts.where((n >= first) & (n <= last)).withColumn("bin_low", rules)
    highs = {lo: hi for lo, hi in zip(edges[:-1], edges[1:])}
    high = None
    for lo, hi in highs.items():
        cond = F.col("bin_low") == lo
        high = F.when(cond, F.lit(hi)) if high is None else high.when(cond, F.lit(hi))
    return (
        binned.groupBy("bin_low")
        .agg(F.count(F.lit(1)).alias("accounts"))
        .select(F.col("bin_low").cast("int"), high.cast("int").alias("bin_high"), "accounts")
    )
