"""Sorts, top-k and per-group quotas.  Every ordering used for a limit is total."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of an ordering (planned as a take-ordered, not a full sort)."""
    return df.orderBy(*order).limit(k)


def quota_per_group(df: DataFrame, key: str, quotas: Mapping[str, int], order_by: Sequence[Column]) -> DataFrame:
    """At most ``quotas[key]`` rows per group value, first by ``order_by``; groups without a quota give none.

    Rows of groups without a quota are dropped before the window, and the
    largest quota is also applied as a literal bound so Spark can cut each
    group early (``WindowGroupLimit``).
    """
    quota_map = F.create_map(*[x for k, v in quotas.items() for x in (F.lit(k), F.lit(v))])
    limited = df.where(F.col(key).isin(list(quotas)))
    rn = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    ranked = limited.withColumn("__rn", rn).where(F.col("__rn") <= F.lit(max(quotas.values())))
    return ranked.where(F.col("__rn") <= F.element_at(quota_map, F.col(key))).drop("__rn")
