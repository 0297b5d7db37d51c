"""Joins.  Strategy is left to Spark: with adaptive execution a side whose
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` is
broadcast at runtime, and larger sides fall back to a shuffled join with skew
splitting.  Explicit broadcast hints are used only for fixed-size rule tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_with_default(
    df: DataFrame, dim: DataFrame, left_on: Column | str, right_on: str, value: str, default=None, pick: str = "min"
) -> DataFrame:
    """Attach one ``value`` per key from a dimension, ``default`` when missing.

    The dimension is reduced to one row per key first (smallest value, or
    largest with ``pick='max'``), so the join can never multiply facts.
    """
    agg = F.min(value) if pick == "min" else F.max(value)
    one = dim.where(F.col(right_on).isNotNull()).groupBy(F.col(right_on).alias("__lk")).agg(agg.alias("__lv"))
    key = F.col(left_on) if isinstance(left_on, str) else left_on
    out = df.join(one, key == F.col("__lk"), "left")
    filled = F.coalesce(F.col("__lv"), F.lit(default)) if default is not None else F.col("__lv")
    return out.withColumn(value, filled).drop("__lk", "__lv")


def standardize_by_alias(df: DataFrame, column: str, aliases: DataFrame, alias_key: str = "alias", label: str = "label") -> DataFrame:
    """Upper-cased value looked up in an alias table: a hit takes the label (even a NULL one), a miss keeps the value."""
    one = aliases.groupBy(F.col(alias_key).alias("__ak")).agg(F.min(label).alias("__al"))
    out = df.join(one, F.upper(F.col(column)) == F.col("__ak"), "left")
    return out.withColumn(column, F.when(F.col("__ak").isNotNull(), F.col("__al")).otherwise(F.col(column))).drop("__ak", "__al")


def assemble_attributes(base: DataFrame, tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Wide entity from one-attribute tables, each reduced to one row per key, left-joined on one key."""
    out = base
    for t in tables:
        attrs = [c for c in t.columns if c != key]
        one = t.groupBy(key).agg(*[F.min(c).alias(c) for c in attrs])
        out = out.join(one, key, "left")
    return out


def flag_at_or_above_mean(df: DataFrame, metrics: Mapping[str, Column | None]) -> DataFrame:
    """For each metric, ``<metric>_high`` is true when the value is non-NULL and at least the table-wide mean.

    ``metrics`` maps a column to an optional filter for the mean's
    population (e.g. positive values only).  The one-row mean is computed
    by a single aggregate and broadcast; a metric with no values is never high.
    """
    means = df.agg(*[
        F.avg(F.when(cond, F.col(m)) if cond is not None else F.col(m)).alias(f"__mean_{m}")
        for m, cond in metrics.items()
    ])
    out = df.crossJoin(F.broadcast(means))
    for m in metrics:
        out = out.withColumn(f"{m}_high", F.coalesce(F.col(m) >= F.col(f"__mean_{m}"), F.lit(False)))
    return out.drop(*[f"__mean_{m}" for m in metrics])
