"""Change sets against keyed snapshots: updates and deletes without a table format.

A change becomes a new snapshot (to be written to a new location) plus a
report of changes that could not be applied.  Both are joins, so they run
distributed however large the snapshot is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_updates(
    target: DataFrame, changes: DataFrame, key: str, columns: Sequence[str], changed_flag: str | None = "changed"
) -> tuple[DataFrame, DataFrame]:
    """Set ``columns`` from ``changes`` for matching keys; returns ``(snapshot, rejects)``.

    A change is rejected when its key is NULL, matches no target row, or
    appears more than once in the change set; the rest are applied.  Every
    target row is kept, and ``changed_flag`` marks the rows that took a change.
    """
    dup_counts = changes.groupBy(key).agg(F.count(F.lit(1)).alias("__dups"))
    counted = changes.join(dup_counts, changes[key].eqNullSafe(dup_counts[key]), "left").drop(dup_counts[key])
    usable = counted.where(F.col(key).isNotNull() & (F.col("__dups") == 1)).drop("__dups")
    renamed = usable.select(F.col(key).alias("__ck"), *[F.col(c).alias(f"__new_{c}") for c in columns])
    joined = target.join(renamed, target[key] == F.col("__ck"), "left")
    hit = F.col("__ck").isNotNull()
    snapshot = joined.withColumns({c: F.when(hit, F.col(f"__new_{c}")).otherwise(F.col(c)) for c in columns})
    if changed_flag:
        snapshot = snapshot.withColumn(changed_flag, hit)
    snapshot = snapshot.drop("__ck", *[f"__new_{c}" for c in columns])
    known = target.select(F.col(key).alias("__tk"))
    reason = (
        F.when(F.col(key).isNull(), F.lit("null key"))
        .when(F.col("__dups") > 1, F.lit("duplicate key"))
        .when(F.col("__tk").isNull(), F.lit("unknown key"))
    )
    rejects = (
        counted.join(known, counted[key] == F.col("__tk"), "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .drop("__tk", "__dups")
    )
    return snapshot, rejects


def apply_deletes(target: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove rows by key; returns ``(remaining, deleted, failures)``.

    ``failures`` lists requested keys that are NULL or not in the target.
    """
    wanted = keys.select(key).distinct()
    remaining = target.join(wanted, key, "left_anti")
    deleted = target.join(wanted, key, "left_semi")
    failures = wanted.where(F.col(key).isNull()).unionByName(
        wanted.where(F.col(key).isNotNull()).join(target.select(key), key, "left_anti")
    ).withColumn("reason", F.when(F.col(key).isNull(), F.lit("null key")).otherwise(F.lit("unknown key")))
    return remaining, deleted, failures
