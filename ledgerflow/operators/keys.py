"""Dense numbering in a total order, and stable surrogate keys built on it.

A ``row_number()`` over an unpartitioned window moves every row into one
task.  Instead rows are range-partitioned and sorted on the ordering, the
result is checkpointed (range bounds are sampled, so a recomputation could
move rows between partitions), rows are numbered inside each partition,
and each partition's numbers are shifted by the row counts of the
partitions before it.  Only one count per partition reaches a small
window; the data itself never leaves its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_dir


def number_in_order(df: DataFrame, order: Sequence[Column], position: str = "position", start: int = 1) -> DataFrame:
    """Add ``position``: ``start``, ``start + 1``, ... following a total ``order``; independent of input partitioning."""
    checkpoint_dir(df.sparkSession)
    frozen = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = frozen.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "__pid", "left")
    pos = F.lit(start) + F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local")
    return numbered.withColumn(position, pos).drop("__pid", "__local", "__offset")


def highest_key_number(existing: DataFrame, key: str, prefix: str, width: int = 6) -> DataFrame:
    """One row, ``__max``: the largest number among keys shaped ``<prefix>_<width digits>``, 0 if none."""
    digits = F.regexp_extract(F.col(key), rf"^{prefix}_([0-9]{{{width}}})$", 1)
    return existing.agg(F.coalesce(F.max(F.nullif(digits, F.lit("")).cast("bigint")), F.lit(0)).alias("__max"))


def assign_surrogate_keys(
    existing: DataFrame,
    names: DataFrame,
    prefix: str = "CRO",
    width: int = 6,
    key: str = "bu_account_key",
    name: str = "bu_account",
    batch: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Give names not yet keyed the next keys after the highest in use.

    ``names`` has one column ``name``.  Unseen names, in ascending code-point
    order, get ``<prefix>_<max + 1>``, ``<prefix>_<max + 2>``, ... padded to
    ``width`` digits; running out of digits is an error.  Returns
    ``(all_keys, new_keys)`` with columns ``key, name, is_new``; the new
    keys are checkpointed so every later use sees the same numbering.  With
    ``batch``, a column of ``names``, a name is numbered in the smallest
    batch that holds it, batch after batch, as separate runs would do; the
    new keys then carry that batch.
    Rerunning with ``all_keys`` as ``existing`` adds nothing.
    """
    extra = [batch] if batch else []
    wanted = names.select(F.col("name").alias(name), *extra).where(F.col(name).isNotNull() & (F.col(name) != ""))
    wanted = wanted.groupBy(name).agg(F.min(batch).alias(batch)) if batch else wanted.distinct()
    unseen = wanted.join(existing.select(name).where(F.col(name).isNotNull()), name, "left_anti")
    numbered = number_in_order(unseen, [F.col(c).asc() for c in (*extra, name)], position="__pos")
    top = highest_key_number(existing, key, prefix, width)
    limit = 10**width - 1
    n = F.col("__max") + F.col("__pos")
    new_keys = (
        numbered.crossJoin(F.broadcast(top))
        .select(
            F.when(n > limit, F.raise_error(F.lit(f"{prefix} key numbers exhausted ({width} digits)")))
            .otherwise(F.concat(F.lit(f"{prefix}_"), F.lpad(n.cast("string"), width, "0")))
            .alias(key),
            F.col(name),
            F.lit(True).alias("is_new"),
            *extra,
        )
        .checkpoint(eager=True)
    )
    old = existing.select(F.col(key), F.col(name), F.lit(False).alias("is_new"))
    return old.unionByName(new_keys.drop(*extra)), new_keys
