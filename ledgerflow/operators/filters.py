"""Projections, row filters and predicates.

Filters compare raw columns against literals so Catalyst can push them into
the Parquet scan; anything derived (``date_format``, casts) would block it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """Ordered rules: the label of the first true condition, else ``default``.  NULL conditions are not true."""
    out = None
    for cond, label in rules:
        value = label if isinstance(label, Column) else F.lit(label)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def sample_by_key(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample: a row is kept when a seeded hash of its key falls under ``fraction``.

    Unlike ``DataFrame.sample`` the choice depends only on the key and the
    seed, never on partitioning or row order, and repeated copies of one key
    are chosen together.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000_000))
    return df.where(bucket < F.lit(int(round(fraction * 1_000_000_000))))
