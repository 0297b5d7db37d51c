"""Self-describing JSON exports (``{meta: {view: {columns}}, data: [[...], ...]}``) turned into tables.

Only the column list is read on the driver (its size is the number of
columns, not rows); the rows are exploded and indexed on the executors.
Many export files give parallelism; one huge file is one task to parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.filters import sample_by_key


def discover_headers(doc: DataFrame) -> list[tuple[int, str]]:
    """``(position, name)`` of the metadata columns that have a non-blank description, in position order."""
    cols = doc.select(F.posexplode("meta.view.columns").alias("pos", "c")).where(
        F.length(F.btrim(F.col("c.description"))) > 0
    )
    found = cols.select("pos", F.col("c.name").alias("name")).distinct().orderBy("pos").collect()
    missing = [r.pos for r in found if not r.name]
    if missing:
        raise ValueError(f"described export columns without a name at positions {missing}")
    names = [r.name for r in found]
    if len(set(names)) != len(names):
        raise ValueError("described export columns repeat a name")
    return [(r.pos, r.name) for r in found]


def tabulate_json_export(doc: DataFrame, fraction: float = 0.01, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """``(table, sample)``: one text column per described metadata column, and a reproducible sample.

    Cells are taken by position straight from each row array (never by
    joining and re-splitting text), so a value containing a comma cannot
    shift later columns; a missing cell is empty text.
    """
    headers = discover_headers(doc)
    rows = doc.select(F.explode("data").alias("row"))
    table = rows.select(
        F.xxhash64(F.col("row")).alias("__row_hash"),
        *[F.coalesce(F.get(F.col("row"), pos), F.lit("")).alias(name) for pos, name in headers],
    )
    sample = sample_by_key(table, "__row_hash", fraction, seed).drop("__row_hash")
    return table.drop("__row_hash"), sample
