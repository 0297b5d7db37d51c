"""Weekly company master assembled from one table per company attribute.

Every attribute table is reduced to one row per company before the join,
so the chain of left joins never multiplies rows, and all joins share the
one company key.  Country text is standardized through an alias table
(upper-cased lookup; a hit takes the label, even an empty one, a miss keeps
the text), programmes are counted per company, and columns are cleaned and
cut to the master's widths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import clean_text
from ledgerflow.operators.joins import assemble_attributes, standardize_by_alias
from ledgerflow.operators.windows import latest_per_key

COMPANY_SYSTEM_ID = 1021
SECONDARY_KEY = "-1"
# Target widths of the company master columns.
COMPANY_WIDTHS = {
    "company_key": 48, "company_name": 90, "address1": 90, "address2": 90, "city": 40, "state": 60,
    "country": 40, "postal_code": 10, "telephone": 30, "account_number": 100, "source_name": 50,
}
ATTRIBUTES = ("address1", "address2", "city", "country", "state", "telephone", "postal_code")


def stage_companies(
    names: DataFrame,
    attributes: dict[str, DataFrame],
    programs: DataFrame,
    aliases: DataFrame,
    as_of: dt.date,
    source_name: str = "COMPANY_MASTER",
) -> DataFrame:
    """One cleaned row per company: attributes, standard country and distinct programme count.

    ``names`` has ``company_id`` and ``company_name``; each attribute table has
    ``company_id`` and a column named after the attribute; ``programs`` has
    ``company_id`` and ``program_id``; ``aliases`` has ``alias`` (upper case)
    and ``label``.
    """
    base = names.groupBy("company_id").agg(F.min("company_name").alias("company_name"))
    wide = assemble_attributes(base, [attributes[a].select("company_id", a) for a in ATTRIBUTES if a in attributes], "company_id")
    for a in ATTRIBUTES:
        if a not in wide.columns:
            wide = wide.withColumn(a, F.lit(None).cast("string"))
    counts = programs.where(F.col("program_id").isNotNull()).groupBy("company_id").agg(
        F.count_distinct("program_id").alias("cy_amount")
    )
    wide = wide.join(counts, "company_id", "left")
    wide = standardize_by_alias(wide, "country", aliases)
    w = COMPANY_WIDTHS
    staged = wide.select(
        clean_text("company_id", w["company_key"]).alias("company_key"),
        F.lit(COMPANY_SYSTEM_ID).cast("int").alias("system_id"),
        F.lit(SECONDARY_KEY).alias("secondary_key"),
        clean_text("company_name", w["company_name"]).alias("company_name"),
        *[clean_text(a, w[a]).alias(a) for a in ("address1", "address2", "city", "state", "country", "postal_code", "telephone")],
        clean_text("company_id", w["account_number"]).alias("account_number"),
        F.col("cy_amount").cast("bigint").alias("cy_amount"),
        F.substring(F.lit(source_name), 1, w["source_name"]).alias("source_name"),
        F.lit(as_of).cast("date").alias("load_date"),
    )
    return latest_per_key(staged, ["company_key", "system_id", "secondary_key"], ["company_name"])
