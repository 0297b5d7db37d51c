"""From raw documents to a training mix, one written table per stage.

Quality rules, removal of shared lines, near-duplicates, benchmark
decontamination and mixing, in this order.  Each stage reads what the one
before wrote to the session's checkpoint folder, so a lost executor costs at
most the running stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import find_items
from ledgerflow.llm.line_dedup import drop_common_lines
from ledgerflow.llm.mixing import cycling_weights, document_sizes, mix_sources
from ledgerflow.llm.quality import apply_rules, train
from ledgerflow.llm.row_keys import row_key
from ledgerflow.llm.simhash import keep_one_of_each
from ledgerflow.session import scratch_path
from ledgerflow.sources.tables import read_table

#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (3, 1, 2)


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and every other column inside ``rest``, so that no added column can clash."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("rest"))


def _unpacked(columns: list[str], **changed: Column) -> list[Column]:
    """The original columns, with those named in ``changed`` replaced."""
    known = {"doc_id": F.col("doc_id"), "text": F.col("text"), **changed}
    return [known.get(name, F.col(f"rest.`{name}`")).alias(name) for name in columns]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    forest = train(docs, read_table(spark, sf_dir, "labels"))
    return apply_rules(_packed(docs), forest).where("kept").select(*_unpacked(docs.columns))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share; ``n_chars`` follows the shorter text."""
    changed = {}
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("rest.n_chars"))
        changed["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return drop_common_lines(_packed(docs)).select(*_unpacked(docs.columns, **changed))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = docs.withColumn("__row", F.xxhash64(row_key()))
    found = find_items(rows, read_table(spark, sf_dir, "benchmark"), id_column="__row").select("__row").distinct()
    return rows.join(found, "__row", "left_anti").drop("__row")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents the mix takes, with ``size``, ``source_size``, ``target`` and ``taken`` in words.

    ``taken`` says how much to read of each document: more than its size
    means that it is repeated.  Input columns of these names are replaced.
    """
    sizes = document_sizes(docs.select(row_key().alias("doc_id"), "source", "text"))
    mix = mix_sources(sizes, cycling_weights(sizes, SOURCE_WEIGHTS)).where("taken > 0")
    added = ["size", "source_size", "target", "taken"]
    per_row = mix.groupBy(F.col("doc_id").alias("__row")).agg(*[F.max(name).alias(name) for name in added])
    rows = docs.drop(*added).withColumn("__row", row_key())
    return rows.join(per_row.hint("shuffle_hash"), "__row").drop("__row")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage in order, each to the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
