"""Document routing jobs over the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import documents
from ledgerflow.session import scratch_path
from ledgerflow.sources.files import sink_by_category
from ledgerflow.sources.tables import Tables


def keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.keyword_counts(Tables(spark, tables_dir).documents)


def category_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.category_scores(Tables(spark, tables_dir).documents)


def near_empty_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.near_empty_documents(Tables(spark, tables_dir).documents)


def route_documents(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Writes one folder per category under ``output`` (replacing earlier folders) and returns the routes."""
    output = output or scratch_path(spark, "routed-documents")
    sink_by_category(documents.route_documents(Tables(spark, tables_dir).documents), output, "category")
    return spark.read.parquet(output).select("doc_id", "category")
