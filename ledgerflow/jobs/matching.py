"""Company-match jobs over the customer master and the stored match replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import matching
from ledgerflow.session import scratch_path
from ledgerflow.sources.files import materialize
from ledgerflow.sources.tables import Tables


def match_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.match_requests(Tables(spark, tables_dir).customer_master)


def fetch_match_candidates(spark: SparkSession, tables_dir: str, client_factory, output: str | None = None) -> DataFrame:
    """Call the service once per distinct request and store the replies at ``output`` before anyone reads them."""
    output = output or scratch_path(spark, "match-replies")
    replies = matching.fetch_match_candidates(match_requests(spark, tables_dir), client_factory)
    return matching.parse_replies(materialize(replies, output))


def flatten_match_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.flatten_match_candidates(Tables(spark, tables_dir).match_responses)


def grade_match_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.grade_match_candidates(matching.flatten_match_candidates(Tables(spark, tables_dir).match_responses))


def match_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.match_companies(Tables(spark, tables_dir).match_responses)


def company_match_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The whole match run over the stored replies, in two folders of ``output``.

    ``requests`` holds every party's request with its reply or error, written
    before anything is graded; ``graded`` is the report and is returned.
    """
    t = Tables(spark, tables_dir)
    output = output or scratch_path(spark, "company-match")
    requested = materialize(matching.requests_with_replies(t.customer_master, t.match_responses), f"{output}/requests")
    return materialize(matching.company_match_report(requested), f"{output}/graded")
