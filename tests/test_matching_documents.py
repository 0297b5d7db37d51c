import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import documents as doc_jobs
from ledgerflow.jobs import matching as match_jobs
from ledgerflow.plans import documents, matching
from tests.duckdb_check import assert_same_rows

CASES = [
    (match_jobs.flatten_match_candidates, matching.FLATTEN_MATCH_CANDIDATES_SQL),
    (match_jobs.grade_match_candidates, matching.GRADE_MATCH_CANDIDATES_SQL),
    (match_jobs.match_companies, matching.MATCH_COMPANIES_SQL),
    (doc_jobs.keyword_counts, documents.KEYWORD_COUNTS_SQL),
    (doc_jobs.category_scores, documents.CATEGORY_SCORES_SQL),
    (doc_jobs.near_empty_documents, documents.NEAR_EMPTY_DOCUMENTS_SQL),
    (doc_jobs.route_documents, documents.ROUTE_DOCUMENTS_SQL),
]
IDS = [f.__name__ for f, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def _form_encode(value):
    if value is None:
        return ""
    keep = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.-*_")
    return "".join(ch if ch in keep else ("%20" if ch == " " else "".join(f"%{b:02X}" for b in ch.encode())) for ch in value)


def test_match_requests_fields_and_query(spark, sf_dir):
    got = match_jobs.match_requests(spark, sf_dir)
    assert_same_rows(got.drop("query"), sf_dir, matching.MATCH_REQUESTS_SQL)
    for r in got.collect():
        want = "&".join(f"{p}={_form_encode(getattr(r, f))}" for p, f in matching.QUERY_PARAMETERS)
        assert r.query == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_company_match_report_covers_every_party(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    report = match_jobs.company_match_report(spark, tables)
    assert_same_rows(report.drop("query"), tables, matching.COMPANY_MATCH_REPORT_SQL)
    queries = {r.party_number: r.query for r in report.select("party_number", "query").collect()}
    for r in match_jobs.match_requests(spark, tables).collect():
        assert queries[r.party_number] == r.query


def test_grades_of_hand_worked_candidates(spark):
    rows = [("Active", 5, "AZZAAZZZ"), ("Active", 5, "ZZZZZZZZ"), ("Active", 7, "BAZAZZZ"), ("Out of business", 9, None),
            ("active", 10, "AAAAAAAA"), ("Active", None, "AAAAAAAA")]
    df = spark.createDataFrame(rows, "operating_status string, confidence_code int, match_grade string")
    got = [(r.priority, r.comment) for r in matching.grade_match_candidates(df).collect()]
    assert got == [
        (1, "Accomplished the conditions, New Engine"), (999, "Not accomplished the conditions, New Engine"),
        (1, "Accomplished the conditions, Legacy Engine"), (5, "Good match, Legacy Engine"),
        (999, "Not enougth quality, New Engine"), (999, "Not enougth quality, New Engine"),
    ]


def test_keyword_tokens_strip_marks_but_keep_punctuation(spark):
    text = " #The% the, THE und\u001cdans@ les"
    df = spark.createDataFrame([(1, text), (2, None), (3, "é" * 25)], "doc_id bigint, text string")
    counts = {(r.category, r.keyword): r.occurrences for r in documents.keyword_counts(df).collect()}
    assert counts == {("english", "the"): 2, ("german", "und"): 1, ("french", "dans"): 1, ("french", "les"): 1}
    assert sorted(r.doc_id for r in documents.near_empty_documents(df).collect()) == [1, 2]


def test_fetch_calls_once_per_request_and_records_errors(spark, tmp_path):
    reqs = spark.createDataFrame([("1", "name=a"), ("2", "name=a"), ("3", "name=boom")], "party_number string, query string")

    # A made-up match service for the test: one reply per query, one failure.
    def factory():
        def client(query):
            if "boom" in query:
                raise RuntimeError("service down")
            return 200, '{"transactionId": "t", "matchCandidates": []}', None
        return client

    out = matching.parse_replies(matching.fetch_match_candidates(reqs, factory))
    got = sorted((r.party_number, r.http_status, r.error is not None) for r in out.collect())
    assert got == [("1", 200, False), ("3", None, True)]
