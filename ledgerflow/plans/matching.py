"""Company matching: request rows for a per-country quota of parties, lookups
against an outside match service, and grading of every returned candidate.

Replies are stored once as a table; flattening and grading are native
expressions over it (``explode`` and a ``when`` chain with anchored,
case-insensitive patterns), so regrading never calls the service again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import url_form_encode
from ledgerflow.operators.ordering import quota_per_group
from ledgerflow.plans.customers import CURRENT_CUSTOMERS_SQL, current_customers
from ledgerflow.sources.tables import MATCH_RESPONSE

# Parties requested per raw country value.
COUNTRY_QUOTAS = {"US": 6, "FR": 2, "CN": 5}
REQUEST_FIELDS = ("name", "country", "locality", "street", "postal_code", "region")
# Query-string parameter of each request field, in order.
QUERY_PARAMETERS = (
    ("name", "name"), ("countryISOAlpha2Code", "country"), ("addressLocality", "locality"),
    ("streetAddressLine1", "street"), ("postalCode", "postal_code"), ("addressRegion", "region"),
)

# Grade patterns per engine; they match the start of the grade, ignoring
# case, and "?" stands for any ASCII letter.
NEW_ENGINE_PATTERNS = ("A??AA", "[AB]?AAA", "[A-F]??AAA", "A???A??A", "[AB]?A?A??A", "[A-F]???AA?A")
LEGACY_ENGINE_PATTERNS = ("[AB]A?A", "[A-F]??A?A", "[AB]??A?A")
NEW_ENGINE_MIN_GRADE_LENGTH = 8
ACTIVE = "Active"
OUT_OF_BUSINESS = "Out of business"
# Comment texts, as the downstream report expects them (including its spelling).
BEST_MATCH = "Best match"
GOOD_MATCH = "Good match"
CONDITIONS_MET = "Accomplished the conditions"
CONDITIONS_NOT_MET = "Not accomplished the conditions"
LOW_QUALITY = "Not enougth quality"


def _empty_as_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def request_fields(customer_master: DataFrame) -> DataFrame:
    """The fields a request asks about, one row per current party; empty text is missing."""
    return current_customers(customer_master).select(
        "party_number",
        F.coalesce(_empty_as_null(F.col("translated_name")), _empty_as_null(F.col("party_name"))).alias("name"),
        _empty_as_null(F.col("country")).alias("country"),
        _empty_as_null(F.col("city")).alias("locality"),
        _empty_as_null(F.col("address1")).alias("street"),
        _empty_as_null(F.col("postal_code")).alias("postal_code"),
        _empty_as_null(F.col("state")).alias("region"),
    )


def query_string() -> Column:
    """The encoded query string of a row with the request fields."""
    return F.concat_ws(
        "&", *[F.concat(F.lit(f"{p}="), F.coalesce(url_form_encode(F.col(f)), F.lit(""))) for p, f in QUERY_PARAMETERS]
    )


def match_requests(customer_master: DataFrame, quotas: dict[str, int] | None = None) -> DataFrame:
    """Request rows with an encoded query string for a per-country quota of current parties.

    Within a country the parties with the smallest numbers are taken, then
    rows equal in all six request fields collapse into one (smallest party).
    """
    picked = quota_per_group(request_fields(customer_master), "country", quotas or COUNTRY_QUOTAS, [F.col("party_number").asc()])
    one = picked.groupBy(*[F.col(f).alias(f) for f in REQUEST_FIELDS]).agg(F.min("party_number").alias("party_number"))
    return one.select("party_number", *REQUEST_FIELDS, query_string().alias("query"))


REPLY_SCHEMA = "party_number string, query string, requested_at timestamp_ntz, http_status int, response_json string, error string"


def fetch_match_candidates(
    requests: DataFrame,
    client_factory: Callable[[], Callable[[str], tuple[int, str | None, str | None]]],
    partitions: int | None = None,
    requested_at: dt.datetime | None = None,
) -> DataFrame:
    """Send each distinct request once and keep the reply or the error per request.

    ``client_factory`` builds one client per task; the client takes a query
    string and returns ``(http_status, response_json, error)``.  Failures
    are recorded per request instead of stopping the run.  The partition
    count caps concurrent calls.  Spark may rerun a task, so the result
    must be materialized (written) before anything reads it twice.
    """
    stamp = requested_at or dt.datetime.now().replace(microsecond=0)
    distinct = requests.groupBy("query").agg(F.min("party_number").alias("party_number"))
    if partitions:
        distinct = distinct.repartition(partitions, "query")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            out = []
            for party, query in zip(batch["party_number"], batch["query"]):
                try:
                    status, body, error = client(query)
                except Exception as exc:  # recorded per request, the run goes on
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                out.append((party, query, stamp, status, body, error))
            yield pd.DataFrame(out, columns=["party_number", "query", "requested_at", "http_status", "response_json", "error"])

    return distinct.mapInPandas(call, REPLY_SCHEMA).select(F.xxhash64("query").alias("request_id"), "*")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Stored replies with the JSON body parsed into the match-response structure."""
    return replies.withColumn("response", F.from_json("response_json", MATCH_RESPONSE)).drop("response_json")


def _succeeded() -> Column:
    return (F.col("http_status") == 200) & F.col("response").isNotNull()


def candidate_fields(candidate: str = "c") -> list[Column]:
    """Organization and quality fields of one candidate struct."""
    org, q = f"{candidate}.organization", f"{candidate}.matchQualityInformation"
    return [
        F.col(f"{candidate}.displaySequence").alias("display_sequence"),
        F.col(f"{org}.duns").alias("duns"),
        F.col(f"{org}.primaryName").alias("primary_name"),
        F.col(f"{org}.tradeStyleNames").alias("trade_style_names"),
        F.col(f"{org}.primaryAddress.streetAddress.line1").alias("street_line1"),
        F.col(f"{org}.primaryAddress.addressLocality.name").alias("locality"),
        F.col(f"{org}.primaryAddress.postalCode").alias("postal_code"),
        F.col(f"{org}.dunsControlStatus.operatingStatus.description").alias("operating_status"),
        F.col(f"{q}.matchGrade").alias("match_grade"),
        F.col(f"{q}.confidenceCode").alias("confidence_code"),
        F.col(f"{q}.nameMatchScore").alias("name_match_score"),
    ]


def flatten_match_candidates(responses: DataFrame) -> DataFrame:
    """One row per candidate of each successful reply, with organization and quality fields."""
    cand = responses.where(_succeeded()).select("request_id", "party_number", F.explode("response.matchCandidates").alias("c"))
    return cand.select("request_id", "party_number", *candidate_fields())


def grade_pattern_regex(patterns: tuple[str, ...]) -> str:
    """One anchored, case-insensitive regular expression for a set of grade patterns."""
    return "(?i)^(?:" + "|".join(p.replace("?", "[A-Za-z]") for p in patterns) + ")"


def grade_match_candidates(candidates: DataFrame) -> DataFrame:
    """Priority and comment for every candidate from grade length, confidence, status and patterns."""
    grade, conf, status = F.col("match_grade"), F.col("confidence_code"), F.col("operating_status")
    new = F.coalesce(F.length(grade) >= NEW_ENGINE_MIN_GRADE_LENGTH, F.lit(False))
    best_min = F.when(new, 7).otherwise(8)
    fair_min = F.when(new, 5).otherwise(7)
    matches = F.when(new, grade.rlike(grade_pattern_regex(NEW_ENGINE_PATTERNS))).otherwise(
        grade.rlike(grade_pattern_regex(LEGACY_ENGINE_PATTERNS))
    )
    active = status == ACTIVE
    rules = [
        (active & (conf >= best_min), 10, BEST_MATCH),
        ((status == OUT_OF_BUSINESS) & (conf >= 9), 5, GOOD_MATCH),
        (active & (conf >= fair_min) & matches, 1, CONDITIONS_MET),
        (active & (conf >= fair_min), 999, CONDITIONS_NOT_MET),
    ]
    priority = F.when(rules[0][0], rules[0][1])
    comment = F.when(rules[0][0], rules[0][2])
    for cond, p, c in rules[1:]:
        priority = priority.when(cond, p)
        comment = comment.when(cond, c)
    engine = F.when(new, F.lit(", New Engine")).otherwise(F.lit(", Legacy Engine"))
    return candidates.withColumns({
        "priority": priority.otherwise(999).cast("int"),
        "comment": F.concat(comment.otherwise(LOW_QUALITY), engine),
    })


def latest_successful_replies(responses: DataFrame) -> DataFrame:
    """Each party's latest reply with status 200 and a body (latest ``requested_at``, ties by largest id)."""
    ok = responses.where(_succeeded())
    latest = ok.groupBy("party_number").agg(F.max(F.struct("requested_at", "request_id")).alias("k")).select(
        F.col("k.request_id").alias("request_id")
    )
    return ok.join(latest, "request_id", "left_semi")


def match_companies(responses: DataFrame) -> DataFrame:
    """Graded candidates of each party's latest successful reply; none is chosen as best."""
    return grade_match_candidates(flatten_match_candidates(latest_successful_replies(responses)))


# Outcomes of one party's request.
NO_REPLY, FAILED, NO_CANDIDATES, CANDIDATES = "no reply", "failed", "no candidates", "candidates"


def requests_with_replies(customer_master: DataFrame, responses: DataFrame) -> DataFrame:
    """A request for every current party, with the reply to show and its outcome.

    The reply shown is the party's latest successful one, else its latest
    (ties by largest id).  Only ids and times are compared, so the reply
    bodies are shuffled once, for the join.
    """
    order = F.struct(F.coalesce(_succeeded(), F.lit(False)).alias("ok"), "requested_at", "request_id")
    shown = responses.groupBy("party_number").agg(F.max(order).alias("k")).select(F.col("k.request_id").alias("request_id"))
    replies = responses.join(shown, "request_id", "left_semi").select(
        "party_number", "request_id", "http_status", "error", "response"
    )
    requests = request_fields(customer_master).select("party_number", "name", "country", query_string().alias("query"))
    outcome = (
        F.when(F.col("request_id").isNull(), NO_REPLY)
        .when(~F.coalesce(_succeeded(), F.lit(False)), FAILED)
        .when(F.coalesce(F.size("response.matchCandidates"), F.lit(0)) <= 0, NO_CANDIDATES)
        .otherwise(CANDIDATES)
    )
    return requests.join(replies, "party_number", "left").withColumn("outcome", outcome)


def company_match_report(requested: DataFrame) -> DataFrame:
    """Every request of :func:`requests_with_replies`, with one row per graded candidate.

    Requests without candidates keep one row, whose candidate fields are NULL.
    """
    found = F.col("outcome") == CANDIDATES
    request = ["party_number", "name", "country", "query", "outcome", "request_id", "http_status", "error"]
    rows = requested.select(*request, F.explode_outer(F.when(found, F.col("response.matchCandidates"))).alias("c"))
    graded = grade_match_candidates(rows.select(*request, *candidate_fields()))
    return graded.withColumns({name: F.when(found, F.col(name)) for name in ("priority", "comment")})


# Reference SQL (DuckDB) for the tests.

FLATTEN_MATCH_CANDIDATES_SQL = """
SELECT request_id, party_number, c.displaySequence AS display_sequence, c.organization.duns AS duns,
       c.organization.primaryName AS primary_name, c.organization.tradeStyleNames AS trade_style_names,
       c.organization.primaryAddress.streetAddress.line1 AS street_line1,
       c.organization.primaryAddress.addressLocality.name AS locality,
       c.organization.primaryAddress.postalCode AS postal_code,
       c.organization.dunsControlStatus.operatingStatus.description AS operating_status,
       c.matchQualityInformation.matchGrade AS match_grade, c.matchQualityInformation.confidenceCode AS confidence_code,
       c.matchQualityInformation.nameMatchScore AS name_match_score
FROM (SELECT request_id, party_number, unnest(response.matchCandidates) AS c FROM match_responses
      WHERE http_status = 200 AND response IS NOT NULL)
"""

_GRADE_SQL = """
SELECT *, CASE WHEN st = 'Active' AND cc >= (CASE WHEN nw THEN 7 ELSE 8 END) THEN 10
               WHEN st = 'Out of business' AND cc >= 9 THEN 5
               WHEN st = 'Active' AND cc >= (CASE WHEN nw THEN 5 ELSE 7 END) AND pm THEN 1
               ELSE 999 END AS priority,
          CASE WHEN st = 'Active' AND cc >= (CASE WHEN nw THEN 7 ELSE 8 END) THEN 'Best match'
               WHEN st = 'Out of business' AND cc >= 9 THEN 'Good match'
               WHEN st = 'Active' AND cc >= (CASE WHEN nw THEN 5 ELSE 7 END) AND pm THEN 'Accomplished the conditions'
               WHEN st = 'Active' AND cc >= (CASE WHEN nw THEN 5 ELSE 7 END) THEN 'Not accomplished the conditions'
               ELSE 'Not enougth quality' END || CASE WHEN nw THEN ', New Engine' ELSE ', Legacy Engine' END AS comment
FROM (SELECT *, operating_status AS st, confidence_code AS cc, coalesce(length(match_grade) >= 8, false) AS nw,
        CASE WHEN coalesce(length(match_grade) >= 8, false)
             THEN regexp_matches(upper(match_grade), '^(A[A-Z][A-Z]AA|[AB][A-Z]AAA|[A-F][A-Z][A-Z]AAA|A[A-Z][A-Z][A-Z]A[A-Z][A-Z]A|[AB][A-Z]A[A-Z]A[A-Z][A-Z]A|[A-F][A-Z][A-Z][A-Z]AA[A-Z]A)')
             ELSE regexp_matches(upper(match_grade), '^([AB]A[A-Z]A|[A-F][A-Z][A-Z]A[A-Z]A|[AB][A-Z][A-Z]A[A-Z]A)') END AS pm
      FROM ({inner}))
"""

GRADE_MATCH_CANDIDATES_SQL = (
    "SELECT * EXCLUDE (st, cc, nw, pm) FROM (" + _GRADE_SQL.format(inner=FLATTEN_MATCH_CANDIDATES_SQL) + ")"
)

MATCH_COMPANIES_SQL = "SELECT * EXCLUDE (st, cc, nw, pm) FROM (" + _GRADE_SQL.format(
    inner=FLATTEN_MATCH_CANDIDATES_SQL.replace(
        "WHERE http_status = 200 AND response IS NOT NULL",
        """WHERE request_id IN (SELECT arg_max(request_id, (requested_at, request_id)) FROM match_responses
                             WHERE http_status = 200 AND response IS NOT NULL GROUP BY party_number)""",
    )
) + ")"

MATCH_REQUESTS_SQL = f"""
WITH cur AS ({CURRENT_CUSTOMERS_SQL}),
r AS (SELECT party_number, coalesce(nullif(translated_name, ''), nullif(party_name, '')) AS name,
             nullif(country, '') AS country, nullif(city, '') AS locality, nullif(address1, '') AS street,
             nullif(postal_code, '') AS postal_code, nullif(state, '') AS region FROM cur),
q AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY party_number) AS rn FROM r WHERE country IN ('US', 'FR', 'CN'))
SELECT min(party_number) AS party_number, name, country, locality, street, postal_code, region
FROM q WHERE rn <= CASE country WHEN 'US' THEN 6 WHEN 'FR' THEN 2 ELSE 5 END
GROUP BY ALL
"""

COMPANY_MATCH_REPORT_SQL = f"""
WITH cur AS ({CURRENT_CUSTOMERS_SQL}),
shown AS (SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY party_number ORDER BY (http_status = 200 AND response IS NOT NULL) DESC,
                                         requested_at DESC, request_id DESC) AS rn FROM match_responses) WHERE rn = 1),
graded AS ({MATCH_COMPANIES_SQL})
SELECT cur.party_number, coalesce(nullif(translated_name, ''), nullif(party_name, '')) AS name, nullif(cur.country, '') AS country,
       CASE WHEN s.request_id IS NULL THEN 'no reply'
            WHEN s.http_status <> 200 OR s.response IS NULL THEN 'failed'
            WHEN coalesce(len(s.response.matchCandidates), 0) = 0 THEN 'no candidates' ELSE 'candidates' END AS outcome,
       s.request_id, s.http_status, s.error, g.* EXCLUDE (request_id, party_number)
FROM cur LEFT JOIN shown s ON s.party_number = cur.party_number LEFT JOIN graded g ON g.request_id = s.request_id
"""
