from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.plans import reports

quarter = st.one_of(st.none(), st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False, allow_infinity=False))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(quarter, quarter, quarter, quarter), min_size=1, max_size=5))
def test_phased_months_add_up_to_their_quarter(spark, rows):
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)], "opp int, q1 decimal(18,2), q2 decimal(18,2), q3 decimal(18,2), q4 decimal(18,2)"
    )
    got = {}
    for r in reports.phase_quarters(df).collect():
        got.setdefault(r.opp, {})[r.month] = r.amount
    for i, qs in enumerate(rows):
        assert sorted(got[i]) == list(range(1, 13))
        for q, total in enumerate(qs):
            months = [got[i][3 * q + k] for k in (1, 2, 3)]
            if total is None:
                assert months == [None, None, None]
            else:
                assert sum(months) == total
                assert months[0] == (total * Decimal("0.34")).quantize(Decimal("0.0001"))


def test_quarter_of_100_phases_34_32_34(spark):
    df = spark.createDataFrame([(Decimal(100), None, None, None)], "q1 decimal(18,2), q2 decimal(18,2), q3 decimal(18,2), q4 decimal(18,2)")
    got = [r.amount for r in reports.phase_quarters(df).orderBy("month").collect()]
    assert got[:3] == [Decimal("34.0000"), Decimal("32.0000"), Decimal("34.0000")] and got[3:] == [None] * 9


def test_response_rate_rounds_half_up(spark):
    # Surveys 1 and 2 share a title.
    rows = [(1, False, 1.0)] * 29 + [(1, True, 1.0)] * 100 + [(2, True, 1.0)] * 71 + [(3, False, 1.0), (4, True, 1.0), (4, False, 1.0)]
    answers = spark.createDataFrame(rows, "survey_id int, no_answer boolean, answer double")
    titles = [(1, "a long title"), (2, "a long title"), (3, "only answered"), (4, "short")]
    surveys = spark.createDataFrame(titles, "survey_id int, title string")
    got = [(r.title, r.answered, r.unanswered, str(r.rate)) for r in reports.lowest_response_rates(answers, surveys).collect()]
    assert got == [("a long title", 29, 171, "0.15")]


def test_most_common_classification_by_hand(spark):
    classes = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, "a"), (None, "a")], "event_id int, classification string")
    events = spark.createDataFrame([(1, "x"), (2, "y"), (3, "x"), (4, "y")], "event_id int, type string")
    got = reports.most_common_classification(classes, events, ["x"])
    assert sorted(map(tuple, got.collect())) == [("overall", "a", 2), ("types", "b", 2)]


def test_daily_series_by_hand(spark):
    # Made up: totals as text, with one unreadable, one NaN, one too small and one too early.
    rows = [("1", "6.0", "1500.5", "2020-01-01"), ("2", "NaN", "5000", "2020-01-02"), ("3", "x", "1000", "2021-01-01"),
            ("4", "5", "20001", "2021-01-01"), ("5", "9", None, "2019-12-31")]
    daily = spark.createDataFrame(rows, "index string, total_deaths string, new_deaths string, date string").selectExpr(
        "*", "'A' AS iso_code", "'L' AS location", "'C' AS continent", "'30' AS median_age", "'4' AS aged_70_older"
    )
    assert [(r["index"], r.total_deaths) for r in reports.mortality_extract(daily).collect()] == [(1, 6.0)]
    assert list(map(tuple, reports.regional_bounded_totals(daily).collect())) == [("C", "L", 7500)]


def test_order_year_report_by_hand(spark):
    rows = [(1, 10, "2023-01-01", 1.005), (2, 10, "2024-01-01", 2.0), (3, 11, "2023-05-01", 3.0), (4, 11, "2023-06-01", None),
            (5, None, "2023-01-01", 7.0), (6, 12, None, 9.0)]
    orders = spark.createDataFrame(rows, "o_orderkey int, o_custkey int, o_orderdate string, o_totalprice double")
    got = {r.order_id: (r.orders, r.started_year, r.sum_orders and float(r.sum_orders)) for r in reports.order_year_report(orders).collect()}
    assert got == {1: (2, 2023, 4.01), 2: (2, 2024, 2.0), 3: (2, 2023, 4.01), 4: (2, 2023, 4.01), 5: (None, 2023, 7.0), 6: (1, None, 9.0)}


def test_average_scores_by_hand(spark):
    events = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", None), ("b", None), (None, 4.0)], "event_type string, value double")
    got = {r.classification: r.average_score for r in reports.average_classification_scores(events).collect()}
    assert got == {"a": 1.5, "b": None, None: 4.0}


def test_plan_attainment_by_hand(spark):
    # Two accounts repeat parent P's plan; April is billed but not planned, July is not due yet.
    plan = spark.createDataFrame(
        [("P", "BID", 1, 10.0), ("P", "BID", 1, 10.0), ("P", "BID", 2, None), ("P", "BID", 3, None), ("P", "BID", 7, 5.0)],
        "parent_number string, division string, month int, amount double",
    )
    revenue = spark.createDataFrame(
        [("P", "BID", 1, 4.0), ("P", "BID", 2, 3.0), ("P", "BID", 4, 9.0), ("Q", "BID", 1, 1.0)],
        "parent_number string, division string, month int, actual double",
    )
    number = lambda v: None if v is None else float(v)
    got = {r.month: (number(r.planned), number(r.actual), number(r.difference)) for r in reports.plan_attainment(plan, revenue, 6).collect()}
    assert got == {1: (10, 4, -6), 2: (None, 3, 3), 3: (None, None, None)}
