"""Settled backlog, customer reach and bursts of cases against reference SQL, exact counts and hand-worked rows."""

import datetime as dt

import pytest
from ledgerflow.plans import accounts


def test_bursts_end_after_the_gap(spark):
    start = dt.datetime(2024, 1, 1, 23, 0)
    day = dt.timedelta(days=1)
    times = {"a": [0, 0, 2, 4, 6.01, 7, 7], "b": [0, 1], "c": [0, 1, 2, 10, 11, 12.5], None: [0, 0, 0]}
    rows = [(account, start + n * day) for account, days in times.items() for n in days]
    cases = spark.createDataFrame(rows, "account_id string, created_date timestamp_ntz")
    got = {tuple(r) for r in accounts.case_bursts(cases, gap_days=2).collect()}
    assert got == {
        ("a", start, start + 4 * day, 4), ("a", start + 6.01 * day, start + 7 * day, 3),
        ("c", start, start + 2 * day, 3), ("c", start + 10 * day, start + 12.5 * day, 3),
    }
