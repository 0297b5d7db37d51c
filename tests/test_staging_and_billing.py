import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import billing as billing_jobs
from ledgerflow.jobs import customers as customer_jobs
from ledgerflow.jobs import staging as staging_jobs


def test_bounds_of_the_july_run(spark, sf_dir):
    row = staging_jobs.fiscal_month_bounds(spark, sf_dir).collect()
    assert [tuple(r) for r in row] == [(202406, 2024, 20240526, 20240629)]


def test_new_keys_follow_highest_and_rerun_adds_nothing(spark):
    existing = spark.createDataFrame([("K_000007", 1, "A", None)], "bu_account_key string, erp_id int, bu_account string, created_at timestamp_ntz")
    names = spark.createDataFrame([("A",), ("C",), ("B",), (None,), ("",), ("B",)], "name string")
    from ledgerflow.operators.keys import assign_surrogate_keys

    all_keys, new = assign_surrogate_keys(existing, names, prefix="K")
    assert sorted(map(tuple, all_keys.collect())) == [("K_000007", "A", False), ("K_000008", "B", True), ("K_000009", "C", True)]
    again, new2 = assign_surrogate_keys(all_keys.select("bu_account_key", "bu_account"), names, prefix="K")
    pairs = lambda df: sorted((r.bu_account_key, r.bu_account) for r in df.collect())
    assert new2.count() == 0 and pairs(again) == pairs(all_keys)


def test_numbering_does_not_depend_on_partitioning(spark):
    from ledgerflow.operators.keys import number_in_order

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("name"))
    a = {r.name: r.position for r in number_in_order(df.repartition(13), [F.col("name")]).collect()}
    b = {r.name: r.position for r in number_in_order(df.coalesce(1), [F.col("name")]).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 5001))
    assert [n for n, _ in sorted(a.items(), key=lambda kv: kv[1])] == sorted(a)


def test_clean_text_cases(spark):
    from ledgerflow.functions.text import clean_text, pad_postal_code

    df = spark.createDataFrame([(" a \r\n", "501", "US"), ("x", "501", " US")], "t string, z string, c string")
    got = df.select(clean_text("t").alias("t"), pad_postal_code("z", "c").alias("z")).collect()
    assert [tuple(r) for r in got] == [("a ", "00501"), ("x", "501")]


def test_csv_round_trip_keeps_text(spark, sf_dir):
    staged = customer_jobs.stage_customers(spark, sf_dir)
    back = customer_jobs.export_staged_customers_csv(spark, sf_dir)
    want = {tuple(None if v == "" else (str(v) if v is not None else None) for v in r) for r in staged.collect()}
    got = {tuple(r) for r in back.collect()}
    assert back.columns == staged.columns and got == want


def test_sample_is_reproducible_and_near_one_percent(spark, sf_dir):
    a = billing_jobs.sample_billing_lines(spark, sf_dir)
    b = billing_jobs.sample_billing_lines(spark, sf_dir)
    n = billing_jobs.distinct_billing_lines(spark, sf_dir).count()
    ids = sorted(r.line_id for r in a.collect())
    assert ids == sorted(r.line_id for r in b.collect()) and len(ids) == len(set(ids))
    assert abs(len(ids) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1


def test_fiscal_month_load_is_restartable(spark, sf_dir, tmp_path):
    out = str(tmp_path / "load")
    first = {r.metric: r.value for r in staging_jobs.fiscal_month_load(spark, sf_dir, output=out).collect()}
    second = {r.metric: r.value for r in staging_jobs.fiscal_month_load(spark, sf_dir, output=out).collect()}
    direct = {r.metric: r.value for r in staging_jobs.load_audit(spark, sf_dir).collect()}
    assert first == second == direct
    keys = spark.read.parquet(f"{out}/account_keys_added")
    assert keys.count() == keys.select("bu_account_key").distinct().count() == int(first["new_account_count"])
    orders = spark.read.parquet(f"{out}/stage_orders")
    assert orders.count() == int(first["direct_order_count"] + first["indirect_order_count"])


def test_upsert_into_master_is_idempotent(spark, sf_dir, tmp_path):
    master = str(tmp_path / "master")
    first = sorted(map(tuple, customer_jobs.upsert_customer_master(spark, sf_dir, master=master).collect()))
    second = sorted(map(tuple, customer_jobs.upsert_customer_master(spark, sf_dir, master=master).collect()))
    assert first == second and len(first) == len({r[0] for r in first})
