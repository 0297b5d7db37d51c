"""Jobs that keep tables between runs: repeated, late and interrupted runs leave one clean copy."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import customers, staging
from ledgerflow.sources.files import scan_documents
from ledgerflow.sources.tables import Tables

MAY, JUNE = dt.date(2024, 6, 15), dt.date(2024, 7, 15)


def _rows(df):
    return sorted(map(str, df.collect()))


def _copy_with(spark, source, target, **tables):
    """A folder with the given tables replaced and all others linked."""
    os.makedirs(target)
    for name in os.listdir(source):
        if name.removesuffix(".parquet") not in tables:
            os.symlink(os.path.join(source, name), os.path.join(target, name))
    for name, df in tables.items():
        df.write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_account_keys_never_change(spark, small_dir, tmp_path):
    out = str(tmp_path / "load")
    keys = lambda: {r.bu_account: r.bu_account_key for r in spark.read.parquet(f"{out}/account_keys_added").collect()}
    first = _rows(staging.fiscal_month_load(spark, small_dir, MAY, out))
    may = keys()
    staging.fiscal_month_load(spark, small_dir, JUNE, out)
    assert _rows(staging.fiscal_month_load(spark, small_dir, MAY, out)) == first
    # Made up: a client whose authorization arrives after the month was loaded, named to sort first.
    given = Tables(spark, small_dir).authorizations
    late = given.where((F.col("period_end_dt") == dt.date(2024, 5, 15)) | (F.col("auth_id") >= 0)).limit(1)
    late = late.select(*[
        {"auth_id": F.lit(-1).cast("bigint"), "bus_unit_client_nm": F.lit("AAA LATE CLIENT"), "period_end_dt": F.lit(dt.date(2024, 5, 15)),
         "net_auth_amt_605": F.lit(5).cast("decimal(18,2)")}.get(c, F.col(c)).alias(c) for c in given.columns
    ])
    changed = _copy_with(spark, small_dir, str(tmp_path / "late"), authorizations=given.unionByName(late))
    staging.fiscal_month_load(spark, changed, MAY, out)
    after = keys()
    assert may.items() <= after.items() and "AAA LATE CLIENT" in after
    assert len(set(after.values())) == len(after) == spark.read.parquet(f"{out}/account_keys_added").count()
    known = {r.bu_account_key for r in Tables(spark, small_dir).account_keys.collect()} | set(after.values())
    assert {r.account_key for r in spark.read.parquet(f"{out}/stage_orders").collect()} <= known


def test_history_load_equals_its_months_one_by_one(spark, small_dir, tmp_path):
    together, apart = str(tmp_path / "together"), str(tmp_path / "apart")
    audit = _rows(staging.load_all_fiscal_months(spark, small_dir, 202405, 202406, output=together))
    for as_of in (MAY, JUNE):
        staging.fiscal_month_load(spark, small_dir, as_of, apart)
    written = lambda folder, table: _rows(spark.read.parquet(f"{folder}/{table}").drop("created_on", "updated_on"))
    for table in ("account_keys_added", "stage_invoices", "stage_invoice_products", "stage_orders", "stage_order_products"):
        assert written(together, table) == written(apart, table)
    # A second load on top of the months loaded one by one changes no key and leaves one copy.
    assert _rows(staging.load_all_fiscal_months(spark, small_dir, 202405, 202406, output=apart)) == audit
    assert written(together, "account_keys_added") == written(apart, "account_keys_added")
    assert written(together, "stage_orders") == written(apart, "stage_orders")


def test_master_survives_an_interrupted_run(spark, small_dir, tmp_path):
    master = str(tmp_path / "master")
    old = {r.party_number for r in customers.upsert_customer_master(spark, small_dir, master).collect()}
    # What a run leaves that stops while writing: rows without the marker of a complete write.
    half = f"{master}/version-2"
    Tables(spark, small_dir).customer_master.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    new = Tables(spark, small_dir).customer_master.limit(1).withColumn("party_number", F.lit("999999998"))
    delivered = _copy_with(spark, small_dir, str(tmp_path / "next"), customer_master=new)
    merged = customers.upsert_customer_master(spark, delivered, master)
    assert {r.party_number for r in merged.collect()} == old | {"999999998"}


def test_scan_reports_broken_files(spark, tmp_path):
    # Made up: one readable file, one with two pages, and one that is not text.
    (tmp_path / "a.txt").write_bytes("één".encode())
    (tmp_path / "b.txt").write_bytes(b"one\x0ctwo")
    (tmp_path / "c.txt").write_bytes(b"\xff\xfe\x80")
    plain = {os.path.basename(r.path): (r.page, r.text, r.error is None) for r in scan_documents(spark, str(tmp_path)).collect()}
    assert plain["a.txt"] == (1, "één\n", True) and plain["c.txt"] == (None, None, False)
    paged = scan_documents(spark, str(tmp_path), extract=lambda data: data.decode().split("\x0c")).collect()
    assert sorted((r.page, r.text) for r in paged if r.path.endswith("b.txt")) == [(1, "one\n"), (2, "two\n")]
    assert sum(r.error is not None for r in paged) == 1


def test_many_small_files_share_a_task(spark, tmp_path):
    for i in range(100):
        (tmp_path / f"{i}.txt").write_text(f"text {i}")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        tasks = scan_documents(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(row["count"] for row in tasks) == 100 and len(tasks) <= 10
