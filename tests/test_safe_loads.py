"""Loads and streams that are repeated, spread over files or cut short."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from coverhouse.plans.etl import load_warehouse
from coverhouse.plans.model import WarehouseModel
from coverhouse.schemas import CUSTOMER_TRACKED
from coverhouse.operators.skew import salted_lookup
from coverhouse.sources.storage import read_batches, write_batch_once
from coverhouse.streaming.customers import drain_customer_stream

FEEDS = ("customer_feed", "policy_feed", "premium_txn", "extract_lines")


def _copy(spark, source: str, to: str, customers) -> None:
    for name in FEEDS[1:]:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{to}/{name}.parquet")
    customers.write.parquet(f"{to}/customer_feed.parquet")


def test_second_load_of_a_grown_folder_counts_the_new_rows(spark, sf_small, scratch):
    feed = spark.read.parquet(f"{sf_small}/customer_feed.parquet")
    half = feed.where("batch_ts < timestamp'2013-07-01 00:00:00'")
    later = feed.where("batch_ts >= timestamp'2013-07-01 00:00:00'")
    _copy(spark, sf_small, f"{scratch}/feeds", half)
    first = dict(map(tuple, load_warehouse(spark, f"{scratch}/feeds", f"{scratch}/wh").collect()))
    later.write.mode("append").parquet(f"{scratch}/feeds/customer_feed.parquet")
    second = dict(map(tuple, load_warehouse(spark, f"{scratch}/feeds", f"{scratch}/wh").collect()))
    want = WarehouseModel(spark, sf_small).dim_customer.count()
    assert first["dim_customer"] < second["dim_customer"] == want
    # A folder that repeats the last batches takes nothing away.
    _copy(spark, sf_small, f"{scratch}/last", feed.where("batch_ts >= timestamp'2014-12-15 00:00:00'"))
    third = dict(map(tuple, load_warehouse(spark, f"{scratch}/last", f"{scratch}/wh").collect()))
    assert third == second
    # A folder that holds only the later batches goes on from the stored history.
    _copy(spark, sf_small, f"{scratch}/later", later)
    _copy(spark, sf_small, f"{scratch}/early", half)
    load_warehouse(spark, f"{scratch}/early", f"{scratch}/wh3", stop_after="dim_customer", load_id="1")
    out = load_warehouse(spark, f"{scratch}/later", f"{scratch}/wh3", stop_after="dim_customer", load_id="2")
    assert dict(map(tuple, out.collect()))["dim_customer"] == want


def test_batch_in_several_files_read_one_by_one(spark, sf_small, scratch):
    feed = spark.read.parquet(f"{sf_small}/customer_feed.parquet")
    feed.where("Region not like 'E%'").coalesce(1).write.parquet(f"{scratch}/in")
    feed.where("Region is null or Region like 'E%'").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    columns = ["Customer_Id", "version", *CUSTOMER_TRACKED, "valid_from", "valid_to", "is_current"]
    got = drain_customer_stream(spark, f"{scratch}/in", f"{scratch}/wh", files_per_trigger=1).select(*columns)
    want = WarehouseModel(spark, sf_small).dim_customer.select(*columns).where(
        F.col("Customer_Id").isin([r[0] for r in got.select("Customer_Id").distinct().collect()]))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    changed = feed.limit(1).withColumn("line_no", F.lit(10_000_000).cast("long"))
    changed.write.mode("append").parquet(f"{scratch}/in")
    with pytest.raises(ValueError, match="arrived after"):
        drain_customer_stream(spark, f"{scratch}/in", f"{scratch}/wh")


def test_attempt_without_its_marker_is_not_read(spark, scratch):
    rows = spark.range(3).coalesce(1)
    base = f"{scratch}/out"
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{base}/batch=0/attempt=dead")
    assert write_batch_once(rows, base, 0)
    assert read_batches(spark, base).count() == 3


def test_salted_lookup_equals_a_plain_join(spark):
    facts = spark.createDataFrame([(i, None if i % 3 == 0 else i % 2) for i in range(60)], "n int, k int")
    lookup = spark.createDataFrame([(0, "a"), (1, "b"), (1, "c")], "k int, v string")
    got, want = salted_lookup(facts, lookup, "k"), facts.join(lookup, "k", "left")
    assert sorted(map(str, got.select("n", "k", "v").collect())) == sorted(map(str, want.select("n", "k", "v").collect()))


def test_as_of_text_follows_the_session_zone(spark):
    from coverhouse.plans.dimensions import state_as_of

    dim = spark.sql("select timestamp'2013-07-01 02:15:00' valid_from, cast(null as timestamp) valid_to")
    assert state_as_of(dim, datetime.datetime(2013, 7, 1)).count() == 0
    assert state_as_of(dim, "2013-07-01 03:00:00").count() == 1
