"""The whole load, its restart law, and the incremental customer merge."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from coverhouse.plans import dimensions as D
from coverhouse.plans.etl import load_warehouse
from coverhouse.plans.model import WarehouseModel, stage_customer_rows
from coverhouse.sources.storage import Warehouse
from tests.oracle import rows_of_spark


def test_load_counts_match_layers(spark, sf_small, scratch):
    got = {r.table_name: r.row_count for r in load_warehouse(spark, sf_small, f"{scratch}/wh").collect()}
    m = WarehouseModel(spark, sf_small)
    want = {"dim_customer": m.dim_customer.count(), "dim_policy": m.dim_policy.count(),
            "dim_policy_type": m.dim_policy_type.count(), "dim_address": m.dim_address.count(),
            "dim_region": m.dim_region.count(), "fact_policy_txn": m.feeds.payments.count()}
    assert got == want


def test_interrupted_load_resumes_to_same_tables(spark, sf_small, scratch):
    root = f"{scratch}/wh"
    partial = load_warehouse(spark, sf_small, root, stop_after="dim_customer")
    assert {r.table_name for r in partial.collect()} == {"dim_customer"}
    resumed = {r.table_name: r.row_count for r in load_warehouse(spark, sf_small, root).collect()}
    full = {r.table_name: r.row_count for r in load_warehouse(spark, sf_small, f"{scratch}/other").collect()}
    assert resumed == full
    wh = Warehouse(spark, root)
    # the resumed run did not redo the finished customer step
    assert len(wh._versions("dim_customer")) == 1
    a = Warehouse(spark, f"{scratch}/other").read("fact_policy_txn")
    assert Counter(rows_of_spark(wh.read("fact_policy_txn"))) == Counter(rows_of_spark(a))


def test_incremental_merge_equals_full_rebuild(spark, odd_dir, scratch):
    m = WarehouseModel(spark, odd_dir)
    staged = stage_customer_rows(m.feeds.customers)
    batches = sorted(r[0] for r in staged.select("batch_ts").distinct().collect())
    cut = batches[len(batches) // 2]
    wh = Warehouse(spark, f"{scratch}/wh")
    first = D.apply_customer_batches(wh, staged.where(F.col("batch_ts") <= cut))
    closed_before = D.customer_dimension(wh).where("is_current = 0")
    closed_rows = Counter(rows_of_spark(closed_before))
    D.apply_customer_batches(wh, staged.where(F.col("batch_ts") > cut))
    dim = D.customer_dimension(wh)
    assert Counter(rows_of_spark(dim.drop("customer_sk"))) == Counter(rows_of_spark(m.dim_customer))
    # closed versions never change, and keep their keys
    assert closed_rows - Counter(rows_of_spark(dim)) == Counter()
    # keys are unique, and later batches get larger keys
    assert dim.select("customer_sk").distinct().count() == dim.count()
    new_min = dim.where(F.col("valid_from") > F.lit(cut)).agg(F.min("customer_sk")).first()[0]
    assert new_min > first["max_key"]
    # a batch not later than the last applied one is refused
    import pytest
    with pytest.raises(ValueError):
        D.apply_customer_batches(wh, staged.where(F.col("batch_ts") <= cut))
    from coverhouse.sources.storage import read_batches
    rejects = read_batches(spark, f"{scratch}/wh/{D.CUSTOMER_REJECTS}")
    assert rejects.count() == staged.where("Customer_Id is null").count()


def test_interrupted_publish_leaves_consistent_bookkeeping(spark, sf_small, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    df = WarehouseModel(spark, sf_small).feeds.policies.limit(5)
    wh.publish("t", df, meta={"step": 1})
    # bookkeeping of a publish that never committed its data
    wh._write_meta("t", 2, {"step": 2})
    assert wh.meta("t") == {"step": 1}
    wh.publish("t", df, meta={"step": 3})
    assert wh.meta("t") == {"step": 3}
    assert wh.current_path("t").endswith("v000003")
