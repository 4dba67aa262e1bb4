"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from coverhouse.plans import approx as A
from coverhouse.plans.model import WarehouseModel


def test_distinct_customers_within_five_percent(spark, sf_mid):
    m = WarehouseModel(spark, sf_mid)
    got = {(r.Region, r.paid_month): r.approx_customers
           for r in A.approx_distinct_customers_by_region_month(m).collect()}
    exact = (m.fact.where("Actual_Premium_Paid_Dt is not null and Customer_Id is not null")
             .groupBy("Region", F.trunc("Actual_Premium_Paid_Dt", "month").alias("paid_month"))
             .agg(F.count_distinct("Customer_Id").alias("n")).collect())
    want = {(r.Region, r.paid_month): r.n for r in exact}
    assert set(got) == set(want)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in want.items())


def test_percentiles_within_rank_error(spark, sf_mid):
    m = WarehouseModel(spark, sf_mid)
    rows = (m.staged_transactions.where("Premium_Amt > 0").join(m.dim_policy.select("Policy_Id", "Policy_Type"),
                                                                 "Policy_Id", "left"))
    got = A.approx_premium_percentiles_by_type(m).collect()
    for r in got:
        values = sorted(x[0] for x in rows.where(F.col("Policy_Type").eqNullSafe(F.lit(r.Policy_Type)))
                        .select("Premium_Amt").collect())
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters(spark, sf_mid):
    m = WarehouseModel(spark, sf_mid)
    got = {r.Customer_Id: r.share for r in A.approx_heavy_hitter_customers(m).collect()}
    total = m.feeds.payments.count()
    counts = {r.Customer_Id: r["count"] for r in m.feeds.payments.groupBy("Customer_Id").count().collect()}
    for cid, c in counts.items():
        if cid is not None and c / total >= 0.01:
            assert cid in got and abs(got[cid] - c / total) <= 0.1 * c / total
    assert all(counts[c] / total >= 0.009 for c in got)
    assert 9000017 in got
