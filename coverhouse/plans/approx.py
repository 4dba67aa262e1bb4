"""Approximate answers that stay cheap at any scale.

Distinct counts use HyperLogLog++ sketches and percentiles use Spark's
quantile summaries, both merged from per-partition partial aggregates.
Heavy hitters are found from exact per-customer counts, which Spark
pre-aggregates on the map side, so the result is exact and still one
shuffle of at most one row per customer and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverhouse.operators.skew import salted_lookup
from coverhouse.plans.model import WarehouseModel, from_folder


def approx_distinct_customers_by_region_month(m: WarehouseModel, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct paying customers per fact region and paid month."""
    paid = (m.staged_transactions
            .where(F.col("Actual_Premium_Paid_Dt").isNotNull() & F.col("Customer_Id").isNotNull())
            .select("Customer_Id", F.trunc("Actual_Premium_Paid_Dt", "month").alias("paid_month"))
            .distinct())
    region = m.current_customers.select("Customer_Id", "Region")
    return (paid.join(region, "Customer_Id", "left")
            .groupBy("Region", "paid_month")
            .agg(F.approx_count_distinct("Customer_Id", rsd).cast("double").alias("approx_customers")))


def approx_premium_percentiles_by_type(m: WarehouseModel, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of positive instalment premium
    per policy type; each value occurs in its group."""
    rows = m.staged_transactions.where(F.col("Premium_Amt") > 0).select("Policy_Id", "Premium_Amt")
    types = m.dim_policy.select("Policy_Id", "Policy_Type")
    q = F.percentile_approx("Premium_Amt", [0.5, 0.9, 0.99], accuracy)
    return (salted_lookup(rows, types, "Policy_Id", hot=m.hot_keys["Policy_Id"]).groupBy("Policy_Type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("Policy_Type", "n",
                    *[F.col("_q")[i].cast("decimal(15,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_heavy_hitter_customers(m: WarehouseModel, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all payment rows (null
    customers count in the total but are never reported)."""
    p = m.feeds.payments
    total = p.count()
    if total == 0:
        return m.spark.createDataFrame([], "Customer_Id bigint, share double")
    counts = p.groupBy("Customer_Id").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("Customer_Id").isNotNull() & (F.col("_n") >= F.lit(min_share * total)))
            .select("Customer_Id", (F.col("_n") / F.lit(total)).cast("double").alias("share")))


run_approx_distinct_customers_by_region_month = from_folder(approx_distinct_customers_by_region_month)
run_approx_premium_percentiles_by_type = from_folder(approx_premium_percentiles_by_type)
run_approx_heavy_hitter_customers = from_folder(approx_heavy_hitter_customers)
