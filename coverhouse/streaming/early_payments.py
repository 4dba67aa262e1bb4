"""Payments that arrive before the policy or customer that they name.

Three streams land what is needed of their feeds: payments, and when each policy
and each customer came. A payment is held until both are known. Feeds may be read
in any order and cut into any batches, so the instant of a release is taken from
the instants in the rows and not from when a stream saw them: a row that is read
late but came early still moves the release to its true instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverhouse.operators.skew import salted_lookup
from coverhouse.schemas import CUSTOMER_FEED_DDL, PAYMENT_FEED_DDL, POLICY_FEED_DDL
from coverhouse.session import scratch_dir
from coverhouse.streaming.payments import table_stream_path

#: By feed: its layout, and the columns that its stream lands.
FEEDS = {
    "premium_txn": (PAYMENT_FEED_DDL, ["source_file", "line_no", "txn_id", "Policy_Id", "Customer_Id", "received_ts"]),
    "policy_feed": (POLICY_FEED_DDL, ["Policy_Id", "batch_ts"]),
    "customer_feed": (CUSTOMER_FEED_DDL, ["Customer_Id", "batch_ts"]),
}


def drain_feed(spark: SparkSession, feed: str, source: str, root: str, files_per_trigger: int | None = None) -> None:
    """Land the available files of one feed below ``root``, each row once across restarts."""
    layout, columns = FEEDS[feed]
    reader = spark.readStream.schema(layout)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (reader.parquet(source).select(*columns).writeStream.format("parquet").option("path", f"{root}/{feed}")
             .option("checkpointLocation", f"{root}/_checkpoint_{feed}").trigger(availableNow=True).start())
    query.awaitTermination()


def released_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every landed payment with the instant of its release, null while it is held,
    and ``waited_for``: what was missing when it came.

    A payment without a customer waits for its policy only.
    """
    def landed(feed: str) -> DataFrame:
        layout, columns = FEEDS[feed]
        fields = StructType.fromDDL(layout)
        return spark.read.schema(StructType([fields[c] for c in columns])).parquet(f"{root}/{feed}")

    def arrivals(feed: str, key: str, name: str) -> DataFrame:
        return landed(feed).where(F.col(key).isNotNull()).groupBy(key).agg(F.min("batch_ts").alias(name))

    payments = salted_lookup(landed("premium_txn"), arrivals("policy_feed", "Policy_Id", "policy_at"), "Policy_Id")
    payments = salted_lookup(payments, arrivals("customer_feed", "Customer_Id", "customer_at"), "Customer_Id")
    came, policy, customer = F.col("received_ts"), F.col("policy_at"), F.col("customer_at")
    named = F.col("Customer_Id").isNotNull()
    no_policy = policy.isNull() | (policy > came)
    no_customer = named & (customer.isNull() | (customer > came))
    return payments.select(
        *FEEDS["premium_txn"][1],
        F.when(policy.isNotNull() & (customer.isNotNull() | ~named), F.greatest(came, policy, customer)).alias("released_at"),
        F.when(no_policy & no_customer, "both").when(no_policy, "policy").when(no_customer, "customer").alias("waited_for"))


def run_stream_hold_early_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_dir(spark, "stream-early-payments")
    for feed in FEEDS:
        drain_feed(spark, feed, table_stream_path(source_dir, feed), root)
    return released_payments(spark, root)


STREAM_HOLD_EARLY_PAYMENTS_SQL = """
WITH p AS (SELECT Policy_Id, min(batch_ts) AS policy_at FROM policy_feed GROUP BY Policy_Id),
c AS (SELECT Customer_Id, min(batch_ts) AS customer_at FROM customer_feed GROUP BY Customer_Id),
t AS (SELECT t.*, policy_at, customer_at, coalesce(policy_at > received_ts, true) AS p_late,
             t.Customer_Id IS NOT NULL AND coalesce(customer_at > received_ts, true) AS c_late
      FROM premium_txn t LEFT JOIN p ON t.Policy_Id = p.Policy_Id LEFT JOIN c ON t.Customer_Id = c.Customer_Id)
SELECT source_file, line_no, txn_id, Policy_Id, Customer_Id, received_ts,
       CASE WHEN policy_at IS NULL OR (Customer_Id IS NOT NULL AND customer_at IS NULL) THEN NULL
            ELSE greatest(received_ts, policy_at, customer_at) END AS released_at,
       CASE WHEN p_late AND c_late THEN 'both' WHEN p_late THEN 'policy' WHEN c_late THEN 'customer' END AS waited_for
FROM t"""
