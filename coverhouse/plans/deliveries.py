"""Keep a stored warehouse up to date from successive deliveries of the feeds.

After each delivery the customer history, the policies and the payment fact
equal what one load of everything delivered so far would give. A delivery costs
what it changes:

* Only the current version of each customer is read and written again. Closed
  versions, policies and payments are appended.
* Payments lie in parts by customer. A part is written again only if a stored
  payment in it gets another region, or a policy that was unknown until now.

A feed's rows up to the newest instant that is stored count as delivered before
and are left out, so a delivery may overlap earlier ones or come twice.
"""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverhouse.operators.keys import dense_ids
from coverhouse.plans.dimensions import SK_ORDER, extend_history
from coverhouse.plans.model import (
    WarehouseModel, customer_history, first_policy_rows, stage_customer_rows, stage_policy_rows,
    stage_transaction_rows, transaction_fact,
)
from coverhouse.plans.sql_common import BASE_CTES, with_ctes
from coverhouse.schemas import CUSTOMER_TRACKED, FACT_COLUMNS, TXN_COLUMNS
from coverhouse.session import scratch_dir
from coverhouse.sources.ledger import Ledger
from coverhouse.sources.storage import list_paths

#: Parts of the fact. More parts mean that a delivery rewrites less.
PARTS = 128
#: Tasks, and so files, that may share the payments of one part.
SPREAD = 8

CUSTOMER_LAYOUT = ("Customer_Id bigint, version int, " + ", ".join(
    f"{c} {'date' if c == 'DOB' else 'string'}" for c in CUSTOMER_TRACKED)
    + ", valid_from timestamp, valid_to timestamp, customer_sk bigint, is_current int")
POLICY_LAYOUT = ("Policy_Id string, Policy_Name string, Policy_Type_Id int, Policy_Type string, Policy_Type_Desc string, "
                 "Policy_Term string, Policy_Start_Dt date, Policy_End_Dt date, Customer_Id bigint, Policy_Status string, "
                 "Premium_Amt decimal(15,2)")
FACT_LAYOUT = ("Customer_Id bigint, Policy_Id string, Policy_Term string, Policy_Start_Dt date, Next_Premium_Dt date, "
               "Actual_Premium_Paid_Dt date, Premium_Amt decimal(15,2), Premium_Amt_Paid_TillDate decimal(18,2), "
               "Total_Policy_Amt decimal(18,2), Region string, part int")

INSTANT = {"customers": "batch_ts", "policies": "batch_ts", "payments": "received_ts"}


class StoredWarehouse:
    """The tables of a warehouse as one load left them."""

    def __init__(self, ledger: Ledger):
        self.ledger = ledger
        notes = ledger.notes()
        self.newest: dict[str, datetime.datetime] = notes.get("newest", {})
        self.folders: dict[str, list[str]] = notes.get("folders", {})
        self.max_key: int = notes.get("max_key", 0)

    def _read(self, table: str, layout: str) -> DataFrame:
        return self.ledger.read(self.folders.get(table, []), layout)

    @property
    def current_customers(self) -> DataFrame:
        return self._read("current", CUSTOMER_LAYOUT)

    @property
    def customers(self) -> DataFrame:
        """Every version of every customer, with its surrogate key."""
        return self._read("closed", CUSTOMER_LAYOUT).unionByName(self.current_customers)

    @property
    def policies(self) -> DataFrame:
        return self._read("policies", POLICY_LAYOUT)

    @property
    def payments(self) -> DataFrame:
        """The payment fact, with the part that each row lies in."""
        return self._read("payments", FACT_LAYOUT)


def _part_of(customer: str = "Customer_Id") -> F.Column:
    return F.pmod(F.xxhash64(customer), F.lit(PARTS)).cast("int")


def _stale_parts(before: StoredWarehouse, current: DataFrame, new_policies: DataFrame) -> list[int]:
    """Parts in which a stored payment's region or term is no longer right."""
    stored = before.payments
    old = before.current_customers.select("Customer_Id", F.col("Region").alias("old"))
    moved = current.join(old, "Customer_Id").where(~F.col("Region").eqNullSafe(F.col("old")))
    fresh = current.join(old, "Customer_Id", "left_anti")
    parts = [moved.select(_part_of().alias("part")),
             stored.where("Region is null").join(fresh, "Customer_Id", "left_semi").select("part"),
             stored.where("Policy_Term is null").join(new_policies, "Policy_Id", "left_semi").select("part")]
    return [r[0] for r in parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct().collect()]


def apply_delivery(ledger: Ledger, customers: DataFrame, policies: DataFrame, payments: DataFrame) -> StoredWarehouse:
    """Load what is new in three feeds and return the warehouse after it.

    A delivery without news changes nothing. One that was interrupted goes on
    where it stopped when the same feeds are given again.
    """
    before = StoredWarehouse(ledger)
    feeds, newest = {"customers": customers, "policies": policies, "payments": payments}, dict(before.newest)
    for name, feed in feeds.items():
        if name in newest:
            feeds[name] = feed.where(F.col(INSTANT[name]) > F.lit(newest[name]))
        top = feeds[name].agg(F.max(INSTANT[name])).first()[0]
        if top is not None:
            newest[name] = top.astimezone(datetime.timezone.utc)
    if newest == before.newest:
        return before
    load = hashlib.sha256(repr(sorted(newest.items())).encode()).hexdigest()[:16]
    folders = {t: list(before.folders.get(t, [])) for t in ("closed", "current", "policies", "payments")}

    staged = stage_customer_rows(feeds["customers"])
    if folders["current"]:
        versions = extend_history(before.current_customers, staged, before.max_key)
    else:
        versions = dense_ids(customer_history(staged), SK_ORDER, "customer_sk")
    written = ledger.write("customers", versions, load, ("is_current",))
    folders["closed"] += list_paths(ledger.spark, f"{written}/is_current=0")
    folders["current"] = list_paths(ledger.spark, f"{written}/is_current=1")
    current = ledger.read(folders["current"], CUSTOMER_LAYOUT)

    first = first_policy_rows(stage_policy_rows(feeds["policies"]))
    written = ledger.write("policies", first.join(before.policies.select("Policy_Id"), "Policy_Id", "left_anti"), load)
    new_policies = ledger.read([written], POLICY_LAYOUT)
    folders["policies"].append(written)

    # Stored payments of stale parts go through the lookups again, beside the new ones.
    stale = _stale_parts(before, current, new_policies)
    again = before.payments.where(F.col("part").isin(stale)).drop("part", "Region", "Policy_Term")
    rows = stage_transaction_rows(feeds["payments"]).unionByName(again, allowMissingColumns=True).select(*TXN_COLUMNS)
    fact = transaction_fact(rows, ledger.read(folders["policies"], POLICY_LAYOUT), current)
    spread = F.pmod(F.xxhash64(*FACT_COLUMNS), F.lit(SPREAD))
    written = ledger.write("payments", fact.withColumn("part", _part_of()).repartition("part", spread), load, ("part",))
    kept = [f for f in folders["payments"] if int(f.rpartition("part=")[2]) not in stale]
    folders["payments"] = kept + list_paths(ledger.spark, f"{written}/part=*")

    top = ledger.read(folders["current"], CUSTOMER_LAYOUT).agg(F.max("customer_sk")).first()[0]
    ledger.finish({"newest": newest, "folders": folders, "max_key": max(top or 0, before.max_key)})
    return StoredWarehouse(ledger)


def state_by_region(warehouse: StoredWarehouse) -> DataFrame:
    """Customers, their versions, payments and premium collected, by region as stored."""
    paid = F.when(F.col("Actual_Premium_Paid_Dt").isNotNull(), F.col("Premium_Amt"))
    none = F.lit(0).cast("long")
    people = warehouse.customers.groupBy("Region").agg(
        F.sum("is_current").alias("customers"), F.count("*").alias("versions"),
        none.alias("payments"), F.lit(None).cast("decimal(25,2)").alias("collected"))
    money = warehouse.payments.groupBy("Region").agg(
        none.alias("customers"), none.alias("versions"), F.count("*").alias("payments"),
        F.sum(paid).cast("decimal(25,2)").alias("collected"))
    total = people.unionByName(money).groupBy("Region").agg(*[F.sum(c).alias(c) for c in people.columns[1:]])
    return total.select("Region", "customers", "versions", "payments",
                        F.coalesce("collected", F.lit(0)).cast("decimal(25,2)").alias("collected"))


CUTS = ("2013-01-01T00:00:00Z", "2014-01-01T00:00:00Z")


def incremental_warehouse_loads(m: WarehouseModel, cuts: tuple[str, ...] = CUTS) -> DataFrame:
    """Load the feeds in deliveries that end at ``cuts``, the last one with the
    rest, and report the warehouse by region after each."""
    ledger = Ledger(m.spark, scratch_dir(m.spark, "deliveries"))
    feeds = (m.feeds.customers, m.feeds.policies, m.feeds.payments)
    reports = []
    for number, (start, end) in enumerate(zip((None, *cuts), (*cuts, None)), 1):
        delivery = []
        for feed, instant in zip(feeds, INSTANT.values()):
            if start:
                feed = feed.where(F.col(instant) >= F.lit(start).cast("timestamp"))
            if end:
                feed = feed.where(F.col(instant) < F.lit(end).cast("timestamp"))
            delivery.append(feed)
        state = state_by_region(apply_delivery(ledger, *delivery))
        reports.append(state.select(F.lit(number).alias("load_no"), "*"))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def _state_sql(number: int, end: str | None) -> str:
    """The state after a load, from all rows delivered before ``end``."""
    sql = with_ctes(*BASE_CTES, body="""
SELECT Region, count(*) FILTER (WHERE kind = 'current') AS customers, count(*) FILTER (WHERE kind <> 'fact') AS versions,
       count(*) FILTER (WHERE kind = 'fact') AS payments, coalesce(sum(paid), 0)::DECIMAL(25,2) AS collected
FROM (SELECT Region, CASE is_current WHEN 1 THEN 'current' ELSE 'closed' END AS kind, NULL::DECIMAL(15,2) AS paid
      FROM dim_customer
      UNION ALL SELECT Region, 'fact', CASE WHEN Actual_Premium_Paid_Dt IS NOT NULL THEN Premium_Amt END
      FROM fact_policy_txn)
GROUP BY Region""")
    if end:
        for feed, instant in (("customer_feed", "batch_ts"), ("policy_feed", "batch_ts"), ("premium_txn", "received_ts")):
            sql = sql.replace(f"FROM {feed}", f"FROM (SELECT * FROM {feed} WHERE {instant} < TIMESTAMPTZ '{end}')")
    return f"SELECT {number} AS load_no, * FROM ({sql})"


INCREMENTAL_WAREHOUSE_LOADS_SQL = " UNION ALL ".join(_state_sql(i, end) for i, end in enumerate((*CUTS, None), 1))


def run_incremental_warehouse_loads(spark, source_dir: str) -> DataFrame:
    return incremental_warehouse_loads(WarehouseModel(spark, source_dir))
