"""A customer history that accepts batches in any order.

A late batch can split, add or remove versions that are stored already, which
versions alone cannot show: a row that repeated its predecessor opened none, but
may open one once a late row comes between them. So the rows of every batch are
kept beside the history. Both lie in parts by customer, and a delivery builds the
history of those parts again that its customers are in.
"""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverhouse.operators.asof import as_of_join
from coverhouse.operators.skew import salted_lookup
from coverhouse.plans.model import WarehouseModel, customer_history, stage_customer_rows
from coverhouse.plans.sql_common import DIM_CUSTOMER_CTE, STAGED_CUSTOMERS_CTE, STAGED_TRANSACTIONS_CTE, with_ctes
from coverhouse.schemas import CUSTOMER_TRACKED
from coverhouse.session import scratch_dir
from coverhouse.sources.ledger import Ledger
from coverhouse.sources.storage import list_paths

#: Parts of the history. More parts mean that a delivery rewrites less.
PARTS = 128
#: Tasks, and so files, that may share the rows of one part.
SPREAD = 8

_TRACKED = ", ".join(f"{c} {'date' if c == 'DOB' else 'string'}" for c in CUSTOMER_TRACKED)
ROW_LAYOUT = f"Customer_Id bigint, {_TRACKED}, batch_ts timestamp, source_file string, line_no bigint"
HISTORY_LAYOUT = f"Customer_Id bigint, version int, {_TRACKED}, valid_from timestamp, valid_to timestamp, is_current int"


def _part_number(folder: str) -> int:
    return int(folder.rpartition("part=")[2])


def _write_parts(ledger: Ledger, table: str, df: DataFrame, load: str) -> list[str]:
    part = F.pmod(F.xxhash64("Customer_Id"), F.lit(PARTS)).cast("int")
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(SPREAD))
    written = ledger.write(table, df.withColumn("part", part).repartition("part", spread), load, ("part",))
    return list_paths(ledger.spark, f"{written}/part=*")


def stored_history(ledger: Ledger) -> DataFrame:
    """Every version of every customer as of the newest delivery."""
    return ledger.read(ledger.notes().get("history", []), HISTORY_LAYOUT)


def apply_customer_batches(ledger: Ledger, customers: DataFrame) -> DataFrame:
    """Put the batches of a delivery into their place and return the history.

    Batches come whole, and one that was applied before is left out, so repeating
    a delivery changes nothing. Readers see the old history until the new one is
    complete. Rows without a Customer_Id have no history.
    """
    notes = ledger.notes()
    known = notes.get("batches", [])
    came = [r[0] for r in customers.select(F.unix_micros("batch_ts")).distinct().collect()]
    fresh = sorted(set(came) - set(known))
    if not fresh:
        return stored_history(ledger)
    load = hashlib.sha256(repr(fresh).encode()).hexdigest()[:16]
    staged = stage_customer_rows(customers.where(F.unix_micros("batch_ts").isin(fresh)))
    added = _write_parts(ledger, "rows", staged.where("Customer_Id is not null"), load)

    touched = {_part_number(f) for f in added}
    rows = notes.get("rows", []) + added
    again = ledger.read([f for f in rows if _part_number(f) in touched], ROW_LAYOUT)
    kept = [f for f in notes.get("history", []) if _part_number(f) not in touched]
    history = kept + _write_parts(ledger, "history", customer_history(again), load)
    ledger.finish({"batches": known + fresh, "rows": rows, "history": history})
    return stored_history(ledger)


def region_corrections(payments: DataFrame, before: DataFrame, after: DataFrame, hot: dict | None = None) -> DataFrame:
    """Payments whose region on their date differs between two customer histories.

    ``payments`` needs ``Customer_Id`` and ``txn_date``. Only those of customers
    whose regions or dates changed are looked up, once in each history.
    """
    dated = [h.select("Customer_Id", "Region", F.to_date("valid_from").alias("since"), F.to_date("valid_to").alias("until"))
             for h in (before, after)]
    both = dated[0].withColumn("side", F.lit(-1)).unionByName(dated[1].withColumn("side", F.lit(1)))
    changed = both.groupBy("Customer_Id", "Region", "since", "until").agg(F.sum("side").alias("more")).where(
        "more <> 0").select("Customer_Id").distinct()
    found = salted_lookup(payments, changed, "Customer_Id", how="left_semi", hot=hot).select(*payments.columns)
    for name, history in zip(("before_", "after_"), dated):
        found = as_of_join(found, history, "Customer_Id", "Customer_Id", "txn_date", "since", "until", ["Region"],
                           prefix=name, hot=hot)
    return found.where(~F.col("before_Region").eqNullSafe(F.col("after_Region"))).withColumnsRenamed(
        {"before_Region": "region_before", "after_Region": "region_after"})


LATE_FROM, LATE_TO = "2013-01-01", "2013-07-01"


def backfill_late_customer_batches(m: WarehouseModel, late_from: str = LATE_FROM, late_to: str = LATE_TO) -> DataFrame:
    """Deliver the customer batches from ``late_from`` to before ``late_to`` (UTC)
    after all others, and list the payments whose region that corrects."""
    start, end = (F.lit(datetime.datetime.fromisoformat(day).replace(tzinfo=datetime.timezone.utc)) for day in (late_from, late_to))
    late = (F.col("batch_ts") >= start) & (F.col("batch_ts") < end)
    ledger = Ledger(m.spark, scratch_dir(m.spark, "late-batches"))
    before = apply_customer_batches(ledger, m.feeds.customers.where(~late))
    after = apply_customer_batches(ledger, m.feeds.customers.where(late))
    payments = m.staged_transactions.select(
        "source_file", "line_no", "Customer_Id", F.coalesce("Actual_Premium_Paid_Dt", "Next_Premium_Dt").alias("txn_date"),
        "Premium_Amt").where("Customer_Id is not null and txn_date is not null")
    return region_corrections(payments, before, after, m.hot_keys["Customer_Id"])


def run_backfill_late_customer_batches(spark, source_dir: str) -> DataFrame:
    return backfill_late_customer_batches(WarehouseModel(spark, source_dir))


def _regions_sql(where: str) -> str:
    """Region and dates of each version, the first one without a start."""
    history = with_ctes(STAGED_CUSTOMERS_CTE.replace("FROM customer_feed", f"FROM customer_feed WHERE {where}"), DIM_CUSTOMER_CTE, body="""
SELECT Customer_Id, Region, valid_from::DATE AS since, valid_to::DATE AS until FROM dim_customer
WHERE valid_to IS NULL OR valid_to::DATE > valid_from::DATE""")
    return f"""SELECT * REPLACE (CASE WHEN since > min(since) OVER (PARTITION BY Customer_Id) THEN since ELSE DATE '0001-01-01' END
                                 AS since) FROM ({history})"""


BACKFILL_LATE_CUSTOMER_BATCHES_SQL = with_ctes(STAGED_TRANSACTIONS_CTE, f"""
early AS ({_regions_sql(f"NOT (batch_ts >= TIMESTAMPTZ '{LATE_FROM} 00:00:00Z' AND batch_ts < TIMESTAMPTZ '{LATE_TO} 00:00:00Z')")}),
whole AS ({_regions_sql("true")}),
dated AS (SELECT *, coalesce(Actual_Premium_Paid_Dt, Next_Premium_Dt) AS txn_date FROM stg_transactions)""", body="""
SELECT source_file, line_no, d.Customer_Id, txn_date, Premium_Amt, e.Region AS region_before, w.Region AS region_after
FROM dated d
LEFT JOIN early e ON d.Customer_Id = e.Customer_Id AND txn_date >= e.since AND (e.until IS NULL OR txn_date < e.until)
LEFT JOIN whole w ON d.Customer_Id = w.Customer_Id AND txn_date >= w.since AND (w.until IS NULL OR txn_date < w.until)
WHERE txn_date IS NOT NULL AND e.Region IS DISTINCT FROM w.Region""")
