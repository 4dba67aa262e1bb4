"""The warehouse layers, built lazily from the raw feeds.

``WarehouseModel`` composes the staging, dimension and fact steps as one
Spark plan per layer. Nothing runs until a report or a write asks for a
layer, so Catalyst prunes columns and pushes filters through the whole chain
and each query only pays for the layers it touches.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverhouse.functions.dates import parse_date_text
from coverhouse.operators.keys import dense_ids
from coverhouse.operators.ordering import first_by_order
from coverhouse.operators.scd2 import current_rows, scd2_history
from coverhouse.operators.skew import part_rows, salted_lookup
from coverhouse.schemas import (
    ADDRESS_COLUMNS, CUSTOMER_STAGED, CUSTOMER_TRACKED, FACT_COLUMNS, POLICY_BUSINESS,
    POLICY_STAGED, TXN_COLUMNS, TXN_DATE_COLUMNS,
)
from coverhouse.session import scratch_dir
from coverhouse.sources.feeds import Feeds
from coverhouse.sources.storage import Warehouse

FILE_ORDER = ["batch_ts", "source_file", "line_no"]


def stage_customer_rows(customers: DataFrame) -> DataFrame:
    """Parse the birth date, then keep the first of rows repeated in a batch.

    Rows count as repeated when equal in every business column after
    parsing (nulls equal), so one date sent in two layouts is one row. The
    survivor is the first in file order. Null keys stay.
    """
    parsed = customers.withColumn("DOB", parse_date_text("DOB"))
    business = [c for c in CUSTOMER_STAGED if c not in FILE_ORDER]
    out = first_by_order(parsed, ["batch_ts", *business], ["source_file", "line_no"], [], order_out=True)
    return out.select(*CUSTOMER_STAGED)


def stage_policy_rows(policies: DataFrame) -> DataFrame:
    """Parse start and end dates, then keep the first of rows repeated in a batch."""
    parsed = (policies.withColumn("Policy_Start_Dt", parse_date_text("Policy_Start_Dt"))
              .withColumn("Policy_End_Dt", parse_date_text("Policy_End_Dt")))
    out = first_by_order(parsed, ["batch_ts", *POLICY_BUSINESS], ["source_file", "line_no"], [], order_out=True)
    return out.select(*POLICY_STAGED)


def stage_transaction_rows(payments: DataFrame) -> DataFrame:
    """Parse the three dates and keep every row, copies included.

    A feed without the paid-date column is accepted; the column is then null.
    """
    df = payments
    if "Actual_Premium_Paid_Dt" not in df.columns:
        df = df.withColumn("Actual_Premium_Paid_Dt", F.lit(None).cast("string"))
    for c in TXN_DATE_COLUMNS:
        df = df.withColumn(c, parse_date_text(c))
    return df.select(*TXN_COLUMNS)


def customer_history(staged: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Type 2 customer dimension from staged rows (null keys excluded)."""
    rows = staged.where(F.col("Customer_Id").isNotNull())
    seed_rows = None
    if seed is not None:
        seed_rows = seed.withColumn("batch_ts", F.col("valid_from"))
    out = scd2_history(rows, "Customer_Id", "batch_ts", ["source_file", "line_no"], CUSTOMER_TRACKED,
                       seed=seed_rows)
    return out.select("Customer_Id", "version", *CUSTOMER_TRACKED, "valid_from", "valid_to", "is_current")


def first_policy_rows(staged: DataFrame) -> DataFrame:
    """One row per non-null Policy_Id: the first staged row in file order."""
    rows = staged.where(F.col("Policy_Id").isNotNull())
    return first_by_order(rows, ["Policy_Id"], FILE_ORDER, POLICY_BUSINESS).select(*POLICY_BUSINESS)


def first_policy_types(staged: DataFrame) -> DataFrame:
    """Per Policy_Type_Id (null is one group): the first name and description."""
    return first_by_order(staged, ["Policy_Type_Id"], FILE_ORDER, ["Policy_Type", "Policy_Type_Desc"])


def numbered_addresses(staged: DataFrame) -> DataFrame:
    """Distinct addresses numbered 1..n by the file order of their first row."""
    firsts = first_by_order(staged, ADDRESS_COLUMNS, FILE_ORDER, [], order_out=True)
    return dense_ids(firsts, FILE_ORDER, "Address_Id").select(*ADDRESS_COLUMNS, "Address_Id")


def numbered_regions(addresses: DataFrame) -> DataFrame:
    """Distinct regions numbered 1..n by the smallest Address_Id carrying each."""
    firsts = addresses.groupBy("Region").agg(F.min("Address_Id").alias("_first"))
    return dense_ids(firsts, ["_first"], "Region_Id").select("Region", "Region_Id")


def transaction_fact(staged_txn: DataFrame, dim_policy: DataFrame, dim_customer: DataFrame,
                     hot: dict[str, dict] | None = None, dim_address: DataFrame | None = None,
                     dim_region: DataFrame | None = None) -> DataFrame:
    """Each staged payment with its policy term and its customer's current region.

    Both lookups are unique per key, so the row count is kept; null keys
    never match. The dimensions grow with the data, so they are not
    broadcast by hint (adaptive execution still broadcasts them at runtime
    when they prove small). Keys holding a large share of the payments are
    salted (``operators.skew``), so a fleet customer is spread over many
    tasks. With ``dim_address`` or ``dim_region``, the fact also gets the
    Address_Id or Region_Id of the customer's current address.
    """
    hot = hot if hot is not None else hot_payment_keys(staged_txn)
    term = dim_policy.select("Policy_Id", "Policy_Term")
    customer, ids = current_rows(dim_customer).select("Customer_Id", *ADDRESS_COLUMNS), []
    # Ids are looked up once per customer, so an unknown customer has none.
    for dim, parts, number in ((dim_address, ADDRESS_COLUMNS, "Address_Id"), (dim_region, ["Region"], "Region_Id")):
        if dim is not None:
            named = dim.select(number, *[F.col(c).alias(f"_{c}") for c in parts])
            met = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parts]
            customer = customer.join(named, met, "left").drop(*[f"_{c}" for c in parts])
            ids.append(number)
    with_term = salted_lookup(staged_txn, term, "Policy_Id", hot=hot["Policy_Id"])
    return salted_lookup(with_term, customer.select("Customer_Id", "Region", *ids), "Customer_Id",
                         hot=hot["Customer_Id"]).select(*FACT_COLUMNS, *ids)


def hot_payment_keys(staged_txn: DataFrame) -> dict[str, dict]:
    """Customers and policies with too many payments for one task, and the parts
    to split each into (see ``operators.skew``).

    Both key columns are counted in one grouping-sets aggregation (one
    map-side-combined shuffle).
    """
    size = part_rows(staged_txn, staged_txn.count())
    keys = staged_txn.select(F.col("Customer_Id").alias("c"), F.col("Policy_Id").alias("p"))
    counted = (keys.groupingSets([["c"], ["p"]], "c", "p")
               .agg(F.grouping_id().alias("g"), F.count(F.lit(1)).alias("n")))
    hot = counted.where(F.col("n") > size).collect()
    return {"Customer_Id": {r.c: math.ceil(r.n / size) for r in hot if r.g == 1},
            "Policy_Id": {r.p: math.ceil(r.n / size) for r in hot if r.g == 2}}


class WarehouseModel:
    """Lazily built warehouse layers over one folder of feeds."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.feeds = Feeds(spark, source_dir)

    @functools.cached_property
    def staged_customers(self) -> DataFrame:
        return stage_customer_rows(self.feeds.customers)

    @functools.cached_property
    def staged_policies(self) -> DataFrame:
        return stage_policy_rows(self.feeds.policies)

    @functools.cached_property
    def staged_transactions(self) -> DataFrame:
        return stage_transaction_rows(self.feeds.payments)

    @functools.cached_property
    def dim_customer(self) -> DataFrame:
        return customer_history(self.staged_customers)

    @functools.cached_property
    def dim_policy(self) -> DataFrame:
        return first_policy_rows(self.staged_policies)

    @functools.cached_property
    def dim_policy_type(self) -> DataFrame:
        return first_policy_types(self.staged_policies)

    @functools.cached_property
    def dim_address(self) -> DataFrame:
        return numbered_addresses(self.staged_customers)

    @functools.cached_property
    def dim_region(self) -> DataFrame:
        return numbered_regions(self.dim_address)

    @functools.cached_property
    def hot_keys(self) -> dict[str, dict]:
        return hot_payment_keys(self.staged_transactions)

    @functools.cached_property
    def fact(self) -> DataFrame:
        return transaction_fact(self.staged_transactions, self.dim_policy, self.dim_customer, self.hot_keys)

    @property
    def current_customers(self) -> DataFrame:
        return current_rows(self.dim_customer)


def from_folder(build: Callable[[WarehouseModel], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Turn a report over the model into a job over a folder of feeds."""

    @functools.wraps(build)
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return build(WarehouseModel(spark, source_dir))

    run.__name__ = f"run_{build.__name__}"
    run.__qualname__ = run.__name__
    return run


def stored(build: Callable[[WarehouseModel], DataFrame]) -> Callable[[WarehouseModel], DataFrame]:
    """Let a report store its rows as a table of its name, below the checkpoint
    root, and return the stored rows. Quarantine and reject tables are made so."""

    @functools.wraps(build)
    def store(m: WarehouseModel) -> DataFrame:
        warehouse = Warehouse(m.spark, scratch_dir(m.spark, "quarantine"))
        warehouse.publish(build.__name__, build(m))
        return warehouse.read(build.__name__)

    return store
