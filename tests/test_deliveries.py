"""A warehouse kept up to date by deliveries equals one load of everything."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coverhouse.plans import deliveries as D
from coverhouse.plans.model import WarehouseModel
from coverhouse.schemas import CUSTOMER_TRACKED, FACT_COLUMNS
from coverhouse.sources.ledger import Ledger
from tests.oracle import assert_same_rows, duck, rows_of_spark

HISTORY = ["Customer_Id", "version", *CUSTOMER_TRACKED, "valid_from", "valid_to", "is_current"]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_state_after_each_load_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(D.incremental_warehouse_loads(WarehouseModel(spark, path)), duck(path),
                     D.INCREMENTAL_WAREHOUSE_LOADS_SQL)


def _between(m: WarehouseModel, start: str, end: str) -> list:
    feeds = (m.feeds.customers, m.feeds.policies, m.feeds.payments)
    return [f.where(F.col(c).between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))
            for f, c in zip(feeds, D.INSTANT.values())]


def _content(spark, state: D.StoredWarehouse) -> list[Counter]:
    return [Counter(rows_of_spark(df)) for df in (
        state.customers.select(*HISTORY), state.policies, state.payments.select(*FACT_COLUMNS))]


def test_overlapping_and_interrupted_deliveries_end_like_one_load(spark, sf_small, scratch, monkeypatch):
    m = WarehouseModel(spark, sf_small)
    ledger = Ledger(spark, f"{scratch}/wh")
    first = D.apply_delivery(ledger, *_between(m, "2000-01-01", "2013-06-30"))
    keys = {(r.Customer_Id, r.version): r.customer_sk for r in first.customers.collect()}

    # The second delivery overlaps the first and stops before its fact is written.
    second = _between(m, "2013-01-01", "2014-03-31")
    with monkeypatch.context() as broken:
        broken.setattr(D, "transaction_fact", lambda *a: (_ for _ in ()).throw(OSError("no space left")))
        with pytest.raises(OSError):
            D.apply_delivery(ledger, *second)
    assert ledger.version() == 1 and _content(spark, D.StoredWarehouse(ledger)) == _content(spark, first)
    D.apply_delivery(ledger, *second)
    last = D.apply_delivery(ledger, *_between(m, "2000-01-01", "2016-12-31"))
    whole = [m.dim_customer.select(*HISTORY), m.dim_policy, m.fact]
    assert _content(spark, last) == [Counter(rows_of_spark(df)) for df in whole]

    # Repeated deliveries change nothing, and surrogate keys stay.
    again = D.apply_delivery(ledger, *second)
    assert ledger.version() == 3 and again.folders == last.folders
    now = {(r.Customer_Id, r.version): r.customer_sk for r in last.customers.collect()}
    assert keys.items() <= now.items() and len(set(now.values())) == len(now)


def test_only_parts_that_change_are_written_again(spark, scratch):
    # Made-up feeds: customer 1 moves, 2 stays, 3 and its policy become known after the payment.
    def at(day):
        return datetime.datetime(2013, 1, day, tzinfo=datetime.timezone.utc)

    def customers(day, *rows):
        return spark.createDataFrame([(i, f"N{i}", region, at(day), "c", i) for i, region in rows],
                                     "Customer_Id long, Customer_Name string, Region string, batch_ts timestamp, "
                                     "source_file string, line_no long").selectExpr(
            "*", *[f"cast(null as string) {c}" for c in CUSTOMER_TRACKED if c not in ("Customer_Name", "Region")])

    def policies(day, *ids):
        from coverhouse.schemas import POLICY_FEED_DDL
        return spark.createDataFrame([(p, p, 1, "Auto", None, "Monthly", None, None, 1, "Active", None, at(day), "p", 1)
                                      for p in ids], POLICY_FEED_DDL)

    def payments(day, *rows):
        from coverhouse.schemas import PAYMENT_FEED_DDL
        return spark.createDataFrame([(f"T{day}{c}", c, p, None, None, None, None, None, None, None, at(day), "t", c)
                                      for c, p in rows], PAYMENT_FEED_DDL)

    ledger = Ledger(spark, f"{scratch}/wh")
    D.apply_delivery(ledger, customers(1, (1, "East"), (2, "West")), policies(1, "A"),
                     payments(1, (1, "A"), (2, "A"), (3, "B"), (4, "A")))
    state = D.apply_delivery(ledger, customers(2, (1, "North"), (3, "South")), policies(2, "B"), payments(2, (2, "A")))
    rows = sorted((r.Customer_Id, r.Region, r.Policy_Term) for r in state.payments.collect())
    assert rows == [(1, "North", "Monthly"), (2, "West", "Monthly"), (2, "West", "Monthly"), (3, "South", "Monthly"),
                    (4, None, "Monthly")]
    loads = Counter(f.split("/batch=")[1][0] for f in state.folders["payments"])
    assert loads == {"1": 2, "2": 3}  # customers 2 and 4 keep their first file
