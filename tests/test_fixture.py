"""A small hand-built warehouse with nulls, duplicates, bad dates and orphans,
and the results worked out by hand for it.

All names, ids, addresses and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from coverhouse.plans import reports as R
from coverhouse.plans.model import WarehouseModel
from coverhouse.schemas import CUSTOMER_FEED_DDL, PAYMENT_FEED_DDL, POLICY_FEED_DDL

B0, B1 = dt.datetime(2012, 1, 1), dt.datetime(2013, 1, 1)

CUSTOMERS = [  # id, name, segment, status, gender, dob, country, region, state, city, postal, batch, file, line
    (1, "Al Ray", "Consumer", "Single", "M", "1980-01-15", "United States", "East", "New York", "Albany", "12207", B0, "customers_US_East_20120101_000.csv", 2),
    (1, "Al Ray", "Consumer", "Single", "M", "1980-01-15", "United States", "East", "New York", "Albany", "12207", B0, "customers_US_East_20120101_000.csv", 3),
    (2, "Bo Lin", "Corporate", "Married", "F", "3/4/1975", "United States", "West", "Oregon", "Salem", "97301", B0, "customers_US_East_20120101_000.csv", 4),
    (3, "Cy Oak", "Consumer", None, "M", "junk", "United States", "East", "Massachusetts", None, "02108", B0, "customers_US_East_20120101_000.csv", 5),
    (4, "Di Fox", "Consumer", "Single", "F", "1990-07-01", "United States", "Central", "Texas", "Austin", "73301", B0, "customers_US_East_20120101_000.csv", 6),
    (1, "Al Ray", "Consumer", "Married", "M", "1980-01-15", "United States", "East", "New York", "Albany", "12207", B1, "customers_US_East_20130101_000.csv", 2),
    (2, "Bo Lin", "Corporate", "Married", "F", "1975-03-04", "United States", "West", "Oregon", "Salem", "97301", B1, "customers_US_East_20130101_000.csv", 3),
    (3, "Cy Oak", "Consumer", "Single", "M", "", "United States", "East", "Massachusetts", None, "02108", B1, "customers_US_East_20130101_000.csv", 4),
    (4, "Di Fox", "Corporate", "Single", "F", "1990-07-01", "United States", "Central", "Texas", "Austin", "73301", B1, "customers_US_East_20130101_000.csv", 5),
    (4, "Di Fox", "Corporate", "Single", "F", "1990-07-01", "United States", "West", "Oregon", "Salem", "97301", B1, "customers_US_East_20130101_000.csv", 6),
    (5, "Ed Poe", "Consumer", "Single", "M", "1985-05-05", "United States", "South", "Florida", "Miami", "33101", B1, "customers_US_East_20130101_000.csv", 7),
]

POLICIES = [  # id, name, type id, type, desc, term, start, end, customer, status, premium, batch, file, line
    ("P1", "Auto Basic", 1, "Auto", "Vehicle cover", "Quarterly", "2012-01-01", "2013-01-01", None, None, None, B0, "policies_US_East_20120101_000.csv", 2),
    ("P2", "Home Plus", 2, "Home", "Dwelling cover", "Monthly", "2013-06-01", "2014-06-01", None, None, None, B0, "policies_US_East_20120101_000.csv", 3),
    ("P3", "Auto Gold", 1, "Auto", "Motor cover", "Quarterly", "2012-12-31", "2013-12-31", None, None, None, B0, "policies_US_East_20120101_000.csv", 4),
    ("P3", "Auto Renamed", 1, "Auto", "Motor cover", "Quarterly", "2012-12-31", "2013-12-31", None, None, None, B0, "policies_US_East_20120101_000.csv", 5),
    ("P4", "Life Term", 3, "Life", "Life cover", "Quarterly", "2013-01-01", "2033-01-01", None, None, None, B0, "policies_US_East_20120101_000.csv", 6),
]

D = Decimal
PAYMENTS = [  # txn, customer, policy, start, due, paid, premium, paid till date, total, method, received, file, line
    ("T1", 1, "P1", "2012-01-01", "2012-04-01", "2012-04-11", D("100.50"), D("100.50"), D("1000.50")),
    ("T2", 1, "P2", "2013-06-01", "2013-07-01", "2013-06-28", D("50.00"), D("50.00"), D("2000.00")),
    ("T3", 2, "P3", "2012-12-31", "2013-03-31", "2013-03-31", D("75.00"), D("75.00"), D("3000.00")),
    ("T4", 2, "P4", "2013-01-01", "2013-04-01", None, D("200.00"), D("0.00"), D("4000.00")),
    ("T4", 2, "P4", "2013-01-01", "2013-04-01", None, D("200.00"), D("0.00"), D("4000.00")),
    ("T6", 4, "P9", "2012-05-05", "2012-08-05", "2012-08-05", D("10.00"), D("10.00"), D("500.00")),
    ("T7", 5, "P1", "2012-01-01", "2013-04-01", "2013-04-01", D("70.00"), D("70.00"), D("700.00")),
    ("T8", 9, "P1", "2012-01-01", "2012-04-01", "2012-04-01", D("100.50"), D("100.50"), None),
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixture"))
    spark.createDataFrame(CUSTOMERS, CUSTOMER_FEED_DDL).write.parquet(f"{folder}/customer_feed.parquet")
    spark.createDataFrame(POLICIES, POLICY_FEED_DDL).write.parquet(f"{folder}/policy_feed.parquet")
    rows = [(*p, "Card", dt.datetime(2013, 5, 1), "payments_US_East_20130501_000.csv", i + 2)
            for i, p in enumerate(PAYMENTS)]
    rows[4] = rows[3]  # an exact re-delivered copy: same file and line
    spark.createDataFrame(rows, PAYMENT_FEED_DDL).write.parquet(f"{folder}/premium_txn.parquet")
    return WarehouseModel(spark, folder)


def test_dimensions(model):
    dim = model.dim_customer.collect()
    assert len(dim) == 9
    assert sum(r.is_current for r in dim) == 5
    versions = {k: sum(1 for r in dim if r.Customer_Id == k) for k in range(1, 6)}
    assert versions == {1: 2, 2: 1, 3: 2, 4: 3, 5: 1}
    assert sum(1 for r in dim if r.Customer_Id == 4 and r.valid_to == r.valid_from) == 1
    pol = {r.Policy_Id: r.Policy_Name for r in model.dim_policy.collect()}
    assert len(pol) == 4 and pol["P3"] == "Auto Gold"
    types = {r.Policy_Type_Id: r.Policy_Type_Desc for r in model.dim_policy_type.collect()}
    assert len(types) == 3 and types[1] == "Vehicle cover"
    assert model.dim_address.count() == 5
    regions = {r.Region: r.Region_Id for r in model.dim_region.collect()}
    assert regions == {"East": 1, "West": 2, "Central": 3, "South": 4}
    assert model.fact.count() == 8


def test_reports(model):
    assert [tuple(r) for r in R.policy_type_changes(model).collect()] == [(1, "P2", "Home", "P1", "Auto")]
    assert sorted(tuple(r) for r in R.policy_type_changes_by_policy(model).collect()) == [
        (1, "P2", "Home", "P1", "Auto"), (2, "P4", "Life", "P3", "Auto")]
    totals = {r.Customer_Id: r.Total_Policy_Amt for r in R.total_by_customer(model).collect()}
    assert totals == {1: D("3000.50"), 2: D("11000.00"), 4: D("500.00"), 5: D("700.00"), 9: None}
    assert R.total_auto(model).first()[0] == D("4700.50")
    assert R.total_region_term_year(model).first()[0] == D("4000.50")
    assert [r.Customer_Id for r in R.marital_status_changes(model).collect()] == [1]
    assert R.enriched_transactions(model).count() == 12
    assert R.enriched_transactions_current(model).count() == 8
