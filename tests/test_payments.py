"""Payment measures and payment reports agree with their reference SQL."""

from __future__ import annotations

import re

import pytest

from coverhouse.plans import payments as P
from coverhouse.plans.model import WarehouseModel
from tests.oracle import assert_same_rows, duck

CASES = [
    (P.payment_measures, P.PAYMENT_MEASURES_SQL),
    (P.late_payment_summary, P.LATE_PAYMENT_SUMMARY_SQL),
    (P.outstanding_premium_by_policy, P.OUTSTANDING_PREMIUM_BY_POLICY_SQL),
    (P.monthly_premium_collected, P.MONTHLY_PREMIUM_COLLECTED_SQL),
    (P.running_premium_by_policy, P.RUNNING_PREMIUM_BY_POLICY_SQL),
    (P.reversal_summary, P.REVERSAL_SUMMARY_SQL),
    (P.top_customers_by_premium, P.TOP_CUSTOMERS_BY_PREMIUM_SQL),
    (P.customer_portfolio, P.CUSTOMER_PORTFOLIO_SQL),
    (P.fiscal_period_totals, P.FISCAL_PERIOD_TOTALS_SQL),
    (P.premium_reconciliation, P.PREMIUM_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder, build, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(build(WarehouseModel(spark, path)), duck(path), sql)


def test_fiscal_year_named_for_its_end(spark):
    import datetime
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(datetime.date(2013, 3, 31),), (datetime.date(2013, 4, 1),),
                                (datetime.date(2014, 1, 15),)], "d date")
    fy, fq = P.fiscal_period(F.col("d"), 4)
    got = [tuple(r) for r in df.select(fy, fq).collect()]
    assert got == [(2013, 4), (2014, 1), (2014, 4)]


def test_late_fee_rounds_to_cents(spark, sf_small):
    from pyspark.sql import functions as F
    m = WarehouseModel(spark, sf_small)
    pm = P.measures(m.staged_transactions, late_fee_rate=0.001, with_instalments=False)
    bad = pm.where(F.col("late_fee").isNotNull() & (F.col("days_late") > 0)
                   & (F.col("late_fee") != F.round(F.col("transaction_amount") * 0.001 * F.col("days_late"), 2)))
    assert bad.count() == 0
    assert pm.where((F.col("payment_status") == "LATE") & (F.col("late_fee") == 0)
                    & (F.abs(F.col("transaction_amount")) * F.col("days_late") >= 10)).count() == 0


def test_top_customers_keeps_every_tie(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal as D
    from coverhouse.schemas import PAYMENT_FEED_DDL
    # made-up payments: customer 1 paid 100, customers 2-4 paid 50 each, customer 5 paid 10
    paid = [(1, "100.00"), (2, "50.00"), (3, "25.00"), (3, "25.00"), (4, "50.00"), (5, "10.00")]
    rows = [(f"T{i}", c, "P1", "2013-01-01", "2013-02-01", "2013-02-01", D(a), D(a), D("1000.00"), "Card",
             dt.datetime(2013, 2, 2), "payments_US_East_20130202_000.csv", i) for i, (c, a) in enumerate(paid)]
    spark.createDataFrame(rows, PAYMENT_FEED_DDL).write.parquet(f"{tmp_path}/premium_txn.parquet")
    got = sorted(tuple(r) for r in P.top_customers_by_premium(WarehouseModel(spark, str(tmp_path)), k=2).collect())
    assert got == [(1, D("100.00"), 1), (2, D("50.00"), 2), (3, D("50.00"), 2), (4, D("50.00"), 2)]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_earned_premium_matches_sql_and_loses_nothing(spark, request, folder):
    path = request.getfixturevalue(folder)
    earned = P.earned_premium_by_month(WarehouseModel(spark, path))
    assert_same_rows(earned, duck(path), P.EARNED_PREMIUM_BY_MONTH_SQL)


def test_earned_premiums_are_not_grouped_by_policy_and_month(spark, sf_small):
    plan = P.earned_premium_by_month(WarehouseModel(spark, sf_small))._jdf.queryExecution().optimizedPlan().toString()
    keys = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert any("month#" in k for k in keys) and not any("month#" in k and "Policy_Id#" in k for k in keys)
