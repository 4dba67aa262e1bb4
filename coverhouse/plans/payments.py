"""Payment measures and the punctuality, collection and portfolio reports.

Instalments are numbered per policy from the distinct due dates of the
policy (one row per policy and due date, not per payment), then joined back
on (policy, due date); reports that group by a customer or policy attribute
pre-aggregate by the key before attaching the attribute.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverhouse.operators.ordering import first_by_order
from coverhouse.plans.model import WarehouseModel, from_folder
from coverhouse.plans.sql_common import (
    BASE_CTES, DIM_POLICY_CTE, PAYMENT_MEASURES_CTE, STAGED_POLICIES_CTE, STAGED_TRANSACTIONS_CTE, with_ctes,
)

MEASURE_COLUMNS = ["source_file", "line_no", "txn_id", "Policy_Id", "Customer_Id", "installment_number",
                   "transaction_amount", "policy_amount", "premium_paid", "late_fee", "days_late",
                   "payment_status", "payment_method", "is_reversal"]

def _zero():
    return F.lit(Decimal("0.00")).cast("decimal(18,2)")


def measures(staged_txn: DataFrame, late_fee_rate: float = 0.0, with_instalments: bool = True) -> DataFrame:
    """Per payment row: instalment number, lateness, status, fee, paid amount and
    reversal flag, plus the parsed due and paid dates (``due``, ``paid``)."""
    t = staged_txn
    if with_instalments:
        dues = (t.where(F.col("Policy_Id").isNotNull() & F.col("Next_Premium_Dt").isNotNull())
                .select("Policy_Id", "Next_Premium_Dt").distinct())
        numbered = dues.withColumn("installment_number", F.row_number().over(
            Window.partitionBy("Policy_Id").orderBy("Next_Premium_Dt")).cast("int"))
        t = t.join(numbered, ["Policy_Id", "Next_Premium_Dt"], "left")
    else:
        t = t.withColumn("installment_number", F.lit(None).cast("int"))
    due, paid, amt = F.col("Next_Premium_Dt"), F.col("Actual_Premium_Paid_Dt"), F.col("Premium_Amt")
    days = F.when(due.isNotNull() & paid.isNotNull(), F.greatest(F.lit(0), F.datediff(paid, due))).cast("int")
    rate = F.lit(Decimal(str(late_fee_rate)))
    fee = (F.when(amt.isNull(), F.lit(None))
           .when(days.isNull() | (days == 0), _zero())
           .otherwise(F.round(amt * rate * days, 2))).cast("decimal(18,2)")
    status = F.when(paid.isNull(), "UNPAID").when(days > 0, "LATE").otherwise("ON_TIME")
    return t.select(
        "source_file", "line_no", "txn_id", "Policy_Id", "Customer_Id", "installment_number",
        amt.cast("decimal(18,2)").alias("transaction_amount"),
        F.col("Total_Policy_Amt").cast("decimal(18,2)").alias("policy_amount"),
        F.when(paid.isNotNull(), amt.cast("decimal(18,2)")).otherwise(_zero()).alias("premium_paid"),
        fee.alias("late_fee"),
        days.alias("days_late"),
        status.alias("payment_status"),
        "payment_method",
        F.when(amt < 0, 1).otherwise(0).alias("is_reversal"),
        due.alias("due"), paid.alias("paid"), "received_ts")


def payment_measures(m: WarehouseModel, late_fee_rate: float = 0.0) -> DataFrame:
    return measures(m.staged_transactions, late_fee_rate).select(*MEASURE_COLUMNS)


def late_payment_summary(m: WarehouseModel) -> DataFrame:
    """On-time, late and unpaid counts and mean days late by region, policy type
    and due year, over non-reversal rows with a due date."""
    pm = measures(m.staged_transactions, with_instalments=False).where(
        F.col("due").isNotNull() & (F.col("is_reversal") == 0))
    status = F.col("payment_status")
    per_key = pm.groupBy("Customer_Id", "Policy_Id", F.year("due").alias("due_year")).agg(
        F.count(F.when(status == "ON_TIME", 1)).alias("on_time"),
        F.count(F.when(status == "LATE", 1)).alias("late"),
        F.count(F.when(status == "UNPAID", 1)).alias("unpaid"),
        F.sum(F.when(status == "LATE", F.col("days_late"))).alias("_late_days"))
    region = m.current_customers.select("Customer_Id", "Region")
    types = m.dim_policy.select("Policy_Id", "Policy_Type")
    j = per_key.join(region, "Customer_Id", "left").join(types, "Policy_Id", "left")
    return (j.groupBy("Region", "Policy_Type", "due_year")
            .agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"),
                 F.sum("unpaid").alias("unpaid"), F.sum("_late_days").alias("_d"))
            .select("Region", "Policy_Type", "due_year", "on_time", "late", "unpaid",
                    F.when(F.col("late") > 0, F.col("_d") / F.col("late")).cast("double").alias("avg_days_late")))


def first_arrivals(staged_txn: DataFrame) -> DataFrame:
    """Payments with re-deliveries removed: per txn_id the first arrival
    (received_ts, then source_file, line_no); rows without a txn_id lose only
    their exact copies."""
    cols = staged_txn.columns
    with_id = first_by_order(staged_txn.where(F.col("txn_id").isNotNull()), ["txn_id"],
                             ["received_ts", "source_file", "line_no"], cols)
    without_id = staged_txn.where(F.col("txn_id").isNull()).distinct()
    return with_id.select(*cols).unionByName(without_id)


#: Months that a premium covers, by the policy's term in lower case.
TERM_MONTHS = {"monthly": 1, "quarterly": 3, "half-yearly": 6, "yearly": 12}


def earned_premium_by_month(m: WarehouseModel) -> DataFrame:
    """Collected premiums spread over the days they cover, by month and policy type.

    A month earns its share of the days in cents, and the last month what is left,
    so nothing is lost by rounding. Payments that are equal in policy, due date
    and amount are spread once and counted, so no policy fills a task.
    """
    staged = m.staged_transactions
    used = ["Policy_Id", "Next_Premium_Dt", "Actual_Premium_Paid_Dt", "Premium_Amt"]
    firsts = first_by_order(staged.where("txn_id is not null"), ["txn_id"], ["received_ts", "source_file", "line_no"], used)
    paid = firsts.select(*used).unionByName(staged.where("txn_id is null").select(*used)).where(
        "Next_Premium_Dt is not null and Actual_Premium_Paid_Dt is not null and Premium_Amt is not null")
    alike = paid.groupBy("Policy_Id", "Next_Premium_Dt", "Premium_Amt").agg(F.count("*").alias("times"))
    term = F.lower(F.trim("Policy_Term"))
    months = F.coalesce(*[F.when(term == t, n) for t, n in TERM_MONTHS.items()])
    policies = m.dim_policy.select("Policy_Id", "Policy_Type", months.alias("months")).where("months is not null")

    start, end, amount = F.col("Next_Premium_Dt"), F.col("end"), F.col("Premium_Amt")
    last = F.trunc(F.date_sub(end, 1), "month")

    def share(month):
        days = F.datediff(F.least(end, F.add_months(month, 1)), F.greatest(start, month))
        return F.when(month < last, F.round(amount * days / F.datediff(end, start), 2).cast("decimal(18,2)"))

    covered = (alike.join(policies, "Policy_Id").withColumn("end", F.add_months(start, F.col("months")))
               .withColumn("parts", F.transform(F.sequence(F.trunc(start, "month"), last, F.expr("interval 1 month")),
                                                lambda month: F.struct(month.alias("month"), share(month).alias("share")))))
    others = F.aggregate("parts", F.lit(0).cast("decimal(18,2)"),
                         lambda total, part: (total + F.coalesce(part["share"], F.lit(0))).cast("decimal(18,2)"))
    earned = (covered.withColumn("rest", amount - others).select("Policy_Type", "times", "rest", F.inline("parts"))
              .groupBy("month", "Policy_Type").agg(F.sum(F.coalesce("share", "rest") * F.col("times")).alias("earned")))
    # A policy's months are few, so they are made distinct in its own row.
    touched = covered.groupBy("Policy_Id", "Policy_Type").agg(F.collect_set("parts.month").alias("months"))
    counted = (touched.select("Policy_Type", F.explode(F.array_distinct(F.flatten("months"))).alias("month"))
               .groupBy("month", "Policy_Type").agg(F.count("*").alias("policies")))
    return earned.unionByName(counted, allowMissingColumns=True).groupBy("month", "Policy_Type").agg(
        F.sum("earned").cast("decimal(28,2)").alias("earned"), F.sum("policies").alias("policies"))


def outstanding_premium_by_policy(m: WarehouseModel) -> DataFrame:
    """Per policy: unpaid instalments (distinct due dates), their premium and the
    oldest due date, counting each payment line once."""
    t = first_arrivals(m.staged_transactions)
    unpaid = t.where(F.col("Actual_Premium_Paid_Dt").isNull() & F.col("Next_Premium_Dt").isNotNull()
                     & (F.col("Premium_Amt") >= 0))
    return unpaid.groupBy("Policy_Id").agg(
        F.count_distinct("Next_Premium_Dt").alias("unpaid_instalments"),
        F.sum("Premium_Amt").alias("unpaid_amount"),
        F.min("Next_Premium_Dt").alias("oldest_due"))


def monthly_premium_collected(m: WarehouseModel) -> DataFrame:
    """Premium collected per paid month and customer region, net of reversals."""
    paid = m.staged_transactions.where(F.col("Actual_Premium_Paid_Dt").isNotNull())
    per_key = paid.groupBy("Customer_Id", F.trunc("Actual_Premium_Paid_Dt", "month").alias("paid_month")).agg(
        F.sum("Premium_Amt").alias("collected"), F.count(F.lit(1)).alias("payments"))
    region = m.current_customers.select("Customer_Id", "Region")
    return (per_key.join(region, "Customer_Id", "left")
            .groupBy("paid_month", "Region")
            .agg(F.sum("collected").cast("decimal(25,2)").alias("collected"), F.sum("payments").alias("payments")))


def running_premium_by_policy(m: WarehouseModel) -> DataFrame:
    """Per policy instalment: payments made, amount paid, and paid so far in
    due-date order."""
    pm = measures(m.staged_transactions).where(
        F.col("Policy_Id").isNotNull() & F.col("installment_number").isNotNull())
    paid_row = F.col("payment_status") != "UNPAID"
    per = pm.groupBy("Policy_Id", "installment_number").agg(
        F.count(F.when(paid_row, 1)).alias("paid_in"),
        F.sum(F.when(paid_row, F.col("premium_paid"))).alias("paid_amount"))
    w = Window.partitionBy("Policy_Id").orderBy("installment_number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("paid_to_date", F.sum("paid_amount").over(w))


def reversal_summary(m: WarehouseModel) -> DataFrame:
    """Reversed payments per received month and payment method."""
    r = m.staged_transactions.where(F.col("Premium_Amt") < 0)
    return (r.groupBy(F.trunc(F.to_date("received_ts"), "month").alias("received_month"), "payment_method")
            .agg(F.count(F.lit(1)).alias("reversals"), F.sum(-F.col("Premium_Amt")).alias("reversed_amount")))


def top_customers_by_premium(m: WarehouseModel, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest premium paid, ties at the boundary kept.

    The k-th largest total is found with a distributed top-k (each partition
    keeps k rows). Every customer at or above it is kept, however many tie.
    Ranks come from the distinct totals of that set: at most k distinct
    values can lie at or above the k-th largest, so ranking them takes one
    bounded window, and the rank table joined back has at most k rows.
    """
    totals = (measures(m.staged_transactions, with_instalments=False)
              .where(F.col("Customer_Id").isNotNull())
              .groupBy("Customer_Id").agg(F.sum("premium_paid").alias("paid_total")))
    top = totals.where(F.col("paid_total").isNotNull()).orderBy(F.col("paid_total").desc()).limit(k)
    bound = top.agg(F.min("paid_total").alias("b"), F.count(F.lit(1)).alias("n")).first()
    if bound["n"] < k:
        keep = totals
    else:
        keep = totals.where(F.col("paid_total") >= F.lit(bound["b"]))
    values = keep.groupBy("paid_total").agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.orderBy(F.col("paid_total").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(F.col("paid_total").alias("_total"),
                          (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).cast("int").alias("rank"))
    ranked = (keep.join(F.broadcast(ranks), F.col("paid_total").eqNullSafe(F.col("_total")))
              .select("Customer_Id", "paid_total", "rank"))
    return ranked.where(F.col("rank") <= k)


def customer_portfolio(m: WarehouseModel) -> DataFrame:
    """Per current customer: policies held, their types, premium paid, last payment."""
    cust = m.current_customers.select("Customer_Id", "Customer_Name", "Region")
    pol = (m.dim_policy.where(F.col("Customer_Id").isNotNull()).groupBy("Customer_Id")
           .agg(F.count(F.lit(1)).alias("policies"),
                F.array_sort(F.collect_set("Policy_Type")).alias("policy_types")))
    pay = (measures(m.staged_transactions, with_instalments=False)
           .where(F.col("Customer_Id").isNotNull()).groupBy("Customer_Id")
           .agg(F.sum("premium_paid").alias("paid_total"), F.max("paid").alias("last_paid")))
    return (cust.join(pol, "Customer_Id", "left").join(pay, "Customer_Id", "left")
            .select("Customer_Id", "Customer_Name", "Region",
                    F.coalesce("policies", F.lit(0)).cast("long").alias("policies"),
                    F.coalesce("policy_types", F.array().cast("array<string>")).alias("policy_types"),
                    F.coalesce("paid_total", F.lit(Decimal("0.00"))).cast("decimal(28,2)").alias("paid_total"),
                    "last_paid"))


def fiscal_period(date_col, start_month: int):
    """(fiscal_year, fiscal_quarter) of a date for a fiscal year starting in
    ``start_month``; a fiscal year is named for the calendar year it ends in."""
    month = F.month(date_col)
    year = F.year(date_col)
    fy = year + F.when(F.lit(start_month > 1) & (month >= start_month), 1).otherwise(0)
    fq = F.floor(((month - start_month + 12) % 12) / 3) + 1
    return fy.cast("int"), fq.cast("int")


def fiscal_period_totals(m: WarehouseModel, start_month: int = 1) -> DataFrame:
    """Premium collected per fiscal year and quarter."""
    pm = measures(m.staged_transactions, with_instalments=False).where(F.col("paid").isNotNull())
    fy, fq = fiscal_period(F.col("paid"), start_month)
    return pm.groupBy(fy.alias("fiscal_year"), fq.alias("fiscal_quarter")).agg(
        F.sum("premium_paid").alias("paid_total"), F.count(F.lit(1)).alias("payments"))


run_payment_measures = from_folder(payment_measures)
run_late_payment_summary = from_folder(late_payment_summary)
run_outstanding_premium_by_policy = from_folder(outstanding_premium_by_policy)
run_monthly_premium_collected = from_folder(monthly_premium_collected)
run_running_premium_by_policy = from_folder(running_premium_by_policy)
run_reversal_summary = from_folder(reversal_summary)
run_top_customers_by_premium = from_folder(top_customers_by_premium)
run_customer_portfolio = from_folder(customer_portfolio)
run_fiscal_period_totals = from_folder(fiscal_period_totals)


# Reference SQL (DuckDB, over the raw feeds).
_PM = (*BASE_CTES, PAYMENT_MEASURES_CTE)

PAYMENT_MEASURES_SQL = with_ctes(*_PM, body=f"SELECT {', '.join(MEASURE_COLUMNS)} FROM payment_measures")

LATE_PAYMENT_SUMMARY_SQL = with_ctes(*_PM, body="""
SELECT f.Region, p.Policy_Type, CAST(year(m.Next_Premium_Dt) AS INTEGER) AS due_year,
       count(*) FILTER (WHERE payment_status = 'ON_TIME') AS on_time,
       count(*) FILTER (WHERE payment_status = 'LATE') AS late,
       count(*) FILTER (WHERE payment_status = 'UNPAID') AS unpaid,
       avg(days_late) FILTER (WHERE payment_status = 'LATE') AS avg_days_late
FROM payment_measures m
LEFT JOIN (SELECT * FROM dim_customer WHERE is_current = 1) f ON m.Customer_Id = f.Customer_Id
LEFT JOIN dim_policy p ON m.Policy_Id = p.Policy_Id
WHERE m.Next_Premium_Dt IS NOT NULL AND is_reversal = 0
GROUP BY 1, 2, 3""")

OUTSTANDING_PREMIUM_BY_POLICY_SQL = with_ctes(*BASE_CTES, body="""
, once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY received_ts, source_file, line_no) AS rn
                 FROM stg_transactions WHERE txn_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT DISTINCT *, 1 FROM stg_transactions WHERE txn_id IS NULL)
SELECT Policy_Id, count(DISTINCT Next_Premium_Dt) AS unpaid_instalments, sum(Premium_Amt) AS unpaid_amount,
       min(Next_Premium_Dt) AS oldest_due
FROM once WHERE Actual_Premium_Paid_Dt IS NULL AND Next_Premium_Dt IS NOT NULL AND Premium_Amt >= 0
GROUP BY Policy_Id""")

MONTHLY_PREMIUM_COLLECTED_SQL = with_ctes(*BASE_CTES, body="""
SELECT CAST(date_trunc('month', Actual_Premium_Paid_Dt) AS DATE) AS paid_month, Region,
       sum(Premium_Amt) AS collected, count(*) AS payments
FROM fact_policy_txn WHERE Actual_Premium_Paid_Dt IS NOT NULL GROUP BY 1, 2""")

RUNNING_PREMIUM_BY_POLICY_SQL = with_ctes(*_PM, body="""
SELECT Policy_Id, installment_number, paid_in, paid_amount,
       sum(paid_amount) OVER (PARTITION BY Policy_Id ORDER BY installment_number) AS paid_to_date
FROM (SELECT Policy_Id, installment_number,
             count(*) FILTER (WHERE payment_status <> 'UNPAID') AS paid_in,
             sum(premium_paid) FILTER (WHERE payment_status <> 'UNPAID') AS paid_amount
      FROM payment_measures WHERE Policy_Id IS NOT NULL AND installment_number IS NOT NULL GROUP BY 1, 2)""")

REVERSAL_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', received_ts AT TIME ZONE 'UTC') AS DATE) AS received_month, payment_method,
       count(*) AS reversals, sum(-Premium_Amt) AS reversed_amount
FROM premium_txn WHERE Premium_Amt < 0 GROUP BY 1, 2"""

TOP_CUSTOMERS_BY_PREMIUM_SQL = with_ctes(*_PM, body="""
SELECT * FROM (
  SELECT Customer_Id, sum(premium_paid) AS paid_total,
         CAST(rank() OVER (ORDER BY sum(premium_paid) DESC NULLS LAST) AS INTEGER) AS rank
  FROM payment_measures WHERE Customer_Id IS NOT NULL GROUP BY Customer_Id) WHERE rank <= 100""")

CUSTOMER_PORTFOLIO_SQL = with_ctes(*_PM, body="""
SELECT c.Customer_Id, c.Customer_Name, c.Region, coalesce(p.policies, 0) AS policies,
       coalesce(p.policy_types, []) AS policy_types, coalesce(m.paid_total, 0) AS paid_total, m.last_paid
FROM (SELECT * FROM dim_customer WHERE is_current = 1) c
LEFT JOIN (SELECT Customer_Id, count(*) AS policies,
                  list_sort(list_distinct(list(Policy_Type))) AS policy_types
           FROM dim_policy WHERE Customer_Id IS NOT NULL GROUP BY 1) p ON c.Customer_Id = p.Customer_Id
LEFT JOIN (SELECT Customer_Id, sum(premium_paid) AS paid_total, max(Actual_Premium_Paid_Dt) AS last_paid
           FROM payment_measures WHERE Customer_Id IS NOT NULL GROUP BY 1) m ON c.Customer_Id = m.Customer_Id""")

FISCAL_PERIOD_TOTALS_SQL = with_ctes(*_PM, body="""
SELECT CAST(year(Actual_Premium_Paid_Dt) AS INTEGER) AS fiscal_year,
       CAST((month(Actual_Premium_Paid_Dt) - 1) // 3 + 1 AS INTEGER) AS fiscal_quarter,
       sum(premium_paid) AS paid_total, count(*) AS payments
FROM payment_measures WHERE Actual_Premium_Paid_Dt IS NOT NULL GROUP BY 1, 2""")


def premium_reconciliation(m: WarehouseModel) -> DataFrame:
    """Per policy: the paid-till-date total the source reports on its latest
    payment line against the premium actually paid on its lines so far.

    Payment lines are counted once (first arrival per txn_id). ``computed_paid``
    sums the premium of lines with a paid date, reversals included;
    ``reported_paid`` is ``Premium_Amt_Paid_TillDate`` of the latest line by
    (received_ts, source_file, line_no). A non-zero ``difference`` flags a
    feed whose running total drifts from its own payments.
    """
    t = first_arrivals(m.staged_transactions).where(F.col("Policy_Id").isNotNull())
    latest = F.struct("received_ts", "source_file", "line_no")
    paid = F.col("Actual_Premium_Paid_Dt").isNotNull()
    per = t.groupBy("Policy_Id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(paid, F.col("Premium_Amt"))), F.lit(Decimal("0.00"))).cast("decimal(28,2)")
        .alias("computed_paid"),
        F.max_by("Premium_Amt_Paid_TillDate", latest).alias("reported_paid"))
    return per.withColumn("difference", (F.col("reported_paid") - F.col("computed_paid")).cast("decimal(29,2)"))


run_premium_reconciliation = from_folder(premium_reconciliation)

PREMIUM_RECONCILIATION_SQL = with_ctes(*BASE_CTES, body="""
, once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY received_ts, source_file, line_no) AS rn
                 FROM stg_transactions WHERE txn_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT DISTINCT *, 1 FROM stg_transactions WHERE txn_id IS NULL)
SELECT Policy_Id, count(*) AS lines,
       CAST(coalesce(sum(Premium_Amt) FILTER (WHERE Actual_Premium_Paid_Dt IS NOT NULL), 0) AS DECIMAL(28,2)) AS computed_paid,
       arg_max_null(Premium_Amt_Paid_TillDate, (received_ts, source_file, line_no)) AS reported_paid,
       CAST(arg_max_null(Premium_Amt_Paid_TillDate, (received_ts, source_file, line_no))
            - coalesce(sum(Premium_Amt) FILTER (WHERE Actual_Premium_Paid_Dt IS NOT NULL), 0) AS DECIMAL(29,2)) AS difference
FROM once WHERE Policy_Id IS NOT NULL GROUP BY Policy_Id""")


run_earned_premium_by_month = from_folder(earned_premium_by_month)

# Shares are computed in whole cents, halves away from zero.
EARNED_PREMIUM_BY_MONTH_SQL = with_ctes(STAGED_POLICIES_CTE, STAGED_TRANSACTIONS_CTE, DIM_POLICY_CTE, """
once AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY received_ts, source_file, line_no) AS rn
                              FROM stg_transactions WHERE txn_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM stg_transactions WHERE txn_id IS NULL),
covered AS (
  SELECT row_number() OVER () AS id, o.Policy_Id, p.Policy_Type, Next_Premium_Dt AS a, (o.Premium_Amt * 100)::BIGINT AS cents,
         (Next_Premium_Dt + to_months(CASE lower(trim(Policy_Term, ' ')) WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3
                                      WHEN 'half-yearly' THEN 6 WHEN 'yearly' THEN 12 END))::DATE AS b
  FROM once o JOIN dim_policy p ON o.Policy_Id = p.Policy_Id
  WHERE Next_Premium_Dt IS NOT NULL AND Actual_Premium_Paid_Dt IS NOT NULL AND o.Premium_Amt IS NOT NULL),
months AS (
  SELECT *, unnest(generate_series(date_trunc('month', a), date_trunc('month', b - 1), INTERVAL 1 MONTH))::DATE AS month
  FROM covered WHERE b IS NOT NULL),
shares AS (
  SELECT *, CASE WHEN month < date_trunc('month', b - 1) THEN
    sign(cents) * ((2 * abs(cents) * (least(b, (month + INTERVAL 1 MONTH)::DATE) - greatest(a, month)) + (b - a)) // (2 * (b - a)))
    END AS part FROM months),
earned AS (
  SELECT *, coalesce(part, cents - coalesce(sum(part) OVER (PARTITION BY id), 0)) AS amount FROM shares)""", body="""
SELECT month, Policy_Type, (sum(amount)::DECIMAL(28,2) / 100)::DECIMAL(28,2) AS earned, count(DISTINCT Policy_Id) AS policies
FROM earned GROUP BY month, Policy_Type""")
