"""Shared pieces of the reference SQL that state what the warehouse layers hold.

The reference SQL is written for DuckDB over the raw feeds registered as
views under their table names (``customer_feed``, ``policy_feed``,
``premium_txn``, ``extract_lines``). Each query's SQL is assembled from
these common table expressions and kept as a constant beside the query's
code; the tests run it and compare its rows with the Spark result.
"""

from __future__ import annotations


def parse_date_sql(col: str) -> str:
    """DuckDB text-to-date by the three accepted layouts; other text is null."""
    return (
        "(CASE "
        f"WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d')::DATE "
        f"WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({col}, '%m/%d/%Y')::DATE "
        f"WHEN regexp_full_match({col}, '\\d{{2}}-[A-Za-z]{{3}}-\\d{{4}}') THEN try_strptime({col}, '%d-%b-%Y')::DATE "
        "END)"
    )


TRACKED = ["Customer_Name", "Customer_Segment", "Maritial_Status", "Gender", "DOB",
           "Country", "Region", "State", "City", "Postal_Code"]

_CUST_BUSINESS = ", ".join(["Customer_Id", *TRACKED])
_POLICY_BUSINESS = ("Policy_Id, Policy_Name, Policy_Type_Id, Policy_Type, Policy_Type_Desc, Policy_Term, "
                    "Policy_Start_Dt, Policy_End_Dt, Customer_Id, Policy_Status, Premium_Amt")
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in TRACKED)

STAGED_CUSTOMERS_CTE = f"""
stg_customers AS (
  SELECT {_CUST_BUSINESS}, batch_ts, source_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_ts, {_CUST_BUSINESS}
                                 ORDER BY source_file, line_no) AS _rn
    FROM (SELECT * REPLACE ({parse_date_sql('DOB')} AS DOB) FROM customer_feed))
  WHERE _rn = 1)"""

STAGED_POLICIES_CTE = f"""
stg_policies AS (
  SELECT {_POLICY_BUSINESS}, batch_ts, source_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_ts, {_POLICY_BUSINESS}
                                 ORDER BY source_file, line_no) AS _rn
    FROM (SELECT * REPLACE ({parse_date_sql('Policy_Start_Dt')} AS Policy_Start_Dt,
                           {parse_date_sql('Policy_End_Dt')} AS Policy_End_Dt) FROM policy_feed))
  WHERE _rn = 1)"""

STAGED_TRANSACTIONS_CTE = f"""
stg_transactions AS (
  SELECT txn_id, Customer_Id, Policy_Id,
         {parse_date_sql('Policy_Start_Dt')} AS Policy_Start_Dt,
         {parse_date_sql('Next_Premium_Dt')} AS Next_Premium_Dt,
         {parse_date_sql('Actual_Premium_Paid_Dt')} AS Actual_Premium_Paid_Dt,
         Premium_Amt, Premium_Amt_Paid_TillDate, Total_Policy_Amt, payment_method,
         received_ts, source_file, line_no
  FROM premium_txn)"""

DIM_CUSTOMER_CTE = f"""
cust_changes AS (
  SELECT *, row_number() OVER w AS _rn, ({_CHANGED}) AS _changed
  FROM stg_customers WHERE Customer_Id IS NOT NULL
  WINDOW w AS (PARTITION BY Customer_Id ORDER BY batch_ts, source_file, line_no)),
dim_customer AS (
  SELECT Customer_Id, CAST(row_number() OVER k AS INTEGER) AS version, {", ".join(TRACKED)},
         batch_ts AS valid_from, lead(batch_ts) OVER k AS valid_to,
         CASE WHEN lead(batch_ts) OVER k IS NULL THEN 1 ELSE 0 END AS is_current
  FROM cust_changes WHERE _rn = 1 OR _changed
  WINDOW k AS (PARTITION BY Customer_Id ORDER BY batch_ts, source_file, line_no))"""

DIM_POLICY_CTE = f"""
dim_policy AS (
  SELECT {_POLICY_BUSINESS} FROM (
    SELECT *, row_number() OVER (PARTITION BY Policy_Id ORDER BY batch_ts, source_file, line_no) AS _rn
    FROM stg_policies WHERE Policy_Id IS NOT NULL) WHERE _rn = 1)"""

FACT_CTE = """
fact_policy_txn AS (
  SELECT t.Customer_Id, t.Policy_Id, p.Policy_Term, t.Policy_Start_Dt, t.Next_Premium_Dt,
         t.Actual_Premium_Paid_Dt, t.Premium_Amt, t.Premium_Amt_Paid_TillDate, t.Total_Policy_Amt,
         c.Region
  FROM stg_transactions t
  LEFT JOIN dim_policy p ON t.Policy_Id = p.Policy_Id
  LEFT JOIN (SELECT * FROM dim_customer WHERE is_current = 1) c ON t.Customer_Id = c.Customer_Id)"""

# Payment measures with a zero late-fee rate.
PAYMENT_MEASURES_CTE = """
due_ranks AS (
  SELECT Policy_Id, Next_Premium_Dt, CAST(dense_rank() OVER (PARTITION BY Policy_Id ORDER BY Next_Premium_Dt) AS INTEGER) AS installment_number
  FROM (SELECT DISTINCT Policy_Id, Next_Premium_Dt FROM stg_transactions WHERE Next_Premium_Dt IS NOT NULL)),
payment_measures AS (
  SELECT t.source_file, t.line_no, t.txn_id, t.Policy_Id, t.Customer_Id, r.installment_number,
         CAST(t.Premium_Amt AS DECIMAL(18,2)) AS transaction_amount,
         CAST(t.Total_Policy_Amt AS DECIMAL(18,2)) AS policy_amount,
         CAST(CASE WHEN t.Actual_Premium_Paid_Dt IS NOT NULL THEN t.Premium_Amt ELSE 0 END AS DECIMAL(18,2)) AS premium_paid,
         CAST(CASE WHEN t.Premium_Amt IS NULL THEN NULL ELSE 0 END AS DECIMAL(18,2)) AS late_fee,
         CAST(CASE WHEN t.Actual_Premium_Paid_Dt IS NOT NULL AND t.Next_Premium_Dt IS NOT NULL
              THEN greatest(0, t.Actual_Premium_Paid_Dt - t.Next_Premium_Dt) END AS INTEGER) AS days_late,
         CASE WHEN t.Actual_Premium_Paid_Dt IS NULL THEN 'UNPAID'
              WHEN t.Actual_Premium_Paid_Dt - t.Next_Premium_Dt > 0 THEN 'LATE' ELSE 'ON_TIME' END AS payment_status,
         t.payment_method,
         CASE WHEN t.Premium_Amt < 0 THEN 1 ELSE 0 END AS is_reversal,
         t.Next_Premium_Dt, t.Actual_Premium_Paid_Dt
  FROM stg_transactions t
  LEFT JOIN due_ranks r ON t.Policy_Id = r.Policy_Id AND t.Next_Premium_Dt = r.Next_Premium_Dt)"""


def with_ctes(*ctes: str, body: str) -> str:
    """Assemble ``WITH cte, ... body``."""
    return "WITH " + ",".join(ctes) + "\n" + body


BASE_CTES = (STAGED_CUSTOMERS_CTE, STAGED_POLICIES_CTE, STAGED_TRANSACTIONS_CTE,
             DIM_CUSTOMER_CTE, DIM_POLICY_CTE, FACT_CTE)
