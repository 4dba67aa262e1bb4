"""The warehouse's standing reports over the fact and the dimensions.

Reports that group the fact by an attribute of a dimension aggregate the
fact by the dimension key first (Spark pre-aggregates on the map side), so
the join afterwards sees one row per key instead of one per payment.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverhouse.operators.ordering import top_n_per_group
from coverhouse.operators.skew import salted_lookup
from coverhouse.plans.model import WarehouseModel, from_folder
from coverhouse.plans.sql_common import BASE_CTES, with_ctes
from coverhouse.schemas import FACT_COLUMNS


def _policy_types(m: WarehouseModel) -> DataFrame:
    return m.dim_policy.select("Policy_Id", "Policy_Type")


def _ranked_policies(m: WarehouseModel, per_policy: bool) -> DataFrame:
    """Each customer's two newest (start date, policy) entries among its fact rows.

    Fact rows of one policy and start date tie in the ranking, so they are
    collapsed first with their count; a count of two or more on the newest
    entry means rank 2 is the same policy.
    """
    rows = (m.staged_transactions.where(F.col("Customer_Id").isNotNull())
            .groupBy("Customer_Id", "Policy_Start_Dt", "Policy_Id")
            .agg(F.count(F.lit(1)).alias("_rows")))
    if per_policy:
        rows = rows.withColumn("_rows", F.lit(1))
    order = [F.col("Policy_Start_Dt").desc_nulls_last(), F.col("Policy_Id").desc_nulls_last()]
    return top_n_per_group(rows, ["Customer_Id"], order, 2)


def _type_changes(m: WarehouseModel, per_policy: bool) -> DataFrame:
    top = _ranked_policies(m, per_policy)
    # Both ranks of a customer fold into one row; the window output is
    # already partitioned by customer, so this adds no shuffle.
    pair = top.groupBy("Customer_Id").agg(
        F.max(F.when(F.col("_rank") == 1, F.struct(F.col("Policy_Id"), F.col("_rows")))).alias("_cur"),
        F.max(F.when(F.col("_rank") == 2, F.col("Policy_Id"))).alias("previous_policy_id"))
    pairs = (pair.where((F.col("_cur._rows") == 1) & F.col("previous_policy_id").isNotNull())
             .select("Customer_Id", F.col("_cur.Policy_Id").alias("current_policy_id"), "previous_policy_id"))
    types = _policy_types(m)
    typed = (pairs
             .join(types.withColumnsRenamed({"Policy_Id": "current_policy_id",
                                             "Policy_Type": "current_policy_type"}),
                   "current_policy_id", "left")
             .join(types.withColumnsRenamed({"Policy_Id": "previous_policy_id",
                                             "Policy_Type": "previous_policy_type"}),
                   "previous_policy_id", "left"))
    return (typed.where(F.col("previous_policy_type").isNotNull()
                        & (F.col("previous_policy_type") != F.col("current_policy_type")))
            .select("Customer_Id", "current_policy_id", "current_policy_type",
                    "previous_policy_id", "previous_policy_type"))


def policy_type_changes(m: WarehouseModel) -> DataFrame:
    """Customers whose two newest fact rows, ranked by policy start then policy
    id (both descending, nulls last), carry different non-null policy types."""
    return _type_changes(m, per_policy=False)


def policy_type_changes_by_policy(m: WarehouseModel) -> DataFrame:
    """As policy_type_changes, comparing each customer's two newest distinct
    (policy, start date) entries instead of transactions."""
    return _type_changes(m, per_policy=True)


def policy_type_transition_matrix(m: WarehouseModel) -> DataFrame:
    """Customers counted by previous and current policy type (policy grain)."""
    return (policy_type_changes_by_policy(m)
            .groupBy("previous_policy_type", "current_policy_type")
            .agg(F.count(F.lit(1)).alias("customers")))


def latest_policy_per_customer(m: WarehouseModel) -> DataFrame:
    """Each customer's newest policy by start date among its fact rows, with its type."""
    newest = (m.staged_transactions.where(F.col("Customer_Id").isNotNull())
              .groupBy("Customer_Id")
              .agg(F.max(F.struct(F.col("Policy_Start_Dt").isNotNull().alias("has_start"),
                                  F.col("Policy_Start_Dt"), F.col("Policy_Id"))).alias("_n"))
              .select("Customer_Id", F.col("_n.Policy_Id").alias("Policy_Id"),
                      F.col("_n.Policy_Start_Dt").alias("Policy_Start_Dt")))
    return (newest.join(_policy_types(m), "Policy_Id", "left")
            .select("Customer_Id", "Policy_Id", "Policy_Start_Dt", "Policy_Type"))


def total_by_customer(m: WarehouseModel) -> DataFrame:
    """Sum of Total_Policy_Amt over fact rows per customer (once per payment)."""
    return (m.staged_transactions.groupBy("Customer_Id")
            .agg(F.sum("Total_Policy_Amt").alias("Total_Policy_Amt")))


def total_by_customer_region(m: WarehouseModel) -> DataFrame:
    """Sum of Total_Policy_Amt per customer and the fact's (current) region."""
    per_customer = total_by_customer(m)
    region = m.current_customers.select("Customer_Id", "Region")
    return (per_customer.join(region, "Customer_Id", "left")
            .select("Customer_Id", "Region", "Total_Policy_Amt"))


def total_by_customer_per_policy(m: WarehouseModel) -> DataFrame:
    """Per customer, the policy totals with each distinct (policy, amount) once."""
    distinct = m.staged_transactions.select("Customer_Id", "Policy_Id", "Total_Policy_Amt").distinct()
    return distinct.groupBy("Customer_Id").agg(F.sum("Total_Policy_Amt").alias("Total_Policy_Amt"))


def total_auto(m: WarehouseModel, policy_type: str = "Auto") -> DataFrame:
    """Sum of Total_Policy_Amt over fact rows whose policy type is exactly ``policy_type``."""
    per_policy = (m.staged_transactions.groupBy("Policy_Id")
                  .agg(F.sum("Total_Policy_Amt").alias("_amt")))
    auto = m.dim_policy.where(F.col("Policy_Type") == policy_type).select("Policy_Id")
    return per_policy.join(auto, "Policy_Id").agg(
        F.sum("_amt").cast("decimal(28,2)").alias("total_auto"))


def total_region_term_year(m: WarehouseModel, regions: tuple[str, ...] = ("East", "West"),
                           term: str = "Quarterly", year: int = 2012) -> DataFrame:
    """Sum of Total_Policy_Amt for fact rows in the regions, with the term and a
    policy start in the calendar year (exact text matches)."""
    start, end = datetime.date(year, 1, 1), datetime.date(year + 1, 1, 1)
    per_key = (m.staged_transactions
               .where((F.col("Policy_Start_Dt") >= F.lit(start)) & (F.col("Policy_Start_Dt") < F.lit(end)))
               .groupBy("Customer_Id", "Policy_Id").agg(F.sum("Total_Policy_Amt").alias("_amt")))
    terms = m.dim_policy.where(F.col("Policy_Term") == term).select("Policy_Id")
    region = m.current_customers.where(F.col("Region").isin(*regions)).select("Customer_Id")
    name = "total_" + "_".join(r.lower() for r in regions) + f"_{term.lower()}_{year}"
    return (per_key.join(terms, "Policy_Id").join(region, "Customer_Id")
            .agg(F.sum("_amt").cast("decimal(28,2)").alias(name)))


def marital_status_changes(m: WarehouseModel) -> DataFrame:
    """Customers with more than one distinct non-null marital status in their history."""
    return (m.dim_customer.groupBy("Customer_Id")
            .agg(F.count_distinct("Maritial_Status").alias("_n"))
            .where(F.col("_n") > 1).select("Customer_Id"))


ENRICH_COLUMNS = ["Policy_Name", "Policy_Type", "Customer_Name", "Country", "State", "City", "Postal_Code"]


def _enriched(m: WarehouseModel, current_only: bool) -> DataFrame:
    """Fact rows with policy and customer details, built straight from the
    staged payments with one lookup per key.

    The fact's own columns (term, current region) come from the same two
    lookups: the policy rows carry the term, and every customer version
    carries its customer's current region, attached on the (small) dimension
    side. So the payments are shuffled twice, not four times.
    """
    policy = m.dim_policy.select("Policy_Id", "Policy_Term", "Policy_Name", "Policy_Type")
    current = m.current_customers
    details = ["Customer_Name", "Country", "State", "City", "Postal_Code"]
    if current_only:
        cust = current.select("Customer_Id", "Region", *details)
    else:
        region = current.select("Customer_Id", F.col("Region").alias("_current_region"))
        cust = (m.dim_customer.select("Customer_Id", *details).join(region, "Customer_Id", "left")
                .withColumnRenamed("_current_region", "Region"))
    hot = m.hot_keys
    with_policy = salted_lookup(m.staged_transactions, policy, "Policy_Id", hot=hot["Policy_Id"])
    return (salted_lookup(with_policy, cust, "Customer_Id", hot=hot["Customer_Id"])
            .select(*FACT_COLUMNS, *ENRICH_COLUMNS))


def enriched_transactions(m: WarehouseModel) -> DataFrame:
    """Each fact row with its policy and every version of its customer."""
    return _enriched(m, current_only=False)


def enriched_transactions_current(m: WarehouseModel) -> DataFrame:
    """Each fact row with its policy and its customer's current version."""
    return _enriched(m, current_only=True)


def customer_mix_rollup(m: WarehouseModel) -> DataFrame:
    """Current customers by region and segment, with region subtotals and a total."""
    g = (m.current_customers.rollup("Region", "Customer_Segment")
         .agg(F.count(F.lit(1)).alias("customers"), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "region").otherwise("total"))
    return g.select(level.alias("level"), "Region", "Customer_Segment", "customers")


run_policy_type_changes = from_folder(policy_type_changes)
run_policy_type_changes_by_policy = from_folder(policy_type_changes_by_policy)
run_policy_type_transition_matrix = from_folder(policy_type_transition_matrix)
run_latest_policy_per_customer = from_folder(latest_policy_per_customer)
run_total_by_customer = from_folder(total_by_customer)
run_total_by_customer_region = from_folder(total_by_customer_region)
run_total_by_customer_per_policy = from_folder(total_by_customer_per_policy)
run_total_auto = from_folder(total_auto)
run_total_region_term_year = from_folder(total_region_term_year)
run_marital_status_changes = from_folder(marital_status_changes)
run_enriched_transactions = from_folder(enriched_transactions)
run_enriched_transactions_current = from_folder(enriched_transactions_current)
run_customer_mix_rollup = from_folder(customer_mix_rollup)


# Reference SQL (DuckDB, over the raw feeds) stating what each report returns.
_TYPED_FACT = "(SELECT f.*, p.Policy_Type FROM fact_policy_txn f LEFT JOIN dim_policy p ON f.Policy_Id = p.Policy_Id)"

POLICY_TYPE_CHANGES_BY_POLICY_SQL = with_ctes(*BASE_CTES, body=f"""
, ranked AS (
  SELECT Customer_Id, Policy_Id, Policy_Type,
         row_number() OVER (PARTITION BY Customer_Id ORDER BY Policy_Start_Dt DESC NULLS LAST, Policy_Id DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT Customer_Id, Policy_Id, Policy_Start_Dt, Policy_Type FROM {_TYPED_FACT} WHERE Customer_Id IS NOT NULL))
SELECT c.Customer_Id, c.Policy_Id AS current_policy_id, c.Policy_Type AS current_policy_type,
       p.Policy_Id AS previous_policy_id, p.Policy_Type AS previous_policy_type
FROM ranked c JOIN ranked p ON c.Customer_Id = p.Customer_Id AND c.rn = 1 AND p.rn = 2
WHERE p.Policy_Type IS NOT NULL AND p.Policy_Type <> c.Policy_Type""")

POLICY_TYPE_TRANSITION_MATRIX_SQL = (
    "SELECT previous_policy_type, current_policy_type, count(*) AS customers FROM ("
    + POLICY_TYPE_CHANGES_BY_POLICY_SQL + ") GROUP BY ALL")

LATEST_POLICY_PER_CUSTOMER_SQL = with_ctes(*BASE_CTES, body=f"""
SELECT Customer_Id, Policy_Id, Policy_Start_Dt, Policy_Type FROM (
  SELECT *, row_number() OVER (PARTITION BY Customer_Id ORDER BY Policy_Start_Dt DESC NULLS LAST, Policy_Id DESC NULLS LAST) AS rn
  FROM {_TYPED_FACT} WHERE Customer_Id IS NOT NULL) WHERE rn = 1""")

TOTAL_BY_CUSTOMER_SQL = with_ctes(*BASE_CTES, body="""
SELECT Customer_Id, sum(Total_Policy_Amt) AS Total_Policy_Amt FROM fact_policy_txn GROUP BY Customer_Id""")

TOTAL_BY_CUSTOMER_REGION_SQL = with_ctes(*BASE_CTES, body="""
SELECT Customer_Id, Region, sum(Total_Policy_Amt) AS Total_Policy_Amt FROM fact_policy_txn GROUP BY Customer_Id, Region""")

TOTAL_BY_CUSTOMER_PER_POLICY_SQL = with_ctes(*BASE_CTES, body="""
SELECT Customer_Id, sum(Total_Policy_Amt) AS Total_Policy_Amt
FROM (SELECT DISTINCT Customer_Id, Policy_Id, Total_Policy_Amt FROM fact_policy_txn) GROUP BY Customer_Id""")

TOTAL_REGION_TERM_YEAR_SQL = with_ctes(*BASE_CTES, body="""
SELECT sum(Total_Policy_Amt) AS total_east_west_quarterly_2012 FROM fact_policy_txn
WHERE Region IN ('East', 'West') AND Policy_Term = 'Quarterly'
  AND Policy_Start_Dt >= DATE '2012-01-01' AND Policy_Start_Dt < DATE '2013-01-01'""")

MARITAL_STATUS_CHANGES_SQL = with_ctes(*BASE_CTES, body="""
SELECT Customer_Id FROM dim_customer GROUP BY Customer_Id HAVING count(DISTINCT Maritial_Status) > 1""")

CUSTOMER_MIX_ROLLUP_SQL = with_ctes(*BASE_CTES, body="""
SELECT CASE grouping(Region, Customer_Segment) WHEN 0 THEN 'detail' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       Region, Customer_Segment, count(*) AS customers
FROM dim_customer WHERE is_current = 1 GROUP BY ROLLUP (Region, Customer_Segment)""")
