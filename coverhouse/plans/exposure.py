"""Where insured sums pile up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverhouse.plans.dimensions import DIM_ADDRESS_SQL, DIM_REGION_SQL
from coverhouse.plans.model import WarehouseModel, from_folder, numbered_regions, transaction_fact
from coverhouse.plans.sql_common import BASE_CTES, with_ctes
from coverhouse.session import scratch_dir
from coverhouse.sources.storage import Warehouse


def fact_with_places(m: WarehouseModel, warehouse: Warehouse) -> DataFrame:
    """The payment fact with Address_Id and Region_Id, stored in ``warehouse``."""
    warehouse.publish("dim_address", m.dim_address)
    addresses = warehouse.read("dim_address")
    fact = transaction_fact(m.staged_transactions, m.dim_policy, m.dim_customer, m.hot_keys, addresses,
                            numbered_regions(addresses))
    warehouse.publish("fact_policy_txn", fact)
    return warehouse.read("fact_policy_txn")


def insured_sums_by_address(m: WarehouseModel, running_on: str = "2014-12-31") -> DataFrame:
    """Customers, running policies, their insured sums and the premium collected,
    by the current address of the customer.

    A policy runs unless it ended before ``running_on``. Its insured sum counts once
    at an address, with the largest amount of its payments there. Payments without
    a known customer have no address and are one group.
    """
    fact = fact_with_places(m, Warehouse(m.spark, scratch_dir(m.spark, "exposure")))
    place = ["Address_Id", "Region_Id"]
    paid = F.when(F.col("Actual_Premium_Paid_Dt").isNotNull(), F.col("Premium_Amt"))
    by_policy = fact.groupBy(*place, "Policy_Id").agg(F.max("Total_Policy_Amt").alias("insured"), F.sum(paid).alias("paid"))
    ended = m.dim_policy.where(F.col("Policy_End_Dt") < F.lit(running_on).cast("date")).select("Policy_Id", F.lit(1).alias("ended"))
    runs = F.col("Policy_Id").isNotNull() & F.col("ended").isNull()
    policies = by_policy.join(ended, "Policy_Id", "left").select(
        *place, F.lit(0).alias("customer"), runs.cast("int").alias("policy"), F.when(runs, F.col("insured")).alias("insured"), "paid")
    customers = fact.select(*place, "Customer_Id").distinct().select(
        *place, F.col("Customer_Id").isNotNull().cast("int").alias("customer"))

    def money(column: str, kind: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind)

    return policies.unionByName(customers, allowMissingColumns=True).groupBy(*place).agg(
        F.sum("customer").alias("customers"), F.coalesce(F.sum("policy"), F.lit(0)).alias("policies"),
        money("insured", "decimal(28,2)").alias("insured_total"), money("paid", "decimal(25,2)").alias("collected"))


run_insured_sums_by_address = from_folder(insured_sums_by_address)

INSURED_SUMS_BY_ADDRESS_SQL = with_ctes(*BASE_CTES, f"""
addresses AS ({DIM_ADDRESS_SQL}), regions AS ({DIM_REGION_SQL}),
places AS (
  SELECT c.Customer_Id AS place_of, a.Address_Id, r.Region_Id FROM dim_customer c
  LEFT JOIN addresses a ON a.Country IS NOT DISTINCT FROM c.Country AND a.Region IS NOT DISTINCT FROM c.Region
    AND a.State IS NOT DISTINCT FROM c.State AND a.City IS NOT DISTINCT FROM c.City
    AND a.Postal_Code IS NOT DISTINCT FROM c.Postal_Code
  LEFT JOIN regions r ON r.Region IS NOT DISTINCT FROM c.Region WHERE is_current = 1),
placed AS (
  SELECT f.*, Address_Id, Region_Id, (p.Policy_End_Dt IS NULL OR p.Policy_End_Dt >= DATE '2014-12-31') AS runs
  FROM fact_policy_txn f LEFT JOIN places ON Customer_Id = place_of LEFT JOIN dim_policy p ON f.Policy_Id = p.Policy_Id),
insured AS (
  SELECT Address_Id, sum(most) AS total
  FROM (SELECT Address_Id, max(Total_Policy_Amt) AS most FROM placed WHERE runs GROUP BY Address_Id, Policy_Id) GROUP BY Address_Id)""",
                                        body="""
SELECT p.Address_Id, any_value(Region_Id) AS Region_Id, count(DISTINCT Customer_Id) AS customers,
       count(DISTINCT Policy_Id) FILTER (WHERE runs) AS policies, coalesce(any_value(total), 0)::DECIMAL(28,2) AS insured_total,
       coalesce(sum(Premium_Amt) FILTER (WHERE Actual_Premium_Paid_Dt IS NOT NULL), 0)::DECIMAL(25,2) AS collected
FROM placed p LEFT JOIN insured i ON p.Address_Id IS NOT DISTINCT FROM i.Address_Id
GROUP BY p.Address_Id""")
