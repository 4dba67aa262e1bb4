"""Load the cleaned daily extracts into customer history, policies and payments.

A row of an extract holds a customer, a policy and a payment. Rows apply in the
order of day, file and line, so a customer's version may change at any line.
One customer may have a large part of all lines: rows are laid out by customer
and order over all tasks, each task numbers the changes in its stretch, and
one summary row per stretch carries the count and the last state on to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverhouse.operators.ordering import first_by_order
from coverhouse.operators.scd2 import scd2_row_states
from coverhouse.operators.skew import salted_lookup
from coverhouse.plans.cleaning import MASTER_CTES, clean_daily_extract
from coverhouse.plans.model import WarehouseModel, from_folder
from coverhouse.session import checkpoint_root, scratch_dir
from coverhouse.sources.storage import Warehouse

ORDER = ["day", "file_name", "line_no"]
TRACKED = ["Customer_Name", "Customer_Segment", "Maritial_Status", "Gender", "DOB", "Country", "Region",
           "State_Province", "City", "Postal_Code"]
POLICY_COLUMNS = ["Policy_Type_Id", "Policy_Type", "Policy_Type_Desc", "Policy_Name", "Policy_Term",
                  "Policy_Start_Dt", "Policy_End_Dt", "Customer_ID"]
PAYMENT_COLUMNS = ["file_name", "line_no", "Customer_ID", "customer_version", "Region", "Policy_Id", "Policy_Type",
                   "Policy_Term", "Next_Premium_Dt", "Actual_Premium_Paid_Dt", "Premium_Amt", "Total_Policy_Amt"]


def customer_states(rows: DataFrame) -> DataFrame:
    """Each row of a known customer with the version that holds after it
    (``customer_version``) and whether the row opened it (``opened``)."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (rows.where("Customer_ID is not null").select("Customer_ID", *ORDER, *TRACKED)
            .repartitionByRange(tasks, "Customer_ID", *ORDER).withColumn("stretch", F.spark_partition_id()).checkpoint())
    return scd2_row_states(laid, "Customer_ID", "stretch", ORDER, TRACKED, version_col="customer_version")


def load_extract_rows(master: DataFrame, warehouse: Warehouse) -> Warehouse:
    """Publish ``extract_customers``, ``extract_policies`` and ``extract_payments``.

    A customer's payments all show the region of the last version, a policy's the
    type and term of its first row. A row without a key keeps its payment.
    """
    rows = master.withColumn("day", F.regexp_extract("file_name", r"_day(\d+)_", 1).try_cast("int"))
    states = customer_states(rows).checkpoint()
    warehouse.publish("extract_customers", states.where("opened").select(
        "Customer_ID", F.col("customer_version").alias("version"), *TRACKED, *ORDER))
    warehouse.publish("extract_policies", first_by_order(
        rows.where("Policy_Id is not null"), ["Policy_Id"], ORDER, POLICY_COLUMNS))

    history = warehouse.read("extract_customers")
    region = history.groupBy("Customer_ID").agg(F.max_by("Region", "version").alias("Region"))
    policies = warehouse.read("extract_policies").select("Policy_Id", "Policy_Type", "Policy_Term")
    position = ["file_name", "line_no"]
    payments = rows.drop("Region", "Policy_Type", "Policy_Term").join(
        states.select(*position, "customer_version"), position, "left")
    known = salted_lookup(payments, region, "Customer_ID", salt_from=position)
    warehouse.publish("extract_payments", salted_lookup(known, policies, "Policy_Id", salt_from=position).select(*PAYMENT_COLUMNS))
    return warehouse


def extracts_to_warehouse(m: WarehouseModel) -> DataFrame:
    """Load all extract rows into a fresh warehouse and return its payments."""
    warehouse = Warehouse(m.spark, scratch_dir(m.spark, "extract-load"))
    return load_extract_rows(clean_daily_extract(m), warehouse).read("extract_payments")


run_extracts_to_warehouse = from_folder(extracts_to_warehouse)

_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER k" for c in TRACKED)
EXTRACTS_TO_WAREHOUSE_SQL = f"""WITH {MASTER_CTES},
placed AS (SELECT *, TRY_CAST(regexp_extract(file_name, '_day(\\d+)_', 1) AS INTEGER) AS day FROM master),
changed AS (
  SELECT *, CASE WHEN row_number() OVER k = 1 OR {_CHANGED} THEN 1 ELSE 0 END AS opens
  FROM placed WHERE Customer_ID IS NOT NULL WINDOW k AS (PARTITION BY Customer_ID ORDER BY day, file_name, line_no)),
states AS (
  SELECT file_name, line_no, sum(opens) OVER (PARTITION BY Customer_ID ORDER BY day, file_name, line_no)::INTEGER AS customer_version,
         last_value(Region) OVER (PARTITION BY Customer_ID ORDER BY day, file_name, line_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS Region
  FROM changed),
policies AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Policy_Id ORDER BY day, file_name, line_no) AS rn
                 FROM placed WHERE Policy_Id IS NOT NULL) WHERE rn = 1)
SELECT p.file_name, p.line_no, p.Customer_ID, s.customer_version, s.Region, p.Policy_Id, q.Policy_Type, q.Policy_Term,
       p.Next_Premium_Dt, p.Actual_Premium_Paid_Dt, p.Premium_Amt, p.Total_Policy_Amt
FROM placed p LEFT JOIN states s ON p.file_name = s.file_name AND p.line_no = s.line_no
LEFT JOIN policies q ON p.Policy_Id = q.Policy_Id"""
