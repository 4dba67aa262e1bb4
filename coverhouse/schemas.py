"""Column lists and types of the warehouse tables."""

from __future__ import annotations

# The 26 columns of a cleaned master row, in order, with their types.
MASTER_COLUMNS = [
    ("Customer_ID", "int"), ("Customer_Name", "string"), ("Customer_Segment", "string"),
    ("Maritial_Status", "string"), ("Gender", "string"), ("DOB", "date"),
    ("Effective_Start_Dt", "date"), ("Effective_End_Dt", "date"),
    ("Policy_Type_Id", "int"), ("Policy_Type", "string"), ("Policy_Type_Desc", "string"),
    ("Policy_Id", "string"), ("Policy_Name", "string"), ("Premium_Amt", "decimal(15,2)"),
    ("Policy_Term", "string"), ("Policy_Start_Dt", "date"), ("Policy_End_Dt", "date"),
    ("Next_Premium_Dt", "date"), ("Actual_Premium_Paid_Dt", "date"),
    ("Country", "string"), ("Region", "string"), ("State_Province", "string"),
    ("City", "string"), ("Postal_Code", "string"), ("Total_Policy_Amt", "decimal(18,2)"),
    ("Premium_Amt_Paid_TillDate", "decimal(18,2)"),
]

# Fields of a raw daily extract line: the customer id, four name parts, then
# the remaining 24 master columns in master order.
EXTRACT_FIELD_COUNT = 29
EXTRACT_NAME_PARTS = ["Customer_Title", "Customer_First_Name", "Customer_Middle_Name", "Customer_Last_Name"]

MASTER_DDL = ", ".join(f"{n} {t}" for n, t in MASTER_COLUMNS)

# Customer attributes tracked by the type 2 customer dimension, in order.
CUSTOMER_TRACKED = ["Customer_Name", "Customer_Segment", "Maritial_Status", "Gender", "DOB",
                    "Country", "Region", "State", "City", "Postal_Code"]

ADDRESS_COLUMNS = ["Country", "Region", "State", "City", "Postal_Code"]

CUSTOMER_STAGED = ["Customer_Id", *CUSTOMER_TRACKED, "batch_ts", "source_file", "line_no"]

POLICY_BUSINESS = ["Policy_Id", "Policy_Name", "Policy_Type_Id", "Policy_Type", "Policy_Type_Desc",
                   "Policy_Term", "Policy_Start_Dt", "Policy_End_Dt", "Customer_Id",
                   "Policy_Status", "Premium_Amt"]

POLICY_STAGED = [*POLICY_BUSINESS, "batch_ts", "source_file", "line_no"]

TXN_COLUMNS = ["txn_id", "Customer_Id", "Policy_Id", "Policy_Start_Dt", "Next_Premium_Dt",
               "Actual_Premium_Paid_Dt", "Premium_Amt", "Premium_Amt_Paid_TillDate",
               "Total_Policy_Amt", "payment_method", "received_ts", "source_file", "line_no"]

TXN_DATE_COLUMNS = ["Policy_Start_Dt", "Next_Premium_Dt", "Actual_Premium_Paid_Dt"]

FACT_COLUMNS = ["Customer_Id", "Policy_Id", "Policy_Term", "Policy_Start_Dt", "Next_Premium_Dt",
                "Actual_Premium_Paid_Dt", "Premium_Amt", "Premium_Amt_Paid_TillDate",
                "Total_Policy_Amt", "Region"]

# Declared maximum text lengths of master columns, in characters.
MASTER_TEXT_LIMITS = [
    ("Customer_Name", 200), ("Customer_Segment", 100), ("Maritial_Status", 50), ("Gender", 20),
    ("Policy_Type", 100), ("Policy_Type_Desc", 300), ("Policy_Id", 100), ("Policy_Name", 200),
    ("Policy_Term", 100), ("Country", 100), ("Region", 100), ("State_Province", 100),
    ("City", 100), ("Postal_Code", 20),
]

FEED_TABLES = ["customer_feed", "policy_feed", "premium_txn", "extract_lines"]

# Declared schemas of the raw feeds, so stream sources never infer types.
CUSTOMER_FEED_DDL = ("Customer_Id bigint, Customer_Name string, Customer_Segment string, Maritial_Status string, "
                     "Gender string, DOB string, Country string, Region string, State string, City string, "
                     "Postal_Code string, batch_ts timestamp, source_file string, line_no bigint")
POLICY_FEED_DDL = ("Policy_Id string, Policy_Name string, Policy_Type_Id int, Policy_Type string, "
                   "Policy_Type_Desc string, Policy_Term string, Policy_Start_Dt string, Policy_End_Dt string, "
                   "Customer_Id bigint, Policy_Status string, Premium_Amt decimal(15,2), batch_ts timestamp, "
                   "source_file string, line_no bigint")
PAYMENT_FEED_DDL = ("txn_id string, Customer_Id bigint, Policy_Id string, Policy_Start_Dt string, "
                    "Next_Premium_Dt string, Actual_Premium_Paid_Dt string, Premium_Amt decimal(15,2), "
                    "Premium_Amt_Paid_TillDate decimal(18,2), Total_Policy_Amt decimal(18,2), "
                    "payment_method string, received_ts timestamp, source_file string, line_no bigint")

# Declared layouts of the star schema's tables, for creating them empty.
STAR_TABLE_DDL = {
    "dim_date": "date_key int, date date, day int, month int, month_name string, quarter int, year int, "
                "is_weekend int, fiscal_year int",
    "star_region": "region_sk bigint, region_code string, region_name string, country string",
    "star_policy_type": "policy_type_sk bigint, policy_type_code string, policy_type_name string, "
                        "description string",
    "dim_address_scd": "address_sk bigint, address_id string, version int, country string, region string, "
                       "state string, city string, postal_code string, full_address string, region_sk bigint, "
                       "effective_from date, effective_to date, is_current int",
    "dim_customer_scd": "customer_sk bigint, customer_id bigint, version int, first_name string, "
                        "last_name string, gender string, date_of_birth date, segment string, "
                        "marital_status string, address_sk bigint, effective_from date, effective_to date, "
                        "is_current int, source_region string, source_file string",
    "dim_policy_scd": "policy_sk bigint, policy_id string, version int, policy_name string, "
                      "policy_type_sk bigint, term string, start_date date, completion_date date, status string, "
                      "customer_id bigint, customer_sk bigint, premium_amount decimal(18,2), "
                      "effective_from date, effective_to date, is_current int",
    "star_fact": "fact_txn_sk bigint, txn_id string, policy_sk bigint, customer_sk bigint, "
                            "date_key int, region_sk bigint, policy_type_sk bigint, installment_number int, "
                            "transaction_amount decimal(18,2), policy_amount decimal(18,2), "
                            "premium_paid decimal(18,2), late_fee decimal(18,2), days_late int, "
                            "payment_status string, payment_method string, is_reversal int",
}
