"""Landing, staging and feed audits.

Landing keeps the feeds exactly as delivered, with trimmed column names and
a stored file-order position. Staging parses dates and removes rows repeated
within a batch. The audits count what arrived: per file, per batch day, per
date column and per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverhouse.functions.dates import date_text_class, parse_date_text
from coverhouse.functions.fill import add_missing_columns
from coverhouse.functions.hashing import row_fingerprint
from coverhouse.functions.text import region_code, title_case_canonical
from coverhouse.plans.model import WarehouseModel, from_folder, stored
from coverhouse.plans.sql_common import (
    STAGED_CUSTOMERS_CTE, STAGED_POLICIES_CTE, STAGED_TRANSACTIONS_CTE, parse_date_sql, with_ctes,
)
from coverhouse.schemas import CUSTOMER_FEED_DDL, CUSTOMER_TRACKED, PAYMENT_FEED_DDL, POLICY_FEED_DDL
from coverhouse.sources.csv_feeds import read_csv_feed
from coverhouse.sources.feeds import file_position
from coverhouse.sources.storage import Warehouse

FEED_NAMES = {"customer": "customer_feed", "policy": "policy_feed", "payment": "premium_txn"}
FEED_KEYS = {"customer": "Customer_Id", "policy": "Policy_Id", "payment": "txn_id"}


def _arrival(feed: str) -> str:
    return "received_ts" if feed == "payment" else "batch_ts"


def landed(m: WarehouseModel, feed: str) -> DataFrame:
    """A raw feed as delivered, plus its stored file-order position ``_pos``."""
    df = m.feeds.table(FEED_NAMES[feed])
    return df.withColumn("_pos", file_position(_arrival(feed)))


def land_raw_feeds(m: WarehouseModel) -> DataFrame:
    """One count row per (feed, source_file): rows landed and first/last line."""
    parts = []
    for feed in FEED_NAMES:
        parts.append(landed(m, feed).groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows_landed"), F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line")).select(F.lit(feed).alias("feed"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_raw_feeds(m: WarehouseModel, warehouse: Warehouse) -> dict[str, str]:
    """Publish the three raw tables as new snapshots (a rerun replaces, never appends)."""
    return {f"raw_{feed}": warehouse.publish(f"raw_{feed}", landed(m, feed)) for feed in FEED_NAMES}


#: Layout of each feed, and the folder of its CSV files.
CSV_FEEDS = {"customer": CUSTOMER_FEED_DDL, "policy": POLICY_FEED_DDL, "payment": PAYMENT_FEED_DDL}


def ingest_csv_feeds(spark: SparkSession, folder: str, warehouse: Warehouse) -> dict[str, str]:
    """Load the CSV files below ``folder/customer``, ``policy`` and ``payment`` into
    the raw tables, with their file order. A rerun replaces the tables."""
    return {f"raw_{feed}": warehouse.publish(f"raw_{feed}", read_csv_feed(spark, f"{folder}/{feed}", layout).withColumn(
        "_pos", file_position(_arrival(feed)))) for feed, layout in CSV_FEEDS.items()}


#: Columns to look at rows of all raw tables side by side.
RAW_ROW_COLUMNS = {
    "Customer_Id": "bigint", "Policy_Id": "string", "Customer_Name": "string", "Gender": "string", "DOB": "string",
    "Postal_Code": "string", "Policy_Name": "string", "Policy_Type_Desc": "string", "txn_id": "string",
    "Actual_Premium_Paid_Dt": "string", "Premium_Amt": "decimal(15,2)"}


def raw_feed_rows(warehouse: Warehouse) -> DataFrame:
    """The rows of all raw tables side by side; a column that a feed lacks is null."""
    out = None
    for feed in CSV_FEEDS:
        rows = add_missing_columns(warehouse.read(f"raw_{feed}"), RAW_ROW_COLUMNS).select(
            F.lit(feed).alias("feed"), "source_file", "line_no", F.col(_arrival(feed)).alias("arrived"), *RAW_ROW_COLUMNS)
        out = rows if out is None else out.unionByName(rows)
    return out


def stage_customers(m: WarehouseModel) -> DataFrame:
    return m.staged_customers


def stage_policies(m: WarehouseModel) -> DataFrame:
    return m.staged_policies


def stage_transactions(m: WarehouseModel) -> DataFrame:
    return m.staged_transactions


# Date columns audited per feed table, in report order.
AUDITED_DATES = [
    ("customer_feed", "DOB"),
    ("policy_feed", "Policy_Start_Dt"), ("policy_feed", "Policy_End_Dt"),
    ("premium_txn", "Policy_Start_Dt"), ("premium_txn", "Next_Premium_Dt"),
    ("premium_txn", "Actual_Premium_Paid_Dt"),
]


def date_parse_audit(m: WarehouseModel) -> DataFrame:
    """Per table and date column: values that parse, are missing, or are junk.

    Each table is scanned once, with three conditional counts per column.
    """
    out = None
    for table in dict.fromkeys(t for t, _ in AUDITED_DATES):
        cols = [c for t, c in AUDITED_DATES if t == table]
        aggs = []
        for c in cols:
            cls = date_text_class(c)
            aggs += [F.count(F.when(cls == k, 1)).alias(f"{c}__{k}") for k in ("parsed", "missing", "invalid")]
        counts = m.feeds.table(table).agg(*aggs)
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"{c}__parsed").alias("parsed"), F.col(f"{c}__missing").alias("missing"),
                     F.col(f"{c}__invalid").alias("invalid")) for c in cols])).alias("r")).select("r.*")
        out = stacked if out is None else out.unionByName(stacked)
    return out


def invalid_date_quarantine(m: WarehouseModel) -> DataFrame:
    """Payment rows whose due date is null or does not parse, with the bad text."""
    p = m.feeds.payments
    return (p.where(parse_date_text("Next_Premium_Dt").isNull())
            .select("source_file", "line_no", "txn_id", "Policy_Id",
                    F.col("Next_Premium_Dt").alias("bad_value")))


def null_key_rejects(m: WarehouseModel) -> DataFrame:
    """Feed rows whose business key is null; copies each appear."""
    keys = {"customer": "Customer_Id", "policy": "Policy_Id", "payment": "Customer_Id"}
    out = None
    for feed, key in keys.items():
        part = (m.feeds.table(FEED_NAMES[feed]).where(F.col(key).isNull())
                .select(F.lit(feed).alias("feed"), "source_file", "line_no", F.lit(key).alias("key_column")))
        out = part if out is None else out.unionByName(part)
    return out


def load_audit_counts(m: WarehouseModel) -> DataFrame:
    """Per feed and batch day: rows, exact copies, null keys and distinct keys.

    Equal rows are first collapsed with their multiplicity (map-side
    pre-aggregation), so a burst of re-delivered copies costs one row each.
    Rows are compared by a SHA-256 fingerprint of all their values instead of
    by every column, so the shuffle carries a few short columns, not whole
    rows; two different rows sharing a fingerprint has probability ~2^-128.
    """
    out = None
    for feed, table in FEED_NAMES.items():
        df = m.feeds.table(table)
        key = FEED_KEYS[feed]
        groups = (df.groupBy(F.to_date(_arrival(feed)).alias("_day"), key, row_fingerprint(*df.columns).alias("_row"))
                  .agg(F.count(F.lit(1)).alias("_n")))
        part = (groups.groupBy(F.col("_day").alias("batch_day"))
                .agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("copies"),
                     F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
                     F.count_distinct(key).alias("distinct_keys"))
                .select(F.lit(feed).alias("feed"), "batch_day", "rows", "copies", "null_keys", "distinct_keys"))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_transactions(m: WarehouseModel) -> DataFrame:
    """Payment txn_ids delivered on more than one row, exactly or as re-sends.

    Exact copies are found by a fingerprint of all values, as in
    ``load_audit_counts``.
    """
    p = m.feeds.payments.where(F.col("txn_id").isNotNull())
    groups = (p.groupBy("txn_id", "source_file", "received_ts", row_fingerprint(*p.columns).alias("_row"))
              .agg(F.count(F.lit(1)).alias("_n")))
    return (groups.groupBy("txn_id")
            .agg(F.sum("_n").alias("copies"), F.sum(F.col("_n") - 1).alias("exact_copies"),
                 F.count_distinct("source_file").alias("files"),
                 F.min("received_ts").alias("first_received"), F.max("received_ts").alias("last_received"))
            .where(F.col("copies") > 1))


def region_spelling_variants(m: WarehouseModel) -> DataFrame:
    """Raw Region spellings, the cleaned code each maps to, and row counts."""
    return (m.feeds.customers.groupBy("Region").agg(F.count(F.lit(1)).alias("rows"))
            .select("Region", region_code("Region").alias("region_code"), "rows",
                    title_case_canonical("Region").alias("is_canonical")))


def audit_columns(m: WarehouseModel) -> DataFrame:
    """Customer rows stamped with load time and source region, with defaults applied."""
    c = m.feeds.customers
    return c.select(
        "source_file", "line_no", "Customer_Id",
        F.col("batch_ts").alias("load_ts"),
        F.regexp_extract("source_file", r"customers_US_([^_]*)_", 1).alias("source_region"),
        F.coalesce(F.col("Country"), F.lit("United States")).alias("Country"),
        F.lit(1).alias("is_current"))


def row_hash(m: WarehouseModel) -> DataFrame:
    """A fingerprint of each staged customer row's ten tracked attributes."""
    s = m.staged_customers
    return s.select("source_file", "line_no", "Customer_Id",
                    row_fingerprint(*CUSTOMER_TRACKED).alias("row_hash"))


def policy_type_conflicts(m: WarehouseModel) -> DataFrame:
    """Policy type ids that arrive with more than one name or description."""
    p = m.feeds.policies.where(F.col("Policy_Type_Id").isNotNull())
    first_desc = F.min(F.when(F.col("Policy_Type_Desc").isNotNull(),
                              F.struct(file_position("batch_ts").alias("p"), F.col("Policy_Type_Desc").alias("d"))))
    return (p.groupBy("Policy_Type_Id")
            .agg(F.count_distinct("Policy_Type").alias("names"),
                 F.count_distinct("Policy_Type_Desc").alias("descriptions"),
                 first_desc.alias("_f"))
            .where((F.col("names") > 1) | (F.col("descriptions") > 1))
            .select("Policy_Type_Id", "names", "descriptions", F.col("_f.d").alias("first_description")))


def conflicting_policy_rows(m: WarehouseModel) -> DataFrame:
    """Policies staged more than once in one batch, with the first and last name."""
    s = m.staged_policies.where(F.col("Policy_Id").isNotNull())
    pos = F.struct("source_file", "line_no")
    return (s.groupBy("Policy_Id", "batch_ts")
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.min_by("Policy_Name", pos).alias("first_name"),
                 F.max_by("Policy_Name", pos).alias("last_name"))
            .where(F.col("variants") > 1))


def preview_table(m: WarehouseModel, n: int = 200) -> DataFrame:
    """The first ``n`` (10 to 500) payment rows in (source_file, line_no, txn_id)
    order, nulls last; planned as a distributed top-k, not a full sort."""
    if not 10 <= n <= 500:
        raise ValueError("preview size must be between 10 and 500 rows")
    p = m.feeds.payments
    return p.orderBy(F.col("source_file").asc_nulls_last(), F.col("line_no").asc_nulls_last(),
                     F.col("txn_id").asc_nulls_last()).limit(n)


run_land_raw_feeds = from_folder(land_raw_feeds)
run_stage_customers = from_folder(stage_customers)
run_stage_policies = from_folder(stage_policies)
run_stage_transactions = from_folder(stage_transactions)
run_date_parse_audit = from_folder(date_parse_audit)
run_invalid_date_quarantine = from_folder(stored(invalid_date_quarantine))
run_null_key_rejects = from_folder(stored(null_key_rejects))
run_load_audit_counts = from_folder(load_audit_counts)
run_duplicate_transactions = from_folder(duplicate_transactions)
run_region_spelling_variants = from_folder(region_spelling_variants)
run_audit_columns = from_folder(audit_columns)
run_row_hash = from_folder(row_hash)
run_policy_type_conflicts = from_folder(policy_type_conflicts)
run_conflicting_policy_rows = from_folder(conflicting_policy_rows)
run_preview_table = from_folder(preview_table)


# Reference SQL (DuckDB, over the raw feeds).
LAND_RAW_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, source_file, count(*) AS rows_landed, min(line_no) AS first_line, "
    f"max(line_no) AS last_line FROM {table} GROUP BY source_file" for feed, table in FEED_NAMES.items())

STAGE_CUSTOMERS_SQL = with_ctes(STAGED_CUSTOMERS_CTE, body="SELECT * FROM stg_customers")
STAGE_POLICIES_SQL = with_ctes(STAGED_POLICIES_CTE, body="SELECT * FROM stg_policies")
STAGE_TRANSACTIONS_SQL = with_ctes(STAGED_TRANSACTIONS_CTE, body="SELECT * FROM stg_transactions")


def _class_sql(c: str) -> str:
    return (f"CASE WHEN {parse_date_sql(c)} IS NOT NULL THEN 'parsed' "
            f"WHEN {c} IS NULL OR {c} IN ('', 'N/A', 'NULL') THEN 'missing' ELSE 'invalid' END")


DATE_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {_class_sql(c)} = 'parsed') AS parsed, "
    f"count(*) FILTER (WHERE {_class_sql(c)} = 'missing') AS missing, "
    f"count(*) FILTER (WHERE {_class_sql(c)} = 'invalid') AS invalid FROM {t}" for t, c in AUDITED_DATES)

INVALID_DATE_QUARANTINE_SQL = (
    "SELECT source_file, line_no, txn_id, Policy_Id, Next_Premium_Dt AS bad_value FROM premium_txn "
    f"WHERE {parse_date_sql('Next_Premium_Dt')} IS NULL")

NULL_KEY_REJECTS_SQL = """
SELECT 'customer' AS feed, source_file, line_no, 'Customer_Id' AS key_column FROM customer_feed WHERE Customer_Id IS NULL
UNION ALL SELECT 'policy', source_file, line_no, 'Policy_Id' FROM policy_feed WHERE Policy_Id IS NULL
UNION ALL SELECT 'payment', source_file, line_no, 'Customer_Id' FROM premium_txn WHERE Customer_Id IS NULL"""

LOAD_AUDIT_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, CAST({_arrival(feed)} AS DATE) AS batch_day, count(*) AS rows,
       count(*) - count(DISTINCT {{'r': t}}) AS copies,
       count(*) FILTER (WHERE {FEED_KEYS[feed]} IS NULL) AS null_keys,
       count(DISTINCT {FEED_KEYS[feed]}) AS distinct_keys
    FROM {table} t GROUP BY 2""" for feed, table in FEED_NAMES.items())

DUPLICATE_TRANSACTIONS_SQL = """
SELECT txn_id, count(*) AS copies, count(*) - count(DISTINCT {'r': t}) AS exact_copies,
       count(DISTINCT source_file) AS files, min(received_ts) AS first_received, max(received_ts) AS last_received
FROM premium_txn t WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING count(*) > 1"""

REGION_SPELLING_VARIANTS_SQL = """
SELECT Region, upper(trim(Region)) AS region_code, count(*) AS rows,
       Region = upper(substr(trim(Region), 1, 1)) || lower(substr(trim(Region), 2)) AS is_canonical
FROM customer_feed GROUP BY Region"""

AUDIT_COLUMNS_SQL = """
SELECT source_file, line_no, Customer_Id, batch_ts AS load_ts,
       regexp_extract(source_file, 'customers_US_([^_]*)_', 1) AS source_region,
       coalesce(Country, 'United States') AS Country, 1 AS is_current
FROM customer_feed"""

POLICY_TYPE_CONFLICTS_SQL = """
SELECT Policy_Type_Id, count(DISTINCT Policy_Type) AS names, count(DISTINCT Policy_Type_Desc) AS descriptions,
       arg_min(Policy_Type_Desc, (batch_ts, source_file, line_no)) FILTER (WHERE Policy_Type_Desc IS NOT NULL) AS first_description
FROM policy_feed WHERE Policy_Type_Id IS NOT NULL GROUP BY Policy_Type_Id
HAVING count(DISTINCT Policy_Type) > 1 OR count(DISTINCT Policy_Type_Desc) > 1"""

CONFLICTING_POLICY_ROWS_SQL = with_ctes(STAGED_POLICIES_CTE, body="""
SELECT Policy_Id, batch_ts, count(*) AS variants,
       arg_min_null(Policy_Name, (source_file, line_no)) AS first_name,
       arg_max_null(Policy_Name, (source_file, line_no)) AS last_name
FROM stg_policies WHERE Policy_Id IS NOT NULL GROUP BY Policy_Id, batch_ts HAVING count(*) > 1""")

PREVIEW_TABLE_SQL = """
SELECT * FROM premium_txn ORDER BY source_file ASC NULLS LAST, line_no ASC NULLS LAST, txn_id ASC NULLS LAST LIMIT 200"""

ROW_HASH_SQL = with_ctes(STAGED_CUSTOMERS_CTE, body="SELECT source_file, line_no, Customer_Id, sha256(concat_ws('|', "
                         + ", ".join(f"CASE WHEN {c} IS NULL THEN '~' ELSE CAST(length(CAST({c} AS VARCHAR)) AS VARCHAR)"
                                     f" || ':' || CAST({c} AS VARCHAR) END" for c in CUSTOMER_TRACKED)
                         + ")) AS row_hash FROM stg_customers")
