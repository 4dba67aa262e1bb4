"""Catalogue, ad hoc SQL, preview and export over the registered warehouse tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coverhouse.plans import reports
from coverhouse.plans.model import WarehouseModel, from_folder
from coverhouse.schemas import FEED_TABLES
from coverhouse.session import scratch_dir
from coverhouse.sources.csv_io import read_csv_typed, write_csv
from coverhouse.sources.storage import Warehouse

# Reports that can be asked for by name instead of SQL text.
NAMED_REPORTS = {
    "policy_type_changes": reports.policy_type_changes,
    "total_by_customer": reports.total_by_customer,
    "total_auto": reports.total_auto,
    "total_region_term_year": reports.total_region_term_year,
    "marital_status_changes": reports.marital_status_changes,
    "enriched_transactions": reports.enriched_transactions,
}

# View name to the model's attribute that holds the layer.
LAYERS = {"stg_customers": "staged_customers", "stg_policies": "staged_policies",
          "stg_transactions": "staged_transactions", "dim_customer": "dim_customer", "dim_policy": "dim_policy",
          "dim_policy_type": "dim_policy_type", "dim_address": "dim_address", "dim_region": "dim_region",
          "fact_policy_txn": "fact"}


def register_views(m: WarehouseModel, warehouse: Warehouse | None = None, text: str | None = None) -> list[str]:
    """Register the feeds and the warehouse layers as temporary views.

    With ``text``, only the layers that it names are built. The layers are lazy
    plans over the feeds unless a published warehouse is given, whose current
    snapshots then take precedence.
    """
    named = None if text is None else {w.lower() for w in re.findall(r"\w+", text)}
    names = [*FEED_TABLES, *(n for n in LAYERS if named is None or n in named)]
    for name in names:
        df = getattr(m, LAYERS[name]) if name in LAYERS else m.feeds.table(name)
        df.createOrReplaceTempView(name)
    if warehouse is not None:
        names += [n for n in warehouse.register_views() if n not in names]
    return names


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run user SQL over the registered views.

    Blank text is rejected; errors from Spark are raised, not hidden.
    """
    if text is None or not text.strip():
        raise ValueError("SQL text is blank")
    return spark.sql(text)


def ad_hoc_sql(m: WarehouseModel, text: str = "total_by_customer") -> DataFrame:
    """Run a named report, or SQL text over the feeds and the layers that it names."""
    register_views(m, text=text or "")
    report = NAMED_REPORTS.get((text or "").strip())
    return report(m) if report else run_sql(m.spark, text)


def list_warehouse_tables(m: WarehouseModel, warehouse: Warehouse | None = None) -> DataFrame:
    """One row per (table, column) of the feeds and any published tables."""
    tables = {name: m.feeds.table(name).schema for name in FEED_TABLES}
    if warehouse is not None:
        for name in warehouse.tables():
            tables.setdefault(name, warehouse.read(name).schema)
    rows = [(t, i + 1, f.name, f.dataType.simpleString())
            for t, schema in tables.items() for i, f in enumerate(schema.fields)]
    return m.spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


EXPORT_COLUMNS = ["Customer_Id", "Customer_Name", "Region", "City", "Postal_Code", "DOB", "batch_ts",
                  "source_file", "line_no"]


def export_table(df: DataFrame, path: str) -> None:
    """Write a whole table as CSV with a header, with no row cap."""
    write_csv(df, path)


def export_table_csv(m: WarehouseModel) -> DataFrame:
    """Export the customer feed as CSV to a fresh folder and read it back."""
    src = m.feeds.customers
    folder = scratch_dir(m.spark, "export-csv")
    export_table(src, folder)
    return read_csv_typed(m.spark, folder, src.schema).select(*EXPORT_COLUMNS)


def preview(df: DataFrame, order: list[str], n: int = 200) -> DataFrame:
    """First ``n`` rows of any table in key order (nulls last), as a top-k."""
    if not 10 <= n <= 500:
        raise ValueError("preview size must be between 10 and 500 rows")
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


run_ad_hoc_sql = from_folder(ad_hoc_sql)
run_list_warehouse_tables = from_folder(list_warehouse_tables)
run_export_table_csv = from_folder(export_table_csv)


# Reference SQL (DuckDB, over the raw feeds).
EXPORT_TABLE_CSV_SQL = f"SELECT {', '.join(EXPORT_COLUMNS)} FROM customer_feed"


#: The standing reports by letter, and the column that each adds up.
REPORT_LETTERS = {"b": ("policy_type_changes", None), "c": ("total_by_customer", "Total_Policy_Amt"),
                  "d": ("total_auto", "total_auto"), "e": ("total_region_term_year", "total_east_west_quarterly_2012"),
                  "f": ("marital_status_changes", None), "g": ("enriched_transactions", "Total_Policy_Amt")}


def export_reports(m: WarehouseModel, folder: str) -> DataFrame:
    """Write every named report whole as CSV with a header to ``folder/<letter>``.

    The customer history, the policies and the fact are stored once and serve all
    reports. Rows and amounts are counted while a report is written and must be
    the same in the file that is read back. Returns ``report``, ``row_count`` and
    ``amount_total``, null where a report has no amount.
    """
    warehouse = Warehouse(m.spark, scratch_dir(m.spark, "reports"))
    stored = WarehouseModel(m.spark, m.feeds.source_dir)
    for layer in ("dim_customer", "dim_policy", "fact"):
        warehouse.publish(layer, getattr(stored, layer))
        setattr(stored, layer, warehouse.read(layer))
    results = []
    for letter, (name, amount) in REPORT_LETTERS.items():
        report = NAMED_REPORTS[name](stored)
        total = F.sum(F.col(amount) if amount else F.lit(None)).cast("decimal(38,2)").alias("amount_total")
        sizes = [F.count(F.lit(1)).alias("row_count"), total]
        written = Observation()
        write_csv(report.observe(written, *sizes), f"{folder}/{letter}")
        read = read_csv_typed(m.spark, f"{folder}/{letter}", report.schema).agg(*sizes).first()
        if tuple(written.get.values()) != tuple(read):
            raise OSError(f"report {name}: wrote {written.get}, read {read}")
        results.append((letter, *read))
    return m.spark.createDataFrame(results, "report string, row_count bigint, amount_total decimal(38,2)")


def export_named_reports(m: WarehouseModel) -> DataFrame:
    """Export all named reports below the checkpoint root."""
    return export_reports(m, scratch_dir(m.spark, "report-files"))


run_export_named_reports = from_folder(export_named_reports)

