"""Catalogue listing, ad hoc SQL and lossless CSV export."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from coverhouse.plans import catalog as C
from coverhouse.plans.model import WarehouseModel
from coverhouse.plans.staging import write_raw_feeds
from coverhouse.sources import csv_io
from coverhouse.sources.storage import Warehouse
from tests.oracle import rows_of_spark


def test_list_tables_types(spark, sf_small, scratch):
    m = WarehouseModel(spark, sf_small)
    wh = Warehouse(spark, f"{scratch}/wh")
    write_raw_feeds(m, wh)
    rows = {(r.table_name, r.column_name): (r.position, r.data_type)
            for r in C.list_warehouse_tables(m, wh).collect()}
    assert rows[("premium_txn", "Total_Policy_Amt")] == (9, "decimal(18,2)")
    assert rows[("customer_feed", "Customer_Id")] == (1, "bigint")
    assert rows[("customer_feed", "batch_ts")][1] == "timestamp"
    assert ("raw_payment", "_pos") in rows


def test_raw_landing_replaces_on_rerun(spark, sf_small, scratch):
    m = WarehouseModel(spark, sf_small)
    wh = Warehouse(spark, f"{scratch}/wh")
    write_raw_feeds(m, wh)
    first = Counter(rows_of_spark(wh.read("raw_customer")))
    write_raw_feeds(m, wh)
    assert Counter(rows_of_spark(wh.read("raw_customer"))) == first
    assert sum(first.values()) == m.feeds.customers.count()


def test_ad_hoc_sql(spark, sf_small):
    m = WarehouseModel(spark, sf_small)
    with pytest.raises(ValueError):
        C.ad_hoc_sql(m, "   ")
    named = C.ad_hoc_sql(m, "total_auto").first()[0]
    from coverhouse.plans.reports import total_auto
    assert named == total_auto(m).first()[0]
    assert C.run_sql(spark, "SELECT count(*) FROM premium_txn").first()[0] == m.feeds.payments.count()


def test_export_round_trip_is_exact(spark, odd_dir, scratch):
    src = WarehouseModel(spark, odd_dir).feeds.customers
    C.export_table(src, f"{scratch}/csv")
    back = C.read_csv_typed(spark, f"{scratch}/csv", src.schema)
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(src))


def test_export_keeps_tricky_text(spark, scratch):
    # made-up rows for the test: quotes, commas, line breaks, padding, Unicode
    rows = [(1, 'Quill, "Jr."', "  padded  ", "00123", "a\nb"), (2, "", None, "0", "Zoë"), (3, None, "", " ", "N/A")]
    df = spark.createDataFrame(rows, "id int, a string, b string, c string, d string")
    C.export_table(df, f"{scratch}/t")
    back = C.read_csv_typed(spark, f"{scratch}/t", df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_exported_reports_hold_every_row(spark, odd_dir):
    m = WarehouseModel(spark, odd_dir)
    got = {r.report: (r.row_count, r.amount_total) for r in C.export_named_reports(m).collect()}
    assert list(got) == list("bcdefg")
    for letter, (name, amount) in C.REPORT_LETTERS.items():
        report = C.NAMED_REPORTS[name](m)
        total = report.agg(F.sum(amount)).first()[0] if amount else None
        assert got[letter] == (report.count(), total), name


def test_no_exported_file_is_too_long_for_one_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 40)
    C.export_table(spark.range(100).coalesce(1), f"{scratch}/t")
    back = C.read_csv_typed(spark, f"{scratch}/t", spark.range(1).schema)
    assert sorted(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) == [20, 40, 40]
