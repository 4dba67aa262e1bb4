"""Generic helpers: raw extract files, column shaping, key checks, table creation,
and the fact with address and region ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from coverhouse.functions import add_missing_columns, narrow_whole_floats, select_available
from coverhouse.operators.quality import duplicate_keys, null_violations
from coverhouse.plans.model import WarehouseModel, transaction_fact
from coverhouse.schemas import STAR_TABLE_DDL
from coverhouse.sources.storage import Warehouse, create_tables


def test_column_shaping(spark):
    df = spark.createDataFrame([(1.0, 1.5, None), (2.0, 2.0, None)], "a double, b double, m decimal(10,2)")
    narrowed = narrow_whole_floats(df)
    assert [f.dataType.simpleString() for f in narrowed.schema.fields] == ["bigint", "double", "decimal(10,2)"]
    assert narrow_whole_floats(df, truncate=True).schema["b"].dataType.simpleString() == "bigint"
    widened = add_missing_columns(df, {"a": "double", "z": "date"})
    assert widened.columns == ["a", "b", "m", "z"] and widened.schema["z"].dataType.simpleString() == "date"
    assert select_available(df, ["m", "q", "a", "m"]).columns == ["m", "a"]
    assert select_available(df, ["q"]).columns == ["a", "b", "m"]


def test_key_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c")], "k int, v string")
    assert [tuple(r) for r in duplicate_keys(df, ["k"]).collect()] == [(1, 2)]
    assert sorted(tuple(r) for r in null_violations(df, ["k", "v"]).collect()) == [("k", 1), ("v", 1)]


def test_create_tables_is_idempotent(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    assert sorted(create_tables(wh, STAR_TABLE_DDL)) == sorted(STAR_TABLE_DDL)
    assert create_tables(wh, STAR_TABLE_DDL) == []
    assert wh.read("star_fact").schema["late_fee"].dataType.simpleString() == "decimal(18,2)"


def test_fact_with_ids(spark, sf_small):
    m = WarehouseModel(spark, sf_small)
    fact = transaction_fact(m.staged_transactions, m.dim_policy, m.dim_customer, m.hot_keys,
                            dim_address=m.dim_address, dim_region=m.dim_region)
    assert fact.count() == m.feeds.payments.count()
    known = fact.where(F.col("Region").isNotNull())
    assert known.where(F.col("Address_Id").isNull() | F.col("Region_Id").isNull()).count() == 0
