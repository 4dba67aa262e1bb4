"""Star schema: lookups, histories and the point-in-time fact."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coverhouse.plans import star as ST
from coverhouse.plans.model import WarehouseModel
from coverhouse.sources.storage import Warehouse
from tests.oracle import assert_same_rows, duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_lookups_and_calendar_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    m, con = WarehouseModel(spark, path), duck(path)
    assert_same_rows(ST.dim_date(m), con, ST.DIM_DATE_SQL)
    assert_same_rows(ST.star_region(m), con, ST.STAR_REGION_SQL)
    assert_same_rows(ST.star_policy_type(m), con, ST.STAR_POLICY_TYPE_SQL)
    assert_same_rows(ST.scd2_address(m).drop("address_sk"), con, ST.SCD2_ADDRESS_NO_KEY_SQL)
    assert_same_rows(ST.point_in_time_customer(m), con, ST.POINT_IN_TIME_CUSTOMER_SQL)


def test_lookup_keys_survive_reload(spark, sf_small):
    m = WarehouseModel(spark, sf_small)
    first = ST.star_region(m)
    # Keep only two codes as the "existing" table, then reload.
    existing = first.orderBy("region_sk").limit(2).checkpoint()
    again = ST.star_region(m, existing=existing)
    kept = {r.region_code: r.region_sk for r in existing.collect()}
    got = {r.region_code: r.region_sk for r in again.collect()}
    assert all(got[c] == k for c, k in kept.items())
    assert min(v for c, v in got.items() if c not in kept) > max(kept.values())
    assert len(set(got.values())) == len(got)


def _history_laws(df, key):
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy("version")
    checked = df.withColumn("_next", F.lead("effective_from").over(w))
    assert df.groupBy(key).agg(F.sum("is_current").alias("c")).where("c != 1").count() == 0
    assert checked.where(F.col("_next").isNotNull() & ~F.col("effective_to").eqNullSafe(F.col("_next"))).count() == 0


def test_star_histories_and_fact(spark, sf_small):
    m = WarehouseModel(spark, sf_small)
    sm = ST.StarModel(m)
    _history_laws(sm.addresses, "address_id")
    _history_laws(sm.customers, "customer_id")
    _history_laws(sm.policies, "policy_id")
    # every customer version's address key resolves
    assert sm.customers.join(sm.addresses, "address_sk", "left_anti").where("address_sk is not null").count() == 0
    fact, rejects = sm.fact_and_rejects()
    fact = fact.cache()
    total = m.feeds.payments.count()
    assert fact.count() + rejects.count() == total
    assert fact.select("fact_txn_sk").distinct().count() == fact.count()
    for dim, k in [(sm.policies, "policy_sk"), (sm.customers, "customer_sk")]:
        assert fact.join(dim.select(k), k, "left_anti").count() == 0
    # a resolved customer version is valid on the transaction date, or is the
    # key's earliest version for dates before it
    r = fact.join(sm.customers.select("customer_sk", "effective_from", "effective_to"), "customer_sk")
    d = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    bad = r.where(F.col("effective_to").isNotNull() & (d >= F.col("effective_to")))
    assert bad.count() == 0


def test_policy_links_customer_valid_on_its_start(spark, sf_small):
    m = WarehouseModel(spark, sf_small)
    sm = ST.StarModel(m)
    j = sm.policies.where("customer_sk is not null").join(
        sm.customers.select("customer_sk", F.col("effective_from").alias("cf"), F.col("effective_to").alias("ct")),
        "customer_sk")
    assert j.where((F.col("cf") > F.col("effective_from"))
                   | (F.col("ct").isNotNull() & (F.col("ct") <= F.col("effective_from")))).count() == 0


def test_star_report_totals_equal_fact(spark, sf_small):
    m = WarehouseModel(spark, sf_small)
    rep = ST.star_report(m).agg(F.sum("txn_count")).first()[0]
    assert rep == ST.star_fact(m).count()


def test_policy_history_reports_run(spark, sf_small):
    m = WarehouseModel(spark, sf_small)
    assert ST.premium_changes(m).where("changes <= 0").count() == 0
    assert ST.policy_status_history(m).where("transitions < policies").count() == 0
    active = ST.active_policies_by_month(m)
    assert active.where("active <= 0").count() == 0
    assert active.count() > 0


def test_published_star_joins_up_and_keeps_its_keys(spark, odd_dir, scratch):
    m = WarehouseModel(spark, odd_dir)
    wh = Warehouse(spark, f"{scratch}/wh")
    counts = ST.load_star(m, wh)
    assert counts["star_fact"] + counts["star_fact_rejects"] == m.feeds.payments.count()
    assert any(d.startswith("year=") for d in os.listdir(wh.current_path("star_fact").replace("file:", "")))
    keys = {"star_region": "region_sk", "star_policy_type": "policy_type_sk", "dim_address_scd": "address_sk",
            "dim_customer_scd": "customer_sk", "dim_policy_scd": "policy_sk"}
    before = {name: Counter(rows_of_spark(wh.read(name))) for name in keys}
    assert ST.load_star(m, wh) == counts
    assert {name: Counter(rows_of_spark(wh.read(name))) for name in keys} == before
    fact = wh.read("star_fact")
    for name, key in [*list(keys.items())[:2], *list(keys.items())[3:], ("dim_date", "date_key")]:
        assert fact.where(F.col(key).isNotNull()).join(wh.read(name), key, "left_anti").isEmpty()


def test_later_batches_extend_the_published_star(spark, sf_small, scratch):
    feed = spark.read.parquet(f"{sf_small}/customer_feed.parquet")
    batches = sorted(r.batch_ts for r in feed.select("batch_ts").distinct().collect())
    early = f"{scratch}/early"
    for name in ("policy_feed", "premium_txn"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{early}/{name}.parquet")
    feed.where(F.col("batch_ts") <= batches[len(batches) // 2]).write.parquet(f"{early}/customer_feed.parquet")
    wh = Warehouse(spark, f"{scratch}/wh")
    ST.load_star(WarehouseModel(spark, early), wh)
    old = {(r.customer_id, r.version): r.customer_sk for r in wh.read("dim_customer_scd").collect()}
    ST.load_star(WarehouseModel(spark, sf_small), wh)
    new = {(r.customer_id, r.version): r.customer_sk for r in wh.read("dim_customer_scd").collect()}
    assert len(new) > len(old) and {k: new[k] for k in old} == old
    assert len(set(new.values())) == len(new)
    with pytest.raises(ValueError, match="load all batches together"):
        ST.load_star(WarehouseModel(spark, early), wh)


def test_missing_star_keys_are_refused(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "region_sk long")
    ST.check_star_keys(rows, {"region_sk": spark.range(1, 3).withColumnRenamed("id", "region_sk")})
    with pytest.raises(ValueError, match="region_sk"):
        ST.check_star_keys(rows, {"region_sk": spark.range(1, 2).withColumnRenamed("id", "region_sk")})


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_policy_history_reports_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    m, con = WarehouseModel(spark, path), duck(path)
    assert_same_rows(ST.premium_changes(m), con, ST.PREMIUM_CHANGES_SQL, float_cols=(3,))
    assert_same_rows(ST.policy_status_history(m), con, ST.POLICY_STATUS_HISTORY_SQL)
    assert_same_rows(ST.active_policies_by_month(m), con, ST.ACTIVE_POLICIES_BY_MONTH_SQL)
    assert_same_rows(ST.lapse_rate_by_type(m), con, ST.LAPSE_RATE_BY_TYPE_SQL, float_cols=(4,))


def test_published_star_is_whole(spark, odd_dir):
    m = WarehouseModel(spark, odd_dir)
    got = {r.table_name: tuple(r)[1:] for r in ST.publish_star_schema(m).collect()}
    assert list(got) == ["dim_date", "star_region", "star_policy_type", "dim_address_scd", "dim_customer_scd",
                         "dim_policy_scd", "star_fact"]
    assert all(broken == 0 for _, _, broken in got.values())
    no_key = m.staged_customers.where("Customer_Id is null").count()
    assert got["dim_address_scd"][1] == got["dim_customer_scd"][1] == no_key > 0
    assert sum(got["star_fact"][:2]) == m.feeds.payments.count()
    assert got["dim_date"][0] == ST.dim_date(m).count()


def test_policy_versions_do_not_depend_on_how_customers_are_split(spark, sf_small, monkeypatch):
    m = WarehouseModel(spark, sf_small)
    customers = ST.scd2_customer_star(m).checkpoint()
    often = [r[0] for r in m.feeds.policies.groupBy("Customer_Id").count().orderBy(F.desc("count")).limit(2).collect()]

    def linked(hot):
        monkeypatch.setattr(ST, "hot_keys", lambda rows, key: hot)
        return Counter(map(tuple, ST.scd2_policy(m, customers=customers).select("policy_id", "version", "customer_sk").collect()))

    assert linked({}) == linked({c: 3 for c in often})


def test_report_does_not_number_instalments(spark, sf_small, monkeypatch):
    measures, numbered = ST.measures, []
    monkeypatch.setattr(ST, "measures", lambda t, rate, instalments=True: numbered.append(instalments) or measures(
        t, rate, instalments))
    ST.star_report(WarehouseModel(spark, sf_small))
    assert numbered == [False]
