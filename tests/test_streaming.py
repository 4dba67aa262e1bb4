"""Streaming loads reach the same tables as the batch jobs, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from coverhouse.plans.model import WarehouseModel
from coverhouse.streaming import (
    drain_customer_stream,
    
)
from coverhouse.streaming import early_payments as E
from tests.oracle import assert_same_rows, duck, rows_of_spark


def _split_into_files(df, arrival_col, parts, folder):
    """Write ``df`` as ``parts`` files in file order (arrival, source file,
    line), oldest first, with increasing modification times so a file stream
    reads them in that order."""
    from pyspark.sql import Window
    os.makedirs(folder, exist_ok=True)
    order = Window.orderBy(arrival_col, "source_file", "line_no")
    bounds = df.select(F.ntile(parts).over(order).alias("_t"), "*")
    for i in range(1, parts + 1):
        part_dir = f"{folder}/_tmp_{i}"
        bounds.where(F.col("_t") == i).drop("_t").coalesce(1).write.parquet(part_dir)
        src = [f for f in os.listdir(part_dir) if f.endswith(".parquet")][0]
        target = f"{folder}/part_{i:03d}.parquet"
        os.rename(f"{part_dir}/{src}", target)
        os.utime(target, (1_600_000_000 + i * 100, 1_600_000_000 + i * 100))
    return f"{folder}/part_*.parquet"


def _same(a, b):
    from collections import Counter
    assert Counter(rows_of_spark(a)) == Counter(rows_of_spark(b))


def _batch_daily(spark, unique):
    from coverhouse.functions.dates import parse_date_text
    paid = parse_date_text("Actual_Premium_Paid_Dt")
    return (unique.where(paid.isNotNull()).groupBy(paid.alias("paid_date"))
            .agg(F.sum("Premium_Amt").cast("decimal(25,2)").alias("collected"), F.count(F.lit(1)).alias("payments")))


def test_customer_stream_equals_full_rebuild(spark, sf_small, scratch):
    m = WarehouseModel(spark, sf_small)
    feed = m.feeds.customers
    folder = f"{scratch}/src"
    # whole batches per file: split on batch_ts boundaries
    batches = [r[0] for r in feed.select("batch_ts").distinct().orderBy("batch_ts").collect()]
    cuts = [batches[0], batches[len(batches) // 3], batches[2 * len(batches) // 3], None]
    os.makedirs(folder, exist_ok=True)
    for i in range(3):
        part = feed.where(F.col("batch_ts") >= F.lit(cuts[i]))
        if cuts[i + 1] is not None:
            part = part.where(F.col("batch_ts") < F.lit(cuts[i + 1]))
        d = f"{folder}/_tmp_{i}"
        part.coalesce(1).write.parquet(d)
        f = [x for x in os.listdir(d) if x.endswith(".parquet")][0]
        os.rename(f"{d}/{f}", f"{folder}/part_{i}.parquet")
        os.utime(f"{folder}/part_{i}.parquet", (1_600_000_000 + i * 100,) * 2)
    dim = drain_customer_stream(spark, f"{folder}/part_*.parquet", f"{scratch}/wh")
    _same(dim.drop("customer_sk"), m.dim_customer)
    # the same batches delivered again add nothing
    import shutil
    shutil.copy(f"{folder}/part_1.parquet", f"{folder}/part_9.parquet")
    os.utime(f"{folder}/part_9.parquet", (1_600_009_000,) * 2)
    dim2 = drain_customer_stream(spark, f"{folder}/part_*.parquet", f"{scratch}/wh")
    _same(dim2.drop("customer_sk"), m.dim_customer)
    keys = dim2.select("customer_sk").distinct().count()
    assert keys == dim2.count()


def test_replayed_micro_batch_adds_nothing(spark, sf_small, scratch):
    from coverhouse.sources.storage import read_batches, write_batch_once
    df = WarehouseModel(spark, sf_small).feeds.payments.limit(20)
    base = f"{scratch}/out"
    assert write_batch_once(df, base, 0)
    assert not write_batch_once(df, base, 0)
    assert write_batch_once(df, base, 1)
    assert read_batches(spark, base).count() == 2 * df.count()


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_early_payments_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(E.run_stream_hold_early_payments(spark, path), duck(path), E.STREAM_HOLD_EARLY_PAYMENTS_SQL)


def test_early_payments_do_not_depend_on_order_and_restarts(spark, odd_dir, scratch):
    feeds = {feed: spark.read.parquet(f"{odd_dir}/{feed}.parquet") for feed in E.FEEDS}
    turn = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(3))
    for number, order in enumerate((["premium_txn", "policy_feed"], ["customer_feed", "premium_txn"], list(E.FEEDS))):
        for feed, rows in feeds.items():
            rows.where(turn == number).write.parquet(f"{scratch}/{feed}/{number}")
        for feed in order:  # each call goes on where the last one for the feed stopped
            E.drain_feed(spark, feed, f"{scratch}/{feed}/*/*.parquet", f"{scratch}/out", files_per_trigger=2)
    assert_same_rows(E.released_payments(spark, f"{scratch}/out"), duck(odd_dir), E.STREAM_HOLD_EARLY_PAYMENTS_SQL)
