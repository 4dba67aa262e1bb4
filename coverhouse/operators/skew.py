"""Lookups that stay balanced when a few keys hold a large share of the rows.

A fleet customer may own a third of all payments. Hash-partitioning the
payments by customer would send all of that customer's rows to one task.
A key is hot if it has more than half the rows of an even task. Its rows are
split into parts of that size, and its lookup rows are copied once to each
part. There are at most twice as many such keys as tasks, so their list is
small enough to collect and to broadcast at any data size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def part_rows(df: DataFrame, total: int) -> float:
    """Rows that a part of a hot key may have: half of what an even task reads."""
    return max(1.0, total / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) / 2)


def hot_keys(df: DataFrame, key: str) -> dict:
    """The hot values of a key, null included, and the parts to split each into."""
    size = part_rows(df, df.count())
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > size)
    return {r[0]: math.ceil(r[1] / size) for r in counts.collect()}


def salted_lookup(facts: DataFrame, lookup: DataFrame, key: str, salt_from: Sequence[str] | None = None,
                  how: str = "left", hot: dict | None = None) -> DataFrame:
    """Join ``lookup`` (any number of rows per key) to ``facts`` on ``key``.

    ``hot`` is the result of ``hot_keys``, which is called without it; with no hot
    key this is a plain join. A row's part only decides which task joins it: its
    key's lookup rows are in every part. The part is a hash of the columns
    ``salt_from``, by default the row's position in its source file or else all its
    columns, so a task that is run again deals its rows the same way.
    """
    hot = hot_keys(facts.select(key), key) if hot is None else hot
    if not hot:
        return facts.join(lookup, key, how)
    position = [c for c in ("source_file", "line_no") if c in facts.columns]
    salt_from = salt_from or (position if len(position) == 2 else facts.columns)
    listed = F.broadcast(facts.sparkSession.createDataFrame(list(hot.items()), StructType(
        [StructField("_hot", facts.schema[key].dataType), StructField("_parts", IntegerType())])))

    def with_parts(rows: DataFrame, met: Column, salt: Column) -> DataFrame:
        return rows.join(listed, met, "left").withColumn("_salt", salt).drop("_hot", "_parts")

    parts = F.coalesce("_parts", F.lit(1))
    f = with_parts(facts, F.col(key).eqNullSafe(F.col("_hot")), F.pmod(F.xxhash64(*salt_from), parts).cast("int"))
    lk = with_parts(lookup, F.col(key) == F.col("_hot"), F.explode(F.sequence(F.lit(0), parts - 1)))
    return f.join(lk, [key, "_salt"], how).drop("_salt")
