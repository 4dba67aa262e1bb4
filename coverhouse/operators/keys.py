"""Dense numbering and surrogate keys at scale.

A global ``row_number()`` runs in one task. ``dense_ids`` instead
range-partitions on the order, numbers rows locally, and adds each
partition's offset, taken from a table with one row per partition (a
proven size bound, so it is broadcast). The numbered rows are checkpointed
so that a lost executor cannot renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverhouse.session import checkpoint_root


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def dense_ids(df: DataFrame, order: Sequence[str | Column], out_col: str,
              start: int | Column = 1, num_partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order``.

    Ties get consecutive numbers in an arbitrary order, so ``order`` should be
    total unless tied rows are interchangeable.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    part = F.spark_partition_id().cast("long")
    ranged = (df.repartitionByRange(num_partitions, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", part)
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(part, 33)))
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, (start_col + F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_local", "_offset"))


def unique_ids(df: DataFrame, out_col: str, existing: DataFrame | None = None,
               match: Sequence[str] = ()) -> DataFrame:
    """Give every row a unique positive 64-bit id, without a shuffle.

    The rows are checkpointed first, so each partition reads the same
    materialized rows in the same order whenever it is recomputed and the
    ids never change. Ids are unique but not dense; use ``dense_ids`` when
    the numbering must follow an order.

    Rows that agree with a row of ``existing`` on the ``match`` columns take
    its id; the others get ids above all of its ids.
    """
    checkpoint_root(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    top = 0 if existing is None else existing.agg(F.max(out_col)).first()[0] or 0
    numbered = fixed.withColumn(out_col, F.monotonically_increasing_id() + 1 + top)
    if existing is None:
        return numbered
    kept = existing.select(*match, F.col(out_col).alias("_kept"))
    return (numbered.join(kept, list(match), "left")
            .withColumn(out_col, F.coalesce("_kept", out_col)).drop("_kept"))


def keys_above(existing: DataFrame | None, key_col: str, new_rows: DataFrame,
               order: Sequence[str | Column]) -> DataFrame:
    """Give ``new_rows`` keys above the largest key in ``existing``.

    Old keys never move; new rows are numbered in ``order`` starting at
    max(existing key) + 1, or 1 for an empty or missing table.
    """
    if existing is None:
        start = 1
    else:
        top = existing.agg(F.max(key_col).alias("m")).first()["m"]
        start = (top or 0) + 1
    return dense_ids(new_rows, order, key_col, start=start)
