"""Number the rows of each group in order, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverhouse.session import checkpoint_root


def place_in_group(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place`` (0, 1, ... by ``order``) and ``of`` (rows in the group).

    The rows are range-partitioned, so a group may fill many tasks. Each task
    numbers its own part, and a small table with one row per task and group
    tells where that part begins. Nulls come first and form one group. Rows that
    tie in ``order`` are numbered in any order, which a written copy then fixes.
    """
    checkpoint_root(rows.sparkSession)
    task = F.spark_partition_id()
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = (rows.repartitionByRange(spread, group, *order).sortWithinPartitions(group, *order)
            .withColumn("_task", task).withColumn("_row", F.monotonically_increasing_id())).checkpoint()
    parts = laid.groupBy("_task", group).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    parts = parts.select(
        F.col("_task").alias("_in"), F.col(group).alias("_of_group"), "_first", F.sum("_n").over(whole).alias("of"),
        F.coalesce(F.sum("_n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    met = (F.col("_task") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_of_group"))
    return laid.join(parts, met).select(
        *rows.columns, (F.col("_row") - F.col("_first") + F.col("_before")).alias("place"), "of")
