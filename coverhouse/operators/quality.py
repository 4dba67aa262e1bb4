"""Key and null checks that stand in for database constraints.

Parquet tables accept duplicate keys and nulls, so the warehouse checks them
after each load. Every check returns the offending keys with their row
counts, computed with one map-side-combined aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values carried by more than one row (a primary or unique key broken)."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def null_violations(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Per required column, the number of rows where it is null (only those > 0)."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in required])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows")) for c in required])).alias("v"))
    return stacked.select("v.*").where(F.col("rows") > 0)
