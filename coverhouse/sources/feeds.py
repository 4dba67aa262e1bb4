"""Readers for the raw feeds and their file-order position.

Feeds are stored as Parquet tables named after the feed in one folder. File
order is (batch instant, source file, line number); it is kept as a struct
column so that ordering, min and max all follow it without a global sort.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding spaces from column names (values are untouched)."""
    return df.toDF(*[c.strip() for c in df.columns])


def file_position(batch_col: str = "batch_ts") -> Column:
    """The stored file-order position of a feed row."""
    return F.struct(F.col(batch_col).alias("batch"), F.col("source_file"), F.col("line_no"))


@dataclass
class Feeds:
    """The raw inputs of one warehouse load, read lazily from a folder."""

    spark: SparkSession
    source_dir: str
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = trim_column_names(
                self.spark.read.parquet(f"{self.source_dir.rstrip('/')}/{name}.parquet"))
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customer_feed")

    @property
    def policies(self) -> DataFrame:
        return self.table("policy_feed")

    @property
    def payments(self) -> DataFrame:
        return self.table("premium_txn")

    @property
    def extract_lines(self) -> DataFrame:
        return self.table("extract_lines")
