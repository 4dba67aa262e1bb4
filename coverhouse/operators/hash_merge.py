"""A stored table that takes deliveries by comparing row hashes.

The table is bucketed by its key, so a merge shuffles the delivery only, and of the
stored rows it reads no more than keys and hashes. New and changed rows are
appended; rows whose hash is the same cost nothing. A delivery that comes twice, or
again after it was interrupted, finds its rows stored and adds what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coverhouse.functions.hashing import row_fingerprint


class HashMergedTable:
    """The newest row of every key, kept under ``path``.

    ``name`` is what the session's catalogue calls the table, ``layout`` its columns as
    DDL. A table that is there already must have been made with the same ``buckets``;
    a good number gives each bucket what one task can sort.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, key: str, layout: str, buckets: int):
        self.spark, self.name, self.key = spark, name, key
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({layout}, row_hash STRING, load_no INT) USING parquet "
                  f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
        self.columns = spark.table(name).columns[:-2]

    def rows(self) -> DataFrame:
        """The current row of each key."""
        stored = self.spark.table(self.name)
        newest = stored.groupBy(self.key).agg(F.max_by(F.struct(*self.columns), "load_no").alias("row"))
        return newest.select("row.*")

    def compared(self, delivery: DataFrame) -> DataFrame:
        """The rows of a delivery with their hash and the hash stored for their key."""
        known = self.spark.table(self.name).groupBy(F.col(self.key).alias("known_key")).agg(
            F.max_by("row_hash", "load_no").alias("known_hash"))
        hashed = delivery.select(*self.columns, row_fingerprint(*self.columns).alias("row_hash"))
        return hashed.join(known, F.col(self.key) == F.col("known_key"), "left")

    def merge(self, delivery: DataFrame) -> dict[str, int]:
        """Take a delivery with one row for each of its keys, none of them null, and
        count its ``inserted``, ``changed`` and ``unchanged`` rows."""
        last = self.spark.table(self.name).agg(F.max("load_no")).first()[0] or 0
        is_new = F.col("known_hash").isNull()
        differs = F.col("row_hash") != F.col("known_hash")
        counts = Observation()
        seen = self.compared(delivery).observe(
            counts, F.count(F.when(is_new, 1)).alias("inserted"), F.count(F.when(differs, 1)).alias("changed"),
            F.count(F.when(~differs, 1)).alias("unchanged"))
        seen.where(is_new | differs).select(*self.columns, "row_hash", F.lit(last + 1).alias("load_no")).write.insertInto(self.name)
        return counts.get
