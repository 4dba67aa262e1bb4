"""CSV export and typed read-back without loss.

Spark's CSV writer trims values and its reader turns a quoted empty field
into null by default. These helpers keep surrounding spaces, leading zeros,
empty strings and nulls apart: null is written as an empty unquoted field
and read back by a private null marker, while an empty string is written
quoted and read back as ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8",
}

#: A file with line breaks inside values is read by one task, so files stay small.
ROWS_PER_FILE = 250_000

READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "nullValue": "\u0000", "mode": "FAILFAST", "enforceSchema": "true",
    "timestampFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              mode: str = "errorifexists") -> None:
    """Write every row of ``df`` as CSV with a header; there is no row cap."""
    writer = df.write.mode(mode).options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV by position into ``schema``, failing on any value that does not fit."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
