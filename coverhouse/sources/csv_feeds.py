"""Reading feeds that are delivered as CSV files with headers of their own.

Files of one feed may order their columns differently, pad their names with
spaces, leave some out or add others. Files are therefore grouped by their
header, each group is read once by position, and its columns are then matched by
name with the feed's declared layout.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from coverhouse.functions.fill import add_missing_columns
from coverhouse.functions.text import null_tokens_to_null
from coverhouse.sources.csv_io import READ_OPTIONS

#: Headers read at a time. Only a file's first line is fetched, as for a schema.
READERS = 16


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """All CSV files below a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    files = []
    while found.hasNext():
        name = found.next().getPath().toString()
        if name.endswith(".csv"):
            files.append(name)
    return sorted(files)


def read_header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names in a file's first line, without the spaces around them."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
        path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path), "UTF-8"))
    try:
        return tuple(name.strip() for name in next(csv.reader([(lines.readLine() or "").removeprefix("\ufeff")]), []))
    finally:
        lines.close()


def read_csv_feed(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    """All rows of a feed's CSV files with the columns and types of ``layout``.

    A column that a file lacks is null there; one that the layout does not name is
    left out, and of two with one name the first counts. Cells that are empty or
    say N/A, NULL or nan are null. All other text is kept as it is, line breaks
    inside quotes included. A value that does not fit its type raises an error.
    """
    wanted = StructType.fromDDL(layout)
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    files = csv_files(spark, folder)
    with ThreadPoolExecutor(READERS) as readers:
        for file, header in zip(files, readers.map(lambda f: read_header(spark, f), files)):
            groups[header].append(file)
    groups.pop((), None)  # a file without a header has no rows
    out = spark.createDataFrame([], wanted)
    for header, members in groups.items():
        cells = StructType([StructField(f"c{i}", StringType()) for i in range(len(header))])
        rows = spark.read.schema(cells).options(**READ_OPTIONS).csv(members)
        known = [f for f in wanted if f.name in header]
        rows = rows.select(*[null_tokens_to_null(f"c{header.index(f.name)}").cast(f.dataType).alias(f.name) for f in known])
        out = out.unionByName(add_missing_columns(rows, {f.name: f.dataType.simpleString() for f in wanted}))
    return out
