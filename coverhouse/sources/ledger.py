"""Tables made of folders that loads add to, switched all at once.

Each table is a list of Parquet folders. The ledger is a small file that names
the folders of every table after a load. A load writes new folders only and ends
by writing the next ledger, so readers see all of its tables change together or
none, earlier states stay readable, and nothing is deleted or overwritten.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverhouse.sources.storage import list_paths, read_notes, write_batch_once, write_notes


class Ledger:
    """The tables under a root folder as of their newest finished load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version(self) -> int:
        """Number of finished loads."""
        names = list_paths(self.spark, f"{self.root}/_ledger/v*.json")
        return max((int(re.search(r"/v(\d+)\.json$", n)[1]) for n in names), default=0)

    def notes(self) -> dict:
        """What the newest load has noted: folders by table, and its own marks."""
        version = self.version()
        return read_notes(self.spark, f"{self.root}/_ledger/v{version:06d}.json") if version else {}

    def write(self, table: str, df: DataFrame, load: str, partition_by: tuple[str, ...] = ()) -> str:
        """Write a table's new rows in the unfinished load ``load`` and return their folder.

        If this load was interrupted after it had written them, they are not
        written again.
        """
        batch = f"{self.version() + 1}-{load}"
        write_batch_once(df, f"{self.root}/{table}", batch, partition_by)
        return list_paths(self.spark, f"{self.root}/{table}/batch={batch}/attempt=*/_SUCCESS")[0].removesuffix("/_SUCCESS")

    def finish(self, notes: dict) -> None:
        """Make a load's folders the current ones. Fails if another load was faster."""
        write_notes(self.spark, f"{self.root}/_ledger/v{self.version() + 1:06d}.json", notes)

    def read(self, folders: list[str], schema: str) -> DataFrame:
        """The rows of some folders of one table, none for no folders."""
        if not folders:
            return self.spark.createDataFrame([], schema)
        inside = re.match(r".*/attempt=[^/]+", folders[0])[0].rpartition("/batch=")[0]
        named = StructType.fromDDL(schema).names
        return self.spark.read.schema(schema).option("basePath", inside).parquet(*folders).select(*named)
