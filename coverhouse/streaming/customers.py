"""Customer stream: land arriving files, then merge their batches into the type 2 dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverhouse.plans.dimensions import DIM_CUSTOMER_CURRENT, apply_customer_batches, customer_dimension
from coverhouse.plans.model import stage_customer_rows
from coverhouse.schemas import CUSTOMER_FEED_DDL, CUSTOMER_TRACKED
from coverhouse.session import scratch_dir
from coverhouse.sources.storage import Warehouse, path_exists, read_batches, write_batch_once
from coverhouse.streaming.payments import table_stream_path


CUSTOMER_LANDED = "customer_feed_landed"


def _apply_landed(warehouse: Warehouse) -> None:
    """Merge the landed rows that no earlier call has merged.

    Rows of an already merged batch are ignored if the same file and line was
    merged with it, and refused otherwise: their batch is closed.
    """
    meta = warehouse.meta(DIM_CUSTOMER_CURRENT) or {}
    last, merged = meta.get("last_batch"), meta.get("landed", -1)
    rows = read_batches(warehouse.spark, f"{warehouse.root}/{CUSTOMER_LANDED}")
    arrived = rows.where(F.col("batch") > merged)
    newest = arrived.agg(F.max("batch")).first()[0]
    if newest is None:
        return
    if last is not None:
        known = rows.where(F.col("batch") <= merged).select("source_file", "line_no").distinct()
        late = arrived.where(F.col("batch_ts") <= F.lit(last)).join(known, ["source_file", "line_no"], "left_anti")
        if not late.isEmpty():
            files = [r[0] for r in late.select("source_file").distinct().orderBy("source_file").limit(5).collect()]
            raise ValueError(f"rows of batches up to {last} arrived after these were merged, in {', '.join(map(str, files))}")
        arrived = arrived.where(F.col("batch_ts") > F.lit(last))
    apply_customer_batches(warehouse, stage_customer_rows(arrived.drop("batch")), {"landed": int(newest)})


def drain_customer_stream(spark: SparkSession, source: str, warehouse_root: str,
                          files_per_trigger: int = 1) -> DataFrame:
    """Merge the customer batches whose files have arrived into the dimension.

    Files are landed first, each once, and merged when all available ones are
    in, so a batch may be spread over any number of files and micro-batches.
    A restart continues from the checkpoint, and replays add no versions.
    """
    warehouse = Warehouse(spark, warehouse_root)
    landed = f"{warehouse.root}/{CUSTOMER_LANDED}"

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, landed, batch_id)

    src = (spark.readStream.schema(CUSTOMER_FEED_DDL).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(source))
    q = (src.writeStream.foreachBatch(land)
         .option("checkpointLocation", f"{warehouse_root.rstrip('/')}/_checkpoint_customers")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if path_exists(spark, landed):
        _apply_landed(warehouse)
    return customer_dimension(warehouse)


def run_stream_customer_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = drain_customer_stream(spark, table_stream_path(source_dir, "customer_feed"),
                                scratch_dir(spark, "stream-customers"))
    return dim.select("Customer_Id", "version", *CUSTOMER_TRACKED, "valid_from", "valid_to", "is_current")
