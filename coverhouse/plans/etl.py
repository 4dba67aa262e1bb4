"""The whole load from the three feeds to the fact, as one restartable job.

Steps run in order: land the raw feeds, stage them, build the dimensions,
then the fact. Every step reads only what earlier steps published and
publishes its own tables atomically (see ``sources.storage``) with the load
id in the snapshot's bookkeeping. A step whose tables already carry this
load id is skipped, so a load stopped at any point is restarted by running
it again with the same id: finished steps are not redone, unfinished ones
start over from durable inputs, and no row is doubled or lost. The first
failing step stops the load with its error.

A later load adds to what earlier ones landed: a line that is stored already is
not landed again, so folders may overlap or hold new files only. The tables
behind are built from all landed lines. ``plans.deliveries`` keeps a warehouse
up to date at a cost that follows the changes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coverhouse.operators.keys import keys_above
from coverhouse.plans.model import (
    WarehouseModel, customer_history, first_policy_rows, first_policy_types, numbered_addresses,
    numbered_regions, stage_customer_rows, stage_policy_rows, stage_transaction_rows, transaction_fact,
)
from coverhouse.plans.staging import landed
from coverhouse.session import scratch_dir
from coverhouse.sources.storage import Warehouse

REPORTED_TABLES = ["dim_customer", "dim_policy", "dim_policy_type", "dim_address", "dim_region",
                   "fact_policy_txn"]


@dataclass
class Step:
    name: str
    outputs: dict[str, Callable[[Warehouse], DataFrame]]
    # an empty result writes nothing, so the previous table stays in place
    skip_when_empty: bool = False


def _steps(m: WarehouseModel) -> list[Step]:
    def land(wh: Warehouse, feed: str) -> DataFrame:
        """The landed lines of earlier loads, with those that this folder adds."""
        delivered = landed(m, feed)
        if not wh.exists(f"raw_{feed}"):
            return delivered
        line = ["source_file", "line_no"]
        stored = wh.read(f"raw_{feed}")
        return stored.unionByName(delivered.join(stored.select(*line).distinct(), line, "left_anti"))

    def dim_customer(wh: Warehouse) -> DataFrame:
        history = customer_history(wh.read("stg_customers"))
        return keys_above(None, "customer_sk", history, ["valid_from", "Customer_Id", "version"])

    return [
        Step("land", {f"raw_{feed}": (lambda wh, f=feed: land(wh, f)) for feed in ("customer", "policy", "payment")}),
        Step("stage", {
            "stg_customers": lambda wh: stage_customer_rows(wh.read("raw_customer").drop("_pos")),
            "stg_policies": lambda wh: stage_policy_rows(wh.read("raw_policy").drop("_pos")),
            "stg_transactions": lambda wh: stage_transaction_rows(wh.read("raw_payment").drop("_pos")),
        }),
        Step("dim_customer", {"dim_customer": dim_customer}),
        Step("dim_policy", {"dim_policy": lambda wh: first_policy_rows(wh.read("stg_policies")),
                            "dim_policy_type": lambda wh: first_policy_types(wh.read("stg_policies"))},
             skip_when_empty=True),
        Step("dim_address", {"dim_address": lambda wh: numbered_addresses(wh.read("stg_customers"))}),
        Step("dim_region", {"dim_region": lambda wh: numbered_regions(wh.read("dim_address"))}),
        Step("fact", {"fact_policy_txn": lambda wh: transaction_fact(
            wh.read("stg_transactions"), wh.read("dim_policy"), wh.read("dim_customer"))},
             skip_when_empty=True),
    ]


LOAD_LOG = "load_log"


def next_load_id(wh: Warehouse, source_dir: str) -> str:
    """The id of an unfinished load of this folder, else a new one."""
    begun = wh.meta("raw_customer") or {}
    done = (wh.meta(LOAD_LOG) or {}).get("load_id")
    if begun.get("source") == source_dir and begun["load_id"] != done:
        return begun["load_id"]
    return uuid.uuid4().hex


def load_warehouse(spark: SparkSession, source_dir: str, root: str, load_id: str | None = None,
                   stop_after: str | None = None, log: Callable[[str], None] | None = None) -> DataFrame:
    """Run (or resume) the load of ``source_dir`` into the warehouse at ``root``.

    A load that was interrupted is taken up where it stopped; after a finished
    one, the folder is loaded again. Returns one row per reported table with
    its row count. ``stop_after`` ends the run after the named step, as an
    interruption would.
    """
    wh = Warehouse(spark, root)
    load_id = load_id or next_load_id(wh, source_dir)
    m = WarehouseModel(spark, source_dir)
    counts: dict[str, int] = {}
    for step in _steps(m):
        done = all((wh.meta(t) or {}).get("load_id") == load_id for t in step.outputs)
        if not done:
            for table, build in step.outputs.items():
                if (wh.meta(table) or {}).get("load_id") == load_id:
                    continue
                df = build(wh)
                if step.skip_when_empty and df.limit(1).count() == 0:
                    continue
                rows = wh.publish_counted(table, df, meta={"load_id": load_id, "source": source_dir})
                if log:
                    log(f"{step.name}: {table} {rows} rows")
        for table in step.outputs:
            counts[table] = int((wh.meta(table) or {}).get("rows", 0))
        if stop_after == step.name:
            break
    else:
        wh.publish_counted(LOAD_LOG, spark.createDataFrame([(load_id, source_dir)], "load_id string, source string"),
                           meta={"load_id": load_id})
    rows = [(t, counts[t]) for t in REPORTED_TABLES if t in counts]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def warehouse_load(m: WarehouseModel) -> DataFrame:
    """The whole load into a fresh warehouse below the checkpoint root."""
    return load_warehouse(m.spark, m.feeds.source_dir, scratch_dir(m.spark, "warehouse"))


def run_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_load(WarehouseModel(spark, source_dir))


