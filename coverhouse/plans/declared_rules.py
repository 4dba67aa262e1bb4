"""Check the rows offered to the warehouse against the rules that its tables declare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from coverhouse.functions.text import region_code
from coverhouse.operators.rules import Rule, broken_rows, require
from coverhouse.plans.cleaning import clean_daily_extract
from coverhouse.plans.model import WarehouseModel, from_folder
from coverhouse.plans.star import StarModel
from coverhouse.schemas import MASTER_TEXT_LIMITS
from coverhouse.session import scratch_dir
from coverhouse.sources.storage import Warehouse

RULES = {
    "dim_customer_scd": [Rule("customer_id", "not_null")],
    "dim_policy_scd": [Rule("policy_id", "not_null")],
    "star_fact": [Rule(c, "not_null") for c in ("policy_sk", "customer_sk", "date_key")],
    "star_region": [Rule("region_code", "unique")],
    "star_policy_type": [Rule("policy_type_code", "unique")],
    "master": [Rule(c, "max_length", n) for c, n in MASTER_TEXT_LIMITS],
}
#: What puts the rows of each table in order.
POSITION = {"star_region": ["Region"], "star_policy_type": ["Policy_Type"], "master": ["file_name", "line_no"]}


def offered_rows(m: WarehouseModel) -> dict[str, DataFrame]:
    """The rows that a load offers to each table, before any is rejected."""
    def codes(rows: DataFrame, column: str, code: str) -> DataFrame:
        return rows.select(column).where(F.col(column).isNotNull()).distinct().withColumn(code, region_code(column))

    return {"dim_customer_scd": m.staged_customers.withColumnRenamed("Customer_Id", "customer_id"),
            "dim_policy_scd": m.staged_policies.withColumnRenamed("Policy_Id", "policy_id"),
            "star_fact": StarModel(m).resolved(),
            "star_region": codes(m.feeds.customers, "Region", "region_code"),
            "star_policy_type": codes(m.feeds.policies, "Policy_Type", "policy_type_code"),
            "master": clean_daily_extract(m)}


def check_rules(offered: dict[str, DataFrame], quarantine: Warehouse | None) -> DataFrame:
    """Count the violations of every rule: ``table_name``, ``column_name``, ``rule``,
    ``rows_checked`` and ``violations``.

    Broken rows go to ``<table>_broken`` in ``quarantine``, each with the rules that
    it breaks. Without a quarantine, the first table with a broken rule is an error.
    """
    found = []
    for table, rules in RULES.items():
        if quarantine is None:
            counts = require(offered[table], rules)
        else:  # the rows are counted while the broken ones are written
            order, seen = POSITION.get(table, ["source_file", "line_no"]), Observation()
            quarantine.publish(f"{table}_broken", broken_rows(offered[table], rules, order, seen))
            counts = [(r.column, r.kind, seen.get["rows_checked"], seen.get[r.name()]) for r in rules]
        found += [(table, *c) for c in counts]
    return next(iter(offered.values())).sparkSession.createDataFrame(
        found, "table_name string, column_name string, rule string, rows_checked bigint, violations bigint")


def check_declared_rules(m: WarehouseModel) -> DataFrame:
    """Check everything that the feeds offer, with a quarantine below the checkpoint root."""
    return check_rules(offered_rows(m), Warehouse(m.spark, scratch_dir(m.spark, "quarantine")))


run_check_declared_rules = from_folder(check_declared_rules)
