"""The latest state of every policy, merged from deliveries by row hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverhouse.functions.dates import parse_date_text
from coverhouse.operators.hash_merge import HashMergedTable
from coverhouse.plans.deliveries import CUTS, POLICY_LAYOUT
from coverhouse.plans.model import FILE_ORDER, WarehouseModel, from_folder
from coverhouse.plans.sql_common import parse_date_sql, with_ctes
from coverhouse.schemas import POLICY_BUSINESS
from coverhouse.session import scratch_dir


def latest_policies(policies: DataFrame) -> DataFrame:
    """The last row of each policy in file order, with its dates parsed."""
    dated = policies.where("Policy_Id is not null").withColumns(
        {c: parse_date_text(c) for c in ("Policy_Start_Dt", "Policy_End_Dt")})
    last = dated.groupBy("Policy_Id").agg(F.max_by(F.struct(*POLICY_BUSINESS), F.struct(*FILE_ORDER)).alias("row"))
    return last.select("row.*")


def policy_merges_by_hash(m: WarehouseModel, cuts: tuple[str, ...] = CUTS) -> DataFrame:
    """Merge the policy feed in deliveries that end at ``cuts``, the last one with the
    rest, and count what each inserts, changes and leaves as it is."""
    folder = scratch_dir(m.spark, "policy-state")
    name = folder.rpartition("/")[2].replace("-", "_")
    buckets = int(m.spark.conf.get("spark.sql.shuffle.partitions"))
    table = HashMergedTable(m.spark, name, folder, "Policy_Id", POLICY_LAYOUT, buckets)
    counts = []
    for number, (start, end) in enumerate(zip((None, *cuts), (*cuts, None)), 1):
        feed = m.feeds.policies
        if start:
            feed = feed.where(F.col("batch_ts") >= F.lit(start).cast("timestamp"))
        if end:
            feed = feed.where(F.col("batch_ts") < F.lit(end).cast("timestamp"))
        found = table.merge(latest_policies(feed))
        counts.append((number, found["inserted"], found["changed"], found["unchanged"]))
    return m.spark.createDataFrame(counts, "load_no int, inserted long, changed long, unchanged long")


run_policy_merges_by_hash = from_folder(policy_merges_by_hash)

_LOAD = " ".join(f"WHEN batch_ts < TIMESTAMPTZ '{end}' THEN {number}" for number, end in enumerate(CUTS, 1))
_ROW = ", ".join(f"{c} := {parse_date_sql(c) if c in ('Policy_Start_Dt', 'Policy_End_Dt') else c}" for c in POLICY_BUSINESS)
POLICY_MERGES_BY_HASH_SQL = with_ctes(f"""
delivered AS (
  SELECT Policy_Id, struct_pack({_ROW}) AS state, CASE {_LOAD} ELSE {len(CUTS) + 1} END AS load_no, batch_ts, source_file, line_no
  FROM policy_feed WHERE Policy_Id IS NOT NULL),
latest AS (
  SELECT load_no, Policy_Id, state FROM delivered
  QUALIFY row_number() OVER (PARTITION BY load_no, Policy_Id ORDER BY batch_ts DESC, source_file DESC, line_no DESC) = 1),
compared AS (
  SELECT load_no, state, lag(state) OVER w AS before, row_number() OVER w AS turn FROM latest
  WINDOW w AS (PARTITION BY Policy_Id ORDER BY load_no))""", body="""
SELECT load_no, count(*) FILTER (WHERE turn = 1) AS inserted,
       count(*) FILTER (WHERE turn > 1 AND state IS DISTINCT FROM before) AS changed,
       count(*) FILTER (WHERE turn > 1 AND state IS NOT DISTINCT FROM before) AS unchanged
FROM compared GROUP BY load_no""")
