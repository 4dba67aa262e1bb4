"""Plan shape: no Python UDFs, no cartesian products, no single-partition
windows over growing data, and column pruning at the scan."""

from __future__ import annotations

import pytest

from coverhouse.plans import dimensions as D
from coverhouse.plans import payments as P
from coverhouse.plans import reports as R
from coverhouse.plans import staging as S
from coverhouse.plans import star as ST
from coverhouse.plans.model import WarehouseModel

def resolved_payments(m):
    """The joins behind the star fact, which itself is read back from storage."""
    return ST.StarModel(m).resolved()


BUILDS = [R.policy_type_changes, R.policy_type_changes_by_policy, R.total_by_customer, R.total_auto,
          R.total_region_term_year, R.marital_status_changes, R.enriched_transactions, D.scd2_customer,
          D.fact_policy_txn, D.customer_changes_per_batch, D.region_moves, P.payment_measures,
          P.late_payment_summary, P.running_premium_by_policy, S.stage_customers, S.load_audit_counts,
          ST.point_in_time_customer, resolved_payments, ST.active_policies_by_month, P.top_customers_by_premium]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _global_windows(plan: str) -> int:
    """Window operators with an order but no partition spec.

    A window prints its expressions, then its partition and order lists,
    leaving out empty ones; two groups ending in an ordering mean there is
    no partition spec.
    """
    found = 0
    for line in plan.split("\n"):
        if "Window [" not in line or "WindowGroupLimit" in line:
            continue
        rest = line[line.index("Window [") + len("Window "):]
        groups, depth, start = [], 0, 0
        for i, ch in enumerate(rest):
            if ch in "[(":
                if depth == 0:
                    start = i
                depth += 1
            elif ch in "])":
                depth -= 1
                if depth == 0:
                    groups.append(rest[start:i + 1])
        if len(groups) == 2 and (" ASC" in groups[1] or " DESC" in groups[1]):
            found += 1
    return found


# Global windows allowed because their input is bounded: the rank table of
# the top-k report has at most k rows, and the keys of the policy types are
# numbered by a table with one row per partition.
BOUNDED_GLOBAL_WINDOWS = {"top_customers_by_premium": 1, "active_policies_by_month": 2}


@pytest.mark.parametrize("build", BUILDS, ids=[b.__name__ for b in BUILDS])
def test_plan_shape(spark, sf_small, build):
    plan = _plan(build(WarehouseModel(spark, sf_small)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # a window without a partition spec runs in one task
    assert _global_windows(plan) == BOUNDED_GLOBAL_WINDOWS.get(build.__name__, 0)


def test_scan_prunes_columns(spark, sf_small):
    plan = _plan(R.total_auto(WarehouseModel(spark, sf_small)))
    scan = [l for l in plan.split("\n") if "premium_txn" in l and "ReadSchema" in l][0]
    assert "ReadSchema: struct<Policy_Id:string,Total_Policy_Amt:decimal(18,2)>" in scan


def test_top_n_is_limited_before_the_shuffle(spark, sf_small):
    plan = _plan(R.policy_type_changes(WarehouseModel(spark, sf_small)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_customer_is_salted_in_the_fact(spark, sf_small):
    m = WarehouseModel(spark, sf_small)
    assert 9000017 in m.hot_keys["Customer_Id"]
    plan = _plan(m.fact)
    assert "_salt" in plan


def test_salted_lookup_equals_plain_join(spark):
    from collections import Counter
    from coverhouse.operators.skew import salted_lookup
    # made-up rows: key 1 is hot, key 2 cold, key 3 has no lookup row, null never matches
    facts = spark.createDataFrame([(1, i) for i in range(200)] + [(2, 0), (3, 0), (None, 0)] + [(1, 5)] * 50,
                                  "k int, v int")
    lookup = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, name string")
    got = Counter(tuple(r) for r in salted_lookup(facts, lookup, "k", hot={1: 7, None: 2}).collect())
    want = Counter(tuple(r) for r in facts.join(lookup, "k", "left").collect())
    assert got == want


def test_hot_keys_follow_the_rows_of_a_task(spark):
    from coverhouse.operators.skew import hot_keys, salted_lookup
    # made-up rows: key 0 has a third of them, key 1 one part in a hundred, null one in ten
    rows = spark.range(30_000).selectExpr(
        "case when id % 3 = 0 then 0 when id % 10 = 1 then null when id % 100 = 2 then 1 else id end as k", "id as v")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(rows, "k")
    assert hot[0] == -(-2 * tasks // 3) and None in hot and 1 not in hot
    spark.conf.set("spark.sql.shuffle.partitions", 100 * tasks)  # smaller tasks make more keys hot
    try:
        assert 1 in hot_keys(rows, "k")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    even = rows.where("k > 1")
    assert hot_keys(even, "k") == {}
    assert "_salt" not in salted_lookup(even, even.select("k"), "k")._jdf.queryExecution().toString()
