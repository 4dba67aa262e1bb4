"""Deliveries merged by row hash leave the latest row of every policy."""

from __future__ import annotations

from collections import Counter

import pytest

from coverhouse.operators.hash_merge import HashMergedTable
from coverhouse.plans import policy_state as P
from coverhouse.plans.model import WarehouseModel
from tests.oracle import assert_same_rows, duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_merges_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(P.policy_merges_by_hash(WarehouseModel(spark, path)), duck(path), P.POLICY_MERGES_BY_HASH_SQL)


def test_repeated_merges_add_nothing_and_stored_rows_stay_in_place(spark, scratch):
    layout = "k string, a int, b string"
    table = HashMergedTable(spark, "merged_by_hash", f"{scratch}/t", "k", layout, 4)
    first = spark.createDataFrame([("x", 1, None), ("y", None, ""), ("z", 3, "c")], layout)
    second = spark.createDataFrame([("x", 1, None), ("y", None, None), ("w", 4, "d")], layout)
    assert table.merge(first) == {"inserted": 3, "changed": 0, "unchanged": 0}
    assert table.merge(second) == {"inserted": 1, "changed": 1, "unchanged": 1}
    assert table.merge(second) == {"inserted": 0, "changed": 0, "unchanged": 3}
    assert spark.table("merged_by_hash").count() == 5
    # The same files under another name, as a later session sees them.
    again = HashMergedTable(spark, "merged_again", f"{scratch}/t", "k", layout, 4)
    want = [("x", 1, None), ("y", None, None), ("z", 3, "c"), ("w", 4, "d")]
    assert Counter(rows_of_spark(again.rows())) == Counter(want)

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = again.compared(second)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1  # the delivery's
