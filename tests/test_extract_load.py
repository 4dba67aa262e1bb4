"""Extract rows in the warehouse, and the rules that tables declare."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation

from coverhouse.operators.rules import Rule, broken_rows, count_violations, require
from coverhouse.plans import extract_load as X
from coverhouse.plans.model import WarehouseModel
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_extract_payments_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(X.extracts_to_warehouse(WarehouseModel(spark, path)), duck(path), X.EXTRACTS_TO_WAREHOUSE_SQL)


def test_one_customer_may_fill_many_tasks(spark):
    # Made-up rows: one customer alternates between two cities every third line.
    rows = spark.range(5000).selectExpr(
        "7 as Customer_ID", "cast(id div 1000 as int) as day", "'f' as file_name", "id as line_no",
        "cast(id div 3 % 2 as string) as City", *[f"cast(null as string) as {c}" for c in X.TRACKED if c != "City"])
    states = X.customer_states(rows)
    assert states.where("customer_version != line_no div 3 + 1 or opened != (line_no % 3 = 0)").count() == 0
    assert states.count() == 5000 and states.where("opened").count() == 1667


RULES = [Rule("id", "not_null"), Rule("code", "unique"), Rule("name", "max_length", 3)]


def test_rules_name_every_broken_row(spark):
    rows = spark.createDataFrame([(1, "a", "abc", 1), (None, "a", "abcd", 2), (3, "b", None, 3), (4, None, "äöü", 4),
                                  (5, None, "", 5)], "id int, code string, name string, line_no int")
    got = {r.column_name: (r.rule, r.rows_checked, r.violations) for r in count_violations(rows, RULES).collect()}
    assert got == {"id": ("not_null", 5, 1), "code": ("unique", 5, 1), "name": ("max_length", 5, 1)}
    broken = broken_rows(rows, RULES, ["line_no"]).collect()
    assert [(r.line_no, r.broken_rules) for r in broken] == [(2, ["not_null:id", "unique:code", "max_length:name"])]
    with pytest.raises(ValueError, match="unique:code by 1 rows"):
        require(rows, RULES)
    require(rows.where("line_no = 1"), RULES)


def test_rows_are_counted_while_the_broken_ones_are_written(spark):
    rows = spark.createDataFrame([(1, "a", "abc"), (None, "a", "abcd"), (3, None, None)], "id int, code string, name string")
    counts = Observation()
    assert broken_rows(rows, RULES, ["id"], counts).count() == 2
    assert counts.get == {"rows_checked": 3, "not_null:id": 1, "unique:code": 1, "max_length:name": 1}
