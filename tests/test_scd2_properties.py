"""The type 2 kernel against a row-by-row reference on random histories."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from coverhouse.operators.scd2 import scd2_history


def reference(rows):
    """Apply rows one at a time, as a loop would: (key, batch, pos, a, b) sorted."""
    out, current = [], {}
    for key, batch, pos, a, b in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        state = current.get(key)
        if state is None or state["attrs"] != (a, b):
            if state is not None:
                state["valid_to"] = batch
            state = {"key": key, "version": (state["version"] + 1) if state else 1, "attrs": (a, b),
                     "valid_from": batch, "valid_to": None}
            out.append(state)
            current[key] = state
    return sorted((s["key"], s["version"], *s["attrs"], s["valid_from"], s["valid_to"],
                   1 if s["valid_to"] is None else 0) for s in out)


value = st.sampled_from([None, "x", "y", ""])
row = st.tuples(st.integers(1, 4), st.integers(0, 3), value, value)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=30))
def test_kernel_matches_row_by_row_reference(spark, items):
    base = dt.datetime(2012, 1, 2)
    rows = [(k, base + dt.timedelta(days=7 * b), i, a, c) for i, (k, b, a, c) in enumerate(items)]
    df = spark.createDataFrame(rows, "k long, batch timestamp, pos long, a string, b string")
    for parts in (1, 3):
        got = scd2_history(df.repartition(parts), "k", "batch", ["pos"], ["a", "b"])
        assert sorted(tuple(r) for r in got.collect()) == reference(rows)


def test_seeded_continuation_matches_one_pass(spark):
    base = dt.datetime(2012, 1, 2)
    rows = [(1, base, 1, "x"), (1, base + dt.timedelta(days=7), 2, "y"), (2, base, 3, "x"),
            (1, base + dt.timedelta(days=14), 4, "y"), (2, base + dt.timedelta(days=14), 5, "z"),
            (1, base + dt.timedelta(days=14), 6, "x"), (3, base + dt.timedelta(days=21), 7, None)]
    df = spark.createDataFrame(rows, "k long, batch timestamp, pos long, a string")
    full = sorted(tuple(r) for r in scd2_history(df, "k", "batch", ["pos"], ["a"]).collect())
    cut = base + dt.timedelta(days=7)
    first = scd2_history(df.where(df.batch <= cut), "k", "batch", ["pos"], ["a"])
    seed = first.where("is_current = 1").withColumn("batch", first.valid_from)
    cont = scd2_history(df.where(df.batch > cut), "k", "batch", ["pos"], ["a"], seed=seed)
    closed = first.where("is_current = 0")
    merged = sorted(tuple(r) for r in closed.unionByName(cont).collect())
    assert merged == full
