"""The point-in-time join against a search through all versions."""

from __future__ import annotations

import datetime
import random

import pytest

from coverhouse.operators.asof import as_of_join

DAY = datetime.date(2013, 1, 1)


@pytest.mark.parametrize("extend_first", [True, False])
@pytest.mark.parametrize("hot", [None, {}, {1: 5, None: 3}])
def test_every_fact_finds_its_version(spark, extend_first, hot):
    # Made-up histories: key 1 has most facts and versions, key 2 ends, key 3 has a zero-length
    # version, key 4 only such ones, key 5 none.
    chance = random.Random(11)

    def day(n):
        return None if n is None else DAY + datetime.timedelta(n)

    cuts = {1: [0, *sorted(chance.sample(range(1, 900), 60)), None], 2: [10, 400, 500], 3: [5, 5, 70, None], 4: [8, 8]}
    versions = [(k, f"{k}.{i}", day(a), day(b)) for k, c in cuts.items() for i, (a, b) in enumerate(zip(c, c[1:]))]
    versions.append((None, "none", day(0), None))
    facts = [(i, chance.choice([1, 1, 1, 1, 2, 3, 4, 5, None]), day(chance.choice([None, *range(-20, 950)])), "x")
             for i in range(1500)] + [(i, 2, day(400), "x") for i in range(3)]
    got = as_of_join(spark.createDataFrame(facts, "id int, k int, at date, name string"),
                     spark.createDataFrame(versions, "key int, name string, since date, until date"),
                     "k", "key", "at", "since", "until", ["name"], extend_first, hot=hot)
    assert got.columns == ["id", "k", "at", "name", "_v_name"]

    def find(key, at):
        mine = [v for v in versions if v[0] == key and key is not None and v[2] != v[3]]
        if at is None or not mine:
            return None
        if extend_first and at < mine[0][2]:
            return mine[0][1]
        return next((v[1] for v in mine if v[2] <= at and (v[3] is None or at < v[3])), None)

    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((*f, find(f[1], f[2]))) for f in facts)


def test_columns_that_nobody_reads_stay_out_of_the_join(spark, scratch):
    spark.sql("select 'f' as source_file, id as line_no, id % 3 as k, date'2013-01-05' as at, 'long text' as note "
              "from range(9)").write.parquet(f"{scratch}/facts")
    versions = spark.sql("select id as key, date'2013-01-01' as since, cast(null as date) as until, id as v from range(3)")
    got = as_of_join(spark.read.parquet(f"{scratch}/facts"), versions, "k", "key", "at", "since", "until", ["v"],
                     hot={0: 2}).select("k", "_v_v")
    assert "note" not in got._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]
    assert sorted(map(tuple, got.collect())) == [(k, k) for k in (0, 1, 2) for _ in range(3)]
