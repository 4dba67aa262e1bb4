"""Column functions: date layouts, fingerprint laws, text rules, null filling."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from coverhouse.functions import (
    date_text_class, fill_nulls_by_type, first_word, last_word, parse_date_text, region_code,
    row_fingerprint, title_case_canonical,
)


def test_date_layouts(spark):
    cases = [("2013-04-07", dt.date(2013, 4, 7)), ("4/7/2013", dt.date(2013, 4, 7)),
             ("12/25/2013", dt.date(2013, 12, 25)), ("07-Apr-2013", dt.date(2013, 4, 7)),
             ("31/02/2013", None), ("2013-13-01", None), ("2013-02-31", None), ("00/00/0000", None),
             ("19xx-01-01", None), ("unknown", None), ("TBD", None), ("", None), ("N/A", None),
             ("NULL", None), (None, None), ("2013-4-7", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_date_text("s")).collect()]
    assert got == [want for _, want in cases]
    classes = [r[0] for r in df.select(date_text_class("s")).collect()]
    assert classes[:4] == ["parsed"] * 4
    assert classes[4:11] == ["invalid"] * 7
    assert classes[11:15] == ["missing"] * 4


def test_fingerprint_laws(spark):
    rows = [("a", None), (None, "a"), ("", None), ("NULL", None), (None, None), ("a", None), ("a|", "b"),
            ("a", "|b")]
    df = spark.createDataFrame(rows, "x string, y string")
    h = [r[0] for r in df.select(row_fingerprint("x", "y")).collect()]
    assert all(len(v) == 64 and v == v.lower() for v in h)
    assert h[0] == h[5]
    assert len({h[0], h[1], h[2], h[3], h[4], h[6], h[7]}) == 7


def test_text_rules(spark):
    df = spark.createDataFrame([(" East ",), ("EAST",), ("East",), (None,), ("Ann  Lee Moe",), ("Solo",), ("   ",)],
                               "s string")
    r = df.select(region_code("s"), title_case_canonical("s"), first_word("s"), last_word("s")).collect()
    assert [x[0] for x in r[:4]] == ["EAST", "EAST", "EAST", None]
    assert [x[1] for x in r[:4]] == [False, False, True, None]
    assert (r[4][2], r[4][3]) == ("Ann", "Moe")
    assert (r[5][2], r[5][3]) == ("Solo", None)
    assert (r[6][2], r[6][3]) == (None, None)


def test_fill_by_type_keeps_cents(spark):
    df = spark.createDataFrame([(None, None, None, None), ("", dt.date(2013, 1, 2), Decimal("10.50"), 3)],
                               "t string, d date, m decimal(15,2), i int")
    got = [tuple(r) for r in fill_nulls_by_type(df).collect()]
    assert got[0] == ("N/A", dt.date(1900, 1, 1), Decimal("0.00"), 0)
    assert got[1] == ("", dt.date(2013, 1, 2), Decimal("10.50"), 3)
    assert fill_nulls_by_type(df).schema["m"].dataType.simpleString() == "decimal(15,2)"
