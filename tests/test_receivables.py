"""Reversals, receivables, sums by address, and customer batches that come late."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coverhouse.plans import late_batches
from coverhouse.plans.model import WarehouseModel
from coverhouse.sources.ledger import Ledger
from tests.oracle import  rows_of_spark


def _matched_one_by_one(payments) -> Counter:
    """Let each reversal in turn search all payments."""
    rows = sorted(payments, key=lambda r: (r.received_ts, r.source_file, r.line_no))
    taken, out = set(), Counter()
    for r in rows:
        if r.Premium_Amt is None or r.Premium_Amt >= 0:
            continue
        dates = (r.Next_Premium_Dt, r.Actual_Premium_Paid_Dt)
        found = next((i for i, p in enumerate(rows) if i not in taken and None not in dates and p.Premium_Amt == -r.Premium_Amt
                      and (p.Policy_Id, p.Next_Premium_Dt, p.Actual_Premium_Paid_Dt) == (r.Policy_Id, *dates)
                      and p.received_ts < r.received_ts), None)
        taken.add(found)
        p = rows[found] if found is not None else None
        out[(r.source_file, r.line_no, p and p.source_file, p and p.line_no)] += 1
    return out


def test_late_batches_end_like_batches_in_order(spark, odd_dir, scratch):
    m = WarehouseModel(spark, odd_dir)
    feed, ledger = m.feeds.customers, Ledger(spark, f"{scratch}/history")
    turn = F.pmod(F.xxhash64("batch_ts"), F.lit(3))
    for number in (2, 0, 1):
        late_batches.apply_customer_batches(ledger, feed.where(turn == number))
    assert Counter(rows_of_spark(late_batches.stored_history(ledger))) == Counter(rows_of_spark(m.dim_customer))
    late_batches.apply_customer_batches(ledger, feed.where(turn == 0))
    assert ledger.version() == 3
