"""The standing reports agree with their reference SQL on the feed tables."""

from __future__ import annotations

import pytest

from coverhouse.plans import reports as R
from coverhouse.plans.model import WarehouseModel
from tests.oracle import assert_same_rows, duck

CASES = [
    (R.policy_type_changes_by_policy, R.POLICY_TYPE_CHANGES_BY_POLICY_SQL),
    (R.policy_type_transition_matrix, R.POLICY_TYPE_TRANSITION_MATRIX_SQL),
    (R.latest_policy_per_customer, R.LATEST_POLICY_PER_CUSTOMER_SQL),
    (R.total_by_customer, R.TOTAL_BY_CUSTOMER_SQL),
    (R.total_by_customer_region, R.TOTAL_BY_CUSTOMER_REGION_SQL),
    (R.total_by_customer_per_policy, R.TOTAL_BY_CUSTOMER_PER_POLICY_SQL),
    (R.total_region_term_year, R.TOTAL_REGION_TERM_YEAR_SQL),
    (R.marital_status_changes, R.MARITAL_STATUS_CHANGES_SQL),
    (R.customer_mix_rollup, R.CUSTOMER_MIX_ROLLUP_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_report_matches_sql(spark, request, folder, build, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(build(WarehouseModel(spark, path)), duck(path), sql)


def test_enriched_current_keeps_fact_rows(spark, sf_small):
    m = WarehouseModel(spark, sf_small)
    assert R.enriched_transactions_current(m).count() == m.feeds.payments.count()
