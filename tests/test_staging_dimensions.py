"""Staging, audits, dimensions and history questions agree with their reference SQL."""

from __future__ import annotations

import pytest

from coverhouse.plans import dimensions as D
from coverhouse.plans import staging as S
from coverhouse.plans.model import WarehouseModel
from tests.oracle import assert_same_rows, duck

CASES = [
    (S.land_raw_feeds, S.LAND_RAW_FEEDS_SQL),
    (S.stage_customers, S.STAGE_CUSTOMERS_SQL),
    (S.stage_policies, S.STAGE_POLICIES_SQL),
    (S.stage_transactions, S.STAGE_TRANSACTIONS_SQL),
    (S.date_parse_audit, S.DATE_PARSE_AUDIT_SQL),
    (S.invalid_date_quarantine, S.INVALID_DATE_QUARANTINE_SQL),
    (S.null_key_rejects, S.NULL_KEY_REJECTS_SQL),
    (S.load_audit_counts, S.LOAD_AUDIT_COUNTS_SQL),
    (S.duplicate_transactions, S.DUPLICATE_TRANSACTIONS_SQL),
    (S.region_spelling_variants, S.REGION_SPELLING_VARIANTS_SQL),
    (S.audit_columns, S.AUDIT_COLUMNS_SQL),
    (S.policy_type_conflicts, S.POLICY_TYPE_CONFLICTS_SQL),
    (S.conflicting_policy_rows, S.CONFLICTING_POLICY_ROWS_SQL),
    (S.preview_table, S.PREVIEW_TABLE_SQL),
    (S.row_hash, S.ROW_HASH_SQL),
    (D.surrogate_keys, D.SURROGATE_KEYS_SQL),
    (D.scd2_customer, D.SCD2_CUSTOMER_SQL),
    (D.dim_policy, D.DIM_POLICY_SQL),
    (D.dim_policy_type, D.DIM_POLICY_TYPE_SQL),
    (D.dim_address, D.DIM_ADDRESS_SQL),
    (D.dim_region, D.DIM_REGION_SQL),
    (D.fact_policy_txn, D.FACT_POLICY_TXN_SQL),
    (D.customer_changes_per_batch, D.CUSTOMER_CHANGES_PER_BATCH_SQL),
    (D.customer_version_summary, D.CUSTOMER_VERSION_SUMMARY_SQL),
    (D.region_moves, D.REGION_MOVES_SQL),
    (D.customer_state_as_of, D.CUSTOMER_STATE_AS_OF_SQL),
    (D.customer_changes_between, D.CUSTOMER_CHANGES_BETWEEN_SQL),
    (D.scd2_integrity_violations, D.SCD2_INTEGRITY_VIOLATIONS_SQL),
    (D.batch_new_existing_counts, D.BATCH_NEW_EXISTING_COUNTS_SQL),
    (D.orphan_transactions, D.ORPHAN_TRANSACTIONS_SQL),
    (D.check_foreign_keys, D.CHECK_FOREIGN_KEYS_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder, build, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(build(WarehouseModel(spark, path)), duck(path), sql)
