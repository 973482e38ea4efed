"""Feed jobs against independent DuckDB statements at sf0.01 and on the odd-row tables."""

import os

import pytest

from ledgerline.plans import reference_sql
from ledgerline.plans import transactions as jobs
from tests.oracle import assert_same

CASES = {
    "merchant_risk_summary": jobs.merchant_risk_summary,
    "prepared_transactions": jobs.prepare_transactions,
    "null_counts": jobs.null_counts,
    "duplicate_count": jobs.duplicate_count,
    "value_counts": jobs.value_counts,
    "describe_numeric": jobs.describe_numeric,
    "daily_customer_spend": jobs.daily_customer_spend,
    "late_row_report": jobs.late_row_report,
    "latest_per_customer": jobs.latest_per_customer,
    "latest_transaction": jobs.latest_transaction,
    "binary_f1": jobs.binary_f1,
    "class_weights": jobs.class_weights,
    "target_encode": jobs.target_encode,
    "customer_ledger": jobs.customer_ledger,
    "recall_threshold": jobs.recall_threshold,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same(CASES[name](spark, data_dir), reference_sql.load(name), data_dir)


def test_profile_upsert_equals_one_shot(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    assert_same(jobs.customer_profile_upsert(spark, data_dir),
                reference_sql.load("customer_profile_upsert"), data_dir)
