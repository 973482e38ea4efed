"""What the fraud, churn and loan jobs promise about their results."""

import os

import pytest
from ledgerline.plans import transactions


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def test_resampled_classes_are_equally_large(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = transactions.random_resample(spark, folder).collect()
    classes = {label: [row for row in rows if row.is_fraud == label] for label in (0, 1)}
    assert len(classes[0]) == len(classes[1]) > 0
    copies = {}
    for row in classes[1]:
        copies.setdefault(row.txn_id, set()).add(row.copy_no)
    assert len({(row.txn_id, row.copy_no) for row in rows}) == len(rows)
    sizes = {len(found) for found in copies.values()}
    assert max(sizes) - min(sizes) <= 1 and all(found == set(range(len(found))) for found in copies.values())
