"""Bulk command processors against a one-by-one reference on small extracts."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

import brute
from procura.operators import flow

FOLDERS = ["sf_small", "odd_dir"]


def _dec(v):
    return None if v is None else Decimal(v)


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_purchase_flow(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = {r[0]: tuple(r[1:]) for r in flow.purchase_flow_outcome(spark, folder).collect()}
    want = brute.purchase_flow(folder)
    assert got == want and any(line[3] > 0 for line in want.values())


def test_change_writers(spark, sf_small, scratch_dir):
    from procura.operators import changes
    out = os.path.join(scratch_dir, "out")
    changes.run_status_sync(spark, sf_small, out)
    changes.run_soft_delete(spark, sf_small, out)
    first = changes.run_audit_trail(spark, sf_small, out)
    assert changes.run_audit_trail(spark, sf_small, out) == 0 and first > 0
    changes.run_inspection_rollup(spark, sf_small, out)
    written = changes.run_inventory_update(spark, sf_small, out)
    assert spark.read.parquet(written["inventory_balances"]).count() > 0
    steps = spark.read.parquet(changes.run_approval_fanout(spark, sf_small, out)["approval_steps"])
    ids = [r.approval_id for r in steps.select("approval_id").collect()]
    assert len(ids) == len(set(ids))
