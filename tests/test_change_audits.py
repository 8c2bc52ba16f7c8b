"""Violations that appeared or went away, against the full audits of both states."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from procura.operators import change_audits as A
from procura.operators import audits
from procura.sources.extracts import Extracts, extracts
from procura.sources.schemas import SCHEMAS


def everything(t):
    """All violations of a state, by the full audits."""
    rules = {(r.rule, r.entity_id, None) for r in audits.audit_business_rules(t.spark, t).collect()}
    stock = {(r.rule, r.material_id, r.warehouse_id) for r in audits.audit_inventory_rule(t.spark, t).collect()}
    return rules | stock


def dangling(t):
    return {r.fk_name: r.dangling_count for r in audits.audit_foreign_keys(t.spark, t).collect()}


def edited(t):
    """The extracts after made-up corrections: quantities changed, documents removed, ids pointed elsewhere."""
    some = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)) == 0
    receipts = t.raw("goods_receipts").withColumn("lines", F.when(some("receipt_id", 7), F.transform("lines", lambda l: l.withField(
        "accepted_qty", (l["accepted_qty"] * 3).cast("decimal(18,2)")))).otherwise(F.col("lines")))
    steps = t.raw("approval_steps").withColumn("approval_status", F.when(some("approval_id", 9), "PENDING").otherwise(F.col("approval_status")))
    materials = t.raw("materials").withColumn("stock", F.when(some("material_id", 5), F.transform("stock", lambda s: s.withField(
        "on_hand", (-s["on_hand"]).cast("decimal(18,2)")))).otherwise(F.col("stock")))
    inspections = t.raw("quality_inspections").filter(~some("inspection_id", 6)).withColumn("lines", F.when(some("inspection_id", 4), F.transform(
        "lines", lambda l: l.withField("rejected_qty", F.lit(0).cast("decimal(18,2)")))).otherwise(F.col("lines")))
    orders = t.raw("purchase_orders").filter(~some("order_id", 11))
    return t.replacing(goods_receipts=receipts, approval_steps=steps, materials=materials, quality_inspections=inspections, purchase_orders=orders)


@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd_dir"])
def test_equal_to_the_full_audits_before_and_after(spark, request, folder_fixture):
    before = extracts(spark, request.getfixturevalue(folder_fixture))
    after = edited(before)
    found = [tuple(r) for r in A.violation_changes(before, after).collect()]
    assert len(found) == len(set(found))
    old, new = everything(before), everything(after)
    got = {change: {r[:3] for r in found if r[3] == change and "." not in r[0]} for change in ("APPEARED", "RESOLVED")}
    assert got == {"APPEARED": new - old, "RESOLVED": old - new} and new - old
    # Deleted orders leave references behind; those that dangled before still do.
    keys = {r[0] for r in found if "." in r[0]}
    counts = dangling(before), dangling(after)
    assert keys == {k for k in counts[1] if counts[0].get(k) != counts[1][k]} and keys


def test_known_changes_narrow_the_audit(spark):
    def state(accepted: int) -> Extracts:
        line = F.struct(*[F.lit({"received_qty": 5, "accepted_qty": accepted, "rejected_qty": 0}.get(f.name, 1)).cast(f.dataType).alias(f.name)
                          for f in SCHEMAS["goods_receipts"]["lines"].dataType.elementType if f.name not in ("receipt_item_id", "order_item_id")],
                        F.col("id").alias("receipt_item_id"), F.col("id").alias("order_item_id"))
        rows = spark.range(1, 3).select(F.col("id").alias("receipt_id"), F.array(line).alias("lines"))
        return Extracts.from_frames(spark, {"goods_receipts": spark.createDataFrame([], SCHEMAS["goods_receipts"]).unionByName(rows, True)})

    before, after = state(5), state(4)
    known = spark.createDataFrame([("goods_receipts", 2), ("goods_receipts", 2)], "table_name string, id long")
    splits = lambda df: [(r.entity_id, r.change) for r in df.filter("rule = 'RECEIPT_SPLIT'").collect()]
    assert splits(A.violation_changes(before, after, known)) == [(2, "APPEARED")]
    assert sorted(splits(A.violation_changes(after, before))) == [(1, "RESOLVED"), (2, "RESOLVED")]
    assert A.recent_violations(spark, Extracts.from_frames(spark, {})).count() == 0


def test_moved_values_and_repeated_rows(spark):
    schema = SCHEMAS["department_budgets"]
    assert schema.names[0] == "budget_id"
    row = lambda **values: tuple(values.get(f.name) for f in schema)
    text = [f.name for f in schema if str(f.dataType) == "StringType()"]
    state = lambda *rows: Extracts.from_frames(spark, {"department_budgets": spark.createDataFrame(list(rows), schema)})
    base, other = row(budget_id=1, **{text[0]: "x"}), row(budget_id=2)
    ids = lambda a, b: sorted(r.id for r in A.changed_records(a, b).collect())
    assert ids(state(base, other), state(base, other)) == [] and ids(state(base), state(base, other, other)) == [2]


def test_state_at_a_moment(spark, sf_small):
    t = extracts(spark, sf_small)
    moment = t.raw("approval_steps").agg(F.percentile_approx("decision_at", 0.5)).first()[0]
    then = A.as_of(t, moment)
    late = then.raw("approval_steps").filter(F.col("decision_at") >= F.lit(moment).cast("timestamp_ntz"))
    assert late.count() == 0 and then.raw("approval_steps").filter("decision_at is not null").count() > 0
    assert A.as_of(t, datetime(1900, 1, 1)).raw("purchase_orders").count() == 0
    pairs = lambda df: {tuple(r) for r in df.collect()}
    assert pairs(A.changed_since(t, moment)) == pairs(A.changed_records(then, t))


def test_an_id_that_many_rows_name_counts_once_before_ids_meet(spark):
    schema = SCHEMAS["stock_moves"]
    moves = spark.range(1000).select(*[F.lit(7).cast(f.dataType).alias(f.name) if f.name == "warehouse_id" else F.col("id").alias(f.name)
                                       if f.name == "transaction_item_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    t = Extracts.from_frames(spark, {"stock_moves": moves})
    changed = spark.createDataFrame([("stock_moves", 3)], "table_name string, id long")
    A.ensure_checkpoint_dir(spark)
    missing, _ = A._dangling(t, t, changed)
    assert [tuple(r) for r in missing.collect()] == [("stock_moves.warehouse_id", 7)]
    plan = missing._jdf.queryExecution().optimizedPlan().toString().splitlines()
    meet = next(i for i, line in enumerate(plan) if "Join LeftSemi" in line)
    assert "Aggregate" in plan[meet + 1]
