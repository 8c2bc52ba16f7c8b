"""Jobs that keep tables: what they write, and what they leave alone."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from compare import rows_of_spark, same_rows
from procura.operators import approval_rules, changes, masters, snapshots, stock_review, suppliers
from procura.plans import documents as D
from procura.sources.extracts import Extracts, extracts
from procura.sources.schemas import SCHEMAS
from procura.sources.sinks import current_partitions


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_changes_between_snapshots(spark):
    schema = "id long, name string, tags array<string>"
    before = spark.createDataFrame([(1, "same", ["a"]), (2, "old", None), (3, "gone", []), (4, None, ["x"])], schema)
    after = spark.createDataFrame([(1, "same", ["a"]), (2, "new", None), (4, None, ["y"]), (5, None, None)], schema)
    got = {r.id: (r.change, r.old and r.old.name, r.new and r.new.name) for r in snapshots.changed_rows(before, after, ["id"]).collect()}
    assert got == {2: ("UPDATE", "old", "new"), 3: ("DELETE", "gone", None), 4: ("UPDATE", None, None), 5: ("INSERT", None, None)}


def test_one_move_rewrites_one_warehouse(spark, scratch_dir):
    moves = lambda *rows: spark.createDataFrame(list(rows), "warehouse_id long, material_id long, type_code string, quantity long")
    table = lambda: {(r.warehouse_id, r.material_id): int(r.on_hand) for r in current_partitions(
        spark, scratch_dir, ["warehouse_id"], changes.BALANCE_TABLE).collect()}
    assert table() == {}
    changes.update_balance_table(spark, moves((1, 5, "TRANSFER_IN", 10), (2, 5, " manual_receipt", 4), (3, 5, "TRANSFER_OUT", 1)), scratch_dir)
    assert table() == {(1, 5): 10, (2, 5): 4}
    written = changes.update_balance_table(spark, moves((2, 5, "MANUAL_ISSUE", 3), (2, 6, "TRANSFER_IN", 1), (2, 7, "NO_SUCH_TYPE", 1)), scratch_dir)
    assert [name for name in os.listdir(written) if "=" in name] == ["warehouse_id=2"]
    assert table() == {(1, 5): 10, (2, 5): 1, (2, 6): 1}
    changes.update_balance_table(spark, moves((1, 5, "MANUAL_ISSUE", 11)), scratch_dir)  # more than there is: nothing changes
    assert table() == {(1, 5): 10, (2, 5): 1, (2, 6): 1}


def test_order_book_rerun_for_one_month(spark, sf_small, scratch_dir):
    schema = "year int, month int, order_item_id long, order_id long, change string, old_qty decimal(18,2), new_qty decimal(18,2)"
    read = lambda: current_partitions(spark, scratch_dir, ["year", "month"], schema).select(*[c.split()[0] for c in schema.replace("18,2", "18").split(", ")])
    snapshots.write_order_book_changes(spark, sf_small, scratch_dir)
    whole = tuples(snapshots.order_book_changes(spark, sf_small))
    assert tuples(read()) == whole
    year, month = Counter((r[0], r[1]) for r in whole).most_common(1)[0][0]
    t = extracts(spark, sf_small)
    none = t.replacing(purchase_orders=t.raw("purchase_orders").limit(0))
    snapshots.write_order_book_changes(spark, none, scratch_dir, [(year, month)])  # the month turns out to be empty
    assert tuples(read()) == [r for r in whole if (r[0], r[1]) != (year, month)]
    written = snapshots.write_order_book_changes(spark, sf_small, scratch_dir, [(year, month)])
    assert tuples(read()) == whole and [n for n in os.listdir(written) if "=" in n] == [f"year={year}"]


def test_lost_lines_leave_statuses_alone_and_a_second_run_changes_nothing(spark, odd_dir, scratch_dir):
    t = extracts(spark, odd_dir)
    none_left = snapshots.statuses_after_changes(t, D.inspection_lines(t).limit(0))
    rows = none_left.collect()
    assert rows and all(r.old_status == r.new_status and r.old_receipt_status == r.new_receipt_status for r in rows)
    written = snapshots.write_inspection_changes(spark, t, scratch_dir)
    kept = spark.read.parquet(written["quality_inspection_items"]).select("inspection_item_id")
    lines = t.raw("quality_inspections").select("*", F.explode("lines").alias("l")).join(
        kept, F.col("l.inspection_item_id") == F.col("inspection_item_id"), "left_semi")
    after = lines.groupBy(*[c for c in t.raw("quality_inspections").columns if c != "lines"]).agg(F.collect_list("l").alias("lines"))
    assert snapshots.apply_inspection_changes(spark, t.replacing(quality_inspections=after)).count() == 0
    assert snapshots.apply_inspection_changes(spark, t).count() > 0


def test_other_rules_give_other_steps(spark):
    step = lambda i, doc, no, group, status: {"approval_id": i, "target_table": "PURCHASE_ORDER", "target_record_id": doc, "step_no": no,
                                              "assigned_group_id": group, "approval_status": status}
    steps = spark.createDataFrame([step(1, 1, 1, 1, "APPROVED"), step(2, 1, 2, 1, "PENDING"), step(3, 1, 4, 2, "PENDING"), step(4, 1, 5, 3, "PENDING"),
                                   step(5, 2, 1, 1, "REJECTED"), step(6, 2, 2, 1, "PENDING"), step(7, 9, 1, 1, "PENDING")], SCHEMAS["approval_steps"])
    documents = spark.createDataFrame([("PURCHASE_ORDER", 1), ("PURCHASE_ORDER", 2)], "target_table string, target_record_id long")
    rules = spark.createDataFrame([("PURCHASE_ORDER", n, g) for n, g in ((1, 3), (2, 1), (3, 2), (4, 3), (5, 1), (5, 2))],
                                  "target_table string, step_no int, group_id long")
    actions = approval_rules.switch_actions(steps, documents, rules)
    assert {r.step_no: (r.action, r.group_id) for r in actions.collect()} == {
        2: ("KEEP", 1), 3: ("ADD", 2), 4: ("REASSIGN", 3), 5: ("WITHDRAW", None)}
    assert [(r.step_no, r.groups) for r in approval_rules.clashing_rules(rules).collect()] == [(5, [1, 2])]
    after = approval_rules.switched_steps(steps, actions)
    assert {r.approval_id: (r.step_no, r.assigned_group_id) for r in after.filter("target_record_id = 1").collect()} == {
        1: (1, 1), 2: (2, 1), 3: (4, 3), 8: (3, 2)}
    again = approval_rules.switch_actions(after, documents, rules)
    assert {r.action for r in again.collect()} == {"KEEP"}


def test_master_sheets(spark, scratch_dir):
    """Made-up sheets with one fault of each kind."""
    df = lambda rows, schema: spark.createDataFrame(rows, schema)
    sheets = {
        "EMPLOYEE": df([(1, "e1 ", None), (2, "E2", False), (3, "e2", True)], "line_id long, employee_no string, is_active boolean"),
        "SUPPLIER": df([(1, "S1", "t1"), (2, "S2", " "), (3, "S3", "T9"), (4, "S4", "t9 ")], "line_id long, supplier_code string, tax_number string"),
        "CONTACT": df([(1, "s1"), (2, "s2"), (3, None)], "line_id long, supplier string"),
        "MATERIAL": df([(1, "M1", "m2", None), (2, "M2", "M3", 5), (3, "", None, 1)], "line_id long, material_code string, substitute string, lead_time_days int"),
        "WAREHOUSE": df([(1, "W1", " E1"), (2, "W2", "E2")], "line_id long, warehouse_code string, manager string"),
    }
    loaded = masters.load_sheets(sheets)
    assert {(r.sheet, r.line_id): (r.result, r.linked_id) for r in masters.load_report(loaded).collect()} == {
        ("EMPLOYEE", 1): ("LOADED", None), ("EMPLOYEE", 2): ("DUPLICATE", None), ("EMPLOYEE", 3): ("DUPLICATE", None),
        ("SUPPLIER", 1): ("LOADED", None), ("SUPPLIER", 2): ("MISSING_CODE", None), ("SUPPLIER", 3): ("DUPLICATE", None), ("SUPPLIER", 4): ("DUPLICATE", None),
        ("CONTACT", 1): ("LOADED", 1), ("CONTACT", 2): ("UNKNOWN_LINK", None), ("CONTACT", 3): ("UNKNOWN_LINK", None),
        ("MATERIAL", 1): ("LOADED", 2), ("MATERIAL", 2): ("LOADED", None), ("MATERIAL", 3): ("MISSING_CODE", None),
        ("WAREHOUSE", 1): ("LOADED", 1), ("WAREHOUSE", 2): ("UNKNOWN_LINK", None)}
    written = masters.write_master_data(loaded, scratch_dir)
    assert [r.is_active for r in spark.read.parquet(written["EMPLOYEE"]).collect()] == [True]
    assert {r.line_id: r.lead_time_days for r in spark.read.parquet(written["MATERIAL"]).collect()} == {1: 0, 2: 5}
    assert spark.read.parquet(written["failed_lines"]).count() == 9


def test_suppliers_linked_through_others(spark, scratch_dir):
    """A chain of 40 made-up suppliers, a group that shares one address, and others that share nothing."""
    order = list(range(100, 140))
    random.Random(3).shuffle(order)
    supplier = lambda i, tax, email: {"partner_id": i, "partner_type": "SUPPLIER", "is_active": True, "email": email, "supplier": {"tax_number": tax}}
    rows = [supplier(i, f"T{n // 2}", f"mail{(n + 1) // 2}@example.org".upper()) for n, i in enumerate(order)]
    rows += [supplier(200 + i, None, " one@example.org") for i in range(30)] + [supplier(300, "", ""), supplier(301, " ", None), supplier(302, "X", None)]
    orders = [{"order_id": i, "supplier_id": 210, "updated_at": None, "lines": []} for i in range(3)]
    t = Extracts.from_frames(spark, {"partners": spark.createDataFrame(rows, SCHEMAS["partners"])})
    got = {r.supplier_id: r.kept_id for r in suppliers.merge_duplicate_suppliers(spark, t).collect()}
    assert got == {i: 100 for i in order} | {200 + i: 200 for i in range(30)}
    t = t.replacing(purchase_orders=spark.createDataFrame(orders, SCHEMAS["purchase_orders"]))
    written = suppliers.write_merged_suppliers(spark, t, scratch_dir)
    assert {r.supplier_id for r in spark.read.parquet(written["purchase_orders"]).collect()} == {200}
    assert {r.partner_id for r in spark.read.parquet(written["partners"]).filter("is_active").collect()} == {100, 200, 300, 301, 302}


def test_transfers_and_needs_add_up(spark, sf_small, scratch_dir):
    written = stock_review.write_stock_transfers(spark, sf_small, scratch_dir)
    moves, needs = (spark.read.parquet(written[n]) for n in ("stock_moves", "needs"))
    plan = stock_review.stock_transfer_plan(spark, sf_small)
    short = lambda df: df.groupBy("material_id").agg(F.sum("quantity").cast("decimal(18,2)").alias("q"))
    total = stock_review._spare_stock(extracts(spark, sf_small)).filter("spare < 0").select("material_id", (-F.col("spare")).alias("quantity"))
    ok, msg = same_rows(rows_of_spark(short(plan.select("material_id", "quantity").unionByName(needs.select("material_id", "quantity")))), rows_of_spark(short(total)))
    assert ok, msg
    assert {r.type_code: r["count"] for r in moves.groupBy("type_code").count().collect()} == dict.fromkeys(["TRANSFER_IN", "TRANSFER_OUT"], plan.count())
