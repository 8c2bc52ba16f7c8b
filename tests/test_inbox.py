"""The command inbox on a small made-up purchase, with every reject code there is."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from procura.operators.inbox import stored_progress, work_through
from procura.sources.extracts import Extracts
from procura.sources.schemas import SCHEMAS

DAY, AT = date(2025, 3, 1), datetime(2025, 3, 1)
qty = lambda n: None if n is None else Decimal(n)


def step(i, record, no, group, decision, by=1, table="PURCHASE_REQUEST", hour=0):
    return {"approval_id": i, "approval_rule_id": 1, "target_table": table, "target_record_id": record, "step_no": no,
            "assigned_group_id": group, "approval_status": decision, "decision_by": by, "decision_at": AT.replace(hour=hour), "created_at": AT}


def offer(i, status, price, line="QUOTED"):
    return {"offer_id": i, "request_id": 1, "supplier_id": 9, "created_by": 1, "offer_date": DAY, "valid_until": DAY, "offer_status": status,
            "created_at": AT, "lines": [{"offer_item_id": i * 10, "request_item_id": 11, "material_id": 5, "offered_qty": qty(1),
                                         "unit_price": qty(price), "item_status": line}]}


def receipt(i, *lines):
    return {"receipt_id": i, "order_id": 3, "received_warehouse_id": 1, "received_by": 1, "invoice_no": f"i{i}", "receipt_date": DAY,
            "receipt_status": "POSTED", "lines": [{"receipt_item_id": r, "order_item_id": o, "material_id": 5, "received_qty": qty(n),
                                                   "accepted_qty": qty(a), "rejected_qty": qty(n - b)} for r, o, n, a, b in lines]}


def found(i, line, accepted, rejected, *claims):
    return {"inspection_item_id": i, "receipt_item_id": line, "material_id": 5, "accepted_qty": qty(accepted), "rejected_qty": qty(rejected),
            "quarantine_qty": qty(0), "resolution_status": "OPEN",
            "claims": [{"claim_id": c, "claim_item_id": c, "supplier_id": 9, "claim_date": DAY, "claimed_qty": qty(n), "unit_price": qty(2)} for c, n in claims]}


def move(i, kind, material, n):
    return {"transaction_item_id": i, "transaction_id": i, "type_code": kind, "warehouse_id": 1, "material_id": material, "quantity": qty(n),
            "created_by": 1, "transaction_date": AT, "posting_status": "POSTED", "received_at": AT}


TABLES = {
    "partners": [{"partner_id": 1, "partner_type": "EMPLOYEE", "employee": {"group_id": 2, "department_name": "Production"}}],
    "department_budgets": [{"budget_id": 7, "department_name": "Production", "budget_year": 2025, "budget_month": 3, "budget_amount": qty(100)}],
    "purchase_requests": [{"request_id": 1, "requested_by": 1, "request_status": "SUBMITTED", "lines": []}],
    "purchase_orders": [{"order_id": 3, "order_status": "APPROVED", "updated_at": AT, "created_by": 1, "supplier_id": 9,
                         "lines": [{"order_item_id": 31, "offer_item_id": 10, "ordered_qty": qty(10), "received_qty": qty(4), "item_status": "OPEN"}]}],
    "approval_steps": [step(1, 1, 1, 2, "APPROVED"), step(2, 1, 2, 2, "APPROVED", hour=1), step(3, 1, 3, 1, "APPROVED", hour=2),
                       step(4, 1, 4, 2, "APPROVED", hour=3), step(5, 1, 5, 2, "MAYBE"), step(6, 77, 1, 2, "APPROVED")],
    "purchase_offers": [offer(1, "ACCEPTED", 60), offer(2, "SUBMITTED", 30), offer(3, "ACCEPTED", 20), offer(4, "DRAFT", 1),
                        offer(5, "ACCEPTED", 1, "REJECTED")],
    "goods_receipts": [receipt(1, (101, 31, 6, 6, 6), (102, 31, 5, 5, 5), (103, 99, 1, 1, 1), (104, 31, 3, 2, 3), (105, 31, 1, 0, 0))],
    "quality_inspections": [{"inspection_id": 1, "receipt_id": 1, "inspection_date": DAY, "inspection_status": "OPEN", "created_at": AT, "lines": [
        found(201, 101, 4, 2, (301, 2), (302, 3)), found(202, 101, 1, 0), found(203, 101, 0, 0, (303, 1)), found(204, 999, 1, 0)]}],
    "materials": [{"material_id": 5, "stock": [{"inventory_id": 1, "warehouse_id": 1, "on_hand": qty(1), "reserved": qty(0)}]}],
    "stock_moves": [move(1, "MANUAL_ISSUE", 5, 2), move(2, "MANUAL_ISSUE", 6, 1)],
}
FIRST = {
    "DECISION": {1: "ACCEPTED", 2: "ACCEPTED", 3: "51013", 4: "51014", 5: "51010", 6: "51011", 7: "51011"},
    "OFFER": {1: "ACCEPTED", 2: "ACCEPTED", 3: "51015", 4: "51003", 5: "51005", 6: "51003"},
    "DELIVERY": {101: "ACCEPTED", 102: "51008", 103: "51007", 104: "51006", 105: "ACCEPTED", 106: "51007"},
    "INSPECTION": {201: "ACCEPTED", 202: "51018", 203: "51016", 204: "51017"},
    "CLAIM": {301: "ACCEPTED", 302: "51020", 303: "51019"},
}


@pytest.fixture(scope="module")
def stored(spark):
    return Extracts.from_frames(spark, {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in TABLES.items()})


def inbox(spark, attempts):
    rows = [(kind, i, a) for a in attempts for kind, records in FIRST.items() for i in records]
    return spark.createDataFrame(rows + rows[:2], "kind string, record_id long, attempt int")


def answers(run):
    rows = run.answers.collect()
    out = {(r.kind, r.record_id, r.attempt): r.result for r in rows}
    assert len(out) == len(rows)
    return out


def test_stored_documents_count(spark, stored):
    """Ten were ordered and four have come, offer 1 is an order already, and its steps are decided."""
    got = answers(work_through(stored, inbox(spark, [1]), stored_progress(stored)))
    assert got["OFFER", 1, 1] == "51004" and got["OFFER", 2, 1] == got["OFFER", 3, 1] == "ACCEPTED"
    assert got["DELIVERY", 101, 1] == "ACCEPTED" and got["DELIVERY", 102, 1] == "51008"
    assert got["DECISION", 1, 1] == "51012" and got["INSPECTION", 201, 1] == "51018"
    assert answers(work_through(stored, inbox(spark, []), stored_progress(stored))) == {}
