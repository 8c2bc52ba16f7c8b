"""Plain-Python reference implementations of the order-dependent processors.

They read the extract files with pyarrow and apply the commands one by one
in one global order, the way the source system processes calls.  Slow and
single-threaded on purpose: they are the yardstick for the distributed
versions on small extracts.
"""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

MOVE_EFFECT = {"PURCHASE_RECEIPT": 1, "MANUAL_RECEIPT": 1, "TRANSFER_IN": 1, "MANUAL_ISSUE": -1, "TRANSFER_OUT": -1}


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def distinct(rs: list[dict], keys: list[str]) -> list[dict]:
    seen, out = set(), []
    for r in rs:
        k = tuple(r[c] for c in keys)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def current_orders(folder: str) -> dict:
    cur = {}
    for o in rows(folder, "purchase_orders"):
        if o["order_id"] not in cur or o["updated_at"] > cur[o["order_id"]]["updated_at"]:
            cur[o["order_id"]] = o
    return cur


def employees(folder: str) -> dict:
    return {p["partner_id"]: p["employee"] for p in rows(folder, "partners") if p["employee"] is not None}


def create_request(folder: str) -> dict:
    emp = employees(folder)
    whs = {w["warehouse_id"] for w in rows(folder, "warehouses")}
    mats = {m["material_id"] for m in rows(folder, "materials")}
    out = {}
    for r in distinct(rows(folder, "purchase_requests"), ["request_id"]):
        lines = r["lines"] or []
        mids = [l["material_id"] for l in lines]
        if not lines:
            code = "NO_LINES"
        elif r["requested_by"] not in emp:
            code = "FK_REQUESTER"
        elif r["warehouse_id"] not in whs:
            code = "FK_WAREHOUSE"
        elif r["priority_code"] not in ("LOW", "MEDIUM", "HIGH", "URGENT"):
            code = "BAD_PRIORITY"
        elif any(m not in mats for m in mids):
            code = "FK_MATERIAL"
        elif any(l["requested_qty"] is None or l["requested_qty"] <= 0 for l in lines):
            code = "BAD_QUANTITY"
        elif len(set(mids)) < len(mids):
            code = "DUPLICATE_MATERIAL"
        else:
            code = "ACCEPTED"
        ok = code == "ACCEPTED"
        rid = str(r["request_id"])
        no = (r["request_no"] or "PR-" + (rid if len(rid) >= 6 else rid.zfill(6))) if ok else None
        out[r["request_id"]] = (code, no, len(lines) if ok else 0)
    return out


def approval_decision(folder: str) -> dict:
    steps = rows(folder, "approval_steps")
    emp = employees(folder)
    state = {s["approval_id"]: "PENDING" for s in steps}
    by_doc: dict = {}
    for s in steps:
        by_doc.setdefault((s["target_table"], s["target_record_id"]), []).append(s)
    cmds = [s for s in steps if s["approval_status"] in ("APPROVED", "REJECTED")]
    cmds.sort(key=lambda s: (s["decision_at"] is None, s["decision_at"] or 0, s["approval_id"]))
    out = {}
    for c in cmds:
        e = emp.get(c["decision_by"]) if c["decision_by"] is not None else None
        if c["decision_by"] is None or e is None or e["group_id"] != c["assigned_group_id"]:
            out[c["approval_id"]] = "51013"
            continue
        lower = [s for s in by_doc[(c["target_table"], c["target_record_id"])] if s["step_no"] < c["step_no"]]
        if any(state[s["approval_id"]] != "APPROVED" for s in lower):
            out[c["approval_id"]] = "51014"
            continue
        state[c["approval_id"]] = c["approval_status"]
        out[c["approval_id"]] = "ACCEPTED"
    return {a: (r, state[a]) for a, r in out.items()}


def _cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def approve_offer(folder: str, takes_part=lambda offer: True) -> dict:
    reqs = {r["request_id"]: r for r in rows(folder, "purchase_requests")}
    emp = employees(folder)
    budgets = {(b["department_name"], b["budget_year"], b["budget_month"]): b for b in rows(folder, "department_budgets")}
    offers = [o for o in distinct(rows(folder, "purchase_offers"), ["offer_id"]) if o["offer_status"] == "ACCEPTED" and takes_part(o)]
    offers.sort(key=lambda o: (o["offer_date"], o["offer_id"]))
    used: dict = {}
    out = {}
    for o in offers:
        total = _cents(sum((l["offered_qty"] * l["unit_price"] for l in o["lines"]
                            if l["offered_qty"] is not None and l["unit_price"] is not None), Decimal(0)))
        req = reqs.get(o["request_id"])
        e = emp.get(req["requested_by"]) if req else None
        b = budgets.get((e["department_name"], o["offer_date"].year, o["offer_date"].month)) if e else None
        bid = b["budget_id"] if b else None
        if not any(l["item_status"] in ("QUOTED", "AWARDED") for l in o["lines"]):
            out[o["offer_id"]] = ("51005", total, bid, None)
        elif b is None:
            out[o["offer_id"]] = ("ACCEPTED", total, None, None)
        elif used.get(bid, Decimal(0)) + total > b["budget_amount"]:
            out[o["offer_id"]] = ("51015", total, bid, None)
        else:
            used[bid] = used.get(bid, Decimal(0)) + total
            out[o["offer_id"]] = ("ACCEPTED", total, bid, total)
    return out


def record_delivery(folder: str, takes_part=lambda line: True) -> dict:
    cur = current_orders(folder)
    line_order = {}
    ordered = {}
    for o in cur.values():
        for l in o["lines"]:
            line_order[l["order_item_id"]] = o["order_id"]
            ordered[l["order_item_id"]] = l["ordered_qty"]
    cmds = []
    for r in distinct(rows(folder, "goods_receipts"), ["receipt_id"]):
        for l in r["lines"]:
            if takes_part(l):
                cmds.append((r["receipt_date"], r["receipt_id"], l["receipt_item_id"], r["order_id"], l))
    cmds.sort(key=lambda c: c[:3])
    so_far: dict = {}
    out = {}
    for _, _, item, order_id, l in cmds:
        oi = l["order_item_id"]
        acc = l["accepted_qty"]
        cur_val = so_far.get(oi, Decimal(0)) if line_order.get(oi) == order_id else None
        if l["accepted_qty"] is None or l["rejected_qty"] is None or l["received_qty"] is None or \
                l["accepted_qty"] + l["rejected_qty"] != l["received_qty"]:
            out[item] = ("51006", cur_val)
        elif line_order.get(oi) != order_id:
            out[item] = ("51007", None)
        elif cur_val + acc > ordered[oi]:
            out[item] = ("51008", cur_val)
        else:
            so_far[oi] = cur_val + acc
            out[item] = ("ACCEPTED", so_far[oi])
    return out


def record_inspection(folder: str, takes_part=lambda line: True) -> dict:
    line_receipt, received = {}, {}
    for r in distinct(rows(folder, "goods_receipts"), ["receipt_id"]):
        for l in r["lines"]:
            line_receipt[l["receipt_item_id"]] = r["receipt_id"]
            received[l["receipt_item_id"]] = l["received_qty"]
    cmds = []
    for i in rows(folder, "quality_inspections"):
        for l in i["lines"]:
            if takes_part(l):
                cmds.append((i["inspection_date"], i["inspection_id"], l["inspection_item_id"], i["receipt_id"], l))
    cmds.sort(key=lambda c: c[:3])
    so_far: dict = {}
    out = {}
    for _, _, item, receipt_id, l in cmds:
        ri = l["receipt_item_id"]
        total = sum((l[k] or Decimal(0)) for k in ("accepted_qty", "rejected_qty", "quarantine_qty"))
        cur_val = so_far.get(ri, Decimal(0)) if ri in line_receipt else None
        if total <= 0:
            out[item] = ("51016", cur_val)
        elif line_receipt.get(ri) != receipt_id:
            out[item] = ("51017", None)
        elif cur_val + total > (received[ri] or Decimal(0)):
            out[item] = ("51018", cur_val)
        else:
            so_far[ri] = cur_val + total
            out[item] = ("ACCEPTED", so_far[ri])
    return out


def purchase_flow(folder: str) -> dict:
    """What became of every line of an accepted request, each step acting on what the one before accepted."""
    def accepted(outcomes):
        return {i for i, outcome in outcomes.items() if outcome[0] == "ACCEPTED"}
    requests = accepted(create_request(folder))
    offers = accepted(approve_offer(folder, lambda o: o["request_id"] in requests))
    out = {l["request_item_id"]: [r["request_id"], "OPEN", Decimal(0), Decimal(0), Decimal(0), Decimal(0)]
           for r in rows(folder, "purchase_requests") if r["request_id"] in requests for l in r["lines"]}
    quoted = set()
    for o in rows(folder, "purchase_offers"):
        for l in o["lines"] if o["offer_id"] in offers else []:
            if l["item_status"] in ("QUOTED", "AWARDED"):
                quoted.add(l["offer_item_id"])
            if l["request_item_id"] in out:
                line = out[l["request_item_id"]]
                line[1], line[2] = "SOURCED", max(line[2], l["offered_qty"] or Decimal(0))
    asked = {l["order_item_id"]: l["request_item_id"] for o in current_orders(folder).values() for l in o["lines"]
             if l["offer_item_id"] in quoted}
    deliveries = accepted(record_delivery(folder, lambda l: l["order_item_id"] in asked))
    delivered = {l["receipt_item_id"]: (asked[l["order_item_id"]], l["accepted_qty"])
                 for r in rows(folder, "goods_receipts") for l in r["lines"] if l["receipt_item_id"] in deliveries}
    for item, qty in delivered.values():
        if item in out:
            out[item][3] += qty
    inspected = accepted(record_inspection(folder, lambda l: l["receipt_item_id"] in delivered))
    for i in rows(folder, "quality_inspections"):
        for l in i["lines"]:
            if l["inspection_item_id"] in inspected and delivered[l["receipt_item_id"]][0] in out:
                line = out[delivered[l["receipt_item_id"]][0]]
                bad = (l["rejected_qty"] or Decimal(0)) + (l["quarantine_qty"] or Decimal(0))
                line[4] += bad
                for c in l["claims"] or []:
                    if c["claimed_qty"] is not None and 0 < c["claimed_qty"] <= bad:
                        line[5] += _cents(c["claimed_qty"] * (c["unit_price"] or Decimal(0)))
    return {i: tuple(line) for i, line in out.items()}


def stock_guard(folder: str) -> dict:
    opening: dict = {}
    for m in rows(folder, "materials"):
        for s in m["stock"]:
            k = (s["warehouse_id"], m["material_id"])
            on, res = opening.get(k, (None, None))
            if s["on_hand"] is not None:
                on = (on or Decimal(0)) + s["on_hand"]
            if s["reserved"] is not None:
                res = (res or Decimal(0)) + s["reserved"]
            opening[k] = (on, res)
    mv = []
    for r in distinct(rows(folder, "stock_moves"), ["transaction_item_id"]):
        t = (r["type_code"] or "").strip().upper()
        if t in MOVE_EFFECT and r["material_id"] is not None and r["quantity"] is not None and r["quantity"] > 0:
            mv.append(r | {"delta": r["quantity"] * MOVE_EFFECT[t]})
    mv.sort(key=lambda r: (r["received_at"], r["transaction_item_id"]))
    bal = {k: [v[0] or Decimal(0), v[1] or Decimal(0)] for k, v in opening.items()}
    out = {}
    for r in mv:
        k = (r["warehouse_id"], r["material_id"])
        if k not in bal:
            if r["delta"] > 0:
                bal[k] = [r["delta"], Decimal(0)]
                out[r["transaction_item_id"]] = ("APPLIED", r["delta"])
            else:
                out[r["transaction_item_id"]] = ("51001", None)
            continue
        new = bal[k][0] + r["delta"]
        if new < 0 or new < bal[k][1]:
            out[r["transaction_item_id"]] = ("51002", bal[k][0])
        else:
            bal[k][0] = new
            out[r["transaction_item_id"]] = ("APPLIED", new)
    return out
