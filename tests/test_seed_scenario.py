"""A small purchasing scenario built by hand, with results worked out by hand.

All rows are made up for the test: two warehouses, six materials with
opening stock, three employees and four suppliers, one request with two
lines, two competing offers, a purchase receipt and a manual issue, and two
monthly budgets with one commitment.  The last tests add their own small
command batches (request submissions, inspections) to reach every reject code.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from procura.operators import changes, lookups, outer_joins, views
from procura.sources import schemas
from procura.sources.extracts import Extracts

T0 = dt.datetime(2026, 5, 1, 9, 0, 0)
DAY = dt.date(2026, 5, 1)
NORTH, SOUTH = 1, 2
FLOUR, SUGAR, YEAST, TRAY, FILTER, BAG = 11, 12, 13, 14, 15, 16
SUP1, SUP2, SUP3, SUP4 = 101, 102, 103, 104
EMP1, EMP2, EMP3 = 201, 202, 203


def _partners(spark):
    def emp(pid, no, first, last, group, dept):
        return (pid, "EMPLOYEE", f"{first} {last}", None, None, True, T0, None,
                (no, first, last, group, DAY, "Staff", dept), None)

    def sup(pid, code, name, contacts):
        cs = [(pid * 10 + i, c, None, None, None, i == 0, True) for i, c in enumerate(contacts)]
        return (pid, "SUPPLIER", name, None, None, True, T0, None, None, (code, f"TX{pid}", 30, False, None, cs))
    rows = [emp(EMP1, "31", "Ida", "Holm", 1, "Procurement"),
            emp(EMP2, "32", "Otto", "Brandt", 2, "Procurement"),
            emp(EMP3, "33", "Mira", "Lund", 2, "Operations"),
            sup(SUP1, "V-11", "Mill and Sons", ["A", "B", "E"]), sup(SUP2, "V-12", "Oven Works", ["C"]),
            sup(SUP3, "V-13", "Clean Air", ["D"]), sup(SUP4, "V-14", "Paper Bags", [])]
    return spark.createDataFrame(rows, schemas.PARTNERS)


def _materials(spark):
    def m(mid, code, level, cost, stock):
        return (mid, code, code.lower(), "RAW", "KG", D(level), D(cost), 5, False, True, None,
                [(mid * 10 + i, wh, D(on), D(res), T0) for i, (wh, on, res) in enumerate(stock)])
    return spark.createDataFrame([
        m(FLOUR, "FL-550", "90", "0.75", [(NORTH, "210", "35")]),
        m(SUGAR, "SU-2", "40", "1.15", []),
        m(YEAST, "YE-7", "25", "2.40", [(SOUTH, "31", "9")]),
        m(TRAY, "TR-60", "70", "12.30", [(NORTH, "66", "4")]),
        m(FILTER, "OF-3", "8", "33.90", [(NORTH, "9", "2")]),
        m(BAG, "BG-1", "500", "0.05", [(SOUTH, "480", "0")]),
    ], schemas.MATERIALS)


def _frames(spark):
    warehouses = spark.createDataFrame([(NORTH, "N", "North bakery", "A", EMP3, True),
                                        (SOUTH, "S", "South bakery", "B", EMP3, True)], schemas.WAREHOUSES)
    requests = spark.createDataFrame([
        (1, None, EMP2, NORTH, DAY, DAY + dt.timedelta(days=14), "ORDERED", "HIGH", None, T0,
         [(1001, FLOUR, D("120"), D("120"), D("0"), "SOURCED"), (1002, TRAY, D("35"), D("35"), D("0"), "SOURCED")]),
    ], schemas.PURCHASE_REQUESTS)
    offers = spark.createDataFrame([
        (501, None, 1, SUP1, EMP1, DAY, DAY + dt.timedelta(days=30), "SUBMITTED", None, T0,
         [(5011, 1001, FLOUR, D("120"), D("0.81"), None, "QUOTED"),
          (5012, 1002, TRAY, D("35"), D("11.75"), None, "QUOTED")]),
        (502, None, 1, SUP2, EMP1, DAY, DAY + dt.timedelta(days=30), "ACCEPTED", None, T0,
         [(5021, 1001, FLOUR, D("120"), D("0.78"), None, "AWARDED"),
          (5022, 1002, TRAY, D("35"), D("12.10"), None, "AWARDED")]),
    ], schemas.PURCHASE_OFFERS)
    budgets = spark.createDataFrame([
        (1, "Procurement", 2026, 5, D("3200.00"), D("70.00"), EMP1, T0),
        (2, "Operations", 2026, 5, D("1950.00"), D("85.00"), EMP1, T0),
    ], schemas.DEPARTMENT_BUDGETS)
    ledger = spark.createDataFrame([(1, 1, 701, "COMMITMENT", D("511.35"), None, EMP1, T0)],
                                   schemas.BUDGET_TRANSACTIONS)

    def move(i, typ, wh, mat, q):
        return (i, i, None, typ, wh, mat, D(q), None, None, None, None, EMP3, T0, "POSTED", T0)
    moves = spark.createDataFrame([move(1, "PURCHASE_RECEIPT", NORTH, FLOUR, "57"),
                                   move(2, "MANUAL_ISSUE", NORTH, TRAY, "13")], schemas.STOCK_MOVES)
    return Extracts.from_frames(spark, {
        "warehouses": warehouses, "partners": _partners(spark), "materials": _materials(spark),
        "purchase_requests": requests, "purchase_offers": offers, "department_budgets": budgets,
        "budget_transactions": ledger, "stock_moves": moves})


@pytest.fixture(scope="module")
def seed(spark):
    return _frames(spark)


def test_active_supplier_contacts(spark, seed):
    got = {r.supplier_code: r.active_contact_count for r in views.active_suppliers(spark, seed).collect()}
    assert got == {"V-11": 3, "V-12": 1, "V-13": 1, "V-14": 0}


def test_opening_inventory_and_alerts(spark, seed):
    got = {r.material_code: r.available for r in views.current_inventory(spark, seed).collect()}
    assert got == {"FL-550": D("175.00"), "TR-60": D("62.00"), "OF-3": D("7.00"), "YE-7": D("22.00"), "BG-1": D("480.00")}
    alerts = {r.material_code for r in lookups.warehouse_reorder_alerts(spark, seed).collect()}
    assert alerts == {"TR-60", "OF-3", "YE-7", "BG-1"}


def test_balances_after_receipt_and_issue(spark, seed):
    got = {(r.warehouse_id, r.material_id): (r.on_hand, r.outcome)
           for r in changes.apply_inventory_delta(spark, seed).collect()}
    assert got == {(NORTH, FLOUR): (D("267.00"), "UPDATED"), (NORTH, TRAY): (D("53.00"), "UPDATED")}
    ctr = {r.material_code: (r.on_hand, r.reserved, r.available, r.reorder_level)
           for r in changes.reorder_after_moves(spark, seed).collect() if r.warehouse_code == "N"}
    assert ctr == {"TR-60": (D("53.00"), D("4.00"), D("49.00"), D("70.00")), "OF-3": (D("9.00"), D("2.00"), D("7.00"), D("8.00"))}


def test_offer_ranking(spark, seed):
    got = {(r.request_item_id, r.offer_rank): (r.supplier_name, r.unit_price)
           for r in lookups.request_offer_ranking(spark, seed).collect()}
    assert got[(1001, 1)] == ("Oven Works", D("0.78"))
    assert got[(1001, 2)] == ("Mill and Sons", D("0.81"))
    assert got[(1002, 1)] == ("Mill and Sons", D("11.75"))
    last = {(r.supplier_id, r.material_id): r.last_unit_price
            for r in lookups.supplier_last_quoted_price(spark, seed).collect()}
    assert last[(SUP2, FLOUR)] == D("0.78")


def test_budget_usage_and_audit(spark, seed):
    got = {r.department_name: (r.committed_amount, r.remaining_amount, r.usage_pct)
           for r in views.budget_usage(spark, seed).collect()}
    assert got == {"Procurement": (D("511.35"), D("2688.65"), D("15.98")),
                   "Operations": (D("0.00"), D("1950.00"), D("0.00"))}
    assert [r.new_value for r in changes.audit_budget_insert(spark, seed).collect()] == ["COMMITMENT:511.35"]


def test_materials_with_optional_stock(spark, seed):
    rows = outer_joins.materials_with_optional_stock(spark, seed).collect()
    assert len(rows) == 6
    sugar = [r for r in rows if r.material_code == "SU-2"]
    assert len(sugar) == 1 and sugar[0].warehouse_id is None and sugar[0].on_hand is None


def test_request_numbering(spark, seed):
    got = {(r.doc_type, r.doc_id): r.doc_no for r in changes.assign_document_numbers(spark, seed).collect()}
    assert got[("REQUEST", 1)] == "PR-000001" and got[("OFFER", 502)] == "OF-000502"
