"""Building blocks on small hand-made rows, odd cases included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pyspark.sql import functions as F

from procura.functions.columns import document_no, half_up, norm_code, rate_pct, stock_effect
from procura.functions.keys import assign_ids
from procura.operators import changes, stock_review
from procura.sources import schemas
from procura.sources.extracts import Extracts


def test_document_numbers_pad_but_never_cut(spark):
    df = spark.createDataFrame([(1,), (123456,), (1234567,), (None,)], "id long")
    got = [r.no for r in df.select(document_no("PR-", "id").alias("no")).collect()]
    assert got == ["PR-000001", "PR-123456", "PR-1234567", None]


def test_half_up_and_rates(spark):
    df = spark.createDataFrame([(Decimal("1.005"), Decimal("2.00"), Decimal("3.00")),
                                (Decimal("-1.005"), Decimal("0.00"), Decimal("0.00")),
                                (None, Decimal("1.00"), None)],
                               "x decimal(18,3), a decimal(18,2), b decimal(18,2)")
    rows = df.select(half_up("x").alias("h"), rate_pct("a", "b").alias("r")).collect()
    assert [r.h for r in rows] == [Decimal("1.01"), Decimal("-1.01"), None]
    assert [r.r for r in rows] == [Decimal("66.67"), Decimal("0.00"), Decimal("0.00")]


def test_move_type_normalisation(spark):
    df = spark.createDataFrame([(" transfer_in ",), ("MANUAL_ISSUE",), ("SCRAP",), (None,)], "t string")
    rows = df.select(stock_effect(norm_code("t")).alias("e")).collect()
    assert [r.e for r in rows] == [1, -1, None, None]


def test_assign_ids_dense_unique_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(13)
    out = assign_ids(df, ["k"], "new_id", 100).collect()
    by_k = sorted((r.k, r.new_id) for r in out)
    assert [i for _, i in by_k] == list(range(101, 5101))


def _materials(spark, rows):
    data = [(mid, f"M{mid}", "n", "T", "EA", Decimal("5.00"), Decimal("2.00"), 1, False, True,
             None if sub is None else (None, None, None, None, sub), stock) for mid, sub, stock in rows]
    return spark.createDataFrame(data, schemas.MATERIALS)


def _moves(spark, rows):
    base = dt.datetime(2025, 1, 1)
    data = [(i, i, None, typ, wh, mat, None if q is None else Decimal(q), None, None, None, None, 1,
             base + dt.timedelta(days=i), "POSTED", base + dt.timedelta(days=i)) for i, typ, wh, mat, q in rows]
    return spark.createDataFrame(data, schemas.STOCK_MOVES)


def test_inventory_delta_outcomes(spark):
    # Made-up stock: one material with balances in warehouses 1-3 and a few moves against them.
    now = dt.datetime(2024, 12, 31)
    stock = lambda wh, on, res: [(1, wh, Decimal(on), Decimal(res), now)]
    m = _materials(spark, [(10, None, stock(1, "5", "0") + stock(2, "5", "4") + stock(3, "1", "0"))])
    mv = _moves(spark, [
        (1, "manual_issue ", 1, 10, "3"),       # 5 - 3 = 2: updated
        (2, "MANUAL_ISSUE", 2, 10, "2"),        # 5 - 2 = 3 < reserved 4: 51002, stays 5
        (3, "TRANSFER_IN", 4, 10, "7"),         # no balance, positive: inserted
        (4, "TRANSFER_OUT", 5, 10, "1"),        # no balance, negative: 51001
        (5, "TRANSFER_IN", 3, 10, "2"),         # +2 and -2 on warehouse 3: zero delta, no row
        (6, "TRANSFER_OUT", 3, 10, "2"),
        (7, "BOGUS", 1, 10, "100"),             # unknown type: ignored
        (8, "TRANSFER_IN", 1, None, "100"),     # no material: ignored
        (9, "TRANSFER_IN", 1, 10, "-4"),        # non-positive quantity: ignored
        (1, "manual_issue ", 1, 10, "3"),       # repeated delivery of move 1
    ])
    t = Extracts.from_frames(spark, {"materials": m, "stock_moves": mv})
    got = {r.warehouse_id: (r.qty_delta, r.on_hand, r.reserved, r.outcome)
           for r in changes.apply_inventory_delta(spark, t).collect()}
    assert got == {1: (Decimal("-3.00"), Decimal("2.00"), Decimal("0.00"), "UPDATED"),
                   2: (Decimal("-2.00"), Decimal("5.00"), Decimal("4.00"), "51002"),
                   4: (Decimal("7.00"), Decimal("7.00"), Decimal("0.00"), "INSERTED"),
                   5: (Decimal("-1.00"), None, None, "51001")}


def test_ledger_delta_between_snapshots(spark):
    cols = "warehouse_id long, material_id long, type_code string, quantity decimal(18,2)"
    before = spark.createDataFrame([(1, 10, "TRANSFER_IN", Decimal("5")), (1, 10, "MANUAL_ISSUE", Decimal("2")),
                                    (2, 20, "TRANSFER_IN", Decimal("4"))], cols)
    # Made-up change: the issue was edited to 3, warehouse 2's receipt deleted, a new receipt added,
    # and an invalid row added that must count as nothing.
    after = spark.createDataFrame([(1, 10, "TRANSFER_IN", Decimal("5")), (1, 10, "MANUAL_ISSUE", Decimal("3")),
                                   (3, 30, " transfer_in", Decimal("7")), (3, 30, "BOGUS", Decimal("9"))], cols)
    got = {(r.warehouse_id, r.material_id): r.qty_delta for r in changes.ledger_delta(before, after).collect()}
    assert got == {(1, 10): Decimal("-1.00"), (2, 20): Decimal("-4.00"), (3, 30): Decimal("7.00")}


def test_ids_over_many_partitions(spark):
    from procura.functions.keys import assign_ids
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "65536", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "65536"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        rows = spark.range(20_000).selectExpr("id * 7 % 20000 as k", "repeat(sha2(cast(id as string), 512), 4) as wide")
        got = assign_ids(rows, ["k"], "new_id", 100).select("k", "new_id").collect()
        assert len(got) == 20_000 and all(r.new_id == r.k + 101 for r in got)
    finally:
        for key in small:
            spark.conf.unset(key)


def test_stock_is_valued_from_the_latest_receipts(spark):
    # Made-up moves: 4 at 1.00 and 6 at 2.00 on one day, 3 without a cost on the next, 5 issued; 8 of 13 are left.
    day = dt.datetime(2025, 3, 1, 8)

    def move(i, typ, qty, cost, hours):
        at = day + dt.timedelta(hours=hours)
        return (i, i, None, typ, 1, 10, Decimal(qty), None if cost is None else Decimal(cost), None, None, None, 1, at, "POSTED", at)
    moves = spark.createDataFrame([move(1, "MANUAL_RECEIPT", "4", "1.00", 0), move(2, "MANUAL_RECEIPT", "6", "2.00", 1),
                                   move(3, "MANUAL_RECEIPT", "3", None, 24), move(4, "MANUAL_ISSUE", "5", None, 48)],
                                  schemas.STOCK_MOVES)
    t = Extracts.from_frames(spark, {"stock_moves": moves, "materials": _materials(spark, [(10, None, [])])})
    r, = stock_review.fifo_stock_value(spark, t).collect()
    assert (r.on_hand, r.stock_value, r.opening_qty, r.uncosted_qty) == (8, 10, 0, 3)
    assert r.oldest_receipt == dt.date(2025, 3, 1)


def test_stock_value_keeps_a_missing_warehouse_apart(spark):
    """Its last day is taken in part but not opened, so that part counts as opening stock."""
    row = lambda i, kind, qty, cost, day, warehouse: (i, 1, "MT-1", kind, warehouse, 10, Decimal(qty), cost and Decimal(cost), None, None, None, 1,
                                                      day and dt.datetime(2025, 3, day), "POSTED", dt.datetime(2025, 3, 9))
    moves = [row(1, "MANUAL_RECEIPT", 3, 2, 1, None), row(2, "MANUAL_RECEIPT", 5, 4, 1, None), row(3, "MANUAL_ISSUE", 4, None, 2, None),
             row(4, "MANUAL_RECEIPT", 3, 2, None, 7), row(5, "MANUAL_RECEIPT", 5, 4, 1, 7), row(6, "MANUAL_ISSUE", 2, None, None, 7)]
    t = Extracts.from_frames(spark, {"stock_moves": spark.createDataFrame(moves + moves[:2], schemas.STOCK_MOVES),
                                     "materials": _materials(spark, [(10, None, [])])})
    found = {r.warehouse_id: tuple(r)[2:] for r in stock_review.fifo_stock_value(spark, t).collect()}
    assert found == {None: (4, 8, 4, 0, dt.date(2025, 3, 1)), 7: (6, 22, 1, 0, dt.date(2025, 3, 1))}


def test_stock_value_drops_repeated_moves_once(spark, sf_small):
    found = stock_review.fifo_stock_value(spark, sf_small)
    assert found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and "ExistingRDD" not in plan and plan.count("stock_moves.parquet") == 1


def test_repeated_moves_are_dropped_without_sorting_all_moves(spark, sf_small):
    from procura.plans.stock import valid_moves
    m = valid_moves(Extracts(spark, sf_small)).select("warehouse_id", "material_id", "transaction_item_id", "signed_qty")
    assert m.count() == m.select("transaction_item_id").distinct().count() > 0
    assert "SortAggregate" not in m._jdf.queryExecution().executedPlan().toString()
