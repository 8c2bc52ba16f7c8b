"""Comparing a query's result with its reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["warehouses", "department_budgets", "partners", "materials", "purchase_requests", "purchase_offers",
          "purchase_orders", "goods_receipts", "hand_receipts", "quality_inspections", "approval_steps", "budget_transactions",
          "stock_moves"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 6))
    if isinstance(v, Decimal):
        return (1, round(float(v), 6))
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (3, str(v))


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql):
    return con.execute(sql).fetchall()


def same_rows(spark_rows, duck_rows, float_tol=1e-6):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows))
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows))
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            ok = len(x) == len(y) and all(
                p == q or (p[0] == q[0] == 1 and abs(p[1] - q[1]) <= float_tol * max(1.0, abs(q[1])))
                for p, q in zip(x, y))
            if not ok:
                return False, f"first difference: spark {x} vs sql {y}"
    return True, ""
