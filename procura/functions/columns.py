"""Column expressions shared by the queries.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
RATE = DecimalType(9, 2)

# Document number prefixes per document type.
DOC_PREFIX = {
    "REQUEST": "PR-",
    "OFFER": "OF-",
    "ORDER": "PO-",
    "RECEIPT": "GR-",
    "TRANSACTION": "MT-",
    "INSPECTION": "QC-",
    "CLAIM": "VC-",
}

# Stock move type codes and their effect on stock.
RECEIPT_MOVE_TYPES = ["PURCHASE_RECEIPT", "MANUAL_RECEIPT", "TRANSFER_IN"]
ISSUE_MOVE_TYPES = ["MANUAL_ISSUE", "TRANSFER_OUT"]
MOVE_TYPES = RECEIPT_MOVE_TYPES + ISSUE_MOVE_TYPES

# Approver groups by id.
GROUP_NAMES = {1: "Procurement", 2: "Warehouse", 3: "Reporting"}


def col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def document_no(prefix: str, doc_id: "str | Column") -> Column:
    """Prefix plus the id left-padded with zeros to six digits, never cut."""
    s = col(doc_id).cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(s) >= 6, s).otherwise(F.lpad(s, 6, "0")))


def half_up(x: "str | Column", precision: int = 18, scale: int = 2) -> Column:
    """Round half up to ``scale`` decimals and fix the decimal type."""
    return F.round(col(x), scale).cast(DecimalType(precision, scale))


def money(x: "str | Column") -> Column:
    return col(x).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def rate_pct(numerator: "str | Column", denominator: "str | Column") -> Column:
    """numerator × 100 / denominator rounded half up to cents; 0 on a 0 or null base."""
    num, den = col(numerator), col(denominator)
    # try_cast: a rate beyond the type's range becomes null instead of
    # failing the whole job on one dirty row.
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(0).cast(RATE)).otherwise(
        F.round(num.cast("decimal(38,10)") * 100 / den, 2).try_cast(RATE))


def norm_code(c: "str | Column") -> Column:
    """Type codes compare after trimming blanks and upper-casing."""
    return F.upper(F.trim(col(c)))


def stock_effect(norm_type: "str | Column") -> Column:
    """+1 for receipt-like moves, -1 for issue-like moves, null otherwise."""
    t = col(norm_type)
    return (F.when(t.isin(RECEIPT_MOVE_TYPES), F.lit(1))
            .when(t.isin(ISSUE_MOVE_TYPES), F.lit(-1))
            .otherwise(F.lit(None).cast("int")))


def person_name(first: "str | Column", last: "str | Column") -> Column:
    """First name, one blank, last name; a missing part counts as empty text."""
    return F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "), F.coalesce(col(last), F.lit("")))


def group_name(group_id: "str | Column") -> Column:
    g = col(group_id)
    expr = F.lit(None).cast("string")
    for gid, name in sorted(GROUP_NAMES.items(), reverse=True):
        expr = F.when(g == gid, F.lit(name)).otherwise(expr)
    return expr


def positioned(df, order_cols: list, n: int):
    """Top-n rows by ``order_cols`` with a 1-based ``position`` column.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its
    own top n and only n rows per task reach the final merge, so no global
    sort or shuffle of the whole input happens.
    """
    from pyspark.sql import Window
    top = df.orderBy(*order_cols).limit(n)
    w = Window.orderBy(*order_cols)
    return top.withColumn("position", F.row_number().over(w).cast("int"))
