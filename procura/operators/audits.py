"""Constraint audits: the source system's declared rules checked over the extracts.

The source database rejects rows that break NOT NULL, unique, foreign key and
CHECK constraints; the extracts have no such guard, so each rule becomes an
audit job that reports what breaks it.  Every audit reads each table once per
rule family and aggregates before joining, so a hot key (one material in a
tenth of the moves) is collapsed by partial aggregation before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions.columns import MOVE_TYPES
from procura.plans import documents as D
from procura.plans import sql_fragments as S
from procura.plans.stock import opening_balances
from procura.sources.extracts import Extracts, extracts


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _counts(df: DataFrame, named: list[tuple[str, str, Column]], name_cols=("table_name", "column_name"),
            count_col="violation_count") -> DataFrame:
    """One scan, several conditional counts, unpivoted to rows with a non-zero count."""
    aggs = [F.count(F.when(cond, F.lit(1))).alias(f"c{i}") for i, (_, _, cond) in enumerate(named)]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias(name_cols[0]), F.lit(b).alias(name_cols[1]),
                                        F.col(f"c{i}").cast("bigint").alias(count_col))
                               for i, (a, b, _) in enumerate(named)]))
    return wide.select(rows.alias("r")).select("r.*").filter(F.col(count_col) > 0)


# ----------------------------------------------------------- not null

def audit_not_null(spark: SparkSession, source) -> DataFrame:
    """Per table and column, how many stored values break a required-value rule."""
    t = extracts(spark, source)
    decided = F.col("approval_status") != "PENDING"
    parts = [
        _counts(t.raw("stock_moves"), [("stock_moves", "material_id", F.col("material_id").isNull()),
                                       ("stock_moves", "unit_cost", F.col("unit_cost").isNull())]),
        _counts(t.raw("partners"), [
            ("partners", "employee", (F.col("partner_type") == "EMPLOYEE") & F.col("employee").isNull()),
            ("partners", "supplier", (F.col("partner_type") == "SUPPLIER") & F.col("supplier").isNull())]),
        _counts(t.raw("approval_steps"), [
            ("approval_steps", "decision_by", decided & F.col("decision_by").isNull()),
            ("approval_steps", "decision_at", decided & F.col("decision_at").isNull())]),
    ]
    return _union(parts)


AUDIT_NOT_NULL_SQL = """
SELECT * FROM (
  SELECT 'stock_moves' AS table_name, 'material_id' AS column_name, count(*) FILTER (WHERE material_id IS NULL) AS violation_count FROM stock_moves
  UNION ALL SELECT 'stock_moves', 'unit_cost', count(*) FILTER (WHERE unit_cost IS NULL) FROM stock_moves
  UNION ALL SELECT 'partners', 'employee', count(*) FILTER (WHERE partner_type = 'EMPLOYEE' AND employee IS NULL) FROM partners
  UNION ALL SELECT 'partners', 'supplier', count(*) FILTER (WHERE partner_type = 'SUPPLIER' AND supplier IS NULL) FROM partners
  UNION ALL SELECT 'approval_steps', 'decision_by', count(*) FILTER (WHERE approval_status <> 'PENDING' AND decision_by IS NULL) FROM approval_steps
  UNION ALL SELECT 'approval_steps', 'decision_at', count(*) FILTER (WHERE approval_status <> 'PENDING' AND decision_at IS NULL) FROM approval_steps
) WHERE violation_count > 0
"""


# -------------------------------------------------------------- unique

def _dupes(df: DataFrame, key_name: str, parts: list[Column]) -> DataFrame:
    """Values of a business key carried by two or more rows; a null part never collides."""
    k = df.select(*[p.cast("string").alias(f"k{i}") for i, p in enumerate(parts)])
    k = k.filter(reduce(lambda a, b: a & b, [F.col(f"k{i}").isNotNull() for i in range(len(parts))]))
    return (k.groupBy(*[f"k{i}" for i in range(len(parts))]).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") >= 2)
            .select(F.lit(key_name).alias("key_name"),
                    F.concat_ws("|", *[F.col(f"k{i}") for i in range(len(parts))]).alias("key_value"),
                    F.col("occurrences").cast("bigint")))


def audit_unique(spark: SparkSession, source) -> DataFrame:
    """Values of unique business keys that occur more than once (byte-exact comparison)."""
    t = extracts(spark, source)
    p = t.raw("partners")
    entries = (t.raw("materials").select("material_id", F.explode("stock").alias("s"))
               .select("material_id", F.col("s.warehouse_id").alias("warehouse_id")))
    req_lines = D.request_lines(t)
    return _union([
        _dupes(p, "partners.tax_number", [F.col("supplier.tax_number")]),
        _dupes(p, "partners.supplier_code", [F.col("supplier.supplier_code")]),
        _dupes(p, "partners.employee_no", [F.col("employee.employee_no")]),
        _dupes(t.raw("materials"), "materials.material_code", [F.col("material_code")]),
        _dupes(entries, "materials.stock", [F.col("material_id"), F.col("warehouse_id")]),
        _dupes(req_lines, "purchase_requests.lines", [F.col("request_id"), F.col("material_id")]),
        _dupes(t.raw("approval_steps"), "approval_steps.step",
               [F.col("target_table"), F.col("target_record_id"), F.col("step_no")]),
        _dupes(t.raw("warehouses"), "warehouses.warehouse_code", [F.col("warehouse_code")]),
        _dupes(t.raw("department_budgets"), "department_budgets.month",
               [F.col("department_name"), F.col("budget_year"), F.col("budget_month")]),
    ])


AUDIT_UNIQUE_SQL = f"""
SELECT 'partners.tax_number' AS key_name, supplier.tax_number AS key_value, count(*) AS occurrences FROM partners
  WHERE supplier.tax_number IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'partners.supplier_code', supplier.supplier_code, count(*) FROM partners
  WHERE supplier.supplier_code IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'partners.employee_no', employee.employee_no, count(*) FROM partners
  WHERE employee.employee_no IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'materials.material_code', material_code, count(*) FROM materials
  WHERE material_code IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'materials.stock', CAST(m.material_id AS VARCHAR) || '|' || CAST(s.warehouse_id AS VARCHAR), count(*)
  FROM materials m, unnest(m.stock) AS u(s) WHERE s.warehouse_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'purchase_requests.lines', CAST(request_id AS VARCHAR) || '|' || CAST(material_id AS VARCHAR), count(*)
  FROM {S.REQUEST_LINES} l WHERE material_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'approval_steps.step', target_table || '|' || CAST(target_record_id AS VARCHAR) || '|'
  || CAST(step_no AS VARCHAR), count(*) FROM approval_steps GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'warehouses.warehouse_code', warehouse_code, count(*) FROM warehouses GROUP BY 2 HAVING count(*) >= 2
UNION ALL SELECT 'department_budgets.month', department_name || '|' || CAST(budget_year AS VARCHAR) || '|'
  || CAST(budget_month AS VARCHAR), count(*) FROM department_budgets GROUP BY 2 HAVING count(*) >= 2
"""


# -------------------------------------------------- filtered unique numbers

def audit_filtered_unique(spark: SparkSession, source) -> DataFrame:
    """Document numbers shared by different documents; unnumbered documents ignored."""
    t = extracts(spark, source)

    def shared(df, id_col, no_col, doc_type):
        return (df.filter(F.col(no_col).isNotNull()).groupBy(no_col)
                .agg(F.count_distinct(id_col).alias("id_count")).filter(F.col("id_count") >= 2)
                .select(F.lit(doc_type).alias("doc_type"), F.col(no_col).alias("doc_no"),
                        F.col("id_count").cast("bigint")))

    return _union([
        shared(t.raw("purchase_requests"), "request_id", "request_no", "REQUEST"),
        shared(t.raw("purchase_offers"), "offer_id", "offer_no", "OFFER"),
        shared(D.current_orders(t, ["order_no"]), "order_id", "order_no", "ORDER"),
        shared(t.raw("goods_receipts"), "receipt_id", "receipt_no", "RECEIPT"),
        shared(t.raw("quality_inspections"), "inspection_id", "inspection_no", "INSPECTION"),
        shared(D.claims(t), "claim_id", "claim_no", "CLAIM"),
        shared(t.raw("stock_moves"), "transaction_id", "transaction_no", "TRANSACTION"),
    ])


AUDIT_FILTERED_UNIQUE_SQL = f"""
SELECT 'REQUEST' AS doc_type, request_no AS doc_no, count(DISTINCT request_id) AS id_count FROM purchase_requests
  WHERE request_no IS NOT NULL GROUP BY 2 HAVING count(DISTINCT request_id) >= 2
UNION ALL SELECT 'OFFER', offer_no, count(DISTINCT offer_id) FROM purchase_offers WHERE offer_no IS NOT NULL
  GROUP BY 2 HAVING count(DISTINCT offer_id) >= 2
UNION ALL SELECT 'ORDER', order_no, count(DISTINCT order_id) FROM {S.CURRENT_ORDERS} o WHERE order_no IS NOT NULL
  GROUP BY 2 HAVING count(DISTINCT order_id) >= 2
UNION ALL SELECT 'RECEIPT', receipt_no, count(DISTINCT receipt_id) FROM goods_receipts WHERE receipt_no IS NOT NULL
  GROUP BY 2 HAVING count(DISTINCT receipt_id) >= 2
UNION ALL SELECT 'INSPECTION', inspection_no, count(DISTINCT inspection_id) FROM quality_inspections
  WHERE inspection_no IS NOT NULL GROUP BY 2 HAVING count(DISTINCT inspection_id) >= 2
UNION ALL SELECT 'CLAIM', claim_no, count(DISTINCT claim_id) FROM {S.CLAIMS} c WHERE claim_no IS NOT NULL
  GROUP BY 2 HAVING count(DISTINCT claim_id) >= 2
UNION ALL SELECT 'TRANSACTION', transaction_no, count(DISTINCT transaction_id) FROM stock_moves
  WHERE transaction_no IS NOT NULL GROUP BY 2 HAVING count(DISTINCT transaction_id) >= 2
"""


# --------------------------------------------------------- foreign keys

#: The id column that each kind of record is known by.
RECORD_KEYS = {
    "partner": "partners.partner_id",
    "warehouse": "warehouses.warehouse_id",
    "material": "materials.material_id",
    "budget": "department_budgets.budget_id",
    "request": "purchase_requests.request_id",
    "request_item": "purchase_requests.lines.request_item_id",
    "offer_item": "purchase_offers.lines.offer_item_id",
    "order": "purchase_orders.order_id",
    "order_item": "purchase_orders.lines.order_item_id",
    "receipt": "goods_receipts.receipt_id",
    "receipt_item": "goods_receipts.lines.receipt_item_id",
}

#: References and the kind of record each one names; approval steps name theirs in ``target_table``.
FOREIGN_KEYS = {
    "purchase_requests.requested_by": "partner",
    "purchase_requests.warehouse_id": "warehouse",
    "purchase_requests.lines.material_id": "material",
    "purchase_offers.request_id": "request",
    "purchase_offers.supplier_id": "partner",
    "purchase_offers.lines.request_item_id": "request_item",
    "purchase_orders.supplier_id": "partner",
    "purchase_orders.lines.offer_item_id": "offer_item",
    "goods_receipts.order_id": "order",
    "goods_receipts.lines.order_item_id": "order_item",
    "quality_inspections.receipt_id": "receipt",
    "quality_inspections.lines.receipt_item_id": "receipt_item",
    "approval_steps.target_record_id": None,
    "budget_transactions.budget_id": "budget",
    "budget_transactions.related_order_id": "order",
    "stock_moves.material_id": "material",
    "stock_moves.warehouse_id": "warehouse",
    "materials.spec.substitute_material_id": "material",
}


def _keys_and_references(t: Extracts, table: str) -> DataFrame:
    """One row per id a table holds, from a single scan: (kind of record, id, foreign key), the last null for its own keys."""
    named = (F.when(F.col("target_table") == "PURCHASE_REQUEST", "request")
             .when(F.col("target_table") == "PURCHASE_ORDER", "order").otherwise("none"))
    columns = [(path, F.lit(kind), F.lit(None).cast("string")) for kind, path in RECORD_KEYS.items()]
    columns += [(path, F.lit(kind) if kind else named, F.lit(path)) for path, kind in FOREIGN_KEYS.items()]
    columns = [(path.split(".", 1)[1], kind, name) for path, kind, name in columns if path.split(".")[0] == table]

    def entry(value, kind, name):
        return F.struct(kind.alias("parent"), value.cast("long").alias("ref"), name.alias("fk_name"))

    def entries(values, kind, name):
        return F.transform(values, lambda value: entry(value, kind, name))
    own = [entry(F.col(c), kind, name) for c, kind, name in columns if not c.startswith("lines.")]
    # ``lines.x`` is an array of that field alone, so the scan reads no other field of the lines.
    per_line = [F.coalesce(entries(c, kind, name), F.array()) for c, kind, name in columns if c.startswith("lines.")]
    found = F.concat(F.array(*own), *per_line)
    return t.raw(table).select(F.explode(found).alias("r")).select("r.*").filter(F.col("ref").isNotNull())


def audit_foreign_keys(spark: SparkSession, source) -> DataFrame:
    """Per foreign key, how many stored references point to no parent row.

    Every table is scanned once and gives its own keys and its references
    together.  They are counted per value first (partial aggregation collapses
    a value used by millions of rows); an id then has one row per foreign key
    that uses it, and those without a row of its own key are dangling.
    """
    t = extracts(spark, source)
    tables = sorted({path.split(".")[0] for path in [*RECORD_KEYS.values(), *FOREIGN_KEYS]})
    per_value = (_union([_keys_and_references(t, table) for table in tables])
                 .groupBy("parent", "ref", "fk_name").agg(F.count(F.lit(1)).alias("n")))
    uses = per_value.groupBy("parent", "ref").agg(
        F.max(F.col("fk_name").isNull()).alias("known"), F.collect_list(F.struct("fk_name", "n")).alias("uses"))
    return (uses.filter(~F.col("known")).select(F.explode("uses").alias("u"))
            .groupBy("u.fk_name").agg(F.sum("u.n").cast("bigint").alias("dangling_count")))


def _fk_sql(name, child_from, ref, parent_sql):
    return (f"SELECT '{name}' AS fk_name, count(*) AS dangling_count FROM {child_from} "
            f"WHERE {ref} IS NOT NULL AND {ref} NOT IN ({parent_sql})")


AUDIT_FOREIGN_KEYS_SQL = "SELECT * FROM (" + "\nUNION ALL ".join([
    _fk_sql("purchase_requests.requested_by", "purchase_requests", "requested_by", "SELECT partner_id FROM partners"),
    _fk_sql("purchase_requests.warehouse_id", "purchase_requests", "warehouse_id",
            "SELECT warehouse_id FROM warehouses"),
    _fk_sql("purchase_requests.lines.material_id", "purchase_requests r, unnest(r.lines) AS u(l)", "l.material_id",
            "SELECT material_id FROM materials"),
    _fk_sql("purchase_offers.request_id", "purchase_offers", "request_id", "SELECT request_id FROM purchase_requests"),
    _fk_sql("purchase_offers.supplier_id", "purchase_offers", "supplier_id", "SELECT partner_id FROM partners"),
    _fk_sql("purchase_offers.lines.request_item_id", "purchase_offers o, unnest(o.lines) AS u(l)", "l.request_item_id",
            "SELECT l2.request_item_id FROM purchase_requests r2, unnest(r2.lines) AS u2(l2) "
            "WHERE l2.request_item_id IS NOT NULL"),
    _fk_sql("purchase_orders.supplier_id", "purchase_orders", "supplier_id", "SELECT partner_id FROM partners"),
    _fk_sql("purchase_orders.lines.offer_item_id", "purchase_orders o, unnest(o.lines) AS u(l)", "l.offer_item_id",
            "SELECT l2.offer_item_id FROM purchase_offers o2, unnest(o2.lines) AS u2(l2) "
            "WHERE l2.offer_item_id IS NOT NULL"),
    _fk_sql("goods_receipts.order_id", "goods_receipts", "order_id", "SELECT order_id FROM purchase_orders"),
    _fk_sql("goods_receipts.lines.order_item_id", "goods_receipts r, unnest(r.lines) AS u(l)", "l.order_item_id",
            "SELECT l2.order_item_id FROM purchase_orders o2, unnest(o2.lines) AS u2(l2) "
            "WHERE l2.order_item_id IS NOT NULL"),
    _fk_sql("quality_inspections.receipt_id", "quality_inspections", "receipt_id",
            "SELECT receipt_id FROM goods_receipts"),
    _fk_sql("quality_inspections.lines.receipt_item_id", "quality_inspections i, unnest(i.lines) AS u(l)",
            "l.receipt_item_id",
            "SELECT l2.receipt_item_id FROM goods_receipts r2, unnest(r2.lines) AS u2(l2) "
            "WHERE l2.receipt_item_id IS NOT NULL"),
    "SELECT 'approval_steps.target_record_id', count(*) FROM approval_steps s WHERE target_record_id IS NOT NULL AND "
    "NOT ((target_table = 'PURCHASE_REQUEST' AND target_record_id IN (SELECT request_id FROM purchase_requests)) OR "
    "(target_table = 'PURCHASE_ORDER' AND target_record_id IN (SELECT order_id FROM purchase_orders)))",
    _fk_sql("budget_transactions.budget_id", "budget_transactions", "budget_id",
            "SELECT budget_id FROM department_budgets"),
    _fk_sql("budget_transactions.related_order_id", "budget_transactions", "related_order_id",
            "SELECT order_id FROM purchase_orders"),
    _fk_sql("stock_moves.material_id", "stock_moves", "material_id", "SELECT material_id FROM materials"),
    _fk_sql("stock_moves.warehouse_id", "stock_moves", "warehouse_id", "SELECT warehouse_id FROM warehouses"),
    _fk_sql("materials.spec.substitute_material_id", "materials", "spec.substitute_material_id",
            "SELECT material_id FROM materials"),
]) + ") WHERE dangling_count > 0"


# ------------------------------------------------------------- checks

REQUEST_STATUSES = ["DRAFT", "SUBMITTED", "APPROVED", "ORDERED", "CLOSED", "CANCELLED"]
PRIORITY_CODES = ["LOW", "MEDIUM", "HIGH", "URGENT"]
REQUEST_ITEM_STATUSES = ["OPEN", "SOURCED", "PARTIAL", "COMPLETE", "CANCELLED"]
OFFER_STATUSES = ["DRAFT", "SUBMITTED", "ACCEPTED", "REJECTED", "EXPIRED"]
OFFER_ITEM_STATUSES = ["QUOTED", "AWARDED", "REJECTED", "EXPIRED"]
ORDER_STATUSES = ["DRAFT", "APPROVED", "PARTIAL", "RECEIVED", "CANCELLED"]
PAYMENT_STATUSES = ["OPEN", "PARTIAL", "PAID"]
ORDER_ITEM_STATUSES = ["OPEN", "PARTIAL", "RECEIVED", "CANCELLED"]
RECEIPT_STATUSES = ["POSTED", "PARTIAL", "REJECTED"]
INSPECTION_STATUSES = ["OPEN", "ACCEPTED", "PARTIAL", "REJECTED"]
RESOLUTION_STATUSES = ["OPEN", "CLAIMED", "CLOSED"]
CLAIM_STATUSES = ["OPEN", "SUBMITTED", "CLOSED", "CANCELLED"]
POSTING_STATUSES = ["POSTED", "VOID"]
BUDGET_TX_TYPES = ["COMMITMENT", "ADJUSTMENT", "RELEASE"]


def _not_in(c: str, values: list[str]) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(values)


def _lt(c: str, bound: int = 0, strict: bool = False) -> Column:
    return (F.col(c) <= bound) if strict else (F.col(c) < bound)


def _rule_counts(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    return _counts(df, [(name, "", cond) for name, cond in rules], ("rule_name", "_unused"), "violation_count"
                   ).drop("_unused")


def audit_checks(spark: SparkSession, source) -> DataFrame:
    """Per domain or sign rule, how many stored values break it (null passes)."""
    t = extracts(spark, source)
    req, off, ords = t.raw("purchase_requests"), t.raw("purchase_offers"), t.raw("purchase_orders")
    rec, ins = t.raw("goods_receipts"), t.raw("quality_inspections")
    ins_lines = ins.select(F.explode("lines").alias("l")).select("l.*")
    claims = ins_lines.select(F.explode("claims").alias("c")).select("c.*")
    total = F.col("accepted_qty") + F.col("rejected_qty") + F.col("quarantine_qty")
    stock = t.raw("materials").select(F.explode("stock").alias("s")).select("s.*")
    parts = [
        _rule_counts(req, [("purchase_requests.request_status", _not_in("request_status", REQUEST_STATUSES)),
                           ("purchase_requests.priority_code", _not_in("priority_code", PRIORITY_CODES))]),
        _rule_counts(req.select(F.explode("lines").alias("l")).select("l.*"), [
            ("purchase_requests.lines.item_status", _not_in("item_status", REQUEST_ITEM_STATUSES)),
            ("purchase_requests.lines.requested_qty", _lt("requested_qty", strict=True))]),
        _rule_counts(off, [("purchase_offers.offer_status", _not_in("offer_status", OFFER_STATUSES))]),
        _rule_counts(off.select(F.explode("lines").alias("l")).select("l.*"), [
            ("purchase_offers.lines.item_status", _not_in("item_status", OFFER_ITEM_STATUSES)),
            ("purchase_offers.lines.offered_qty", _lt("offered_qty", strict=True)),
            ("purchase_offers.lines.unit_price", _lt("unit_price"))]),
        _rule_counts(ords, [("purchase_orders.order_status", _not_in("order_status", ORDER_STATUSES)),
                            ("purchase_orders.payment_status", _not_in("payment_status", PAYMENT_STATUSES))]),
        _rule_counts(ords.select(F.explode("lines").alias("l")).select("l.*"), [
            ("purchase_orders.lines.item_status", _not_in("item_status", ORDER_ITEM_STATUSES)),
            ("purchase_orders.lines.ordered_qty", _lt("ordered_qty", strict=True)),
            ("purchase_orders.lines.unit_price", _lt("unit_price"))]),
        _rule_counts(rec, [("goods_receipts.receipt_status", _not_in("receipt_status", RECEIPT_STATUSES))]),
        _rule_counts(rec.select(F.explode("lines").alias("l")).select("l.*"), [
            ("goods_receipts.lines.received_qty", _lt("received_qty", strict=True)),
            ("goods_receipts.lines.accepted_qty", _lt("accepted_qty")),
            ("goods_receipts.lines.rejected_qty", _lt("rejected_qty"))]),
        _rule_counts(ins, [("quality_inspections.inspection_status",
                            _not_in("inspection_status", INSPECTION_STATUSES))]),
        _rule_counts(ins_lines, [
            ("quality_inspections.lines.resolution_status", _not_in("resolution_status", RESOLUTION_STATUSES)),
            ("quality_inspections.lines.accepted_qty", _lt("accepted_qty")),
            ("quality_inspections.lines.rejected_qty", _lt("rejected_qty")),
            ("quality_inspections.lines.quarantine_qty", _lt("quarantine_qty")),
            ("quality_inspections.lines.total_qty", total <= 0)]),
        _rule_counts(claims, [
            ("quality_inspections.lines.claims.claim_status", _not_in("claim_status", CLAIM_STATUSES)),
            ("quality_inspections.lines.claims.claimed_qty", _lt("claimed_qty", strict=True)),
            ("quality_inspections.lines.claims.unit_price", _lt("unit_price"))]),
        _rule_counts(t.raw("stock_moves"), [
            ("stock_moves.type_code", _not_in("type_code", MOVE_TYPES)),
            ("stock_moves.posting_status", _not_in("posting_status", POSTING_STATUSES)),
            ("stock_moves.quantity", _lt("quantity", strict=True))]),
        _rule_counts(t.raw("budget_transactions"), [
            ("budget_transactions.transaction_type", _not_in("transaction_type", BUDGET_TX_TYPES)),
            ("budget_transactions.amount", F.col("amount") == 0)]),
        _rule_counts(t.raw("materials"), [("materials.reorder_level", _lt("reorder_level")),
                                          ("materials.standard_cost", _lt("standard_cost"))]),
        _rule_counts(stock, [("materials.stock.on_hand", _lt("on_hand")),
                             ("materials.stock.reserved", _lt("reserved"))]),
    ]
    return _union(parts)


def _in_sql(vals):
    return "(" + ", ".join(f"'{v}'" for v in vals) + ")"


def _chk(name, src, cond):
    return f"SELECT '{name}' AS rule_name, count(*) FILTER (WHERE {cond}) AS violation_count FROM {src}"


_RL = "purchase_requests r, unnest(r.lines) AS u(l)"
_OL = "purchase_offers o, unnest(o.lines) AS u(l)"
_PL = "purchase_orders o, unnest(o.lines) AS u(l)"
_GL = "goods_receipts g, unnest(g.lines) AS u(l)"
_IL = "quality_inspections i, unnest(i.lines) AS u(l)"
_CL = "quality_inspections i, unnest(i.lines) AS u(l), unnest(l.claims) AS v(c)"
_ST = "materials m, unnest(m.stock) AS u(s)"

AUDIT_CHECKS_SQL = "SELECT * FROM (" + "\nUNION ALL ".join([
    _chk("purchase_requests.request_status", "purchase_requests", f"request_status NOT IN {_in_sql(REQUEST_STATUSES)}"),
    _chk("purchase_requests.priority_code", "purchase_requests", f"priority_code NOT IN {_in_sql(PRIORITY_CODES)}"),
    _chk("purchase_requests.lines.item_status", _RL, f"l.item_status NOT IN {_in_sql(REQUEST_ITEM_STATUSES)}"),
    _chk("purchase_requests.lines.requested_qty", _RL, "l.requested_qty <= 0"),
    _chk("purchase_offers.offer_status", "purchase_offers", f"offer_status NOT IN {_in_sql(OFFER_STATUSES)}"),
    _chk("purchase_offers.lines.item_status", _OL, f"l.item_status NOT IN {_in_sql(OFFER_ITEM_STATUSES)}"),
    _chk("purchase_offers.lines.offered_qty", _OL, "l.offered_qty <= 0"),
    _chk("purchase_offers.lines.unit_price", _OL, "l.unit_price < 0"),
    _chk("purchase_orders.order_status", "purchase_orders", f"order_status NOT IN {_in_sql(ORDER_STATUSES)}"),
    _chk("purchase_orders.payment_status", "purchase_orders", f"payment_status NOT IN {_in_sql(PAYMENT_STATUSES)}"),
    _chk("purchase_orders.lines.item_status", _PL, f"l.item_status NOT IN {_in_sql(ORDER_ITEM_STATUSES)}"),
    _chk("purchase_orders.lines.ordered_qty", _PL, "l.ordered_qty <= 0"),
    _chk("purchase_orders.lines.unit_price", _PL, "l.unit_price < 0"),
    _chk("goods_receipts.receipt_status", "goods_receipts", f"receipt_status NOT IN {_in_sql(RECEIPT_STATUSES)}"),
    _chk("goods_receipts.lines.received_qty", _GL, "l.received_qty <= 0"),
    _chk("goods_receipts.lines.accepted_qty", _GL, "l.accepted_qty < 0"),
    _chk("goods_receipts.lines.rejected_qty", _GL, "l.rejected_qty < 0"),
    _chk("quality_inspections.inspection_status", "quality_inspections",
         f"inspection_status NOT IN {_in_sql(INSPECTION_STATUSES)}"),
    _chk("quality_inspections.lines.resolution_status", _IL,
         f"l.resolution_status NOT IN {_in_sql(RESOLUTION_STATUSES)}"),
    _chk("quality_inspections.lines.accepted_qty", _IL, "l.accepted_qty < 0"),
    _chk("quality_inspections.lines.rejected_qty", _IL, "l.rejected_qty < 0"),
    _chk("quality_inspections.lines.quarantine_qty", _IL, "l.quarantine_qty < 0"),
    _chk("quality_inspections.lines.total_qty", _IL, "l.accepted_qty + l.rejected_qty + l.quarantine_qty <= 0"),
    _chk("quality_inspections.lines.claims.claim_status", _CL, f"c.claim_status NOT IN {_in_sql(CLAIM_STATUSES)}"),
    _chk("quality_inspections.lines.claims.claimed_qty", _CL, "c.claimed_qty <= 0"),
    _chk("quality_inspections.lines.claims.unit_price", _CL, "c.unit_price < 0"),
    _chk("stock_moves.type_code", "stock_moves", f"type_code NOT IN {_in_sql(MOVE_TYPES)}"),
    _chk("stock_moves.posting_status", "stock_moves", f"posting_status NOT IN {_in_sql(POSTING_STATUSES)}"),
    _chk("stock_moves.quantity", "stock_moves", "quantity <= 0"),
    _chk("budget_transactions.transaction_type", "budget_transactions",
         f"transaction_type NOT IN {_in_sql(BUDGET_TX_TYPES)}"),
    _chk("budget_transactions.amount", "budget_transactions", "amount = 0"),
    _chk("materials.reorder_level", "materials", "reorder_level < 0"),
    _chk("materials.standard_cost", "materials", "standard_cost < 0"),
    _chk("materials.stock.on_hand", _ST, "s.on_hand < 0"),
    _chk("materials.stock.reserved", _ST, "s.reserved < 0"),
]) + ") WHERE violation_count > 0"


# ----------------------------------------------------- inventory rule

def audit_inventory_rule(spark: SparkSession, source) -> DataFrame:
    """Stored balances with negative on-hand or reserved above on-hand."""
    t = extracts(spark, source)
    b = opening_balances(t)
    return (b.filter((F.col("on_hand") < 0) | (F.col("reserved") > F.col("on_hand")))
            .select("warehouse_id", "material_id", "on_hand", "reserved",
                    F.when(F.col("on_hand") < 0, F.lit("NEGATIVE_ON_HAND"))
                    .otherwise(F.lit("RESERVED_ABOVE_ON_HAND")).alias("rule")))


AUDIT_INVENTORY_RULE_SQL = f"""
SELECT warehouse_id, material_id, on_hand, reserved,
  CASE WHEN on_hand < 0 THEN 'NEGATIVE_ON_HAND' ELSE 'RESERVED_ABOVE_ON_HAND' END AS rule
FROM {S.OPENING_BALANCES} b WHERE on_hand < 0 OR reserved > on_hand
"""


# ------------------------------------------------- cross-table rules

def audit_business_rules(spark: SparkSession, source) -> DataFrame:
    """Documents breaking the cross-table rules of receipts, inspections, claims, offers and approvals."""
    t = extracts(spark, source)
    rl = D.receipt_lines(t)
    ol = D.order_lines(t)

    def rule(df, name, id_col):
        return df.select(F.lit(name).alias("rule"), F.col(id_col).cast("bigint").alias("entity_id"))

    split = rl.filter(~F.coalesce((F.col("accepted_qty") + F.col("rejected_qty")) == F.col("received_qty"),
                                  F.lit(True)))
    accepted = rl.groupBy("order_item_id").agg(F.sum("accepted_qty").alias("acc"))
    over_acc = accepted.join(ol.select("order_item_id", "ordered_qty"), "order_item_id").filter(
        F.col("acc") > F.col("ordered_qty"))
    own = ol.select("order_item_id", F.col("order_id").alias("line_order_id"))
    foreign = (rl.join(own, (rl["order_item_id"] == own["order_item_id"]) & (rl["order_id"] == own["line_order_id"]),
                       "left_anti"))
    il = D.inspection_lines(t)
    inspected = (il.groupBy("receipt_item_id")
                 .agg(F.sum(F.col("accepted_qty") + F.col("rejected_qty") + F.col("quarantine_qty")).alias("ins")))
    over_ins = inspected.join(rl.select("receipt_item_id", "received_qty"), "receipt_item_id").filter(
        F.col("ins") > F.col("received_qty"))
    claimed = il.select("inspection_item_id", "rejected_qty", "quarantine_qty",
                        F.aggregate(F.transform(F.coalesce("claims", F.array()), lambda c: c["claimed_qty"]),
                                    F.lit(None).cast("decimal(28,2)"),
                                    lambda a, v: F.when(v.isNull(), a).otherwise(
                                        (F.coalesce(a, F.lit(0).cast("decimal(28,2)")) + v).cast("decimal(28,2)")))
                        .alias("claimed"))
    over_claim = claimed.filter(F.col("claimed") > F.col("rejected_qty") + F.col("quarantine_qty"))
    offer_of_item = D.offer_lines(t).select("offer_item_id", "offer_id").distinct()
    multi = (ol.select("offer_item_id", "order_id").filter(F.col("offer_item_id").isNotNull())
             .join(offer_of_item, "offer_item_id").groupBy("offer_id")
             .agg(F.count_distinct("order_id").alias("n")).filter(F.col("n") >= 2))
    s = t.raw("approval_steps")
    doc = Window.partitionBy("target_table", "target_record_id").orderBy("step_no").rangeBetween(
        Window.unboundedPreceding, -1)
    approved = F.col("approval_status") == "APPROVED"
    flagged = s.select("approval_id", "approval_status", "decision_at",
                       F.max(F.when(~approved, F.lit(1)).otherwise(F.lit(0))).over(doc).alias("lower_open"),
                       F.max(F.when(approved, F.col("decision_at"))).over(doc).alias("lower_last_approval"))
    step_order = flagged.filter(F.col("approval_status").isin("APPROVED", "REJECTED") & (
        (F.coalesce(F.col("lower_open"), F.lit(0)) == 1) | (F.col("lower_last_approval") > F.col("decision_at"))))
    return _union([
        rule(split, "RECEIPT_SPLIT", "receipt_item_id"),
        rule(over_acc, "OVER_ACCEPTED", "order_item_id"),
        rule(foreign, "FOREIGN_ORDER_ITEM", "receipt_item_id"),
        rule(over_ins, "OVER_INSPECTED", "receipt_item_id"),
        rule(over_claim, "OVER_CLAIMED", "inspection_item_id"),
        rule(multi, "OFFER_MULTI_ORDER", "offer_id"),
        rule(step_order, "STEP_ORDER", "approval_id"),
    ]).distinct()


AUDIT_BUSINESS_RULES_SQL = f"""
SELECT DISTINCT * FROM (
SELECT 'RECEIPT_SPLIT' AS rule, receipt_item_id AS entity_id FROM {S.RECEIPT_LINES} rl
  WHERE accepted_qty + rejected_qty <> received_qty
UNION ALL SELECT 'OVER_ACCEPTED', a.order_item_id FROM (SELECT order_item_id, sum(accepted_qty) AS acc
  FROM {S.RECEIPT_LINES} r GROUP BY order_item_id) a JOIN {S.ORDER_LINES} ol ON ol.order_item_id = a.order_item_id
  WHERE a.acc > ol.ordered_qty
UNION ALL SELECT 'FOREIGN_ORDER_ITEM', rl.receipt_item_id FROM {S.RECEIPT_LINES} rl
  WHERE NOT EXISTS (SELECT 1 FROM {S.ORDER_LINES} ol WHERE ol.order_item_id = rl.order_item_id
                    AND ol.order_id = rl.order_id)
UNION ALL SELECT 'OVER_INSPECTED', x.receipt_item_id FROM (SELECT receipt_item_id,
    sum(accepted_qty + rejected_qty + quarantine_qty) AS ins FROM {S.INSPECTION_LINES} il GROUP BY receipt_item_id) x
  JOIN {S.RECEIPT_LINES} rl ON rl.receipt_item_id = x.receipt_item_id WHERE x.ins > rl.received_qty
UNION ALL SELECT 'OVER_CLAIMED', il.inspection_item_id FROM {S.INSPECTION_LINES} il
  WHERE (SELECT sum(c.claimed_qty) FROM unnest(il.claims) AS v(c)) > il.rejected_qty + il.quarantine_qty
UNION ALL SELECT 'OFFER_MULTI_ORDER', x.offer_id FROM (SELECT DISTINCT offer_item_id, offer_id FROM {S.OFFER_LINES} q) x
  JOIN {S.ORDER_LINES} ol ON ol.offer_item_id = x.offer_item_id GROUP BY x.offer_id
  HAVING count(DISTINCT ol.order_id) >= 2
UNION ALL SELECT 'STEP_ORDER', s.approval_id FROM approval_steps s
  WHERE s.approval_status IN ('APPROVED', 'REJECTED') AND EXISTS (
    SELECT 1 FROM approval_steps p WHERE p.target_table = s.target_table AND p.target_record_id = s.target_record_id
      AND p.step_no < s.step_no AND (p.approval_status <> 'APPROVED' OR p.decision_at > s.decision_at))
)
"""
