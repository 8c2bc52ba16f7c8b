"""Fixed-size reports and document listings.

Top-k reports use ``orderBy().limit(k)``: Spark plans a TakeOrderedAndProject,
where every task keeps only its best k rows, so the whole input is never
sorted or shuffled for a twenty-row answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.columns import positioned
from procura.operators.changes import (
    BUDGET_AUDITS_SQL, ORDER_STATUS_CHANGES_SQL, SOFT_DELETIONS_SQL, audit_log,
)
from procura.operators.views import ORDER_RECEIPT_STATUS_SQL, inventory_rows, order_receipt_rows
from procura.plans import documents as D
from procura.plans import sql_fragments as S
from procura.sources.extracts import extracts


def top20_inventory(spark: SparkSession, source) -> DataFrame:
    """First twenty current-inventory rows by warehouse code and material code."""
    t = extracts(spark, source)
    order = [F.col("warehouse_code").asc(), F.col("material_code").asc(), F.col("material_id").asc()]
    top = positioned(inventory_rows(t), order, 20)
    return top.select("position", "warehouse_code", "material_id", "material_code", "material_name", "on_hand",
                      "reserved", "available")


TOP20_INVENTORY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY w.warehouse_code, m.material_code, b.material_id) AS INTEGER) AS position,
  w.warehouse_code, b.material_id, m.material_code, m.material_name, b.on_hand, b.reserved,
  CAST(b.on_hand - b.reserved AS DECIMAL(18,2)) AS available
FROM {S.OPENING_BALANCES} b JOIN warehouses w ON w.warehouse_id = b.warehouse_id
JOIN materials m ON m.material_id = b.material_id
ORDER BY position LIMIT 20
"""


def top20_order_receipts(spark: SparkSession, source) -> DataFrame:
    """The twenty most recent order lines with their receipt status."""
    t = extracts(spark, source)
    order = [F.col("order_date").desc(), F.col("order_no").asc_nulls_first(), F.col("order_item_id").asc()]
    top = positioned(order_receipt_rows(t), order, 20)
    return top.select("position", "order_no", "order_date", "order_status", "order_item_id", "material_code",
                      "ordered_qty", "received_qty", "remaining_qty", "accepted_qty", "last_receipt_date")


TOP20_ORDER_RECEIPTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY order_date DESC, order_no ASC NULLS FIRST, order_item_id) AS INTEGER)
  AS position, order_no, order_date, order_status, order_item_id, material_code, ordered_qty, received_qty,
  remaining_qty, accepted_qty, last_receipt_date
FROM ({ORDER_RECEIPT_STATUS_SQL}) x ORDER BY position LIMIT 20
"""


def budget_ledger_latest20(spark: SparkSession, source) -> DataFrame:
    """The twenty latest budget ledger entries with department and month."""
    t = extracts(spark, source)
    b = t.raw("department_budgets").select("budget_id", "department_name", "budget_year", "budget_month")
    tx = D.budget_transactions(t).join(F.broadcast(b), "budget_id")
    order = [F.col("transaction_date").desc(), F.col("budget_transaction_id").desc()]
    return positioned(tx, order, 20).select(
        "position", "budget_transaction_id", "department_name", "budget_year", "budget_month", "transaction_type",
        "amount", "related_order_id", "transaction_date")


BUDGET_LEDGER_LATEST20_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY t.transaction_date DESC, t.budget_transaction_id DESC) AS INTEGER) AS position,
  t.budget_transaction_id, b.department_name, b.budget_year, b.budget_month, t.transaction_type, t.amount,
  t.related_order_id, t.transaction_date
FROM {S.DISTINCT_BUDGET_TX} t JOIN department_budgets b ON b.budget_id = t.budget_id
ORDER BY position LIMIT 20
"""


def document_listings(spark: SparkSession, source) -> DataFrame:
    """Every purchasing and stock document with its number and status."""
    t = extracts(spark, source)

    def per_id(df, id_col, no_col, status_col, doc_type):
        # Copies agree on number and status, so max() is a deterministic pick
        # that needs no deduplication first.
        return (df.groupBy(id_col).agg(F.max(no_col).alias("doc_no"), F.max(status_col).alias("status"))
                .select(F.lit(doc_type).alias("doc_type"), F.col(id_col).alias("doc_id"), "doc_no", "status"))

    orders = D.current_orders(t, ["order_no", "order_status"]).select(F.lit("ORDER").alias("doc_type"), F.col("order_id").alias("doc_id"),
                                        F.col("order_no").alias("doc_no"), F.col("order_status").alias("status"))
    return (per_id(t.raw("purchase_requests"), "request_id", "request_no", "request_status", "REQUEST")
            .unionByName(per_id(t.raw("purchase_offers"), "offer_id", "offer_no", "offer_status", "OFFER"))
            .unionByName(orders)
            .unionByName(per_id(t.raw("goods_receipts"), "receipt_id", "receipt_no", "receipt_status", "RECEIPT"))
            .unionByName(per_id(t.raw("stock_moves"), "transaction_id", "transaction_no", "posting_status",
                                "TRANSACTION")))


DOCUMENT_LISTINGS_SQL = f"""
SELECT 'REQUEST' AS doc_type, request_id AS doc_id, max(request_no) AS doc_no, max(request_status) AS status
  FROM purchase_requests GROUP BY request_id
UNION ALL SELECT 'OFFER', offer_id, max(offer_no), max(offer_status) FROM purchase_offers GROUP BY offer_id
UNION ALL SELECT 'ORDER', order_id, order_no, order_status FROM {S.CURRENT_ORDERS} o
UNION ALL SELECT 'RECEIPT', receipt_id, max(receipt_no), max(receipt_status) FROM goods_receipts GROUP BY receipt_id
UNION ALL SELECT 'TRANSACTION', transaction_id, max(transaction_no), max(posting_status) FROM stock_moves
  GROUP BY transaction_id
"""


def audit_log_latest50(spark: SparkSession, source) -> DataFrame:
    """The fifty latest audit records of status changes, ledger entries and soft deletes."""
    t = extracts(spark, source)
    order = [F.col("changed_at").desc(), F.col("table_name").asc(), F.col("record_id").desc()]
    return positioned(audit_log(t), order, 50).select(
        "position", "table_name", "record_id", "action_name", "old_value", "new_value", "changed_by", "changed_at")


AUDIT_LOG_LATEST50_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY changed_at DESC, table_name ASC, record_id DESC) AS INTEGER) AS position, *
FROM (SELECT * FROM {ORDER_STATUS_CHANGES_SQL} a UNION ALL SELECT * FROM {BUDGET_AUDITS_SQL} b
      UNION ALL SELECT * FROM {SOFT_DELETIONS_SQL} c) x
ORDER BY position LIMIT 50
"""
