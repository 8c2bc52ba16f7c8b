"""Reporting views: the standing read models of purchasing and stock.

Each function takes a Spark session and an extract folder (or ``Extracts``)
and returns a lazy DataFrame.  Dimension-sized inputs (warehouses, budgets)
are broadcast because their size is fixed; joins with growing tables are left
to Catalyst and adaptive execution, which broadcast a side only after
measuring it and split skewed partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions.columns import (
    group_name, half_up, money, rate_pct, zero_money,
)
from procura.plans import documents as D
from procura.plans import sql_fragments as S
from procura.plans.stock import balances_per_material
from procura.sources.extracts import Extracts, extracts


def _arr_sum(arr: str, field: str):
    """Sum of one field over an array of structs, nulls skipped, 0 when empty."""
    return F.aggregate(F.transform(arr, lambda x: F.coalesce(x[field], F.lit(0).cast("decimal(18,2)"))),
                       F.lit(0).cast("decimal(28,2)"), lambda acc, v: (acc + v).cast("decimal(28,2)"))


def active_supplier_rows(t: Extracts) -> DataFrame:
    p = t.raw("partners")
    return p.filter(F.col("is_active") & (F.col("partner_type") == "SUPPLIER") & F.col("supplier").isNotNull())


def active_suppliers(spark: SparkSession, source) -> DataFrame:
    """Active suppliers with contact details and their number of active contacts.

    Contacts are nested in the supplier record, so the count is an array
    filter inside the row: no join, no shuffle.
    """
    t = extracts(spark, source)
    p = active_supplier_rows(t)
    contacts = F.coalesce(F.col("supplier.contacts"), F.array())
    return p.select(
        F.col("partner_id").alias("supplier_id"),
        F.col("supplier.supplier_code").alias("supplier_code"),
        F.col("legal_name").alias("supplier_name"),
        F.col("supplier.tax_number").alias("tax_number"),
        F.col("supplier.payment_term_days").alias("payment_term_days"),
        F.col("supplier.preferred_supplier").alias("preferred_supplier"),
        "email", "phone",
        F.size(F.filter(contacts, lambda c: c["is_active"])).cast("bigint").alias("active_contact_count"),
    )


ACTIVE_SUPPLIERS_SQL = """
SELECT partner_id AS supplier_id, supplier.supplier_code AS supplier_code, legal_name AS supplier_name,
  supplier.tax_number AS tax_number, supplier.payment_term_days AS payment_term_days,
  supplier.preferred_supplier AS preferred_supplier, email, phone,
  CAST(coalesce(len(list_filter(supplier.contacts, lambda c: c.is_active)), 0) AS BIGINT) AS active_contact_count
FROM partners WHERE is_active AND partner_type = 'SUPPLIER' AND supplier IS NOT NULL
"""


def inventory_rows(t: Extracts) -> DataFrame:
    """Opening balances of known warehouses with material and warehouse columns.

    Balances come out of the material rows themselves; the only join is with
    the fixed-size warehouse list, broadcast.
    """
    def build():
        b = balances_per_material(t)
        w = t.raw("warehouses").select("warehouse_id", "warehouse_code", "warehouse_name")
        return (b.join(F.broadcast(w), "warehouse_id")
                .withColumn("available", money(F.col("on_hand") - F.col("reserved"))))
    return t.memo("inventory_rows", build)


def current_inventory(spark: SparkSession, source) -> DataFrame:
    """Stored stock balance of every material in every known warehouse."""
    t = extracts(spark, source)
    return inventory_rows(t).select(
        "warehouse_id", "warehouse_code", "warehouse_name", "material_id", "material_code", "material_name",
        F.col("type_code").alias("material_type"), "unit_code", "on_hand", "reserved", "available",
        "reorder_level", "last_updated")


CURRENT_INVENTORY_SQL = f"""
SELECT b.warehouse_id, w.warehouse_code, w.warehouse_name, b.material_id, m.material_code, m.material_name,
  m.type_code AS material_type, m.unit_code, b.on_hand, b.reserved,
  CAST(b.on_hand - b.reserved AS DECIMAL(18,2)) AS available, m.reorder_level, b.last_updated
FROM {S.OPENING_BALANCES} b JOIN warehouses w ON w.warehouse_id = b.warehouse_id
JOIN materials m ON m.material_id = b.material_id
"""


def open_purchase_requests(spark: SparkSession, source) -> DataFrame:
    """Open requests (draft to ordered) with requester, warehouse, line count and fulfilment rate.

    Line counts and rates are computed inside each request row from its line
    list, so the only shuffles are the deduplication and the requester join.
    """
    t = extracts(spark, source)
    r = D.distinct_where(t, "purchase_requests",
                         F.col("request_status").isin("DRAFT", "SUBMITTED", "APPROVED", "ORDERED"))
    w = t.raw("warehouses").select("warehouse_id", "warehouse_code")
    e = D.employees(t).select(F.col("partner_id").alias("requested_by"), "employee_no",
                              F.col("full_name").alias("requested_by_name"))
    return (r.join(F.broadcast(w), "warehouse_id").join(e, "requested_by")
            .select("request_id", "request_no", "request_date", "needed_by_date", "request_status",
                    "priority_code", "warehouse_code", "employee_no", "requested_by_name",
                    F.size("lines").cast("bigint").alias("item_count"),
                    rate_pct(_arr_sum("lines", "issued_qty"), _arr_sum("lines", "requested_qty"))
                    .alias("fulfillment_rate")))


REQUEST_RATES_SQL = f"""
(SELECT r.request_id, CASE WHEN coalesce(sum(l.requested_qty), 0) = 0 THEN CAST(0 AS DECIMAL(9,2))
   ELSE CAST(round(CAST(coalesce(sum(l.issued_qty), 0) AS DOUBLE) * 100 / CAST(sum(l.requested_qty) AS DOUBLE), 2)
        AS DECIMAL(9,2)) END AS fulfillment_rate, count(l.request_item_id) AS item_count
 FROM {S.DISTINCT_REQUESTS} r LEFT JOIN (SELECT r2.request_id, l.* FROM {S.DISTINCT_REQUESTS} r2,
   unnest(r2.lines) AS u(l)) l ON l.request_id = r.request_id GROUP BY r.request_id)"""

OPEN_PURCHASE_REQUESTS_SQL = f"""
SELECT r.request_id, r.request_no, r.request_date, r.needed_by_date, r.request_status, r.priority_code,
  w.warehouse_code, e.employee_no, e.full_name AS requested_by_name, CAST(len(r.lines) AS BIGINT) AS item_count,
  x.fulfillment_rate
FROM {S.DISTINCT_REQUESTS} r JOIN warehouses w ON w.warehouse_id = r.warehouse_id
JOIN {S.EMPLOYEES} e ON e.partner_id = r.requested_by
JOIN {REQUEST_RATES_SQL} x ON x.request_id = r.request_id
WHERE r.request_status IN ('DRAFT', 'SUBMITTED', 'APPROVED', 'ORDERED')
"""


def offer_order():
    """Ranking order of competing offer lines: cheapest, earliest promise, newest offer, lowest line id."""
    return [F.col("unit_price").asc(), F.col("promised_delivery_date").asc_nulls_first(),
            F.col("offer_date").desc(), F.col("offer_item_id").asc()]


def supplier_offer_comparison(spark: SparkSession, source) -> DataFrame:
    """Every quoted line per request item, ranked across suppliers.

    The rank window is partitioned by request item, a small group (the
    competing quotes of one line), so it never gathers a large group.
    """
    t = extracts(spark, source)
    ol = D.offer_lines(t)
    r = D.requests(t).select("request_id", "request_no")
    m = t.raw("materials").select("material_id", "material_code", "material_name")
    p = t.raw("partners").select(F.col("partner_id").alias("supplier_id"), F.col("legal_name").alias("supplier_name"))
    j = ol.join(r, "request_id").join(m, "material_id").join(p, "supplier_id")
    w = Window.partitionBy("request_item_id").orderBy(*offer_order())
    return j.select("request_no", "request_item_id", "material_code", "material_name", "offer_item_id", "offer_no",
                    "supplier_name", "offered_qty", "unit_price", "promised_delivery_date",
                    F.row_number().over(w).cast("bigint").alias("offer_rank"))


SUPPLIER_OFFER_COMPARISON_SQL = f"""
SELECT r.request_no, ol.request_item_id, m.material_code, m.material_name, ol.offer_item_id, ol.offer_no,
  p.legal_name AS supplier_name, ol.offered_qty, ol.unit_price, ol.promised_delivery_date,
  CAST(row_number() OVER (PARTITION BY ol.request_item_id ORDER BY ol.unit_price ASC,
    ol.promised_delivery_date ASC NULLS FIRST, ol.offer_date DESC, ol.offer_item_id ASC) AS BIGINT) AS offer_rank
FROM {S.OFFER_LINES} ol JOIN {S.DISTINCT_REQUESTS} r ON r.request_id = ol.request_id
JOIN materials m ON m.material_id = ol.material_id JOIN partners p ON p.partner_id = ol.supplier_id
"""


def receipt_totals_per_order_item(t: Extracts) -> DataFrame:
    """Accepted quantity and last receipt date per order line, over all receipts."""
    def build():
        return (D.receipt_lines(t).groupBy("order_item_id")
                .agg(money(F.sum("accepted_qty")).alias("accepted_qty"),
                     F.max("receipt_date").alias("last_receipt_date")))
    return t.memo("receipt_totals_per_order_item", build)


def order_receipt_rows(t: Extracts) -> DataFrame:
    def build():
        ol = D.order_lines(t)
        p = t.raw("partners").select(F.col("partner_id").alias("supplier_id"),
                                     F.col("legal_name").alias("supplier_name"))
        m = t.raw("materials").select("material_id", "material_code", "material_name")
        rt = receipt_totals_per_order_item(t)
        return (ol.join(p, "supplier_id").join(m, "material_id").join(rt, "order_item_id", "left")
                .select("order_id", "order_no", "order_date", "order_status", "supplier_name", "order_item_id",
                        "material_code", "material_name", "ordered_qty", "received_qty",
                        money(F.col("ordered_qty") - F.col("received_qty")).alias("remaining_qty"),
                        F.coalesce("accepted_qty", zero_money()).alias("accepted_qty"), "last_receipt_date"))
    return t.memo("order_receipt_rows", build)


def order_receipt_status(spark: SparkSession, source) -> DataFrame:
    """Every line of every current order: ordered, received, accepted and still open."""
    return order_receipt_rows(extracts(spark, source))


ORDER_RECEIPT_STATUS_SQL = f"""
SELECT ol.order_id, ol.order_no, ol.order_date, ol.order_status, p.legal_name AS supplier_name, ol.order_item_id,
  m.material_code, m.material_name, ol.ordered_qty, ol.received_qty,
  CAST(ol.ordered_qty - ol.received_qty AS DECIMAL(18,2)) AS remaining_qty,
  CAST(coalesce(rt.accepted_qty, 0) AS DECIMAL(18,2)) AS accepted_qty, rt.last_receipt_date
FROM {S.ORDER_LINES} ol JOIN partners p ON p.partner_id = ol.supplier_id
JOIN materials m ON m.material_id = ol.material_id
LEFT JOIN (SELECT order_item_id, sum(accepted_qty) AS accepted_qty, max(receipt_date) AS last_receipt_date
           FROM {S.RECEIPT_LINES} GROUP BY order_item_id) rt ON rt.order_item_id = ol.order_item_id
"""


def approval_documents(t: Extracts) -> DataFrame:
    """Requests and current orders as approval targets, one key for both.

    One union instead of two conditional left joins: the pending steps then
    join a single frame on (target_table, target_record_id).
    """
    def build():
        e = D.employees(t).select(F.col("partner_id").alias("party_id"), F.col("full_name").alias("party_name"))
        p = t.raw("partners").select(F.col("partner_id").alias("party_id"), F.col("legal_name").alias("party_name"))
        req = (D.requests(t).select(F.lit("PURCHASE_REQUEST").alias("target_table"),
                                    F.col("request_id").alias("target_record_id"),
                                    F.col("request_no").alias("document_no"),
                                    F.col("request_date").alias("document_date"),
                                    F.col("request_status").alias("current_status"),
                                    F.col("requested_by").alias("party_id"))
               .join(e, "party_id", "left"))
        ordr = (D.current_orders(t, ["order_no", "order_date", "order_status", "supplier_id"]).select(F.lit("PURCHASE_ORDER").alias("target_table"),
                                           F.col("order_id").alias("target_record_id"),
                                           F.col("order_no").alias("document_no"),
                                           F.col("order_date").alias("document_date"),
                                           F.col("order_status").alias("current_status"),
                                           F.col("supplier_id").alias("party_id"))
                .join(p, "party_id", "left"))
        return req.unionByName(ordr).drop("party_id")
    return t.memo("approval_documents", build)


def pending_approvals(spark: SparkSession, source) -> DataFrame:
    """Every pending approval step with its document, status and main party."""
    t = extracts(spark, source)
    s = t.raw("approval_steps").filter(F.col("approval_status") == "PENDING")
    docs = approval_documents(t)
    return (s.join(docs, ["target_table", "target_record_id"], "left")
            .select("approval_id", "target_table", "target_record_id", "step_no",
                    group_name("assigned_group_id").alias("assigned_group"), "document_no",
                    F.col("document_date").cast("timestamp_ntz").alias("document_date"), "current_status",
                    F.col("party_name").alias("main_party_name"), "created_at"))


PENDING_APPROVALS_SQL = f"""
SELECT s.approval_id, s.target_table, s.target_record_id, s.step_no,
  CASE s.assigned_group_id WHEN 1 THEN 'Procurement' WHEN 2 THEN 'Warehouse' WHEN 3 THEN 'Reporting' END
    AS assigned_group,
  coalesce(r.request_no, o.order_no) AS document_no,
  CAST(coalesce(r.request_date, o.order_date) AS TIMESTAMP) AS document_date,
  coalesce(r.request_status, o.order_status) AS current_status,
  coalesce(e.full_name, p.legal_name) AS main_party_name, s.created_at
FROM approval_steps s
LEFT JOIN {S.DISTINCT_REQUESTS} r ON s.target_table = 'PURCHASE_REQUEST' AND r.request_id = s.target_record_id
LEFT JOIN {S.CURRENT_ORDERS} o ON s.target_table = 'PURCHASE_ORDER' AND o.order_id = s.target_record_id
LEFT JOIN {S.EMPLOYEES} e ON e.partner_id = r.requested_by
LEFT JOIN partners p ON p.partner_id = o.supplier_id
WHERE s.approval_status = 'PENDING'
"""


def committed_per_budget(t: Extracts) -> DataFrame:
    """Signed sum of all ledger entries per budget id."""
    def build():
        return (D.budget_transactions(t).groupBy("budget_id")
                .agg(money(F.sum("amount")).alias("committed_amount")))
    return t.memo("committed_per_budget", build)


def budget_usage_rows(t: Extracts) -> DataFrame:
    def build():
        b = t.raw("department_budgets")
        c = committed_per_budget(t)
        j = F.broadcast(b).join(c, "budget_id", "left").withColumn(
            "committed_amount", F.coalesce("committed_amount", zero_money()))
        return j.select("budget_id", "department_name", "budget_year", "budget_month", "budget_amount",
                        "alert_threshold_pct", "committed_amount",
                        money(F.col("budget_amount") - F.col("committed_amount")).alias("remaining_amount"),
                        rate_pct("committed_amount", "budget_amount").alias("usage_pct"))
    return t.memo("budget_usage_rows", build)


def budget_usage(spark: SparkSession, source) -> DataFrame:
    """Each monthly department budget with committed, remaining and usage percentage."""
    return budget_usage_rows(extracts(spark, source))


BUDGET_USAGE_SQL = f"""
SELECT b.budget_id, b.department_name, b.budget_year, b.budget_month, b.budget_amount, b.alert_threshold_pct,
  CAST(coalesce(c.amt, 0) AS DECIMAL(18,2)) AS committed_amount,
  CAST(b.budget_amount - coalesce(c.amt, 0) AS DECIMAL(18,2)) AS remaining_amount,
  CASE WHEN b.budget_amount = 0 THEN CAST(0 AS DECIMAL(9,2))
    ELSE CAST(round(CAST(coalesce(c.amt, 0) AS DOUBLE) * 100 / CAST(b.budget_amount AS DOUBLE), 2) AS DECIMAL(9,2))
  END AS usage_pct
FROM department_budgets b
LEFT JOIN (SELECT budget_id, sum(amount) AS amt FROM {S.DISTINCT_BUDGET_TX} GROUP BY budget_id) c
  ON c.budget_id = b.budget_id
"""


def inspection_summary(spark: SparkSession, source) -> DataFrame:
    """Inspection results line by line with receipt, order, material and inspector."""
    t = extracts(spark, source)
    il = D.inspection_lines(t)
    r = D.receipts(t).select("receipt_id", "receipt_no", F.col("order_id").alias("receipt_order_id"))
    o = D.current_orders(t, ["order_no"]).select(F.col("order_id").alias("receipt_order_id"), "order_no")
    m = t.raw("materials").select("material_id", "material_code", "material_name")
    e = D.employees(t).select(F.col("partner_id").alias("inspected_by"), F.col("full_name").alias("inspected_by_name"))
    return (il.join(r, "receipt_id").join(o, "receipt_order_id").join(m, "material_id").join(e, "inspected_by")
            .select("inspection_item_id", "inspection_id", "inspection_no", "inspection_date", "inspection_status",
                    "receipt_no", "order_no", "material_code", "material_name", "accepted_qty", "rejected_qty",
                    "quarantine_qty", "defect_code", "resolution_status", "inspected_by_name"))


INSPECTION_SUMMARY_SQL = f"""
SELECT il.inspection_item_id, il.inspection_id, il.inspection_no, il.inspection_date, il.inspection_status,
  r.receipt_no, o.order_no, m.material_code, m.material_name, il.accepted_qty, il.rejected_qty, il.quarantine_qty,
  il.defect_code, il.resolution_status, e.full_name AS inspected_by_name
FROM {S.INSPECTION_LINES} il JOIN {S.DISTINCT_RECEIPTS} r ON r.receipt_id = il.receipt_id
JOIN {S.CURRENT_ORDERS} o ON o.order_id = r.order_id
JOIN materials m ON m.material_id = il.material_id
JOIN {S.EMPLOYEES} e ON e.partner_id = il.inspected_by
"""


def open_claim_rows(t: Extracts) -> DataFrame:
    def build():
        c = D.claims(t).filter(F.col("claim_status").isin("OPEN", "SUBMITTED"))
        p = t.raw("partners").select(F.col("partner_id").alias("supplier_id"),
                                     F.col("legal_name").alias("supplier_name"))
        m = t.raw("materials").select(F.col("material_id").alias("line_material_id"), "material_code",
                                      "material_name")
        o = D.current_orders(t, ["order_no"])
        return (c.join(p, "supplier_id").join(m, "line_material_id").join(o, "order_id", "left")
                .select("claim_item_id", "claim_id", "claim_no", "claim_date", "claim_status", "supplier_name",
                        "order_no", "inspection_no", "material_code", "material_name", "claimed_qty", "unit_price",
                        half_up(F.col("claimed_qty") * F.col("unit_price")).alias("claimed_line_amount"),
                        "settlement_amount", "claim_reason"))
    return t.memo("open_claim_rows", build)


def open_vendor_claims(spark: SparkSession, source) -> DataFrame:
    """Open and submitted vendor claim lines with supplier, order, inspection and amount."""
    return open_claim_rows(extracts(spark, source))


OPEN_VENDOR_CLAIMS_SQL = f"""
SELECT c.claim_item_id, c.claim_id, c.claim_no, c.claim_date, c.claim_status, p.legal_name AS supplier_name,
  o.order_no, c.inspection_no, m.material_code, m.material_name, c.claimed_qty, c.unit_price,
  CAST(round(c.claimed_qty * c.unit_price, 2) AS DECIMAL(18,2)) AS claimed_line_amount, c.settlement_amount,
  c.claim_reason
FROM {S.CLAIMS} c JOIN partners p ON p.partner_id = c.supplier_id
JOIN materials m ON m.material_id = c.line_material_id
LEFT JOIN {S.CURRENT_ORDERS} o ON o.order_id = c.order_id
WHERE c.claim_status IN ('OPEN', 'SUBMITTED')
"""
