"""Change-driven operators: what the source system does on every insert or update.

The source system keeps documents consistent with row triggers (numbering,
approval fan-out, status sync, stock balances, audit trail).  Here each of
those rules is an operator over a whole batch of changes: it returns the
derived rows, and where the rule rewrites a table, a companion function
returns the new snapshot of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.functions.columns import DOC_PREFIX, document_no, money, norm_code, stock_effect
from procura.functions.keys import assign_ids
from procura.plans import documents as D
from procura.plans import sql_fragments as S
from procura.plans.stock import net_deltas, opening_balances
from procura.sources.extracts import Extracts, extracts

# Active approval rules: (rule id, target table, step number, approver group id).
APPROVAL_RULES = [
    (1, "PURCHASE_REQUEST", 1, 2),
    (2, "PURCHASE_REQUEST", 2, 1),
    (3, "PURCHASE_ORDER", 1, 1),
]


# ---------------------------------------------------------------- numbering

def unnumbered_documents(t: Extracts) -> DataFrame:
    """Every distinct document without a stored number, with its type.

    Numbers are taken per document id with ``max``, which repeated rows do
    not change, so no deduplicating shuffle is needed before the aggregate.
    """
    def per_id(df, id_col, no_col, doc_type):
        return (df.groupBy(id_col).agg(F.max(no_col).alias("doc_no"))
                .filter(F.col("doc_no").isNull())
                .select(F.lit(doc_type).alias("doc_type"), F.col(id_col).alias("doc_id")))

    orders = D.current_orders(t, ["order_no"]).filter(F.col("order_no").isNull()).select(
        F.lit("ORDER").alias("doc_type"), F.col("order_id").alias("doc_id"))
    claim_rows = (t.raw("quality_inspections").select(F.explode("lines").alias("l"))
                  .select(F.explode("l.claims").alias("c")).select("c.claim_id", "c.claim_no"))
    parts = [
        per_id(t.raw("purchase_requests"), "request_id", "request_no", "REQUEST"),
        per_id(t.raw("purchase_offers"), "offer_id", "offer_no", "OFFER"),
        orders,
        per_id(t.raw("goods_receipts"), "receipt_id", "receipt_no", "RECEIPT"),
        per_id(t.raw("quality_inspections"), "inspection_id", "inspection_no", "INSPECTION"),
        per_id(claim_rows, "claim_id", "claim_no", "CLAIM"),
        per_id(t.raw("stock_moves"), "transaction_id", "transaction_no", "TRANSACTION"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numbered(doc_type_col: str = "doc_type", doc_id_col: str = "doc_id"):
    """Document number column for a (doc_type, doc_id) frame."""
    expr = F.lit(None).cast("string")
    for doc_type, prefix in DOC_PREFIX.items():
        expr = F.when(F.col(doc_type_col) == doc_type, document_no(prefix, doc_id_col)).otherwise(expr)
    return expr


def assign_document_numbers(spark: SparkSession, source) -> DataFrame:
    """Numbers for every unnumbered document: type prefix plus the id padded to six digits."""
    t = extracts(spark, source)
    return unnumbered_documents(t).withColumn("doc_no", numbered())


_NO_SQL = "(prefix || CASE WHEN length(CAST(id AS VARCHAR)) >= 6 THEN CAST(id AS VARCHAR) ELSE lpad(CAST(id AS VARCHAR), 6, '0') END)"

ASSIGN_DOCUMENT_NUMBERS_SQL = f"""
WITH d AS (
  SELECT 'REQUEST' AS doc_type, 'PR-' AS prefix, request_id AS id FROM purchase_requests GROUP BY request_id
    HAVING max(request_no) IS NULL
  UNION ALL SELECT 'OFFER', 'OF-', offer_id FROM purchase_offers GROUP BY offer_id HAVING max(offer_no) IS NULL
  UNION ALL SELECT 'ORDER', 'PO-', order_id FROM {S.CURRENT_ORDERS} o WHERE order_no IS NULL
  UNION ALL SELECT 'RECEIPT', 'GR-', receipt_id FROM goods_receipts GROUP BY receipt_id HAVING max(receipt_no) IS NULL
  UNION ALL SELECT 'INSPECTION', 'QC-', inspection_id FROM quality_inspections GROUP BY inspection_id
    HAVING max(inspection_no) IS NULL
  UNION ALL SELECT 'CLAIM', 'VC-', claim_id FROM {S.CLAIMS} c GROUP BY claim_id HAVING max(claim_no) IS NULL
  UNION ALL SELECT 'TRANSACTION', 'MT-', transaction_id FROM stock_moves GROUP BY transaction_id
    HAVING max(transaction_no) IS NULL)
SELECT doc_type, id AS doc_id, {_NO_SQL} AS doc_no FROM d
"""


# ------------------------------------------------------- approval fan-out

def _rules_for(target_table: str):
    rules = [r for r in APPROVAL_RULES if r[1] == target_table]
    return F.array(*[F.struct(F.lit(rid).cast("long").alias("approval_rule_id"),
                              F.lit(step).cast("int").alias("step_no"),
                              F.lit(group).cast("long").alias("assigned_group_id")) for rid, _, step, group in rules])


def new_approval_steps(t: Extracts, target_table: str, docs: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Pending steps for documents (target_record_id, created_at) that have none yet.

    The rules are a constant array exploded inside each document row, so the
    fan-out needs no join with a rules table.  New ids continue after the
    largest approval id in use.
    """
    steps = t.raw("approval_steps")
    have = steps.filter(F.col("target_table") == target_table).select("target_record_id")
    missing = docs.join(have, "target_record_id", "left_anti")
    fan = (missing.select("target_record_id", "created_at", F.explode(_rules_for(target_table)).alias("r"))
           .select(F.lit(target_table).alias("target_table"), "target_record_id", "r.approval_rule_id",
                   "r.step_no", "r.assigned_group_id", F.lit("PENDING").alias("approval_status"), "created_at"))
    if start is None:
        start = steps.agg(F.max("approval_id"))
    return assign_ids(fan, ["target_record_id", "step_no"], "approval_id", start)


def create_request_approval_steps(spark: SparkSession, source) -> DataFrame:
    """Pending approval steps (two per request) for every request that has none yet."""
    t = extracts(spark, source)
    docs = D.requests(t).select(F.col("request_id").alias("target_record_id"), "created_at")
    return new_approval_steps(t, "PURCHASE_REQUEST", docs)


def create_order_approval_steps(spark: SparkSession, source) -> DataFrame:
    """A pending approval step for every current purchase order that has none yet."""
    t = extracts(spark, source)
    docs = D.current_orders(t, ["created_at"]).select(F.col("order_id").alias("target_record_id"), "created_at")
    return new_approval_steps(t, "PURCHASE_ORDER", docs)


CREATE_REQUEST_APPROVAL_STEPS_SQL = f"""
SELECT 'PURCHASE_REQUEST' AS target_table, r.request_id AS target_record_id, CAST(x.rule_id AS BIGINT) AS approval_rule_id,
  CAST(x.step_no AS INTEGER) AS step_no, CAST(x.grp AS BIGINT) AS assigned_group_id, 'PENDING' AS approval_status,
  r.created_at, (SELECT coalesce(max(approval_id), 0) FROM approval_steps)
    + row_number() OVER (ORDER BY r.request_id, x.step_no) AS approval_id
FROM {S.DISTINCT_REQUESTS} r, (VALUES (1, 1, 2), (2, 2, 1)) x(rule_id, step_no, grp)
WHERE NOT EXISTS (SELECT 1 FROM approval_steps s WHERE s.target_table = 'PURCHASE_REQUEST'
                  AND s.target_record_id = r.request_id)
"""

CREATE_ORDER_APPROVAL_STEPS_SQL = f"""
SELECT 'PURCHASE_ORDER' AS target_table, o.order_id AS target_record_id, CAST(3 AS BIGINT) AS approval_rule_id,
  CAST(1 AS INTEGER) AS step_no, CAST(1 AS BIGINT) AS assigned_group_id, 'PENDING' AS approval_status, o.created_at,
  (SELECT coalesce(max(approval_id), 0) FROM approval_steps) + row_number() OVER (ORDER BY o.order_id) AS approval_id
FROM {S.CURRENT_ORDERS} o
WHERE NOT EXISTS (SELECT 1 FROM approval_steps s WHERE s.target_table = 'PURCHASE_ORDER'
                  AND s.target_record_id = o.order_id)
"""


# ------------------------------------------------------------ status sync

def step_verdicts(steps: DataFrame) -> DataFrame:
    """Per document: any rejected step, all steps approved."""
    return (steps.groupBy("target_table", "target_record_id")
            .agg(F.bool_or(F.col("approval_status") == "REJECTED").alias("any_rejected"),
                 F.bool_and(F.col("approval_status") == "APPROVED").alias("all_approved")))


def document_statuses(t: Extracts) -> DataFrame:
    """Stored status of every request and current order, keyed like approval steps."""
    def build():
        req = D.requests(t).select(F.lit("PURCHASE_REQUEST").alias("target_table"),
                                   F.col("request_id").alias("target_record_id"),
                                   F.col("request_status").alias("old_status"))
        ordr = D.current_orders(t, ["order_status"]).select(F.lit("PURCHASE_ORDER").alias("target_table"),
                                          F.col("order_id").alias("target_record_id"),
                                          F.col("order_status").alias("old_status"))
        return req.unionByName(ordr)
    return t.memo("document_statuses", build)


def synced_statuses(verdicts: DataFrame, docs: DataFrame) -> DataFrame:
    new = (F.when(F.coalesce(F.col("any_rejected"), F.lit(False)), F.lit("CANCELLED"))
           .when(F.coalesce(F.col("all_approved"), F.lit(False)), F.lit("APPROVED"))
           .otherwise(F.col("old_status")))
    return (docs.join(verdicts, ["target_table", "target_record_id"])
            .select("target_table", "target_record_id", "old_status", new.alias("new_status"))
            .withColumn("changed", ~F.col("old_status").eqNullSafe(F.col("new_status"))))


def sync_document_status(spark: SparkSession, source) -> DataFrame:
    """Each request's and order's status derived from its approval steps."""
    t = extracts(spark, source)
    return synced_statuses(step_verdicts(t.raw("approval_steps")), document_statuses(t))


SYNC_DOCUMENT_STATUS_SQL = f"""
WITH v AS (SELECT target_table, target_record_id, bool_or(approval_status = 'REJECTED') AS any_rejected,
             bool_and(approval_status = 'APPROVED') AS all_approved FROM approval_steps
           GROUP BY target_table, target_record_id),
d AS (SELECT 'PURCHASE_REQUEST' AS target_table, request_id AS target_record_id, request_status AS old_status
      FROM {S.DISTINCT_REQUESTS} r
      UNION ALL SELECT 'PURCHASE_ORDER', order_id, order_status FROM {S.CURRENT_ORDERS} o)
SELECT d.target_table, d.target_record_id, d.old_status,
  CASE WHEN v.any_rejected THEN 'CANCELLED' WHEN v.all_approved THEN 'APPROVED' ELSE d.old_status END AS new_status,
  d.old_status IS DISTINCT FROM (CASE WHEN v.any_rejected THEN 'CANCELLED' WHEN v.all_approved THEN 'APPROVED'
    ELSE d.old_status END) AS changed
FROM d JOIN v ON v.target_table = d.target_table AND v.target_record_id = d.target_record_id
"""


# ------------------------------------------------------------- audit trail

AUDIT_COLUMNS = ["table_name", "record_id", "action_name", "old_value", "new_value", "changed_by", "changed_at"]


def order_status_changes(versions: DataFrame) -> DataFrame:
    """Audit rows for every status change between consecutive versions of an order.

    The window groups the versions of one order, a handful of rows, so
    the partitioning by order id never gathers a large group.
    """
    w = Window.partitionBy("order_id").orderBy("updated_at")
    prev = versions.select("order_id", "order_status", "approved_by", "created_by", "updated_at",
                           F.lag("order_status").over(w).alias("prev_status"),
                           F.row_number().over(w).alias("version_no"))
    return (prev.filter((F.col("version_no") > 1) & ~F.col("prev_status").eqNullSafe(F.col("order_status")))
            .select(F.lit("PurchaseOrders").alias("table_name"), F.col("order_id").alias("record_id"),
                    F.lit("STATUS_CHANGE").alias("action_name"), F.col("prev_status").alias("old_value"),
                    F.col("order_status").alias("new_value"),
                    F.coalesce("approved_by", "created_by").alias("changed_by"),
                    F.col("updated_at").alias("changed_at")))


def audit_order_status_change(spark: SparkSession, source) -> DataFrame:
    """An audit record for every change of an order's status between consecutive versions."""
    t = extracts(spark, source)
    return order_status_changes(D.order_versions(t))


ORDER_STATUS_CHANGES_SQL = """
(SELECT 'PurchaseOrders' AS table_name, order_id AS record_id, 'STATUS_CHANGE' AS action_name,
   prev_status AS old_value, order_status AS new_value, coalesce(approved_by, created_by) AS changed_by,
   updated_at AS changed_at
 FROM (SELECT *, lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_at) AS prev_status,
         row_number() OVER (PARTITION BY order_id ORDER BY updated_at) AS version_no
       FROM (SELECT DISTINCT order_id, order_status, approved_by, created_by, updated_at FROM purchase_orders))
 WHERE version_no > 1 AND prev_status IS DISTINCT FROM order_status)"""

AUDIT_ORDER_STATUS_CHANGE_SQL = f"SELECT * FROM {ORDER_STATUS_CHANGES_SQL}"


def soft_deletions(partners: DataFrame) -> DataFrame:
    """Audit rows for suppliers marked deleted at the source."""
    return (partners.filter((F.col("partner_type") == "SUPPLIER") & F.col("deleted_at").isNotNull())
            .select(F.lit("Suppliers").alias("table_name"), F.col("partner_id").alias("record_id"),
                    F.lit("SOFT_DELETE").alias("action_name"), F.lit("ACTIVE").alias("old_value"),
                    F.lit("INACTIVE").alias("new_value"), F.lit(None).cast("long").alias("changed_by"),
                    F.col("deleted_at").alias("changed_at")))


def partners_after_soft_delete(partners: DataFrame) -> DataFrame:
    """Partner snapshot with deleted suppliers kept but inactive."""
    deleted = (F.col("partner_type") == "SUPPLIER") & F.col("deleted_at").isNotNull()
    return partners.withColumn("is_active", F.when(deleted, F.lit(False)).otherwise(F.col("is_active")))


def soft_delete_suppliers(spark: SparkSession, source) -> DataFrame:
    """Supplier deletions turned into deactivation, one audit row each."""
    t = extracts(spark, source)
    return soft_deletions(t.raw("partners"))


SOFT_DELETIONS_SQL = """
(SELECT 'Suppliers' AS table_name, partner_id AS record_id, 'SOFT_DELETE' AS action_name, 'ACTIVE' AS old_value,
   'INACTIVE' AS new_value, CAST(NULL AS BIGINT) AS changed_by, deleted_at AS changed_at
 FROM partners WHERE partner_type = 'SUPPLIER' AND deleted_at IS NOT NULL)"""

SOFT_DELETE_SUPPLIERS_SQL = f"SELECT * FROM {SOFT_DELETIONS_SQL}"


def budget_insert_audits(tx: DataFrame) -> DataFrame:
    """Audit rows for ledger entries: type and signed amount with two decimals."""
    return tx.select(F.lit("BudgetTransactions").alias("table_name"),
                     F.col("budget_transaction_id").alias("record_id"), F.lit("INSERT").alias("action_name"),
                     F.lit(None).cast("string").alias("old_value"),
                     F.concat(F.col("transaction_type"), F.lit(":"), money("amount").cast("string")).alias("new_value"),
                     F.col("created_by").alias("changed_by"), F.col("transaction_date").alias("changed_at"))


def audit_budget_insert(spark: SparkSession, source) -> DataFrame:
    """An audit record for every budget ledger entry."""
    t = extracts(spark, source)
    return budget_insert_audits(D.budget_transactions(t))


BUDGET_AUDITS_SQL = f"""
(SELECT 'BudgetTransactions' AS table_name, budget_transaction_id AS record_id, 'INSERT' AS action_name,
   CAST(NULL AS VARCHAR) AS old_value, transaction_type || ':' || CAST(amount AS VARCHAR) AS new_value,
   created_by AS changed_by, transaction_date AS changed_at
 FROM {S.DISTINCT_BUDGET_TX})"""

AUDIT_BUDGET_INSERT_SQL = f"SELECT * FROM {BUDGET_AUDITS_SQL}"


def audit_log(t: Extracts) -> DataFrame:
    """The audit log: status changes, ledger inserts and soft deletes."""
    return (order_status_changes(D.order_versions(t))
            .unionByName(budget_insert_audits(D.budget_transactions(t)))
            .unionByName(soft_deletions(t.raw("partners"))))


# ------------------------------------------------------- status roll-ups

def rollup_status(accepted, non_accepted, all_good: str):
    return (F.when((accepted == 0) & (non_accepted > 0), F.lit("REJECTED"))
            .when(non_accepted > 0, F.lit("PARTIAL")).otherwise(F.lit(all_good)))


def _line_sum(arr, fn):
    zero = F.lit(0).cast("decimal(28,2)")
    return F.aggregate(arr, zero, lambda acc, l: (acc + F.coalesce(fn(l), zero)).cast("decimal(28,2)"))


def inspection_statuses(t: Extracts) -> DataFrame:
    """Inspection and receipt statuses recomputed from inspection lines.

    Per-inspection sums are array aggregates inside the inspection row; the
    receipt level is one partial/final aggregate over those per-inspection
    sums, joined back by receipt id.
    """
    def build():
        i = t.raw("quality_inspections")
        per = i.select("inspection_id", "receipt_id", "inspection_status",
                       F.size("lines").alias("n_lines"),
                       _line_sum("lines", lambda l: l["accepted_qty"]).alias("acc"),
                       _line_sum("lines", lambda l: l["rejected_qty"] + l["quarantine_qty"]).alias("non"))
        rec = (per.filter(F.col("n_lines") > 0).groupBy("receipt_id")
               .agg(F.sum("acc").alias("r_acc"), F.sum("non").alias("r_non")))
        stored = D.receipts(t).select("receipt_id", F.col("receipt_status").alias("stored_receipt_status"))
        return (per.join(rec, "receipt_id", "left").join(stored, "receipt_id", "left")
                .select("inspection_id",
                        F.when(F.col("n_lines") > 0, rollup_status(F.col("acc"), F.col("non"), "ACCEPTED"))
                        .otherwise(F.col("inspection_status")).alias("inspection_status"),
                        "receipt_id",
                        F.when(F.col("r_acc").isNotNull(), rollup_status(F.col("r_acc"), F.col("r_non"), "POSTED"))
                        .otherwise(F.col("stored_receipt_status")).alias("receipt_status")))
    return t.memo("inspection_statuses", build)


def inspection_rollup(spark: SparkSession, source) -> DataFrame:
    """Inspection statuses from their lines and receipt statuses from all inspections of the receipt."""
    return inspection_statuses(extracts(spark, source))


INSPECTION_ROLLUP_SQL = f"""
WITH l AS (SELECT i.inspection_id, i.receipt_id, coalesce(l.accepted_qty, 0) AS acc,
             coalesce(l.rejected_qty + l.quarantine_qty, 0) AS non
           FROM quality_inspections i, unnest(i.lines) AS u(l)),
per AS (SELECT inspection_id, sum(acc) AS acc, sum(non) AS non FROM l GROUP BY inspection_id),
rec AS (SELECT receipt_id, sum(acc) AS acc, sum(non) AS non FROM l GROUP BY receipt_id),
st AS (SELECT DISTINCT receipt_id, receipt_status FROM goods_receipts)
SELECT i.inspection_id,
  CASE WHEN per.inspection_id IS NULL THEN i.inspection_status
       WHEN per.acc = 0 AND per.non > 0 THEN 'REJECTED' WHEN per.non > 0 THEN 'PARTIAL' ELSE 'ACCEPTED' END,
  i.receipt_id,
  CASE WHEN rec.receipt_id IS NULL THEN st.receipt_status
       WHEN rec.acc = 0 AND rec.non > 0 THEN 'REJECTED' WHEN rec.non > 0 THEN 'PARTIAL' ELSE 'POSTED' END
FROM quality_inspections i LEFT JOIN per ON per.inspection_id = i.inspection_id
LEFT JOIN rec ON rec.receipt_id = i.receipt_id LEFT JOIN st ON st.receipt_id = i.receipt_id
"""


def order_rollups(t: Extracts) -> DataFrame:
    """Header status of received orders recomputed from their current lines."""
    received = t.raw("goods_receipts").select("order_id").distinct()
    o = D.current_orders(t, ["order_status", "lines"]).join(received, "order_id", "left_semi")
    short = F.exists("lines", lambda l: ~l["item_status"].eqNullSafe(F.lit("CANCELLED"))
                     & (l["received_qty"] < l["ordered_qty"]))
    return o.select("order_id", F.col("order_status").alias("stored_status"),
                    F.when(short, F.lit("PARTIAL")).otherwise(F.lit("RECEIVED")).alias("rollup_status"))


def order_status_rollup(spark: SparkSession, source) -> DataFrame:
    """Received orders: partial while any live line is short, else received."""
    return order_rollups(extracts(spark, source))


ORDER_STATUS_ROLLUP_SQL = f"""
SELECT o.order_id, o.order_status AS stored_status,
  CASE WHEN EXISTS (SELECT 1 FROM unnest(o.lines) AS u(l)
                    WHERE l.item_status IS DISTINCT FROM 'CANCELLED' AND l.received_qty < l.ordered_qty)
       THEN 'PARTIAL' ELSE 'RECEIVED' END AS rollup_status
FROM {S.CURRENT_ORDERS} o WHERE o.order_id IN (SELECT order_id FROM goods_receipts)
"""


# --------------------------------------------------------- stock balances

def inventory_delta_outcomes(t: Extracts) -> DataFrame:
    """Net move delta per pair applied to its opening balance, with the stock rules.

    Moves are aggregated to one row per (warehouse, material) before the
    join, so the join sees unique keys on both sides however hot a material
    is in the move stream.
    """
    return t.memo("inventory_delta_outcomes", lambda: delta_outcomes(net_deltas(t), opening_balances(t)))


def delta_outcomes(deltas: DataFrame, balances: DataFrame) -> DataFrame:
    """Net deltas (warehouse_id, material_id, qty_delta) applied to stored balances, one per pair, with the stock rules."""
    d = deltas.filter(F.col("qty_delta") != 0)
    b = balances.select("warehouse_id", "material_id", F.col("on_hand").alias("open_on_hand"),
                        F.col("reserved").alias("open_reserved"), F.lit(True).alias("has_balance"))
    j = d.join(b, ["warehouse_id", "material_id"], "left")
    new_on_hand = money(F.col("open_on_hand") + F.col("qty_delta"))
    breaks = (new_on_hand < 0) | (F.col("open_reserved") > new_on_hand)
    outcome = (F.when(F.col("has_balance").isNull(),
                      F.when(F.col("qty_delta") > 0, F.lit("INSERTED")).otherwise(F.lit("51001")))
               .when(breaks, F.lit("51002")).otherwise(F.lit("UPDATED")))
    on_hand = (F.when(F.col("has_balance").isNull(),
                      F.when(F.col("qty_delta") > 0, F.col("qty_delta")))
               .when(breaks, F.col("open_on_hand")).otherwise(new_on_hand))
    reserved = F.when(F.col("has_balance").isNull(),
                      F.when(F.col("qty_delta") > 0, F.lit(0).cast("decimal(18,2)"))).otherwise(F.col("open_reserved"))
    return j.select("warehouse_id", "material_id", "qty_delta", money(on_hand).alias("on_hand"),
                    money(reserved).alias("reserved"), outcome.alias("outcome"))


def ledger_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Net stock change per (warehouse, material) between two snapshots of the move ledger.

    Ledger rows that were inserted count with their sign, deleted rows with
    the opposite sign, and an edited row counts as one deletion plus one
    insertion: the union of the new image and the negated old image, summed
    per pair (partial aggregation first) and kept where it is not zero.
    Both frames carry warehouse_id, material_id, type_code and quantity;
    invalid rows (unknown type, no material, quantity not positive) count
    as nothing on either side.
    """
    def signed(df: DataFrame, sign: int) -> DataFrame:
        t = norm_code("type_code")
        eff = stock_effect(t)
        ok = eff.isNotNull() & F.col("material_id").isNotNull() & (F.col("quantity") > 0)
        return (df.filter(ok).select("warehouse_id", "material_id",
                                     (F.col("quantity") * eff * F.lit(sign)).alias("signed_qty")))
    both = signed(after, 1).unionByName(signed(before, -1))
    return (both.groupBy("warehouse_id", "material_id").agg(money(F.sum("signed_qty")).alias("qty_delta"))
            .filter(F.col("qty_delta") != 0))


def apply_inventory_delta(spark: SparkSession, source) -> DataFrame:
    """All valid stock moves folded into the opening balances under the stock rules."""
    return inventory_delta_outcomes(extracts(spark, source))


def balances_after_moves(t: Extracts) -> DataFrame:
    """The full new balance table: touched pairs updated or inserted, the rest unchanged."""
    return t.memo("balances_after_moves", lambda: _renewed_balances(opening_balances(t), inventory_delta_outcomes(t)))


def _renewed_balances(balances: DataFrame, outcomes: DataFrame) -> DataFrame:
    out = outcomes.filter(F.col("outcome").isin("INSERTED", "UPDATED")).select(
        "warehouse_id", "material_id", F.col("on_hand").alias("new_on_hand"), F.col("reserved").alias("new_reserved"))
    return (balances.join(out, ["warehouse_id", "material_id"], "full")
            .select("warehouse_id", "material_id", F.coalesce("new_on_hand", "on_hand").alias("on_hand"),
                    F.coalesce("new_reserved", "reserved").alias("reserved")))


BALANCE_TABLE = "warehouse_id long, material_id long, on_hand decimal(18,2), reserved decimal(18,2)"


def update_balance_table(spark: SparkSession, moves: DataFrame, table_dir: str) -> str:
    """Apply new stock moves to the balance table under ``table_dir``; only their warehouses are read and rewritten.

    ``moves`` has warehouse_id, material_id, type_code and quantity.  The table
    lies in partitions by warehouse (``replace_partitions``).
    """
    from procura.sources.sinks import current_partitions, replace_partitions
    deltas = ledger_delta(moves.limit(0), moves)
    touched = deltas.select("warehouse_id").distinct()
    balances = current_partitions(spark, table_dir, ["warehouse_id"], BALANCE_TABLE, touched)
    return replace_partitions(_renewed_balances(balances, delta_outcomes(deltas, balances)), table_dir, ["warehouse_id"], touched)


def inventory_rejects(t: Extracts) -> DataFrame:
    """Pairs whose delta broke a stock rule, in the rejects layout."""
    return (inventory_delta_outcomes(t).filter(F.col("outcome").isin("51001", "51002"))
            .select(F.concat_ws(":", "warehouse_id", "material_id").alias("command_id"),
                    F.col("outcome").alias("error_code"),
                    F.when(F.col("outcome") == "51001", F.lit("negative stock on a missing balance"))
                    .otherwise(F.lit("inventory validation failed")).alias("message")))


APPLY_INVENTORY_DELTA_SQL = f"""
SELECT d.warehouse_id, d.material_id, d.qty_delta,
  CAST(CASE WHEN b.material_id IS NULL THEN CASE WHEN d.qty_delta > 0 THEN d.qty_delta END
       WHEN b.on_hand + d.qty_delta < 0 OR b.reserved > b.on_hand + d.qty_delta THEN b.on_hand
       ELSE b.on_hand + d.qty_delta END AS DECIMAL(18,2)) AS on_hand,
  CAST(CASE WHEN b.material_id IS NULL THEN CASE WHEN d.qty_delta > 0 THEN 0 END ELSE b.reserved END
       AS DECIMAL(18,2)) AS reserved,
  CASE WHEN b.material_id IS NULL THEN CASE WHEN d.qty_delta > 0 THEN 'INSERTED' ELSE '51001' END
       WHEN b.on_hand + d.qty_delta < 0 OR b.reserved > b.on_hand + d.qty_delta THEN '51002' ELSE 'UPDATED' END
    AS outcome
FROM {S.NET_DELTAS} d LEFT JOIN {S.OPENING_BALANCES} b
  ON b.warehouse_id = d.warehouse_id AND b.material_id = d.material_id
WHERE d.qty_delta <> 0
"""


def reorder_alerts_after_moves(t: Extracts) -> DataFrame:
    """Alerts over the balance table refreshed by all valid moves."""
    b = balances_after_moves(t)
    m = t.raw("materials").select("material_id", "material_code", "reorder_level")
    w = t.raw("warehouses").select("warehouse_id", "warehouse_code")
    avail = money(F.col("on_hand") - F.col("reserved"))
    return (b.join(m, "material_id").join(F.broadcast(w), "warehouse_id")
            .withColumn("available", avail).filter(F.col("available") <= F.col("reorder_level"))
            .select("warehouse_code", "material_id", "material_code", "on_hand", "reserved", "available",
                    "reorder_level"))


def reorder_after_moves(spark: SparkSession, source) -> DataFrame:
    """Daily job: apply all valid moves to the opening balances, then list pairs at or below reorder level."""
    return reorder_alerts_after_moves(extracts(spark, source))


def run_daily_reorder(spark: SparkSession, source, out_dir: str) -> dict[str, str]:
    """Write the refreshed balance snapshot and the alert list under ``out_dir``."""
    from procura.sources.sinks import publish_snapshot
    t = extracts(spark, source)
    return {"inventory_balances": publish_snapshot(balances_after_moves(t), out_dir.rstrip("/") + "/inventory_balances"),
            "reorder_alerts": publish_snapshot(reorder_alerts_after_moves(t), out_dir.rstrip("/") + "/reorder_alerts")}


REORDER_AFTER_MOVES_SQL = f"""
WITH o AS ({APPLY_INVENTORY_DELTA_SQL}),
nb AS (
  SELECT coalesce(b.warehouse_id, o.warehouse_id) AS warehouse_id, coalesce(b.material_id, o.material_id) AS material_id,
    CASE WHEN o.outcome IN ('INSERTED', 'UPDATED') THEN o.on_hand ELSE b.on_hand END AS on_hand,
    CASE WHEN o.outcome IN ('INSERTED', 'UPDATED') THEN o.reserved ELSE b.reserved END AS reserved
  FROM {S.OPENING_BALANCES} b FULL OUTER JOIN (SELECT * FROM o WHERE outcome IN ('INSERTED', 'UPDATED')) o
    ON o.warehouse_id = b.warehouse_id AND o.material_id = b.material_id)
SELECT w.warehouse_code, nb.material_id, m.material_code, nb.on_hand, nb.reserved,
  CAST(nb.on_hand - nb.reserved AS DECIMAL(18,2)) AS available, m.reorder_level
FROM nb JOIN materials m ON m.material_id = nb.material_id JOIN warehouses w ON w.warehouse_id = nb.warehouse_id
WHERE nb.on_hand - nb.reserved <= m.reorder_level
"""


# ------------------------------------------------------------- writers

AUDIT_KEY = ["table_name", "record_id", "action_name", "changed_at"]


def append_audit(spark: SparkSession, rows: DataFrame, audit_dir: str) -> int:
    """Append audit rows to the audit log under ``audit_dir``, each (table, record, action, time) once.

    Rows already in the log are skipped, so re-running a job after a failure
    does not write its audit rows twice.
    """
    from procura.sources.sinks import path_exists, write_table
    rows = rows.select(*AUDIT_COLUMNS).dropDuplicates(AUDIT_KEY)
    if path_exists(spark, audit_dir):
        rows = rows.join(spark.read.parquet(audit_dir).select(*AUDIT_KEY), AUDIT_KEY, "left_anti")
    rows = rows.checkpoint() if spark.sparkContext.getCheckpointDir() else rows.cache()
    n = rows.count()
    write_table(rows, audit_dir, "append")
    return n


def run_status_sync(spark: SparkSession, source, out_dir: str) -> dict[str, str]:
    """Write request and order status snapshots from the approval steps and audit changed orders."""
    from procura.sources.sinks import publish_snapshot
    t = extracts(spark, source)
    synced = synced_statuses(step_verdicts(t.raw("approval_steps")), document_statuses(t))
    base = out_dir.rstrip("/")
    requests = synced.filter(F.col("target_table") == "PURCHASE_REQUEST").select(
        F.col("target_record_id").alias("request_id"), F.col("new_status").alias("request_status"))
    orders = synced.filter(F.col("target_table") == "PURCHASE_ORDER").select(
        F.col("target_record_id").alias("order_id"), F.col("new_status").alias("order_status"))
    last = (t.raw("approval_steps").filter(F.col("decision_at").isNotNull())
            .groupBy("target_table", "target_record_id")
            .agg(F.max_by(F.struct("decision_by", "decision_at"), F.struct("decision_at", "approval_id")).alias("d")))
    audit = (synced.filter(F.col("changed") & (F.col("target_table") == "PURCHASE_ORDER"))
             .join(last, ["target_table", "target_record_id"], "left")
             .select(F.lit("PurchaseOrders").alias("table_name"), F.col("target_record_id").alias("record_id"),
                     F.lit("STATUS_CHANGE").alias("action_name"), F.col("old_status").alias("old_value"),
                     F.col("new_status").alias("new_value"), F.col("d.decision_by").alias("changed_by"),
                     F.col("d.decision_at").alias("changed_at")))
    append_audit(spark, audit, base + "/audit_logs")
    return {"purchase_request_status": publish_snapshot(requests, base + "/purchase_request_status"),
            "purchase_order_status": publish_snapshot(orders, base + "/purchase_order_status"),
            "audit_logs": base + "/audit_logs"}


def run_soft_delete(spark: SparkSession, source, out_dir: str) -> dict[str, str]:
    """Write the partner snapshot with deleted suppliers inactive and audit each deletion."""
    from procura.sources.sinks import publish_snapshot
    t = extracts(spark, source)
    base = out_dir.rstrip("/")
    append_audit(spark, soft_deletions(t.raw("partners")), base + "/audit_logs")
    return {"partners": publish_snapshot(partners_after_soft_delete(t.raw("partners")), base + "/partners"),
            "audit_logs": base + "/audit_logs"}


def run_audit_trail(spark: SparkSession, source, out_dir: str) -> int:
    """Append order status changes, ledger inserts and soft deletes to the audit log."""
    return append_audit(spark, audit_log(extracts(spark, source)), out_dir.rstrip("/") + "/audit_logs")


def run_inspection_rollup(spark: SparkSession, source, out_dir: str) -> dict[str, str]:
    """Write inspection and receipt status snapshots recomputed from inspection lines."""
    from procura.sources.sinks import publish_snapshot
    st = inspection_statuses(extracts(spark, source))
    base = out_dir.rstrip("/")
    return {"quality_inspection_status": publish_snapshot(st.select("inspection_id", "inspection_status"),
                                                          base + "/quality_inspection_status"),
            "delivery_receipt_status": publish_snapshot(
                st.filter(F.col("receipt_status").isNotNull()).select("receipt_id", "receipt_status").distinct(),
                base + "/delivery_receipt_status")}


def run_inventory_update(spark: SparkSession, source, out_dir: str) -> dict[str, str]:
    """Write the new balance snapshot (untouched pairs unchanged) and the stock-rule rejects."""
    from procura.sources.sinks import publish_snapshot
    t = extracts(spark, source)
    base = out_dir.rstrip("/")
    return {"inventory_balances": publish_snapshot(balances_after_moves(t), base + "/inventory_balances"),
            "rejects": publish_snapshot(inventory_rejects(t), base + "/inventory_rejects")}


def run_approval_fanout(spark: SparkSession, source, out_dir: str) -> dict[str, str]:
    """Append pending steps for requests and orders without steps to the step table under ``out_dir``."""
    from procura.sources.sinks import write_table
    t = extracts(spark, source)
    req = D.requests(t).select(F.col("request_id").alias("target_record_id"), "created_at")
    ordr = D.current_orders(t, ["created_at"]).select(F.col("order_id").alias("target_record_id"), "created_at")
    steps = new_approval_steps(t, "PURCHASE_REQUEST", req)
    steps = steps.checkpoint() if spark.sparkContext.getCheckpointDir() else steps.cache()
    used = t.raw("approval_steps").select("approval_id").unionByName(steps.select("approval_id"))
    order_steps = new_approval_steps(t, "PURCHASE_ORDER", ordr, start=used.agg(F.max("approval_id")))
    path = out_dir.rstrip("/") + "/approval_steps"
    write_table(steps.unionByName(order_steps), path, "append")
    return {"approval_steps": path}
