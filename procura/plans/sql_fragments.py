"""Reference SQL building blocks (DuckDB dialect) for checking the queries.

Each query that can be stated in plain SQL carries a reference statement next
to its DataFrame code; the test suite runs that statement with DuckDB over the
same Parquet files, registered as views under their table names, and compares
results.  These fragments are the shared pieces of those statements: the SQL
statement of "one row per document", "current order version", "opening
balance" and "valid move", written once.
"""

DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM purchase_requests)"
DISTINCT_OFFERS = "(SELECT DISTINCT * FROM purchase_offers)"
DISTINCT_RECEIPTS = "(SELECT DISTINCT * FROM goods_receipts)"
DISTINCT_BUDGET_TX = "(SELECT DISTINCT * FROM budget_transactions)"
DISTINCT_MOVES = "(SELECT DISTINCT * FROM stock_moves)"

CURRENT_ORDERS = """(SELECT * FROM (SELECT DISTINCT * FROM purchase_orders)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)"""

REQUEST_LINES = f"""(SELECT r.request_id, r.request_no, r.requested_by, r.warehouse_id, r.request_date,
  r.request_status, l.request_item_id, l.material_id, l.requested_qty, l.approved_qty, l.issued_qty,
  l.item_status
  FROM {DISTINCT_REQUESTS} r, unnest(r.lines) AS u(l))"""

OFFER_LINES = f"""(SELECT o.offer_id, o.offer_no, o.request_id, o.supplier_id, o.offer_date, o.valid_until,
  o.offer_status, l.offer_item_id, l.request_item_id, l.material_id, l.offered_qty, l.unit_price,
  l.promised_delivery_date, l.item_status
  FROM {DISTINCT_OFFERS} o, unnest(o.lines) AS u(l))"""

ORDER_LINES = f"""(SELECT o.order_id, o.order_no, o.supplier_id, o.order_date, o.order_status,
  o.required_delivery_date, l.order_item_id, l.offer_item_id, l.request_item_id, l.material_id,
  l.ordered_qty, l.received_qty, l.unit_price, l.item_status
  FROM {CURRENT_ORDERS} o, unnest(o.lines) AS u(l))"""

RECEIPT_LINES = f"""(SELECT r.receipt_id, r.receipt_no, r.order_id, r.received_warehouse_id, r.receipt_date,
  r.receipt_status, l.receipt_item_id, l.order_item_id, l.material_id, l.received_qty, l.accepted_qty,
  l.rejected_qty
  FROM {DISTINCT_RECEIPTS} r, unnest(r.lines) AS u(l))"""

INSPECTION_LINES = """(SELECT i.inspection_id, i.inspection_no, i.receipt_id, i.inspected_by, i.inspection_date,
  i.inspection_status, l.inspection_item_id, l.receipt_item_id, l.material_id, l.accepted_qty,
  l.rejected_qty, l.quarantine_qty, l.defect_code, l.resolution_status, l.claims
  FROM quality_inspections i, unnest(i.lines) AS u(l))"""

CLAIMS = f"""(SELECT il.inspection_id, il.inspection_no, il.receipt_id, il.inspection_item_id,
  il.receipt_item_id, il.material_id AS line_material_id, il.rejected_qty, il.quarantine_qty,
  c.claim_id, c.claim_no, c.supplier_id, c.order_id, c.claim_date, c.claim_status, c.claim_reason,
  c.created_by, c.settlement_amount, c.claim_item_id, c.claimed_qty, c.unit_price, c.resolution_code
  FROM {INSPECTION_LINES} il, unnest(il.claims) AS u(c))"""

EMPLOYEES = """(SELECT partner_id, legal_name, employee.employee_no AS employee_no,
  employee.first_name AS first_name, employee.last_name AS last_name, employee.group_id AS group_id,
  employee.department_name AS department_name,
  coalesce(employee.first_name, '') || ' ' || coalesce(employee.last_name, '') AS full_name
  FROM partners WHERE employee IS NOT NULL)"""

OPENING_BALANCES = """(SELECT s.warehouse_id, m.material_id,
  CAST(sum(s.on_hand) AS DECIMAL(18,2)) AS on_hand, CAST(sum(s.reserved) AS DECIMAL(18,2)) AS reserved,
  max(s.last_updated) AS last_updated
  FROM materials m, unnest(m.stock) AS u(s) GROUP BY s.warehouse_id, m.material_id)"""

MOVES = f"""(SELECT *, upper(trim(type_code)) AS move_type,
  CASE WHEN upper(trim(type_code)) IN ('PURCHASE_RECEIPT','MANUAL_RECEIPT','TRANSFER_IN') THEN 1
       WHEN upper(trim(type_code)) IN ('MANUAL_ISSUE','TRANSFER_OUT') THEN -1 END AS stock_effect
  FROM {DISTINCT_MOVES})"""

VALID_MOVES = f"""(SELECT *, CAST(quantity * stock_effect AS DECIMAL(18,2)) AS signed_qty FROM {MOVES}
  WHERE stock_effect IS NOT NULL AND material_id IS NOT NULL AND quantity > 0)"""

NET_DELTAS = f"""(SELECT warehouse_id, material_id, CAST(sum(signed_qty) AS DECIMAL(18,2)) AS qty_delta,
  count(*) AS move_count FROM {VALID_MOVES} GROUP BY warehouse_id, material_id)"""
