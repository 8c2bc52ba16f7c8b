"""Declared schemas of the purchasing and warehouse extracts.

Every extract is read with its schema, never inferred: a changed column type
in a source file fails the read instead of silently changing query results.
Money and quantities are DECIMAL(18,2), timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
PCT = DecimalType(5, 2)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


WAREHOUSES = _s(
    ("warehouse_id", LongType()),
    ("warehouse_code", StringType()),
    ("warehouse_name", StringType()),
    ("warehouse_address", StringType()),
    ("manager_id", LongType()),
    ("is_active", BooleanType()),
)

DEPARTMENT_BUDGETS = _s(
    ("budget_id", LongType()),
    ("department_name", StringType()),
    ("budget_year", IntegerType()),
    ("budget_month", IntegerType()),
    ("budget_amount", MONEY),
    ("alert_threshold_pct", PCT),
    ("approved_by", LongType()),
    ("created_at", TimestampNTZType()),
)

EMPLOYEE_RECORD = _s(
    ("employee_no", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("group_id", LongType()),
    ("hire_date", DateType()),
    ("job_title", StringType()),
    ("department_name", StringType()),
)

SUPPLIER_CONTACT = _s(
    ("contact_id", LongType()),
    ("contact_name", StringType()),
    ("contact_title", StringType()),
    ("contact_email", StringType()),
    ("contact_phone", StringType()),
    ("is_primary", BooleanType()),
    ("is_active", BooleanType()),
)

SUPPLIER_RECORD = _s(
    ("supplier_code", StringType()),
    ("tax_number", StringType()),
    ("payment_term_days", IntegerType()),
    ("preferred_supplier", BooleanType()),
    ("last_offer_date", DateType()),
    ("contacts", ArrayType(SUPPLIER_CONTACT)),
)

PARTNERS = _s(
    ("partner_id", LongType()),
    ("partner_type", StringType()),
    ("legal_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("is_active", BooleanType()),
    ("created_at", TimestampNTZType()),
    ("deleted_at", TimestampNTZType()),
    ("employee", EMPLOYEE_RECORD),
    ("supplier", SUPPLIER_RECORD),
)

MATERIAL_SPEC = _s(
    ("drawing_no", StringType()),
    ("revision_no", StringType()),
    ("photo_reference", StringType()),
    ("quality_notes", StringType()),
    ("substitute_material_id", LongType()),
)

STOCK_ENTRY = _s(
    ("inventory_id", LongType()),
    ("warehouse_id", LongType()),
    ("on_hand", MONEY),
    ("reserved", MONEY),
    ("last_updated", TimestampNTZType()),
)

MATERIALS = _s(
    ("material_id", LongType()),
    ("material_code", StringType()),
    ("material_name", StringType()),
    ("type_code", StringType()),
    ("unit_code", StringType()),
    ("reorder_level", MONEY),
    ("standard_cost", MONEY),
    ("lead_time_days", IntegerType()),
    ("is_critical", BooleanType()),
    ("is_active", BooleanType()),
    ("spec", MATERIAL_SPEC),
    ("stock", ArrayType(STOCK_ENTRY)),
)

REQUEST_LINE = _s(
    ("request_item_id", LongType()),
    ("material_id", LongType()),
    ("requested_qty", MONEY),
    ("approved_qty", MONEY),
    ("issued_qty", MONEY),
    ("item_status", StringType()),
)

PURCHASE_REQUESTS = _s(
    ("request_id", LongType()),
    ("request_no", StringType()),
    ("requested_by", LongType()),
    ("warehouse_id", LongType()),
    ("request_date", DateType()),
    ("needed_by_date", DateType()),
    ("request_status", StringType()),
    ("priority_code", StringType()),
    ("request_notes", StringType()),
    ("created_at", TimestampNTZType()),
    ("lines", ArrayType(REQUEST_LINE)),
)

OFFER_LINE = _s(
    ("offer_item_id", LongType()),
    ("request_item_id", LongType()),
    ("material_id", LongType()),
    ("offered_qty", MONEY),
    ("unit_price", MONEY),
    ("promised_delivery_date", DateType()),
    ("item_status", StringType()),
)

PURCHASE_OFFERS = _s(
    ("offer_id", LongType()),
    ("offer_no", StringType()),
    ("request_id", LongType()),
    ("supplier_id", LongType()),
    ("created_by", LongType()),
    ("offer_date", DateType()),
    ("valid_until", DateType()),
    ("offer_status", StringType()),
    ("evaluation_notes", StringType()),
    ("created_at", TimestampNTZType()),
    ("lines", ArrayType(OFFER_LINE)),
)

ORDER_LINE = _s(
    ("order_item_id", LongType()),
    ("offer_item_id", LongType()),
    ("request_item_id", LongType()),
    ("material_id", LongType()),
    ("ordered_qty", MONEY),
    ("received_qty", MONEY),
    ("unit_price", MONEY),
    ("item_status", StringType()),
)

PURCHASE_ORDERS = _s(
    ("order_id", LongType()),
    ("order_no", StringType()),
    ("supplier_id", LongType()),
    ("created_by", LongType()),
    ("approved_by", LongType()),
    ("order_date", DateType()),
    ("required_delivery_date", DateType()),
    ("order_status", StringType()),
    ("payment_status", StringType()),
    ("order_notes", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
    ("lines", ArrayType(ORDER_LINE)),
)

RECEIPT_LINE = _s(
    ("receipt_item_id", LongType()),
    ("order_item_id", LongType()),
    ("material_id", LongType()),
    ("received_qty", MONEY),
    ("accepted_qty", MONEY),
    ("rejected_qty", MONEY),
)

GOODS_RECEIPTS = _s(
    ("receipt_id", LongType()),
    ("receipt_no", StringType()),
    ("order_id", LongType()),
    ("received_warehouse_id", LongType()),
    ("received_by", LongType()),
    ("invoice_no", StringType()),
    ("carrier_name", StringType()),
    ("receipt_date", DateType()),
    ("receipt_status", StringType()),
    ("receipt_notes", StringType()),
    ("lines", ArrayType(RECEIPT_LINE)),
)

CLAIM = _s(
    ("claim_id", LongType()),
    ("claim_no", StringType()),
    ("supplier_id", LongType()),
    ("order_id", LongType()),
    ("claim_date", DateType()),
    ("claim_status", StringType()),
    ("claim_reason", StringType()),
    ("created_by", LongType()),
    ("settlement_amount", MONEY),
    ("claim_item_id", LongType()),
    ("claimed_qty", MONEY),
    ("unit_price", MONEY),
    ("resolution_code", StringType()),
)

INSPECTION_LINE = _s(
    ("inspection_item_id", LongType()),
    ("receipt_item_id", LongType()),
    ("material_id", LongType()),
    ("accepted_qty", MONEY),
    ("rejected_qty", MONEY),
    ("quarantine_qty", MONEY),
    ("defect_code", StringType()),
    ("resolution_status", StringType()),
    ("claims", ArrayType(CLAIM)),
)

QUALITY_INSPECTIONS = _s(
    ("inspection_id", LongType()),
    ("inspection_no", StringType()),
    ("receipt_id", LongType()),
    ("inspected_by", LongType()),
    ("inspection_date", DateType()),
    ("inspection_status", StringType()),
    ("inspection_notes", StringType()),
    ("created_at", TimestampNTZType()),
    ("lines", ArrayType(INSPECTION_LINE)),
)

APPROVAL_STEPS = _s(
    ("approval_id", LongType()),
    ("approval_rule_id", LongType()),
    ("target_table", StringType()),
    ("target_record_id", LongType()),
    ("step_no", IntegerType()),
    ("assigned_group_id", LongType()),
    ("approval_status", StringType()),
    ("decision_by", LongType()),
    ("decision_at", TimestampNTZType()),
    ("decision_notes", StringType()),
    ("created_at", TimestampNTZType()),
)

BUDGET_TRANSACTIONS = _s(
    ("budget_transaction_id", LongType()),
    ("budget_id", LongType()),
    ("related_order_id", LongType()),
    ("transaction_type", StringType()),
    ("amount", MONEY),
    ("transaction_notes", StringType()),
    ("created_by", LongType()),
    ("transaction_date", TimestampNTZType()),
)

STOCK_MOVES = _s(
    ("transaction_item_id", LongType()),
    ("transaction_id", LongType()),
    ("transaction_no", StringType()),
    ("type_code", StringType()),
    ("warehouse_id", LongType()),
    ("material_id", LongType()),
    ("quantity", MONEY),
    ("unit_cost", MONEY),
    ("related_request_id", LongType()),
    ("related_order_id", LongType()),
    ("reference_receipt_id", LongType()),
    ("created_by", LongType()),
    ("transaction_date", TimestampNTZType()),
    ("posting_status", StringType()),
    ("received_at", TimestampNTZType()),
)

SCHEMAS: dict[str, StructType] = {
    "warehouses": WAREHOUSES,
    "department_budgets": DEPARTMENT_BUDGETS,
    "partners": PARTNERS,
    "materials": MATERIALS,
    "purchase_requests": PURCHASE_REQUESTS,
    "purchase_offers": PURCHASE_OFFERS,
    "purchase_orders": PURCHASE_ORDERS,
    "goods_receipts": GOODS_RECEIPTS,
    "hand_receipts": GOODS_RECEIPTS,
    "quality_inspections": QUALITY_INSPECTIONS,
    "approval_steps": APPROVAL_STEPS,
    "budget_transactions": BUDGET_TRANSACTIONS,
    "stock_moves": STOCK_MOVES,
}

# Columns whose equal values mark copies of one row: a repeated delivery of
# the same record.  Deduplicating on these keys instead of the whole row keeps
# the shuffle key small while giving the same result.
COPY_KEYS: dict[str, list[str]] = {
    "purchase_requests": ["request_id"],
    "purchase_offers": ["offer_id"],
    "purchase_orders": ["order_id", "updated_at"],
    "goods_receipts": ["receipt_id"],
    "hand_receipts": ["receipt_id"],
    "budget_transactions": ["budget_transaction_id"],
    "stock_moves": ["transaction_item_id"],
}
