"""Dashboard indicators: one-row counts and the six-row dashboard bundle.

Every count is a global aggregate, so it always returns exactly one row, also
on empty input.  The bundle unions the six one-row results; each branch keeps
its own partial aggregation and only six rows cross the final exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.operators.lookups import REORDER_ALERTS_SQL, reorder_alert_rows
from procura.operators.views import active_supplier_rows, open_claim_rows
from procura.plans import documents as D
from procura.plans import sql_fragments as S
from procura.sources.extracts import Extracts, extracts


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("total_count"))


def open_requests_count(t: Extracts) -> DataFrame:
    """Distinct requests in draft, submitted or approved state; copies share id and status."""
    r = t.raw("purchase_requests").filter(F.col("request_status").isin("DRAFT", "SUBMITTED", "APPROVED"))
    return r.agg(F.count_distinct("request_id").cast("bigint").alias("total_count"))


def active_suppliers_count(t: Extracts) -> DataFrame:
    return _count(active_supplier_rows(t))


def open_orders_count(t: Extracts) -> DataFrame:
    return _count(D.current_orders(t, ["order_status"]).filter(F.col("order_status").isin("APPROVED", "PARTIAL")))


def low_stock_count(t: Extracts) -> DataFrame:
    return _count(reorder_alert_rows(t))


def pending_approvals_count(t: Extracts) -> DataFrame:
    return _count(t.raw("approval_steps").filter(F.col("approval_status") == "PENDING"))


def open_claims_count(t: Extracts) -> DataFrame:
    return _count(open_claim_rows(t))


def kpi_open_requests(spark: SparkSession, source) -> DataFrame:
    """Requests still open for approval work (ordered ones are not counted)."""
    return open_requests_count(extracts(spark, source))


def kpi_active_suppliers(spark: SparkSession, source) -> DataFrame:
    """Active suppliers."""
    return active_suppliers_count(extracts(spark, source))


def kpi_open_orders(spark: SparkSession, source) -> DataFrame:
    """Orders approved or partially received in their current version."""
    return open_orders_count(extracts(spark, source))


def kpi_low_stock(spark: SparkSession, source) -> DataFrame:
    """Warehouse-material balances at or below reorder level."""
    return low_stock_count(extracts(spark, source))


def kpi_pending_approvals(spark: SparkSession, source) -> DataFrame:
    """Pending approval steps, blocked or not."""
    return pending_approvals_count(extracts(spark, source))


def kpi_open_claims(spark: SparkSession, source) -> DataFrame:
    """Open or submitted vendor claim lines."""
    return open_claims_count(extracts(spark, source))


def dashboard_kpis(spark: SparkSession, source) -> DataFrame:
    """The six dashboard indicators, one row each."""
    t = extracts(spark, source)
    parts = [("Open Requests", open_requests_count(t)), ("Active Suppliers", active_suppliers_count(t)),
             ("Open Orders", open_orders_count(t)), ("Low Stock Alerts", low_stock_count(t)),
             ("Pending Approvals", pending_approvals_count(t)), ("Open Claims", open_claims_count(t))]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("kpi"), "total_count")
        out = row if out is None else out.unionByName(row)
    return out


OPEN_REQUESTS_COUNT_SQL = """SELECT CAST(count(DISTINCT request_id) AS BIGINT) AS total_count FROM purchase_requests
WHERE request_status IN ('DRAFT', 'SUBMITTED', 'APPROVED')"""
ACTIVE_SUPPLIERS_COUNT_SQL = """SELECT CAST(count(*) AS BIGINT) AS total_count FROM partners
WHERE is_active AND partner_type = 'SUPPLIER' AND supplier IS NOT NULL"""
OPEN_ORDERS_COUNT_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS total_count FROM {S.CURRENT_ORDERS} o
WHERE order_status IN ('APPROVED', 'PARTIAL')"""
LOW_STOCK_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS total_count FROM {REORDER_ALERTS_SQL} a"
PENDING_APPROVALS_COUNT_SQL = """SELECT CAST(count(*) AS BIGINT) AS total_count FROM approval_steps
WHERE approval_status = 'PENDING'"""
OPEN_CLAIMS_COUNT_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS total_count FROM {S.CLAIMS} c
JOIN partners p ON p.partner_id = c.supplier_id JOIN materials m ON m.material_id = c.line_material_id
WHERE c.claim_status IN ('OPEN', 'SUBMITTED')"""

KPI_OPEN_REQUESTS_SQL = OPEN_REQUESTS_COUNT_SQL
KPI_ACTIVE_SUPPLIERS_SQL = ACTIVE_SUPPLIERS_COUNT_SQL
KPI_OPEN_ORDERS_SQL = OPEN_ORDERS_COUNT_SQL
KPI_LOW_STOCK_SQL = LOW_STOCK_COUNT_SQL
KPI_PENDING_APPROVALS_SQL = PENDING_APPROVALS_COUNT_SQL
KPI_OPEN_CLAIMS_SQL = OPEN_CLAIMS_COUNT_SQL

DASHBOARD_KPIS_SQL = f"""
SELECT 'Open Requests' AS kpi, total_count FROM ({OPEN_REQUESTS_COUNT_SQL})
UNION ALL SELECT 'Active Suppliers', total_count FROM ({ACTIVE_SUPPLIERS_COUNT_SQL})
UNION ALL SELECT 'Open Orders', total_count FROM ({OPEN_ORDERS_COUNT_SQL})
UNION ALL SELECT 'Low Stock Alerts', total_count FROM ({LOW_STOCK_COUNT_SQL})
UNION ALL SELECT 'Pending Approvals', total_count FROM ({PENDING_APPROVALS_COUNT_SQL})
UNION ALL SELECT 'Open Claims', total_count FROM ({OPEN_CLAIMS_COUNT_SQL})
"""
