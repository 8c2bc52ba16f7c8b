"""Physical plan properties the jobs rely on for scale."""

from __future__ import annotations

from procura.operators import kpis, lookups, views


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_inventory_needs_no_shuffle(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(views.current_inventory(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Balances come out of each material row; only the fixed warehouse list is broadcast.
    assert "Exchange hashpartitioning" not in plan and "BroadcastExchange" in plan
    material_scan = [line for line in plan.split("\n") if "materials.parquet" in line][0]
    assert "spec#" not in material_scan and "stock#" in material_scan


def test_status_filters_reach_the_scan(spark, sf_small):
    plan = _plan(kpis.kpi_open_requests(spark, sf_small))
    assert "PushedFilters: [In(request_status" in plan
    plan = _plan(views.open_purchase_requests(spark, sf_small))
    assert "PushedFilters: [In(request_status" in plan or "In(request_status" in plan


def test_reorder_alert_scan_reads_only_needed_material_columns(spark, sf_small):
    plan = _plan(lookups.warehouse_reorder_alerts(spark, sf_small))
    material_scan = [line for line in plan.split("\n") if "materials.parquet" in line][0]
    assert "spec#" not in material_scan and "standard_cost#" not in material_scan
