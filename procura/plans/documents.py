"""Derived frames of the purchasing documents.

The extracts carry documents as header rows with nested line lists, some rows
delivered twice, and orders as a series of exported versions.  These frames
turn them into the relational shapes the queries join: one row per distinct
document, one row per line, the current version of every order.

Repeated deliveries are dropped on the columns that identify a record (copies
agree on them), so the deduplicating shuffle hashes a small key; Catalyst prunes
the columns a query does not use from below the deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.columns import person_name
from procura.sources.extracts import Extracts
from procura.sources.schemas import COPY_KEYS


def distinct(t: Extracts, name: str) -> DataFrame:
    """The table with repeated deliveries of one record counted once."""
    keys = COPY_KEYS.get(name)
    if not keys:
        return t.raw(name)
    return t.memo(f"distinct:{name}", lambda: t.raw(name).dropDuplicates(keys))


def distinct_where(t: Extracts, name: str, condition) -> DataFrame:
    """Rows meeting ``condition``, repeated deliveries counted once.

    Copies are identical, so filtering before the deduplication gives the
    same rows while the filter reaches the Parquet scan and less data
    crosses the deduplicating shuffle.
    """
    df = t.raw(name).filter(condition)
    keys = COPY_KEYS.get(name)
    return df.dropDuplicates(keys) if keys else df


def requests(t: Extracts) -> DataFrame:
    return distinct(t, "purchase_requests")


def _distinct_lines(t: Extracts, name: str, head: list[str]) -> DataFrame:
    """One row per line of a distinct document, with ``head`` header columns.

    Copies of a document carry identical line lists, so a line is identified
    by (document id, position in the list).  Deduplicating the exploded lines
    on that pair, rather than whole documents, lets Catalyst keep only the
    line fields a query reads and use a hash aggregate on flat rows.
    """
    key = COPY_KEYS[name][0]
    df = t.raw(name)
    exploded = df.select(*head, F.posexplode("lines").alias("line_pos", "l")).select(*head, "line_pos", "l.*")
    return exploded.dropDuplicates([key, "line_pos"]).drop("line_pos")


def request_lines(t: Extracts) -> DataFrame:
    """One row per line of a distinct request, with its header columns."""
    head = ["request_id", "request_no", "requested_by", "warehouse_id", "request_date", "request_status"]
    return t.memo("request_lines", lambda: _distinct_lines(t, "purchase_requests", head))


def offers(t: Extracts) -> DataFrame:
    return distinct(t, "purchase_offers")


def offer_lines(t: Extracts) -> DataFrame:
    head = ["offer_id", "offer_no", "request_id", "supplier_id", "offer_date", "valid_until", "offer_status"]
    return t.memo("offer_lines", lambda: _distinct_lines(t, "purchase_offers", head))


ORDER_COLUMNS = ["order_no", "supplier_id", "created_by", "approved_by", "order_date", "required_delivery_date",
                 "order_status", "payment_status", "order_notes", "created_at", "updated_at", "lines"]


def current_orders(t: Extracts, cols: list[str] | None = None) -> DataFrame:
    """The version with the greatest ``updated_at`` of every order, with ``cols`` (default all).

    A ``max_by`` aggregate instead of a ranking window: it aggregates
    partially on the map side, so an order exported many times ships one
    candidate version per task rather than every version.  Only the columns
    a query asks for enter the aggregated struct, so the scan reads only
    those (column pruning does not look inside a struct).
    """
    wanted = [c for c in (cols or ORDER_COLUMNS) if c != "order_id"]

    def build():
        o = t.raw("purchase_orders")
        latest = o.groupBy("order_id").agg(F.max_by(F.struct(*wanted), F.col("updated_at")).alias("v"))
        return latest.select("order_id", *[F.col(f"v.{c}").alias(c) for c in wanted])
    return t.memo("current_orders:" + ",".join(wanted), build)


def order_versions(t: Extracts) -> DataFrame:
    return distinct(t, "purchase_orders")


def order_lines(t: Extracts) -> DataFrame:
    """Lines of the current version of every order."""
    head = ["order_no", "supplier_id", "order_date", "order_status", "required_delivery_date"]

    def build():
        o = current_orders(t, head + ["lines"])
        return (o.select("order_id", *head, F.explode("lines").alias("l"))
                .select("order_id", *head, "l.*"))
    return t.memo("order_lines", build)


def receipts(t: Extracts) -> DataFrame:
    return distinct(t, "goods_receipts")


def receipt_lines(t: Extracts) -> DataFrame:
    head = ["receipt_id", "receipt_no", "order_id", "received_warehouse_id", "received_by", "receipt_date",
            "receipt_status"]
    return t.memo("receipt_lines", lambda: _distinct_lines(t, "goods_receipts", head))


def inspections(t: Extracts) -> DataFrame:
    return t.raw("quality_inspections")


def inspection_lines(t: Extracts) -> DataFrame:
    def build():
        i = inspections(t)
        return (i.select("inspection_id", "inspection_no", "receipt_id", "inspected_by", "inspection_date",
                         "inspection_status", F.explode("lines").alias("l"))
                .select("inspection_id", "inspection_no", "receipt_id", "inspected_by", "inspection_date",
                        "inspection_status", "l.*"))
    return t.memo("inspection_lines", build)


def claims(t: Extracts) -> DataFrame:
    """One row per claim element, with its inspection line and inspection."""
    def build():
        li = inspection_lines(t)
        return (li.select("inspection_id", "inspection_no", "receipt_id", "inspection_item_id",
                          "receipt_item_id", F.col("material_id").alias("line_material_id"),
                          "rejected_qty", "quarantine_qty", F.explode("claims").alias("c"))
                .select("inspection_id", "inspection_no", "receipt_id", "inspection_item_id",
                        "receipt_item_id", "line_material_id", "rejected_qty", "quarantine_qty", "c.*"))
    return t.memo("claims", build)


def budget_transactions(t: Extracts) -> DataFrame:
    return distinct(t, "budget_transactions")


def employees(t: Extracts) -> DataFrame:
    """Partners that carry an employee record."""
    def build():
        p = t.raw("partners")
        return (p.filter(F.col("employee").isNotNull())
                .select("partner_id", "legal_name", "employee.*")
                .withColumn("full_name", person_name("first_name", "last_name")))
    return t.memo("employees", build)


def suppliers(t: Extracts) -> DataFrame:
    """Partners of type SUPPLIER that carry a supplier record (any activity)."""
    def build():
        p = t.raw("partners")
        return p.filter((F.col("partner_type") == "SUPPLIER") & F.col("supplier").isNotNull())
    return t.memo("suppliers", build)
