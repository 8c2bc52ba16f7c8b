"""The purchase flow as one chain, from request to claim.

Every step acts only on what the steps before it accepted: an offer needs its
request, a delivery an order line that came from an accepted offer, an
inspection a delivered line, a claim an inspected one.  Commands without that
ground take no part and use up no budget or quantity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.columns import money
from procura.functions.keys import assign_ids
from procura.operators import commands as C
from procura.plans import documents as D
from procura.sources.extracts import Extracts, extracts
from procura.sources.sinks import ensure_checkpoint_dir


@dataclass
class PurchaseFlow:
    """What each step answered and changed, by step name, and the lines it left for the next one."""
    steps: dict[str, C.CommandBatch]
    request_lines: DataFrame
    offer_lines: DataFrame
    delivered_lines: DataFrame
    inspected_lines: DataFrame


def _accepted(batch: C.CommandBatch, id_col: str) -> DataFrame:
    """Ids of accepted commands, written once: later steps read them instead of deciding again."""
    return batch.results.filter(F.col("result") == "ACCEPTED").select(id_col).checkpoint()


def purchase_flow(t: Extracts) -> PurchaseFlow:
    """Run the chain; each step's decisions are written before the next step starts."""
    ensure_checkpoint_dir(t.spark)
    requests = C.create_requests(t)
    request_ids = _accepted(requests, "request_id")

    wanted = t.raw("purchase_offers").join(request_ids, "request_id", "left_semi")
    offers = C.approve_offers(t.replacing(purchase_offers=wanted))
    offer_lines = D.offer_lines(t).join(_accepted(offers, "offer_id"), "offer_id", "left_semi")
    ordered = (offer_lines.filter(F.col("item_status").isin("QUOTED", "AWARDED")).select("offer_item_id"))
    order_lines = D.order_lines(t).join(ordered, "offer_item_id", "left_semi")

    # Approvals of the documents that exist in this chain.
    documents = (request_ids.select(F.lit("PURCHASE_REQUEST").alias("target_table"),
                                    F.col("request_id").alias("target_record_id"))
                 .unionByName(order_lines.select(F.lit("PURCHASE_ORDER").alias("target_table"),
                                                 F.col("order_id").alias("target_record_id"))))
    steps = t.raw("approval_steps").join(documents, ["target_table", "target_record_id"], "left_semi").checkpoint()
    approvals = C.approval_decisions(t.replacing(approval_steps=steps))

    deliveries = C.record_deliveries(t, order_lines)
    delivered = (D.receipt_lines(t).join(_accepted(deliveries, "receipt_item_id"), "receipt_item_id", "left_semi")
                 .join(order_lines.select("order_item_id", "request_item_id"), "order_item_id"))
    inspections = C.record_inspections(t, delivered)
    inspected = D.inspection_lines(t).join(_accepted(inspections, "inspection_item_id"), "inspection_item_id", "left_semi")
    claims = C.vendor_claims(t, inspected)
    return PurchaseFlow(
        {"requests": requests, "approvals": approvals, "offers": offers, "deliveries": deliveries,
         "inspections": inspections, "claims": claims},
        D.request_lines(t).join(request_ids, "request_id", "left_semi"), offer_lines, delivered, inspected)


def request_line_outcomes(flow: PurchaseFlow) -> DataFrame:
    """What became of every line of an accepted request.

    Amounts are summed upwards one level at a time (claims per inspected line,
    inspected lines per delivered line, delivered lines per request line), so
    no join multiplies rows.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    sourced = (flow.offer_lines.groupBy("request_item_id")
               .agg(F.max("offered_qty").alias("offered"), F.lit(True).alias("sourced")))
    claimed = (flow.steps["claims"].results.groupBy("inspection_item_id")
               .agg(F.sum("claimed_line_amount").alias("claimed")))
    inspected = (flow.inspected_lines.join(claimed, "inspection_item_id", "left").groupBy("receipt_item_id")
                 .agg(F.sum(F.coalesce("rejected_qty", zero) + F.coalesce("quarantine_qty", zero)).alias("bad"),
                      F.sum("claimed").alias("claimed")))
    delivered = (flow.delivered_lines.join(inspected, "receipt_item_id", "left").groupBy("request_item_id")
                 .agg(F.sum("accepted_qty").alias("received"), F.sum("bad").alias("bad"), F.sum("claimed").alias("claimed")))
    amount = lambda name: money(F.coalesce(name, zero))
    return (flow.request_lines.select("request_item_id", "request_id")
            .join(sourced, "request_item_id", "left").join(delivered, "request_item_id", "left")
            .select("request_item_id", "request_id", F.when(F.col("sourced"), "SOURCED").otherwise("OPEN").alias("item_status"),
                    amount("offered").alias("approved_qty"), amount("received").alias("received_qty"),
                    amount("bad").alias("non_accepted_qty"),
                    F.coalesce("claimed", zero).cast("decimal(38,2)").alias("claimed_amount")))


def purchase_flow_outcome(spark: SparkSession, source) -> DataFrame:
    """The whole purchase flow run as one chain, reported per request line."""
    return request_line_outcomes(purchase_flow(extracts(spark, source)))


def replay_document_flow(spark: SparkSession, source) -> DataFrame:
    """Every purchasing command of the extracts in one log, with what the chain answered.

    ``result`` is ACCEPTED, a reject code, or NO_GROUND for a command whose
    request, offer, order, delivery or inspection the chain had not accepted.
    Where an id was sent more than once, a reject shows for all of them.
    Commands are numbered by event date, then step of the chain, then id;
    those without a date come last.
    """
    t = extracts(spark, source)
    flow = purchase_flow(t)
    commands = [("requests", "create_request", D.requests(t), "request_id", "request_date"),
                ("approvals", "approval_decision", t.raw("approval_steps").filter("approval_status <> 'PENDING'"), "approval_id", "decision_at"),
                ("offers", "approve_offer", D.offers(t).filter("offer_status = 'ACCEPTED'"), "offer_id", "offer_date"),
                ("deliveries", "record_delivery", D.receipt_lines(t), "receipt_item_id", "receipt_date"),
                ("inspections", "record_inspection", D.inspection_lines(t), "inspection_item_id", "inspection_date"),
                ("claims", "vendor_claim", D.claims(t), "claim_item_id", "claim_date")]
    log = None
    for stage, (step, name, sent, id_col, date_col) in enumerate(commands, 1):
        answers = flow.steps[step].results.groupBy(id_col).agg(F.min("result").alias("result"))
        part = (sent.select(id_col, F.col(date_col).cast("timestamp_ntz").alias("event_at")).join(answers, id_col, "left")
                .select(F.lit(stage).alias("stage"), F.lit(name).alias("processor"), F.col(id_col).alias("command_id"), "event_at",
                        F.coalesce("result", F.lit("NO_GROUND")).alias("result")))
        log = part if log is None else log.unionByName(part)
    log = log.withColumn("undated", F.col("event_at").isNull())
    return (assign_ids(log, ["undated", "event_at", "stage", "command_id"], "command_seq", 0)
            .select("command_seq", "processor", "command_id", "event_at", "result"))


def write_purchase_flow(flow: PurchaseFlow, out_dir: str) -> dict[str, dict[str, str]]:
    """Write every step's results, rejects and change sets under a folder of its own."""
    return {step: C.write_batch(batch, f"{out_dir.rstrip('/')}/{step}") for step, batch in flow.steps.items()}
