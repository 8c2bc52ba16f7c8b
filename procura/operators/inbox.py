"""An inbox of purchasing commands, answered one by one.

People and other systems send commands: decide an approval step, turn an offer
into an order, post a delivered line, record an inspected line, claim from a
supplier.  Each is answered with ACCEPTED or the code of the first rule that
it breaks.  Senders repeat what they have sent when no answer comes, so every
answer depends on what earlier commands changed.

The inbox comes in batches.  Within a batch the kinds are worked through one
after another, and each kind in the order of its own dates; a batch starts from
what the ones before it left (``Progress``).  That is a total for each order
line, budget and receipt line, a status for each step, and the ids of converted offers
and recorded lines, all of them frames that Spark joins with the next batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.columns import money
from procura.operators import commands as C
from procura.operators.approval_rules import existing_documents
from procura.plans import documents as D
from procura.sources.extracts import Extracts
from procura.sources.sinks import ensure_checkpoint_dir, publish_snapshot

#: Kinds of commands in the order they are worked through: what names a record, and the answer if there is no such record.
KINDS = {
    "DECISION": ("approval_id", "51011"),
    "OFFER": ("offer_id", "51003"),
    "DELIVERY": ("receipt_item_id", "51007"),
    "INSPECTION": ("inspection_item_id", "51017"),
    "CLAIM": ("claim_item_id", "51019"),
}


@dataclass
class Progress:
    """What commands have changed so far."""
    steps: DataFrame       # approval_id, approval_status
    converted: DataFrame   # offer_id of offers that became orders
    committed: DataFrame   # budget_id, amount taken by orders
    accepted: DataFrame    # order_item_id, quantity accepted from deliveries
    inspected: DataFrame   # receipt_item_id, quantity inspected
    recorded: DataFrame    # inspection_item_id of recorded lines


@dataclass
class InboxRun:
    """The answers (kind, record_id, attempt, result), each kind's own results, and progress before and after."""
    answers: DataFrame
    results: dict[str, DataFrame]
    before: Progress
    after: Progress


def _inspected_qty():
    zero = F.lit(0).cast(C.MONEY)
    return F.coalesce("accepted_qty", zero) + F.coalesce("rejected_qty", zero) + F.coalesce("quarantine_qty", zero)


def no_progress(t: Extracts) -> Progress:
    """The start of a replay: all steps pending, nothing ordered, delivered or inspected."""
    empty = lambda schema: t.spark.createDataFrame([], schema)
    return Progress(t.raw("approval_steps").select("approval_id", F.lit("PENDING").alias("approval_status")),
                    empty("offer_id long"), empty("budget_id long, amount decimal(18,2)"),
                    empty("order_item_id long, quantity decimal(18,2)"),
                    empty("receipt_item_id long, quantity decimal(18,2)"), empty("inspection_item_id long"))


def stored_progress(t: Extracts) -> Progress:
    """What the stored documents say has happened."""
    lines = D.order_lines(t)
    found = D.inspection_lines(t)
    return Progress(
        t.raw("approval_steps").select("approval_id", "approval_status"),
        D.offer_lines(t).join(lines.select("offer_item_id"), "offer_item_id", "left_semi").select("offer_id").distinct(),
        D.budget_transactions(t).groupBy("budget_id").agg(money(F.sum("amount")).alias("amount")),
        lines.select("order_item_id", money(F.coalesce("received_qty", F.lit(0))).alias("quantity")),
        found.groupBy("receipt_item_id").agg(money(F.sum(_inspected_qty())).alias("quantity")),
        found.select("inspection_item_id"))


def _summed(totals: DataFrame, more: DataFrame, key: str, value: str) -> DataFrame:
    return totals.unionByName(more.select(key, value)).groupBy(key).agg(money(F.sum(value)).alias(value))


def _answered(t: Extracts, asked: dict[str, DataFrame], before: Progress) -> tuple[dict[str, DataFrame], Progress]:
    """One batch: each kind's results, written once, and the progress after them."""
    accepted = lambda results: results.filter(F.col("result") == "ACCEPTED")
    steps = (t.raw("approval_steps").join(before.steps.withColumnRenamed("approval_status", "stored"), "approval_id", "left")
             .join(asked["DECISION"].withColumn("_asked", F.lit(True)), "approval_id", "left")
             .withColumn("decision", F.when(F.col("_asked"), F.coalesce("approval_status", F.lit("")))))
    decisions = C.settle_decisions(t, steps, existing_documents(t).distinct()).checkpoint()

    wanted = D.offers(t).join(asked["OFFER"], "offer_id", "left_semi")
    offers = C.approve_offers(t, wanted, before.converted, before.committed).results.checkpoint()

    delivered = D.receipt_lines(t).join(asked["DELIVERY"], "receipt_item_id", "left_semi")
    deliveries = C.record_deliveries(t, delivered=delivered, accepted=before.accepted).results.checkpoint()

    found = D.inspection_lines(t).join(asked["INSPECTION"], "inspection_item_id", "left_semi")
    inspections = C.record_inspections(t, found=found, inspected=before.inspected).results.checkpoint()
    recorded = before.recorded.unionByName(accepted(inspections).select("inspection_item_id")).distinct()

    claimed = D.claims(t).join(asked["CLAIM"], "claim_item_id", "left_semi")
    claims = C.vendor_claims(t, claimed=claimed, recorded=recorded).results.checkpoint()

    after = Progress(
        before.steps.join(accepted(decisions).select("approval_id", "final_status"), "approval_id", "left")
        .select("approval_id", F.coalesce("final_status", "approval_status").alias("approval_status")),
        before.converted.unionByName(accepted(offers).select("offer_id")),
        _summed(before.committed, accepted(offers).filter("committed is not null")
                .select("budget_id", F.col("committed").alias("amount")), "budget_id", "amount"),
        _summed(before.accepted, delivered.join(accepted(deliveries), "receipt_item_id", "left_semi")
                .select("order_item_id", F.coalesce("accepted_qty", F.lit(0)).alias("quantity")), "order_item_id", "quantity"),
        _summed(before.inspected, found.join(accepted(inspections), "inspection_item_id", "left_semi")
                .select("receipt_item_id", _inspected_qty().alias("quantity")), "receipt_item_id", "quantity"),
        recorded)
    return {"DECISION": decisions, "OFFER": offers, "DELIVERY": deliveries, "INSPECTION": inspections, "CLAIM": claims}, after


def work_through(t: Extracts, inbox: DataFrame, before: Progress) -> InboxRun:
    """Answer every command of ``inbox``: ``kind``, ``record_id`` and ``attempt``, the number of its batch.

    The records that commands name lie in ``t``, with all they say: a step with
    its decision, an offer, a receipt line.  A record named twice in one batch
    is one command.
    """
    ensure_checkpoint_dir(t.spark)
    inbox = inbox.select("kind", F.col("record_id").cast("long").alias("record_id"), F.col("attempt").cast("int").alias("attempt")).distinct().checkpoint()
    progress, answers, results = before, [], {kind: [] for kind in KINDS}
    for attempt in sorted(r.attempt for r in inbox.select("attempt").distinct().collect()):
        batch = inbox.filter(F.col("attempt") == attempt)
        asked = {kind: batch.filter(F.col("kind") == kind).select(F.col("record_id").alias(key)) for kind, (key, _) in KINDS.items()}
        found, progress = _answered(t, asked, progress)
        for kind, (key, unknown) in KINDS.items():
            results[kind].append(found[kind].withColumn("attempt", F.lit(attempt)))
            answers.append(asked[kind].join(found[kind].select(key, "result"), key, "left").select(
                F.lit(kind).alias("kind"), F.col(key).alias("record_id"), F.lit(attempt).alias("attempt"),
                F.coalesce("result", F.lit(unknown)).alias("result")))
    if not answers:
        nothing = t.spark.createDataFrame([], "kind string, record_id long, attempt int, result string")
        return InboxRun(nothing, {}, before, before)
    union = lambda frames: reduce(DataFrame.unionByName, frames)
    return InboxRun(union(answers), {kind: union(frames) for kind, frames in results.items()}, before, progress)


def write_inbox(t: Extracts, run: InboxRun, out_dir: str) -> dict[str, str]:
    """Write the answers, the rejected commands with code and message, and all that accepted ones change.

    The changes of each kind lie in a folder of its own.
    """
    base = out_dir.rstrip("/")
    rejected = run.answers.filter(F.col("result") != "ACCEPTED").withColumnRenamed("result", "error_code")
    written = {"answers": publish_snapshot(run.answers, f"{base}/answers"),
               "rejects": publish_snapshot(rejected.withColumn("message", C.error_message("error_code")), f"{base}/rejects")}
    if not run.results:
        return written
    results = {kind: frame.filter(F.col("result") == "ACCEPTED") for kind, frame in run.results.items()}
    changes = {
        "decisions": C.decision_changes(t, results["DECISION"], run.before.steps),
        "offers": C.order_changes(t, D.offers(t), results["OFFER"]),
        "deliveries": C.delivery_changes(t, D.receipt_lines(t), D.order_lines(t), results["DELIVERY"], run.before.accepted),
        "inspections": C.inspection_changes(t, D.inspection_lines(t), results["INSPECTION"]),
        "claims": C.claim_changes(D.claims(t), results["CLAIM"]),
    }
    for kind, tables in changes.items():
        for name, frame in tables.items():
            written[f"{kind}/{name}"] = publish_snapshot(frame, f"{base}/{kind}/{name}")
    return written
