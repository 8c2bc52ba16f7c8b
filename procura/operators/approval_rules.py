"""Approval rules as a table: who approves which document, in which step.

A rule gives a step of a kind of document to a group (target_table, step_no,
group_id).  When the rules change, documents that still wait for approval move
over to them: steps that were approved stay as they are, the others follow the new rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.keys import assign_ids
from procura.sources.extracts import Extracts
from procura.sources.sinks import publish_snapshot

DOCUMENT = ["target_table", "target_record_id"]


def clashing_rules(rules: DataFrame) -> DataFrame:
    """Steps that rules give to different groups, with the groups."""
    return (rules.groupBy("target_table", "step_no").agg(F.sort_array(F.collect_set("group_id")).alias("groups"))
            .filter(F.size("groups") > 1))


def _steps_per_table(rules: DataFrame) -> DataFrame:
    """One row per kind of document: its steps with their groups, clashing ones left out."""
    clear = (rules.groupBy("target_table", "step_no").agg(F.min("group_id").alias("group_id"), F.max("group_id").alias("_other"))
             .filter("group_id = _other"))
    return clear.groupBy("target_table").agg(F.collect_list(F.struct("step_no", "group_id")).alias("rules"))


def switch_actions(steps: DataFrame, documents: DataFrame, rules: DataFrame) -> DataFrame:
    """What the rules change for each document that waits for approval, one row per step.

    Documents are those of ``documents`` with a pending step and no rejected
    one.  Steps with an approval are done and give no row.  ``action`` is KEEP
    (pending with the rule's group), REASSIGN (pending with others only),
    WITHDRAW (pending, not in the rules) or ADD; ``group_id`` is the rule's.

    All steps of a document are folded into one row before the rules come in,
    and the rules are one row per kind of document, so nothing is joined by
    the two values of ``target_table``.
    """
    status = F.col("approval_status")
    per_step = steps.groupBy(*DOCUMENT, "step_no").agg(
        F.bool_or(status == "APPROVED").alias("done"), F.bool_or(status == "REJECTED").alias("rejected"),
        F.collect_set(F.when(status == "PENDING", F.col("assigned_group_id"))).alias("groups"), F.bool_or(status == "PENDING").alias("pending"))
    waiting = (per_step.groupBy(*DOCUMENT).agg(
        F.bool_or("rejected").alias("rejected"), F.bool_or("pending").alias("pending"),
        F.collect_list(F.struct("step_no", "done", "groups")).alias("steps"))
        .filter("pending and not rejected").join(documents.select(*DOCUMENT).distinct(), DOCUMENT, "left_semi"))
    known = waiting.join(F.broadcast(_steps_per_table(rules)), "target_table", "left").withColumn("rules", F.coalesce("rules", F.array()))
    numbers = F.array_union(F.transform("steps", lambda s: s["step_no"]), F.transform("rules", lambda r: r["step_no"]))
    rows = known.select(*DOCUMENT, "steps", "rules", F.explode(numbers).alias("step_no"))
    of = lambda name: F.get(F.filter(name, lambda x: x["step_no"] == F.col("step_no")), F.lit(0))
    rows = rows.withColumns({"step": of("steps"), "group_id": of("rules")["group_id"]}).filter(~F.coalesce(F.col("step.done"), F.lit(False)))
    action = (F.when(F.col("step").isNull(), "ADD").when(F.col("group_id").isNull(), "WITHDRAW")
              .when(F.array_contains("step.groups", F.col("group_id")), "KEEP").otherwise("REASSIGN"))
    return rows.select(*DOCUMENT, "step_no", action.alias("action"), F.col("group_id").cast("long").alias("group_id"))


def switched_steps(steps: DataFrame, actions: DataFrame) -> DataFrame:
    """The table of approval steps after the switch: withdrawn steps go, the rule's group takes over, new steps are pending."""
    key = [*DOCUMENT, "step_no"]
    pending = F.col("approval_status") == "PENDING"
    kept = (steps.join(actions.filter("action <> 'ADD'"), key, "left")
            .filter(~(pending & (F.coalesce("action", F.lit("")) == "WITHDRAW")))
            .withColumn("assigned_group_id", F.when(pending & (F.col("action") == "REASSIGN"), F.col("group_id")).otherwise(F.col("assigned_group_id")))
            .select(steps.columns))
    added = actions.filter("action = 'ADD'").select(*key, F.col("group_id").alias("assigned_group_id"), F.lit("PENDING").alias("approval_status"))
    numbered = assign_ids(added, key, "approval_id", steps.agg(F.max("approval_id")))
    return kept.unionByName(numbered, allowMissingColumns=True)


def existing_documents(t: Extracts) -> DataFrame:
    """Every request and order, keyed like approval steps; repeated rows stay."""
    def ids(table, name, key):
        return t.raw(table).select(F.lit(name).alias("target_table"), F.col(key).alias("target_record_id"))
    return ids("purchase_requests", "PURCHASE_REQUEST", "request_id").unionByName(ids("purchase_orders", "PURCHASE_ORDER", "order_id"))


def write_rule_switch(t: Extracts, rules: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the approval steps after a change of rules, and the rules that clash."""
    steps, base = t.raw("approval_steps"), out_dir.rstrip("/")
    return {"approval_steps": publish_snapshot(switched_steps(steps, switch_actions(steps, existing_documents(t), rules)), f"{base}/approval_steps"),
            "clashing_rules": publish_snapshot(clashing_rules(rules), f"{base}/clashing_rules")}
