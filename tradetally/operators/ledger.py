"""Ledger updates from batches of operator actions, as set-based jobs.

An operator presses TAKE_OWNERSHIP, RESOLVE or ESCALATE on a reported break.
The dashboard form is pre-filled with the stored assignee and note, so a NULL
in an action means "the stored value, or the empty string". Each press acts
on the trade's lowest ``break_id`` ledger row, inserting one when the trade
has none. Presses on a resolved row, or after the press that resolved it,
change nothing; ESCALATE counts only when the report's priority is not HIGH.

Pressing the buttons one at a time is a left fold per trade. The fold has a
closed form, so a whole batch is applied with grouped aggregates instead:

* status: the last TAKE (IN_PROGRESS) or RESOLVE (RESOLVED), else unchanged;
* assignee: the last press that sets one (TAKE with a non-NULL assignee,
  RESOLVE with a non-empty one); a TAKE without one turns NULL into '';
* note: every counted escalation appends the tag, and the resolve (always the
  last counted press) replaces the note unless its own is NULL;
* priority: HIGH after any counted escalation.

All steps group or join on ``trade_id`` and pre-aggregate map-side, so one
trade with very many presses never has to be collected into one list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradetally.config import (
    DEFAULT_CONFIG, ESCALATE, RESOLVE, TAKE_OWNERSHIP, ReconConfig,
)
from tradetally.operators.ordering import with_position
from tradetally.sources.store import store_root
from tradetally.schemas import LEDGER_COLUMNS


def report_choice(report: DataFrame) -> DataFrame:
    """Per reported trade: break type and priority of its most urgent report row.

    Most urgent is the lowest ``priority_order``, then the smallest break type.
    """
    pick = F.min(F.struct(F.coalesce(F.col("priority_order"), F.lit(4)).alias("o"),
                          F.col("break_type").alias("t"), F.col("priority").alias("p")))
    return (report.groupBy("trade_id").agg(pick.alias("_pick"))
            .select("trade_id", F.col("_pick.t").alias("r_break_type"),
                    F.col("_pick.p").alias("r_priority")))


def _target_rows(ledger: DataFrame) -> DataFrame:
    """Per trade: its lowest-break_id ledger row, as ``t_<column>`` columns."""
    lowest = F.min(F.struct(*[F.col(c) for c in LEDGER_COLUMNS]))
    return (ledger.groupBy("trade_id").agg(lowest.alias("_t"))
            .select("trade_id", *[F.col(f"_t.{c}").alias(f"t_{c}")
                                  for c in LEDGER_COLUMNS if c != "trade_id"]))


def next_break_ids(rows: DataFrame, ledger: DataFrame, order: str = "trade_id") -> DataFrame:
    """Give ``rows`` consecutive break ids after the ledger's greatest one.

    The ids follow ``order`` and are numbered without moving the rows into
    one task (see ``with_position``).
    """
    top = ledger.agg(F.max("break_id").alias("m")).first()["m"] or 0
    numbered = with_position(rows, [F.col(order).asc_nulls_last()], "_pos")
    return numbered.withColumn("break_id", (F.col("_pos") + F.lit(top)).cast("long")).drop("_pos")


def _ord(*extra: Column) -> Column:
    return F.struct(F.col("acted_at").alias("a"), F.col("action_id").alias("i"), *extra)


def _counted_presses(report: DataFrame, actions: DataFrame) -> DataFrame:
    """The presses that count on a trade that was not resolved before, with its report row."""
    choice = report_choice(report)
    act = actions.join(choice, "trade_id", "inner")
    counted = (F.col("action").isin(TAKE_OWNERSHIP, RESOLVE)
               | ((F.col("action") == ESCALATE)
                  & ~F.coalesce(F.col("r_priority") == "HIGH", F.lit(False))))
    act = act.filter(counted)
    # The first resolve ends the sequence.
    cut = (act.groupBy("trade_id")
           .agg(F.min(F.when(F.col("action") == RESOLVE, _ord())).alias("_cut")))
    return act.join(cut, "trade_id").filter(
        F.col("_cut").isNull() | (_ord() <= F.col("_cut")))


def _folded(presses: DataFrame, *keys: str) -> DataFrame:
    """The fold inputs of each trade, or of each of its groups by ``keys``."""
    is_take = F.col("action") == TAKE_OWNERSHIP
    is_resolve = F.col("action") == RESOLVE
    sets_assignee = ((is_take & F.col("assignee").isNotNull())
                     | (is_resolve & F.coalesce(F.col("assignee") != "", F.lit(False))))
    return presses.groupBy("trade_id", *keys).agg(
        F.first("r_break_type").alias("r_break_type"),
        F.first("r_priority").alias("r_priority"),
        F.min(_ord(F.col("action").alias("action"), F.col("assignee").alias("assignee"),
                   F.col("note").alias("note"))).alias("_first"),
        F.min(F.when(is_resolve, _ord(F.col("assignee").alias("assignee"),
                                      F.col("note").alias("note")))).alias("_resolve"),
        F.max(F.when(is_take | is_resolve, _ord(F.col("action").alias("action"))))
        .alias("_last_status"),
        F.max(F.when(sets_assignee, _ord(F.col("assignee").alias("assignee"))))
        .alias("_last_assignee"),
        F.count_if(is_take & F.col("assignee").isNull()).alias("_takes_without_assignee"),
        F.count_if(F.col("action") == ESCALATE).alias("_escalations"),
    )


def _with_target(folded: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fold inputs with the ledger row that they act on, if there is one."""
    eff = folded.join(_target_rows(ledger), "trade_id", "left")
    # A resolved target ignores every press.
    return eff.filter(~F.coalesce(F.col("t_status") == "RESOLVED", F.lit(False)))


def _new_values(eff: DataFrame, config: ReconConfig, *others: str) -> DataFrame:
    """The ledger row that each row of fold inputs leads to, with the columns ``others``."""
    tag = config.escalation_tag
    exists = F.col("t_break_id").isNotNull()
    k = F.col("_escalations")
    has_resolve = F.col("_resolve").isNotNull()
    first_action = F.col("_first.action")
    last_status = F.col("_last_status.action")

    status = (F.when(last_status == TAKE_OWNERSHIP, F.lit("IN_PROGRESS"))
              .when(last_status == RESOLVE, F.lit("RESOLVED"))
              .when(exists, F.col("t_status"))
              .otherwise(F.lit("OPEN")))
    priority = F.when(k > 0, F.lit("HIGH")).when(exists, F.col("t_priority")) \
        .otherwise(F.col("r_priority"))

    stored_by = F.when(exists, F.col("t_resolved_by"))
    by_general = F.coalesce(
        F.col("_last_assignee.assignee"),
        F.when(F.col("_takes_without_assignee") > 0, F.coalesce(stored_by, F.lit(""))),
        stored_by)
    inserted_by_resolve = ~exists & (first_action == RESOLVE)
    resolved_by = F.when(inserted_by_resolve, F.coalesce(F.col("_first.assignee"), F.lit(""))) \
        .otherwise(by_general)

    appended = F.repeat(F.lit(" " + tag), k)
    stored_note = F.when(exists, F.col("t_resolution_note"))
    note_existing = F.when(k > 0, F.concat(F.coalesce(stored_note, F.lit("")), appended)) \
        .otherwise(stored_note)
    note_inserted_by_escalation = F.concat(F.lit(tag), F.repeat(F.lit(" " + tag), k - 1))
    note_before_resolve = F.when(~exists & (first_action == ESCALATE),
                                 note_inserted_by_escalation).otherwise(note_existing)
    note = F.when(has_resolve, F.coalesce(F.col("_resolve.note"), note_before_resolve, F.lit(""))) \
        .otherwise(note_before_resolve)

    resolved_at = F.when(has_resolve, F.col("_resolve.a")).when(exists, F.col("t_resolved_at"))
    detected_at = F.when(exists, F.col("t_detected_at")).otherwise(F.col("_first.a"))
    break_type = F.when(exists, F.col("t_break_type")).otherwise(F.col("r_break_type"))
    return eff.select(
        "trade_id", F.col("t_break_id").alias("break_id"),
        break_type.alias("break_type"), priority.alias("priority"),
        detected_at.alias("detected_at"), resolved_at.alias("resolved_at"),
        resolved_by.alias("resolved_by"), note.alias("resolution_note"), status.alias("status"), *others)


def apply_actions(ledger: DataFrame, report: DataFrame, actions: DataFrame,
                  config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The next ledger snapshot after a mixed batch of presses.

    Same result as pressing the buttons one at a time in ``acted_at``, then
    ``action_id`` order. Rows of other trades, and a trade's other ledger rows,
    are unchanged. New rows get consecutive ids after the greatest existing one.
    """
    led = ledger.select(*LEDGER_COLUMNS)
    # One row per acted-on trade. Checkpointed once (in the session's
    # checkpoint folder) because both the updates and the inserts read it.
    store_root(ledger.sparkSession)
    folded = _folded(_counted_presses(report, actions))
    new_vals = _new_values(_with_target(folded, led), config).checkpoint(eager=True)
    updates = new_vals.filter(F.col("break_id").isNotNull())
    upd = updates.select("break_id", *[F.col(c).alias(f"u_{c}") for c in LEDGER_COLUMNS
                                       if c not in ("break_id", "trade_id")])
    merged = led.join(upd, "break_id", "left")
    changed = F.col("u_break_type").isNotNull()
    kept = merged.select(*[
        F.col(c) if c in ("break_id", "trade_id")
        else F.when(changed, F.col(f"u_{c}")).otherwise(F.col(c)).alias(c)
        for c in LEDGER_COLUMNS])
    inserts = next_break_ids(new_vals.filter(F.col("break_id").isNull()).drop("break_id"), led)
    return kept.unionByName(inserts.select(*LEDGER_COLUMNS))


def ledger_history(ledger: DataFrame, report: DataFrame, actions: DataFrame,
                   config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every state that each ledger entry has held, with the span of time in which it did.

    The rows valid at a time are the ledger that ``apply_actions`` gives for the presses up to
    then, and those with no ``valid_to`` are its ledger for all of them, with the same break
    ids. The stored state has no ``valid_from``; an entry added by a press begins with it.
    Presses of one moment count together, and those that change nothing begin no row.

    The fold inputs of a trade up to a moment are running minima, maxima and sums of those
    of its single moments, so presses are combined before a trade's moments are put in order.
    """
    led = ledger.select(*LEDGER_COLUMNS)
    moments = _folded(_counted_presses(report, actions), "acted_at")
    so_far = Window.partitionBy("trade_id").orderBy("acted_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moments.select(
        "trade_id", "acted_at", "r_break_type", "r_priority",
        *[F.min(c).over(so_far).alias(c) for c in ("_first", "_resolve")],
        *[F.max(c).over(so_far).alias(c) for c in ("_last_status", "_last_assignee")],
        *[F.sum(c).over(so_far).alias(c) for c in ("_takes_without_assignee", "_escalations")])
    # Checkpointed once, as the added entries are numbered apart.
    store_root(ledger.sparkSession)
    states = _new_values(_with_target(running, led), config, "acted_at").checkpoint(eager=True)
    added = next_break_ids(states.filter(F.col("break_id").isNull()).select("trade_id").distinct(), led)
    begun = states.join(added.withColumnRenamed("break_id", "_added_id"), "trade_id", "left").withColumn(
        "break_id", F.coalesce("break_id", "_added_id"))
    entries = led.withColumn("valid_from", F.lit(None).cast("timestamp_ntz")).unionByName(
        begun.select(*LEDGER_COLUMNS, F.col("acted_at").alias("valid_from")))

    in_time = Window.partitionBy("break_id").orderBy(F.col("valid_from").asc_nulls_first())
    state = F.struct(*LEDGER_COLUMNS)
    return (entries.withColumn("_same", F.lag(state).over(in_time).eqNullSafe(state)).filter(~F.col("_same")).drop("_same")
            .withColumn("valid_to", F.lead("valid_from").over(in_time)))


def take_ownership(ledger, report, actions, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Apply only the TAKE_OWNERSHIP presses of a batch."""
    return apply_actions(ledger, report, actions.filter(F.col("action") == TAKE_OWNERSHIP), config)


def resolve_breaks(ledger, report, actions, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Apply only the RESOLVE presses of a batch."""
    return apply_actions(ledger, report, actions.filter(F.col("action") == RESOLVE), config)


def escalate_breaks(ledger, report, actions, config: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Apply only the ESCALATE presses of a batch."""
    return apply_actions(ledger, report, actions.filter(F.col("action") == ESCALATE), config)


def append_ledger_rows(ledger: DataFrame, report: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Log every reported trade without a ledger row as a new OPEN entry.

    The new row takes type and priority from the trade's most urgent report
    row, ``detected_at = as_of`` and the next consecutive break id.
    """
    led = ledger.select(*LEDGER_COLUMNS)
    fresh = report_choice(report).join(led.select("trade_id").distinct(), "trade_id", "left_anti")
    rows = fresh.select(
        "trade_id", F.col("r_break_type").alias("break_type"),
        F.col("r_priority").alias("priority"),
        F.lit(as_of).cast("timestamp_ntz").alias("detected_at"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
        F.lit(None).cast("string").alias("resolved_by"),
        F.lit(None).cast("string").alias("resolution_note"),
        F.lit("OPEN").alias("status"))
    return led.unionByName(next_break_ids(rows, led).select(*LEDGER_COLUMNS))
