"""Ledger updates equal pressing the buttons one at a time.

``press_one_at_a_time`` is a plain-Python model of the dashboard handlers: it
walks the actions in (acted_at, action_id) order and inserts or updates one
row per press. The Spark jobs fold whole batches with grouped aggregates; both
must give the same next ledger.
"""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import rows_of
from tradetally import jobs
from tradetally.operators import ledger as ledger_ops
from tradetally.schemas import ACTION_SCHEMA, LEDGER_COLUMNS, LEDGER_SCHEMA, REPORT_SCHEMA

TAG = "[ESCALATED]"


def press_one_at_a_time(ledger_rows, report_rows, action_rows, only=None):
    choice = {}
    for r in report_rows:
        key = (r["priority_order"] if r["priority_order"] is not None else 4, r["break_type"])
        if r["trade_id"] not in choice or key < choice[r["trade_id"]][0]:
            choice[r["trade_id"]] = (key, r["break_type"], r["priority"])
    rows = {r["break_id"]: dict(r) for r in ledger_rows}
    lowest = {}
    for r in ledger_rows:
        t = r["trade_id"]
        if t not in lowest or r["break_id"] < lowest[t]:
            lowest[t] = r["break_id"]
    inserted = {}
    acts = sorted((a for a in action_rows if only is None or a["action"] == only),
                  key=lambda a: (a["acted_at"], a["action_id"]))
    for a in acts:
        t = a["trade_id"]
        if t not in choice:
            continue
        _, r_type, r_prio = choice[t]
        row = rows[lowest[t]] if t in lowest else inserted.get(t)
        if row is not None and row["status"] == "RESOLVED":
            continue
        kind = a["action"]
        if kind == "ESCALATE" and r_prio == "HIGH":
            continue
        if row is None:
            base = dict(break_id=None, trade_id=t, break_type=r_type, priority=r_prio,
                        detected_at=a["acted_at"], resolved_at=None, resolved_by=None,
                        resolution_note=None, status=None)
            if kind == "TAKE_OWNERSHIP":
                base.update(status="IN_PROGRESS", resolved_by=a["assignee"] or "")
            elif kind == "RESOLVE":
                base.update(status="RESOLVED", resolved_at=a["acted_at"],
                            resolved_by=a["assignee"] if a["assignee"] is not None else "",
                            resolution_note=a["note"] if a["note"] is not None else "")
            elif kind == "ESCALATE":
                base.update(priority="HIGH", status="OPEN", resolution_note=TAG)
            else:
                continue
            inserted[t] = base
            continue
        form_assignee = a["assignee"] if a["assignee"] is not None else (row["resolved_by"] or "")
        form_note = a["note"] if a["note"] is not None else (row["resolution_note"] or "")
        if kind == "TAKE_OWNERSHIP":
            row.update(status="IN_PROGRESS", resolved_by=form_assignee)
        elif kind == "RESOLVE":
            row.update(status="RESOLVED", resolved_at=a["acted_at"],
                       resolved_by=form_assignee or row["resolved_by"], resolution_note=form_note)
        elif kind == "ESCALATE":
            row.update(priority="HIGH", resolution_note=(row["resolution_note"] or "") + " " + TAG)
    top = max(rows) if rows else 0
    for i, t in enumerate(sorted(inserted), start=1):
        inserted[t]["break_id"] = top + i
    out = list(rows.values()) + list(inserted.values())
    return [tuple(r[c] for c in LEDGER_COLUMNS) for r in out]


def _counter(tuples):
    import collections
    return collections.Counter(tuples)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,only", [("apply_break_actions", None),
                                      ("take_ownership", "TAKE_OWNERSHIP"),
                                      ("resolve_breaks", "RESOLVE"),
                                      ("escalate_breaks", "ESCALATE")])
def test_batch_equals_presses_on_tables(spark, data_root, scale, job, only):
    root = os.path.join(data_root, scale)
    t = jobs.Tables(spark, root)
    report = [r.asDict() for r in t.report_weighted().collect()]
    ledger = [r.asDict() for r in t.ledger.collect()]
    actions = [r.asDict() for r in t.actions.collect()]
    want = _counter(press_one_at_a_time(ledger, report, actions, only))
    got = rows_of(getattr(jobs, job)(spark, root))
    assert got == want


def _report_row(trade_id, priority, break_type="PRICE_MISMATCH"):
    order = {"HIGH": 1, "MEDIUM": 2, "LOW": 3}[priority]
    return (trade_id, "PTT", "BUY", dt.datetime(2026, 6, 1, 10), break_type, priority,
            None, None, None, "PRICE/QTY", order)


T0 = dt.datetime(2026, 6, 30, 9, 0, 0)
# Made-up operator handles, notes and trade ids for the property test.
assignees = st.sampled_from([None, "", "ops1", "ops2"])
notes = st.sampled_from([None, "", "ok", "checked"])
action_kinds = st.sampled_from(["TAKE_OWNERSHIP", "RESOLVE", "ESCALATE", "UNKNOWN"])
trade_ids = st.sampled_from(["A", "B", "C", "Z"])


@st.composite
def scenarios(draw):
    prio = {t: draw(st.sampled_from(["HIGH", "MEDIUM", "LOW"])) for t in "ABC"}
    report = [_report_row(t, p) for t, p in prio.items()]
    if draw(st.booleans()):
        report.append(_report_row("A", "LOW", "QTY_MISMATCH"))
    ledger = []
    bid = 10
    for t in "ABC":
        for _ in range(draw(st.integers(0, 2))):
            ledger.append((bid, t, "PRICE_MISMATCH", draw(st.sampled_from(["LOW", "HIGH", "URGENT"])),
                           T0 - dt.timedelta(hours=5), None, draw(assignees), draw(notes),
                           draw(st.sampled_from([None, "OPEN", "IN_PROGRESS", "RESOLVED"]))))
            bid += draw(st.integers(1, 3))
    n = draw(st.integers(0, 8))
    actions = [(i + 1, draw(trade_ids), draw(action_kinds),
                T0 + dt.timedelta(seconds=draw(st.integers(0, 3))), draw(assignees), draw(notes))
               for i in range(n)]
    return report, ledger, actions


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scenarios())
def test_batch_equals_presses_property(spark, scenario):
    report, ledger, actions = scenario
    rep = spark.createDataFrame(report, REPORT_SCHEMA)
    led = spark.createDataFrame(ledger, LEDGER_SCHEMA)
    act = spark.createDataFrame(actions, ACTION_SCHEMA)
    got = rows_of(ledger_ops.apply_actions(led, rep, act))
    want = _counter(press_one_at_a_time(
        [r.asDict() for r in led.collect()], [r.asDict() for r in rep.collect()],
        [r.asDict() for r in act.collect()]))
    assert got == want


def _check_history(history, ledger, report, actions):
    """At any time the valid rows are the ledger after the presses up to then."""
    top = max((r["break_id"] for r in ledger), default=0)

    def without_new_ids(rows):
        return _counter((r[0] if r[0] <= top else None, *r[1:9]) for r in rows)

    moments = sorted({a["acted_at"] for a in actions})
    for moment in [None, *moments[::max(1, len(moments) // 12)], *moments[-1:]]:
        until = moment or dt.datetime.min
        valid = [r for r in history if (r["valid_from"] or dt.datetime.min) <= until < (r["valid_to"] or dt.datetime.max)]
        pressed = [a for a in actions if a["acted_at"] <= until]
        assert without_new_ids(valid) == without_new_ids(press_one_at_a_time(ledger, report, pressed))
    spans = {}
    for r in sorted(history, key=lambda r: (r["break_id"], r["valid_from"] or dt.datetime.min)):
        before = spans.get(r["break_id"])
        assert before is None or before["valid_to"] == r["valid_from"] and tuple(before)[:9] != tuple(r)[:9]
        spans[r["break_id"]] = r
    assert all(r["valid_to"] is None for r in spans.values())
    assert _counter(tuple(r)[:9] for r in spans.values()) == _counter(press_one_at_a_time(ledger, report, actions))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_on_tables(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    t = jobs.Tables(spark, root)
    report, ledger, actions = ([r.asDict() for r in df.collect()] for df in (t.report_weighted(), t.ledger, t.actions))
    _check_history(jobs.ledger_history(spark, root).collect(), ledger, report, actions)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scenarios())
def test_history_property(spark, scenario):
    frames = [spark.createDataFrame(rows, schema) for rows, schema in zip(scenario, (REPORT_SCHEMA, LEDGER_SCHEMA, ACTION_SCHEMA))]
    report, ledger, actions = ([r.asDict() for r in df.collect()] for df in frames)
    _check_history(ledger_ops.ledger_history(frames[1], frames[0], frames[2]).collect(), ledger, report, actions)


def test_fixture_sequences(spark):
    """The action cases: start with no ledger row and a LOW break."""
    rep = spark.createDataFrame([_report_row("X", "LOW"), _report_row("H", "HIGH")], REPORT_SCHEMA)
    empty = spark.createDataFrame([], LEDGER_SCHEMA)

    def run(seq, trade="X"):
        acts = [(i + 1, trade, k, T0 + dt.timedelta(seconds=i), a, n)
                for i, (k, a, n) in enumerate(seq)]
        out = ledger_ops.apply_actions(empty, rep, spark.createDataFrame(acts, ACTION_SCHEMA))
        return [(r["status"], r["priority"], r["resolved_by"], r["resolution_note"])
                for r in out.collect()]

    assert run([("TAKE_OWNERSHIP", "ops1", None)]) == [("IN_PROGRESS", "LOW", "ops1", None)]
    assert run([("RESOLVE", "ops1", "ok")]) == [("RESOLVED", "LOW", "ops1", "ok")]
    assert run([("TAKE_OWNERSHIP", "ops1", None), ("RESOLVE", "", "ok")]) == \
        [("RESOLVED", "LOW", "ops1", "ok")]
    assert run([("ESCALATE", None, None)]) == [("OPEN", "HIGH", None, TAG)]
    assert run([("ESCALATE", None, None), ("ESCALATE", None, None)]) == \
        [("OPEN", "HIGH", None, f"{TAG} {TAG}")]
    assert run([("TAKE_OWNERSHIP", "ops1", None), ("ESCALATE", None, None)]) == \
        [("IN_PROGRESS", "HIGH", "ops1", f" {TAG}")]
    assert run([("ESCALATE", None, None), ("RESOLVE", "ops2", "ok")]) == \
        [("RESOLVED", "HIGH", "ops2", "ok")]
    assert run([("RESOLVE", "ops1", "ok"), ("TAKE_OWNERSHIP", "ops2", None)]) == \
        [("RESOLVED", "LOW", "ops1", "ok")]
    assert run([("ESCALATE", None, None)], trade="H") == []
    assert run([("TAKE_OWNERSHIP", "ops1", None)], trade="NOT-A-BREAK") == []
