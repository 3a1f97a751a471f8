"""The nightly job's promises: when the digest goes out, what a rerun changes, what gets published."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from tests.compare import rows_of
from tradetally import jobs
from tradetally.plans import daily
from tradetally.schemas import INSTRUMENT_SCHEMA, LEDGER_SCHEMA, TRADE_SCHEMA
from tradetally.sources.store import TableStore

LOADED = dt.datetime(2026, 6, 30, 16, 30)


def _inputs(spark, symbol="WD"):
    """Made-up feeds that agree on 20 trades; a symbol other than WD is not listed."""
    rows = [(f"T{k}", symbol, "BUY", 100, D("20.00"), LOADED.replace(hour=11), LOADED) for k in range(20)]
    feed = spark.createDataFrame(rows, TRADE_SCHEMA)
    listed = spark.createDataFrame(
        [("WD", "Widgets", "MAIN", 100, D("10.00"), D("30.00"), True, dt.date(2020, 1, 1))], INSTRUMENT_SCHEMA)
    return daily.ReconInputs(feed, feed, spark.createDataFrame([], LEDGER_SCHEMA), listed)


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="nightly-"))


def test_digest_goes_out_and_a_rerun_changes_nothing(spark, store):
    first = daily.run_end_of_day(_inputs(spark), store, jobs.RUN_AS_OF)
    assert first.checks_passed and first.tables["alert_digest"].first().total_trades == 20
    again = daily.run_end_of_day(_inputs(spark), store, jobs.RUN_AS_OF)
    assert again.tables.keys() == first.tables.keys()
    for name, table in first.tables.items():
        assert rows_of(again.tables[name]) == rows_of(table), name


def test_digest_is_withheld_when_a_check_fails(spark, store):
    result = daily.run_end_of_day(_inputs(spark, symbol="UNLISTED"), store, jobs.RUN_AS_OF)
    assert not result.checks_passed
    assert "alert_digest" not in result.tables and store.read("alert_digest") is None


def test_suite_and_marts_count_what_the_single_jobs_return(spark, data_root):
    root = os.path.join(data_root, "odd")
    suite = {(row.table, row.check, row.column): row.failures for row in jobs.quality_suite(spark, root).collect()}
    assert suite["staged_broker", "unique", "trade_id"] == jobs.check_unique(spark, root).count() > 0
    marts = {row.object_name: row.row_count for row in jobs.materialize_marts(spark, root).collect()}
    assert marts == {name: getattr(jobs, name)(spark, root).count() for name in (
        "reconciliation_summary", "break_report", "sla_report", "matched_trades", "mismatched_trades",
        "missing_trades")}
