"""Physical plans: no Python UDFs, one exchange per feed for the report, pushed-down filters."""

import glob
import os
import re
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tradetally import jobs
from tradetally.operators import matching, staging, summaries
from tradetally.plans import daily
from tradetally.sources.store import TableStore
from tradetally.streaming import reconcile_stream


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _tables(spark, data_root):
    return jobs.Tables(spark, os.path.join(data_root, "sf0.001"))


def _shuffles_on_trade_id(text) -> int:
    return len(re.findall(r"hashpartitioning\(trade_id#\d+, \d+\)", text))


def test_break_report_shuffles_each_feed_once(spark, data_root):
    text = _formatted(_tables(spark, data_root).report())
    assert _shuffles_on_trade_id(text) == 2, text
    # The only other exchanges combine equal rows of each feed.
    assert text.count("Arguments: hashpartitioning(") == 4, text
    assert text.count("SortMergeJoin FullOuter") == 1, text


def test_published_feeds_are_matched_with_one_shuffle_each(spark, data_root):
    store = TableStore(spark, tempfile.mkdtemp(prefix="plans-"))
    t = _tables(spark, data_root)
    staged = [daily.stage_into(store, raw, feed, feed) for raw, feed in ((t.broker_raw, "broker"), (t.exchange_raw, "exchange"))]
    text = _formatted(matching.reconcile_pairs(*[table.by_trade() for table in staged]))
    assert text.count("Arguments: hashpartitioning(") == 2 == _shuffles_on_trade_id(text), text


def test_feeds_are_staged_with_one_shuffle(spark, data_root):
    text = _formatted(staging.latest_versions_to_store(_tables(spark, data_root).broker_raw))
    assert text.count("Arguments: hashpartitioning(") == 1 == _shuffles_on_trade_id(text), text


def test_matches_are_counted_without_a_table_of_trades(spark, data_root):
    feeds = [spark.createDataFrame([], "trade_id string, price decimal(10,2), quantity int") for _ in range(2)]
    text = _formatted(summaries.match_counts(*feeds))
    # Only the totals are aggregates.
    assert set(re.findall(r"HashAggregate\nInput.*\nKeys.*: \[(.*)\]", text)) == {""} and "Window" in text, text


def test_tasks_that_count_matches_are_not_merged(spark, tmp_path):
    for feed in ("broker", "exchange"):
        (spark.range(50).selectExpr("string(id) trade_id", "'ABC' symbol", "'BUY' side", "1 quantity", "cast(2 as decimal(10,2)) price",
                                    "timestamp_ntz'2026-06-01 10:00:00' traded_at", "timestamp_ntz'2026-06-02 00:00:00' ingested_at")
         .write.parquet(f"{tmp_path}/{feed}_trades.parquet"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [feed.rdd.getNumPartitions() for feed in jobs.Tables(spark, str(tmp_path)).counted()] == [parts, parts]


def test_stored_tables_are_compressed_well(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="plans-"))
    store.write(spark.range(9), "numbers")
    file, = glob.glob(store.latest_path("numbers") + "/*0000*.parquet")[:1]
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"


def test_a_first_batch_is_matched_and_counted_in_one_pass(spark, data_root, monkeypatch):
    monkeypatch.setattr(reconcile_stream, "match_counts", None)
    store, t = TableStore(spark, tempfile.mkdtemp(prefix="plans-")), _tables(spark, data_root)
    feeds = [raw.withColumn("feed", F.lit(feed)) for raw, feed in ((t.broker_raw, "broker"), (t.exchange_raw, "exchange"))]
    reconcile_stream.reconcile_micro_batch(store, feeds[0].unionByName(feeds[1]), 0)
    assert reconcile_stream.current_summary(store, t.as_of).collect() == t.summary().collect()


def test_staged_copies_are_stored_once(spark, data_root):
    store = TableStore(spark, tempfile.mkdtemp(prefix="plans-"))
    raw = _tables(spark, data_root).broker_raw.where("quantity > 0 and price > 0 and ingested_at is not null").limit(1)
    table = daily.stage_into(store, raw.crossJoin(spark.range(1000)).drop("id"), "broker", "staged")
    assert [row.copies for row in table.counted().collect()] == [1000]
    assert table.current().count() == 1000


def test_summary_needs_no_join(spark, data_root):
    text = _formatted(_tables(spark, data_root).summary())
    assert "Join" not in text, text
    assert _shuffles_on_trade_id(text) == 2, text
    # The only other exchanges combine equal rows of each feed.
    assert text.count("Arguments: hashpartitioning(") == 4, text


def test_replay_shuffles_the_feeds_on_trade_id_once(spark, data_root):
    text = _formatted(jobs.replay_daily_summaries(spark, os.path.join(data_root, "sf0.001")))
    assert _shuffles_on_trade_id(text) == 1, text


def test_no_python_udfs(spark, data_root):
    t = _tables(spark, data_root)
    for df in (t.report(), t.summary(), t.worklist()):
        text = _formatted(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_validity_filters_reach_the_scan(spark, data_root):
    text = _formatted(_tables(spark, data_root).broker)
    for pushed in ("IsNotNull(trade_id)", "IsNotNull(symbol)", "GreaterThan(quantity,0)",
                   "GreaterThan(price,0.00)", "IsNotNull(ingested_at)"):
        assert pushed in text, text
