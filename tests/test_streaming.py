"""Streaming staging and reconciliation equal their batch counterparts.

The test cuts the small broker and exchange tables into one file per load
and drops the files into landing folders in a shuffled order, a few at a
time, restarting the query between drops. One file is dropped again under
its own name (the checkpoint must skip it).
"""

import os
import random
import shutil
import tempfile

from pyspark.sql import functions as F

from tests.compare import rows_of
from tradetally import jobs
from tradetally.config import BROKER
from tradetally.operators import matching, staging
from tradetally.sources import changes
from tradetally.sources.changes import TouchedTrades, staged_trades
from tradetally.sources.store import TableStore
from tradetally.streaming import stream_reconcile_feeds, stream_stage_trades
from tradetally.streaming.reconcile_stream import current_breaks, current_summary


def _split_by_load(spark, src, out_dir):
    """One Parquet file per load time (rows without a load time go to their own file)."""
    df = spark.read.parquet(src)
    parts = []
    keys = [r[0] for r in df.select("ingested_at").distinct().collect()]
    for i, k in enumerate(keys):
        cond = F.col("ingested_at").isNull() if k is None else F.col("ingested_at") == k
        tmp = os.path.join(out_dir, f"_part{i}")
        df.filter(cond).coalesce(1).write.parquet(tmp)
        f = [n for n in os.listdir(tmp) if n.endswith(".parquet")][0]
        dest = os.path.join(out_dir, f"load-{i:04d}.parquet")
        shutil.move(os.path.join(tmp, f), dest)
        parts.append(dest)
    return parts


def _drop(files, landing):
    """Every other file looks weeks older than the rest."""
    for k, f in enumerate(files):
        to = shutil.copy(f, os.path.join(landing, os.path.basename(f)))
        if k % 2:
            os.utime(to, (1_600_000_000, 1_600_000_000))


def test_stream_staging_equals_batch_staging(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split_by_load(spark, os.path.join(root, "broker_trades.parquet"),
                           os.path.join(work, "parts"))
    random.Random(7).shuffle(parts)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    store = TableStore(spark, os.path.join(work, "store"))
    chunks = [parts[i:i + 25] for i in range(0, len(parts), 25)]
    for n, chunk in enumerate(chunks):
        _drop(chunk, landing)
        if n == 1:
            _drop(chunks[0][:1], landing)
        q = stream_stage_trades(spark, landing, store, os.path.join(work, "ckpt"), BROKER,
                                max_files_per_batch=7)
        q.awaitTermination()
    got = rows_of(staged_trades(store, "staged_broker").current())
    want = rows_of(jobs.Tables(spark, root).broker)
    assert got == want


def test_a_batch_leaves_what_is_staged_in_place(spark, data_root):
    raw = jobs.Tables(spark, os.path.join(data_root, "sf0.001")).broker_raw
    store = TableStore(spark, tempfile.mkdtemp(prefix="additions-"))
    table = staged_trades(store, "staged")
    rows = staging.stage_batch(raw, BROKER)
    table.add(rows.filter("ingested_at <= '2026-06-29'"))
    before = {path: sorted(os.listdir(path)) for path in store.parts("staged")}
    for _ in range(2):
        # The same batch again takes its own place.
        table.add(rows.filter("ingested_at > '2026-06-29'"), 2)
    old, new = store.parts("staged")
    assert {old: sorted(os.listdir(old))} == before
    assert spark.read.parquet(new).count() < 0.1 * spark.read.parquet(old).count()
    assert rows_of(table.current()) == rows_of(staging.stage_trades(raw, BROKER))


def test_a_batch_reads_only_the_buckets_it_touches(spark, data_root):
    raw = jobs.Tables(spark, os.path.join(data_root, "sf0.001")).broker_raw
    store = TableStore(spark, tempfile.mkdtemp(prefix="buckets-"))
    table = staged_trades(store, "staged")
    table.add(staging.stage_batch(raw, BROKER))
    few = raw.filter(staging.is_valid()).orderBy("trade_id").limit(3)
    touched = TouchedTrades.of(few)
    want = rows_of(table.current().join(few.select("trade_id").distinct(), "trade_id", "left_semi")
                   .select(*table.schema.names))
    # Files that cannot be read stand in for all other buckets.
    [whole] = store.parts("staged")
    files = [os.path.join(folder, name) for folder, _, names in os.walk(whole)
             for name in names if name.endswith(".parquet")]
    others = [path for path in files if int(path.split("bucket=")[1].split("/")[0]) not in touched.buckets]
    assert 0 < len(files) - len(others) <= 3 < len(others)
    for path in others:
        with open(path, "wb") as file:
            file.write(b"damaged on purpose for this test")
        os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    assert rows_of(table.current(trades=touched)) == want


def test_stream_reconcile_equals_break_report(spark, data_root, monkeypatch):
    # Write the tables whole every few batches.
    monkeypatch.setattr(changes, "COMPACT_AFTER", 4)
    root = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-recon-test-")
    b_parts = _split_by_load(spark, os.path.join(root, "broker_trades.parquet"),
                             os.path.join(work, "b_parts"))
    e_parts = _split_by_load(spark, os.path.join(root, "exchange_trades.parquet"),
                             os.path.join(work, "e_parts"))
    rnd = random.Random(11)
    rnd.shuffle(b_parts)
    rnd.shuffle(e_parts)
    b_land, e_land = os.path.join(work, "b"), os.path.join(work, "e")
    os.makedirs(b_land)
    os.makedirs(e_land)
    store = TableStore(spark, os.path.join(work, "store"))
    for i in range(0, max(len(b_parts), len(e_parts)), 30):
        _drop(b_parts[i:i + 30], b_land)
        _drop(e_parts[i:i + 45], e_land)
        q = stream_reconcile_feeds(spark, b_land, e_land, store, os.path.join(work, "ckpt"),
                                   max_files_per_batch=10)
        q.awaitTermination()
    _drop(e_parts[45:], e_land)
    stream_reconcile_feeds(spark, b_land, e_land, store, os.path.join(work, "ckpt"),
                           max_files_per_batch=10).awaitTermination()
    t = jobs.Tables(spark, root)
    assert rows_of(current_breaks(store)) == rows_of(t.report())
    assert rows_of(current_summary(store, t.as_of)) == rows_of(t.summary())


def test_incremental_runs_equal_one_run(spark, data_root):
    """Staging load by load with the high-water mark equals staging all loads at once."""
    root = os.path.join(data_root, "sf0.001")
    raw = jobs.Tables(spark, root).broker_raw
    loads = sorted(r[0] for r in raw.select("ingested_at").distinct().collect() if r[0])
    staged = None
    work = tempfile.mkdtemp(prefix="incremental-")
    store = TableStore(spark, work)
    for k in loads[::10] + [loads[-1]]:
        batch = raw.filter(F.col("ingested_at") <= k)
        store.write(staging.stage_trades(batch, BROKER, staged), "staged")
        staged = store.read("staged")
    assert rows_of(staged) == rows_of(staging.stage_trades(raw, BROKER))
    # A rerun with nothing new changes nothing.
    again = staging.stage_trades(raw, BROKER, staged)
    assert rows_of(again) == rows_of(staged)
    assert rows_of(matching.break_report(staged, staging.stage_trades(
        jobs.Tables(spark, root).exchange_raw, "exchange"))) == \
        rows_of(jobs.Tables(spark, root).report())
