"""Structured Streaming jobs: staging, reconciliation and alerts as files arrive."""

from tradetally.streaming.arrival_stream import stream_arrivals
from tradetally.streaming.staging_stream import stream_stage_trades
from tradetally.streaming.reconcile_stream import stream_reconcile_feeds

__all__ = ["stream_arrivals", "stream_stage_trades", "stream_reconcile_feeds"]
