"""Scans, landing, the versioned table store and the sinks."""

from tradetally.sources.feeds import (
    land_trades, read_actions, read_instruments, read_ledger, read_trades, read_table,
)
from tradetally.sources.store import TableStore, store_root

__all__ = ["land_trades", "read_actions", "read_instruments", "read_ledger", "read_trades",
           "read_table", "TableStore", "store_root"]
