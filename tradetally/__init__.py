"""tradetally: broker/exchange trade reconciliation on Spark.

The package is a set of DataFrame-to-DataFrame functions with I/O at the
edges:

* ``sources``    fixed-schema readers, landing, versioned table store, sinks
* ``functions``  Column rules (classification, priorities, SLA arithmetic)
* ``operators``  staging, matching, reports, worklist, ledger updates, checks
* ``plans``      composed jobs (end-of-day run, daily replay, mart publishing)
* ``streaming``  Structured Streaming staging and continuous reconciliation
* ``jobs``       ready-made jobs over a folder of Parquet tables
"""

from tradetally.config import ReconConfig, DEFAULT_CONFIG

__all__ = ["ReconConfig", "DEFAULT_CONFIG"]
