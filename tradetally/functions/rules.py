"""Classification rules of breaks, priorities, statuses and alerts.

Each function returns a Column built from ``when`` chains on exact decimal
literals, so Catalyst folds the constants and the rules run in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradetally.config import (
    DEFAULT_CONFIG, PRICE_AND_QTY_MISMATCH, PRICE_MISMATCH, QTY_MISMATCH, ReconConfig,
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_break(b_price, e_price, b_qty, e_qty) -> Column:
    """Break type of a pair present on both sides; NULL when both values agree."""
    price_differs = _c(b_price) != _c(e_price)
    qty_differs = _c(b_qty) != _c(e_qty)
    return (F.when(price_differs & qty_differs, F.lit(PRICE_AND_QTY_MISMATCH))
            .when(price_differs, F.lit(PRICE_MISMATCH))
            .when(qty_differs, F.lit(QTY_MISMATCH)))


def classify_priority(price_diff, config: ReconConfig = DEFAULT_CONFIG) -> Column:
    """Priority from the absolute price difference alone.

    Above 1.00 is HIGH, above 0.10 MEDIUM, anything else LOW; a quantity-only
    break has a difference of 0.00 and is therefore LOW.
    """
    d = _c(price_diff)
    return (F.when(d > F.lit(config.high_price_diff), F.lit("HIGH"))
            .when(d > F.lit(config.medium_price_diff), F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def priority_order(priority) -> Column:
    """Report rank of a priority: HIGH 1, MEDIUM 2, LOW 3, anything else NULL."""
    p = _c(priority)
    return (F.when(p == "HIGH", F.lit(1)).when(p == "MEDIUM", F.lit(2))
            .when(p == "LOW", F.lit(3)).cast("int"))


def priority_rank(priority) -> Column:
    """Sort rank of a priority: HIGH 1, MEDIUM 2, any other value (or NULL) 3."""
    p = _c(priority)
    return F.when(p == "HIGH", F.lit(1)).when(p == "MEDIUM", F.lit(2)).otherwise(F.lit(3))


def recon_status(rate_hundredths, config: ReconConfig = DEFAULT_CONFIG) -> Column:
    """Traffic light of the rounded match rate, given in hundredths of a percent.

    GOOD from 99.00, WARNING from 95.00, otherwise (and for a NULL rate) CRITICAL.
    """
    r = _c(rate_hundredths)
    return (F.when(r >= config.good_rate * 100, F.lit("GOOD"))
            .when(r >= config.warning_rate * 100, F.lit("WARNING"))
            .otherwise(F.lit("CRITICAL")))


def sla_target_hours(priority, config: ReconConfig = DEFAULT_CONFIG) -> Column:
    """Resolution target in hours for HIGH, MEDIUM and LOW; NULL for other values."""
    p = _c(priority)
    expr = None
    for name, hours in config.sla_hours.items():
        expr = (F.when(p == name, F.lit(hours)) if expr is None
                else expr.when(p == name, F.lit(hours)))
    return expr.cast("int")


def sla_band(remaining, config: ReconConfig = DEFAULT_CONFIG) -> Column:
    """Worklist label of the remaining SLA hours.

    NULL (no ledger entry yet) is NOT_LOGGED, below zero BREACHED, below the
    due-soon limit DUE_SOON, otherwise OK.
    """
    r = _c(remaining)
    return (F.when(r.isNull(), F.lit("NOT_LOGGED"))
            .when(r < 0, F.lit("BREACHED"))
            .when(r < config.due_soon_hours, F.lit("DUE_SOON"))
            .otherwise(F.lit("OK")))


def alert_level(high_count, total_breaks, config: ReconConfig = DEFAULT_CONFIG) -> Column:
    """Digest headline: ACTION REQUIRED, Breaks Detected or All Clear."""
    return (F.when(_c(high_count) > config.action_required_high_count,
                   F.lit("ACTION REQUIRED"))
            .when(_c(total_breaks) > 0, F.lit("Breaks Detected"))
            .otherwise(F.lit("All Clear")))
