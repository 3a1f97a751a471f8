"""Exact time and rate arithmetic.

Durations are whole microseconds between two zone-less timestamps
(``timestamp_diff`` on ``timestamp_ntz`` does not depend on the session time
zone). Rounding half away from zero is done with integer division so that no
double or scale-truncated decimal division can round twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradetally.config import DEFAULT_CONFIG, ReconConfig
from tradetally.functions.rules import sla_target_hours

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_TENTH_HOUR = 360_000_000


def _c(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, (dt.datetime, dt.date)):
        return F.lit(c).cast("timestamp_ntz")
    return F.col(c)


def idiv(num, den) -> Column:
    """Integral division (SQL ``div``): truncates toward zero, returns bigint."""
    return F.call_function("div", _c(num), _c(den))


def micros_between(start, end) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative if end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def round_div(num, den) -> Column:
    """Integer ``num / den`` rounded half away from zero; ``den`` must be positive.

    Inputs may be bigint or decimal with scale 0; the quotient is a bigint.
    Intermediate values are decimal(38,0), so sums of durations cannot overflow.
    """
    n = _c(num).cast("decimal(38,0)")
    d = _c(den).cast("decimal(38,0)")
    return F.signum(n).cast("long") * idiv(F.abs(n) * 2 + d, d * 2)


def hours_tenths(micros) -> Column:
    """Microseconds as tenths of an hour, rounded half away from zero."""
    us = _c(micros)
    return F.signum(us).cast("long") * idiv(F.abs(us) + MICROS_PER_TENTH_HOUR // 2,
                                            F.lit(MICROS_PER_TENTH_HOUR))


def tenths_to_hours(tenths) -> Column:
    """Tenths of an hour as an exact decimal(12,1) number of hours."""
    return (_c(tenths).cast("decimal(13,0)") / F.lit(10)).cast("decimal(12,1)")


def hundredths_to_rate(hundredths) -> Column:
    """Hundredths of a percent as an exact decimal(5,2) rate."""
    return (_c(hundredths).cast("decimal(7,0)") / F.lit(100)).cast("decimal(5,2)")


def rate_hundredths(part, total) -> Column:
    """``part / total * 100`` in hundredths, half away from zero; NULL for a zero total."""
    p, t = _c(part).cast("long"), _c(total).cast("long")
    return F.when(t > 0, idiv(p * 20000 + t, t * 2))


def hours_open(detected_at, resolved_at, as_of) -> Column:
    """Hours from detection to resolution, or to ``as_of`` while unresolved, 1 decimal.

    Pass ``resolved_at=None`` to measure every row up to ``as_of``.
    """
    end = _c(as_of) if resolved_at is None else F.coalesce(_c(resolved_at), _c(as_of))
    return tenths_to_hours(hours_tenths(micros_between(detected_at, end)))


def sla_status(status, priority, detected_at, resolved_at, as_of,
               config: ReconConfig = DEFAULT_CONFIG) -> Column:
    """MET, BREACHED or ON_TRACK, judged on unrounded durations.

    The first rule that holds wins: resolved within target is MET; any other
    resolved row is BREACHED (also without timestamps); an age above target is
    BREACHED; everything else is ON_TRACK. An unknown priority is judged
    against the fallback target.
    """
    target = (F.coalesce(sla_target_hours(priority, config),
                         F.lit(config.unknown_priority_sla_hours)).cast("long")
              * MICROS_PER_HOUR)
    resolved = F.coalesce(_c(status) == "RESOLVED", F.lit(False))
    took = micros_between(detected_at, resolved_at)
    age = micros_between(detected_at, as_of)
    return (F.when(resolved & (took <= target), F.lit("MET"))
            .when(resolved, F.lit("BREACHED"))
            .when(age > target, F.lit("BREACHED"))
            .otherwise(F.lit("ON_TRACK")))


def sla_remaining_hours(sla_hours, hours) -> Column:
    """Target minus rounded hours open, decimal(13,1); NULL if either is NULL."""
    return (_c(sla_hours).cast("decimal(12,1)") - _c(hours)).cast("decimal(13,1)")
