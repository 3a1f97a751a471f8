"""Thresholds and limits of the reconciliation, in one frozen object.

Every default below is a business rule of the reconciliation process:
price-difference bands for priorities, match-rate bands for the summary
status, SLA targets per priority, and the alerting and freshness limits.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


def _sla_targets() -> dict[str, int]:
    # Resolution deadline in hours per priority.
    return {"HIGH": 4, "MEDIUM": 24, "LOW": 72}


@dataclass(frozen=True)
class ReconConfig:
    # A price difference above this is HIGH priority.
    high_price_diff: Decimal = Decimal("1.00")
    # A price difference above this (and not above high_price_diff) is MEDIUM.
    medium_price_diff: Decimal = Decimal("0.10")
    # Summary status bands on the rounded match rate, in percent.
    good_rate: int = 99
    warning_rate: int = 95
    # Lowest match rate the quality suite accepts, in percent.
    min_match_rate: int = 90
    # SLA targets per priority; an unknown priority is judged against
    # unknown_priority_sla_hours but shows no target.
    sla_hours: dict[str, int] = field(default_factory=_sla_targets)
    unknown_priority_sla_hours: int = 72
    # Worklist rows with less than this many hours left are due soon.
    due_soon_hours: int = 2
    # More HIGH breaks than this raise the alert to ACTION REQUIRED.
    action_required_high_count: int = 10
    # Source freshness limits in hours.
    freshness_warn_hours: int = 12
    freshness_error_hours: int = 24
    # Worklist page size.
    page_size: int = 20
    # Note tag appended by an escalation.
    escalation_tag: str = "[ESCALATED]"

    def __hash__(self) -> int:
        return hash((self.high_price_diff, self.medium_price_diff, self.good_rate,
                     self.warning_rate, tuple(sorted(self.sla_hours.items()))))


DEFAULT_CONFIG = ReconConfig()

# Break types, priorities and statuses as stored in reports and the ledger.
PRICE_MISMATCH = "PRICE_MISMATCH"
QTY_MISMATCH = "QTY_MISMATCH"
PRICE_AND_QTY_MISMATCH = "PRICE_AND_QTY_MISMATCH"
MISSING_FROM_EXCHANGE = "MISSING_FROM_EXCHANGE"
MISSING_FROM_BROKER = "MISSING_FROM_BROKER"
MATCHED = "MATCHED"

BREAK_TYPES = (PRICE_MISMATCH, QTY_MISMATCH, PRICE_AND_QTY_MISMATCH,
               MISSING_FROM_EXCHANGE, MISSING_FROM_BROKER)
PRIORITIES = ("HIGH", "MEDIUM", "LOW")
SIDES = ("BUY", "SELL")
LEDGER_STATUSES = ("OPEN", "IN_PROGRESS", "RESOLVED")
UNASSIGNED = "UNASSIGNED"

CATEGORY_MISMATCH = "PRICE/QTY"
CATEGORY_MISSING = "MISSING"

BROKER = "broker"
EXCHANGE = "exchange"

# Actions an operator can take on a break.
TAKE_OWNERSHIP = "TAKE_OWNERSHIP"
RESOLVE = "RESOLVE"
ESCALATE = "ESCALATE"
