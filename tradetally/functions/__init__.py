"""Column rules: pure expressions that stay inside whole-stage codegen."""

from tradetally.functions.rules import (
    alert_level, classify_break, classify_priority, priority_order, priority_rank,
    recon_status, sla_band, sla_target_hours,
)
from tradetally.functions.arithmetic import (
    hours_open, hours_tenths, idiv, micros_between, rate_hundredths, round_div,
    sla_remaining_hours, sla_status, tenths_to_hours, hundredths_to_rate,
)

__all__ = [
    "alert_level", "classify_break", "classify_priority", "priority_order", "priority_rank",
    "recon_status", "sla_band", "sla_target_hours", "hours_open", "hours_tenths",
    "idiv", "micros_between", "rate_hundredths", "round_div", "sla_remaining_hours", "sla_status",
    "tenths_to_hours", "hundredths_to_rate",
]
