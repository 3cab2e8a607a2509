"""Column expressions shared by the jobs."""

from tillflow.functions.times import (
    event_time,
    day_span,
    weekday_no,
    week_start,
    week_label,
)
from tillflow.functions.numbers import money, to_double, round_half_even, safe_pct

__all__ = [
    "event_time",
    "day_span",
    "weekday_no",
    "week_start",
    "week_label",
    "money",
    "to_double",
    "round_half_even",
    "safe_pct",
]
