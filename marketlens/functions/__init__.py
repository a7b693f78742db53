"""Column expressions shared by the operators; all are built-in Spark functions."""

from marketlens.functions.calendar import day_count, month_label, week_label
from marketlens.functions.exact import from_cents, half_up_ratio, mean_from_cents, to_cents
from marketlens.functions.status import is_delivered, is_late

__all__ = [
    "day_count",
    "from_cents",
    "half_up_ratio",
    "is_delivered",
    "is_late",
    "mean_from_cents",
    "month_label",
    "to_cents",
    "week_label",
]
