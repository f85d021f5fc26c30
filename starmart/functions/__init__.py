"""Column expressions shared by the model build and the reports."""

from starmart.functions.labels import category_label, title_case
from starmart.functions.money import cents, money_sum, revenue_cents
from starmart.functions.timestamps import parse_wallclock, wallclock_failure_kind

__all__ = [
    "category_label",
    "title_case",
    "cents",
    "money_sum",
    "revenue_cents",
    "parse_wallclock",
    "wallclock_failure_kind",
]
