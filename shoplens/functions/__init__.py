"""Column expressions shared by the jobs: text, dates and exact money arithmetic."""

from shoplens.functions.dates import days_between, parse_date
from shoplens.functions.numeric import (
    MONEY,
    DISCOUNT,
    exact_mean,
    fraction,
    money,
    money_out,
    pct,
    round_out,
    safe_ratio,
)
from shoplens.functions.text import strip_text, title_case

__all__ = [
    "MONEY",
    "DISCOUNT",
    "days_between",
    "exact_mean",
    "fraction",
    "money",
    "money_out",
    "parse_date",
    "pct",
    "round_out",
    "safe_ratio",
    "strip_text",
    "title_case",
]
