"""Column expressions shared by the operators: labels, segments, dates and rounding."""

from retailiq.functions.columns import (
    days_between,
    money_text,
    percent_text,
    month_index,
    monetary_label,
    normalise_reason,
    recency_label,
    round_half_even,
    rule_segment,
    score_segment,
    utc_date,
    utc_midnight_micros,
)

__all__ = [
    "days_between",
    "money_text",
    "percent_text",
    "month_index",
    "monetary_label",
    "normalise_reason",
    "recency_label",
    "round_half_even",
    "rule_segment",
    "score_segment",
    "utc_date",
    "utc_midnight_micros",
]
