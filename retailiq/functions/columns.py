"""Scalar column expressions. All are built-in Spark expressions, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole days from `start` to `end` (dates), as INT."""
    return F.datediff(_col(end), _col(start)).cast("int")


def month_index(d: Column | str) -> Column:
    """12 * year + month: consecutive calendar months differ by one."""
    c = _col(d)
    return F.year(c) * 12 + F.month(c)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(d: Column | str) -> Column:
    """Microseconds since the epoch of midnight UTC at the start of date `d`."""
    return F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY)


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round a double to `digits` decimals, halves to even (as the float ratio rounding
    of the retention report): rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


# Fixed-threshold labels. Thresholds default to the report's constants.
def recency_label(recency: Column | str, recent: int = 30, moderate: int = 90) -> Column:
    r = _col(recency)
    return (
        F.when(r <= recent, "Recent buyer").when(r <= moderate, "Moderate").otherwise("Lapsed")
    )


def monetary_label(monetary: Column | str, high=60000, mid=10000) -> Column:
    m = _col(monetary)
    return F.when(m >= high, "High value").when(m >= mid, "Mid value").otherwise("Low value")


def rule_segment(
    recency: Column | str,
    frequency: Column | str,
    recent: int = 30,
    churn: int = 90,
    repeat: int = 2,
) -> Column:
    """Five segments from raw recency and frequency; the first matching rule wins and a
    NULL recency fails every recency test."""
    r, f = _col(recency), _col(frequency)
    return (
        F.when((r <= recent) & (f >= repeat), "Champion")
        .when(f >= repeat, "Loyal Customer")
        .when(r <= recent, "Recent Customer")
        .when(r > churn, "Churn Risk")
        .otherwise("Average")
    )


def score_segment(r_score: Column | str, f_score: Column | str) -> Column:
    """Six segments from the R and F scores (1-5); the first matching rule wins."""
    r, f = _col(r_score), _col(f_score)
    return (
        F.when((r >= 4) & (f >= 4), "Champions")
        .when((r >= 3) & (f >= 3), "Loyal Customers")
        .when((r >= 4) & (f <= 2), "New Customers")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when((r <= 2) & (f <= 2), "Churn Risk")
        .otherwise("Average")
    )


def normalise_reason(reason: Column | str) -> Column:
    """Trim, collapse inner white space runs to one space, lower-case; blank or NULL
    becomes 'unknown'. Accents are kept."""
    c = _col(reason)
    collapsed = F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
    return F.when(c.isNull() | (collapsed == ""), F.lit("unknown")).otherwise(collapsed)


# Currency symbol of printed amounts.
CURRENCY_SYMBOL = "₹"


def money_text(x: Column | str) -> Column:
    """An amount as printed in summaries: currency symbol, thousands commas, no decimals,
    rounded half to even."""
    return F.concat(F.lit(CURRENCY_SYMBOL), F.format_number(F.bround(_col(x), 0), 0))


def percent_text(x: Column | str) -> Column:
    """A percentage as printed in summaries: whole percent, rounded half to even."""
    return F.concat(F.format_number(F.bround(_col(x), 0), 0), F.lit("%"))
