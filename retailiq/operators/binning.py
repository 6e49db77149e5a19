"""Score binning: equal-frequency bins with an equal-width fallback.

Semantics, with N values, n bins and sorted values v[0..N-1]:

* N = 1, or all values equal: the middle bin, (n + 1) // 2.
* If v[floor((N-1)k/n)] == v[ceil((N-1)(k+1)/n)] for some k in 0..n-1 (two
  interpolated quantile edges collide), every value gets the equal-width bin
  max(1, ceil(n(x - min) / (max - min))).
* Otherwise the quantile bin max(1, floor((n(r-1) + N - 2) / (N - 1))), r the
  1-based ascending rank with ties sharing the lowest rank. This is exactly a
  right-closed bin over linearly interpolated quantile edges, and the same as
  counting which of n - 1 order statistics the value exceeds.

All arithmetic is on integers (days, counts, or cents), so it is exact. Rows are
neither ranked nor joined: a few order statistics turn each bin into an expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailiq.operators.selection import order_statistics


def edge_positions(n_rows: int, bins: int) -> list[tuple[int, int]]:
    """Pairs of sorted positions whose values must differ for quantile edges not to collide."""
    m = n_rows - 1
    return [((m * k) // bins, -((-m * (k + 1)) // bins)) for k in range(bins)]


def _integer_scale(dtype: T.DataType) -> int:
    return dtype.scale if isinstance(dtype, T.DecimalType) else 0


def _as_integer(col: Column, dtype: T.DataType) -> Column:
    """Exact integer image of a day count, a count or a decimal (in its smallest unit)."""
    scale = _integer_scale(dtype)
    if scale:
        return (col * F.lit(10**scale)).cast("long")
    return col.cast("long")


def _lit(value, dtype: T.DataType) -> Column:
    return F.lit(value).cast(dtype)


def width_bin(x: Column, dtype: T.DataType, minimum, maximum, bins: int = 5) -> Column:
    """Equal-width bin, right-closed, with the minimum in bin 1; middle bin if max == min."""
    if minimum == maximum:
        return F.lit((bins + 1) // 2)
    a = _as_integer(x - _lit(minimum, dtype), dtype)
    b = _as_integer(_lit(maximum, dtype) - _lit(minimum, dtype), dtype)
    # ceil(bins * a / b) = floor((bins * a + b - 1) / b) for a >= 0, b > 0.
    return F.greatest(F.lit(1), F.call_function("div", a * F.lit(bins) + b - F.lit(1), b)).cast("int")


def equal_width_bins(df: DataFrame, value: str, out: str, bins: int = 5) -> DataFrame:
    """Add the equal-width bin of `value` over the frame's own min and max."""
    dtype = df.schema[value].dataType
    stats = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).collect()[0]
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    return df.withColumn(out, width_bin(F.col(value), dtype, lo, hi, bins))


def threshold_positions(n_rows: int, bins: int) -> list[int]:
    """Sorted positions (0-based) of the values above which quantile bins 2, 3, ... start.

    A value is in bin b or higher exactly when at least ceil((b(N-1) - N + 2) / bins)
    values are smaller, that is, when it exceeds the last of these.
    """
    return [-(-(b * (n_rows - 1) - n_rows + 2) // bins) - 1 for b in range(2, bins + 1)]


def threshold_bin(x: Column, thresholds: list) -> Column:
    """Bin of `x`: 1 + the number of thresholds strictly below it."""
    return sum((F.when(x > F.lit(t), 1).otherwise(0) for t in thresholds), F.lit(1)).cast("int")


def quantile_bins(df: DataFrame, values: list[str], bins: int = 5, order: tuple[str, str] | None = None) -> list[Column]:
    """The bin of each of `values` as an expression over `df`.

    With `order` = (major, minor), the last expression is the bin of each row's
    position in that order, which must be unique. No column may hold NULLs.
    """
    names = [*values, *(order or [])]
    numbers = {c: _as_integer(F.col(c), df.schema[c].dataType) for c in names}
    rows = df.select(*[x.alias(c) for c, x in numbers.items()])
    stats = rows.agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in names for f in (F.min, F.max)])
    stats = stats.collect()[0]
    n = stats["n"]
    if n < 2:
        return [F.lit((bins + 1) // 2)] * (len(values) + (order is not None))
    ranges = {c: (stats[f"min_{c}"], stats[f"max_{c}"]) for c in names}
    starts, edges = threshold_positions(n, bins), edge_positions(n, bins)
    wanted = {c: {*starts, *(p for pair in edges for p in pair)} for c in values}
    if order:
        wanted.setdefault(order[0], set(starts))
    at = order_statistics(rows, wanted, ranges)
    found = []
    for c in values:
        if any(at[c][a].value == at[c][b].value for a, b in edges):
            found.append(width_bin(numbers[c], T.LongType(), *ranges[c], bins))
        else:
            found.append(threshold_bin(numbers[c], [at[c][p].value for p in starts]))
    if order:
        major, minor = order
        groups = [at[major][p] for p in starts]
        inside: dict[str, set[int]] = {}
        for p, g in zip(starts, groups):
            inside.setdefault(str(g.value), set()).add(p - g.before)
        members = rows.select(*[F.when(F.col(major) == int(v), F.col(minor)).alias(v) for v in inside])
        last = order_statistics(members, inside, dict.fromkeys(inside, ranges[minor]))
        limits = [(g.value, last[str(g.value)][p - g.before].value) for p, g in zip(starts, groups)]
        found.append(position_bin(numbers[major], numbers[minor], limits))
    return found


def position_bin(major: Column, minor: Column, limits: list[tuple[int, int]]) -> Column:
    """1 + the number of `limits` that come before (`major`, `minor`)."""
    above = [(major > F.lit(a)) | ((major == F.lit(a)) & (minor > F.lit(b))) for a, b in limits]
    return sum((F.when(x, 1).otherwise(0) for x in above), F.lit(1)).cast("int")
