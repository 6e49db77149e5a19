"""Exact order statistics of whole-number columns, without sorting or ranking rows.

One pass counts the rows in equal cells of each column's range. The next pass looks
only into the cells that hold a wanted position, until a cell is a single value. The
number of passes depends on the range alone: three for amounts up to some hundred
million in cents. Only the counts of the cells reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 4096


class OrderStatistic(NamedTuple):
    """The value at a sorted position, and the number of rows with smaller values."""

    value: int
    before: int


def order_statistics(
    df: DataFrame, wanted: dict[str, set[int]], ranges: dict[str, tuple[int, int]]
) -> dict[str, dict[int, OrderStatistic]]:
    """For each column in `wanted`, what stands at these 0-based positions of its sorted values.

    `ranges` gives bounds (lowest, highest) that hold all of a column's values.
    NULLs don't count. Positions beyond the last value are left out.
    """
    found: dict[str, dict[int, OrderStatistic]] = {c: {} for c in wanted}
    spans = {(c, *ranges[c], 0): positions for c, positions in wanted.items() if positions}
    while spans:
        widths = [-(-(high - low + 1) // CELLS) for _, low, high, _ in spans]
        hits = [
            F.when(
                F.col(c).between(low, high),
                F.struct(
                    F.lit(k).alias("span"),
                    F.call_function("div", F.col(c) - F.lit(low), F.lit(width).cast("long")).alias("cell"),
                ),
            )
            for k, ((c, low, high, _), width) in enumerate(zip(spans, widths))
        ]
        cells = defaultdict(list)
        for row in df.select(F.explode(F.array(*hits)).alias("hit")).where("hit is not null").groupBy("hit").count().collect():
            cells[row["hit"]["span"]].append((row["hit"]["cell"], row["count"]))
        narrower = {}
        for k, ((c, low, high, before), positions) in enumerate(spans.items()):
            for cell, rows in sorted(cells[k]):
                inside = {p for p in positions if before <= p < before + rows}
                start = low + cell * widths[k]
                if inside and widths[k] == 1:
                    found[c].update(dict.fromkeys(inside, OrderStatistic(start, before)))
                elif inside:
                    narrower[c, start, min(high, start + widths[k] - 1), before] = inside
                before += rows
        spans = narrower
    return found
