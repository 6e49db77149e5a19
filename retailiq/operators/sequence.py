"""Previous and next row within a group, safe for groups of any size.

`Window.partitionBy(group)` sends each group to one task, so one huge group
(a shared guest account) becomes one huge task. Here the rows are cut into ranges
of (group, order...), which spread a big group over many tasks. Each task shifts
its sorted columns by one row. Only the first and last row of each range lack a
neighbour; these few rows find theirs in a second, small step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailiq.operators.joins import shuffle_partitions
from retailiq.operators.ranking import materialize


def _beside(rows: pa.RecordBatch, other: pa.RecordBatch | None, group: str, carry: list[str], step: int) -> list[pa.Array]:
    """The values of `carry` one row before (step -1) or after (1) each row, NULL where another group is.

    `other` holds the row just outside of `rows` on that side, if there is one.
    """

    def shifted(name: str) -> pa.Array:
        column = rows.column(name)
        outside = other.column(name) if other is not None else pa.nulls(1, column.type)
        inside = column.slice(max(step, 0), len(column) - 1)
        return pa.concat_arrays([outside, inside] if step < 0 else [inside, outside])

    own, beside = rows.column(group), shifted(group)
    same = pc.or_kleene(pc.fill_null(pc.equal(own, beside), False), pc.and_(pc.is_null(own), pc.is_null(beside)))
    return [pc.if_else(same, found := shifted(name), pa.scalar(None, found.type)) for name in carry]


def _linked(group: str, carry: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def link(rows: pa.RecordBatch, before: pa.RecordBatch | None, after: pa.RecordBatch | None) -> pa.RecordBatch:
            place = pa.array(range(len(rows)))
            first = pc.and_(pc.equal(place, 0), before is None)
            last = pc.and_(pc.equal(place, len(rows) - 1), after is None)
            new = [*_beside(rows, before, group, carry, -1), *_beside(rows, after, group, carry, 1), first, last]
            names = [*(f"prev_{c}" for c in carry), *(f"next_{c}" for c in carry), "_first", "_last"]
            return pa.RecordBatch.from_arrays([*rows.columns, *new], [*rows.schema.names, *names])

        held, before = None, None
        for batch in batches:
            if batch.num_rows:
                if held is not None:
                    yield link(held, before, batch.slice(0, 1))
                    before = held.slice(len(held) - 1)
                held = batch
        if held is not None:
            yield link(held, before, None)

    return run


def neighbours(df: DataFrame, group: str, order: list[str], carry: list[str], ranges: int | None = None) -> DataFrame:
    """Add `prev_<c>` and `next_<c>` for each column in `carry`: the values on the previous
    and next row of the same `group` value in `order` (ascending, NULLs first), NULL at
    the group's ends. `(group, *order)` must be unique."""
    sort = [F.col(c).asc_nulls_first() for c in (group, *order)]
    new = [T.StructField(f"{side}_{c}", df.schema[c].dataType) for side in ("prev", "next") for c in carry]
    edges = [T.StructField("_first", T.BooleanType()), T.StructField("_last", T.BooleanType())]
    ranged = df.repartitionByRange(ranges or max(1, shuffle_partitions(df)), *sort).sortWithinPartitions(*sort)
    rows = materialize(ranged.mapInArrow(_linked(group, carry), T.StructType([*df.schema.fields, *new, *edges])))

    # At most two rows per range. Among them a range's first row follows the last row of the range before.
    ends = Window.partitionBy(group).orderBy(*sort)
    outer = rows.where("_first or _last")
    outer = outer.withColumns(
        {f"prev_{c}": F.when(F.col("_first"), F.lag(c).over(ends)).otherwise(F.col(f"prev_{c}")) for c in carry}
        | {f"next_{c}": F.when(F.col("_last"), F.lead(c).over(ends)).otherwise(F.col(f"next_{c}")) for c in carry}
    )
    return rows.where("not (_first or _last)").unionByName(outer).drop("_first", "_last")
