"""Exact join of near-equal embeddings by distances to pivots.

Vectors of one label are split among a few pivots, each to its nearest. Two unit
vectors of cosine c are sqrt(2 - 2c) apart. By the triangle inequality a vector can
only reach into another pivot's cell if that pivot is at most twice this distance
further away than its own, so it is copied to those cells. Each cell is then joined
by itself, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailiq.llm.components import connected_components
from retailiq.llm.storage import Workspace

BLOCK = 3000  # vectors on each side of a block
PIVOTS = 8  # for each label, at most


def _units(column: pa.ListArray) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _to_cells(reach: float) -> Callable:
    """Each vector once for its own cell (own: true) and once for every cell that it may reach into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[tuple, list[int]] = {}
            for row, key in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                groups.setdefault(key, []).append(row)
            rows, cells, own = [], [], []
            for group in groups.values():
                group = np.array(group)
                x = _units(batch.column(4).take(pa.array(group)))
                pivots = batch.column(5)[int(group[0])]
                p = _units(pa.array(pivots.as_py(), pa.list_(pa.float32()))) if pivots.is_valid else x[:1]
                apart = np.sqrt(np.maximum(0, 2 - 2 * x @ p.T))
                nearest = apart.argmin(axis=1)
                row, cell = np.nonzero(apart <= apart.min(axis=1, keepdims=True) + 2 * reach + 1e-6)
                rows.append(group[row])
                cells.append(cell)
                own.append(cell == nearest[row])
            if rows:
                taken = batch.take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns[:5], pa.array(np.concatenate(cells).astype(np.int32)), pa.array(np.concatenate(own))], ["label", "dimensions", "id", "copies", "vector", "cell", "own"]
                )

    return run


def _join_block(least: float) -> Callable:
    """Links of a block's left vectors with its right ones: their number, and each vector's smallest id reachable here."""

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        left = block.column("left").to_numpy().astype(bool)
        ids, copies = block.column("id").to_numpy(), block.column("copies").to_numpy()
        vectors = block.column("vector").combine_chunks()
        x = _units(vectors if isinstance(vectors, pa.ListArray) else vectors.chunk(0))
        a, b = np.flatnonzero(left), np.flatnonzero(~left)
        linked = np.zeros((len(a), len(b)), dtype=bool)
        for k in range(0, len(a), 500):
            linked[k : k + 500] = x[a[k : k + 500]] @ x[b].T >= least
        # A vector's own copy is linked to it whatever the rounding.
        linked |= ids[a][:, None] == ids[b]
        first, second = ids[a].copy(), ids[b].copy()
        # Rows linked to more than their own copy, which is in only one of a cell's right parts.
        busy = linked.sum(axis=1) > np.isin(ids[a], ids[b])
        some = np.flatnonzero(busy)
        top = np.iinfo(np.int64).max
        while len(some):
            before = first.sum(), second.sum()
            for k in range(0, len(some), 500):
                rows = some[k : k + 500]
                own = np.minimum(first[rows], np.where(linked[rows], second, top).min(axis=1))
                first[rows] = own
                second = np.minimum(second, np.where(linked[rows], own[:, None], top).min(axis=0))
            if before == (first.sum(), second.sum()):
                break
        return pa.table(
            {
                "a": np.concatenate([ids[a], ids[b]]),
                "b": np.concatenate([first, second]),
                "links": np.concatenate([linked @ copies[b], np.zeros(len(b), np.int64)]).astype(np.int64),
            }
        )

    return run


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of `vectors(vec_id, embedding, label)`.

    Vectors of one label link from cosine `least` on. `n_links` counts the rows linked
    directly, `component_id` is the smallest vec_id reachable, and `kept` marks
    the row that it names. A null label, and an embedding that is null, empty or
    zero or holds a null or no finite number, link with nothing, as do vectors of
    different lengths. Equal vectors are joined as one and counted each. Other
    columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "near-vectors")
    sound = F.expr("label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    rows = vectors.select("vec_id", "label", F.size("embedding").alias("dimensions"), F.xxhash64("embedding").alias("h1"), F.hash("embedding").alias("h2"), "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
    same = ["label", "dimensions", "h1", "h2"]
    groups = rows.where("sound").groupBy(*same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector"))
    groups = work.save(groups.where("id is not null"), "groups")
    kind = ["label", "dimensions"]
    sizes = groups.groupBy(*kind).count()
    chance = F.pmod(F.xxhash64("h1"), F.lit(1 << 20)) / float(1 << 20)
    some = groups.join(sizes.where(F.col("count") > BLOCK), kind).where(chance < 4 * PIVOTS / F.col("count"))
    pivots = some.groupBy(*kind, F.least(F.lit(PIVOTS), F.ceil(F.col("count") / BLOCK)).cast("int").alias("most")).agg(F.sort_array(F.collect_list(F.struct("h1", "vector"))).alias("p"))
    pivots = pivots.select(*kind, F.expr("transform(slice(p, 1, most), q -> q.vector)").alias("pivots"))
    found = groups.join(pivots, kind, "left").select(*kind, "id", "copies", "vector", "pivots")
    cells = work.save(
        found.mapInArrow(_to_cells(float(np.sqrt(2 - 2 * least))), "label int, dimensions int, id long, copies long, vector array<float>, cell int, own boolean"), "cells"
    )
    cell = [*kind, "cell"]
    counts = cells.groupBy(*cell).agg(F.ceil(F.count_if("own") / BLOCK).cast("int").alias("lefts"), F.ceil(F.count("*") / BLOCK).cast("int").alias("rights"))
    rows_of = cells.join(counts.where("lefts > 0"), cell)
    mine = F.pmod(F.xxhash64("id"), F.col("lefts")).cast("int")
    theirs = F.pmod(F.xxhash64("id"), F.col("rights")).cast("int")
    columns = [*cell, "id", "copies", "vector"]
    left = rows_of.where("own").select(*columns, mine.alias("i"), F.explode(F.expr("sequence(0, rights - 1)")).alias("j"), F.lit(True).alias("left"))
    right = rows_of.select(*columns, F.explode(F.expr("sequence(0, lefts - 1)")).alias("i"), theirs.alias("j"), F.lit(False).alias("left"))
    joined = work.save(left.union(right).groupBy(*cell, "i", "j").applyInArrow(_join_block(least), "a long, b long, links long"), "joined")
    components = connected_components(joined.select("a", "b"), work, "components")
    links = joined.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = groups.join(links, "id").join(components.withColumnRenamed("node", "id"), "id", "left").select(*same, (F.col("links") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    linked = rows.where("sound").join(groups, same, "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return work.finish(linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id")))
