"""Exact join of documents whose word-shingle sets have a high Jaccard similarity.

A grouped prefix join:

1. Each document's distinct shingle hashes are put in one global order, common
   shingles last. Two sets of similarity t share a shingle within their first
   n - ceil(t n) + 1 ones, their prefixes.
2. Documents of equal size, prefix and whole set form one group and are joined
   as a single row.
3. Groups meet at the shingles of their prefixes. At each shingle every group is
   first paired with the smallest one there, so a large family of near copies
   costs one pair for each member and shingle, not all pairs. Pairs are filtered
   by size, by position and by counts of hashed shingles, and verified on
   whole sets.
4. Groups at one shingle that this hasn't brought into one component are then
   paired with each other across components and verified too, so no link
   between components is missed.
5. Components expand to the members of their groups.

Only the order in step 1 is estimated; it decides how many pairs are looked at,
never which ones are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailiq.llm.components import connected_components
from retailiq.llm.shingles import mix, shingle_sets
from retailiq.llm.storage import Flags, Workspace, bound_batches
from retailiq.operators.joins import bounded_broadcast, salted_join, shuffle_partitions, split_hot_keys

COMMON_BITS = 22
COMMON_SHINGLES = 1 << 17
INVOLVED_BITS = 24
LEAST_COUNTERS, MOST_COUNTERS = 128, 1 << 15
COUNTED = 2_000_000


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), _long(flat))


def _repeated_shingles(width: int) -> Callable:
    """Shingles that occur more than once in COUNTED of them, with their number."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
        often = count >= 2
        return pa.RecordBatch.from_arrays([_long(found[often]), pa.array(count[often].astype(np.int64))], ["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for batch in batches:
            for s in shingle_sets(batch.column(0), width):
                sets.append(s)
                size += len(s)
                if size >= COUNTED:
                    yield counted(sets)
                    sets, size = [], 0
        yield counted(sets)

    return run


def _common_shingles(texts: DataFrame, width: int) -> Flags:
    """Flags of the shingles that most documents share, COMMON_SHINGLES of them at most.

    Every task reports the shingles that it meets more than once. The limit
    from which a shingle counts as common is the smallest power of two that
    leaves few enough.
    """
    counts = texts.mapInArrow(_repeated_shingles(width), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    work = Workspace(texts.sparkSession, "common-shingles")
    counts = work.save(counts.where("n >= 8").withColumn("power", F.floor(F.log2("n")).cast("int")), "counts")
    left, least = COMMON_SHINGLES, 64
    for power, n in sorted(((r["power"], r["count"]) for r in counts.groupBy("power").count().collect()), reverse=True):
        if n > left:
            break
        left, least = left - n, power
    flags = Flags(counts.where(F.col("power") >= least).select("shingle"), COMMON_BITS)
    work.drop("counts")
    return flags


def _counted_by_hash(shingles: np.ndarray) -> bytes:
    """How many of the shingles fall to each of a number of counters that grows with the set.

    With about four shingles for each counter, different sets of any size have clearly different counts.
    """
    counters = min(MOST_COUNTERS, max(LEAST_COUNTERS, 1 << (len(shingles) // 4).bit_length()))
    return np.minimum(np.bincount((shingles >> np.uint64(40)).astype(np.int64) % counters, minlength=counters), 255).astype(np.uint8).tobytes()


def _apart(one: bytes, other: bytes) -> int:
    """By how much two sets' counts differ; more counters are folded to fewer ones."""
    s, t = (np.frombuffer(x, np.uint8).astype(np.int32) for x in sorted((one, other), key=len))
    return int(np.abs(s - t.reshape(-1, len(s)).sum(axis=0)).sum())


def _describe(width: int, percent: int, common: Flags) -> Callable:
    """Per document: its size, a 128-bit hash of its set, its prefix, and counts of its shingles by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, one, two, prefixes, sketches = [], [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                n = len(s)
                size.append(n)
                one.append(np.add.reduce(mix(s)))
                two.append(np.bitwise_xor.reduce(s * np.uint64(0x9E3779B97F4A7C15)) if n else np.uint64(0))
                late = common.marked(s)
                prefixes.append(np.concatenate([s[~late], s[late]])[: n - -(-percent * n // 100) + 1] if n else s)
                sketches.append(_counted_by_hash(s))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), _long(np.array(one, np.uint64)), _long(np.array(two, np.uint64)), _lists(prefixes), pa.array(sketches, pa.binary())],
                ["id", "n", "h1", "h2", "prefix", "sketch"],
            )

    return run


def _fits(percent: int, n_a: np.ndarray, n_b: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes reach the similarity with this overlap."""
    return 100 * overlap >= percent * (n_a + n_b - overlap)


def _meet(percent: int) -> Callable:
    """Pair the rows of each shingle, which come together, with the first of them.

    Keeps only that first row between batches, so a shingle may have any number of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((4, 1), dtype=np.int64)
        seen = False
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64, copy=False) for c in batch.columns])
            if seen:
                rows = np.concatenate([last, rows], axis=1)
            starts = np.concatenate([[True], rows[0, 1:] != rows[0, :-1]])
            first = np.maximum.accumulate(np.where(starts, np.arange(len(starts)), 0))
            later = np.flatnonzero(~starts)
            pivot, row = rows[:, first[later]], rows[:, later]
            last, seen = rows[:, first[-1:]], True
            most = np.minimum(pivot[2] - pivot[3], row[2] - row[3])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[0]), pa.array(pivot[1]), pa.array(row[1]), pa.array(row[2]), pa.array(row[3]), pa.array(_fits(percent, pivot[2], row[2], most))],
                ["shingle", "a", "b", "n", "at", "near"],
            )

    return run


def _likely(percent: int) -> Callable:
    """Drop pairs whose counts by hash differ by more than similar sets can differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, n_a, n_b = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(4))
            apart = np.fromiter(map(_apart, *(batch.column(k).to_pylist() for k in (4, 5))), np.int64, len(a))
            keep = _fits(percent, n_a, n_b, (n_a + n_b - apart) // 2)
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])

    return run


def _packed(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash: two different shingles of a pair hardly ever agree in them."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _sets_of(width: int, wanted: Flags) -> Callable:
    """The whole shingle sets of the marked documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            rows = batch.filter(pa.array(wanted.marked(ids)))
            sets = [_packed(s) for s in shingle_sets(rows.column(1), width)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    return run


def _verify(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            for k in range(batch.num_rows):
                s, t = (_unpacked(batch.column(c)[k].as_py()) for c in (2, 3))
                both = np.sort(np.concatenate([s, t]), kind="stable")
                keep[k] = _fits(percent, len(s), len(t), np.count_nonzero(both[1:] == both[:-1]))
            yield batch.select([0, 1]).filter(pa.array(keep))

    return run


class _Links:
    """Finds which of the given pairs of groups are similar."""

    def __init__(self, texts: DataFrame, groups: DataFrame, width: int, percent: int, work: Workspace):
        self.texts, self.groups, self.width, self.percent, self.work = texts, groups, width, percent, work

    @staticmethod
    def _with_both(pairs: DataFrame, side: DataFrame) -> DataFrame:
        """(a, b) with the other columns of both rows in `side`.

        The few pairs go to the many rows, and only rows of a pair travel, dealt by pair:
        one row with many partners is no hot key.
        """
        pairs, halves = bounded_broadcast(pairs), []
        for end in "ab":
            own = side.select(F.col("id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in side.columns[1:]))
            halves.append(own.join(pairs, end))
        return halves[0].join(halves[1], ["a", "b"])

    @staticmethod
    def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """(a, b) with both sets. A set `a` travels once for all its partners, or once for each part of very many."""
        sides = [sets.select(F.col("id").alias(end), F.col("shingles").alias(f"shingles_{end}")) for end in "ab"]
        hot = split_hot_keys(pairs.groupBy("a").count(), pairs.count(), shuffle_partitions(pairs))
        # Ids may repeat, but a row without a partner would travel for nothing.
        first = sides[0].join(bounded_broadcast(pairs.select("a").distinct()), "a", "left_semi")
        return salted_join(sides[1].join(bounded_broadcast(pairs), "b"), first, "a", hot=hot, spread=["b"])

    def among(self, pairs: DataFrame, name: str) -> DataFrame:
        work = self.work
        pairs = self._with_both(work.save(pairs, f"{name}-pairs"), self.groups.select("id", "n", "sketch"))
        likely = pairs.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(_likely(self.percent), "a long, b long")
        likely = work.save(likely, f"{name}-likely")
        work.drop(f"{name}-pairs")
        wanted = Flags(likely.select(F.explode(F.array("a", "b")).alias("id")), INVOLVED_BITS)
        sets = work.save(self.texts.mapInArrow(_sets_of(self.width, wanted), "id long, shingles binary"), f"{name}-sets")
        found = self._with_sets(likely, sets).select("a", "b", "shingles_a", "shingles_b").mapInArrow(_verify(self.percent), "a long, b long")
        found = work.save(found, name)
        work.drop(f"{name}-sets")
        work.drop(f"{name}-likely")
        return found


def _across_components(met: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of groups at one shingle that are in different components.

    The groups outside a shingle's largest component are paired with all others
    there, so a family of near copies that is one component makes no pairs.
    """
    rows = met.join(bounded_broadcast(components.withColumnRenamed("node", "b")), "b", "left").select("shingle", F.col("b").alias("id"), "n", "at", F.coalesce("component", "b").alias("c"))
    sizes = rows.groupBy("shingle", "c").count().groupBy("shingle").agg(F.max_by("c", F.struct("count", "c")).alias("main"), F.count("*").alias("parts"))
    rows = rows.join(bounded_broadcast(sizes.where("parts > 1").drop("parts")), "shingle")
    other = rows.where("c <> main").select("shingle", *(F.col(k).alias(f"{k}_2") for k in ("id", "n", "at", "c")))
    overlap = F.least(F.col("n") - F.col("at"), F.col("n_2") - F.col("at_2"))
    near = 100 * overlap >= percent * (F.col("n") + F.col("n_2") - overlap)
    once = (F.col("c") == F.col("main")) | (F.col("id") < F.col("id_2"))
    return rows.join(other, "shingle").where((F.col("c") != F.col("c_2")) & once & near).select(F.col("id").alias("a"), F.col("id_2").alias("b")).distinct()


def _one_per_set(described: DataFrame, same: list[str]) -> DataFrame:
    """One row of each group of documents with the same set: that with the smallest id.

    Copies are found from sizes, hashes and ids alone, so the prefixes of all other documents stay where they are.
    """
    repeated = described.groupBy(*same).agg(F.min("id").alias("least"), F.count("*").alias("rows")).where("rows > 1")
    rows = described.join(bounded_broadcast(repeated), same, "left")
    return rows.where("rows is null").union(rows.where("rows > 1 and id <=> least").dropDuplicates(same)).drop("least", "rows")


def similar_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """Component of each document under links of Jaccard similarity `percent` / 100 or more.

    Returns one row (id, n_shingles, component_id) per row of `docs`:
    `n_shingles` is the number of distinct shingles of `width` words, and
    `component_id` the smallest id reachable by links, the row's own included.
    A text of fewer words counts as one shingle. A null text, or one without
    words, has no shingles and links with nothing. Rows with equal texts share
    a component; a row without an id belongs to its component but never names
    it, and has a null component when no row there has an id. Ids may repeat.
    Other columns of `docs` are ignored.
    """
    bound_batches(docs.sparkSession)
    work = Workspace(docs.sparkSession, "similar-documents")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    common = _common_shingles(texts.select("text"), width)
    described = work.save(
        texts.mapInArrow(_describe(width, percent, common), "id long, n long, h1 long, h2 long, prefix array<long>, sketch binary"), "described"
    )
    same = ["n", "h1", "h2"]
    groups = work.save(_one_per_set(described.where("n > 0"), same), "groups")
    described = work.save(described.select("id", *same), "members")
    work.drop("described")
    rows = groups.where("id is not null").select("id", "n", F.posexplode("prefix").alias("at", "shingle")).select("shingle", "id", "n", "at")
    met = work.save(rows.repartition("shingle").sortWithinPartitions("shingle", "id").mapInArrow(_meet(percent), "shingle long, a long, b long, n long, at long, near boolean"), "met")
    groups = work.save(groups.drop("prefix"), "units")
    work.drop("groups")
    links = _Links(texts, groups.where("id is not null"), width, percent, work)
    first = links.among(met.where("near").select("a", "b").distinct(), "links-first")
    components = connected_components(first, work, "components-first")
    rest = links.among(_across_components(met, components, percent), "links-rest")
    components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest), work, "components")
    members = groups.select(*same, "id").join(components, groups.id == components.node, "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    linked = described.where("n > 0").select("id", *same).join(members, same)
    alone = described.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    found = linked.select("id", "n", "component_id").union(alone)
    return work.finish(found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id"))
