"""The tree of all conversation openings: what conversations have in common, and what sharing it saves.

Conversations are sorted by their turns and cut into ranges, so that almost every opening
lies in one range. Each range is packed into a double-array trie over dense turn ids and
read along its conversations. Only openings at a range's first and last conversation can
reach into the ranges beside it; their sums are merged over all ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailiq.llm.storage import Workspace, bound_batches
from retailiq.operators.joins import bounded_broadcast, shuffle_partitions

SHARD_TURNS = 500_000
DIGEST = 16  # bytes that stand for a turn
NOTHING = hashlib.sha256(b"").hexdigest()
SUMS = ("n_convs", "n_children", "n_leaves", "saved_chars")
FIELDS = {
    **dict.fromkeys(("conv_id", "depth", "parent_conv_id", *SUMS), pa.int64()),
    **dict.fromkeys(("key", "parent_key", "first", "last"), pa.binary()),
    **dict.fromkeys(("ends", "ends_sha256"), pa.string()),
    "sizes": pa.list_(pa.int64()),
}
SCHEMA = ", ".join(f"{name} {({pa.int64(): 'long', pa.binary(): 'binary', pa.string(): 'string'}).get(kind, 'array<long>')}" for name, kind in FIELDS.items())


@dataclass
class DoubleArrayTrie:
    """The child of state s for id c is state base[s] + c, if check there is s. The root is state 0."""

    base: np.ndarray
    check: np.ndarray

    def step(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The next state of each row, or -1 where the trie has none."""
        to = self.base[states] + ids
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == states), to, -1)


def pack(parents: np.ndarray, ids: np.ndarray) -> DoubleArrayTrie:
    """Pack nodes 1, 2, ... given each one's parent, in order, and id; node 0 is the root.

    Families of several children are placed first, the largest ones before others; single
    children, which fit anywhere, fill the gaps.
    """
    n = len(parents) + 1
    first = np.flatnonzero(np.diff(parents, prepend=-1))
    sizes = np.diff(first, append=len(parents))
    base, place = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    used = np.zeros(2 * n + int(ids.max(initial=0)) + 1, dtype=bool)
    used[0] = True
    at = 1
    for k in sorted(np.flatnonzero(sizes > 1).tolist(), key=lambda k: -sizes[k]):
        own = ids[first[k] : first[k] + sizes[k]]
        low, reach = own.min(), own.max() - own.min()
        while True:
            tried = at + np.arange(max(1, 65_536 // len(own)))
            if tried[-1] + reach >= len(used):
                used = np.concatenate([used, np.zeros(int(tried[-1] + reach), dtype=bool)])
            fits = np.flatnonzero(~used[(tried - low)[:, None] + own].any(axis=1))
            if len(fits):
                break
            at = int(tried[-1]) + 1
        base[parents[first[k]]] = shift = tried[fits[0]] - low
        place[1 + first[k] : 1 + first[k] + sizes[k]] = shift + own
        used[shift + own] = True
    alone = first[sizes == 1]
    gaps = np.flatnonzero(~used)[: len(alone)]
    if len(gaps) < len(alone):
        gaps = np.concatenate([gaps, len(used) + np.arange(len(alone) - len(gaps))])
    base[parents[alone]], place[1 + alone] = gaps - ids[alone], gaps
    trie = DoubleArrayTrie(*np.zeros((2, int(place.max()) + 1), dtype=np.int64))
    trie.check[:] = -1
    trie.base[place] = base
    trie.check[place[1:]] = place[parents]
    return trie


def _levels(turns: pa.Array, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each depth, the conversations that reach it, their turns' dense ids there, and where these turns lie."""
    start = np.cumsum(lengths) - lengths
    depth = np.arange(len(turns)) - np.repeat(start, lengths)
    order = np.argsort(depth, kind="stable")
    ids = turns.take(pa.array(order)).dictionary_encode().indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(lengths)), lengths)[order]
    ends = np.cumsum(np.bincount(depth)) if len(depth) else []
    for a, b in zip([0, *ends], ends):
        yield owner[a:b], ids[a:b], order[a:b]


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for each opening of a conversation, from the empty one on."""
    digest, keys = hashlib.md5(usedforsecurity=False), []
    for k in range(0, len(path) + 1, DIGEST):
        keys.append(digest.digest())
        digest.update(path[k : k + DIGEST])
    return keys


def _rows(n: int, **columns: np.ndarray | pa.Array | list) -> pa.RecordBatch:
    """`n` rows with these columns, and nulls in the others."""
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kind) if name in columns else pa.nulls(n, kind) for name, kind in FIELDS.items()], list(FIELDS))


def _pick(values: list, kind: pa.DataType, slots: np.ndarray) -> pa.Array:
    """The value in each row's slot; null for slot -1."""
    return pa.array(values, kind).take(pa.array(slots, mask=slots < 0))


def shard_openings(conv_ids: np.ndarray, paths: list[bytes], sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All openings in one range of conversations, sorted by path and id; `sizes` has every turn's code points.

    Openings of the first or last conversation have a key, as other ranges may share them.
    A last row describes the range's borders.
    """
    lengths = np.array([len(p) // DIGEST for p in paths], dtype=np.int64)
    turns = pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST), int(lengths.sum()), [None, pa.py_buffer(b"".join(paths))])
    levels = list(_levels(turns, lengths))
    node, parents, ids, n = np.zeros(len(paths), dtype=np.int64), [], [], 1
    for own, code, _ in levels:
        new = (np.diff(node[own], prepend=-1) != 0) | (np.diff(code, prepend=-1) != 0)
        parents.append(node[own][new])
        ids.append(code[new])
        node[own] = n - 1 + np.cumsum(new)
        n += int(new.sum())
    trie = pack(*(np.concatenate([np.zeros(0, np.int64), *x]) for x in (parents, ids)))

    # Read the trie along all conversations, then add up from the deepest openings to the root.
    cells = len(trie.check)
    least, depth, members, children, leaves, saved = np.zeros((6, cells), dtype=np.int64)
    state, found = np.zeros(len(paths), dtype=np.int64), [np.zeros(1, dtype=np.int64)]
    least[0], members[0] = conv_ids.min(), len(paths)
    for d, (own, code, at) in enumerate(levels, 1):
        state[own] = trie.step(state[own], code)
        first = np.flatnonzero(np.diff(state[own], prepend=-1))
        found.append(new := state[own][first])
        least[new], depth[new] = np.minimum.reduceat(conv_ids[own], first), d
        members[new] = np.diff(first, append=len(own))
        saved[new] = (members[new] - 1) * sizes[at[first]]
    for new in reversed(found):
        leaves[new] += children[new] == 0
        if new is not found[0]:
            for total, part in ((children, 1), (leaves, leaves[new]), (saved, saved[new])):
                np.add.at(total, trie.check[new], part)

    key_slot, keys = np.full(cells, -1), []
    for k in (0, len(paths) - 1):
        cell = int(state[k])
        for key in reversed(_prefix_keys(paths[k])):
            key_slot[cell] = len(keys)
            keys.append(key)
            cell = int(trie.check[cell])
    end_slot, ends = np.full(cells, -1), []
    last = np.flatnonzero(np.diff(state, prepend=-1))
    for a, b in zip(last.tolist(), [*last[1:].tolist(), len(state)]):
        end_slot[state[a]] = len(ends)
        ends.append(",".join(map(str, conv_ids[a:b].tolist())))
    every = np.concatenate(found)
    for shared in (False, True):
        own = every[(key_slot[every] >= 0) == shared]
        above = trie.check[own]
        parent_slot = np.where(above < 0, -1, key_slot[above])
        columns = dict(zip(("conv_id", "depth", *SUMS), (v[own] for v in (least, depth, members, children, leaves, saved))))
        columns["parent_key"] = _pick(keys, pa.binary(), parent_slot)
        if shared:
            yield _rows(len(own), **columns, key=_pick(keys, pa.binary(), key_slot[own]), ends=_pick(ends, pa.string(), end_slot[own]))
        else:
            digests = [*(hashlib.sha256(text.encode()).hexdigest() for text in ends), NOTHING]
            yield _rows(len(own), **columns, parent_conv_id=pa.array(least[above], mask=parent_slot >= 0), ends_sha256=_pick(digests, pa.string(), end_slot[own] % len(digests)))
    yield _rows(1, conv_id=[conv_ids[0]], first=[paths[0]], last=[paths[-1]], sizes=[sizes[len(sizes) - lengths[-1] :]])


def _openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.RecordBatch.from_pylist([], pa.schema([("conv_id", pa.int64())]))])
    if len(rows):
        sizes = rows["sizes"].combine_chunks().flatten().to_numpy().astype(np.int64)
        yield from shard_openings(rows["conv_id"].to_numpy(), rows["path"].to_pylist(), sizes)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to take off the sums of openings that a range shares with the next one."""
    for batch in batches:
        for row in batch.to_pylist():
            last, following = row["last"], row["following"]
            common = 0
            while common < min(len(last), len(following)) and last[common : common + DIGEST] == following[common : common + DIGEST]:
                common += DIGEST
            depth = common // DIGEST
            below = np.cumsum(row["sizes"][:depth][::-1], dtype=np.int64)[::-1]  # code points from each depth on
            leaf = int(len(last) == common)  # the range's last conversation ends here
            yield _rows(depth + 1, key=_prefix_keys(last[:common]), n_convs=[0] * (depth + 1), n_children=[-1] * depth + [0], n_leaves=[-leaf] * (depth + 1), saved_chars=np.concatenate([below[:1], below] if depth else [[0]]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 digest of each key's texts, joined by commas; rows are sorted by key."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        for own, text in zip(*(column.to_pylist() for column in batch.columns)):
            if own == key:
                digest.update(b",")
            elif key is not None:
                yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])
            if own != key:
                key, digest = own, hashlib.sha256()
            digest.update(text.encode())
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def conversation_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening, the first `depth` turns of a conversation, from the empty one (depth 0) on.

    `turns` has (conv_id, turn, role, text); a null turn comes first, null roles and texts are
    empty, and rows of one turn follow each other by role, length and hash of their text. Rows without a conv_id
    belong to no conversation. `conversations` may name more of them in `conv_id`, which have no turns.

    conv_id is the smallest of the `n_convs` conversations that start with the opening,
    parent_conv_id that of the opening one turn shorter. n_leaves counts the openings below,
    itself included, that no conversation continues; saved_chars is what storing each turn once
    for all of them saves. ends_sha256 is the digest of the ids of the conversations that end
    here, in numerical order and joined by commas. Such a list is hashed as a stream, range by range.
    """
    spark = turns.sparkSession
    bound_batches(spark)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text))
    turn = F.struct("turn", role.alias("role"), F.length(text).cast("long").alias("size"), digest.alias("digest"))
    rows = turns.where("conv_id is not null").select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    work = Workspace(spark, "openings")
    rows = work.save(rows.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes")), "conversations")
    total = rows.agg(F.sum(F.size("sizes"))).first()[0] or 0
    ranges = rows.repartitionByRange(max(shuffle_partitions(turns), total // SHARD_TURNS), "path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = work.save(ranges.mapInArrow(_openings, SCHEMA), "ranges")

    borders = found.where("first is not null")
    following = borders.select("last", "sizes", F.lead("first").over(Window.orderBy("first", "conv_id")).alias("following"))  # one row per range
    twice = following.where("following is not null").mapInArrow(_counted_twice, SCHEMA)
    shared = found.where("key is not null")
    merged = shared.unionByName(twice).groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"), *(F.sum(c).alias(c) for c in SUMS))
    ends = shared.where("ends is not null").repartition("key").sortWithinPartitions("key", F.substring_index("ends", ",", 1).cast("long")).select("key", "ends")
    merged = merged.join(ends.mapInArrow(_digests, "key binary, ends_sha256 string"), "key", "left").fillna(NOTHING, "ends_sha256")
    merged = work.save(merged, "shared")
    parents = bounded_broadcast(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent")))
    own = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    inner = found.where("key is null and first is null").select("parent_key", *own)
    every = inner.unionByName(merged.drop("key"), allowMissingColumns=True).join(parents, "parent_key", "left")
    return work.finish(every.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent")).select(own))
