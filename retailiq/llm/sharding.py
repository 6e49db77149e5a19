"""Split documents into shards of nearly equal size, copies of a text together.

Texts are atoms of an ordered row: large groups of copies first, each on its own, by
falling size; then all other texts, gathered by hash into small blocks. A minimax
contiguous partition cuts this row: binary search finds the smallest capacity with
which filling shards one after the other needs no more shards than there are. After
each cut the rest is solved anew, so one large group doesn't leave others empty.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailiq.llm.storage import Workspace

BLOCKS_PER_SHARD = 1024
PARTS = 64  # tasks that number the rows of one shard, at least
PART_ROWS = 200_000


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each shard ends in the row of atoms; the largest shard is as small as it can be, then the rest likewise."""
    ends = list(accumulate(sizes, initial=0))
    largest = list(accumulate(reversed(sizes), max, initial=0))[::-1]
    cuts, at = [], 0
    for left in range(shards, 0, -1):

        def fits(capacity: int) -> bool:
            k = at
            for _ in range(left):
                k = bisect_right(ends, ends[k] + capacity) - 1
            return k == len(sizes)

        low, high = max(largest[at], -(-(ends[-1] - ends[at]) // left)), ends[-1] - ends[at]
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if fits(middle) else (middle + 1, high)
        at = max(at, bisect_right(ends, ends[at] + low) - 1)
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for each row of `docs`.

    `size` is the UTF-8 length of the text plus one; a null text counts as an
    empty one. Rows with equal texts, repeated rows included, get one shard.
    Slots number the rows of a shard from 0 without gaps. Ids may be null or
    repeat. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "sharding")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("same"))
    rows = work.save(rows, "rows")
    blocks = shards * BLOCKS_PER_SHARD
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = work.save(rows.groupBy("same").agg(F.sum("size").alias("bytes")), "groups")
    large = groups.where(F.col("bytes") * blocks > total)  # fewer than `blocks`
    block = F.pmod("same", F.lit(blocks)).cast("int")
    first = large.orderBy(F.desc("bytes"), "same").collect()
    small = dict(groups.where(F.col("bytes") * blocks <= total).groupBy(block.alias("block")).agg(F.sum("bytes")).collect())
    cuts = minimax_cuts([r["bytes"] for r in first] + [small.get(b, 0) for b in range(blocks)], shards)
    shard_of_large = [(r["same"], sum(cut <= k for cut in cuts)) for k, r in enumerate(first)]
    own = docs.sparkSession.createDataFrame(shard_of_large, "same long, own int")
    passed = sum((F.when(block >= cut - len(first), 1).otherwise(0) for cut in cuts[:-1]), F.lit(0))
    rows = rows.join(F.broadcast(own), "same", "left").withColumn("shard", F.coalesce("own", passed).cast("int"))
    # Slots: number the rows in parts of a shard at a time, then add the sizes of the parts before.
    parts = max(PARTS, count // PART_ROWS)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "crc"), F.lit(parts)))
    before = rows.groupBy("shard", "part").count()
    before = before.select("shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("before"))
    rows = rows.withColumn("row", F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "crc", "size"))).join(before, ["shard", "part"])
    return rows.select(F.col("id").alias(id_column), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("before") + F.col("row") - 1).alias("slot"))
