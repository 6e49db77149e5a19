"""Turn reply trees into training conversations.

Each path from a tree's first message to a last one is a conversation. Self-joins
double the distance that every message sees up its tree, so paths of any length
take a logarithmic number of joins. The best-scored paths are formatted by a chat
template; control strings inside texts are escaped so that they stay text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailiq.llm.storage import Workspace

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
SHARES = 32

# Control strings of common templates, this one's included: what follows their first character.
_controls = r"([<\[])(\|im_(?:start|sep|end)\|>|/?s>|/?INST\]|/?<?/?SYS>>|\|(?:endoftext|begin_of_text|eot_id|start_header_id|end_header_id)\|>)"


def escape(text: Column) -> Column:
    """Double each backslash, then put one inside each control string."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _controls, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def formatted(segments: Column) -> Column:
    """The whole conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """What the loss mask covers, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.filter(F.split(text, r"<\|im_start\|>"), lambda p: p != "")
    fields = F.transform(parts, lambda p: F.split(p, r"<\|im_(?:sep|end)\|>"))
    return F.transform(fields, lambda f: F.struct(unescape(f[0]).alias("role"), unescape(f[1]).alias("text")))


def linear_trees(turns: DataFrame) -> DataFrame:
    """Messages of conversations without branches, (conv_id, turn, role, text): each row answers the one before it.

    Rows of one turn follow each other by role and text; repeated rows stay. A
    null turn comes first. Rows without a conv_id form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("message"), "role", "text")
    return rows.select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def best_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The `branches` best paths of each tree: (tree, leaf, rank, score, n_turns, segments).

    `messages` has (tree, message, parent, role, text, score); a path's score is the
    sum of its messages' scores, and ties go to the smaller last message. A
    message whose parent is null or missing starts a tree's path. Of messages
    with one id in a tree the smallest counts; those without an id or on a cycle
    are left out. Null texts, roles and scores count as empty or 0.
    `segments` are pieces of the formatted conversation in order, with `loss` true
    for the texts to learn.
    """
    work = Workspace(messages.sparkSession, "conversations")
    rows = messages.select(
        "tree", "message", "parent", F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).cast("double").alias("score")).alias("m")
    )
    rows = rows.where("message is not null").groupBy("tree", "message").agg(F.min(F.struct("parent", "m")).alias("r")).select("tree", "message", "r.parent", "r.m.*")
    nodes = work.save(rows, "messages")
    links = nodes.select("tree", "message", "parent", "score").alias("a")
    above = nodes.select("tree", "message").alias("b")
    known = links.join(above, F.expr("a.tree <=> b.tree and a.parent = b.message"), "left").select("a.tree", "a.message", F.col("b.message").alias("up"), "a.score")
    steps = [work.save(known, "up-0")]
    most = nodes.count()
    while 1 << len(steps) <= 2 * most and not steps[-1].where("up is not null").isEmpty():
        near, far = steps[-1].alias("a"), steps[-1].alias("b")
        further = near.join(far, F.expr("a.tree <=> b.tree and a.up = b.message"), "left")
        steps.append(work.save(further.select("a.tree", "a.message", "b.up", (F.col("a.score") + F.coalesce("b.score", F.lit(0.0))).alias("score")), f"up-{len(steps)}"))
    leaves = steps[-1].where("up is null").alias("a").join(nodes.select("tree", "parent").alias("b"), F.expr("a.tree <=> b.tree and a.message = b.parent"), "left_anti")
    best = [F.desc("score"), F.col("message")]
    leaves = leaves.withColumn("share", F.pmod(F.xxhash64("message"), F.lit(SHARES)))
    leaves = leaves.withColumn("rank", F.row_number().over(Window.partitionBy("tree", "share").orderBy(*best))).where(F.col("rank") <= branches)
    leaves = leaves.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(*best))).where(F.col("rank") <= branches)
    paths = leaves.select("tree", F.col("message").alias("leaf"), "rank", F.col("score").alias("total"), "message", F.lit(0).alias("above"))
    for k, step in enumerate(steps[:-1]):
        higher = paths.alias("a").join(step.where("up is not null").alias("b"), F.expr("a.tree <=> b.tree and a.message = b.message"))
        paths = work.save(paths.union(higher.select("a.tree", "leaf", "rank", "total", "up", F.col("above") + (1 << k))), f"paths-{k}")
    turns = paths.alias("a").join(nodes.alias("b"), F.expr("a.tree <=> b.tree and a.message = b.message")).select("a.tree", "leaf", "rank", "total", (-F.col("above")).alias("place"), "role", "text")
    turns = turns.groupBy("tree", "leaf", "rank", "total").agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.flatten(
        F.transform("turns", lambda t: F.array(segment(F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)), no), segment(escape(t["text"]), t["role"] == LEARNED_ROLE), segment(F.lit(END), no)))
    )
    return turns.select("tree", "leaf", "rank", F.col("total").alias("score"), F.size("turns").cast("long").alias("n_turns"), segments.alias("segments"))
