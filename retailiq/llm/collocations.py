"""Phrases whose words stand together more often than chance: counted exactly, scored, ranked.

The words of a shard of texts, as dense ids, are indexed in both directions by their
Burrows-Wheeler transforms. A phrase is an interval in either index; the words beside
its occurrences extend it to the left or right, and the size of the new interval is the
longer phrase's count. Counts are summed over all shards. A phrase can only be frequent
if each pair of words in it is, so pairs are counted first and steer the second pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailiq.llm.shingles import STEP, mix, separated_blocks, word_hashes
from retailiq.llm.storage import Flags, Workspace, bound_batches
from retailiq.operators.joins import bounded_broadcast

SHARD_BYTES = 6_000_000
SECTION_BYTES = 1 << 20
MOST_FLAG_BITS = 28
UNKNOWN = "und"

_break = np.zeros(256, dtype=bool)
_break[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_plain = np.arange(256, dtype=np.uint8)
_plain[ord("A") : ord("Z") + 1] += 32
_plain[_break] = 0x20


@dataclass
class Phrases:
    """Phrases of one length in a shard: their words, counts, and first rows in the two indexes."""

    words: np.ndarray  # phrase, place
    counts: np.ndarray
    rows: dict[int, np.ndarray]

    def where(self, kept: np.ndarray) -> Phrases:
        return Phrases(self.words[kept], self.counts[kept], {side: rows[kept] for side, rows in self.rows.items()})


class PhraseIndex:
    """Both transforms of a sequence of word ids, with 0 at the ends and between pieces.

    Index LEFT sorts places by the words from there on and knows the word before each;
    index RIGHT sorts them by the words back from there and knows the word after each.
    Sorting by `depth` words is enough for phrases of that length.
    """

    LEFT, RIGHT = 1, -1

    def __init__(self, ids: np.ndarray, depth: int):
        self.beside, self.moved = {}, {}
        self.size = int(ids.max(initial=0)) + 1
        for side in (self.LEFT, self.RIGHT):
            key = ids
            for k in range(1, depth):
                key = (key if k == 1 else np.unique(key, return_inverse=True)[1]) * self.size + np.roll(ids, -side * k)
            order = np.argsort(key)
            place = np.empty(len(ids), dtype=np.int64)
            place[order] = np.arange(len(ids))
            self.beside[side] = np.roll(ids, side)[order]
            self.moved[side] = np.roll(place, side)[order]
        counts = np.bincount(ids, minlength=self.size)
        first = np.cumsum(counts) - counts
        found = np.flatnonzero(counts[1:]) + 1
        self.words = Phrases(found[:, None], counts[found], dict.fromkeys((self.LEFT, self.RIGHT), first[found]))

    def extend(self, phrases: Phrases, side: int) -> Phrases:
        """All phrases one word longer to that side, none across the end of a piece."""
        start = np.cumsum(phrases.counts) - phrases.counts
        owner = np.repeat(np.arange(len(start)), phrases.counts)
        rows = np.arange(len(owner)) + (phrases.rows[side] - start)[owner]
        key = owner * self.size + self.beside[side][rows]
        order = np.argsort(key)
        key = key[order]
        at = np.flatnonzero(np.diff(key, prepend=-1))
        owner, word = np.divmod(key[at], self.size)
        # In this side's index the new interval starts at its first row; in the other one, after those of smaller words.
        moved = np.minimum.reduceat(self.moved[side][rows][order], at) if len(at) else at
        new = {side: moved, -side: phrases.rows[-side][owner] + at - start[owner]}
        words = [phrases.words[owner], word[:, None]][:: -side]
        return Phrases(np.concatenate(words, axis=1), np.diff(at, append=len(key)), new).where(word > 0)


@dataclass
class Shard:
    """Some texts' words: ids in order with 0 between pieces, and each word's hash, text and language."""

    ids: np.ndarray
    hashes: np.ndarray
    texts: pa.Array
    languages: pa.Array

    def pair_keys(self, words: np.ndarray) -> np.ndarray:
        """A hash of the first two words of each row."""
        return mix(self.hashes[words[:, 0]] * STEP + self.hashes[words[:, 1]])


def _sections(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts; a long text is cut at the ends of pieces."""
    for first, data, at in separated_blocks(texts):
        if len(at) > 2 or len(data) <= SECTION_BYTES:
            yield first, data, at
            continue
        ends = np.append(np.flatnonzero(_break[data]) + 1, len(data))
        a = 0
        while a < len(data):
            b = int(ends[min(np.searchsorted(ends, a + SECTION_BYTES), len(ends) - 1)])
            yield first, data[a:b], np.array([0, b - a])
            a = b


def _shard(parts: list[tuple[np.ndarray, ...]], languages: list[str]) -> Shard:
    data, starts, ends, hashes, opens, language = zip(*parts)
    shift = np.repeat(np.cumsum([0, *map(len, data[:-1])]), [len(s) for s in starts])
    starts, ends, hashes, opens, language = map(np.concatenate, (starts, ends, hashes, opens, language))
    found, first, ids = np.unique(hashes, return_index=True, return_inverse=True)
    sequence = np.zeros(len(ids) + int(opens.sum()) + 1, dtype=np.int64)
    sequence[np.arange(len(ids)) + np.cumsum(opens)] = ids + 1
    text = b"".join(d.tobytes() for d in data)
    words = [b"", *(text[a:b] for a, b in zip((starts + shift)[first].tolist(), (ends + shift)[first].tolist()))]
    own = pa.array(languages, pa.string()).take(pa.array(np.concatenate([[0], language[first]])))
    return Shard(sequence, np.concatenate([[np.uint64(0)], found]), pa.array(words, pa.binary()).cast(pa.string()), own)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Cut (lang, text) rows into shards of about SHARD_BYTES. Equal words of two languages are two words."""
    languages: dict[str, int] = {}
    salts: list[int] = []
    parts: list[tuple[np.ndarray, ...]] = []
    size = 0
    for batch in batches:
        names = batch.column(0).fill_null(UNKNOWN).to_pylist()
        for name in names:
            if name not in languages:
                languages[name] = len(languages)
                salts.append(int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little"))
        own, salt = np.array([languages[n] for n in names], dtype=np.int64), np.array(salts, dtype=np.uint64)
        for first, data, at in _sections(batch.column(1)):
            plain = _plain[data]
            starts, ends, hashes = word_hashes(plain)
            if not len(starts):
                continue
            breaks = _break[data]
            breaks[at[1:] - 1] = True
            piece = np.cumsum(breaks)[starts]
            language = own[first + np.searchsorted(at, starts, side="right") - 1]
            parts.append((plain, starts, ends, mix(hashes ^ salt[language]), np.diff(piece, prepend=-1) > 0, language))
            size += len(plain)
            if size >= SHARD_BYTES:
                yield _shard(parts, list(languages))
                parts, size = [], 0
    if parts:
        yield _shard(parts, list(languages))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in shards(batches):
        index = PhraseIndex(shard.ids, 1)
        pairs = index.extend(index.words, index.LEFT)
        yield pa.RecordBatch.from_arrays([pa.array(shard.pair_keys(pairs.words).view(np.int64)), pa.array(pairs.counts)], ["pair", "n"])


def _counts(languages: pa.Array, words: int, phrases: pa.Array, counts: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([languages, pa.array(np.full(len(counts), words, np.int32)), phrases, counts], ["lang", "words", "phrase", "n"])


def _phrases(longest: int, frequent: Flags) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            index = PhraseIndex(shard.ids, max(1, longest - 1))
            phrases, side = index.words, index.LEFT
            for n in range(1, longest + 1):
                if n > 1:
                    phrases = index.extend(phrases, side)
                    new = phrases.words[:, :2] if side == index.LEFT else phrases.words[:, -2:]
                    phrases, side = phrases.where(frequent.marked(shard.pair_keys(new))), index.RIGHT
                else:
                    totals = pa.table([shard.languages.take(pa.array(phrases.words[:, 0])), pa.array(phrases.counts)], ["lang", "n"]).group_by("lang").aggregate([("n", "sum")])
                    yield _counts(totals["lang"].combine_chunks(), 0, pa.array([""] * len(totals)), totals["n_sum"].combine_chunks())
                text = pc.binary_join_element_wise(*(shard.texts.take(pa.array(w)) for w in phrases.words.T), " ")
                yield _counts(shard.languages.take(pa.array(phrases.words[:, 0])), n, text, pa.array(phrases.counts))

    return run


def count_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, words, phrase, n): how often each phrase of at most `longest` words occurs, if `least` times or more.

    All words of a language together have one row with 0 words. Hashes only decide which
    pairs the second pass may skip; counts belong to the phrases' texts.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select("lang", "text")
    pairs = texts.mapInArrow(_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    work = Workspace(docs.sparkSession, "phrases")
    pairs = work.save(pairs.where(F.col("n") >= least).select("pair"), "pairs")
    # About 16 bits for each pair; where that is more than a task should hold, more pairs pass and none is lost.
    bits = min(MOST_FLAG_BITS, max(10, (16 * pairs.count()).bit_length()))
    found = texts.mapInArrow(_phrases(longest, Flags(pairs, bits)), "lang string, words int, phrase string, n long")
    found = found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return work.finish(found.where((F.col("n") >= least) | (F.col("words") == 0)))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `top` phrases of 2 to `longest` words.

    A phrase occurs `a` times. Of its cuts in two the one with the lowest score counts:
    `l` and `r` are the counts of its parts, and the score is floor(1,000,000 * a * a / (l * r)).
    A phrase is left out if a longer one that holds it has at least `covered` percent of its
    occurrences. `n` counts all words of the language. Texts without a language belong to
    UNKNOWN; null and empty texts have no words, and a table without words gives no rows.
    """
    counts = count_phrases(docs, longest, least)
    phrases = counts.where("words > 1").withColumn("w", F.split("phrase", " "))

    def part(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("w", first, size), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "k", F.col("n").alias("a"), part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    parts = bounded_broadcast(counts.where("words > 0").select("lang", "phrase", "n"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    long = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1_000_000) * long["a"] * long["a"], long["l"] * long["r"])
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inner = inner.groupBy("lang", part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer"))
    kept = lowest.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    words = F.broadcast(counts.where("words = 0").select("lang", "n"))  # one row per language
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
