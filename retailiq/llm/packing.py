"""Best-fit packing of tokenized documents into training sequences of fixed length.

Documents are tokenized and cut into pieces of at most one sequence. Pieces of
one length are interchangeable, so packing works on runs: so many pieces of
one length, so many sequences with one gap. There are at most as many lengths as
a sequence has tokens, however large the corpus is. Rounds repeat in bulk:

1. Sort piece runs and gap runs by size.
2. Sweep once from long to short: each run of pieces goes to its successors, the
   smallest gaps that hold them, one piece for each gap.
3. Several pieces that want one gap are served by rank within their length; the
   others take the next larger gaps or wait for the next round.
4. Update the gaps, open the fewest new sequences that the rest needs, repeat.

Spark tokenizes, ranks the pieces within their lengths, and looks up each piece's
place by its rank.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from retailiq.llm.storage import Workspace, bound_batches

SLICE_ROWS = 500
SLICE_BYTES = 4_000_000
CACHED_WORDS = 400_000
SHARES = 64  # tasks that one length is ranked in, at least

_letters_then_marks = re.compile(r"([a-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")
_only_letters = re.compile(r"[a-zÀ-ÖØ-öø-ÿ]+")


class WordTokenizer:
    """Token ids of whole texts, tokenizing each distinct word once.

    For tokenizers that drop white space, ignore case and mark the last token of
    each word, as their file says. Texts with control characters or with what
    could be a special token are given to the tokenizer whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError(f"{path} doesn't mark the ends of words")
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._clear()

    def _clear(self) -> None:
        self.stems: dict[str, bytes] = {}
        self.code: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.bounds = np.zeros(1 << 16, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words."""
        parts = [m.groups() if (m := _letters_then_marks.fullmatch(w)) else (w,) for w in words]
        new = list(dict.fromkeys(p for ps in parts for p in ps if p not in self.stems))
        simple = [p for p in new if _only_letters.fullmatch(p)]
        texts = [" ".join(simple[k : k + 64]) for k in range(0, len(simple), 64)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in found)])
        ends = np.flatnonzero(self.ends[ids]) + 1
        raw = ids.tobytes()
        self.stems.update((p, raw[4 * a : 4 * b]) for p, a, b in zip(simple, [0, *ends.tolist()], ends.tolist()))
        other = [p for p in new if p not in self.stems]
        for p, e in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.stems[p] = np.array(e.ids, dtype=np.uint32).tobytes()
        known = len(self.code)
        own = [b"".join([self.stems[p] for p in ps]) for ps in parts]
        ends = self.bounds[known] + np.cumsum([len(o) // 4 for o in own])
        while len(self.bounds) <= known + len(words):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.bounds[known] : ends[-1]] = np.frombuffer(b"".join(own), dtype=np.uint32)
        self.bounds[known + 1 : known + 1 + len(words)] = ends
        self.code.update(zip(words, range(known, known + len(words))))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        whole = pc.match_substring_regex(texts, r"<\||[\x00-\x08\x0b-\x1f]").to_numpy(zero_copy_only=False)
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(pa.array(whole), "", texts)))
        words = split.flatten().dictionary_encode()
        if len(self.code) > CACHED_WORDS:
            self._clear()
        distinct = words.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.code]:
            self._learn(new)
        code = np.array([self.code[w] for w in distinct], dtype=np.int64)[words.indices.to_numpy()] if distinct else np.zeros(0, np.int64)
        first, length = self.bounds[code], self.bounds[code + 1] - self.bounds[code]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(first - ends[:-1], length) + np.arange(ends[-1])]
        at = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        out = [ids[a:b] for a, b in zip(at[:-1], at[1:])]
        for k in np.flatnonzero(whole):
            out[k] = np.array(self.tokenizer.encode(texts[int(k)].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
        return out


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with few rows and, but for single long texts, few bytes."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = size[first - 1] if first else 0
        last = min(first + SLICE_ROWS, max(first + 1, int(np.searchsorted(size, before + SLICE_BYTES, side="right"))))
        yield batch.slice(first, last - first)
        first = last


def _cut(path: str, capacity: int, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices(batch):
                made = []
                for row, ids in enumerate(_tokenizer(path).encode(rows.column(1).fill_null(""))):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        made.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
                row, *columns = np.array(made, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])], ["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of each document's token ids, an `end_id` after its text: (doc_id, piece, start, length, ids_crc32).

    A null text counts as empty, so its only piece is the end id. Only documents
    of more than `capacity` ids have several pieces. `tokenizer_path` must be
    readable on every executor.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_cut(tokenizer_path, capacity, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long")


def fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for so many pieces of each length: runs (length, first rank, pieces, first sequence, offset)."""
    waiting = {length: (0, n) for length, n in counts.items() if n}
    gaps: list[tuple[int, int, int]] = []  # gap, first sequence, sequences
    places, sequences = [], 0

    def place(length: int, gap: int, first: int, most: int) -> int:
        rank, n = waiting[length]
        k = min(n, most)
        places.append((length, rank, k, first, capacity - gap))
        if gap > length:
            after.append((gap - length, first, k))
        if k == n:
            del waiting[length]
        else:
            waiting[length] = (rank + k, n - k)
        return k

    while waiting:
        after: list[tuple[int, int, int]] = []
        rest = sorted(gaps)
        fitting: list[tuple[int, int, int]] = []
        for length in sorted(waiting, reverse=True):
            while rest and rest[-1][0] >= length:
                fitting.append(rest.pop())
            while fitting and length in waiting:
                gap, first, n = fitting.pop()
                k = place(length, gap, first, n)
                if k < n:
                    fitting.append((gap, first + k, n - k))
        gaps = after + fitting + rest
        if waiting:
            after = []
            largest = max((g for g, _, _ in gaps), default=0)
            left = sum(length * n for length, (_, n) in waiting.items()) - sum(g * n for g, _, n in gaps)
            homeless = sum(length * n for length, (_, n) in waiting.items() if length > largest)
            new = max(-(-left // capacity), -(-homeless // capacity), 0)
            for length in sorted(waiting, reverse=True):
                if new:
                    k = place(length, capacity, sequences, new)
                    new, sequences = new - k, sequences + k
            gaps += after
    return places


def _look_up(places: list[tuple[int, int, int, int, int]]) -> Callable:
    length, rank, _, first, offset = np.array(sorted(places), dtype=np.int64).reshape(-1, 5).T
    keys = (length << 40) + rank

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, at = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            run_of = np.searchsorted(keys, (own << 40) + at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(first[run_of] + at - rank[run_of]), pa.array(offset[run_of])], ["length", "rest", "sequence_id", "offset"]
            )

    return run


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` with `sequence_id` and `offset` added, in about as few sequences of `capacity` as can be.

    `pieces` has a `length` from 1 to `capacity` in every row; its other columns,
    repeated rows included, are kept. Offsets in a sequence are gapless from 0.
    """
    work = Workspace(pieces.sparkSession, "packing")
    pieces = work.save(pieces, "pieces")
    rows = pieces.select("length", F.struct(*(F.col(c) for c in pieces.columns if c != "length")).alias("rest"))
    rows = rows.withColumn("share", F.pmod(F.xxhash64("rest"), F.lit(SHARES)))
    counts = rows.groupBy("length", "share").count()
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = counts.select("length", "share", (F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).alias("before"))
    rows = rows.withColumn("row", F.row_number().over(Window.partitionBy("length", "share").orderBy("rest")))
    rows = rows.join(before, ["length", "share"]).select("length", (F.col("before") + F.col("row") - 1).alias("rank"), "rest")
    placed = T.StructType([T.StructField("length", T.LongType()), rows.schema["rest"], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    found = rows.mapInArrow(_look_up(fit_runs(totals, capacity)), placed)
    return found.select(*("length" if c == "length" else f"rest.`{c}`" for c in pieces.columns), "sequence_id", "offset")
