"""Word shingles of UTF-8 texts as 64-bit hashes, computed with numpy over blocks of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Words are hashed as polynomials
modulo 2**64 over random byte values, so one cumulative sum per block gives
every word's hash without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C17  # odd, so it has an inverse modulo 2**64; 3 modulo 4, so swapped letters differ
INVERSE = pow(BASE, -1, 1 << 64)
STEP = np.uint64(0xD6E8FEB86659FD93)

_space = np.zeros(256, dtype=bool)
_space[[0x20, *range(0x09, 0x0E)]] = True
_value = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_value[ord("A") : ord("Z") + 1] = _value[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, 2**bits of each."""

    def powers(base: int) -> np.ndarray:
        out = np.ones(1, dtype=np.uint64)
        while len(out) < 1 << bits:
            out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
        return out

    return powers(BASE), powers(INVERSE)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word in a byte array."""
    inside = np.empty(len(data) + 2, dtype=np.int8)
    inside[0] = inside[-1] = 0
    inside[1:-1] = ~_space[data]
    turns = np.flatnonzero(np.diff(inside))
    starts, ends = turns[0::2], turns[1::2]
    forward, back = _powers(max(18, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_value[data] * forward[: len(data)], out=total[1:])
    return starts, ends, mix((total[ends] - total[starts]) * back[starts])


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into blocks of about BLOCK_BYTES: first row, bytes, and the rows' offsets in them.

    A text longer than that is a block of its own. Nulls count as empty texts.
    """
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, side="right")) - 1)
        yield first, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def separated_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks as `text_blocks` gives them, but with a space after each text, so that no word reaches into the next one."""
    for first, data, at in text_blocks(texts):
        rows = len(at) - 1
        spaced = np.full(len(data) + rows, 0x20, dtype=np.uint8)
        keep = np.ones(len(spaced), dtype=bool)
        keep[at[1:] + np.arange(rows)] = False
        spaced[keep] = data
        yield first, spaced, at + np.arange(rows + 1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A text of fewer than `width` words has its whole word sequence as one
    shingle; a text without words has none.
    """
    for _, data, at in separated_blocks(texts):
        starts, _, words = word_hashes(data)
        bounds = np.searchsorted(starts, at)
        count = max(0, len(words) - width + 1)
        joined = np.zeros(count, dtype=np.uint64)
        for k in range(width):
            joined = joined * STEP + words[k : k + count]
        joined = mix(joined)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                yield np.unique(joined[a : b - width + 1])
            elif b > a:
                short = np.uint64(b - a)
                with np.errstate(over="ignore"):
                    for word in words[a:b]:
                        short = short * STEP + word
                yield mix(np.array([short], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
