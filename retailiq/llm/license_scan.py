"""Find the licences that texts name, and what their licence expressions allow.

One Aho-Corasick automaton reads the words of a whole text and finds names of
licences, notices that stand for one, and identifier tags. The expression after a tag
(`MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)`) is read by a shunting-yard
parser, which works out the licences named and how freely the text may be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from retailiq.llm.storage import bound_batches

#: Licence names, as words in lower case.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Other names, and sentences that open a licence's text.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc0": "cc0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}
TAGS = ("spdx license identifier", "packagelicensedeclared", "packagelicenseconcluded")

#: How freely text under a licence may be used, from 0 to 1; UNLISTED for others.
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "0bsd": 1.0,
    "mit": 0.9, "bsd": 0.9, "isc": 0.9, "apache": 0.9, "cc-by": 0.9,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.6,
    "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.1, "cc-by-nc-sa": 0.1, "cc-by-nc-nd": 0.1, "reserved": 0.0,
}
UNLISTED = 0.5
#: What a linking exception adds, as in "GPL-2.0-only WITH Classpath-exception-2.0".
EXCEPTION = 0.2
SCHEMA = "doc_id long, n_words long, findings array<struct<kind: string, labels: array<string>, word: long, expression: string, freedom: double>>, freedom double"

_words = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_term = re.compile(rb"[ \t]*(?:([()])|([0-9A-Za-z][0-9A-Za-z.+:-]*))")
_rest = re.compile(rb"[: \t]*([^\r\n]*)")
_strength = {"OR": 1, "AND": 2, "WITH": 3}


@dataclass
class Terms:
    """The value of an expression or a part of it."""

    labels: set[str] = field(default_factory=set)
    freedom: float = 1.0


def licence_label(identifier: str) -> str:
    """The licence without its version: "GPL-2.0-only" is "gpl", "BSD-3-Clause" is "bsd"."""
    return re.sub(r"(?:-v?\d.*|\+)$", "", identifier.lower())


def _combine(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "WITH":  # an exception names no licence of its own
        return Terms(left.labels, min(1.0, left.freedom + EXCEPTION))
    return Terms(left.labels | right.labels, (max if operator == "OR" else min)(left.freedom, right.freedom))


def evaluate(expression: bytes) -> tuple[Terms, str] | None:
    """The value of the longest licence expression that `expression` starts with, and its text; None without one.

    WITH binds closest, then AND, then OR; either side of an OR may be chosen, so the
    freer one counts. An operator or bracket that leads nowhere ends the expression before it.
    """
    values: list[Terms] = []
    waiting: list[str] = []
    best, at, operand = None, 0, True

    def settle(values: list[Terms], waiting: list[str], least: int) -> None:
        while waiting and waiting[-1] != "(" and _strength[waiting[-1]] >= least:
            right = values.pop()
            values.append(_combine(waiting.pop(), values.pop(), right))

    while found := _term.match(expression, at):
        bracket, word = ((x or b"").decode() for x in found.groups())
        end = found.end() - len(word)
        word = word.rstrip(".:")  # the sentence's marks, not the identifier's
        operator = word.upper() if word.upper() in _strength else ""
        if operand and bracket == "(":
            waiting.append("(")
        elif operand and word and not operator:
            label = licence_label(word)
            values.append(Terms({label}, FREEDOM.get(label, UNLISTED)))
            operand = False
        elif not operand and bracket == ")" and "(" in waiting:
            settle(values, waiting, 0)
            waiting.pop()
        elif not operand and operator:
            settle(values, waiting, _strength[operator])
            waiting.append(operator)
            operand = True
        else:
            break
        at = end + len(word)
        if not operand and "(" not in waiting:
            rest, left = list(values), list(waiting)
            settle(rest, left, 0)
            best = rest[0], expression[:at].decode("ascii").strip()
    return best


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, phrases in (("name", NAMES), ("notice", NOTICES), ("tag", dict.fromkeys(TAGS, ""))):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (kind, label, phrase.count(" ") + 1))
    found.make_automaton()
    return found


def scan_text(text: bytes) -> tuple[int, list[dict]]:
    """How many words a UTF-8 text has, and its findings in the order of their last words."""
    words = text.translate(_words).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    findings, at, before, spans = [], 0, 0, None
    for end, (kind, label, n) in _automaton().iter(line):
        before += line.count(" ", at, end)
        at = end
        terms, expression = Terms({label}, FREEDOM.get(label, UNLISTED)), None
        if kind == "tag":
            spans = spans or [m.end() for m in re.finditer(rb"[0-9A-Za-z\x80-\xff]+", text)]
            found = evaluate(_rest.match(text, spans[before - 1])[1])
            if not found:
                continue
            terms, expression = found
        findings.append({"kind": kind, "labels": sorted(terms.labels), "word": before - n, "expression": expression, "freedom": terms.freedom})
    return len(words), findings


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finding = pa.struct([("kind", pa.string()), ("labels", pa.list_(pa.string())), ("word", pa.int64()), ("expression", pa.string()), ("freedom", pa.float64())])
    for batch in batches:
        rows = [scan_text(text or b"") for text in batch.column(1).cast(pa.binary()).to_pylist()]
        freedom = [min((f["freedom"] for f in findings), default=1.0) for _, findings in rows]
        columns = [batch.column(0), pa.array([n for n, _ in rows], pa.int64()), pa.array([f for _, f in rows], pa.list_(finding)), pa.array(freedom, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "findings", "freedom"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, findings, freedom) for each row of `docs`; ids may be null or repeat.

    Words are runs of ASCII letters, digits and characters outside ASCII. A finding has the
    place of its first word; its kind is `name`, `notice` or `tag`. `freedom` is the least
    of all findings, and 1 for a text without any, such as a null or empty one. A tag
    without an expression in its line is no finding.
    """
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_scan, SCHEMA)
