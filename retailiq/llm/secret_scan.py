"""Find credentials in texts: fixed patterns, and a character network for what they miss.

Candidates are runs of credential characters that hold a digit. A small
convolutional network reads each one, piece by piece if it is long, together with the
text around it. It learns from labelled findings: what the fixed patterns find and pass
over in the corpus, and made-up keys of public formats and ordinary strings in the same
surroundings. The limit of its probability is the highest that still finds RECALL of
the labelled credentials kept for calibration.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailiq.llm.sampling import hash_sample
from retailiq.llm.storage import bound_batches

KINDS = ("assign", "access", "hex", "learned")
BEFORE, OWN, AFTER = 12, 44, 8
LENGTH = BEFORE + OWN + AFTER
SYMBOLS, FILTERS, SPAN = 48, 12, 5
SAMPLE_ROWS = 20_000
EPOCHS = 8
RECALL = 0.99
MASK = "[secret]"
MADE_UP = 2500  # made-up windows of each label in the training rows

_digits, _lower, _upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_letters = _digits + _lower + _upper
#: Public formats of keys: how each begins, the characters that follow, and how many.
FORMATS = {
    "source hosting": ("ghp_", _letters, 36),
    "source hosting, fine-grained": ("github_pat_", _letters + "_", 82),
    "project hosting": ("glpat-", _letters + "-_", 20),
    "package registry": ("npm_", _letters, 36),
    "chat bot": ("xoxb-", _letters + "-", 50),
    "maps": ("AIza", _letters + "-_", 35),
    "payments": ("sk_live_", _letters, 24),
    "signed token": ("eyJ", _letters + "-_", 120),
    "storage secret": ("", _letters + "/+", 40),
    "digest": ("", _digits + "abcdef", 40),
}

_assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_access = re.compile(r"AKIA[A-Z0-9]{16,}")
_hex = re.compile(r"[0-9a-f]{24,}")
_candidate = re.compile(r"(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
#: What every text with a finding or candidate holds; checked for a whole batch at once.
_worth_a_look = r"[0-9]|[a-f]{24}|AKIA[A-Z]{16}|(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"

# Symbols of the characters: space, digits, each small letter, capitals in four groups, some marks one by one, other marks, the rest.
_ascii = np.full(128, 46, dtype=np.int64)
_ascii[32] = 0
_ascii[ord("0") : ord("9") + 1] = 1
_ascii[ord("a") : ord("z") + 1] = np.arange(2, 28)
_ascii[ord("A") : ord("Z") + 1] = np.arange(26) // 7 + 28
for _k, _c in enumerate("=:\"'+/_-.,@$%#&"):
    _ascii[ord(_c)] = 32 + _k % 14


def pattern_findings(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns' findings, by start, then kind."""
    found = [(*m.span(), "assign") for m in _assign.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in _access.finditer(text)]
    found += [(*m.span(), "hex") for m in _hex.finditer(text)]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def _windows(text: str, start: int, end: int) -> list[str]:
    """A candidate with its surroundings, in fixed places; a long one in overlapping pieces, whose neighbours are their surroundings."""
    out = []
    for a in range(start, max(start + 1, end - OWN // 2), OWN // 2):
        b = min(end, a + OWN)
        out.append(text[max(0, a - BEFORE) : a].rjust(BEFORE) + text[a:b].ljust(OWN) + text[b : b + AFTER].ljust(AFTER))
    return out


def _candidates(text: str, findings: list[tuple[int, int, str]]) -> list[tuple[int, int, bool]]:
    """(start, end, found): every candidate, and whether a fixed pattern found it or a part of it."""
    out, at = [], 0
    for m in _candidate.finditer(text):
        while at < len(findings) and findings[at][1] <= m.start():
            at += 1
        out.append((*m.span(), any(a < m.end() and m.start() < b for a, b, _ in findings[at : at + len(KINDS)])))
    return out


def made_up_keys(rng: np.random.Generator, n: int, formats: dict[str, tuple[str, str, int]]) -> list[str]:
    """`n` made-up keys of the given formats."""
    kinds = list(formats.values())
    return [start + "".join(rng.choice(list(letters), size)) for start, letters, size in (kinds[k % len(kinds)] for k in range(n))]


def ordinary_strings(rng: np.random.Generator, n: int) -> list[str]:
    """`n` made-up strings that look like candidates and are no credentials: numbers, times, paths and names with numbers."""

    def word() -> str:
        text = "".join(rng.choice(list(part)) for _ in range(rng.integers(1, 4)) for part in ("bcdfghlmnprst", "aeiou"))
        return text.capitalize() if rng.random() < 0.3 else text

    def number(most: int) -> str:
        return "".join(rng.choice(list(_digits), rng.integers(1, most + 1)))

    out = []
    for k in range(n):
        mark = rng.choice(list("-_/="))
        if k % 3 == 0:
            text = number(24).rjust(16, "7")
        elif k % 3 == 1:
            text = f"20{rng.integers(10, 40)}{mark}{rng.integers(10, 13)}{mark}{rng.integers(10, 32)}" + mark + word() + number(4)
        else:
            text = mark.join(word() if rng.random() < 0.7 else number(4) for _ in range(rng.integers(3, 9))) + mark + number(3)
        out.append(text if len(text) >= 16 else text + mark + word() + word() + number(2).rjust(8, "0"))
    return out


def made_up_findings(surroundings: list[str], formats: dict[str, tuple[str, str, int]], seed: int = 5) -> tuple[list[str], np.ndarray]:
    """Windows with made-up keys and ordinary strings in the surroundings of the given ones, and which ones are keys."""
    rng = np.random.default_rng(seed)
    out, keys = [], []
    for secret, texts in ((True, made_up_keys(rng, MADE_UP, formats)), (False, ordinary_strings(rng, MADE_UP))):
        for text in texts:
            around = surroundings[rng.integers(len(surroundings))] if surroundings else " " * LENGTH
            own = _windows(around[:BEFORE] + text + around[-AFTER:], BEFORE, BEFORE + len(text))
            out += own
            keys += [secret] * len(own)
    return out, np.array(keys, dtype=bool)


def _codes(windows: list[str]) -> np.ndarray:
    points = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64).reshape(-1, LENGTH)
    return np.where(points < 128, _ascii[points & 127], SYMBOLS - 1)


@dataclass
class CharacterNetwork:
    """One convolution over one-hot characters, the largest and mean response of each filter, one output."""

    filters: np.ndarray  # place, symbol, filter
    shift: np.ndarray
    output: np.ndarray
    bias: float
    least: float = 1.0

    def responses(self, codes: np.ndarray) -> np.ndarray:
        n = LENGTH - SPAN + 1
        return self.shift + sum(self.filters[k][codes[:, k : k + n]] for k in range(SPAN))

    def probability(self, codes: np.ndarray) -> np.ndarray:
        out = []
        for k in range(0, len(codes), 2000):
            r = np.maximum(self.responses(codes[k : k + 2000]), 0)
            z = np.concatenate([r.max(axis=1), r.mean(axis=1)], axis=1) @ self.output + self.bias
            out.append(1 / (1 + np.exp(-np.clip(z, -500, 500))))
        return np.concatenate(out) if out else np.zeros(0)


def fit_network(codes: np.ndarray, secret: np.ndarray, seed: int = 3) -> CharacterNetwork:
    """Train on labelled windows; every fifth one calibrates the limit. Without both labels nothing is ever found."""
    rng = np.random.default_rng(seed)
    net = CharacterNetwork(rng.normal(0, 0.2, (SPAN, SYMBOLS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.2, 2 * FILTERS), 0.0)
    order = rng.permutation(len(codes))
    held, rest = order[::5], np.setdiff1d(order, order[::5])
    kinds = [own for own in (rest[secret[rest]], rest[~secret[rest]]) if len(own)]
    if len(kinds) < 2 or not secret[held].any():
        return CharacterNetwork(net.filters, net.shift, net.output, net.bias, 2.0)
    places = LENGTH - SPAN + 1
    for step in range(steps := EPOCHS * max(50, len(rest) // 64)):
        batch = np.concatenate([rng.choice(own, 32) for own in kinds])
        x, rate = codes[batch], 0.1 * (1 - step / steps)
        raw = net.responses(x)
        r = np.maximum(raw, 0)
        top = r.argmax(axis=1)
        pooled = np.concatenate([r.max(axis=1), r.mean(axis=1)], axis=1)
        error = (1 / (1 + np.exp(-np.clip(pooled @ net.output + net.bias, -500, 500))) - secret[batch]) / len(batch)
        back = error[:, None] * net.output
        grad = np.repeat(back[:, None, FILTERS:] / places, places, axis=1)
        rows, columns = np.indices(top.shape)
        grad[rows, top, columns] += back[:, :FILTERS]
        grad *= raw > 0
        net.output -= rate * (pooled.T @ error + 1e-4 * net.output)
        net.bias -= rate * error.sum()
        net.shift -= rate * grad.sum(axis=(0, 1))
        for k in range(SPAN):
            np.add.at(net.filters[k], x[:, k : k + places], -10 * rate * grad)
    known = np.sort(net.probability(codes[held[secret[held]]]))
    net.least = max(0.5, float(known[int((1 - RECALL) * len(known))]))
    return net


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(0).filter(pc.match_substring_regex(batch.column(0), _worth_a_look))
        rows = []
        for text in texts.to_pylist():
            if text:
                findings = pattern_findings(text)
                rows += [(w, found) for a, b, found in _candidates(text, findings) for w in _windows(text, a, b)]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.bool_())], ["window", "secret"])


def labelled_findings(docs: DataFrame) -> DataFrame:
    """(window, secret) for every distinct candidate in `docs`, labelled by whether a fixed pattern finds it."""
    bound_batches(docs.sparkSession)
    return docs.select("text").mapInArrow(_labelled, "window string, secret boolean").distinct()


def learn_secrets(findings: DataFrame, formats: dict[str, tuple[str, str, int]] = FORMATS) -> CharacterNetwork:
    """Train on (window, secret) rows, all or about SAMPLE_ROWS chosen by a hash if there are more, and on made-up findings."""
    found = hash_sample(findings, "window", SAMPLE_ROWS).toArrow().sort_by([("window", "ascending"), ("secret", "ascending")])
    windows, secret = found.column("window").to_pylist(), found.column("secret").to_numpy().astype(bool)
    # Both kinds stand in the same prose, so the network has to look at the strings themselves.
    more, keys = made_up_findings([w for w, s in zip(windows, secret) if not s], formats)
    return fit_network(_codes(windows + more), np.concatenate([secret, keys]))


def find_secrets(texts: pa.Array, net: CharacterNetwork) -> list[list[tuple[int, int, str, float | None]]]:
    """(start, end, kind, probability) in code points for each text, by start, then kind; none for a null or empty text.

    The probability is the network's, the highest one of a candidate's pieces. What a fixed
    pattern finds stays whatever it is, and has none where it isn't a candidate.
    """
    out: list[list] = [[] for _ in range(len(texts))]
    places, windows = [], []
    for row in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _worth_a_look), False).to_numpy(zero_copy_only=False)):
        text = texts[int(row)].as_py()
        out[row] = pattern_findings(text)
        for start, end, found in _candidates(text, out[row]):
            places.append((row, start, end, found, len(windows)))
            windows += _windows(text, start, end)
        out[row] = [(*f, None) for f in out[row]]
    highest = np.maximum.reduceat(net.probability(_codes(windows)), [p[4] for p in places]).tolist() if places else []
    for (row, start, end, found, _), p in zip(places, highest):
        if found:
            out[row] = [(a, b, kind, max(p, q or 0.0) if a < end and start < b else q) for a, b, kind, q in out[row]]
        elif p >= net.least:
            out[row].append((start, end, "learned", p))
    for spans in out:
        spans.sort(key=lambda f: (f[0], KINDS.index(f[2])))
    return out


def _scan(net: CharacterNetwork) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "end", "kind", "probability")
        kind = pa.list_(pa.struct(list(zip(names, (pa.int64(), pa.int64(), pa.string(), pa.float64())))))
        for batch in batches:
            spans = [[dict(zip(names, span)) for span in row] for row in find_secrets(batch.column(1), net)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return run


def scan_secrets(docs: DataFrame, net: CharacterNetwork) -> DataFrame:
    """(doc_id, spans) for each row of `docs`; a null or empty text has no spans. Ids may be null or repeat."""
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_scan(net), "doc_id long, spans array<struct<start: long, end: long, kind: string, probability: double>>")


def _mask(net: CharacterNetwork, text_at: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at)
            changed: dict[int, str] = {}
            for row, spans in enumerate(find_secrets(texts, net)):
                text, parts, last = "", [], 0
                for start, end, *_ in spans:
                    text = text or texts[row].as_py()
                    if end > last:
                        parts += [text[last : max(start, last)], MASK if start >= last else ""]
                        last = end
                if spans:
                    changed[row] = "".join(parts) + text[last:]
            if changed:
                hit = np.zeros(len(texts), dtype=bool)
                hit[list(changed)] = True
                texts = pc.replace_with_mask(texts, pa.array(hit), pa.array(list(changed.values()), texts.type))
            yield batch.set_column(text_at, batch.schema.field(text_at), texts)

    return run


def mask_secrets(docs: DataFrame, net: CharacterNetwork) -> DataFrame:
    """`docs` with every finding in `text` replaced by MASK, overlapping ones by a single MASK; other columns stay."""
    bound_batches(docs.sparkSession)
    return docs.mapInArrow(_mask(net, docs.columns.index("text")), docs.schema)
