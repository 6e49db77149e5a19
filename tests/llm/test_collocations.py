"""Phrase counts and scores against brute force over lists of words."""

import random
import re
from collections import Counter, defaultdict

import pytest

from retailiq.llm import collocations


def brute_force(rows, longest, least, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        longer = [(p, n) for p, n in f.items() if len(p) > 2 and n >= least]
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(len(p) > len(phrase) and 100 * n >= covered * a and any(p[i : i + len(phrase)] == phrase for i in range(len(p))) for p, n in longer):
                continue
            score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, totals[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 3000)  # many shards and cut texts for few words
    monkeypatch.setattr(collocations, "SECTION_BYTES", 500)
    rng = random.Random(longest)
    words = ["The", "the", "old", "river", "été", "Straße", "a", "\x01x", "of", "7"]

    def text(n):
        return "".join(rng.choice(words[: rng.choice([3, 10])]) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(n))

    rows = [(text(rng.randint(0, 60)), rng.choice(["en", "fr", None])) for _ in range(200)]
    rows += [(None, "en"), ("", None), (" .,", "de"), (text(3000), "en"), ("a " * 2000, "fr"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n long, phrase string").repartition(3)
    found = collocations.collocations(docs, longest, 10, 50, 40)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, longest, 10, 50, 40)


def test_no_words_give_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")).collect() == []
