"""Licence findings against a search over lists of words, and the values of licence expressions."""

import random
import re

import pytest

from retailiq.llm import license_scan


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_names_and_notices_equal_a_search_over_words(spark):
    rng = random.Random(4)
    phrases = {**license_scan.NAMES, **license_scan.NOTICES}
    parts = [*phrases, "gnu general public", "Apache License", "CC BY-NC", "mit", "license", "été", "Straße", "x y", "\x00", "7", "CC BY CC BY"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ", ", "\t  "]) for _ in range(rng.randint(0, 30))) for _ in range(150)]
    texts += [None, "", " ", "MIT License " * 20_000, texts[0]]
    docs = spark.createDataFrame([(k if k else None, t, 7, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_words long, findings string")
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words, row = words_of(text), found[k if k else None]
        expected = sorted((i, label) for phrase, label in phrases.items() for p in [phrase.split()] for i in range(len(words)) if words[i] == p[0] and words[i : i + len(p)] == p)
        assert row.n_words == len(words)
        assert sorted((f.word, f.labels[0]) for f in row.findings) == expected
        assert row.freedom == min([license_scan.FREEDOM[label] for _, label in expected], default=1)


@pytest.mark.parametrize(
    ("expression", "labels", "freedom", "read"),
    [
        ("MIT", {"mit"}, 0.9, "MIT"),
        ("GPL-2.0-only or MIT and CC-BY-NC-4.0.", {"gpl", "mit", "cc-by-nc"}, 0.4, "GPL-2.0-only or MIT and CC-BY-NC-4.0"),
        ("(GPL-3.0+ OR MIT) AND MPL-2.0 */", {"gpl", "mit", "mpl"}, 0.6, "(GPL-3.0+ OR MIT) AND MPL-2.0"),
        ("GPL-2.0-only WITH Classpath-exception-2.0", {"gpl"}, 0.6, "GPL-2.0-only WITH Classpath-exception-2.0"),
        ("MIT AND (GPL-3.0 OR", {"mit"}, 0.9, "MIT"),
        ("LicenseRef-own", {"licenseref-own"}, license_scan.UNLISTED, "LicenseRef-own"),
    ],
)
def test_licence_expressions(expression, labels, freedom, read):
    terms, text = license_scan.evaluate(expression.encode())
    assert (terms.labels, terms.freedom, text) == (labels, pytest.approx(freedom), read)


@pytest.mark.parametrize("expression", ["", "OR MIT", "(MIT", ")", "()", "é"])
def test_no_licence_expression(expression):
    assert license_scan.evaluate(expression.encode()) is None


def test_tags_are_read_to_the_end_of_their_line():
    text = "# SPDX-License-Identifier: Apache-2.0 OR\n# MIT\nSPDX-License-Identifier:\nPackageLicenseDeclared: (ISC)\n"
    n, found = license_scan.scan_text(text.encode())
    assert [(f["word"], f["labels"], f["expression"]) for f in found] == [(0, ["apache"], "Apache-2.0"), (n - 2, ["isc"], "(ISC)")]
