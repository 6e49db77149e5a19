"""The operators over whole data folders against plain Python, and the pipeline on planted documents."""

import hashlib
import os
import random
import re

import duckdb
import pyarrow as pa
import pytest
from test_collocations import brute_force

import corpus_pipeline
from retailiq.llm import language, quality, queries


def texts_of(scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    return folder, duckdb.sql(f"select doc_id, text, lang from '{folder}/documents.parquet'").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_secrets_of_the_fixed_patterns(spark, scale):
    folder, rows = texts_of(scale)
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = {}
    for i, text, _ in rows:
        found = {
            "assign": [m.span() for m in assign.finditer(text or "") if len(m[2]) >= 6],
            "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20],
            "hex": [m.span() for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24],
        }
        spans = sorted((a, k, f"{kind}:{a}:{b}") for k, kind in enumerate(found) for a, b in found[kind])
        want[i] = (*map(len, found.values()), hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest())
    assert any(sum(w[:3]) for w in want.values())
    found = queries.document_secrets(spark, folder).collect()
    assert len(found) == len(rows) and {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in found} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_licences_that_documents_name(spark, scale):
    folder, rows = texts_of(scale)
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    want = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for name, label in names.items() for k in range(len(words)) if words[k : k + name.count(" ") + 1] == name.split()]
        starts = [k for k, _ in places]
        want[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    assert any(w[1] for w in want.values())
    assert {r.doc_id: tuple(r)[1:6] for r in queries.document_licenses(spark, folder).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_collocations_of_all_documents(spark, scale):
    folder, rows = texts_of(scale)
    found = sorted(tuple(r) for r in queries.document_collocations(spark, folder).collect())
    assert found and found == brute_force([r[1:] for r in rows], 3, 10, 50, 2000)


def test_a_text_has_the_same_scores_alone_and_among_others(spark):
    folder, rows = texts_of("odd")
    rng = random.Random(6)
    texts = ["a", "ab", "the", "été", None, "", "One", "one two", *(r[1] for r in rng.sample(rows, 60))]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ranker = quality.learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    model = language.learn_language(docs)
    for score in (lambda t: ranker.score(quality.text_features(pa.array(t, pa.string()))).tolist(), lambda t: model.probabilities(pa.array(t, pa.string())).tolist()):
        together = score(texts)
        assert together == [score([t])[0] for t in texts]
        assert together[::-1] == score(texts[::-1])


def test_pipeline_stages_remove_what_was_planted(spark):
    folder, rows = texts_of("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_quality(spark, docs, folder)
    kept = {r.doc_id: r.text for r in good.collect()}
    bad = duckdb.sql(f"select doc_id from '{folder}/labels.parquet' where quality = 0").fetchall()
    assert sum(i in kept for (i,) in bad) <= 0.05 * len(bad)
    sample = docs.where("lang = 'en' and n_chars > 600").orderBy("doc_id").limit(40).collect()
    question = duckdb.sql(f"select text from '{folder}/benchmark.parquet' where text is not null order by item_id limit 1").fetchall()[0][0]
    planted = [row.asDict() | {"doc_id": 10**6 + k, "text": row.text + " One more word"} for k, row in enumerate(sample)]
    planted += [sample[0].asDict() | {"doc_id": sample[1].doc_id}]  # another document's id with a copied text
    planted += [sample[2].asDict() | {"doc_id": 2 * 10**6, "text": f"{'Prose made up for the test. ' * 9}{question} And so on."}]
    planted += [sample[3].asDict() | {"doc_id": 3 * 10**6, "text": f"A made-up key for the test: token = {'0f1e2d3c' * 5} and the end."}]
    small = spark.createDataFrame([*(r.asDict() for r in sample), *planted], docs.schema)
    distinct = corpus_pipeline.drop_near_duplicates(spark, small, folder)
    left = [r.text for r in distinct.collect()]
    assert len(left) <= len(sample) + 2
    for row in sample:  # of each text one copy is left, the original or the planted one
        assert sum(t.startswith(row.text) for t in left) <= 1
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, small, folder).collect()} == {r.doc_id for r in small.collect()} - {2 * 10**6} - leaked(spark, folder, sample)
    hidden = {r.doc_id: r.text for r in corpus_pipeline.hide_secrets(spark, small, folder).collect()}
    assert "0f1e2d3c" not in hidden[3 * 10**6] and hidden[3 * 10**6].endswith("and the end.")


def leaked(spark, folder, sample):
    """Ids of sample documents, and their copies, that hold a benchmark item already."""
    own = {r.doc_id for r in queries.benchmark_leaks(spark, folder).collect()}
    return {i for k, row in enumerate(sample) if row.doc_id in own for i in (row.doc_id, 10**6 + k)}
