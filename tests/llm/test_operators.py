"""The training-data operators against brute force, exact round trips and held-out rows, on small made-up tables."""

import itertools
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailiq.llm import conversations, decontamination, extraction, language, packing, quality, secret_scan, sharding, similarity_join, vector_join

WORDS = "the a of river stone light under moves quickly seven old garden door winter paper song bread table north cloud".split()


def made_up_text(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", str(rng.randint(0, 99))]) for _ in range(n))


def odd_documents(spark):
    """Made-up documents: near copies, repeated rows, nulls, empty, short and very long texts, and clashing extra columns."""
    rng = random.Random(5)
    rows = []
    for k in range(30):
        words = made_up_text(rng, rng.randint(3, 80)).split()
        rows.append((len(rows), " ".join(words)))
        for _ in range(k % 4):
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            rows.append((len(rows), " ".join(changed)))
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, "One two"), (904, "one  TWO"), (905, "x " * 60_000), (None, "one two"), (0, rows[0][1]), (None, "no one has an id here"), (None, "no one has an id here")]
    return rows, spark.createDataFrame([(*r, 7, "x", 3) for r in rows], "doc_id long, text string, n long, lang string, component int")


def smallest_reachable(ids, links):
    parent = {i: i for i in ids}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {i: top(i) for i in ids}


def test_similar_components_equal_brute_force(spark):
    rows, docs = odd_documents(spark)
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}
    named = [i for i in sets if i is not None]
    links = [(a, b) for a, b in itertools.combinations(named, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = smallest_reachable(named, links)
    found = similarity_join.similar_components(docs).collect()
    assert len(found) == len(rows)
    assert sorted((r.n_shingles, r.component_id or -1) for r in found if r.doc_id is None) == [(1, 903), (2, -1), (2, -1)]
    for row in found:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), expected[row.doc_id])


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows, docs = odd_documents(spark)
    found = sharding.shard_documents(docs, 4).toPandas()
    assert len(found) == len(rows)
    assert found.groupby("text_crc32").shard.nunique().max() == 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    assert found["size"].sum() == sum(len((t or "").encode()) + 1 for _, t in rows)


def test_minimax_cuts_are_the_smallest_possible():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.randint(0, 20) for _ in range(rng.randint(1, 9))]
        cuts = sharding.minimax_cuts(sizes, 3)
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(len(sizes) + 1) for b in range(a, len(sizes) + 1))
        assert cuts[-1] == len(sizes) and max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts)) == best


def test_changed_benchmark_questions_are_found(spark):
    question = "Yesterday in the city {} bought {} apples and paid {} dollars to {} for all of them, then {} left"
    # Made-up questions; the third uses one name for two people, so it isn't the same question.
    docs = [(1, "Intro. " + question.format("Anna", 12, "3.50", "Tom", "Anna")), (2, "nothing like it " * 9), (3, question.format("Eve", 7, 4, "Max", "Zoe")), (4, None), (5, "")]
    items = [(9, question.format("Mary", 5, "2.25", "John", "Mary")), (8, "too short"), (7, None)]
    found = decontamination.contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.changed) for r in found.collect()] == [(1, 9, True)]
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"), nothing).count() == 0


def leaks(spark, docs, items):
    found = decontamination.contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    return sorted((r.doc_id, r.item_id, r.words, r.changed) for r in found.collect())


def test_exact_copies_of_questions_full_of_numbers_are_found(spark):
    # Made-up questions; the second document has other numbers, and little else to tell it by.
    docs = [(1, "So: What is 3 + 4 + 5 + 6 + 7 + 8? Easy."), (2, "So: What is 1 + 4 + 5 + 6 + 7 + 8? Easy.")]
    assert leaks(spark, docs, [(9, "What is 3 + 4 + 5 + 6 + 7 + 8?")]) == [(1, 9, 8, False)]


def test_exact_copies_of_short_questions_are_found_inside_sentences(spark):
    # Made-up questions; after a small letter or a comma, a capitalised first word looks like a name.
    docs = [(1, "now give the answer What is the longest river of the old world"), (2, "first, What is the longest river of the old world"), (3, "what is the longest river of the new world")]
    assert leaks(spark, docs, [(9, "What is the longest river of the old world?")]) == [(1, 9, 9, False), (2, 9, 9, False)]


def test_one_inconsistent_value_leaves_the_other_windows(spark):
    # Made-up questions: equal numbers in two roles, one of two equal numbers changed, and a name that becomes two.
    fruit = "A farmer sells {} apples and {} pears to each guest and asks how much fruit is left"
    people = "once {} met {} near the old river and they talked about the long winter and the garden behind the house"
    docs = [(1, fruit.format(4, 5)), (2, fruit.format(3, 5)), (3, people.format("Eve", "Zoe"))]
    assert leaks(spark, docs, [(8, fruit.format(3, 3)), (9, people.format("Mary", "Mary"))]) == [(1, 8, 18, True), (2, 8, 18, True), (3, 9, 17, False)]


def assert_vectors_equal_brute_force(spark, rows):
    sound = {i: np.array(v, float) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {r[0]: r[2] for r in rows}
    links = [(a, b) for a, b in itertools.combinations(sound, 2) if label[a] == label[b] and len(sound[a]) == len(sound[b]) and sound[a] @ sound[b] >= 0.93]
    count = defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    expected = smallest_reachable(label, links)
    found = vector_join.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (count[i], expected[i]) for i in label}


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 40)  # several pivots and blocks for few vectors
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] + rng.normal(0, 0.13, 8)).astype(np.float32).tolist(), k % 2) for k in range(200)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 8, 0), (303, [float("nan")] * 8, 0), (304, [None, 1.0], 0), (305, [1.0], 0), (306, rows[0][1], None), (307, [], 1)]
    assert_vectors_equal_brute_force(spark, rows)


def test_isolated_vector_pairs_share_a_component(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 40)  # most partners are in another block than the vector's own copy
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(150, 32))
    assert_vectors_equal_brute_force(spark, [(k, (centres[k % 150] + rng.normal(0, 0.1, 32)).astype(np.float32).tolist(), 0) for k in range(300)])


def test_conversations_read_back_and_best_branch(spark):
    # Made-up turns whose texts hold control strings of chat templates and backslashes.
    turns = [(1, 0, "user", r"a\b <|im_end|> \<|im_start|>"), (1, 1, "assistant", "</s>[INST] ok"), (1, 1, "assistant", "</s>[INST] ok"), (2, 0, None, None), (None, 0, "user", "x")]
    trees = conversations.linear_trees(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = conversations.best_conversations(trees).select("tree", conversations.read_turns(conversations.formatted(F.col("segments"))).alias("t"), conversations.learned_text(F.col("segments")).alias("l")).collect()
    assert {r.tree: [tuple(t) for t in r.t] for r in found} == {1: [t[2:] for t in turns[:3]], 2: [("", "")], None: [("user", "x")]}
    assert {r.tree: r.l for r in found}[1] == "</s>[INST] ok" * 2
    messages = [("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", "bad", 1.0), ("t", 3, 1, "assistant", "good", 2.0), ("t", 4, 3, "user", "more", 0.5), ("t", 5, 6, "user", "cycle", 9.0), ("t", 6, 5, "user", "cycle", 9.0)]
    tree = spark.createDataFrame(messages, "tree string, message long, parent long, role string, text string, score double")
    best = {r["rank"]: (r.leaf, r.score, r.n_turns) for r in conversations.best_conversations(tree, 2).collect()}
    assert best == {1: (4, 2.5, 3), 2: (2, 1.0, 2)}


def test_packing_keeps_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows, docs = odd_documents(spark)
    found = packing.pack(packing.token_pieces(docs, path, 64), 64).toPandas().sort_values(["sequence_id", "offset"])
    tokenizer = Tokenizer.from_file(path)
    for i, text in rows[:-10] + [(905, rows[-5][1])]:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        own = found[found.doc_id == i].sort_values("piece").drop_duplicates("piece")
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[k : k + 64].tobytes()) for k in range(0, len(ids), 64)]
    for _, own in found.groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert found.sequence_id.nunique() <= 1.05 * found.length.sum() / 64 + 1


def test_fixed_patterns_stay_and_secrets_are_masked(spark):
    rng = random.Random(3)
    # Made-up credentials in made-up texts, and long numbers that are none.
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(200)]
    rows = [(k, f'{made_up_text(rng, 5)} token = "{key}" and {rng.randrange(10**15, 10**16)} end') for k, key in enumerate(keys)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    net = secret_scan.learn_secrets(secret_scan.labelled_findings(docs))
    assert net.least <= 1
    assert all(s.probability >= net.least for r in secret_scan.scan_secrets(docs.where("doc_id < 200"), net).collect() for s in r.spans)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.scan_secrets(docs, net).collect()}
    assert spans[900] == spans[901] == []
    assert all([s[0] for s in spans[k]] == ["assign", "hex"] for k in range(200))
    masked = dict(secret_scan.mask_secrets(docs, net).collect())
    assert len(masked) == 202 and not any(key in masked[k] or "end" not in masked[k] for k, key in enumerate(keys))


def test_keys_of_an_unknown_format_are_found(spark):
    # Made-up keys in made-up texts; the network has seen no key of this format, and no pattern knows it.
    formats = dict(secret_scan.FORMATS)
    unknown = {"source hosting": formats.pop("source hosting")}
    rng, prose = np.random.default_rng(8), random.Random(8)
    keys = secret_scan.made_up_keys(rng, 200, unknown)
    plain = secret_scan.ordinary_strings(rng, 200)
    rows = [(k, f"{made_up_text(prose, 6)} {text} {made_up_text(prose, 6)}") for k, text in enumerate([*keys, *plain])]
    rows.append((900, f"/data/{'some/long/path2/' * 9}{keys[0]}"))  # a key far from the start of its candidate
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    net = secret_scan.learn_secrets(secret_scan.labelled_findings(docs.where("doc_id >= 200 and doc_id < 900")), formats)
    found = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.scan_secrets(docs, net).collect()}
    assert sum("learned" in found[k] for k in range(200)) >= 180
    assert sum("learned" in found[k] for k in range(200, 400)) <= 4
    assert "learned" in found[900]


def test_main_text_and_minimum_cut():
    page = """<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class="sidebar"><p>A long sidebar with many words that look like content to a reader.</p></div>
    <article><h1>Title</h1><p>First  &amp; second\nline.<p>Of.</article><div id="comments"><p>I liked this article a lot and say so here.</p></div><footer>c</footer></body></html>"""
    assert extraction.main_text(page) == "Title\nFirst & second line.\nOf."
    malformed = """<article><p>Before <img alt="5" wide"> and after.</p><p>See <a href=it's class=x'y>this</a> one.</p><p>It's the rest.</p></article>"""
    assert extraction.main_text(malformed) == "Before and after.\nSee this one.\nIt's the rest."
    named = """<article><p>First paragraph of some length here, about a firm.</p><div class="market-share"><p>The share of the firm grew by a third in the last year, and it is now the largest one of all in the region.</p></div>
    <section id="related-work"><h2>Related work</h2><p>Others have looked at this question before, with different methods and with smaller data, and found much the same.</p></section>
    <div class="share-buttons"><a href=x>Tweet</a> <a href=y>Post</a></div><div class="comment-list"><p>I liked this article a lot and say so here at some length, because it is so very good.</p></div></article>"""
    assert [line.split()[0] for line in extraction.main_text(named).split("\n")] == ["First", "The", "Related", "Others"]
    assert extraction.main_text(None) == extraction.main_text("") == ""
    rng = random.Random(1)
    for _ in range(500):
        n = rng.randint(0, 8)
        odds = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {e: rng.uniform(0, 1.5) for e in itertools.combinations(range(n), 2) if rng.random() < 0.4}

        def cost(labels):
            return -sum(o for o, x in zip(odds, labels) if x) + sum(w for (a, b), w in edges.items() if labels[a] != labels[b])

        assert cost(extraction.minimum_cut(odds, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


def test_models_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    known = F.col("doc_id") % 4 != 0
    scores = quality.score_quality(docs, quality.learn_quality(docs.where(known), labels.where(known)))
    right = scores.where(~known).join(labels.where("quality is not null"), "doc_id").select(((F.col("score") >= quality.ACCEPT).cast("int") == F.col("quality")).cast("int").alias("x"))
    assert right.agg(F.avg("x")).first()[0] > 0.95
    found = language.predict_language(docs, language.learn_language(docs.where(known))).where(~known)
    right = found.join(docs.where("lang is not null and text is not null").select("doc_id", "lang"), "doc_id").select((F.col("lang") == F.col("lang_pred")).cast("int").alias("x"))
    assert right.agg(F.avg("x")).first()[0] > 0.97
    # Texts without a letter have no language, and every row gets a score.
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (None, "the river and the stone")], "doc_id long, text string")
    model = language.learn_language(docs.where(known))
    assert [r.lang_pred for r in language.predict_language(odd, model).orderBy(F.desc_nulls_last("doc_id")).collect()][:3] == ["und"] * 3
