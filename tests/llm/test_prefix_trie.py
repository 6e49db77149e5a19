"""Conversation openings against brute force, and the packed trie against a dictionary."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from retailiq.llm import prefix_trie


def brute_force(conversations):
    members = defaultdict(list)
    for i, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    def below(node):
        return [node, *(x for c in children[node] for x in below(c))]

    out = []
    for node, ids in members.items():
        tree = below(node)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in tree if x)
        out.append((ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids), len(children[node]), sum(not children[x] for x in tree), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def openings(spark, conversations, ids=None):
    rows = [(i, k, role or None, text or None, 3, "x") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = prefix_trie.conversation_openings(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, key string"), ids)
    return sorted(tuple(-1 if v is None else v for v in r) for r in found.collect())


@pytest.mark.parametrize("seed", range(4))
def test_openings_equal_brute_force(spark, seed):
    # Made-up turns: few different ones, so conversations share openings, and many copies of one conversation.
    rng = random.Random(seed)
    turns = [("user", "a"), ("assistant", "été"), ("user", ""), ("", "x" * 50), ("user", "b"), ("us", "er:b")]
    conversations = {i: [rng.choice(turns[: 2 + seed]) for _ in range(rng.randint(1, 6))] for i in rng.sample(range(10**6), 150)}
    conversations |= {i: [turns[0], turns[1], turns[0]] for i in range(10**6, 10**6 + 150)}
    assert openings(spark, conversations) == brute_force(conversations)


def test_long_and_turnless_conversations(spark):
    long = [("user", str(k % 7)) for k in range(3000)]
    conversations = {5: long, 9: long, 7: [*long, ("user", "end")]}
    ids = spark.createDataFrame([(5,), (5,), (2,), (11,), (None,)], "conv_id long")
    found = openings(spark, conversations, ids)
    assert len(found) == 3002
    assert found[0][:8] == (2, 0, -1, 5, 1, 1, 2 * 3000, hashlib.sha256(b"2,11").hexdigest())
    assert [r for r in found if r[1] == 3000] == [(5, 3000, 5, 3, 1, 1, 2, hashlib.sha256(b"5,9").hexdigest())]


def test_no_conversations_have_no_openings(spark):
    turns = spark.createDataFrame([(None, 1, "user", "x")], "conv_id long, turn long, role string, text string")
    assert prefix_trie.conversation_openings(turns).count() == 0


def test_packed_trie_knows_its_children_and_no_others():
    rng = random.Random(2)
    for _ in range(60):
        parents, ids, known = [], [], {}
        for parent in range(rng.randint(0, 80)):
            if parent <= len(parents):
                for i in sorted(rng.sample(range(100), rng.choice([0, 1, 1, 2, 30]))):
                    parents.append(parent)
                    ids.append(i)
                    known[parent, i] = len(parents)
        trie = prefix_trie.pack(np.array(parents, dtype=np.int64), np.array(ids, dtype=np.int64))
        place = [0]
        for parent, i in zip(parents, ids):
            place.append(int(trie.step(np.array([place[parent]]), np.array([i]))[0]))
        assert len(set(place)) == len(place) and min(place) == 0
        for node, state in enumerate(place):
            found = trie.step(np.full(100, state), np.arange(100))
            assert [i for i in range(100) if found[i] >= 0] == [i for i in range(100) if (node, i) in known]
