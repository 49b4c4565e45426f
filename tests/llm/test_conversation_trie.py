"""The trie of conversations against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from culprit.llm import conversation_trie as trie


def brute_force(conversations):
    """``conversations`` maps an id to its turns as (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        parts = [below(c) for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)
    out = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *below(node),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_conversations(draw):
    """Invented turns; many conversations begin alike, some are copies, a few have no turns or very many."""
    found = {i: [] for i in (0, 13, 2 ** 60 + 1)}
    for i in range(1, 120):
        begun = found[draw.choice(list(found))]
        turns = begun[:draw.randrange(0, 12)] + [(draw.choice(["user", "bot", ""]), "é" * draw.randrange(3)) for _ in range(draw.randrange(4))]
        found.setdefault(i * 7 - 20, turns)
    found[5000] = found[5001] = [("user", f"turn {i % 3}") for i in range(90)]
    return found


@pytest.mark.parametrize("crowded,span,joined", [(10_000, 4096, 100_000), (3, 2, 2)])
def test_trie_equals_brute_force(spark, monkeypatch, crowded, span, joined):
    monkeypatch.setattr(trie, "CROWDED", crowded)
    monkeypatch.setattr(trie, "SPAN", span)
    monkeypatch.setattr(trie, "JOINED", joined)
    conversations = made_up_conversations(random.Random(6))
    rows = [(c, None if i == 0 else i, role or None, text or None, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", None)], "conv_id long, turn int, role string, text string, k string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = trie.prefix_trie(turns.repartition(5), ids)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(conversations)


def test_odd_tables(spark):
    turns = spark.createDataFrame([(1, 0, "a", "x"), (1, 0, "a", "x"), (1, 0, None, None)], "conv_id long, turn int, role string, text string")
    got = trie.prefix_trie(turns)  # equal places come in order of role and text; repeated rows are turns of their own
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force({1: [("", ""), ("a", "x"), ("a", "x")]})
    assert trie.prefix_trie(turns.limit(0)).count() == 0
    assert [r.n_leaves for r in trie.prefix_trie(turns.limit(0), turns).collect()] == [1]
