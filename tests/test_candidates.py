"""Candidate generation on hand-made lines and against brute force."""

import itertools
import random

import pytest

from culprit.operators import candidates as C

CASES = [
    ("duplicates collapse", ["a,b,c", "a,b,d", "a,b,c", "a,b,e"],
     [("a,b", "c", "d"), ("a,b", "c", "e"), ("a,b", "d", "e")]),
    ("single item", ["x,y"], []),
    ("only duplicates", ["d,z", "d,z"], []),
    ("malformed", ["nocomma", "", None], []),
    ("string order", ["n,10", "n,9"], [("n", "10", "9")]),
    ("empty prefix", [",p", ",q"], [("", "p", "q")]),
    ("empty item", ["t,", "t,u"], [("t", "", "u")]),
    ("no trimming", ["s, v", "s,v"], [("s", " v", "v")]),
    ("one carriage return removed", ["r,a\r", "r,b\r\r"], [("r", "a", "b\r")]),
]


def lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "row_id long, line string")


@pytest.mark.parametrize("name,texts,expected", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("hot", [1, 64])
def test_hand_made_lines(spark, name, texts, expected, hot):
    got = C.generate_candidates(C.records(lines(spark, texts)), hot_items=hot)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def brute(recs, levels):
    cur = set(recs)
    for _ in range(levels):
        by = {}
        for p, i in cur:
            by.setdefault(p, set()).add(i)
        out = {(p, a, b) for p, items in by.items()
               for a, b in itertools.combinations(sorted(items, key=lambda s: s.encode()), 2)}
        cur = {(f"{p},{a}", b) for p, a, b in out}
    return out


def test_two_levels_match_brute_force(spark):
    rng = random.Random(7)
    texts = [f"p{rng.randint(0, 3)},i{rng.randint(0, 30)}" for _ in range(300)]
    recs = C.records(lines(spark, texts))
    pairs = [(t.rsplit(",", 1)[0], t.rsplit(",", 1)[1]) for t in texts]
    for hot in (2, 5, 1000):
        one = sorted(tuple(r) for r in C.generate_candidates(recs, hot_items=hot).collect())
        two = sorted(tuple(r) for r in C.next_level_candidates(recs, hot_items=hot).collect())
        assert one == sorted(brute(pairs, 1))
        assert two == sorted(brute(pairs, 2))


def test_positions_match_sorted_lists(spark):
    rng = random.Random(3)
    texts = [f"g{rng.randint(0, 2)},x{rng.randint(0, 40)}" for _ in range(200)]
    recs = C.records(lines(spark, texts))
    groups = {}
    for t in texts:
        p, i = t.rsplit(",", 1)
        groups.setdefault(p, set()).add(i)
    expected = sorted((p, a, b, L[a], L[b]) for p, items in groups.items()
                      for L in [sorted(items)] for a, b in itertools.combinations(range(len(L)), 2))
    for hot in (3, 1000):
        got = sorted(tuple(r) for r in C.expand_pairs(recs, hot_items=hot).collect())
        assert got == expected
