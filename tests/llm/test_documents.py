"""Operators on documents, over small tables with nulls, empty and long texts, ties and repeated rows."""

import binascii
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from culprit.llm import mixing, near_texts, packing, pii, quality, sharding, tokens
from culprit.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, source string, size string, shard string, _key string"


def texts(seed: int = 1) -> list[str | None]:
    """Random words; some texts are near copies of others."""
    draw = random.Random(seed)
    made = []
    for _ in range(60):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([3, 30, 200]))]
        made.append(" ".join(words))
        for _ in range(draw.choice([0, 0, 3])):
            copy = [w if draw.random() > 0.04 else "Edit" for w in words]
            made.append("  ".join(copy))
    return [*made, None, "", " \t\n", "same text", "same text", "SAME\ntext", "long " * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "é"][i % 4], "clash", "clash", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "a", None, None, None)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = [set(shingle_set(r.text).tolist()) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = defaultdict(list)
    for r, g in zip(rows, group):
        ids[g] += [r.doc_id] * (r.doc_id is not None)
    want = sorted(((r.doc_id, len(s), min(ids[g], default=None)) for r, s, g in zip(rows, sets, group)), key=repr)
    got = near_texts.near_duplicates(docs)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()), key=repr) == want
    assert len({w[2] for w in want}) < len(want) - 20


def test_one_of_each_group_stays(docs, none):
    kept = near_texts.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = [r.doc_id for r in kept.collect()]
    grouped = near_texts.near_duplicates(docs)
    assert sorted(map(str, found)) == sorted({str(r.component_id) for r in grouped.collect()})
    assert near_texts.without_near_duplicates(none).count() == 0


def test_estimate_is_exact_for_small_sets():
    a, b = np.arange(10, dtype=np.uint64), np.arange(5, 20, dtype=np.uint64)
    assert near_texts.estimated([a], [b])[0, 0] == 5 / 20


def test_shards_are_even_and_keep_copies_together(docs, none):
    rows = sharding.shard_documents(docs, shards=4).collect()
    held, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        held[r.shard] += r.size
        slots[r.shard].append(r.slot)
        where[r.text_crc32].add(r.shard)
    assert len(rows) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in where.values())
    whole = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all((r.size, r.text_crc32) == (len(whole[r.doc_id]) + 1, zlib.crc32(whole[r.doc_id])) for r in rows)
    largest = max(map(len, whole.values())) + 1
    rest = [v for v in held.values() if v < largest]
    assert len(rest) == 3 and max(rest) - min(rest) <= 2  # the longest text fills a shard of its own
    assert sharding.shard_documents(none).count() == 0


def test_differencing_keeps_track_of_sums():
    draw = random.Random(3)
    sizes = [draw.randrange(1, 1000) for _ in range(500)]
    total, places = sharding.difference([[s, 0, 0] for s in sizes])
    again = [0, 0, 0]
    for s, p in zip(sizes, places):
        again[p[0]] += s
    assert again == total and max(total) - min(total) <= 1


def test_levels_of_blocks_deal_every_group_once(spark):
    groups = spark.range(700).select(F.col("id").alias("item"), (F.col("id") % 97 + 1).alias("size"))
    rows = sharding.balance(groups, shards=4, block=50).join(groups, "item").groupBy("shard").agg(
        F.sum("size").alias("s"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in rows) == 700 and max(r.s for r in rows) - min(r.s for r in rows) <= 2


def test_mix_meets_targets(docs, none):
    mixed = mixing.mix_sources(docs, mixing.word_count("text")).select("document.source", "size", "source_size", "target", "taken")
    rows = mixed.collect()
    by = defaultdict(list)
    for r in rows:
        by[r.source].append(r)
        assert 0 <= r.taken <= 2 * r.size
    total = sum(r.size for r in rows)
    targets = {s: v[0].target for s, v in by.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for v in by.values():
        assert sum(r.size for r in v) == v[0].source_size
        assert abs(sum(r.taken for r in v) - v[0].target) <= 0.5
    level = [targets[s] / w for s, w in (("a", 5), ("b", 2), ("é", 1), (None, 5)) if targets[s] < 2 * by[s][0].source_size - 1e-6]
    assert level == pytest.approx([level[0]] * len(level))
    assert sorted(rows, key=repr) == sorted(mixed.collect(), key=repr)
    assert mixing.mix_sources(none, mixing.word_count("text")).count() == 0


def test_written_mix_has_the_documents_columns(docs):
    out = mixing.write_out(mixing.mix_sources(docs, mixing.word_count("text")))
    assert out.columns == docs.columns
    times = out.groupBy("doc_id", "text").count().agg(F.max("count")).first()[0]
    assert times <= 4  # twice at most, and one row is there twice


def test_packed_sequences_hold_every_token(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, length=512, with_ids=True)
    rows = packing.pack(pieces, 512).collect()
    whole = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == binascii.crc32(r.ids) and len(r.ids) == 4 * r.length
        by_doc[r.doc_id][r.start] = bytes(r.ids)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for d in docs.collect():
        ids = whole.encode(d.text or "", add_special_tokens=False).ids + [1]
        assert b"".join(p for _, p in sorted(by_doc[d.doc_id].items())) == np.array(ids, "<u4").tobytes()
    for parts in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    assert len(by_sequence) <= 1.03 * sum(r.length for r in rows) / 512 + 1  # best-fit is near the least number, not at it
    assert packing.pack_documents(none, path).count() == 0


def test_best_fit_respects_every_capacity():
    lengths = sorted((random.Random(5).randrange(1, 90) for _ in range(300)), reverse=True)
    for rule in ("norm", "dot"):
        sequence, _ = packing.best_fit(lengths, (100, 4, 5000), (1, 1, 1), rule)
        for s in set(sequence):
            held = [n for n, q in zip(lengths, sequence) if q == s]
            assert sum(held) <= 100 and len(held) <= 4 and (sum(n * n for n in held) <= 5000 or len(held) == 1)


def test_personal_data_is_found_and_masked(spark, none):
    # all values are made up for the test
    secret = "0123456789abcdef0123456789abcdef01234567"
    lines = ["a_b@x.example.org_c@y.org @z.org q@nodot", "1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111-1111 1111 4111111111111112",
             "+1 (212) 555-0100. +12", f'é token = "{secret}"', None, "", "7" * 30000 + "@" * 3000]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    model = pii.fit_secrets(docs)
    found = {r.doc_id: r for r in pii.find_personal_data(docs, model).collect()}
    assert found[0].spans == "email:0:17,email:17:25"
    assert found[1].spans == "ip:0:7,ip:8:15"
    assert found[2].spans == "card:0:19" or found[2].n_card == 0
    assert found[3].spans == "phone:0:17"
    assert found[4].spans == "secret:11:51" and found[4].n_email == 0
    assert [found[i].spans for i in (5, 6, 7)] == ["", "", ""]
    masked = [r[0] for r in docs.orderBy("doc_id").select(pii.masked(F.col("text"), model)).collect()]
    assert masked[3] == "[PHONE]. +12" and masked[4] == 'é token = "[SECRET]"' and masked[5] is None
    assert pii.find_personal_data(none, pii.fit_secrets(none)).count() == 0


def test_given_passwords_of_any_length_and_signs_are_found(spark):
    # made-up passwords, and prose that only speaks of one
    lines = ["password: Tr0ub4dor&3", 'DB_PASSWORD="x9!k", then', "the password: please reset it", "4096 tokens: 12 each",
             "secret = " + "a1!" * 400, "see https://example.org/a?b=c3d4"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = [r[0] for r in docs.orderBy("doc_id").select(pii.masked(F.col("text"), pii.fit_secrets(docs))).collect()]
    assert found == ["password: [SECRET]", 'DB_PASSWORD="[SECRET]", then', *lines[2:4], "secret = [SECRET]", lines[5]]


def test_reliable_labelers_outweigh_the_others():
    draw = np.random.default_rng(0)
    truth = draw.random(4000) < 0.4
    votes = np.stack([np.where(draw.random(4000) < right, truth, ~truth).astype(int) for right in (0.95, 0.9, 0.6)], axis=1)
    patterns, of, times = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance = pii.estimate_reliability(patterns, times)[of.ravel()]
    assert ((chance > 0.5) == truth).mean() > 0.93


def test_large_ids_stay_exact_beside_a_null_one(spark):
    """Every operator gives back each id as it is, and no unrelated document is lost."""
    draw = random.Random(8)
    ids = [2 ** 60 + 1, 2 ** 60 + 2, 2 ** 60 + 3, 2 ** 53 + 1, None]
    docs = spark.createDataFrame([(i, " ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(40))) for i in ids],
                                 "doc_id long, text string").coalesce(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    want = sorted(map(str, ids))
    for found in (near_texts.near_duplicates(docs), near_texts.without_near_duplicates(docs), packing.pack_documents(docs, path),
                  pii.find_personal_data(docs, pii.fit_secrets(docs)),
                  quality.score_quality(docs, quality.QualityModel(b"", b"", 0.0, 0.0))):
        assert sorted(str(r.doc_id) for r in found.collect()) == want


def test_ids_are_those_of_the_tokenizer(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    odd = ["a <|endoftext|> b x<|endoftext|>y <|EndOfText|>", None, "", "  ends \n", "don't I'M it's", "İx ẞ STRASSE ß\x1cfs ǅ", "À ÉÈ... Ö!",
           "x\u0000y 🙂🙂 1234 ½", "á ́b", "long words " * 300]
    for at_once in (50, 2 ** 21):
        monkeypatch.setattr(tokens, "AT_ONCE", at_once)
        found = []
        for ids, counts in tokens.TokenIds(path)(pa.array(odd)):
            found += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert found == [whole.encode(t or "", add_special_tokens=False).ids for t in odd]
