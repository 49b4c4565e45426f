"""Vectors, archives and classifiers on small tables."""

import datetime
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from culprit.llm import graph_search, near_vectors, quality, toxicity, warc
from culprit.runtime import run_folder

ODD = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 16))
    made = [(centres[i % 40] + draw.normal(size=16) * 0.12 * (i % 5)).tolist() for i in range(600)]
    rows = [(i, v, i % 3 if i % 50 else None) for i, v in enumerate(made)] + [(600, made[5], 2), (601, made[5], 2)]
    return spark.createDataFrame([*rows, *((700 + i, v, 1) for i, v in enumerate(ODD))],
                                 "vec_id long, embedding array<double>, label int").repartition(4)


def test_near_vectors_equal_brute_force(vectors):
    rows = [r for r in vectors.collect() if r.vec_id < 700]
    unit = np.array([r.embedding for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([-1 if r.label is None else r.label for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(linked, False)
    low = np.array([r.vec_id for r in rows])
    for _ in range(len(rows)):
        low = np.minimum(low, np.where(linked, low[None, :], 10 ** 9).min(axis=1))
    want = {r.vec_id: (int(n), int(c)) for r, n, c in zip(rows, linked.sum(axis=1), low)}
    want |= {700 + i: (0, 700 + i) for i in range(len(ODD))}
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicate_vectors(vectors).collect()}
    assert got == want and linked.sum() > 100
    assert near_vectors.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_no_pair_is_lost_to_rounding():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(300, 8))
    x /= np.linalg.norm(x, axis=1)[:, None]
    a, b = near_vectors.likely_pairs(x, x, 0.9)
    assert set(zip(*np.nonzero(x @ x.T >= 0.9))) <= set(zip(a, b))


def test_search_finds_nearest(vectors):
    found = graph_search.search(graph_search.build_index(vectors), vectors.where("vec_id % 20 = 0"), k=10).collect()
    rows = [r for r in vectors.collect() if r.vec_id < 700]
    every, ids = np.array([r.embedding for r in rows]), np.array([r.vec_id for r in rows])
    hits = total = 0
    for r in (r for r in rows if r.vec_id % 20 == 0):
        score = every @ np.array(r.embedding)
        best = [i for _, i in sorted((-s, i) for s, i in zip(score, ids) if i != r.vec_id)][:10]
        mine = sorted((f.rank, f.vec_id, f.score) for f in found if f.query_id == r.vec_id)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert all(s == pytest.approx(score[ids == i][0]) for _, i, s in mine)
        hits, total = hits + len(set(best) & {i for _, i, _ in mine}), total + 10
    assert hits >= 0.9 * total
    assert graph_search.search(graph_search.build_index(vectors.limit(0)), vectors).count() == 0


def test_archive_round_trip(spark):
    long = "WARC/1.1\r\n\r\nWARC-Type: request\r\n\r\n" * 5 + "é"
    html = {1: long, 2: "short", 3: long, 4: None, 5: "short", 6: "other " * 40, 7: long, None: "x\r\n\r\n"}
    pages = spark.createDataFrame([(k, "http://a/\r\nb" if k != 2 else None, v) for k, v in html.items()],
                                  "page_id long, url string, html string")
    path = run_folder(spark, "archive")
    warc.write_archive(pages, path)
    captures = warc.assemble_captures(warc.read_records(spark, path))
    kept = {bytes(r.response.payload) for r in captures.collect() if r.response.type == "response"}
    assert kept == {(v or "").encode() for v in html.values()}
    assert all(r.request and r.metadata for r in captures.collect())
    got = {r.page_id: r for r in warc.page_captures(captures).collect()}
    assert len(got) == len(html)
    for k, v in html.items():
        data = (v or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[k].record_type, got[k].refers_to) == (("revisit", 1) if k in (3, 7) else ("response", None))


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented words; clean and bad texts differ in their signs, toxic ones in a few made-up insults."""
    draw = random.Random(4)
    words = ["".join(draw.choice(["ba", "ne", "lo", "ti", "ra", "mu"]) for _ in range(draw.randrange(1, 4))) for _ in range(300)]
    rows = []
    for i in range(500):
        text = [draw.choice(words) for _ in range(80)]
        bad, toxic = i % 4 == 0, i % 3 == 0
        if toxic:
            text[::20] = [draw.choice(["grobnik", "zwerfel", "plunt"]) for _ in text[::20]]
        rows.append((i, " ".join(w + "%%$" * bad for w in text), int(not bad), int(toxic)))
    rows += [(500, None, 1, 0), (501, "", 0, 1), (502, "ba " * 20000, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic").where("quality is not null")


def test_quality_on_held_out_texts(labelled):
    docs, labels = labelled
    model = quality.fit_quality(docs, labels, learn=F.col("doc_id") < 350)
    rows = quality.score_quality(docs, model).join(labels, "doc_id", "left").collect()
    assert len(rows) == 503 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if 350 <= r.doc_id < 500]
    assert sum((r.score >= 0.5) == r.quality for r in held) >= 0.95 * len(held)
    untaught = quality.fit_quality(docs, labels.limit(0), learn=F.lit(True))
    assert {r.score for r in quality.score_quality(docs, untaught).collect()} == {0.5}


def test_toxicity_learns_from_every_labelled_text(spark):
    # Invented texts: each toxic one holds the made-up insult zwerfel, whose weight tells how many clean ones were read.
    rows = [(i, "plain words here" + " zwerfel" * (i % 10 == 0), int(i % 10 == 0)) for i in range(3500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), learn=F.lit(True))
    assert 0.5 * np.exp(model.weights["zwerfel"]) > 2200  # three quarters of 3,150


def test_toxicity_moves_no_texts_without_a_label(spark, tmp_path, monkeypatch):
    # Invented texts; some ids come twice, are null or have no label, and some texts are null.
    docs = [(i % 90 or None, None if i % 7 == 0 else f"plain words here {'zwerfel' * (i % 3 == 0)}") for i in range(100)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    spark.createDataFrame([(i or None, i % 3 == 0) for i in range(0, 90, 2)], "doc_id long, toxic boolean") \
        .selectExpr("doc_id", "int(toxic) toxic").write.parquet(f"{tmp_path}/labels")
    read = [spark.read.parquet(f"{tmp_path}/{name}") for name in ("docs", "labels")]
    plans, store = {}, toxicity.stored
    monkeypatch.setattr(toxicity, "stored", lambda df, name: plans.update({name: df._jdf.queryExecution().toString()}) or store(df, name))
    broadcast, keys = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    usual = toxicity.fit_toxicity(*read, learn=F.lit(True))
    before = spark.conf.get(broadcast), spark.conf.get(keys)
    spark.conf.set(broadcast, "-1")  # as if there were too many labels to broadcast
    try:
        model = toxicity.fit_toxicity(*read, learn=F.lit(True))
    finally:
        spark.conf.set(broadcast, before[0])
    assert plans.keys() == {"word_counts", "evidence"} and all("might_contain" in plan for plan in plans.values())
    assert (model.weights, model.used) == (usual.weights, usual.used) and model.used
    assert np.allclose((model.intercept, model.slope), (usual.intercept, usual.slope))
    assert (spark.conf.get(broadcast), spark.conf.get(keys)) == before


def test_toxicity_on_held_out_and_disguised_texts(spark, labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels, learn=F.col("doc_id") < 350)
    rows = toxicity.with_toxicity(docs, model).join(labels, "doc_id", "left").collect()
    assert len(rows) == 503 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if 350 <= r.doc_id < 500]
    assert sum((r.score >= 0.5) == r.toxic for r in held) >= 0.95 * len(held)
    # made-up insults, disguised by signs, spaces and repetition
    plain = " ".join(["bane loti"] * 5)
    hidden = spark.createDataFrame([(0, f"gr0bn1k {plain} zw3rf3l"), (1, f"{plain} p l u n t {plain} g-r-o-b-n-i-k"),
                                    (2, f"{plain} plunnnnt grobniiiik"), (3, plain)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(hidden, model).collect()}
    assert min(scores[0], scores[1], scores[2]) > 0.5 > scores[3]


def test_spaced_insults_are_found_among_other_words(spark, labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels, learn=F.col("doc_id") < 350)
    plain = " ".join(["bane loti"] * 5)
    # made-up insults, spaced after an article, in quotes and brackets, and with signs for letters
    hidden = ["loti a p l u n t", '"p l u n t"', "(z w e r f e l)", "g r 0 b n ! k", "g r o b n | k!", "b a n e p l u n t",
              "loti a g-r-o-b-n-i-k", "p\tl\tu\tn\tt"]
    rows = spark.createDataFrame([(i, f"{plain} {t} {plain}") for i, t in enumerate([*hidden, "b a n e l o t i"])], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(rows, model).collect()}
    assert [t for i, t in enumerate(hidden) if scores[i] <= 0.5] == [] and scores[len(hidden)] < 0.5


def test_insults_with_a_doubled_letter_are_found(spark, labelled):
    docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels, learn=F.col("doc_id") < 350)
    plain = " ".join(["bane loti"] * 5)
    # made-up insults with one letter doubled
    hidden = ["grrobnik", "zwwerfel", "pllunt", "Pluunt,"]
    rows = spark.createDataFrame([(i, f"{plain} {t} {plain}") for i, t in enumerate([*hidden, "banne"])], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(rows, model).collect()}
    assert [t for i, t in enumerate(hidden) if scores[i] <= 0.5] == [] and scores[len(hidden)] < 0.5


def test_words_in_a_spaced_run():
    # made-up chances of a few words; letters follow each other evenly
    words = toxicity.Words(toxicity.Restorer(np.ones((27, 27, 27))), dict.fromkeys(["loser", "idiot", "stupid", "fag", "you"], -8.0))
    for text, found in {"what a l o s e r": "loser", "a f a g": "fag", "'f a g'": "fag", "i d ! o t": "idiot",
                        "$ t u p i d": "stupid", "y o u i d i o t": "idiot", "(l o s e r)": "loser"}.items():
        assert found in words(text), text


def test_spaced_words_of_any_length_are_found():
    # made-up chances; one word is long, one has letters repeated, and signs stand for letters
    long = "uncharacteristicallyoverbearing"
    words = toxicity.Words(toxicity.Restorer(np.ones((27, 27, 27))), {long: -8.0, "loser": -8.0})
    assert long in words(" ".join(long)) and long in words(" ".join(long.replace("i", "!")))
    assert "loser" in words("a l" + " o" * 40 + " s e r")


def test_archive_dates_are_in_universal_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        path = run_folder(spark, "archive")
        warc.write_archive(spark.createDataFrame([(1, "http://a/", "x")], "page_id long, url string, html string"), path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    line = spark.read.text(path).where("value like 'WARC-Date:%'").first()[0]
    written = datetime.datetime.strptime(line.strip(), "WARC-Date: %Y-%m-%dT%H:%M:%S%z")
    assert abs((datetime.datetime.now(datetime.timezone.utc) - written).total_seconds()) < 600
