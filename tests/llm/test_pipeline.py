"""The whole pipeline on a small made-up corpus, with results stated without its code."""

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from culprit.llm import packing


def test_documents_go_in_and_packed_tokens_come_out(spark, tmp_path):
    draw = random.Random(5)

    def text(n):
        return " ".join("".join(draw.choice("bdklmnrst") + draw.choice("aeiou") for _ in range(3)) for _ in range(n))

    # made-up insults, an address and a password
    clean = {i: text(60) for i in range(120)}
    toxic = {200 + i: f"{text(25)} grobnik {text(20)} zwerfel plunt" for i in range(60)}
    copies = {300 + i: clean[i] + " more" for i in range(10)}
    private = {400: f"{text(30)} write to ab@example.org {text(5)}", 401: f"{text(30)} password: Tr0ub4dor&3 {text(5)}"}
    long = {500: text(9000), 501: None}
    docs = clean | toxic | copies | private | long
    spark.createDataFrame([(i, t, "web", len(t or "")) for i, t in docs.items()],
                          "doc_id long, text string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in docs], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path))
    rows = packed.collect()
    found = {r.doc_id for r in rows}
    assert not found & toxic.keys() and not found & copies.keys()
    assert found == docs.keys() - toxic.keys() - copies.keys()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = docs | {400: private[400].replace("ab@example.org", "[EMAIL]"), 401: private[401].replace("Tr0ub4dor&3", "[SECRET]")}
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.piece] = r.ids  # repeats of a document have the same pieces
        sequences[r.sequence_id][r.offset] = r.ids
    for doc_id, parts in pieces.items():
        ids = np.frombuffer(b"".join(parts[i] for i in sorted(parts)), "<u4").tolist()
        assert ids == [*tokenizer.encode(want[doc_id] or "", add_special_tokens=False).ids, 1], doc_id
    assert len(pieces[500]) > 1

    whole = {r.sequence_id: r.ids for r in packing.assemble(packed).collect()}
    assert whole == {s: b"".join(parts[at] for at in sorted(parts)) for s, parts in sequences.items()}
    assert max(map(len, whole.values())) <= 4 * 4096
    assert packed.agg(F.sum("length")).first()[0] * 4 == sum(map(len, whole.values()))
