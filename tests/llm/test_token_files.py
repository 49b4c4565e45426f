"""Token files, by exact round trips."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from culprit.llm import token_files
from culprit.runtime import run_folder


def test_numbers_of_every_length_come_back():
    draw = np.random.default_rng(1)
    counts = np.array([1, 0, 5, 4, 1000, 3, 0])
    numbers = draw.integers(0, 2 ** 32, counts.sum()) >> draw.choice([0, 8, 16, 24, 31], counts.sum())
    control, controls, data, sizes = token_files.encode(numbers, counts)
    assert (token_files.decode(control, data, counts) == numbers).all()
    assert len(control) == controls.sum() == sum(-(-n // 4) for n in counts) and len(data) == sizes.sum()
    assert data[:1] == int(numbers[0]).to_bytes(4, "little")[:1]
    second = token_files.decode(control[controls[:4].sum():][:controls[4]], data[sizes[:4].sum():][:sizes[4]], counts[4:5])
    assert (second == numbers[10:1010]).all()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"word{i % 7} " * (i % 50) + "the end\n", "clash") for i in range(400)]
    rows += [(2 ** 60 + 1, None, None), (2 ** 60 + 2, "", None), (None, "no id", None), (-5, "long " * 30000, None), (7, "again 7", None),
             (8, "a <|endoftext|> b é 🙂", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(6)


@pytest.mark.parametrize("file_ids", [2 ** 24, 5000])
def test_files_hold_every_document_in_order(spark, docs, monkeypatch, file_ids):
    monkeypatch.setattr(token_files, "FILE_IDS", file_ids)
    path, tokenizer = run_folder(spark, "token_files"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, path, tokenizer)
    whole = Tokenizer.from_file(tokenizer)
    want = sorted((r.doc_id is not None, r.doc_id or 0,
                   np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in docs.collect())
    assert sorted((r.doc_id is not None, r.doc_id or 0, bytes(r.ids)) for r in token_files.read_token_files(spark, path).collect()) == want
    index = sorted(token_files.document_index(spark, path).collect(), key=lambda r: r.start)
    assert [(r.doc_id is not None, r.doc_id or 0) for r in index] == [w[:2] for w in want]
    assert [r.start for r in index] == [0, *np.cumsum([r.n_tokens for r in index])[:-1]]
    assert sorted(r.ids_crc32 for r in index) == sorted(zlib.crc32(w[2]) for w in want)


def test_no_documents(spark, docs):
    path = run_folder(spark, "token_files")
    token_files.write_token_files(docs.limit(0), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert token_files.document_index(spark, path).count() == 0
