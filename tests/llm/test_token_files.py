"""Token files: every document's ids as the tokenizers library gives them, in one numbered stream."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD
from tillroll.llm import token_files
from tillroll.session import run_dir


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


TEXTS = [*ODD, "They're  here,\tisn't it?\n\n  x² ½ 42km  ", "a<|endoftext|> b", "你好 世界。 こんにちは", "  two", "l'été 's    é \x85z", "x \x1c y"]


def stream(tokenizer, texts):
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def test_stream_equals_the_library(make, spark, tokenizer):
    folder = run_dir(spark, "token-files-test")
    token_files.write(make(TEXTS), folder, tokenizer, end=2, parts=4)
    got = {r["doc_id"]: r for r in token_files.read(spark, folder).collect()}
    want = stream(tokenizer, TEXTS)
    starts = np.cumsum([0, *map(len, want)])
    assert [(got[i]["start"], got[i]["ids"]) for i in range(len(TEXTS))] == list(zip(starts, want))
    digests = {r["doc_id"]: r for r in token_files.digests(token_files.read(spark, folder)).collect()}
    for i, ids in enumerate(want):
        assert tuple(digests[i]) == (i, starts[i], len(ids), zlib.crc32(np.array(ids, "<u4")))
    flat = np.concatenate(want)
    dtype, parts = token_files.index(folder)
    assert dtype == "<u2" and len(parts) == 4
    for start, size in ((0, 5), (starts[4] - 3, 40_000), (len(flat) - 4, 100), (len(flat), 3)):
        assert token_files.window(folder, int(start), size).tolist() == flat[start:start + size].tolist()


def test_repeated_and_missing_ids(spark, tokenizer):
    rows = [(7, "b"), (None, "x"), (7, "a"), (-3, None), (7, "a")]
    folder = run_dir(spark, "token-files-test")
    token_files.write(spark.createDataFrame(rows, "doc_id long, text string"), folder, tokenizer, end=2)
    got = sorted(map(tuple, token_files.read(spark, folder).collect()), key=lambda r: r[1])
    order = [(None, "x"), (-3, None), (7, "a"), (7, "a"), (7, "b")]
    assert [(i, ids) for i, _, ids in got] == list(zip([i for i, _ in order], stream(tokenizer, [t for _, t in order])))


def test_large_ids_take_wider_numbers(spark, tokenizer):
    folder = run_dir(spark, "token-files-test")
    token_files.write(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), folder, tokenizer, end=70_000)
    assert token_files.index(folder)[0] == "<u4"
    assert token_files.read(spark, folder).first()["ids"][-1] == 70_000


def test_no_documents(make, spark, tokenizer):
    folder = run_dir(spark, "token-files-test")
    token_files.write(make(["x"]).where("doc_id < 0"), folder, tokenizer)
    assert token_files.digests(token_files.read(spark, folder)).count() == 0


def test_whole_corpus_as_published(spark, mid_dir, tokenizer):
    got = sorted(map(tuple, token_files.token_files_job(spark, mid_dir).collect()))
    docs = sorted(map(tuple, spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()))
    want, start = [], 0
    for (i, _), ids in zip(docs, stream(tokenizer, [t for _, t in docs])):
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert got == want
