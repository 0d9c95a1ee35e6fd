"""Vector codes against plain rounds of nearest entries."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tillroll.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def by_hand(rows, parts=8, size=16, rounds=6):
    """Codes, errors and codebooks of (id, vector, label) rows that all count."""
    rows = sorted(rows, key=lambda r: r[0])
    points = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 4096).astype(np.int64).reshape(len(rows), parts, -1)
    books = points[:size].copy()
    for last in [False] * rounds + [True]:
        away = ((points[:, None] - books[None]) ** 2).sum(-1)
        nearest = away.argmin(1)
        for part in range(parts):
            for k in range(len(books)) if not last else ():
                own = points[nearest[:, part] == k, part]
                if len(own):
                    books[k, part] = own.sum(0) // len(own)
    error = away.min(1).sum(1)
    return {(r[0], r[2], bytes(map(int, c)).hex(), int(e)) for r, c, e in zip(rows, nearest, error)}, books.transpose(1, 0, 2)


def some(rng, n, dims=16, groups=12):
    middles = rng.normal(0, 0.3, (groups, dims))
    return [(i, (middles[rng.integers(groups)] + rng.normal(0, 0.05, dims)).tolist(), int(rng.integers(3))) for i in range(n)]


@pytest.mark.parametrize("shape", ["spread", "equal", "steps", "large"])
def test_codes_equal_plain_rounds(spark, shape):
    rows = some(np.random.default_rng(13), 900)
    if shape == "equal":  # ties everywhere
        rows = [(i, v if i % 3 else rows[0][1], label) for i, v, label in rows]
    elif shape == "steps":
        rows = [(i, [round(x * 4) / 4 for x in v], label) for i, v, label in rows]
    elif shape == "large":
        rows = [(i, [x * 20_000 for x in v], label) for i, v, label in rows]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    codes, books = vector_codes.compress(table)
    want, want_books = by_hand(rows)
    assert {tuple(r) for r in codes.select("vec_id", "label", "code", "error").collect()} == want
    assert (books == want_books).all()


def test_unusable_vectors_are_left_out(spark):
    rows = some(np.random.default_rng(14), 30)
    odd = [(-1, None, 1), (-2, [], 1), (-3, [1.0] * 15 + [None], 1), (-4, [math.nan] * 16, 1), (-5, [math.inf] * 16, 1),
           (98, [0.1] * 8, 1), (99, [1e30] * 16, None)]
    codes, _ = vector_codes.compress(spark.createDataFrame([(*r, "x") for r in [*odd, *rows]], SCHEMA))
    assert {tuple(r) for r in codes.select("vec_id", "label", "code", "error").collect()} == by_hand(rows)[0]


def test_repeated_rows_and_few_vectors(spark):
    rows = [(i, v, None) for i, v, _ in some(np.random.default_rng(15), 5)]
    table = spark.createDataFrame([(*r, "x") for r in rows * 2], SCHEMA)
    got = vector_codes.compress(table)[0].collect()
    assert len(got) == 10 and {r["error"] for r in got} == {0}
    assert vector_codes.compress(table.where("vec_id < 0"))[0].count() == 0


def test_whole_table_as_published(spark, odd_dir):
    held = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    rows = [r for r in held if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    want, books = by_hand(rows)
    digest, by_label = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest(), {}
    for _, label, _, error in want:
        by_label[label] = by_label.get(label, 0) + error
    got = {tuple(r) for r in vector_codes.vector_codes_job(spark, odd_dir).collect()}
    assert got == {(i, code, error, by_label[label], digest) for i, label, code, error in want}
