"""The filter audit against applying every order of filters, document by document."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from tests.llm.conftest import ODD
from tillroll.llm import filter_audit


def by_hand(docs, labels):
    """Rows of the audit for documents (id, text, part) and labels {id: (quality, toxic)}."""
    first, parts = {}, {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < i}
        quality, toxic = labels.get(i, (0, 0))
        parts.setdefault(part or "", []).append((fails, quality == 1, toxic == 1))
    rows = []
    for part, held in parts.items():
        removed_in_all, found = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = held
            for step, k in enumerate(order):
                removed, left = [d for d in left if d[0][k]], [d for d in left if not d[0][k]]
                removed_in_all[k] += len(removed)
                found.append((k, part, "".join(order), step + 1, len(left), len(removed),
                              sum(d[0][k] for d in held) - len(removed), sum(d[0][k] and sum(d[0].values()) == 1 for d in held),
                              sum(d[1] for d in removed), sum(d[2] for d in removed)))
        rows += [(*row, removed_in_all[k]) for k, *row in found]
    return sorted(rows)


def test_audit_equals_every_order_by_hand(make, spark):
    rng = random.Random(12)
    kinds = [lambda: " ".join(str(rng.random()) for _ in range(rng.randint(90, 120))), lambda: "same words " * 60,
             lambda: "SHOUT " * 3 + str(rng.random()), lambda: "a # b", lambda: rng.choice(["copy", "other copy"])]
    texts = [*ODD, *(rng.choice(kinds)() + rng.choice(["", "", " | $"]) for _ in range(150))]
    langs = [rng.choice(["en", "en", "en", "", None, "de"]) for _ in texts]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, len(texts) + 20, 2)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1), (1, None, None)],
                                  "doc_id long, quality int, toxic int")
    got = filter_audit.audit(make(texts, langs), table)
    assert sorted(map(tuple, got.collect())) == by_hand([*zip(range(len(texts)), texts, langs)], labels)


def test_rows_that_share_an_id_are_one_document(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "b #", "y"), (None, "c", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 1)], "doc_id long, quality int, toxic int")
    got = {r["filter_order"]: r for r in filter_audit.audit(docs, labels).where("step = 1").collect()}
    assert {r["part"] for r in got.values()} == {"y"}
    assert (got["ABCDE"]["removed"], got["ABCDE"]["good_lost"], got["ABCDE"]["toxic_lost"]) == (1, 1, 1)
    assert (got["DABCE"]["removed"], got["EABCD"]["removed"]) == (1, 0)


@pytest.mark.parametrize("seed", range(30))
def test_merge_counts_every_combination(seed):
    rng = random.Random(seed)
    lists = [sorted(rng.sample(range(60), rng.choice([0, 1, 5, 40]))) for _ in range(rng.randint(1, 5))]
    want = [0] * 2 ** len(lists)
    for i in set().union(*lists):
        want[sum(1 << k for k, ids in enumerate(lists) if i in ids)] += 1
    assert filter_audit.overlaps(lists) == want


def test_no_documents_give_no_rows(make, spark):
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(make(["x"]).where("doc_id < 0"), labels).count() == 0


def test_whole_corpus_as_published(spark, odd_dir):
    docs = [(r["doc_id"], r["text"], r["lang"]) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect()}
    assert sorted(map(tuple, filter_audit.filter_audit_job(spark, odd_dir).collect())) == by_hand(docs, labels)
