"""Groups of linked rows, and scratch tables, on rows made for the case."""

from __future__ import annotations

import os
import random

from tillroll.operators.components import connected
from tillroll.session import Scratch


def roots_by_hand(links: list[tuple[int, int]]) -> dict[int, int]:
    root = {n: n for link in links for n in link}
    while True:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return {n: r for n, r in root.items() if n != r}


def test_connected_groups(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(500, i) for i in range(501, 700)] + [(7, 650)]
    loose = [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(180)]
    links = chain + hub + loose + [(-4, 3), (3, -4), (9, 9)]
    rng.shuffle(links)
    got = connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["root"] for r in got} == roots_by_hand(links) and len(got) == len(roots_by_hand(links))
    assert connected(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_scratch_keeps_only_the_latest_table(spark):
    scratch = Scratch(spark, "scratch-test")
    first = scratch.store(spark.range(3), "state")
    old, = first.inputFiles()[:1]
    second = scratch.store(first.union(first), "state")
    assert second.count() == 6
    assert not os.path.exists(old.removeprefix("file://"))
