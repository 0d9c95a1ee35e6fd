"""Small document tables that the tests build, odd rows included."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, label string, fingerprint string"


@pytest.fixture(scope="session", autouse=True)
def _worker_path():
    """Python workers import the library from the tested checkout."""
    here = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [here, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def make(spark, _worker_path):
    """Documents from texts; the last columns clash with names that operators add."""
    def build(texts, langs=None, sources=None):
        langs, sources = langs or [None] * len(texts), sources or [None] * len(texts)
        rows = [(i, t, langs[i], sources[i], 0.1, "x", None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)
    return build


ODD = [None, "", " \n\t ", "é", "a" * 30_000, "word " * 20_000, "...", "Ünïcode gap\x1c\u0000", "x\n\nx\n"]
