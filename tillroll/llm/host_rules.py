"""Quality rules judged for whole hosts.

Every document is measured against simple rules.  A host whose documents fail
a rule too often is rejected with all its documents, since its good-looking
pages come from the same source as its bad ones.  A host with few documents
says little by itself, so its rate is drawn towards the rate of all hosts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import texts

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

#: Rules on a document's measures; true means that the document fails.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 0 and 100 * n_repeat_words > 30 * n_words",
}
#: Rules that reject a document whatever its host.
DOCUMENT_RULES = ("short", "repetitive")


def measure(text: pa.Array) -> list[pa.Array]:
    """Word, symbol, line and repetition counts of each text (null: empty)."""
    data, at = texts.raw(text)
    starts, ends, row = texts.words(data, at)
    span = texts.SpanHash(data)
    n = len(at) - 1
    salt = np.arange(n, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)

    newline = np.flatnonzero(data == 10)
    line_from = np.sort(np.concatenate([at[:-1], newline + 1]))
    line_to = np.sort(np.concatenate([newline, at[1:]]))
    filled = np.searchsorted(starts, line_to) > np.searchsorted(starts, line_from)
    line_from, line_to = line_from[filled], line_to[filled]
    line_row = np.searchsorted(at, line_from, "right") - 1
    _, first = np.unique(span(line_from, line_to) + salt[line_row], return_index=True)
    repeats = np.bincount(line_row, minlength=n) - np.bincount(line_row[first], minlength=n)

    word = span(starts, ends)
    within = row[2:] == row[:-2]
    triple = texts.mixed(word[:-2] * np.uint64(3) + texts.mixed(word[1:-1]) * np.uint64(5)
                         + word[2:] * np.uint64(7)) + salt[row[:-2]]
    triple, at_word = triple[within], np.flatnonzero(within)
    order = np.argsort(triple)
    same = np.diff(triple[order]) == 0
    again = at_word[order[np.append(same, False) | np.insert(same, 0, False)]] if len(order) else at_word
    covered = np.zeros(len(word), bool)
    for k in range(3):
        covered[again + k] = True

    character = ~texts.SPACE[data] & ((data & 0xC0) != 0x80)
    counts = (np.bincount(row, minlength=n), texts.by_row(character, at),
              texts.by_row(_SYMBOL[data], at), repeats, np.bincount(row[covered], minlength=n))
    return [pa.array(c, pa.int64()) for c in counts]


def host_rates(measured: DataFrame, prior_weight: tuple[float, float] = (1.0, 1000.0)) -> DataFrame:
    """Failure rate of every rule per host, shrunk by an empirical beta prior.

    The prior of a rule has the mean and spread of the hosts' own rates
    (method of moments); ``prior_weight`` bounds how many documents it counts
    for.  Returns host, n_docs and one rate column per rule.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("n_docs"), *[F.count_if(F.expr(r)).alias(k) for k, r in RULES.items()])
    rate = {k: F.col(k) / F.col("n_docs") for k in RULES}
    spread = hosts.agg(*[F.struct(F.avg(v).alias("mean"), F.var_pop(v).alias("var")).alias(k)
                         for k, v in rate.items()]).first()
    shrunk = []
    for k in RULES:
        mean, var = spread[k]["mean"] or 0.0, spread[k]["var"] or 0.0
        low, high = prior_weight
        weight = min(max(mean * (1 - mean) / var - 1, low), high) if var > 0 else high
        shrunk.append(((F.col(k) + mean * weight) / (F.col("n_docs") + weight)).alias(f"{k}_rate"))
    return hosts.select("host", "n_docs", *shrunk)


def judge(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed``: the document itself breaks one of ``DOCUMENT_RULES``.
    ``kept``: it doesn't, and no shrunk failure rate of its host is above
    ``max_rate``.  Documents without a host are judged as one host; an empty
    or null text has no words and fails.  Repeated rows are judged each.
    """
    named = docs.select("doc_id", "text", F.coalesce(docs[host].cast("string"), F.lit("")).alias("host"))
    measured = texts.stored(texts.with_columns(named, measure, MEASURES, ["doc_id", "host"]), "host-rules")
    bad = F.greatest(*[F.col(f"{k}_rate") for k in RULES]) > max_rate
    # Stored before the join, so that the documents of a very large host are split over tasks.
    verdicts = texts.stored(host_rates(measured).select("host", bad.alias("host_rejected")), "host-verdicts")
    failed = F.expr(" or ".join(f"({RULES[k]})" for k in DOCUMENT_RULES))
    return (measured.join(verdicts, "host")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "host"))


def host_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts and verdict for every document of the corpus."""
    return judge(texts.documents(spark, source_dir))
