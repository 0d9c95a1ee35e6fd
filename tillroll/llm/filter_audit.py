"""What each of several filters removes, in every order they could be applied in.

Every filter has sorted posting lists of the ids that fail it, cut into ranges of
documents of one part of the corpus.  A galloping merge of a range's lists tells how
many ids stand in exactly which lists.  These sizes add up over ranges, and every union
or difference of lists, and so every order of filters, is a sum of them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import texts

#: The filters; a document fails one for few words (A), few different words (B), many
#: capitals (C), signs of markup (D), or a text that a smaller id has too (E).
FILTERS = "ABCDE"
#: Lists kept beside the filters' own: good and toxic documents.
MARKS = ("good", "toxic")

_CAPITALS = bytes(range(65, 91))
_SIGNS = b"#$%&*|"


def failures(text: pa.Array) -> list[pa.Array]:
    """Bits of the filters A to D that each text fails (null: empty)."""
    found, text = [], text.fill_null("")
    for data, length in zip(text.cast(pa.binary()).to_pylist(), pc.utf8_length(text).to_pylist()):
        words = data.split()
        n = len(words)
        capitals = len(data) - len(data.translate(None, _CAPITALS))
        found.append((n < 100) | (100 * len(set(words)) < 80 * n) << 1
                     | (100 * capitals > 10 * length) << 2
                     | (len(data.translate(None, _SIGNS)) < len(data)) << 3)
    return [pa.array(found, pa.int32())]


def failing(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """``doc_id``, ``part`` and ``bits``: the filters that a document fails, then its marks.

    Rows that share an id are one document, which fails what any of them fails and lies
    in the greatest of their parts; rows without an id are left out.
    """
    named = docs.where("doc_id is not null").select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), "text")
    measured = texts.stored(texts.with_columns(named, failures, "bits int", ["doc_id", "part", "digest"]), "filter-audit")
    copied = texts.stored(measured.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                          .where("first < last").select("digest", "first"), "filter-audit-copies")
    none = F.lit(None).cast("string").alias("part")
    copies = (measured.join(copied, "digest").where("doc_id > first")
              .select("doc_id", none, F.lit(1 << FILTERS.index("E")).alias("bits")))
    marks = labels.select("doc_id", none, (
        F.when(F.col("quality") == 1, 1 << len(FILTERS)).otherwise(0)
        + F.when(F.col("toxic") == 1, 2 << len(FILTERS)).otherwise(0)).alias("bits"))
    return (measured.select("doc_id", "part", "bits").union(copies).union(marks)
            .groupBy("doc_id").agg(F.max("part").alias("part"), F.bit_or("bits").alias("bits")).where("part is not null"))


def posting_lists(found: DataFrame) -> DataFrame:
    """Sorted ids of each list for every range of documents of a part.

    A range is one Arrow batch at most.  Ranges follow the ids' order, so the largest
    part is spread over many of them.
    """
    lists = [*FILTERS, *MARKS]
    schema = "part string, first_id long, n_docs long, " + ", ".join(f"{k} array<long>" for k in lists)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column("part").dictionary_encode().indices.to_numpy()
            ids, bits = batch.column("doc_id").to_numpy(), batch.column("bits").to_numpy()
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(ids)]):
                failing_ids = [ids[a:b][bits[a:b] >> k & 1 == 1] for k in range(len(lists))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("part").slice(a, 1), pa.array(ids[a:a + 1]), pa.array([int(b - a)]),
                     *(pa.array([held], pa.list_(pa.int64())) for held in failing_ids)],
                    names=["part", "first_id", "n_docs", *lists])

    ordered = found.select("part", F.col("doc_id").cast("long"), "bits").repartitionByRange("part", "doc_id")
    return ordered.sortWithinPartitions("part", "doc_id").mapInArrow(run, schema)


def gallop(ids: Sequence[int], at: int, limit: int) -> int:
    """The first place after ``at`` that reaches ``limit``, found in steps that double."""
    step = 1
    while at + step < len(ids) and ids[at + step] < limit:
        at, step = at + step, 2 * step
    return bisect_left(ids, limit, at + 1, min(at + step, len(ids)))


def overlaps(lists: Sequence[Sequence[int]]) -> list[int]:
    """How many ids stand in exactly the lists that an index's bits name.

    A merge of sorted lists without repeats.  What a single list holds before the next
    id of another is counted at once.
    """
    sizes, at = [0] * (1 << len(lists)), [0] * len(lists)
    heads = {k: ids[0] for k, ids in enumerate(lists) if len(ids)}
    while heads:
        least = min(heads.values())
        holders = [k for k, head in heads.items() if head == least]
        others = [head for head in heads.values() if head > least]
        if len(holders) == 1:
            k, = holders
            to = gallop(lists[k], at[k], min(others)) if others else len(lists[k])
            sizes[1 << k] += to - at[k]
            at[k] = to
        else:
            sizes[sum(1 << k for k in holders)] += 1
            for k in holders:
                at[k] += 1
        for k in holders:
            if at[k] < len(lists[k]):
                heads[k] = lists[k][at[k]]
            else:
                del heads[k]
    return sizes


def region_sizes(lists: DataFrame) -> DataFrame:
    """``part``, ``region`` and ``n``: how many ids stand in exactly the lists of the region's bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                held = [batch.column(k)[i].values.to_numpy() for k in range(2, batch.num_columns)]
                sizes = overlaps([ids.tolist() for ids in held])
                sizes[0] = batch.column("n_docs")[i].as_py() - sum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("part")[i].as_py()] * len(sizes), pa.string()),
                     pa.array(range(len(sizes)), pa.int32()), pa.array(sizes, pa.int64())], names=["part", "region", "n"])

    columns = [c for c in lists.columns if c != "first_id"]
    return (lists.select(columns).mapInArrow(run, "part string, region int, n long")
            .where("n > 0").groupBy("part", "region").agg(F.sum("n").alias("n")))


def orders(regions: DataFrame) -> DataFrame:
    """What every filter removes in every order, from the region sizes of each part.

    One row for each part, order and step, with the documents ``kept`` after the step and
    ``removed`` by it, those ``redundant`` (failing the filter, but gone before), its
    ``unique_fails`` (failing no other filter), the good and toxic ones removed, and
    ``shapley``, what the filter removes over all orders together.
    """
    n, every = len(FILTERS), [*permutations(range(len(FILTERS)))]
    region = np.arange(1 << (n + len(MARKS)))
    steps, columns = [], {k: [] for k in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")}
    for order in every:
        before = np.zeros(len(region), bool)
        for step, k in enumerate(order):
            fails = region >> k & 1 == 1
            removed = fails & ~before
            for name, chosen in (("removed", removed), ("redundant", fails & before), ("kept", ~(before | fails)),
                                 ("unique_fails", region & (1 << n) - 1 == 1 << k),
                                 ("good_lost", removed & (region >> n & 1 == 1)),
                                 ("toxic_lost", removed & (region >> n + 1 & 1 == 1))):
                columns[name].append(chosen)
            before |= fails
            steps.append(("".join(FILTERS[i] for i in order), step + 1, k))
    names, numbers, which = zip(*steps)
    sums, which = {k: np.array(v, np.int64) for k, v in columns.items()}, np.array(which)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(batch.column("part").to_pylist(), batch.column("sizes").to_pylist()):
                size = np.zeros(len(region), np.int64)
                for r in found:
                    size[r["region"]] = r["n"]
                counts = {k: m @ size for k, m in sums.items()}
                total = np.zeros(n, np.int64)
                np.add.at(total, which, counts["removed"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(names), pa.string()), pa.array(names), pa.array(numbers, pa.int32()),
                     *map(pa.array, counts.values()), pa.array(total[which])],
                    names=["part", "filter_order", "step", *counts, "shapley"])

    return (regions.groupBy("part").agg(F.collect_list(F.struct("region", "n")).alias("sizes"))  # 128 at most
            .mapInArrow(run, "part string, filter_order string, step int, "
                             + ", ".join(f"{k} long" for k in [*sums, "shapley"])))


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """The table of ``orders`` for each value of ``part`` (null: the empty string).

    Null texts are empty ones.  A corpus without documents has no parts and gives no rows.
    """
    lists = texts.stored(posting_lists(failing(docs, labels, part)), "filter-audit-lists")
    return orders(region_sizes(lists))


def filter_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five filters over the whole corpus, per language."""
    return audit(texts.documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))
