"""Near-duplicate groups from 64-bit SimHash fingerprints.

Two fingerprints that differ in at most ``distance`` bits must agree closely in
at least one part of their bits.  Correlated bits go into the same part, and
each part gets its own tolerance, chosen so that the expected work is least
(the general pigeonhole principle: tolerances plus one add up to distance plus
one).  Fingerprints that agree in a part within its tolerance meet in a bucket
and are compared in full.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import texts
from tillroll.operators.components import connected

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Fingerprints that one task compares with each other; fuller buckets are split.
BUCKET = 1000
#: Buckets of up to so many members are compared side by side.
SMALL = 64
#: Moving a fingerprint to a bucket costs as much as so many comparisons.
ENTRY_COST = 100
#: Fingerprints from which the parts and tolerances are planned.
PLANNED_ON = 4000


def fingerprints(text: pa.Array, words: int = 4) -> list[pa.Array]:
    """SimHash of each text over shingles of ``words`` lower-cased words.

    A shorter text is one shingle; a text without words (or null) gives 0.
    """
    digest, out = xxhash.xxh64_intdigest, np.zeros(len(text), np.int64)
    data, at = texts.raw(text)
    data = data.tobytes()
    for i in range(len(text)):
        found = data[at[i]:at[i + 1]].translate(_LOWER).split()
        if not found:
            continue
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
        n = max(len(found) - words + 1, 1)
        line = b" ".join(found)
        starts = np.append(0, ends[:-1] + 1)[:n].tolist()
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[-n:].tolist())], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits = np.concatenate([np.add.reduce(bits[k:k + 255], dtype=np.uint8)[None].astype(np.int64)
                                   for k in range(0, n, 255)]).sum(0)
        out[i] = np.packbits(set_bits * 2 > n, bitorder="little").view("<i8")[0]
    return [pa.array(out)]


def bit_parts(sample: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bits dealt into ``parts`` groups, correlated ones together."""
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(float)
    bits -= bits.sum(0) / max(len(bits), 1)
    spread = np.sqrt((bits**2).sum(0)) + 1e-9
    together = np.abs(bits.T @ bits / spread / spread[:, None])
    left, groups = set(range(64)), []
    for k in range(parts):
        group = [max(left, key=lambda b: (together[b, list(left)].sum(), -b))]
        left -= set(group)
        while len(group) < 64 // parts + (k < 64 % parts):
            group.append(max(left, key=lambda b: (together[b, group].mean(), -b)))
            left.remove(group[-1])
        groups.append(group)
    return groups


def bucket_masks(sample: np.ndarray, total: float, distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` agree under one of them.

    For every number of parts, dynamic programming over the parts gives each
    the tolerance that keeps expected buckets and comparisons lowest for
    ``total`` fingerprints; the cheapest plan wins.  The result is exact for
    any sample, which only steers the cost.
    """
    one, two = np.array_split(sample, 2)
    apart = one[:1000, None] ^ two[None, :1000]
    best: tuple[float, list[int]] = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = bit_parts(sample, parts)
        plans = {0: (0.0, [])}
        for group in groups:
            mask = sum(1 << b for b in group)
            near = np.bitwise_count(apart & np.uint64(mask))
            cost = [0.0]
            for t in range(distance + 1):
                alike = ((near <= t).sum() + 1) / (near.size + 1) if near.size else 0.0
                cost.append(ENTRY_COST * total * comb(len(group), t) + total**2 / 2 * alike)
            new: dict[int, tuple[float, list[int]]] = {}
            for used, (spent, chosen) in plans.items():
                for t, c in enumerate(cost[:distance + 2 - used]):
                    new[used + t] = min(new.get(used + t, (np.inf, [])), (spent + c, [*chosen, t]))
            plans = new
        spent, chosen = plans[distance + 1]
        if spent < best[0]:
            full = (1 << 64) - 1
            best = spent, [sum(1 << b for b in set(g) - set(free)) & full
                           for g, t in zip(groups, chosen) if t for free in combinations(g, t - 1)]
    return best[1]


def spanning_links(prints: np.ndarray, ids: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all members of a bucket that are connected within it, and no others."""
    links = []
    while len(prints) > 1:
        queue, prints, ids = [(prints[0], ids[0])], prints[1:], ids[1:]
        while queue and len(prints):
            value, i = queue.pop()
            near = np.bitwise_count(prints ^ value) <= distance
            if near.any():
                links.append((np.full(near.sum(), i), ids[near]))
                queue += zip(prints[near], ids[near])
                prints, ids = prints[~near], ids[~near]
    return links


def close_pairs(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect what is connected at ``distance`` or fewer bits.

    ``distinct`` has each ``fingerprint`` once with an ``id``.
    """
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(PLANNED_ON).select("fingerprint").toPandas()
    masks = bucket_masks(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), max(total, 1), distance)
    signed = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])
    keyed = (distinct.select("fingerprint", "id", F.posexplode(signed).alias("part", "mask"))
             .select("part", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint", "id"))
    crowded = keyed.groupBy("part", "key").count().where("count > 1")
    cells = F.ceil(F.col("count") / BUCKET).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("cells")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    buckets = (keyed.join(crowded, ["part", "key"]).withColumn("cells", cells).withColumn("own", own)
               .withColumn("other", other)
               .groupBy("part", "key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
               .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("id").alias("ids"))
               .where(F.size("ids") > 1).select("prints", "ids"))

    def compare(batches):
        for batch in batches:
            prints = batch.column(0).flatten().to_numpy().view(np.uint64)
            ids = batch.column(1).flatten().to_numpy()
            ends = np.cumsum(batch.column(0).value_lengths().to_numpy())
            left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(ids))
            small = np.repeat(np.diff(ends, prepend=0) <= SMALL, np.diff(ends, prepend=0))
            found = []
            for step in range(1, SMALL):
                at = np.flatnonzero(small & (left > step))
                at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
                found.append((ids[at], ids[at + step]))
            for start, end in zip(np.append(0, ends[:-1]), ends):
                if end - start > SMALL:
                    found += spanning_links(prints[start:end], ids[start:end], distance)
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return buckets.mapInArrow(compare, "a long, b long")


def group_near_copies(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest id that links lead to, the
    document's own included.  Texts without words share fingerprint 0 and so
    one group.  Links of copies are never expanded: work is done on distinct
    fingerprints.
    """
    marked = texts.stored(
        texts.with_columns(docs.select("doc_id", "text"), lambda t: fingerprints(t, words),
                           "fingerprint long", ["doc_id"]), "simhash")
    distinct = texts.stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash-distinct")
    roots = connected(close_pairs(distinct, distance), "simhash-links")
    groups = (distinct.join(roots, distinct["id"] == roots["node"], "left")
              .select("fingerprint", F.coalesce("root", "id").alias("component_id")))
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    found = group_near_copies(texts.documents(spark, source_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
