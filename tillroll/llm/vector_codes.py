"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The codebooks are fitted to all vectors by rounds of nearest-entry assignment.  For each
block of vectors and each part position a metric tree is built once, from the middle out:
anchors gather the points nearest to them, and the balls around them are split further
down and merged upwards.  A ball knows the sum and number of its points.  In a round the
candidate entries of a ball are handed down to its halves and shrink there, and as soon as
one is left, the ball's sum is added to it without looking at a single point.

Everything is counted in whole numbers, so results don't depend on how the rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import texts

#: Steps to the unit: a component x counts as floor(SCALE * x).
SCALE = 4096
#: Components of this size or more can't be coded; squares of smaller ones add up in 64 bits.
TOO_LARGE = 1 << 15
#: Vectors that share their trees.
BLOCK = 4096
#: Points of a ball that isn't split further.
LEAF = 128


def node_type(width: int) -> np.dtype:
    """A ball: its points in tree order, its halves (-1: none), its reach, and the sum of its points."""
    return np.dtype([("start", "<i4"), ("end", "<i4"), ("left", "<i4"), ("right", "<i4"), ("radius", "<f8"),
                     ("center", "<f8", (width,)), ("total", "<i8", (width,))])


def anchored(points: np.ndarray) -> np.ndarray:
    """The anchor that each point is nearest to, of about as many anchors as points in a group.

    Each new anchor is the point farthest from its own.  Only points that lie farther
    from their anchor than half way to the new one can change over.
    """
    anchors, owner = [0], np.zeros(len(points), np.int64)
    away = np.sqrt(((points - points[0]) ** 2).sum(1))
    for new in range(1, int(len(points) ** 0.5) + 1):
        far = int(away.argmax())
        if away[far] == 0:
            break
        half = np.sqrt(((points[anchors] - points[far]) ** 2).sum(1)) / 2
        near = np.flatnonzero(away > half[owner])
        reach = np.sqrt(((points[near] - points[far]) ** 2).sum(1))
        closer = reach < away[near]
        owner[near[closer]], away[near[closer]] = new, reach[closer]
        anchors.append(far)
    return owner


class Tree:
    """Balls over the points of one part position; ``order`` lists the points ball by ball."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points.astype(float)
        self.balls: list[list] = []  # left, right, rows, total, count, center, radius
        root = self._grow(np.arange(len(points)))
        self.nodes = np.zeros(len(self.balls), node_type(points.shape[1]))
        order, at, todo = [], 0, [(root, False)]
        while todo:
            k, done = todo.pop()
            left, right, rows, total, count, center, radius = self.balls[k]
            if done:
                self.nodes[k] = (self.nodes[left]["start"], at, left, right, radius, center, total)
            elif rows is None:
                todo += [(k, True), (right, False), (left, False)]
            else:
                order.append(rows)
                self.nodes[k] = (at, at + count, -1, -1, radius, center, total)
                at += count
        self.order = np.concatenate(order)
        self.root = root

    def _add(self, left: int, right: int, rows, total, count: int, center, radius: float) -> int:
        self.balls.append([left, right, rows, total, count, center, radius])
        return len(self.balls) - 1

    def _grow(self, rows: np.ndarray) -> int:
        points = self.points[rows]
        owner = anchored(points) if len(rows) > LEAF else np.zeros(len(rows), np.int64)
        if not owner.any():
            total = points.sum(0)
            center = total / len(rows)
            radius = float(np.sqrt(((points - center) ** 2).sum(1)).max())
            return self._add(-1, -1, rows, total, len(rows), center, radius)
        return self._merge([self._grow(rows[owner == k]) for k in np.unique(owner)])

    def _merge(self, tops: list[int]) -> int:
        """Joins balls pair by pair, always those that fit into the smallest ball."""
        total, count, center, radius = map(np.array, list(zip(*(self.balls[t] for t in tops)))[3:])

        def reach(i):
            """Centres of balls i and each other one, apart, and the radius around both."""
            apart = np.sqrt(((center - center[i]) ** 2).sum(-1))
            both = count + count[i]
            return np.maximum(apart * count[i] / both + radius, apart * count / both + radius[i])

        joined = np.array([reach(i) for i in range(len(tops))])
        np.fill_diagonal(joined, np.inf)
        for _ in range(len(tops) - 1):
            i, j = divmod(int(joined.argmin()), len(tops))
            radius[i], total[i], count[i] = joined[i, j], total[i] + total[j], count[i] + count[j]
            center[i] = total[i] / count[i]
            tops[i] = self._add(tops[i], tops[j], None, total[i].copy(), int(count[i]), center[i].copy(), float(radius[i]))
            joined[j] = joined[:, j] = np.inf
            new = np.where(np.isinf(joined[i]), np.inf, reach(i))
            joined[i] = joined[:, i] = new
        return tops[i]


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def assigned(nodes: np.ndarray, root: int, points: np.ndarray, entries: np.ndarray):
    """Balls with the one entry nearest to all of their points, and the other points with theirs.

    ``points`` are in tree order.  Ties go to the lower entry.
    """
    first = np.zeros(len(entries), bool)
    first[np.unique(entries, axis=0, return_index=True)[1]] = True  # an equal later entry never wins
    exact = float if max(np.abs(points).max(), np.abs(entries).max()) < 1 << 21 else np.int64
    places = entries.astype(float)
    norms = (places**2).sum(1)
    apart = np.sqrt(((places[:, None] - places) ** 2).sum(-1))
    balls, owners, rows, nearest = [], [], [], []
    front, candidates = np.array([root]), first[None]
    while len(front):
        held = nodes[front]
        score = np.where(candidates, norms - 2 * held["center"] @ places.T, np.inf)
        best = score.argmin(1)
        lead = score - score[np.arange(len(front)), best][:, None]
        slack = 1e-9 * (norms.max() + (held["center"] ** 2).sum(1) + 1)
        candidates = lead <= 2 * held["radius"][:, None] * apart[best] + slack[:, None]
        settled = candidates.sum(1) == 1
        balls.append(front[settled])
        owners.append(best[settled])
        leaf = ~settled & (held["left"] < 0)
        if leaf.any():
            starts, ends = held["start"][leaf].astype(np.int64), held["end"][leaf].astype(np.int64)
            at = spans(starts, ends)
            some = points[at].astype(exact)
            entry = entries.astype(exact)
            score = (entry**2).sum(1) - 2 * some @ entry.T
            score[~np.repeat(candidates[leaf], ends - starts, axis=0)] = np.iinfo(np.int64).max
            rows.append(at)
            nearest.append(score.argmin(1))
        inner = ~settled & ~leaf
        front = np.concatenate([held["left"][inner], held["right"][inner]])
        candidates = np.concatenate([candidates[inner]] * 2)
    none = [np.zeros(0, np.int64)]
    return tuple(np.concatenate(found or none) for found in (balls, owners, rows, nearest))


def blocks(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """The vectors in blocks, with a metric tree for each part position."""
    label = vectors.schema["label"].dataType
    tree = T._parse_datatype_string("array<struct<points binary, place binary, nodes binary, root int>>")
    held = pa.list_(pa.struct([*((k, pa.binary()) for k in ("points", "place", "nodes")), ("root", pa.int32())]))
    schema = T.StructType([T.StructField("vec_id", T.ArrayType(vectors.schema["vec_id"].dataType)),
                           T.StructField("label", T.ArrayType(label)), T.StructField("trees", tree)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BLOCK):
                batch = whole.slice(at, BLOCK)
                values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)
                points, trees = np.floor(values * SCALE).astype(np.int64).reshape(len(batch), parts, width), []
                for part in range(parts):
                    built = Tree(points[:, part])
                    trees.append({"points": points[built.order, part].astype("<i4").tobytes(),
                                  "place": built.order.astype("<i4").tobytes(),
                                  "nodes": built.nodes.tobytes(), "root": built.root})
                once = pa.array([0, len(batch)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(once, pa.concat_arrays([batch.column(c)])) for c in ("vec_id", "label")),
                     pa.array([trees], held)], names=schema.names)

    return vectors.select("vec_id", "label", "embedding").mapInArrow(run, schema)


def _trees(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, list]]:
    """Each block of a batch with its trees: nodes, root, points in tree order, and their rows."""
    for i, trees in enumerate(batch.column("trees")):
        yield i, [(np.frombuffer(t["nodes"], node_type(width)), t["root"],
                   np.frombuffer(t["points"], "<i4").reshape(-1, width).astype(np.int64),
                   np.frombuffer(t["place"], "<i4")) for t in trees.as_py()]


def refined(stored: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, component) after one round over all blocks."""
    parts, size, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, size, width + 1), np.int64)  # the last column counts
        for batch in batches:
            for _, trees in _trees(batch.select(["trees"]), width):
                for part, (nodes, root, points, _) in enumerate(trees):
                    balls, owners, rows, nearest = assigned(nodes, root, points, books[part])
                    np.add.at(sums[part, :, :width], owners, nodes["total"][balls])
                    np.add.at(sums[part, :, width], owners, (nodes["end"] - nodes["start"])[balls])
                    np.add.at(sums[part, :, :width], nearest, points[rows])
                    np.add.at(sums[part, :, width], nearest, 1)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], names=["cell", "value"])

    totals = np.zeros(parts * size * (width + 1), np.int64)
    found = stored.select("trees").mapInArrow(run, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value"))
    for row in found.collect():  # as many rows as the codebooks have numbers
        totals[row["cell"]] = row["value"]
    totals = totals.reshape(parts, size, width + 1)
    count = totals[:, :, width:]
    return np.where(count > 0, totals[:, :, :width] // np.maximum(count, 1), books)


def coded(stored: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector."""
    parts, _, width = books.shape
    schema = T.StructType([T.StructField(c, stored.schema[c].dataType.elementType) for c in ("vec_id", "label")]
                          + [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in _trees(batch, width):
                codes = np.zeros((len(trees[0][2]), parts), np.uint8)
                error = np.zeros(len(codes), np.int64)
                for part, (nodes, root, points, place) in enumerate(trees):
                    balls, owners, rows, nearest = assigned(nodes, root, points, books[part])
                    code = np.zeros(len(points), np.int64)
                    starts, ends = nodes["start"][balls].astype(np.int64), nodes["end"][balls].astype(np.int64)
                    code[spans(starts, ends)] = np.repeat(owners, ends - starts)
                    code[rows] = nearest
                    codes[place, part] = code
                    error[place] += ((points - books[part][code]) ** 2).sum(1)
                digits = codes.tobytes().hex()
                written = [digits[k:k + 2 * parts] for k in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id")[i].values, batch.column("label")[i].values, pa.array(written), pa.array(error)],
                    names=schema.names)

    return stored.mapInArrow(run, schema)


def compress(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks.

    Codebooks start as the parts of the ``size`` vectors with the smallest ids (at most 256).
    Left out are null vectors, those with a null, non-finite or too large component, and
    those whose length isn't that of the first vector left, or no multiple of ``parts``.
    Repeated rows are coded each.  Without vectors there are no codebooks and no rows.
    """
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE))
    whole = (vectors.select("vec_id", "embedding", "label")
             .where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0) & fit))
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(size).collect()
    dims = len(first[0]["embedding"]) if first else parts
    start = [r["embedding"] for r in first if len(r["embedding"]) == dims]
    books = np.floor(np.array(start, float).reshape(-1, parts, dims // parts) * SCALE).astype(np.int64).transpose(1, 0, 2)
    stored = texts.stored(blocks(whole.where(F.size("embedding") == dims), parts, dims // parts), "vector-trees")
    for _ in range(rounds if first else 0):
        books = refined(stored, books)
    return coded(stored, books), books


def vector_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code and error of every vector, the error of all vectors with its label, and a digest of the codebooks."""
    codes, books = compress(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    codes = texts.stored(codes, "vector-codes")
    by_label = texts.stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "vector-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, codes["label"].eqNullSafe(by_label["label"]))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
