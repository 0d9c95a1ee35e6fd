"""A learned quality score for documents.

Shape statistics of a text (no vocabulary) are mapped to random Fourier
features, whose inner products approximate a Gaussian kernel.  Ridge
regression on them needs only sums over rows, so each partition adds up its
part of the normal equations.  An isotonic curve, fitted on labelled rows that
the regression has not seen, turns raw scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import texts

_CLASSES = 10
_CLASS = np.zeros(256, np.int64)
for _b in range(256):
    _c = chr(_b)
    _CLASS[_b] = (0 if _b >= 128 else 1 if _c.islower() else 2 if _c.isupper() else 3 if _c.isdigit()
                  else 4 if _c == "\n" else 5 if _b in (9, 11, 12, 13, 32) else 6 if _c in ".,;:'\"?-()"
                  else 7 if _c in "#*$%&|<>" else 8 if _c == "!" else 9)

#: Raw scores are counted in this many steps when the curve is fitted.
CURVE_STEPS = 1000


def statistics(text: pa.Array) -> list[pa.Array]:
    """Shape statistics of each text, every one defined for an empty text."""
    data, at = texts.raw(text)
    n, size = len(at) - 1, np.maximum(np.diff(at), 1)
    byte_row = np.repeat(np.arange(n), np.diff(at))
    shares = np.bincount(byte_row * _CLASSES + _CLASS[data], minlength=n * _CLASSES)
    shares = shares.reshape(n, _CLASSES) / size[:, None]
    starts, ends, row = texts.words(data, at)
    count = np.bincount(row, minlength=n)
    some = np.maximum(count, 1)
    length = ends - starts
    mean = np.bincount(row, length, n) / some
    spread = np.sqrt(np.maximum(np.bincount(row, length**2.0, n) / some - mean**2, 0))
    key = texts.SpanHash(data)(starts, ends) + row.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    _, first = np.unique(key, return_index=True)
    new = np.bincount(row[first], minlength=n) / some
    # A long text repeats more words than a short one; compare at equal length.
    table = np.column_stack([np.sqrt(shares), np.log1p(count) / 3, mean / 5, spread / 5, new,
                             new * np.log1p(count) / 3])
    return [pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1]).cast(pa.list_(pa.float64()))]


@dataclass
class Model:
    """Scores statistics; ``curve`` maps raw scores to probabilities."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, table: np.ndarray) -> np.ndarray:
        z = np.cos((table - self.centre) / self.scale @ self.directions + self.phases)
        return np.column_stack([z * np.sqrt(2 / z.shape[1]), np.ones(len(z))])

    def raw(self, table: np.ndarray) -> np.ndarray:
        return np.clip(self.features(table) @ self.weights, 0, 1)

    def score(self, table: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(table), *self.curve)


def isotonic(x: np.ndarray, positive: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising curve closest to the share of positives along ``x`` (pooled neighbours)."""
    blocks: list[list[float]] = []
    for centre, hits, n in zip(x, positive, total):
        blocks.append([centre * n, hits, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    table = np.array(blocks)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def _table(batch: pa.RecordBatch, column: str = "statistics") -> np.ndarray:
    values = batch.column(batch.schema.get_field_index(column))
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def fit(labelled: DataFrame, features: int = 256, width: float = 4.0, ridge: float = 1e-3,
        seed: int = 7) -> Model | None:
    """A model from rows with ``doc_id``, ``statistics`` and ``label`` (0 or 1).

    A fifth of the rows, chosen by key, is set aside for the curve.  Returns
    ``None`` if there is no labelled row.
    """
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    first = labelled.first()
    if first is None:
        return None
    n = len(first["statistics"])
    moments = labelled.agg(*[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(n)]).first()
    rng = np.random.default_rng(seed)
    model = Model(np.array(moments[:n]), np.maximum(np.array(moments[n:]), 1e-6),
                  rng.normal(0, 1 / width, (n, features)), rng.uniform(0, 2 * np.pi, features),
                  np.zeros(features + 1), (np.array([0.0, 1.0]), np.array([0.0, 1.0])))

    def sums(batches):
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            z = model.features(_table(batch))
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy().astype(float)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    parts = labelled.where(~aside).select("statistics", "label").mapInArrow(sums, "sums binary")
    total = parts.rdd.map(lambda r: np.frombuffer(r[0])).treeAggregate(
        np.zeros((features + 1) * (features + 2)), np.add, np.add).reshape(features + 1, -1)
    rows = max(total[-1, -2], 1.0)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * rows * np.eye(features + 1) / features, total[:, -1])

    def raw(batches):
        for batch in batches:
            step = np.round(model.raw(_table(batch)) * CURVE_STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column(1)], names=["step", "label"])

    held = labelled.where(aside).select("statistics", F.col("label").cast("int"))
    steps = sorted(held.mapInArrow(raw, "step int, label int").groupBy("step")
                   .agg(F.sum("label"), F.count("*")).collect())
    if steps:
        x, positive, count = np.array(steps, float).T
        model.curve = isotonic(x / CURVE_STEPS, positive, count)
    return model


def classify(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1) of every document.

    Labels are learned only where ``learn``, a condition on ``doc_id``, holds.
    A null text is scored as an empty one; rows with a null label teach
    nothing; several labels of a document count as their maximum.  Without any
    label every score is 0.5.
    """
    measured = texts.stored(
        texts.with_columns(docs.select("doc_id", "text"), statistics, "statistics array<double>", ["doc_id"]),
        "quality")
    known = (labels.where(learn & labels[label].isNotNull()).groupBy("doc_id")
             .agg(F.max(labels[label]).alias("label")))
    model = fit(texts.stored(measured.join(known, "doc_id"), "quality-labels"))

    def score(batches):
        for batch in batches:
            values = model.score(_table(batch)) if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.float64())],
                                             names=["doc_id", "score"])

    return (measured.mapInArrow(score, measured.select("doc_id").schema.add("score", "double"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def fold(parts: int) -> Column:
    """The part, of ``parts``, that a document belongs to by the CRC of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of the corpus; part 1 of 3 is held out of the learning."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    scored = classify(texts.documents(spark, source_dir), labels, fold(3) != 1)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")
