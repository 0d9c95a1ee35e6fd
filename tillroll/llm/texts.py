"""Shared helpers for operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.session import stored

#: Text bytes that a task works on at a time; a longer text is one piece.
PIECE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw document table of a source folder."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def pieces(text: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``size`` bytes each."""
    offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1]
    start = 0
    while start < len(text):
        end = int(np.searchsorted(offsets, int(offsets[start]) + size, "right")) - 1
        end = min(max(end, start + 1), len(text))
        yield start, end
        start = end


def raw(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row begins and ends.

    A null text is an empty one.
    """
    if text.null_count:
        text = text.fill_null("")
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = text.buffers()
    at = np.frombuffer(offsets, np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0]:at[-1]], at - at[0]


def words(data: np.ndarray, at: np.ndarray, gaps: np.ndarray = SPACE):
    """Start, end and row of every maximal run of bytes outside ``gaps``."""
    inside = ~gaps[data]
    breaks = np.ones(len(data) + 1, bool)
    breaks[1:-1] = ~inside[:-1] | ~inside[1:]
    breaks[at] = True
    starts = np.flatnonzero(inside & breaks[:-1])
    ends = np.flatnonzero(inside & breaks[1:]) + 1
    return starts, ends, np.searchsorted(at, starts, "right") - 1


class SpanHash:
    """64-bit hashes of any byte spans of one buffer, from one prefix sum.

    The hash is a polynomial over random byte values, taken modulo 2**64 and
    then mixed; equal spans have equal hashes wherever they lie.  Some patterns
    of over 1,000 bytes defeat such a polynomial, so longer spans are hashed whole.
    """

    LONG = 512

    STEP = 0x9E3779B97F4A7C15
    BYTES = np.random.default_rng(20).integers(1, 2**63, (2, 256), dtype=np.uint64)
    powers = inverses = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray, lane: int = 0) -> None:
        cls, n = SpanHash, len(data) + 1
        if n > len(cls.powers):
            size = max(n, PIECE_BYTES + 1)
            for name, step in (("powers", cls.STEP), ("inverses", pow(cls.STEP, -1, 2**64))):
                table = np.full(size, step, np.uint64)
                table[0] = 1
                setattr(cls, name, np.multiply.accumulate(table))
        self.data, self.lane = data, lane
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(self.BYTES[lane][data] * cls.powers[:n - 1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = mixed((self.sums[ends] - self.sums[starts]) * SpanHash.inverses[starts])
        for i in np.flatnonzero(ends - starts > self.LONG):
            hashes[i] = xxhash.xxh3_64_intdigest(self.data[starts[i]:ends[i]], self.lane)
        return hashes

    def rolling(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length`` bytes (1,000 at most), by where they start."""
        sums = self.sums[length:] - self.sums[:-length]
        return mixed(sums * SpanHash.inverses[:len(sums)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def by_row(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many bytes of each row are flagged."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[at[1:]] - sums[at[:-1]]


def with_columns(docs: DataFrame, make: Callable[[pa.Array], list[pa.Array]], added: str,
                 keep: list[str] | None = None, column: str = "text") -> DataFrame:
    """``docs`` with columns that ``make`` derives from each piece of texts.

    ``added`` declares them; an input column of the same name gives way.
    ``keep`` names the input columns to return (all by default).  Only one
    piece of texts is held at a time, and nothing is shuffled.
    """
    new = T._parse_datatype_string(added)
    taken = {f.name.lower() for f in new.fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    schema = T.StructType([docs.schema[c] for c in kept] + new.fields)

    def run(batches):
        for batch in batches:
            text = batch.column(batch.num_columns - 1)
            for start, end in pieces(text):
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], *make(rows.column(rows.num_columns - 1))],
                    names=schema.names)

    source = docs.select(*[docs[c] for c in kept], docs[column].cast("string").alias("__text"))
    return source.mapInArrow(run, schema)
