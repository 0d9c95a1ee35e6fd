"""Removal of passages that occur more than once in a corpus.

A string of ``length`` bytes is repeated if its suffix meets an equal one in
the sorted order of all suffixes.  Sorting every suffix of a large corpus would
move hundreds of bytes for each byte of text, so suffixes are sampled: every
window of that length is represented by the block of ``BLOCK`` bytes in it
whose hash is least, and equal windows choose equal blocks.  Runs of sorted
suffixes are exchanged and merged twice:

1. for each block, the block itself and the whole stretch of windows that chose
   it.  A stretch found elsewhere is repeated as a whole; one whose block occurs
   nowhere else is not repeated at all.
2. every single window of the stretches in between, at the edges of copies, and
   of one copy of each whole stretch that shares its block with such a stretch.

Suffixes travel as strings of fingerprints (96 bits) in place of the bytes they
stand for, front-coded against their predecessor.  Each partition of texts is
one run, so a passage that fills a third of the corpus is one entry in each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import texts

#: Bytes of the blocks that represent windows; windows must be longer.
BLOCK = 100

Run = tuple[np.ndarray, np.ndarray]  # first and second character of each suffix, sorted


def stretches(data: np.ndarray, at: np.ndarray, blocks: np.ndarray, length: int):
    """Block, first and last start of the windows that share a least block."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    count, width = len(data) - length + 1, length - BLOCK + 1
    low = np.uint64((1 << len(data).bit_length()) - 1)
    key = np.full(-(-len(blocks) // width) * width, ~np.uint64(0))
    key[:len(blocks)] = (blocks & ~low) | np.arange(len(blocks), dtype=np.uint64)
    rows = key.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    least = (np.minimum(behind[:count], ahead[width - 1:width - 1 + count]) & low).astype(np.int64)
    whole = np.zeros(len(data) + 1, np.int32)
    np.add.at(whole, np.maximum(at[1:] - length + 1, at[:-1]), 1)
    np.add.at(whole, at[1:], -1)
    starts = np.flatnonzero(np.cumsum(whole[:count]) == 0)
    least = least[starts]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(least) != 0) | (np.diff(starts) != 1)])[:len(starts)])
    return least[new], starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(starts) else starts


class Piece:
    """Suffix fingerprints of some documents."""

    def __init__(self, documents: list[bytes], length: int) -> None:
        self.data = np.frombuffer(b"".join(documents), np.uint8)
        self.at = np.cumsum([0, *map(len, documents)])
        self.length = length
        self.hashes = texts.SpanHash(self.data), texts.SpanHash(self.data, 1)
        blocks = self.hashes[0].rolling(BLOCK) if len(self.data) >= BLOCK else np.zeros(0, np.uint64)
        self.block, self.first, self.last = stretches(self.data, self.at, blocks, length)

    def _strings(self, start: np.ndarray, end: np.ndarray, salt: np.ndarray | int) -> Run:
        one, two = (h(start, end) for h in self.hashes)
        return texts.mixed(one + np.uint64(salt) if np.isscalar(salt) else one + salt), two >> np.uint64(32)

    def whole(self) -> tuple[Run, Run]:
        """Strings for each stretch's block, and for the stretch around it."""
        offset = (self.block - self.first + 1).astype(np.uint64)
        return (self._strings(self.block, self.block + BLOCK, 0),
                self._strings(self.first, self.last + self.length, offset))

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, Run]:
        """Starts and strings of every window of the chosen stretches."""
        sizes = (self.last - self.first + 1)[chosen]
        starts = np.repeat(self.first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return starts, self._strings(starts, starts + self.length, 0)


def front_coded(run: Run) -> tuple[bytes, bytes, bytes]:
    """A sorted run without the leading bytes that a string shares with the one before."""
    signs = run[0].astype(">u8").view(np.uint8).reshape(-1, 8)
    same = np.zeros(signs.shape, bool)
    same[1:] = np.logical_and.accumulate(signs[1:] == signs[:-1], 1)
    return same.sum(1).astype(np.uint8).tobytes(), signs[~same].tobytes(), run[1].astype(np.uint32).tobytes()


def decoded(coded: tuple[bytes, bytes, bytes]) -> Run:
    shared = np.frombuffer(coded[0], np.uint8)
    own = np.arange(8) >= shared[:, None]
    signs = np.zeros(own.shape, np.uint8)
    signs[own] = np.frombuffer(coded[1], np.uint8)
    source = np.maximum.accumulate(np.where(own, np.arange(len(own))[:, None], 0), 0)
    signs = np.take_along_axis(signs, source, 0)
    return signs.view(">u8").ravel().astype(np.uint64), np.frombuffer(coded[2], np.uint32)


def merge(runs: list[Run]) -> Iterator[tuple[int, int, int]]:
    """Run, index and common prefix with its predecessor of all strings in order.

    A loser tree holds the runs' next strings with the length of the prefix
    that each shares with the last string put out.  Of two strings the one
    that shares more comes first; only equal lengths make it compare
    characters, from there on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    strings = [list(zip(a.tolist(), b.tolist())) for a, b in runs] + [[]] * (size - len(runs))
    index, shared = [0] * size, [0] * size
    head = [s[0] if s else None for s in strings]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        x, y = head[a], head[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        known = shared[a]
        while known < 2 and x[known] == y[known]:
            known += 1
        if known == 2 or x[known] < y[known]:
            shared[b] = known
            return a, b
        shared[a] = known
        return b, a

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while (last := head[best]) is not None:
        yield best, index[best], shared[best]
        index[best] += 1
        own = strings[best]
        if index[best] < len(own):
            head[best] = new = own[index[best]]
            shared[best] = 0 if new[0] != last[0] else 1 if new[1] != last[1] else 2
        else:
            head[best] = None
        node = (size + best) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


def compare(runs: list[Run]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """What each run's strings have in common with other runs, by their first characters.

    Three sets per run: strings that an earlier run has too, strings that only
    later runs have too, and first characters that go on differently elsewhere.
    """
    heads = np.sort(np.concatenate([r[0] for r in runs]))
    twice = np.unique(heads[1:][heads[1:] == heads[:-1]])
    # A string whose first character is unique has nothing in common; the rest are merged.
    kept = [tuple(c[_within(r[0], twice)] for c in r) for r in runs]
    found = [np.zeros(len(r[0]), np.uint8) for r in kept]
    alike: list[tuple[int, int]] = []
    branched = False

    def close() -> None:
        if branched:
            for run, i in alike:
                found[run][i] |= 4

    before = (0, 0)
    for run, i, shared in merge(kept):
        if shared == 0:
            close()
            alike, branched = [], False
        elif shared == 1:
            branched = True
        else:
            found[run][i] |= 1
            if not found[before[0]][before[1]] & 1:
                found[before[0]][before[1]] |= 2
        before = run, i
        alike.append(before)
    close()
    return [tuple(r[0][f & bit > 0] for bit in (1, 2, 4)) for r, f in zip(kept, found)]


def _within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _exchange(strings: RDD, parts: int) -> RDD:
    """For every partition of texts: what it carried over, and what ``compare`` found.

    ``strings`` holds (partition, what it carries over, run of distinct strings).
    """
    def out(found):
        for part, carried, (one, two) in found:
            yield part, (part, carried, None)
            ends = np.searchsorted(one, np.array([(k << 64) // parts for k in range(1, parts)], np.uint64))
            for k, (a, b) in enumerate(zip([0, *ends], [*ends, len(one)])):
                if b > a:
                    yield k, (part, None, front_coded((one[a:b], two[a:b])))

    def back(found):
        slices = []
        for _, (part, carried, coded) in found:
            if coded is None:
                yield part, (carried, None)
            else:
                slices.append((part, decoded(coded)))
        if slices:
            for (part, _), sets in zip(slices, compare([r for _, r in slices])):
                if any(map(len, sets)):
                    yield part, (None, sets)

    return strings.mapPartitions(out).partitionBy(parts, int).mapPartitions(back).partitionBy(parts, int)


def _zipped(source: RDD, found: RDD) -> RDD:
    """``source`` with what was found beside it; further partitions of ``found`` are empty."""
    more = found.getNumPartitions() - source.getNumPartitions()
    if more > 0:
        source = source.union(source.context.parallelize([], more))
    return source.zip(found.mapPartitions(_beside, True))


def _beside(found):
    """One element for each document of the partition; the first holds all that was found."""
    carried, sets = (0,), []
    for _, (own, some) in found:
        if some is None:
            carried = own
        else:
            sets.append(some)
    for i in range(carried[0]):
        yield (carried, [_union(*s) for s in zip(*sets)] or [_union()] * 3) if i == 0 else None


def _union(*sets: np.ndarray) -> np.ndarray:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]))


def _distinct(runs: list[Run]) -> tuple[Run, np.ndarray]:
    """All strings of some runs once, sorted, and the first characters of those that came twice."""
    one, two = (np.concatenate([np.zeros(0, np.uint64), *(r[k] for r in runs)]) for k in (0, 1))
    order = np.lexsort((two, one))
    one, two = one[order], two[order]
    same = np.append(False, (one[1:] == one[:-1]) & (two[1:] == two[:-1]))[:len(one)]
    return (one[~same], two[~same]), np.unique(one[same])


def _pieces(rows: Iterator, length: int) -> Iterator[tuple[list, Piece]]:
    held, size = [], 0
    for row in rows:
        data = (row[1] or "").encode()
        held.append((row[0], data))
        size += len(data)
        if size >= texts.PIECE_BYTES:
            yield [i for i, _ in held], Piece([d for _, d in held], length)
            held, size = [], 0
    if held:
        yield [i for i, _ in held], Piece([d for _, d in held], length)


def _paired(pairs: Iterator):
    """What came with a partition's first document, and all its documents."""
    first = next(pairs, None)
    if first is None:
        return None, iter(())

    def rows():
        yield first[0]
        for row, _ in pairs:
            yield row

    return first[1], rows()


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every document without the bytes that lie in a repeated string of ``length`` bytes.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept`` (the remaining bytes) in binary form, since a cut may part
    a character.  Strings repeat wherever they start twice, in one document or
    two, overlapping or not, but never across documents.  A null text is empty.
    """
    if not BLOCK < length <= 1000:  # what rolling hashes are safe for
        raise ValueError(f"length must be over {BLOCK} and at most 1000")
    # What was found is zipped to the texts, which are read three times.  From
    # written files they come in the same order each time, whatever is lost.
    source = texts.stored(docs.select("doc_id", docs["text"].cast("string").alias("text")), "suffixes").rdd.map(tuple)
    parts = source.getNumPartitions()
    schema = docs.select("doc_id").schema
    for field in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(field, "long")
    schema = schema.add("kept", "binary")
    if not parts:
        return docs.sparkSession.createDataFrame([], schema)

    def sample(part, rows):
        documents, blocks, around = 0, [], []
        for ids, piece in _pieces(rows, length):
            documents += len(ids)
            block, stretch = piece.whole()
            blocks.append((block[0], stretch[0] >> np.uint64(32) | np.uint64(1)))
            around.append(stretch)
        (one, two), _ = _distinct(blocks)
        # A block that goes on in several ways here is sent once, with 0 for all of them.
        new = np.append(True, one[1:] != one[:-1])[:len(one)]
        several = np.unique(one[~new])
        two = np.where(_within(one, several), np.uint64(0), two)
        strings, twice = _distinct(around)
        run, _ = _distinct([(one[new], two[new]), strings])
        yield part, (documents, twice, several), run

    def known(found) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Repeated stretches, those to be taught from here, and blocks that go on in several ways."""
        (_, twice, several), (earlier, later, branched) = found
        own = _union(later, twice[~_within(twice, earlier)])
        return _union(earlier, own), own, _union(several, branched)

    def edges(part, pairs):
        found, rows = _paired(pairs)
        if found is None:
            yield part, (0,), (_union(), _union())
            return
        whole, own, several = known(found)
        documents, runs = 0, []
        for ids, piece in _pieces(rows, length):
            documents += len(ids)
            block, stretch = (r[0] for r in piece.whole())
            taught = ~_within(stretch, whole) | _within(stretch, own)
            runs.append(piece.windows(_within(block, several) & taught)[1])
        run, twice = _distinct(runs)
        yield part, (documents, whole, several, twice), run

    def cut(pairs):
        found, rows = _paired(pairs)
        if found is None:
            return
        (_, whole, several, twice), (earlier, later, _) = found
        repeated = _union(twice, earlier, later)
        for ids, piece in _pieces(rows, length):
            block, stretch = (r[0] for r in piece.whole())
            stretch = _within(stretch, whole)
            starts, (window, _) = piece.windows(_within(block, several) & ~stretch)
            starts = starts[_within(window, repeated)]
            change = np.zeros(len(piece.data) + 1, np.int32)
            np.add.at(change, np.concatenate([piece.first[stretch], starts]), 1)
            np.add.at(change, np.concatenate([piece.last[stretch], starts]) + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            for i, a, b in zip(ids, piece.at, piece.at[1:]):
                lost = gone[a:b]
                spans = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
                yield i, int(b - a), int(lost.sum()), spans, bytearray(piece.data[a:b][~lost])

    first = _exchange(source.mapPartitionsWithIndex(sample), parts)
    second = _exchange(_zipped(source, first).mapPartitionsWithIndex(edges), parts)
    return docs.sparkSession.createDataFrame(_zipped(source, second).mapPartitions(cut), schema, verifySchema=False)


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document of the corpus without repeated passages."""
    return remove_repeats(texts.documents(spark, source_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
