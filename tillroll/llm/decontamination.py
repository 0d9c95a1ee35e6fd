"""Documents that contain benchmark items.

The items are indexed; every passage of every document is a query.  An item's
BM25 weights add up to one, so a passage's score is the share of the item's
weight that it holds.  Postings lie in blocks with their largest weight, which
lets the search (block-max WAND) skip items that cannot reach the threshold.
What it finds counts only if the words stand in the item's order: the shingles
of question and answer must be found in the document.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import texts

#: Words of the items in one index, which is sent to all executors; more items make
#: more indexes, each searched with all documents.  Weights count over all items.
INDEX_WORDS = 1 << 20
#: Postings that share a largest weight.
BLOCK = 16
#: An item's postings of terms in more than this share of all items only add to
#: scores; they don't make it a candidate, unless its rarer terms weigh too little
#: to be sure of finding it.
COMMON = 0.1

K1, B = 1.2, 0.75

FOUND = "item_id long, bm25 double, question_overlap double, answer_overlap double, overlap double"


#: Scripts that leave no gaps between words: each of their characters is a word.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF),
            (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For every character whether it is a gap (0), part of a word (1) or a word by itself (2)."""
    kinds = np.array([chr(i).isalnum() or unicodedata.category(chr(i))[0] == "M" for i in range(0x110000)], np.uint8)
    for first, last in UNSPACED:
        kinds[first:last + 1] *= 2
    return kinds


def word_hashes(text: pa.Array):
    """Hash and row of every word; case and punctuation don't count."""
    data, at = texts.raw(pc.utf8_lower(text))
    if not len(data) or data.max() < 128:
        start, end, row = texts.words(data, at, texts.PUNCTUATION)
        return texts.SpanHash(data)(start, end), row
    head = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _kinds()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    size = np.diff(head, append=len(data))
    inside = np.repeat(kind > 0, size)
    breaks = np.ones(len(data) + 1, bool)
    breaks[1:-1] = ~inside[:-1] | ~inside[1:]
    breaks[at] = True
    alone = kind == 2
    breaks[head[alone]] = breaks[(head + size)[alone]] = True
    start, end = np.flatnonzero(inside & breaks[:-1]), np.flatnonzero(inside & breaks[1:]) + 1
    return texts.SpanHash(data)(start, end), np.searchsorted(at, start, "right") - 1


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        total = texts.mixed(total + words[k:k + len(total)] + np.uint64(k + 1))
    return total


@dataclass
class Item:
    ids: list[int]
    """All items with these words."""
    words: np.ndarray
    answer_at: int
    """The first word of the answer."""


class Rarity:
    """In how many of all items each term stands, and their mean length."""

    def __init__(self, items: list[Item]) -> None:
        self.n, self.mean = len(items), max(float(np.mean([len(x.words) for x in items])), 1.0)
        self.terms, self.count = np.unique(np.concatenate([np.unique(x.words) for x in items]), return_counts=True)

    def of(self, terms: np.ndarray) -> np.ndarray:
        return self.count[np.searchsorted(self.terms, terms)]


class Index:
    """Inverted index of benchmark items with BM25 weights."""

    def __init__(self, items: list[Item], threshold: float, every: Rarity) -> None:
        self.threshold = threshold
        self.items = items
        n = len(self.items)
        size = np.array([len(x.words) for x in self.items])
        self.width = int(size.max(initial=1))
        item = np.repeat(np.arange(n), size)
        self.terms, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x.words for x in self.items)]),
                                     return_inverse=True)
        pair, times = np.unique(term * n + item, return_counts=True)
        term, self.item = pair // max(n, 1), pair % max(n, 1)
        self.count = np.bincount(term, minlength=len(self.terms))
        self.start = np.append(0, np.cumsum(self.count))
        known = every.of(self.terms)
        rarity = np.log1p((every.n - known + 0.5) / (known + 0.5))[term]
        length = K1 * (1 - B + B * size / every.mean)
        weight = rarity * times * (K1 + 1) / (times + length[self.item])
        self.weight = weight / np.bincount(self.item, weight, n)[self.item]
        self.blocks = [[(int(self.item[min(b + BLOCK, e) - 1]), float(self.weight[b:min(b + BLOCK, e)].max()))
                        for b in range(s, e, BLOCK)] for s, e in zip(self.start, self.start[1:])]
        self.most = np.array([max(m for _, m in b) for b in self.blocks])
        # The postings that make candidates: of rare terms, and of an item's rarest
        # ones until the others weigh less than half the threshold.
        order = np.lexsort((-known[term], self.item))
        held = np.cumsum(self.weight[order])
        before = np.append(0, held)[np.searchsorted(self.item[order], self.item[order])]
        makes = known[term] <= max(COMMON * every.n, 1)
        makes[order] |= held - before >= threshold / 2
        self.rest = np.bincount(self.item, self.weight * ~makes, n)
        self.makes = np.flatnonzero(makes)
        self.made = np.bincount(term[makes], minlength=len(self.terms))
        self.first = np.cumsum(self.made) - self.made
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.terms & np.uint64((1 << 20) - 1)] = True

    def term(self, words: np.ndarray) -> np.ndarray:
        """The term number of each word, or -1."""
        out = np.full(len(words), -1)
        at = np.flatnonzero(self.seen[words & np.uint64((1 << 20) - 1)])
        found = np.minimum(np.searchsorted(self.terms, words[at]), len(self.terms) - 1)
        good = self.terms[found] == words[at]
        out[at[good]] = found[good]
        return out

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All items whose score for these distinct terms reaches the threshold (block-max WAND)."""
        item, weight, found = self.item, self.weight, []
        # Each list: its next item, next posting, end, first posting, term.
        lists = sorted([int(item[self.start[t]]), int(self.start[t]), int(self.start[t + 1]), int(self.start[t]), int(t)]
                       for t in terms)
        while lists:
            bound, pivot = 0.0, -1
            for k, x in enumerate(lists):
                bound += self.most[x[4]]
                if bound >= self.threshold:
                    pivot = k
                    break
            if pivot < 0:
                break
            target = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == target:
                pivot += 1
            bound, beyond = 0.0, lists[pivot + 1][0] if pivot + 1 < len(lists) else len(self.items)
            for x in lists[:pivot + 1]:
                b = (x[1] - x[3]) // BLOCK
                blocks = self.blocks[x[4]]
                while b < len(blocks) and blocks[b][0] < target:
                    b += 1
                if b < len(blocks):
                    bound += blocks[b][1]
                    beyond = min(beyond, blocks[b][0] + 1)
            if bound >= self.threshold:
                beyond = target + 1
                score = 0.0
            for x in lists[:pivot + 1]:
                at = x[1] + int(np.searchsorted(item[x[1]:x[2]], target))
                if bound >= self.threshold and at < x[2] and item[at] == target:
                    score += float(weight[at])
                x[1] = at + int(np.searchsorted(item[at:x[2]], beyond))
                x[0] = int(item[x[1]]) if x[1] < x[2] else -1
            if bound >= self.threshold and score >= self.threshold:
                found.append((target, score))
            lists = sorted(x for x in lists if x[0] >= 0)
        return found

    def passages(self, term: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Row and distinct terms of the passages in which some item could reach the threshold.

        A passage is two neighbouring stretches of the longest item's length,
        so that each item lies within one.
        """
        if not len(row) or not self.items:
            return
        first = np.searchsorted(row, row)
        stretch = np.arange(len(row)) - first
        stretch //= self.width
        new = np.append(True, (np.diff(row) != 0) | (np.diff(stretch) != 0))
        number = np.cumsum(new) - 1
        begin = np.append(np.flatnonzero(new), len(row))
        follows = stretch[begin[:-1]] > 0
        use = np.flatnonzero((term >= 0) & (self.made[term] > 0))
        place = number[use]
        back = follows[place]
        # Each term counts once in a passage, so this is the exact score but for the other postings.
        pair = np.sort(np.concatenate([place, place[back] - 1]) * len(self.terms)
                       + np.concatenate([term[use], term[use[back]]]))
        pair = pair[np.append(True, np.diff(pair) != 0)[:len(pair)]]
        place, held = pair // len(self.terms), pair % len(self.terms)
        count = self.made[held]
        posting = self.makes[np.repeat(self.first[held] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        key, weight = np.repeat(place, count) * len(self.items) + self.item[posting], self.weight[posting]
        order = np.argsort(key)
        key, weight = key[order], weight[order]
        cut = np.flatnonzero(np.append(True, np.diff(key) != 0)[:len(key)])
        if not len(cut):
            return
        total = np.add.reduceat(weight, cut) + self.rest[key[cut] % len(self.items)]
        for p in np.unique(key[cut][total >= self.threshold - 1e-9] // len(self.items)):
            end = begin[p + 2] if p + 1 < len(follows) and follows[p + 1] else begin[p + 1]
            terms = np.unique(term[begin[p]:end])
            yield int(row[begin[p]]), terms[terms >= 0]

    def overlap(self, item: Item, words: np.ndarray, size: int) -> tuple[float, float, float]:
        """Shares of the question's, the answer's and all shingles that a document has."""
        size = min(size, len(item.words))
        held = np.isin(shingles(item.words, size), shingles(words, size))
        answer = np.arange(len(held)) + size > item.answer_at
        share = lambda part: float(part.mean()) if len(part) else 1.0
        return share(held[~answer]), share(held[answer]), share(held)


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text parted before its last line, or else its last sentence."""
    text = text.rstrip()
    cut = text.rfind("\n") + 1 or max(text.rfind(s, 0, -1) + 2 for s in (". ", "? ", "! "))
    return (text[:cut], text[cut:]) if cut > 1 else (text, "")


def distinct_items(items: DataFrame) -> list[Item]:
    """The words of all items, each distinct text once.  A benchmark doesn't grow with the corpus."""
    distinct: dict[tuple[bytes, int], Item] = {}
    for row in items.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        words, part = word_hashes(pa.array(question_and_answer(row["text"]), pa.string()))
        if len(words):
            answer_at = int((part == 0).sum())
            distinct.setdefault((words.tobytes(), answer_at), Item([], words, answer_at)).ids.append(row["item_id"])
    return list(distinct.values())


def indexes(items: DataFrame, threshold: float) -> Iterator[Index]:
    """Indexes of at most ``INDEX_WORDS`` words each (one item at least).

    Weights are those of one index over all items, so it doesn't matter which share one.
    """
    distinct = distinct_items(items)
    if not distinct:
        return
    every, held, size = Rarity(distinct), [], 0
    for item in distinct:
        if held and size + len(item.words) > INDEX_WORDS:
            yield Index(held, threshold, every)
            held, size = [], 0
        held.append(item)
        size += len(item.words)
    yield Index(held, threshold, every)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, words: int = 5,
               overlap: float = 0.8, part: float = 0.1) -> DataFrame:
    """A row for every document and benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, the best passage's ``bm25`` share, and
    which shares of the question's, the answer's and all shingles of ``words``
    words the document has; the last is ``overlap`` or more.  The question's and
    the answer's are ``part`` or more each, so a long question without its short
    answer is no leak; one changed word alters ``words`` shingles, hence the low
    value.  Null or empty texts contain nothing; empty items are nowhere.
    """
    schema = docs.select("doc_id").schema
    for field in FOUND.split(", "):
        schema = schema.add(*field.split())
    found = None
    for index in indexes(items, threshold):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches, shared=shared):
            index = shared.value
            for batch in batches:
                for start, end in texts.pieces(batch.column(1)):
                    hashes, row = word_hashes(batch.column(1)[start:end])
                    best: dict[tuple[int, int], float] = {}
                    for r, terms in index.passages(index.term(hashes), row):
                        for item, score in index.search(terms):
                            best[r, item] = max(score, best.get((r, item), 0.0))
                    rows = []
                    for (r, i), score in best.items():
                        own = hashes[np.searchsorted(row, r):np.searchsorted(row, r, "right")]
                        shares = index.overlap(index.items[i], own, words)
                        if shares[2] >= overlap and min(shares[:2]) >= part:
                            doc = batch.column(0)[start + r].as_py()
                            rows += [(doc, item, score, *shares) for item in index.items[i].ids]
                    columns = list(zip(*rows)) or [()] * len(schema)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], batch.schema.field(0).type), pa.array(columns[1], pa.int64()),
                         *(pa.array(c, pa.float64()) for c in columns[2:])], names=schema.names)

        leaks = docs.select("doc_id", docs["text"].cast("string")).mapInArrow(search, schema)
        found = leaks if found is None else found.union(leaks)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document of the corpus contains."""
    return find_leaks(texts.documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
