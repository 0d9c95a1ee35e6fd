"""Personal data in texts: exact forms, and what a document says elsewhere.

Email and IP addresses, card and phone numbers are found by their form.  A
second mention often lacks it: a phone number without its country code, a card
number with a wrong digit.  A conditional random field over the words with
digits or an at sign labels those too.  Neighbouring words share potentials,
and so do equal or similar words far apart (skip chains), which makes a
document's labels agree; loopy belief propagation passes that on.  The
potentials are learned from the counts of the exact finds, piece by piece.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import texts

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0: nothing personal

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_DIGITS = re.compile("[0-9]+")

_BASE = "array<struct<kind:int,start:int,end:int>>"
_WORDS = "array<struct<start:int,end:int,label:int,shape:int,alike:long>>"
_SPAN = pa.struct([(n, pa.int32()) for n in ("kind", "start", "end")])
_ENTRY = pa.struct([*((n, pa.int32()) for n in ("start", "end", "label", "shape")), ("alike", pa.int64())])

SHAPES = 8 * 2**5


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def exact(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of everything that has the exact form, by kind, then start.

    Per kind, matches are the leftmost that don't overlap; a match that breaks
    a rule of its kind is dropped, not tried again from a later start.
    """
    found, done, last = [], 0, 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            low = max(done, last)
            start = low + len(text[low:m.start()].rstrip(_LOCAL))
            last = m.start() + 1
            if start < m.start():
                found.append((0, start, m.end()))
                done = m.end()
    if not _DIGITS.search(text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text)
              if all(len(p := x.lstrip("0")) < 4 and int(p or 0) < 256 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = "".join(_DIGITS.findall(m[0]))
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text)
                  if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15]
    return found


def entries(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Words with a digit or an at sign: place, known label, shape, and what similar ones share."""
    out = []
    marked = sorted((start, end, kind + 1) for kind, start, end in spans)
    at = 0
    for m in _WORD.finditer(text):
        word = m[0]
        while at < len(marked) and marked[at][1] <= m.start():
            at += 1
        label = marked[at][2] if at < len(marked) and marked[at][0] < m.end() else 0
        digits = "".join(_DIGITS.findall(word))
        shape = min(len(digits).bit_length(), 5) if len(digits) != 4 else 6
        for sign in (word[0] == "+", "(" in word, word.count(".") > 2, "@" in word,
                     any(c.isalpha() for c in word)):
            shape = 2 * shape + sign
        # Numbers are alike if their digits are, whatever stands around them.
        key = digits if len(digits) > 2 and "@" not in word else word.lower().strip(".,;:!?()")
        out.append((m.start(), m.end(), label, shape, hash_text(key)))
    return out


def hash_text(text: str) -> int:
    """A 63-bit hash that is the same in every process."""
    value = 1469598103934665603
    for b in text.encode():
        value = (value ^ b) * 1099511628211 % (1 << 63)
    return value


def _extract(text: pa.Array) -> list[pa.Array]:
    spans, words = [], []
    for t in text.to_pylist():
        own = exact(t) if t else []
        spans.append([dict(zip(("kind", "start", "end"), s)) for s in own])
        words.append([dict(zip(("start", "end", "label", "shape", "alike"), e)) for e in entries(t, own)] if t else [])
    return [pa.array(spans, pa.list_(_SPAN)), pa.array(words, pa.list_(_ENTRY))]


class Words:
    """The words of a batch, flattened, and the links between them."""

    def __init__(self, column: pa.ListArray) -> None:
        flat = column.flatten()
        self.start, self.end, self.label, self.shape, self.alike = (
            flat.field(i).to_numpy(zero_copy_only=False) for i in range(5))
        self.doc = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy())
        i = np.arange(max(len(self.doc) - 1, 0))
        near = (self.doc[1:] == self.doc[:-1]) & (self.start[1:] - self.end[:-1] <= 1)
        self.chain = np.stack([i[near], i[near] + 1])
        # Each word and the next alike tell how alike words agree.
        order = np.lexsort((self.start, self.alike, self.doc))
        same = (np.diff(self.alike[order]) == 0) & (np.diff(self.doc[order]) == 0)
        self.skip = np.stack([order[:-1][same], order[1:][same]]) if len(order) else self.chain
        # All alike in a document hang on one node beyond the words, however many they are.
        group = np.zeros(len(order), np.int64)
        group[order] = np.cumsum(np.append(True, ~same)[:len(order)]) - 1
        # Their shapes say the same thing, so together they count as one.
        self.weight = np.ones(len(order))
        if len(order):
            self.weight[self.label == 0] /= np.bincount(group, self.label == 0)[group[self.label == 0]]
        several = np.flatnonzero(np.bincount(group)[group] > 1) if len(order) else order
        self.shared = np.stack([several, len(order) + group[several]])


def learn(found: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Potentials of shapes, neighbours and similar words, from counts over all documents.

    Each is the logarithm of how much more often labels occur there than they
    would by themselves; the counts are a small table however many documents.
    """
    def count(batches):
        total = np.zeros(SHAPES * LABELS + 2 * LABELS**2)
        for batch in batches:
            w = Words(batch.column(0))
            pairs = [w.label[a] * LABELS + w.label[b] for a, b in (w.chain, w.skip)]
            total += np.concatenate([np.bincount(w.shape * LABELS + w.label, w.weight, SHAPES * LABELS),
                                     *(np.bincount(p, minlength=LABELS**2) for p in pairs)])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    total = np.zeros(SHAPES * LABELS + 2 * LABELS**2)
    for at, n in found.select("words").mapInArrow(count, "at long, n double").groupBy("at").agg(F.sum("n")).collect():
        total[at] += n
    shapes, chain, skip = np.split(total, [SHAPES * LABELS, SHAPES * LABELS + LABELS**2])
    shapes = shapes.reshape(SHAPES, LABELS) + 0.5

    def together(pairs: np.ndarray) -> np.ndarray:
        pairs = pairs.reshape(LABELS, LABELS)
        pairs = (pairs + pairs.T) / 2
        alone = (pairs.sum(1) + 0.5) / (pairs.sum() + 0.5 * LABELS)
        chance = np.outer(alone, alone)  # one more pair, dealt by chance, leaves no count at 0
        return np.log((pairs + chance) / (pairs.sum() + 1) / chance)

    return np.log(shapes / shapes.sum(1, keepdims=True)), together(chain), together(skip)


def beliefs(words: Words, potentials: tuple[np.ndarray, np.ndarray, np.ndarray], change: float = 1e-3,
            rounds: int = 1000) -> np.ndarray:
    """Probability of each label for each word.

    Messages pass until none changes by ``change``; fields in which they never settle end
    after ``rounds``.
    """
    shapes, chain, skip = potentials
    n = len(words.doc)
    own = np.zeros((2 * n, LABELS))  # the second half: what like words share
    own[:n] = shapes[words.shape] * words.weight[:, None]
    known = np.flatnonzero(words.label > 0)
    own[known] = -50.0
    own[known, words.label[known]] = 0.0
    (a, b), n_chain = np.concatenate([words.chain, words.shared], 1), words.chain.shape[1]
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    pair = np.where((np.arange(len(a)) < n_chain)[:, None, None], chain, skip)
    pair = np.concatenate([pair, pair])
    back = np.roll(np.arange(len(source)), len(a))
    message = np.zeros((len(source), LABELS))
    for _ in range(rounds if len(a) else 0):
        total = own.copy()
        np.add.at(total, target, message)
        sent = (total[source] - message[back])[:, :, None] + pair
        top = sent.max(1)
        new = top + np.log(np.exp(sent - top[:, None]).sum(1))
        step = 0.5 * (new - new.max(1, keepdims=True) - message)
        message += step
        if np.abs(step).max() < change:
            break
    total = own
    np.add.at(total, target, message)
    total = total[:n]
    total = np.exp(total - total.max(1, keepdims=True))
    return total / total.sum(1, keepdims=True)


def find_personal_data(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` spans (kind, start, end) of every document.

    ``base`` has the exact forms.  ``added`` has words outside them that the
    random field gives a kind with a probability of ``least`` or more.  A null
    or empty text has neither.  Offsets count code points.
    """
    found = texts.stored(texts.with_columns(docs.select("doc_id", "text"), _extract,
                                            f"base {_BASE}, words {_WORDS}", ["doc_id"]), "personal-data")
    potentials = learn(found)

    def label(batches):
        for batch in batches:
            words = Words(batch.column(2))
            added = [[] for _ in range(len(batch))]
            if len(words.doc):
                chance = beliefs(words, potentials)
                best = np.where(words.label > 0, 0, chance.argmax(1))
                for i in np.flatnonzero((best > 0) & (chance.max(1) >= least)):
                    added[words.doc[i]].append({"kind": int(best[i]) - 1, "start": int(words.start[i]),
                                                "end": int(words.end[i])})
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(added, pa.list_(_SPAN))],
                                             names=["doc_id", "base", "added"])

    return found.mapInArrow(label, found.select("doc_id", "base").schema.add("added", found.schema["base"].dataType))


def personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document of the corpus."""
    found = find_personal_data(texts.documents(spark, source_dir))
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long").alias(f"n_{KINDS[i]}")
    return found.select("doc_id", *[count(i) for i in range(len(KINDS))],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))
