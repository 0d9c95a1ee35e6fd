"""Language identification by cross-parsing entropy.

For every language a suffix automaton holds all substrings of some labelled
text.  A document is cut greedily into the longest phrases that occur there;
text in the same language needs fewer phrases.  The automata are read as
tables, so that many documents advance by a letter at a time together.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import texts

UNDETERMINED = "und"
#: Letters of a stretch that is parsed beside others.
STRETCH = 512


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def letters(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points with every gap between words as one 0; row boundaries."""
    data, at = texts.raw(pc.utf8_lower(text))
    point = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    first = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=first[1:])
    at = first[at]
    letter = _letters()[point]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    begin = at[:-1][at[:-1] < at[1:]]
    keep[begin] = letter[begin]
    moved = np.append(0, np.cumsum(keep))
    return np.where(letter, point, 0)[keep], moved[at]


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        state = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = state
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[state] = copy
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
        last = state
    return steps


class Parser:
    """Counts the phrases that texts need in each language's automaton."""

    def __init__(self, samples: tuple[tuple[str, str], ...]) -> None:
        self.languages = [name for name, _ in samples]
        read = [letters(pa.array([text]))[0] for _, text in samples]
        alphabet = np.unique(np.concatenate([np.zeros(1, np.uint32), *read]))
        # Letters that no sample has share the code after the last known one.
        self.code = np.full(0x110000, len(alphabet), np.uint8 if len(alphabet) < 255 else np.uint16)
        self.code[alphabet] = np.arange(len(alphabet))
        width, tables, self.roots = len(alphabet) + 1, [], []
        self.norm = np.array([np.log2(len(r) + 2) for r in read])
        for sample in read:
            steps = suffix_automaton(self.code[sample].tolist())
            root = sum(map(len, tables))
            table = np.full((len(steps), width), -1, np.int32)
            at = np.repeat(np.arange(len(steps)), [len(s) for s in steps])
            to = np.array([q for s in steps for q in s.values()], np.int32)
            table[at, [c for s in steps for c in s]] = (to + root // width) * width
            # Without a way on, a phrase ends and the letter begins the next one.
            restart = np.where(table[0] < 0, root, table[0])
            tables.append(np.where(table < 0, ~restart, table).ravel())
            self.roots.append(root)
        self.table = np.concatenate(tables)

    def parsed(self, code: np.ndarray, start: np.ndarray, size: np.ndarray, state: np.ndarray):
        """Phrases that end in each stretch of ``code``, per language, and the states after it."""
        order = np.argsort(-size, kind="stable")
        start, size, state = start[order], size[order], state[:, order]
        ended = np.zeros(state.shape, np.int32)
        active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
        for k, n in enumerate(active):
            to = self.table[state[:, :n] + code[start[:n] + k]]
            new = to < 0
            ended[:, :n] += new
            state[:, :n] = np.where(new, ~to, to)
        back = np.argsort(order)
        return ended[:, back], state[:, back]

    def phrases(self, text: pa.Array) -> np.ndarray:
        """Phrases per text and language; 0 where a text has no letter.

        Stretches of a text are parsed side by side as if each began a phrase.  Where the
        stretch before ended in another state, the next is parsed again from there, until
        all fit; so phrases run on over the cuts.
        """
        point, at = letters(text)
        code = self.code[point]
        sizes = np.diff(at)
        count = -(-sizes // STRETCH)
        row = np.repeat(np.arange(len(sizes)), count)
        start = at[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * STRETCH
        size = np.minimum(at[row + 1] - start, STRETCH)
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(row), 1)
        ended, after, again = np.zeros(state.shape, np.int32), state.copy(), np.arange(len(row))
        while len(again):
            ended[:, again], after[:, again] = self.parsed(code, start[again], size[again], state[:, again])
            goes_on = again[again + 1 < len(row)] + 1
            goes_on = goes_on[row[goes_on] == row[goes_on - 1]]
            again = goes_on[(state[:, goes_on] != after[:, goes_on - 1]).any(0)]
            state[:, again] = after[:, again - 1]
        return np.stack([np.bincount(row, e, len(sizes)) for e in ended], 1) + (sizes > 0)[:, None]


@lru_cache(maxsize=2)
def _parser(known: tuple[tuple[str, str], ...]) -> Parser:
    """The parser of these samples, built once per Python process."""
    return Parser(known)


def samples(docs: DataFrame, learn: Column, label: str, documents: int, longest: int,
            least: int) -> tuple[tuple[str, str], ...]:
    """Labelled text per language: at most ``documents`` whole ones of up to ``longest`` characters.

    Where these hold fewer than ``least`` characters, the beginnings of longer
    documents make up for the rest, in equal parts as far as they go.
    """
    size = F.char_length("text")
    rank = F.row_number().over(Window.partitionBy("lang", "long").orderBy(F.xxhash64("doc_id"), "doc_id"))
    usable = (docs.where(learn & docs[label].isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("doc_id", docs[label].alias("lang"), (size > longest).alias("long"), size.alias("size"), "text"))
    chosen = usable.drop("text").withColumn("rank", rank).where(F.col("rank") <= documents).collect()
    held: Counter[str] = Counter()
    for r in chosen:
        held[r["lang"]] += 0 if r["long"] else r["size"]
    ids = [r["doc_id"] for r in chosen if not r["long"] or held[r["lang"]] < least]
    begun = F.regexp_replace("text", r"^\P{L}+", "")
    found: dict[str, tuple[list[str], list[str]]] = {}
    for r in (usable.where(F.col("doc_id").isin(ids)).select("doc_id", "lang", "long", F.substring(
            begun, 1, max(longest, least)).alias("text")).distinct().orderBy("doc_id").collect()):
        found.setdefault(r["lang"], ([], []))[r["long"]].append(r["text"])
    for short, more in found.values():
        room = least - sum(map(len, short))
        for left, text in zip(range(len(more), 0, -1), sorted(more, key=len)):
            if room > 0:
                short.append(text[:-(-room // left)])
                room -= len(short[-1])
    return tuple((lang, "\n".join(found[lang][0])) for lang in sorted(found))


def identify(docs: DataFrame, learn: Column, label: str = "lang", documents: int = 60, longest: int = 1500,
             least: int = 20_000, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` (0 to 1; 0.5: a tie of two languages).

    Learns from ``documents`` short labelled documents per language where
    ``learn`` holds, and from longer ones where those have fewer than ``least``
    characters.  ``und`` with score 0 stands for a null text, one without
    letters, or an absence of labelled rows.  Ties go to the first language
    by name.
    """
    known = samples(docs, learn, label, documents, longest, least)

    def predict(text: pa.Array) -> list[pa.Array]:
        if not known:
            return [pa.array([UNDETERMINED] * len(text)), pa.array(np.zeros(len(text)))]
        parser = _parser(known)
        need = parser.phrases(text) * parser.norm
        best = need.argmin(1)
        least = np.sort(need, 1)
        next_best = least[:, 1] if len(known) > 1 else np.full(len(text), np.inf)
        some = least[:, 0] > 0
        score = np.where(some, 1 - least[:, 0] / np.maximum(least[:, 0] + next_best, 1), 0.0)
        names = np.array([*parser.languages, UNDETERMINED], object)
        return [pa.array(names[np.where(some, best, -1)], pa.string()), pa.array(score)]

    return texts.with_columns(docs, predict, "lang_pred string, score double", keep)


def language_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; part 2 of 4 is held out of the learning."""
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    return (identify(texts.documents(spark, source_dir), part != 2, keep=["doc_id"])
            .select("doc_id", (part == 2).alias("held_out"), "lang_pred", "score"))
