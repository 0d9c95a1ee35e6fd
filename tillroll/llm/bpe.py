"""Byte-pair encoding and decoding with a given vocabulary.

A word's adjacent pairs are the leaves of a segment tree that keeps the lowest
(rank, position) at its root.  The root therefore always names the leftmost
merge of lowest rank, and a merge changes three leaves, so even a word of a
hundred thousand letters takes n log n steps.  Nodes have many children, so
that the tree of a usual word is a root and its leaves.  Words repeat, so each task
keeps the ids of those it has met.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import texts

#: Words whose ids a task keeps; once that many are new, those not seen since the last time go.
KNOWN_WORDS = 200_000
#: Children of a node of the segment tree.
FAN = 16
#: Token ids that are turned into text at a time.
DECODED_AT_ONCE = 1 << 20

# What Python's split() takes for white space and Unicode doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_CHUNK = re.compile(rf"(?:[{_SEPARATORS}]|\S)+")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


LETTERS = _byte_letters()


def merged(symbols: list[int], ranks: dict[tuple[int, int], int], results: list[int]) -> list[int]:
    """Symbols after all merges, always the leftmost pair of lowest rank first.

    ``ranks`` has the rank of every pair that merges, ``results`` what each rank makes.
    """
    n, none, rank = len(symbols), len(results), ranks.get
    last = none * n
    leaves = [rank(pair, none) * n + i for i, pair in enumerate(zip(symbols, symbols[1:]))] + [last]
    tree = [leaves]
    while len(tree[-1]) > FAN:
        tree.append([min(tree[-1][i:i + FAN]) for i in range(0, len(tree[-1]), FAN)])
    top, above = tree[-1], list(zip(tree, tree[1:]))
    symbols = [*symbols, -1]
    after, before = list(range(1, n + 1)), list(range(-1, n))
    while (least := min(top)) < last:
        made, i = divmod(least, n)
        h, j = before[i], after[i]
        k = after[i] = after[j]
        before[k] = i
        new = symbols[i] = results[made]
        symbols[j] = -1
        leaves[j] = last
        leaves[i] = rank((new, symbols[k]), none) * n + i
        if h >= 0:
            leaves[h] = rank((symbols[h], new), none) * n + h
        changed = (max(h, 0), i, j)
        for below, level in above:
            changed = {at // FAN for at in changed}
            for at in changed:
                level[at] = min(below[at * FAN:at * FAN + FAN])
    return [s for s in symbols if s >= 0]


class Memory(dict):
    """Results of a function of a string, kept for the strings met lately."""

    def __init__(self, make: Callable[[str], bytes], size: int = KNOWN_WORDS) -> None:
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.make(text)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[text] = found
        return found


class Codec:
    """Encodes and decodes with a lower-casing, word-end byte-level BPE vocabulary.

    ``spec`` is the parsed JSON of such a tokenizer: text is composed (NFC) and
    lower-cased, white space is dropped, the file's pattern splits words, and a
    word's last symbol carries the word-end suffix.  The file's special tokens
    are recognised in the text.
    """

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        self.ids = model["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.ranks = {(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(model["merges"])}
        self.results = [vocabulary[a + b] for a, b in model["merges"]]
        self.bytes = [vocabulary[c] for c in LETTERS]
        self.last_bytes = [vocabulary[c + suffix] for c in LETTERS]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.chunks, self.words = Memory(self._chunk), Memory(self._word)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("chunks", "words")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = state
        self.chunks, self.words = Memory(self._chunk), Memory(self._word)

    def _word(self, word: str) -> bytes:
        """Ids of one word, packed as 32-bit numbers."""
        data = word.encode()
        symbols = [self.bytes[b] for b in data]
        symbols[-1] = self.last_bytes[data[-1]]
        return array("i", merged(symbols, self.ranks, self.results)).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Packed ids of a run of text without white space."""
        text = chunk.lower() if chunk.isascii() else "".join(
            [c.lower() for c in unicodedata.normalize("NFC", chunk)])
        return b"".join([self.words[word] for word in self.split(text)])

    def packed(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
            return b"".join(np.int32(self.ids[p]).tobytes() if i % 2 else self.packed(p)
                            for i, p in enumerate(parts))
        odd = any(c in text for c in _SEPARATORS)
        chunks = _CHUNK.findall(text) if odd else text.split()
        return b"".join([self.chunks[c] for c in chunks])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(text), np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        return self.decoded(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def decoded(self, ids: pa.ListArray) -> pa.Array:
        """Tokens of each list joined by spaces, as the vocabulary has no decoder."""
        if not hasattr(self, "names"):
            names = [""] * (max(self.ids.values()) + 1)
            for name, i in self.ids.items():
                names[i] = name
            self.names = pa.array(names)
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.names.take(ids.flatten())), " ")


def load(path: str) -> Codec:
    """The codec of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return Codec(json.load(file))


def encode(docs: DataFrame, codec: Codec, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole ``text`` (null: none)."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)  # a vocabulary doesn't grow with the data

    def ids(text: pa.Array) -> list[pa.Array]:
        packed = [shared.value.packed(t or "") for t in text.to_pylist()]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                         pa.array(np.frombuffer(b"".join(packed), np.int32)))]

    return texts.with_columns(docs, ids, "ids array<int>", keep)


def decode(encoded: DataFrame, codec: Codec) -> DataFrame:
    """``encoded`` with its column ``ids`` replaced by the text ``decoded`` (null: empty)."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec)
    kept = [c for c in encoded.columns if c not in ("ids", "decoded")]
    schema = encoded.select(*kept).schema.add("decoded", "string")

    def run(batches):
        for batch in batches:
            ids = batch.column(batch.num_columns - 1)
            step = max(1, DECODED_AT_ONCE * len(ids) // max(len(ids.flatten()), 1))
            for at in range(0, len(ids), step):
                part = batch.slice(at, step)
                text = shared.value.decoded(part.column(part.num_columns - 1)).fill_null("")
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], text], names=schema.names)

    return encoded.select(*kept, F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(run, schema)


def encoding_job(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text read back from them."""
    codec = load(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = encode(texts.documents(spark, source_dir), codec, ["doc_id"]).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return decode(encoded, codec).select("doc_id", "n_tokens", "ids_sha256",
                                         F.sha2("decoded", 256).alias("decoded_sha256"))
