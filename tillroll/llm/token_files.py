"""Token ids as flat binary files that training jobs map into memory.

A folder holds, for each part, three files without headers: ``.ids`` (unsigned
little-endian integers, 16 bits wide if the vocabulary allows), ``.offsets`` (where
each document begins in the part, and where the last one ends) and ``.docs`` (document
ids), both 64 bits wide.  ``index.json`` lists the parts in order.  A part's first
position in the whole stream is the sum of the ids before it, so parts are written
independently and never moved.

Spark reads and writes such folders as the data source ``token_files``; a file counts
only once the whole write has committed, whichever attempts failed before.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage,
)
from tokenizers import Tokenizer

from tillroll.llm import texts
from tillroll.llm.bpe import LETTERS, Memory
from tillroll.session import run_dir

#: What stands in a ``.docs`` file for a document without an id.
NO_ID = -2**63
#: Token ids that a reading task turns into rows at a time; a longer document is one piece.
READ_AT_ONCE = 1 << 20
#: Words whose ids a task keeps.
KNOWN_WORDS = 1 << 19

# How byte-level vocabularies split text into words.
_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall
_LETTERS = dict(enumerate(LETTERS))


class WordEncoder:
    """A byte-level tokenizer of the ``tokenizers`` library that encodes each new word once."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        if tokenizer.normalizer is not None or "ByteLevel(add_prefix_space=False" not in str(tokenizer.pre_tokenizer):
            raise ValueError("only byte-level vocabularies that leave texts as they are can be used")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.words = Memory(self._word, KNOWN_WORDS)

    def __reduce__(self):
        return WordEncoder, (self.tokenizer,)

    def _word(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(_LETTERS)
        return array("i", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def packed(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit numbers."""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()
        known = self.words
        return b"".join([known[w] for w in _WORDS(text)])


def encode(docs: DataFrame, tokenizer: Tokenizer, end: int | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text (null: none), then ``end`` if given."""
    shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer))  # doesn't grow with the data
    tail = b"" if end is None else np.int32(end).tobytes()

    def ids(text: pa.Array) -> list[pa.Array]:
        packed = [shared.value.packed(t or "") + tail for t in text.to_pylist()]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                         pa.array(np.frombuffer(b"".join(packed), np.int32)))]

    return texts.with_columns(docs, ids, "ids array<int>", ["doc_id"])


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    files, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(files, fs.LocalFileSystem) else files), path


@dataclass
class Part(WriterCommitMessage, InputPartition):
    """One part of a folder; ``start`` is the number of ids in the parts before it."""

    number: int
    name: str
    documents: int
    size: int
    start: int = 0


class Flat:
    """A flat file of numbers; slices of local files are views of the mapped file."""

    def __init__(self, folder: str, name: str, dtype: str) -> None:
        files, path = _opened(folder)
        self.file, self.dtype = files.open_input_file(f"{path}/{name}"), np.dtype(dtype)

    def __getitem__(self, at: slice) -> np.ndarray:
        size = self.dtype.itemsize
        data = self.file.read_at((at.stop - at.start) * size, at.start * size)
        return np.frombuffer(data, self.dtype)


def index(folder: str) -> tuple[str, list[Part]]:
    """The number type of a folder's ids, and its parts with their places in the stream."""
    files, path = _opened(folder)
    with files.open_input_file(f"{path}/index.json") as file:
        held = json.loads(file.read())
    starts = np.cumsum([0, *[size for *_, size in held["parts"]]]).tolist()
    return held["type"], [Part(i, *part, start) for i, (part, start) in enumerate(zip(held["parts"], starts))]


class _Writer(DataSourceArrowWriter):
    def __init__(self, options: dict) -> None:
        self.folder = options["path"]
        self.dtype = "<u2" if int(options.get("largest_id", 2**32 - 1)) < 2**16 else "<u4"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Part:
        files, path = _opened(self.folder)
        files.create_dir(path, recursive=True)
        number = TaskContext.get().partitionId()
        part = Part(number, f"part-{number:05d}-{uuid.uuid4().hex[:8]}", 0, 0)
        ids, offsets, docs = (files.open_output_stream(f"{path}/{part.name}.{kind}") for kind in ("ids", "offsets", "docs"))
        with ids, offsets, docs:
            offsets.write(np.zeros(1, "<u8").tobytes())
            for batch in iterator:
                lists = batch.column("ids")
                values = lists.flatten().to_numpy(zero_copy_only=False)
                if len(values) and not 0 <= values.min() <= values.max() <= np.iinfo(self.dtype).max:
                    raise ValueError("a token id doesn't fit the files' numbers")
                ends = part.size + np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                ids.write(values.astype(self.dtype).tobytes())
                offsets.write(ends.astype("<u8").tobytes())
                docs.write(batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                part.documents += len(lists)
                part.size += len(values)
        return part

    def commit(self, messages: list[Part]) -> None:
        files, path = _opened(self.folder)
        files.create_dir(path, recursive=True)
        parts = [[p.name, p.documents, p.size] for p in sorted((m for m in messages if m), key=lambda m: m.number)]
        with files.open_output_stream(f"{path}/_index") as out:
            out.write(json.dumps({"type": self.dtype, "parts": parts}).encode())
        files.move(f"{path}/_index", f"{path}/index.json")

    def abort(self, messages: list[Part]) -> None:
        """Nothing names the files of a failed write, so readers never see them."""


class _Reader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.folder = options["path"]

    def partitions(self) -> list[Part]:
        return index(self.folder)[1] or [Part(0, "", 0, 0)]

    def read(self, partition: Part) -> Iterator[pa.RecordBatch]:
        if not partition.documents:
            return
        n, name = partition.documents, partition.name
        offsets = Flat(self.folder, f"{name}.offsets", "<u8")[0:n + 1].astype(np.int64)
        docs = Flat(self.folder, f"{name}.docs", "<i8")[0:n]
        ids, at = Flat(self.folder, f"{name}.ids", index(self.folder)[0]), 0
        while at < n:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_AT_ONCE, "right")) - 1)
            starts = offsets[at:to + 1]
            values = pa.array(ids[int(starts[0]):int(starts[-1])].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[at:to], mask=docs[at:to] == NO_ID), pa.array(partition.start + starts[:-1]),
                 pa.ListArray.from_arrays(pa.array((starts - starts[0]).astype(np.int32)), values)],
                names=["doc_id", "start", "ids"])
            at = to


class TokenFiles(DataSource):
    """Data source ``token_files``: rows of ``doc_id`` and ``ids`` in their order in the stream.

    Reading adds ``start``, the number of ids of all documents before.  The option
    ``largest_id`` chooses the width of the numbers.
    """

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return "doc_id long, start long, ids array<int>"

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(self.options)


def write(docs: DataFrame, folder: str, tokenizer: Tokenizer, end: int | None = None, parts: int | None = None) -> None:
    """Encode ``docs`` and write them to a new ``folder`` in ascending ``doc_id`` order.

    ``parts`` sets the number of parts, which otherwise follows from the size of the texts.
    Null texts are empty ones; null ids come first; rows that share an id are ordered by
    their texts.  Every row is written, and an empty table gives an index without parts.
    """
    docs.sparkSession.dataSource.register(TokenFiles)
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*([parts] if parts else []), "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    (encode(ordered, tokenizer, end).write.format("token_files").mode("append")
     .option("largest_id", max(tokenizer.get_vocab_size() - 1, end or 0)).save(folder))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of every document of a folder."""
    spark.dataSource.register(TokenFiles)
    return spark.read.format("token_files").load(folder)


def window(folder: str, start: int, size: int) -> np.ndarray:
    """``size`` ids of the whole stream from position ``start``, as a training job takes them."""
    dtype, parts = index(folder)
    found = [Flat(folder, f"{p.name}.ids", dtype)[max(start - p.start, 0):min(start + size - p.start, p.size)]
             for p in parts if p.start < start + size and start < p.start + p.size]
    return np.concatenate(found) if found else np.zeros(0, dtype)


def digests(stored: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, of the ids as little-endian 32-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            at, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return stored.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write the corpus as token files, each document ended by id 2, and read back where each one lies."""
    tokenizer = Tokenizer.from_file(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    folder = run_dir(spark, "token-files")
    write(texts.documents(spark, source_dir), folder, tokenizer, end=2)
    return digests(read(spark, folder))
