"""From raw documents to token ids: the corpus preparation pipeline.

Each stage takes the documents that its predecessor kept.  Its result is
written to the shared folder and read again, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontamination, language, secrets, simhash, texts
from tillroll.session import Scratch


#: Score from which the language found in a text outranks the one given; 0.5 is a tie.
CLEAR = 0.55


def named_apart(docs: DataFrame, *added: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns named like an operator's own out of the way, and where each column is."""
    places = {c: f"_given_{c}" if c.lower() in added else c for c in docs.columns}
    return docs.withColumnsRenamed({c: to for c, to in places.items() if c != to}), places


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in some language, with ``lang`` set to what their texts clearly are.

    Where the texts leave it open, ``lang`` stays, or is the likeliest language if it was
    missing.  Texts without letters go.  Without labels to learn from, all others stay as they are.
    """
    learn = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    apart, places = named_apart(docs, "lang", "lang_pred", "score")
    found = language.identify(apart, learn, places["lang"])
    told = F.when(F.col("lang_pred") != language.UNDETERMINED, F.col("lang_pred"))
    given = F.col(places["lang"])
    lang = F.when(F.col("score") >= CLEAR, F.coalesce(told, given)).otherwise(F.coalesce(given, told))
    return found.where(told.isNotNull() | F.col("text").rlike(r"\p{L}")).select(
        *[(lang if c == "lang" else F.col(to)).alias(c) for c, to in places.items()])


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    groups = simhash.group_near_copies(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    apart, places = named_apart(docs, "found")
    found = secrets.find_secrets(apart)
    text = F.when(F.size("found") > 0, secrets.redacted(F.col("text"), F.col("found"))).otherwise(F.col("text"))
    clean = found.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))
    return clean.select(*[F.col(to).alias(c) for c, to in places.items()])


def encoded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document."""
    codec = bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode(docs, codec, ["doc_id", "lang", "source"]).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark items", without_benchmarks),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of all documents that pass every stage."""
    docs = texts.documents(spark, source_dir)
    kept = Scratch(spark, "corpus")  # holds one stage's documents at a time
    for _, stage in STAGES:
        docs = kept.store(stage(spark, docs, source_dir), "documents")
    return docs
