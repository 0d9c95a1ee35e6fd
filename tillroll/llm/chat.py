"""Chat data in one canonical form, and as text with a loss mask.

Datasets keep conversations as one row per turn, lists of messages, or prompt
and answer columns, and name their fields in many ways.  The nested field
paths of a table, or of each JSON record, are hashed; the hash selects a
declarative mapping onto turns of (role, text).  Everything is built from SQL
functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, BREAK, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

TURNS = "array<struct<role:string,text:string>>"

#: Fields of each layout, and the SQL that maps them onto turns; ``{r}`` stands for their record.
LAYOUTS = {
    "messages": ("messages array<struct<role:string,content:string>>",
                 "transform({r}messages, m -> struct(m.role as role, m.content as text))"),
    "from_value": ("conversations array<struct<from:string,value:string>>",
                   "transform({r}conversations, m -> struct(case m.from when 'human' then 'user' when 'gpt' then"
                   " 'assistant' else m.from end as role, m.value as text))"),
    "instruction_input": ("instruction string, input string, output string",
                          "array(struct('user' as role, concat_ws('\\n\\n', {r}instruction, nullif({r}input, '')) as text),"
                          " struct('assistant' as role, {r}output as text))"),
    "instruction": ("instruction string, output string", "array(struct('user' as role, {r}instruction as text),"
                    " struct('assistant' as role, {r}output as text))"),
    "prompt": ("prompt string, response string", "array(struct('user' as role, {r}prompt as text),"
               " struct('assistant' as role, {r}response as text))"),
}
#: One row per turn; such rows are gathered by conversation.
TURN_ROWS = "conv_id bigint, turn bigint, role string, text string"


def paths(kind: T.DataType) -> str:
    """The nested field paths of a type, sorted, without the types of the leaves."""
    if isinstance(kind, T.ArrayType):
        return f"ARRAY<{paths(kind.elementType)}>"
    if not isinstance(kind, T.StructType):
        return ""
    fields = sorted((f.name, paths(f.dataType)) for f in kind.fields)
    return "OBJECT<" + ", ".join(f"{name}: {inner}" for name, inner in fields) + ">"


def fingerprint(fields: str | T.StructType) -> str:
    kind = T._parse_datatype_string(fields) if isinstance(fields, str) else fields
    return hashlib.sha256(paths(kind).encode()).hexdigest()


def _matches(df: DataFrame, fields: str) -> bool:
    """Whether the table's fields of these names have this layout; others don't matter."""
    names = T._parse_datatype_string(fields).fieldNames()
    own = [df.schema[n] for n in names if n in df.columns]
    return fingerprint(T.StructType(own)) == fingerprint(fields)


def turns(df: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``turns`` (role, text) of every conversation of a table.

    Rows per turn are ordered by turn, then role and text, so that ties have
    one order; repeated rows stay.  Null roles and texts are empty.  A table of
    no known layout raises ``ValueError``.
    """
    if _matches(df, TURN_ROWS):
        ordered = F.array_sort(F.collect_list(F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
        grouped = df.select(key, "turn", "role", "text").groupBy(key).agg(ordered.alias("turns"))
        return grouped.select(key, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    for fields, mapping in LAYOUTS.values():
        if _matches(df, fields):
            return df.select(key, _filled(F.expr(mapping.format(r=''))).alias("turns"))
    raise ValueError(f"no chat layout has the fields {df.columns}")


def _filled(found: Column) -> Column:
    return F.transform(F.coalesce(found, F.array().cast(TURNS)), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))


def record_turns(column: str) -> Column:
    """Turns of a column of JSON records that may each have another layout.

    Null where a record is null, no JSON, or of no known layout.
    """
    kinds = F.schema_of_variant(F.try_parse_json(F.col(column)))
    own = F.sha2(F.regexp_replace(kinds, r": (?!OBJECT<|ARRAY<)[A-Z]+(\([0-9, ]+\))?", ": "), 256)
    found = F.lit(None).cast(TURNS)
    for fields, mapping in LAYOUTS.values():
        read = f"transform(array(from_json(`{column}`, '{fields}')), r -> {mapping.format(r='r.')})[0]"
        found = F.when(own == fingerprint(fields), _filled(F.expr(read))).otherwise(found)
    return found


def escape(text: Column) -> Column:
    """``text`` without ``<|``: a tilde more goes between such signs than there was."""
    return F.regexp_replace(text, r"<(~*)\|", "<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", "<$1|")


def segments(turns: Column, learned: str = "assistant") -> Column:
    """The formatted conversation as pieces (text, loss); only ``learned`` turns' texts bear loss."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit(START), escape(t["role"]), F.lit(BREAK)), F.lit(False)),
        piece(escape(t["text"]), t["role"] == learned), piece(F.lit(END), F.lit(False)))))


def formatted(pieces: Column) -> Column:
    """The conversation's text."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def loss_text(pieces: Column) -> Column:
    """All text that bears loss, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation."""
    parts = F.split(text, r"<\|im_end\|>", -1)
    turn = lambda p: F.split(F.substring(p, len(START) + 1, 2**31 - 1), r"<\|im_sep\|>", -1)
    return F.transform(F.transform(F.slice(parts, 1, F.size(parts) - 1), turn), lambda t: F.struct(
        unescape(t[0]).alias("role"), unescape(t[1]).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats every conversation and describes what can be read back from the result."""
    made = turns(conversations).select("conv_id", segments(F.col("turns")).alias("pieces"))
    texts = made.select("conv_id", formatted(F.col("pieces")).alias("formatted"), loss_text(F.col("pieces")).alias("loss"))
    read = texts.withColumn("turns", read_turns(F.col("formatted")))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
