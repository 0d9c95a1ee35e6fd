"""Credentials in texts: known forms, and strings that look random.

Besides passwords after their names, access keys and long hexadecimal runs,
any long string of letters and digits may be a key.  Its encoding is inferred
from its characters, and three tests ask whether the string could be random in
that alphabet: chi-squared of the character counts, the runs test, and serial
correlation.  Strings for which that is implausible are dismissed.  The
Benjamini-Hochberg step keeps the share of random strings among all dismissed
ones low; longer strings, which say more, get a larger part of that allowance.
Only SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import texts

_NAMED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

#: Kind, pattern, the group whose length counts, and the least length.
FORMS = [("assign", _NAMED, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]{24,}+", 0, 24)]

_WORD = "A-Za-z0-9+/_-"
CANDIDATE = f"(?<![{_WORD}])(?=[0-9+/_-]*+[A-Za-z])[{_WORD}]{{20,}}+"

#: Encodings in the order in which they are tried: pattern and alphabet.
ENCODINGS = [("^[0-9a-f]+$", "0123456789abcdef"), ("^[0-9A-F]+$", "0123456789ABCDEF"),
             ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
             ("^[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
             ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_")]

_SPANS = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end (code points) and a group's text of all matches in turn.

    The texts between matches give the positions.
    """
    whole, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pairs = F.arrays_zip(whole.alias("whole"), value.alias("value"), F.slice(gaps, 1, F.size(whole)).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + F.char_length(m["gap"])
        end = begin + F.char_length(m["whole"])
        span = F.struct(begin.alias("start"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found"))

    found = F.aggregate(pairs, start, step, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution (logistic form, right to about 0.0002)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070565 * z * z * z, F.lit(600.0))))


def randomness(value: Column) -> Column:
    """Probability that a random string in the inferred encoding looks as odd as ``value``."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, signs in reversed(ENCODINGS[:-1]):
        alphabet = F.when(value.rlike(pattern), signs).otherwise(alphabet)
    bound = F.transform(F.array(F.struct(value.alias("v"), alphabet.alias("a"))), _battery)
    return bound[0]


def _battery(x: Column) -> Column:
    v, a = x["v"], x["a"]
    n, k = F.char_length(v).cast("double"), F.char_length(a).cast("double")
    signs = F.filter(F.split(a, ""), lambda c: c != "")
    squares = F.aggregate(signs, F.lit(0.0), lambda s, c: s + F.pow(n - F.char_length(F.replace(v, c, F.lit(""))), 2))
    chi, df = squares * k / n - n, k - 1
    uniform = _tail((F.cbrt(chi / df) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df)))

    half = (k / 2).cast("int")
    sides = _sides(v, a, half)
    low = F.char_length(F.replace(sides, F.lit("H"), F.lit(""))).cast("double")
    high = n - low
    runs = F.char_length(F.regexp_replace(sides, "L+|H+", "x"))
    mean = 2 * low * high / n + 1
    spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-6)))
    mixing = 2 * _tail(F.abs(runs - mean) / spread)

    code = F.transform(F.filter(F.split(v, ""), lambda c: c != ""), lambda c: (F.instr(a, c) - (k + 1) / 2) / k)
    size = F.size(code)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, y: s + y)
    product = total(F.zip_with(F.slice(code, 1, size - 1), F.slice(code, 2, size - 1), lambda p, q: p * q))
    power = total(F.transform(code, lambda c: c * c))
    serial = 2 * _tail(F.abs(product / F.greatest(power, F.lit(1e-9))) * F.sqrt(n))
    return F.least(F.lit(1.0), 3 * F.least(uniform, mixing, serial))


def _sides(v: Column, a: Column, half: Column) -> Column:
    """Each character as L or H: in the lower or the upper half of the alphabet."""
    return F.call_function("translate", v, a, F.concat(F.repeat(F.lit("L"), half), F.repeat(F.lit("H"), half)))


def find_secrets(docs: DataFrame, share: float = 0.05) -> DataFrame:
    """``docs`` with ``found``: kind, start and end of every secret in ``text``.

    Spans are in code points, ordered by start and then kind.  Kind ``random``
    stands for strings that pass the randomness tests outside the known forms;
    at most about ``share`` of the dismissed strings are random.  A null or
    empty text has no secrets.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    span = lambda kind, rank: lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                 m["end"].alias("end"), F.lit(kind).alias("kind"))
    long = lambda least: lambda m: F.char_length(m["value"]) >= least
    known = [F.transform(F.filter(matches(text, pattern, group), long(least)), span(kind, rank))
             for rank, (kind, pattern, group, least) in enumerate(FORMS)]
    # Known forms are blanked out, so that what stands next to them is tested by itself.
    blank = lambda s, at: F.repeat(F.lit(" "), s["end"] - F.greatest(s["start"], at))
    based = docs.withColumn("__base", F.array_sort(F.concat(*known)))
    rest = F.when(F.size("__base") > 0, replaced(text, F.col("__base"), blank)).otherwise(text)
    searched = based.withColumn("__rest", rest).withColumn("__other", matches(F.col("__rest"), CANDIDATE)).drop("__rest")
    tested = texts.stored(searched.withColumn("__other", F.transform("__other", lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), randomness(m["value"]).alias("p")))), "secrets")

    length = (F.col("s.end") - F.col("s.start")).cast("double")
    strings = tested.select(F.explode("__other").alias("s"))
    count, mean = strings.agg(F.count("*"), F.avg(length)).first()
    limit = 0.0
    if count:
        steps = strings.groupBy(F.floor(-20 * F.log10(F.greatest(F.col("s.p") * mean / length, F.lit(1e-30)))).alias("step"))
        seen = count
        for step, n in sorted(steps.count().collect()):  # at most some hundred steps, however many strings
            bound = 10 ** (-step / 20)
            if bound * count <= share * seen:
                limit = bound
                break
            seen -= n
    random = lambda m: m["p"] * (mean or 1.0) / (m["end"] - m["start"]) > limit
    added = F.transform(F.filter("__other", random), span("random", len(FORMS)))
    found = F.transform(F.array_sort(F.concat("__base", added)),
                        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return tested.withColumn("found", found).drop("__base", "__other")


def replaced(text: Column, spans: Column, sign: Callable[[Column, Column], Column]) -> Column:
    """``text`` with all that ``spans``, ordered by start, cover replaced.

    ``sign`` makes each span's replacement, from the span and where the cover
    of those before it ends.
    """
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.concat(state["text"], between, sign(s, state["at"])).alias("text"),
                        F.greatest(state["at"], s["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda s: F.concat(
        s["text"], F.substring(text, s["at"] + 1, F.lit(2**31 - 1))))


def redacted(text: Column, found: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every found span replaced by ``mark``; spans that overlap get one together."""
    return replaced(text, found, lambda s, at: F.when(s["start"] >= at, mark).otherwise(""))


def secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document of the corpus."""
    found = find_secrets(texts.documents(spark, source_dir).select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(kind) for kind, *_ in FORMS], F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
