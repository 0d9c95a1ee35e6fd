"""Slowly changing dimensions as set-based DataFrame operators.

A change feed holds rows ``(key, tracked..., effective, sequence, ...)``.
The operators apply a whole batch of changes at once:

* several changes of a key on one effective date: the highest sequence
  wins, so replayed copies count once;
* a change equal to the previous version in every tracked column (NULL
  equals NULL) opens no version;
* a late change (older effective date than changes already seen) is
  placed in date order, splitting the interval it falls into.

Scale: the first step is an aggregation per (key, effective date), which
Spark pre-aggregates map-side, so a hot key or a flood of replays never
lands in one task.  After it a key holds at most one row per calendar day,
which bounds every per-key window that follows by the length of the
calendar, not by the size of the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def open_end() -> Column:
    """The end date of a version that is still current."""
    return F.lit("9999-12-31").cast("date")


def _day_zero() -> Column:
    return F.lit("1900-01-01").cast("date")


def _null_safe_equal(cols: Sequence[str], other: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{other}.{c}"))
    return cond


def latest_per_day(changes: DataFrame, key: str, effective: str,
                   sequence: str, carry: Sequence[str]) -> DataFrame:
    """One row per (key, effective date): the change with the highest sequence."""
    row = F.struct(*[F.col(c) for c in [sequence, *carry]])
    agg = (changes.groupBy(key, effective)
           .agg(F.max_by(row, F.col(sequence)).alias("_w")))
    return agg.select(key, effective, *[F.col(f"_w.{c}").alias(c)
                                        for c in [sequence, *carry]])


def versions(changes: DataFrame, key: str, tracked: Sequence[str],
             effective: str = "effective_date", sequence: str = "change_seq",
             carry: Sequence[str] = ()) -> DataFrame:
    """Counted changes that open a version, in date order per key.

    Returns ``key, tracked..., carry..., valid_from`` with one row per
    version.  ``carry`` columns ride along with the winning change.
    """
    daily = latest_per_day(changes, key, effective, sequence,
                           [*tracked, *[c for c in carry if c not in tracked]])
    w = Window.partitionBy(key).orderBy(effective)
    prev = F.struct(*[F.lag(c).over(w).alias(c) for c in tracked])
    marked = daily.withColumn("_prev", prev).withColumn(
        "_first", F.row_number().over(w) == 1)
    opens = marked.filter(F.col("_first") | ~_null_safe_equal(tracked, "_prev"))
    return opens.select(key, *tracked,
                        *[c for c in carry if c not in tracked],
                        F.col(effective).alias("valid_from"))


def surrogate_key(key: str, valid_from: str = "valid_from") -> Column:
    """A BIGINT unique per (key, valid_from) and stable across reruns.

    Days since 1900-01-01 take seven digits, so any key below 9 * 10^11
    fits.  Derived from data, never from row order.
    """
    return (F.col(key).cast("bigint") * F.lit(10_000_000)
            + F.datediff(F.col(valid_from), _day_zero()).cast("bigint"))


def with_intervals(v: DataFrame, key: str, closed: bool = False) -> DataFrame:
    """Add ``valid_to`` and ``is_current`` to versions.

    Half-open (default): a version ends on the next one's start, the last
    on 9999-12-31.  Closed: it ends the day before the next one starts, and
    the last has a NULL end.
    """
    w = Window.partitionBy(key).orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    end = F.date_sub(nxt, 1) if closed else F.coalesce(nxt, open_end())
    return (v.withColumn("_next", nxt).withColumn("valid_to", end)
            .withColumn("is_current", F.col("_next").isNull()).drop("_next"))


def scd2_history(changes: DataFrame, key: str, tracked: Sequence[str],
                 effective: str = "effective_date", sequence: str = "change_seq",
                 closed: bool = False) -> DataFrame:
    """Type 2 history: one row per version with validity dates."""
    v = with_intervals(versions(changes, key, tracked, effective, sequence),
                       key, closed)
    return v.select(surrogate_key(key).alias("surrogate_key"), key, *tracked,
                    "valid_from", "valid_to", "is_current")


def scd_current(history: DataFrame) -> DataFrame:
    """The current version of every key."""
    return history.filter(F.col("is_current"))


def scd_point_in_time(history: DataFrame, as_of, closed: bool = False
                      ) -> DataFrame:
    """Versions valid on ``as_of``; on a change date the new version applies."""
    d = F.lit(as_of).cast("date")
    if closed:
        cond = (F.col("valid_from") <= d) & (F.col("valid_to").isNull()
                                            | (d <= F.col("valid_to")))
    else:
        cond = (F.col("valid_from") <= d) & (d < F.col("valid_to"))
    return history.filter(cond)


def scd_as_of_join(fact: DataFrame, history: DataFrame, fact_key: str,
                   fact_date: str, key: str) -> DataFrame:
    """Give each fact row the version of its key valid on its date (inner).

    An equi-join on the key with the interval as a join condition: Spark
    hashes or sorts on the key only, and adaptive execution splits hot keys
    on the fact side if ``history`` is a stored table.  A key's versions are
    bounded by the calendar.
    """
    h = history.alias("h")
    cond = ((F.col(fact_key) == F.col(f"h.{key}"))
            & (F.col("h.valid_from") <= F.col(fact_date))
            & (F.col(fact_date) < F.col("h.valid_to")))
    return fact.join(h, cond, "inner")


def scd0_retain(changes: DataFrame, key: str, attrs: Sequence[str],
                effective: str = "effective_date", sequence: str = "change_seq"
                ) -> DataFrame:
    """Type 0: each key keeps its original values; later changes are ignored."""
    row = F.struct(*[F.col(c) for c in [*attrs, effective]])
    first = changes.groupBy(key).agg(
        F.min_by(row, F.struct(effective, sequence)).alias("_o"))
    return first.select(key, *[F.col(f"_o.{c}").alias(c) for c in attrs],
                        F.col(f"_o.{effective}").alias("first_seen"))


def latest_change(changes: DataFrame, key: str, attrs: Sequence[str],
                  effective: str = "effective_date", sequence: str = "change_seq"
                  ) -> DataFrame:
    """The winning (latest effective date, then highest sequence) change per key."""
    row = F.struct(*[F.col(c) for c in attrs])
    last = changes.groupBy(key).agg(
        F.max_by(row, F.struct(effective, sequence)).alias("_w"))
    return last.select(key, *[F.col(f"_w.{c}").alias(c) for c in attrs])


def scd1_overwrite(changes: DataFrame, key: str, attrs: Sequence[str],
                   updated_from: str = "loaded_at", **kw) -> DataFrame:
    """Type 1: latest values per key and the time they were updated."""
    last = latest_change(changes, key, [*attrs, updated_from], **kw)
    return last.withColumnRenamed(updated_from, "updated_at")


def scd3_previous(history: DataFrame, key: str, columns: Sequence[str]
                  ) -> DataFrame:
    """Type 3: current values and the values of the version before them."""
    w = Window.partitionBy(key).orderBy("valid_from")
    prev = history.select("*", *[F.lag(c).over(w).alias(f"previous_{c}")
                                 for c in columns])
    return prev.filter(F.col("is_current"))


def scd6_hybrid(history: DataFrame, key: str, column: str) -> DataFrame:
    """Type 6: every version also carries the previous and today's value."""
    w = Window.partitionBy(key).orderBy("valid_from")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return history.withColumns({
        f"previous_{column}": F.lag(column).over(w),
        f"current_{column}": F.last(column).over(whole)})


def snapshot_changes(history: DataFrame, snapshot: DataFrame, key: str,
                     tracked: Sequence[str], snapshot_date) -> DataFrame:
    """Type 2 from a full extract: version only changed or new keys.

    A key whose extract row differs (NULL-safe) from its current version,
    or is new, closes its current row on ``snapshot_date`` and opens one
    from that date; unchanged keys and keys missing from the extract stay.
    """
    d = F.lit(snapshot_date).cast("date")
    cur = history.filter("is_current").select(
        key, F.lit(True).alias("_known"), *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    cmp = snapshot.join(cur, key, "left")
    # A new key may have no attribute at all, so values alone can't tell it.
    same = F.col("_known").isNotNull()
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
    changed = cmp.filter(~same).select(key, *tracked)
    closing = changed.select(key, F.lit(True).alias("_closing"))
    kept = history.join(closing, key, "left").select(
        key, *tracked, "valid_from",
        F.when(F.col("is_current") & F.col("_closing").isNotNull(), d)
        .otherwise(F.col("valid_to")).alias("valid_to"),
        (F.col("is_current") & F.col("_closing").isNull()).alias("is_current"))
    opened = changed.select(key, *tracked, d.alias("valid_from"),
                            open_end().alias("valid_to"), F.lit(True).alias("is_current"))
    return kept.unionByName(opened)
