"""Type 2 history against a brute-force model on random change feeds.

The feeds are random and made up for the test: few keys, few days and few
values, so that repeats, same-day changes, late rows and replays are common.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators import scd

T = ["customer_name", "city", "loyalty_tier"]
SCHEMA = ("change_seq bigint, customer_sk bigint, customer_name string, "
          "city string, loyalty_tier string, effective_date date, loaded_at timestamp")
DAY0 = date(2023, 1, 1)

change = st.tuples(
    st.integers(1, 3),                       # key
    st.sampled_from(["Ann", "Bo"]),
    st.sampled_from(["Hue", "Vinh", None]),
    st.sampled_from(["Gold", None]),
    st.integers(0, 6),                       # day offset
)


def brute_force(rows):
    """Versions by the rules, one key at a time, in plain Python."""
    out = []
    for key in sorted({r[1] for r in rows}):
        mine = [r for r in rows if r[1] == key]
        per_day = {}
        for r in mine:
            if r[5] not in per_day or r[0] > per_day[r[5]][0]:
                per_day[r[5]] = r
        versions = []
        for day in sorted(per_day):
            attrs = per_day[day][2:5]
            if not versions or versions[-1][1] != attrs:
                versions.append((day, attrs))
        for i, (day, attrs) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else date(9999, 12, 31)
            out.append((key, *attrs, day, end, i + 1 == len(versions)))
    return sorted(out, key=str)


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=14), st.integers(0, 3))
def test_history_matches_brute_force(spark, changes, replays):
    rows = [(seq, key, name, city, tier, DAY0 + timedelta(days=d),
             datetime(2024, 1, 1)) for seq, (key, name, city, tier, d)
            in enumerate(changes, start=1)]
    rows = rows + rows[:replays]
    got = scd.scd2_history(spark.createDataFrame(rows, SCHEMA), "customer_sk", T)
    actual = sorted(((r.customer_sk, r.customer_name, r.city, r.loyalty_tier,
                      r.valid_from, r.valid_to, r.is_current) for r in got.collect()),
                    key=str)
    assert actual == brute_force(rows)
