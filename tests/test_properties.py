"""Property checks on generated inputs (hypothesis), a few examples each since
every example runs Spark jobs."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeward.functions.text import only_valid_characters, sanitize_identifier, strip_symbol
from lakeward.operators.rules import Rule, rule_counts
from lakeward.plans.landing import duplicate_counts

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8", exclude_categories=["Cs"]), max_size=12))
RULES = [Rule("s", "v", "present", "w IS NOT NULL"), Rule("s", "v", "odd", "w RLIKE '[^a-zA-Z0-9_ ]'"),
         Rule("s", "v", "short", "length(w) < 4"), Rule("s", "v", "missing", "nope > 1")]


@SETTINGS
@given(values=st.lists(TEXT, max_size=30))
def test_passes_and_failures_add_up_to_rows(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "w string")
    for row in rule_counts(df, RULES).collect():
        if row["error"] is None:
            assert row["passed_records"] + row["failed_records"] == row["rows"] == len(values)
        else:
            assert row["passed_records"] is None and row["error"] == "missing column nope"


@SETTINGS
@given(values=st.lists(TEXT, min_size=1, max_size=20))
def test_text_helpers_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "w string")
    got = df.select(strip_symbol("w").alias("s"), sanitize_identifier("w").alias("i"),
                    only_valid_characters("w").alias("v")).collect()
    for value, row in zip(values, got):
        if value is None:
            assert (row["s"], row["i"], row["v"]) == (None, None, False)
            continue
        assert row["s"] == value.replace("@", "")
        assert row["i"] == re.sub(r"[^a-zA-Z0-9]", "_", value)
        assert row["v"] == (re.fullmatch(r"[a-zA-Z0-9_ ]*", value) is not None)


@SETTINGS
@given(cut=st.integers(min_value=0, max_value=20), seed=st.integers(min_value=0, max_value=1000))
def test_latest_by_key_is_the_same_for_any_split(spark, cut, seed):
    from lakeward.operators.latest import latest_by_key
    rows = [(i % 5, (i * 7 + seed) % 11, f"v{i}") for i in range(20)]
    df = spark.createDataFrame(rows, "k int, at int, v string")
    whole = sorted(latest_by_key(df, ["k"], ["at", "v"]).collect())
    first, second = rows[:cut], rows[cut:]
    parts = [latest_by_key(spark.createDataFrame(p, df.schema), ["k"], ["at", "v"]) for p in (first, second) if p]
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    again = sorted(latest_by_key(merged, ["k"], ["at", "v"]).select("k", "at", "v").collect())
    assert whole == again
    assert whole == sorted(brute_force_latest(df))


def brute_force_latest(df):
    """Latest (at, v) per key, computed on the driver for a handful of rows."""
    best = {}
    for k, at, v in df.collect():
        if k not in best or (at, v) > best[k][1:]:
            best[k] = (k, at, v)
    return [tuple(r) for r in best.values()]


@SETTINGS
@given(rows=st.lists(st.tuples(*[st.sampled_from([None, "", "-", "a", "1:a", "a1:b", "é"])] * 3,
                               st.sampled_from([None, 0.0, -0.0, 1.5])), max_size=40))
def test_repeats_are_rows_equal_in_every_column(spark, rows):
    found = duplicate_counts(spark.createDataFrame(rows, "a string, b string, c string, n double"), "t").first()
    assert tuple(found) == ("t", len(rows), len(set(rows)), len(rows) - len(set(rows)))
