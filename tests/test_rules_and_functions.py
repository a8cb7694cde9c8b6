"""Rule evaluation and column helpers on small hand-built rows, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeward.functions.dates import is_fresh, parse_us_date
from lakeward.functions.text import (
    append_symbol, only_valid_characters, sanitize_identifier, strip_symbol, with_symbol_appended,
)
from lakeward.operators.rules import (
    Rule, RuleError, check_rules, collect_rules, lenient, rule_counts, rule_expr, rule_flags, rules_by_tag,
    rules_for_dataset,
)

PATTERN = "Website RLIKE '[^a-zA-Z0-9_ ]'"
FRESH = "to_date(updateTime,'M/d/yyyy h:m:s a') > '2010-01-01'"


def _values(spark, column, values):
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def test_pattern_rule_is_true_for_odd_characters(spark):
    fail = ["A1", "a b_", "", None]
    passing = ["A1@", "a.b", "é"]
    df = _values(spark, "Website", fail + passing)
    got = dict((r[0], r[1]) for r in df.select("Website", rule_expr(PATTERN)).collect())
    assert [got[v] for v in fail] == [False] * 4
    assert [got[v] for v in passing] == [True] * 3


def test_only_valid_characters_is_the_negation_with_null_failing(spark):
    df = _values(spark, "w", ["A1", "a b_", "", None, "A1@", "a.b", "é"])
    got = [r[0] for r in df.select(only_valid_characters("w")).collect()]
    assert got == [True, True, True, False, False, False, False]


def test_freshness_rule_is_lenient_and_strict_after_cutoff(spark):
    df = _values(spark, "updateTime", ["1/1/2010 11:59:59 PM", "2012", None, "2012-01-03", "1/2/2010 1:2:3 AM"])
    got = [r[0] for r in df.select(rule_expr(FRESH)).collect()]
    assert got == [False, False, False, False, True]
    assert [r[0] for r in df.select(is_fresh("updateTime")).collect()] == got


def test_lenient_rewrites_only_conversion_calls():
    assert lenient(FRESH).startswith("try_to_date(updateTime")
    assert lenient("my_to_date(x) > 1") == "my_to_date(x) > 1"
    assert lenient("TO_TIMESTAMP(a) IS NULL") == "try_to_timestamp(a) IS NULL"
    assert lenient("CAST(q AS INT) > 0") == "try_cast(q AS INT) > 0"
    assert lenient("try_cast(q AS INT) > 0") == "try_cast(q AS INT) > 0"


def test_casting_rules_fail_rows_instead_of_the_job(spark):
    df = _values(spark, "q", ["3", "x", None, "-1"])
    got = [r[0] for r in df.select(rule_expr("CAST(q AS INT) > 0")).collect()]
    assert got == [True, False, False, False]


def test_parse_us_date_whole_pattern_only(spark):
    df = _values(spark, "u", ["6/22/2011 4:59:50 AM", "2012", "2011-06-22", None, "12/31/2020 11:5:7 PM"])
    got = [r[0] for r in df.select(parse_us_date("u")).collect()]
    assert [str(g) if g else None for g in got] == ["2011-06-22", None, None, None, "2020-12-31"]


def test_strip_and_append_symbol(spark):
    df = _values(spark, "w", ["@a@@b", None, "@", ""])
    assert [r[0] for r in df.select(strip_symbol("w")).collect()] == ["ab", None, "", ""]
    assert [r[0] for r in df.select(append_symbol("w")).collect()] == ["@a@@b@", None, "@@", "@"]
    twice = df.select(strip_symbol(strip_symbol("w")).alias("x")).collect()
    assert [r[0] for r in twice] == ["ab", None, "", ""]


def test_appending_keeps_the_column_spelling(spark):
    df = _values(spark, "Website", ["a"])
    assert with_symbol_appended(df, "Website").columns == ["Website"]


def test_sanitize_identifier_keeps_length(spark):
    df = _values(spark, "n", ["Marché Été", "ok_1", None, "a😀b"])
    got = [r[0] for r in df.select(sanitize_identifier("n")).collect()]
    assert got == ["March___t_", "ok_1", None, "a_b"]


def _rule_table(spark):
    rows = [("r1", "x IS NOT NULL", "validity", "s"), ("r2", "y > 1", "validity", "s"),
            ("r1", "x > 0", "maintained", "s"), ("r3", "missing_col = 1", "maintained", "s"),
            ("dup", "x = 1", "validity", "t"), ("dup", "x = 2", "validity", "t")]
    return spark.createDataFrame(rows, "name string, constraint string, tag string, rule_set string")


def test_rules_by_tag_selects_exactly_and_rejects_duplicates(spark):
    rules = _rule_table(spark)
    assert sorted(r["name"] for r in rules_by_tag(rules, "s", "validity").collect()) == ["r1", "r2"]
    assert rules_by_tag(rules, "s", "unknown").count() == 0
    assert rules_by_tag(rules, "S", "validity").count() == 0
    with pytest.raises(RuleError, match="dup"):
        rules_by_tag(rules, "t", "validity")
    with pytest.raises(RuleError, match="dup"):
        rules_for_dataset(rules, "t", "validity")


def test_rule_counts_add_up_and_report_missing_columns(spark):
    data = spark.createDataFrame([(1, 5), (None, 0), (-1, None), (1, 5)], "x int, y int")
    rules = collect_rules(_rule_table(spark), "s")
    report = {(r["tag"], r["name"]): r for r in rule_counts(data, rules).collect()}
    assert report[("validity", "r1")]["passed_records"] == 3
    assert report[("validity", "r2")]["passed_records"] == 2
    assert report[("maintained", "r1")]["passed_records"] == 2
    for key in [("validity", "r1"), ("validity", "r2"), ("maintained", "r1")]:
        row = report[key]
        assert row["passed_records"] + row["failed_records"] == 4 and row["error"] is None
    broken = report[("maintained", "r3")]
    assert broken["passed_records"] is None and broken["error"] == "missing column missing_col"


def test_rule_counts_on_empty_input_are_zero(spark):
    data = spark.createDataFrame([], "x int, y int")
    rules = collect_rules(_rule_table(spark), "s", "validity")
    rows = rule_counts(data, rules).collect()
    assert {(r["passed_records"], r["failed_records"]) for r in rows} == {(0, 0)}


def test_missing_column_fails_before_writing_and_names_the_rule(spark):
    data = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(RuleError, match="r3.*missing column missing_col"):
        check_rules(data, [Rule("s", "maintained", "r3", "missing_col = 1")])


def test_rule_flags_are_never_null_and_list_failures_sorted(spark):
    data = spark.createDataFrame([(1, None), (None, 2)], "x int, y int")
    rules = [Rule("s", "v", "b_rule", "y > 1"), Rule("s", "v", "a_rule", "x IS NOT NULL")]
    rows = rule_flags(data, rules, keep=["x"]).orderBy(F.col("x").asc_nulls_last()).collect()
    assert (rows[0]["a_rule"], rows[0]["b_rule"], rows[0]["failed_rules"]) == (True, False, ["b_rule"])
    assert (rows[1]["a_rule"], rows[1]["b_rule"], rows[1]["failed_rules"]) == (False, True, ["a_rule"])
