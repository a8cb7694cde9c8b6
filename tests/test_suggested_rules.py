"""Rules derived from earlier rows, worked out by hand and against SQL over the landed tables."""

from __future__ import annotations

from lakeward.operators.rules import rule_counts
from lakeward.operators.suggest import suggest_rules


def test_rules_hold_for_their_history_and_judge_other_rows(spark):
    # Values made up for this test.
    kind = "id long, price double, code string, note string"
    history = spark.createDataFrame(
        [(i, float(i), "it's \\ a cast(" if i % 2 else "b ", f"n{i}" if i else None) for i in range(25)], kind)
    rules = {r.name: r for r in suggest_rules(history, "made_up")}
    assert sorted(rules) == ["code_filled", "code_list", "id_filled", "id_range", "price_filled", "price_range"]
    held = rule_counts(history, [*rules.values()]).collect()
    assert all(r.failed_records == 0 and r.passed_records == 25 for r in held)
    later = spark.createDataFrame(
        [(24, float("nan"), "b", None), (25, None, None, None), (None, 0.0, "it's \\ a cast(", "x"), (0, 24.5, "b ", "x")], kind)
    failed = {r.name: r.failed_records for r in rule_counts(later, [*rules.values()]).collect()}
    assert failed == {"code_filled": 1, "code_list": 1, "id_filled": 1, "id_range": 1, "price_filled": 1, "price_range": 2}


def test_nan_is_the_greatest_number_and_empty_columns_get_no_rule(spark):
    history = spark.createDataFrame([(1.5, None), (float("nan"), None)], "x double, y string")
    rules = suggest_rules(history, "made_up")
    assert [r.name for r in rules] == ["x_filled", "x_range"]
    later = spark.createDataFrame([(1.0, None), (float("inf"), None), (float("nan"), None)], "x double, y string")
    assert {r.name: r.passed_records for r in rule_counts(later, rules).collect()} == {"x_filled": 3, "x_range": 2}
    assert suggest_rules(history.where("x < 0"), "made_up") == []
