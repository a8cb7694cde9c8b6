"""Tagged data-quality rules: selection, validation and evaluation.

A rule is ``(rule_set, tag, name, constraint)`` where ``constraint`` is a SQL
boolean expression over one dataset's columns.  A row passes a rule only when
the constraint is TRUE; FALSE and NULL both fail, so passes and failures always
add up to the row count.  Every rule of a report is evaluated in one scan: the
counts are conditional counts inside a single aggregate, which Spark computes
partially on each partition before one tiny shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dataset each rule set applies to.
RULE_SET_TABLES = {
    "markets": "market_rows",
    "retail": "invoice_lines",
    "taxi": "taxi_trips",
    "orders": "order_feed",
    "activity": "activity_feed",
}

MISSING_COLUMN = "missing column "
UNKNOWN_RULE_SET = "unknown rule set "
DUPLICATE_NAME = "duplicate name"


class RuleError(ValueError):
    """A rule selection or a constraint that cannot be used."""


@dataclass(frozen=True)
class Rule:
    rule_set: str
    tag: str
    name: str
    constraint: str


def rules_by_tag(rules: DataFrame, rule_set: str, tag: str) -> DataFrame:
    """The ``(name, constraint)`` rows of one rule set and tag.

    Matches are exact.  An unknown set or tag selects nothing; two selected
    rules with the same name raise :class:`RuleError` naming it.
    """
    selected = rules.where((F.col("rule_set") == rule_set) & (F.col("tag") == tag)).select("name", "constraint")
    duplicate = selected.groupBy("name").count().where("count > 1").orderBy("name").first()
    if duplicate:
        raise RuleError(f"duplicate rule name {duplicate['name']!r} in rule set {rule_set!r}, tag {tag!r}")
    return selected


def collect_rules(rules: DataFrame, rule_set: str | None = None, tag: str | None = None) -> list[Rule]:
    """Bring the rule table, which is configuration, to the driver.

    Rules keep the order in which the rule table lists them (its first
    occurrence, for a rule listed twice), so per-rule columns come out in a
    stable, familiar order.
    """
    rules = rules.withColumn("_pos", F.monotonically_increasing_id())
    if rule_set is not None:
        rules = rules.where(F.col("rule_set") == rule_set)
    if tag is not None:
        rules = rules.where(F.col("tag") == tag)
    unique = rules.groupBy("rule_set", "tag", "name", "constraint").agg(F.min("_pos").alias("_pos"))
    rows = sorted(unique.collect(), key=lambda r: r["_pos"])
    return [Rule(r["rule_set"], r["tag"], r["name"], r["constraint"]) for r in rows]


def rules_for_dataset(rules: DataFrame, rule_set: str, tag: str) -> list[Rule]:
    """Rules of one set and tag for an ingestion; names must be unique."""
    selected = collect_rules(rules, rule_set, tag)
    names = [r.name for r in selected]
    for name in names:
        if names.count(name) > 1:
            raise RuleError(f"duplicate rule name {name!r} in rule set {rule_set!r}, tag {tag!r}")
    return selected


# Conversions that throw on bad text under ANSI mode, and their NULL-returning
# counterparts.  Rules read landed text, so they are lenient.
_LENIENT_FUNCTIONS = {
    "to_date": "try_to_date",
    "to_timestamp": "try_to_timestamp",
    "cast": "try_cast",
    "to_number": "try_to_number",
}
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_LENIENT_PATTERN = re.compile(
    _QUOTED + r"|(?<![\w.`])(" + "|".join(_LENIENT_FUNCTIONS) + r")\s*\(", re.IGNORECASE | re.DOTALL)


def lenient(constraint: str) -> str:
    """Rewrite conversions so text that does not convert gives NULL, not an error; quoted text stays."""
    return _LENIENT_PATTERN.sub(lambda m: _LENIENT_FUNCTIONS[m[1].lower()] + "(" if m[1] else m[0], constraint)


def rule_expr(constraint: str) -> Column:
    """The rule outcome as a never-NULL boolean: TRUE passes, FALSE or NULL fail."""
    return F.coalesce(F.expr(lenient(constraint)).cast("boolean"), F.lit(False))


def missing_column(df: DataFrame, constraint: str) -> str | None:
    """The column a constraint names that ``df`` lacks, or None.

    A constraint that is not a condition raises :class:`RuleError`.  Resolution happens during analysis on the driver; no job runs.
    """
    try:
        outcome = df.select(F.expr(lenient(constraint))).schema[0].dataType
    except AnalysisException as exc:
        condition = exc.getCondition() or ""
        if condition.startswith("UNRESOLVED_COLUMN"):
            name = (exc.getMessageParameters() or {}).get("objectName", "")
            return name.replace("`", "").split(".")[-1]
        raise RuleError(f"constraint {constraint!r} cannot be evaluated: {exc}") from exc
    if not isinstance(outcome, (T.BooleanType, T.NullType)):
        raise RuleError(f"constraint {constraint!r} gives {outcome.simpleString()}, not true or false")
    return None


def check_rules(df: DataFrame, rules: list[Rule]) -> None:
    """Fail before any write when a rule names a missing column."""
    for rule in rules:
        column = missing_column(df, rule.constraint)
        if column is not None:
            raise RuleError(f"rule {rule.name!r} ({rule.tag}): {MISSING_COLUMN}{column}")


def pass_count_columns(rules: list[Rule], prefix: str = "_pass_") -> list[Column]:
    """Conditional counts of passing rows, one per rule, for an ``agg`` or ``observe``."""
    return [F.count_if(rule_expr(r.constraint)).alias(f"{prefix}{i}") for i, r in enumerate(rules)]


def rule_counts(df: DataFrame, rules: list[Rule], group_by: list[str] | None = None) -> DataFrame:
    """Passes and failures of every rule over ``df``, optionally per group.

    Output: the ``group_by`` columns, then ``rule_set, tag, name, rows,
    passed_records, failed_records, error``.  A rule naming a missing column
    gets NULL counts and ``error = 'missing column <name>'``.
    """
    group_by = group_by or []
    usable, broken = [], {}
    for rule in rules:
        column = missing_column(df, rule.constraint)
        if column is None:
            usable.append(rule)
        else:
            broken[rule] = MISSING_COLUMN + column
    aggs = [F.count(F.lit(1)).alias("_rows")] + pass_count_columns(usable)
    summary = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    entries = []
    for i, rule in enumerate(usable):
        passed = F.col(f"_pass_{i}")
        entries.append(F.struct(
            F.lit(rule.rule_set).alias("rule_set"), F.lit(rule.tag).alias("tag"), F.lit(rule.name).alias("name"),
            F.col("_rows").alias("rows"), passed.alias("passed_records"),
            (F.col("_rows") - passed).alias("failed_records"), F.lit(None).cast("string").alias("error")))
    for rule, error in broken.items():
        entries.append(F.struct(
            F.lit(rule.rule_set).alias("rule_set"), F.lit(rule.tag).alias("tag"), F.lit(rule.name).alias("name"),
            F.col("_rows").alias("rows"), F.lit(None).cast("bigint").alias("passed_records"),
            F.lit(None).cast("bigint").alias("failed_records"), F.lit(error).alias("error")))
    if not entries:
        return summary.select(*group_by, *[F.lit(None).cast(t).alias(n) for n, t in COUNT_COLUMNS]).where(F.lit(False))
    return summary.select(*group_by, F.inline(F.array(*entries)))


COUNT_COLUMNS = [("rule_set", "string"), ("tag", "string"), ("name", "string"), ("rows", "bigint"),
                  ("passed_records", "bigint"), ("failed_records", "bigint"), ("error", "string")]


def rule_flags(df: DataFrame, rules: list[Rule], keep: list[str]) -> DataFrame:
    """Per-row outcome of every rule: one boolean column per rule name, and
    ``failed_rules``, the names of the failed rules sorted ascending."""
    check_rules(df, rules)
    flags = [rule_expr(r.constraint).alias(r.name) for r in rules]
    failed = F.array_sort(F.filter(
        F.array(*[F.when(~F.col(r.name), F.lit(r.name)) for r in rules]) if rules else F.array().cast("array<string>"),
        lambda x: x.isNotNull()))
    return df.select(*keep, *flags).withColumn("failed_rules", failed)


def failed_rule_names(rules: list[Rule]) -> Column:
    """Sorted names of the rules a row fails (empty array when it passes all)."""
    if not rules:
        return F.array().cast("array<string>")
    names = F.array(*[F.when(~rule_expr(r.constraint), F.lit(r.name)) for r in rules])
    return F.array_sort(F.filter(names, lambda x: x.isNotNull()))
