"""Quality rules derived from what a table has held so far."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators.rules import Rule

FILLED, RANGE, LIST = "filled", "range", "list"
SUGGESTED = "suggested"


def _literal(value: object) -> str:
    """``value`` as Spark SQL text that reads back as exactly the same value."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def suggest_rules(history: DataFrame, rule_set: str, skip: tuple[str, ...] = (), most_listed: int = 20) -> list[Rule]:
    """Rules that every row of ``history`` passes, named ``<column>_<kind>``.

    Text and number columns with any value get them: ``filled`` if none of the values is NULL,
    ``range`` for numbers, and ``list`` for text with at most ``most_listed`` different values.
    NULL passes the last two, and NaN counts as the greatest number.

    The values of a text column are only gathered where a sketch has found few.  With so few
    values a sketch counts the cells that they fill, which can't be more than the values.
    """
    fields = [f for f in history.schema.fields if f.name not in skip and isinstance(f.dataType, (T.StringType, T.NumericType))]
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    if not fields:
        return []
    columns = {f.name: F.col(f"`{f.name}`") for f in fields}
    measures = [F.count("*").alias("rows"), *[F.count(columns[f.name]).alias(f"n{i}") for i, f in enumerate(fields)]]
    for i, field in enumerate(fields):
        if field.name in texts:
            measures.append(F.approx_count_distinct(columns[field.name], 0.02).alias(f"kinds{i}"))
        else:
            measures += [F.min(columns[field.name]).alias(f"low{i}"), F.max(columns[field.name]).alias(f"high{i}")]
    seen = history.agg(*measures).first()
    few = [f.name for i, f in enumerate(fields) if f.name in texts and seen[f"n{i}"] and seen[f"kinds{i}"] <= most_listed + 1]
    found = history.agg(*[F.sort_array(F.collect_set(columns[name])).alias(name) for name in few]).first() if few else None
    lists = dict(zip(few, found)) if few else {}

    rules = []
    for i, field in enumerate(fields):
        if not seen[f"n{i}"]:
            continue
        name = "`" + field.name.replace("`", "``") + "`"
        kinds = {}
        if seen[f"n{i}"] == seen["rows"]:
            kinds[FILLED] = f"{name} IS NOT NULL"
        if field.name not in texts:
            kinds[RANGE] = f"{name} IS NULL OR {name} BETWEEN {_literal(seen[f'low{i}'])} AND {_literal(seen[f'high{i}'])}"
        elif field.name in lists and len(lists[field.name]) <= most_listed:
            kinds[LIST] = f"{name} IS NULL OR {name} IN ({', '.join(map(_literal, lists[field.name]))})"
        rules += [Rule(rule_set, SUGGESTED, f"{field.name}_{kind}", constraint) for kind, constraint in kinds.items()]
    return rules
