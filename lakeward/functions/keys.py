"""Short keys that stand for many or long columns when rows are grouped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEEDS = (0, 1)


def plain_columns(df: DataFrame) -> list[str]:
    """The columns that :func:`row_key` takes: none that are nested, and no text with a collation of its own."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.AtomicType)
            and (f.dataType == T.StringType() or not isinstance(f.dataType, T.StringType))]


def row_key(*columns: str) -> list[Column]:
    """128 bits that are equal for rows equal in all ``columns``, to group by in place of these columns.

    Spark's hash is 64 bits long, so two with seeds of their own are taken: one alone would mix up
    rows of tables with billions of them.  It passes over NULL, so whether a value is NULL is hashed
    too; else ``(NULL, 'a')`` and ``('a', NULL)`` would be the same.
    """
    values = [part for name in columns for part in (F.isnull(name), F.col(name))]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_key{seed}") for seed in SEEDS]
