"""Column profiles: one summary row per column.

Each row is unpivoted into one entry per column (column index, the value as a
double when numeric, its length when a string, and as text for distinct
counting), and a single aggregate grouped by the column index computes every
statistic but the least and greatest text.  Grouping by column keeps each HyperLogLog++ sketch in its own
small buffer and lets partial aggregation reduce every partition to one row
per column before the shuffle, so the exchange is tiny whatever the table
size.  Distinct counts are approximate by default and exact on request (the
exact form shuffles the distinct (column, value) pairs).

Spark keeps changing text in an aggregate only by sorting its groups.  So text extremes
come from an aggregate over the whole table, which has no groups and needs no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

PROFILE_COLUMNS = ["column_name", "data_type", "rows", "nulls", "null_fraction", "distinct_count", "min_num",
                   "max_num", "mean", "stddev", "min_text", "max_text", "min_length", "max_length"]


def _entry(index: int, field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    numeric = isinstance(field.dataType, NUMERIC_TYPES)
    text = isinstance(field.dataType, T.StringType)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        # -0.0 and 0.0 are one value, as in grouping
        key = F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        key = F.to_json(c)
    else:
        key = c.cast("string")
    return F.struct(
        F.lit(index).alias("i"),
        key.alias("k"),
        (c.cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
        (F.char_length(c) if text else F.lit(None).cast("int")).alias("len"),
    )


def _text_extremes(df: DataFrame) -> DataFrame:
    """``i, min_text, max_text`` for every text column ``i``."""
    columns = [(i, F.col(f"`{f.name}`")) for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.StringType)]
    if not columns:
        return df.sparkSession.range(0).selectExpr("CAST(id AS INT) AS i", "'' AS min_text", "'' AS max_text")
    found = df.agg(*[F.struct(F.lit(i).alias("i"), F.min(c).alias("min_text"), F.max(c).alias("max_text")).alias(f"c{i}")
                     for i, c in columns])
    return found.select(F.inline(F.array(*found.columns)))


def profile_columns(df: DataFrame, exact: bool = False, rsd: float = 0.02) -> DataFrame:
    """Summarise every column of ``df``.

    Per column: type name, rows, nulls, null fraction, distinct non-NULL
    values; for numbers min, max, mean and sample deviation as doubles; for
    text the least and greatest value (code-point order) and the shortest and
    longest length in characters.  Statistics that do not apply are NULL.
    """
    fields = df.schema.fields
    if not fields:
        return df.sparkSession.createDataFrame([], "column_name string").select(
            *[F.lit(None).alias(c) for c in PROFILE_COLUMNS]).limit(0)
    entries = df.select(F.inline(F.array(*[_entry(i, f) for i, f in enumerate(fields)])), F.lit(1).alias("w"))
    # One empty entry per column, so an empty table still gets a row per column.
    seeds = df.sparkSession.range(len(fields)).select(
        F.col("id").cast("int").alias("i"), F.lit(None).cast("string").alias("k"),
        F.lit(None).cast("double").alias("num"), F.lit(None).cast("int").alias("len"), F.lit(0).alias("w"))
    distinct = F.count_distinct("k") if exact else F.approx_count_distinct("k", rsd)
    stats = entries.unionByName(seeds).groupBy("i").agg(
        F.sum("w").cast("bigint").alias("rows"), F.count("k").alias("_non_null"), distinct.alias("distinct_count"),
        F.min("num").alias("min_num"), F.max("num").alias("max_num"), F.avg("num").alias("mean"),
        F.stddev_samp("num").alias("stddev"), F.min("len").alias("min_length"), F.max("len").alias("max_length"))
    stats = stats.join(F.broadcast(_text_extremes(df)), "i", "left")  # one row per column at most
    names = F.array(*[F.lit(f.name) for f in fields])
    types = F.array(*[F.lit(f.dataType.simpleString()) for f in fields])
    nulls = F.col("rows") - F.col("_non_null")
    return stats.select(
        F.element_at(names, F.col("i") + 1).alias("column_name"),
        F.element_at(types, F.col("i") + 1).alias("data_type"),
        "rows", nulls.alias("nulls"),
        F.when(F.col("rows") > 0, nulls.cast("double") / F.col("rows").cast("double")).alias("null_fraction"),
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
        "min_num", "max_num", "mean", "stddev", "min_text", "max_text", "min_length", "max_length")
