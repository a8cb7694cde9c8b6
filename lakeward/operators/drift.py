"""How far the values of columns move from one period to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators.running import running_totals

# A value is kept in the part that has its type, so whole numbers of any size stay exact.
PARTS = {"whole": "bigint", "fraction": "double", "text": "string"}


def _entry(index: int, field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        part = "whole"
    elif isinstance(field.dataType, (T.FloatType, T.DoubleType, T.DecimalType)):
        part = "fraction"
    elif isinstance(field.dataType, T.StringType):
        part = "text"
    else:
        raise TypeError(f"column {field.name!r} of type {field.dataType.simpleString()} has no order to compare")
    return F.struct(F.lit(index).alias("i"), *[
        (value if name == part else F.lit(None)).cast(kind).alias(name) for name, kind in PARTS.items()])


def column_drift(df: DataFrame, period: Column, columns: list[str]) -> DataFrame:
    """One row per column and period with rows: ``period, column_name, rows, null_share, drift``.

    ``drift`` is the greatest difference between the shares of values not above some value, in
    this period and in the one before (the Kolmogorov-Smirnov distance), from 0 to 1.  It is
    NULL in the first period and where either has no values.  Rows without a period are passed
    over.  Text is ordered by code point, NaN is the greatest number.

    Values are counted first, so a frequent one is a single row in each period from then on.
    """
    fields = [df.schema[c] for c in columns]
    dated = df.select(period.alias("period"), *[F.col(f"`{c}`") for c in columns]).where("period IS NOT NULL")
    # One row per period: the windows below see no more than that.
    time = Window.orderBy("period")
    filled = F.array(*[F.count(F.col(f"`{c}`")) for c in columns])
    periods = dated.groupBy("period").agg(F.count("*").alias("rows"), filled.alias("filled")).withColumns({
        "next": F.lead("period").over(time), "filled_before": F.lag("filled").over(time)})

    values = dated.select("period", F.inline(F.array(*[_entry(i, f) for i, f in enumerate(fields)])))
    present = " OR ".join(f"{part} IS NOT NULL" for part in PARTS)
    counts = values.where(present).groupBy("i", "period", *PARTS).agg(F.count("*").alias("n"))
    # A count belongs to its own period and, as what came before, to the next one.
    zero = F.lit(0).cast("bigint")
    sides = counts.join(F.broadcast(periods.select("period", "next")), "period").select(
        "i", *PARTS, F.inline(F.array(
            F.struct(F.col("period"), F.col("n").alias("now"), zero.alias("before")),
            F.struct(F.col("next").alias("period"), zero.alias("now"), F.col("n").alias("before"))))).where("period IS NOT NULL")
    totals = running_totals(sides, ["i", "period"], [*PARTS], ["now", "before"])

    each = periods.select("period", "rows", F.posexplode("filled").alias("i", "n"), F.col("filled_before")).withColumn(
        "n_before", F.get("filled_before", F.col("i")))
    apart = F.abs(F.col("now") / F.col("n") - F.col("before") / F.col("n_before"))
    comparable = each.where("n > 0 AND n_before > 0").select("period", "i", "n", "n_before")
    drift = totals.join(F.broadcast(comparable), ["period", "i"]).groupBy("period", "i").agg(F.max(apart).alias("drift"))
    names = F.array(*[F.lit(c) for c in columns])
    return each.join(F.broadcast(drift), ["period", "i"], "left").select(
        "period", F.get(names, F.col("i")).alias("column_name"), "rows",
        ((F.col("rows") - F.col("n")) / F.col("rows")).alias("null_share"), "drift")
