"""Gapless row numbers within groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: Column, bucket: Column, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``; a column of that name is replaced.

    Rows are ordered by ``bucket`` and, inside it, by ``order``.  Only a bucket of
    a group is ever sorted together; the buckets' row counts, summed up in
    order, give where each one starts.  A group that holds most of the rows is
    thus dealt over as many tasks as it has buckets.  Nulls form a group too.  The
    columns of ``rows`` travel packed, so their names may be any.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() != name.lower()]
    packed = rows.select(F.struct(*kept).alias("row"), group.alias("group"), bucket.alias("bucket"), F.struct(*order).alias("order"))
    counts = packed.groupBy(F.col("group").alias("of_group"), F.col("bucket").alias("of_bucket")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("of_group").orderBy("of_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    inside = F.row_number().over(Window.partitionBy("group", "bucket").orderBy("order"))
    same = F.col("group").eqNullSafe(F.col("of_group")) & F.col("bucket").eqNullSafe(F.col("of_bucket"))
    place = (F.col("start") + F.col("inside") - 1).cast("long")
    return packed.withColumn("inside", inside).join(starts, same).select("row.*", place.alias(name))


def scattered(rows: DataFrame, seed: int = 0) -> tuple[Column, Column]:
    """A bucket and an order that deal ``rows`` evenly and in a repeatable shuffled order."""
    buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Maps have no hash of their own.
    columns = [F.to_json(F.struct(F.col(f"`{c}`"))) if "map<" in kind else F.col(f"`{c}`") for c, kind in rows.dtypes]
    order = F.xxhash64(F.lit(seed), *columns)
    return F.pmod(order, F.lit(buckets)), order
