"""Running totals over sorted groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.session import checkpoint_root


def running_totals(rows: DataFrame, group: list[str], order: list[str], values: list[str]) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its total up to and including the row's place in ``order``.

    Rows that tie see each other's values.  All rows are range-partitioned by group and order, so a
    group with most of them covers many partitions; the partitions' own totals, a few numbers each,
    say what each one starts from.  Partition borders are sampled, so the partitioned rows are
    checkpointed before they are read twice.
    """
    checkpoint_root(rows.sparkSession)
    placed = rows.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*group, "_part").agg(*[F.sum(v).alias(f"_{v}") for v in values]).select(
        *group, "_part", *[F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).alias(f"_{v}") for v in values])
    inside = Window.partitionBy(*group, "_part").orderBy(*order)
    summed = placed.withColumns({v: F.sum(v).over(inside) for v in values}).join(starts, [*group, "_part"])
    return summed.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).select(*rows.columns)
