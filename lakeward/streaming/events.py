"""Streaming jobs over landed event files: de-duplication and exact counts.

* :func:`dedupe_stream` keeps each event once, as its earliest-landed copy.
  Every micro-batch appends the earliest copy of each of its keys, exactly
  once; a view takes the earliest of those.  A batch costs work in proportion
  to itself, whatever is stored, and the result depends neither on the order
  of files nor on how they are cut into batches.
* :func:`distinct_counts_stream` keeps exact distinct counts per group with
  Spark's state store: a streaming ``dropDuplicates`` remembers every
  (kind, key, group) pair once, and a ``complete``-mode aggregate re-emits the
  small per-group result each batch.  State grows with distinct pairs, the
  output only with the number of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators.latest import earliest_by_key
from lakeward.session import join_path, listing_parallelism, state_partitions
from lakeward.sinks import fs
from lakeward.sinks.batches import append_batch, ensure_batch_table
from lakeward.sinks.tables import register_table


def file_stream(spark: SparkSession, landing: str, schema: T.StructType, file_format: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files as a stream, oldest file first, in bounded micro-batches."""
    reader = (spark.readStream.format(file_format).schema(schema)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", f"*.{file_format}"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def drain(spark: SparkSession, stream_writer, checkpoint: str) -> None:
    """Run a stream until everything available is processed, then stop."""
    with listing_parallelism(spark):
        query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()


def dedupe_stream(spark: SparkSession, landing: str, root: str, table: str, schema: T.StructType,
                  key: str, order: list[str], max_files_per_trigger: int | None = 1000,
                  comment: str | None = None) -> DataFrame:
    """Stream landed rows into ``table`` holding each ``key`` once (earliest by ``order``).

    Files may land in any order and overlap in time.  ``table`` is a view over
    ``<table>_copies``, so it is current as soon as a batch is committed.
    """
    columns = [f.name for f in schema.fields]
    copies, location, staging = f"{table}_copies", join_path(root, "copies"), join_path(root, "staging")
    ensure_batch_table(spark, copies, location, schema, comment)
    row, rank = (", ".join(f"`{c}`" for c in names) for names in (columns, order))
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT earliest.* FROM (SELECT min_by(struct({row}), struct({rank})) "
              f"AS earliest FROM {copies} GROUP BY `{key}`)")

    def append(batch: DataFrame, batch_id: int) -> None:
        append_batch(spark, copies, location, staging, earliest_by_key(batch, [key], order).select(*columns), batch_id)

    stream = file_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
    drain(spark, stream.writeStream.foreachBatch(append), join_path(root, "checkpoint"))
    return spark.table(table)


def _publish_version(spark: SparkSession, table: str, root: str, batch: DataFrame, batch_id: int,
                     comment: str | None) -> None:
    """Write a complete result as version ``batch_id`` and point ``table`` at it."""
    folder = join_path(root, "versions", f"v={batch_id}")
    if not fs.exists(spark, join_path(folder, "_SUCCESS")):
        batch.write.mode("overwrite").parquet(folder)
    register_table(spark, table, folder, comment)


def complete_result_stream(spark: SparkSession, result: DataFrame, root: str, table: str,
                           comment: str | None = None) -> DataFrame:
    """Run a complete-mode aggregate, keeping ``table`` at the latest full result.

    Each batch's result is written to its own version folder; the name moves
    to the newest one, so readers never see a partial result.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        _publish_version(spark, table, root, batch, batch_id, comment)

    with state_partitions(spark):
        drain(spark, result.writeStream.outputMode("complete").foreachBatch(process), join_path(root, "checkpoint"))
    if not spark.catalog.tableExists(table):
        return result.sparkSession.createDataFrame([], result.schema)
    return spark.table(table)


def distinct_counts_stream(spark: SparkSession, stream: DataFrame, groups: dict[str, Column],
                           counted: dict[str, Column], root: str, table: str, comment: str | None = None) -> DataFrame:
    """Exact distinct counts per group over a stream, each value counted once.

    ``groups`` maps output names to grouping expressions; ``counted`` maps an
    output column to the value whose distinct non-NULL occurrences it counts.
    """
    group_names = [f"_g{i}" for i in range(len(groups))]
    keyed = stream.select(*[g.alias(n) for g, n in zip(groups.values(), group_names)],
                          *[c.cast("string").alias(f"_v_{name}") for name, c in counted.items()])
    parts = [keyed.where(F.col(f"_v_{name}").isNotNull())
             .select(F.lit(name).alias("_kind"), F.col(f"_v_{name}").alias("_value"), *group_names)
             for name in counted]
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionByName(p)
    distinct = pairs.dropDuplicates(["_kind", "_value", *group_names])
    result = distinct.groupBy(*group_names).agg(
        *[F.count_if(F.col("_kind") == name).alias(name) for name in counted])
    result = result.select(*[F.col(n).alias(o) for n, o in zip(group_names, groups)], *counted)
    return complete_result_stream(spark, result, root, table, comment)
