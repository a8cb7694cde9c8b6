"""Streaming jobs over the event log and landed invoice lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.dates import US_24H_MINUTE_FORMAT, parse_utc
from lakeward.functions.event_log import EVENT_LOG_SCHEMA, FLOW_PROGRESS, RUNNING, with_details
from lakeward.session import join_path, state_partitions
from lakeward.streaming.events import complete_result_stream, drain, file_stream


def quality_metrics_stream(spark: SparkSession, log_landing: str, root: str, table: str = "quality_metrics_live",
                           max_files_per_trigger: int | None = 100) -> DataFrame:
    """Keep per (pipeline, update, dataset, rule) pass/fail totals current from
    an event log read as a stream.

    Only RUNNING progress events with a parseable rule array contribute; an
    event id arriving again in a later batch is dropped by the state store.  ``events``
    counts an event once for each of its rules, even if its array lists the rule twice.
    """
    events = file_stream(spark, log_landing, EVENT_LOG_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    progress = with_details(events.where(F.col("event_type") == FLOW_PROGRESS))
    progress = progress.where((F.col("status") == RUNNING) & F.col("origin.update_id").isNotNull()
                              & F.col("expectation_items").isNotNull())
    once = progress.select("id", F.col("origin.pipeline_name").alias("pipeline_name"),
                           F.col("origin.update_id").alias("update_id"),
                           _one_entry_per_rule("expectation_items").alias("expectation_items")).dropDuplicates(["id"])
    rows = once.select("id", "pipeline_name", "update_id", F.inline("expectation_items"))
    totals = rows.groupBy("pipeline_name", "update_id", "dataset", F.col("name").alias("expectation")).agg(
        F.sum("passed_records").cast("bigint").alias("passing_records"),
        F.sum("failed_records").cast("bigint").alias("failing_records"),
        F.count(F.lit(1)).alias("events"))
    return complete_result_stream(spark, totals, root, table,
                                  comment="Pass/fail totals per pipeline, update, dataset and rule")


def _one_entry_per_rule(items: str) -> Column:
    """A rule array in which entries with the same dataset and name are added up."""
    def added(rule: Column, counter: str) -> Column:
        same = F.filter(items, lambda i: i["dataset"].eqNullSafe(rule["dataset"]) & i["name"].eqNullSafe(rule["name"])
                        & i[counter].isNotNull())
        total = F.aggregate(same, F.lit(0).cast("bigint"), lambda total, i: total + i[counter])
        return F.when(F.size(same) > 0, total).alias(counter)

    rules = F.array_distinct(F.transform(items, lambda i: F.struct(i["dataset"].alias("dataset"), i["name"].alias("name"))))
    return F.transform(rules, lambda rule: F.struct(
        rule["name"].alias("name"), rule["dataset"].alias("dataset"), added(rule, "passed_records"), added(rule, "failed_records")))


def windowed_line_counts(spark: SparkSession, landing: str, root: str, schema, lateness: str = "6 hours",
                         window: str = "1 hour", max_files_per_trigger: int | None = 200) -> DataFrame:
    """Hourly invoice-line counts by invoice time, with a lateness watermark.

    A line whose window had closed when it arrived (the watermark, the latest
    invoice time seen minus ``lateness``, had passed its end) is dropped.  Each
    batch writes the new totals of the windows it touched; a window's total only
    grows, so its greatest one counts, and windows still open are there too.
    """
    lines = file_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
    timed = lines.select(parse_utc("InvoiceDate", US_24H_MINUTE_FORMAT).alias("invoice_ts")).where(
        F.col("invoice_ts").isNotNull())
    counts = (timed.withWatermark("invoice_ts", lateness).groupBy(F.window("invoice_ts", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("lines"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines"))
    out = join_path(root, "hourly_lines")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(out, f"batch={batch_id}"))

    with state_partitions(spark):
        drain(spark, counts.writeStream.outputMode("update").foreachBatch(write), join_path(root, "checkpoint"))
    totals = spark.read.schema(counts.schema).option("recursiveFileLookup", "true").parquet(out)
    return totals.groupBy("window_start", "window_end").agg(F.max("lines").alias("lines"))
