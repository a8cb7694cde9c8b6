"""Reading the pipeline event log: its schema and the fields held in ``details``.

``details`` is JSON text.  It is parsed once per row, as a whole, so a cut-off
document never yields half its fields; the few fields that reports need are then
read one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORIGIN_TYPE = T.StructType([
    T.StructField("pipeline_id", T.StringType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("update_id", T.StringType()),
    T.StructField("flow_name", T.StringType()),
])

# Schema of an event log as lakeward writes and reads it.
EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("origin", ORIGIN_TYPE),
    T.StructField("details", T.StringType()),
    T.StructField("error", T.StringType()),
])

EVENT_COLUMNS = [f.name for f in EVENT_LOG_SCHEMA.fields]

EXPECTATIONS_PATH = "$.flow_progress.data_quality.expectations"

# Event types and states named by the reports.
CREATE_UPDATE = "create_update"
FLOW_PROGRESS = "flow_progress"
UPDATE_PROGRESS = "update_progress"
RUNNING = "RUNNING"
FINAL_STATES = ("COMPLETED", "FAILED")


def with_details(events: DataFrame) -> DataFrame:
    """Add the progress fields of ``details``.

    Added columns: ``details_valid`` (one complete JSON object and nothing
    else), ``status``, ``num_output_rows``, ``dropped_records``, ``expectations``
    (JSON text of the rule array), ``expectation_items`` (the parsed array)
    and ``update_state``.  All are NULL when ``details`` is not valid JSON.  A
    field that does not fit its type is NULL and leaves the others alone.
    """
    # Wrapped in an array, text with anything after its first value either does
    # not parse or has more than one element.
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col("details"), F.lit("]"))), "$", "array<variant>")
    valid = (F.size(values) == 1) & F.schema_of_variant(F.get(values, F.lit(0))).startswith("OBJECT")

    def read(item: Column, path: str) -> Column:
        return F.try_variant_get(item, path, "string")

    def rule(item: Column) -> Column:
        return F.struct(
            read(item, "$.name").alias("name"), read(item, "$.dataset").alias("dataset"),
            read(item, "$.passed_records").try_cast("bigint").alias("passed_records"),
            read(item, "$.failed_records").try_cast("bigint").alias("failed_records"))

    details = F.col("_d")
    return (
        events.withColumn("_d", F.when(valid, F.get(values, F.lit(0))))
        .withColumn("details_valid", details.isNotNull())
        .withColumn("status", read(details, "$.flow_progress.status"))
        .withColumn("num_output_rows", read(details, "$.flow_progress.metrics.num_output_rows").try_cast("bigint"))
        .withColumn("dropped_records", read(details, "$.flow_progress.data_quality.dropped_records").try_cast("bigint"))
        .withColumn("expectation_items", F.transform(F.try_variant_get(details, EXPECTATIONS_PATH, "array<variant>"), rule))
        .withColumn("expectations", F.when(F.col("details_valid"), F.get_json_object("details", EXPECTATIONS_PATH)))
        .withColumn("update_state", read(details, "$.update_progress.state"))
        .drop("_d")
    )


def newest_first() -> list[Column]:
    """Event order of every "latest" report: timestamp, then id, both descending."""
    return [F.col("timestamp").desc(), F.col("id").desc()]
