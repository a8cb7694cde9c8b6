"""Reports over a pipeline event log.

An event log has one row per event (see ``functions.event_log``).  Events can
be delivered twice (same ``id``, same row), arrive out of time order and carry
truncated ``details``.  Every report filters on real columns first, so the
filters reach the Parquet scan, parses ``details`` once, and de-duplicates by
``id`` only where an event must count once.  "Latest" questions are top-1
selections or ``max`` over a ``(timestamp, id)`` struct, never a global sort
or a window over a whole pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.dates import utc_date, utc_month
from lakeward.functions.event_log import (
    CREATE_UPDATE, EVENT_COLUMNS, FINAL_STATES, FLOW_PROGRESS, RUNNING, UPDATE_PROGRESS,
    newest_first, with_details,
)
from lakeward.operators.broadcasts import broadcast_if_small
from lakeward.operators.latest import previous_in_key


def of_pipeline(events: DataFrame, pipeline: str | None) -> DataFrame:
    """Events whose origin names ``pipeline`` (all events when None)."""
    if pipeline is None:
        return events
    return events.where(F.col("origin.pipeline_name") == pipeline)


def dedupe_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each event once.

    Rows with the same id are copies of one event, so de-duplicating whole
    rows is exact.  Projecting the needed ``columns`` first keeps the shuffle
    narrow, and a row-level ``distinct`` is a hash aggregate, where keeping
    one row per id would need a sort-based one.
    """
    if columns is not None:
        events = events.select(*columns)
    return events.distinct()


def event_log_scan(events: DataFrame, table: str) -> DataFrame:
    """All events of the pipelines that define ``table`` (flow name, exact match).

    Few pipelines define a table, so their ids go to the log, not the log to them.
    """
    pipelines = events.where(F.col("origin.flow_name") == table).select(
        F.col("origin.pipeline_id").alias("_pipeline_id")).distinct()
    pipelines = broadcast_if_small(pipelines)
    return events.join(pipelines, events["origin.pipeline_id"] == pipelines["_pipeline_id"], "left_semi")


def project_event_fields(events: DataFrame) -> DataFrame:
    """One flat row per event: origin fields and the progress fields of ``details``."""
    return with_details(events).select(
        "id", "timestamp", "event_type",
        F.col("origin.pipeline_name").alias("pipeline_name"),
        F.col("origin.update_id").alias("update_id"),
        F.col("origin.flow_name").alias("flow_name"),
        "num_output_rows", "status", "dropped_records", "expectations")


def running_progress(events: DataFrame) -> DataFrame:
    """Flow progress events with status RUNNING (exact case), columns unchanged."""
    parsed = with_details(events.where(F.col("event_type") == FLOW_PROGRESS))
    return parsed.where(F.col("status") == RUNNING).select(*EVENT_COLUMNS)


def flow_progress_history(events: DataFrame, pipeline: str) -> DataFrame:
    """A pipeline's flow progress events, each once, newest first."""
    progress = dedupe_events(of_pipeline(events, pipeline).where(F.col("event_type") == FLOW_PROGRESS),
                             ["id", "timestamp", "origin", "details"])
    return (with_details(progress)
            .select("id", "timestamp", F.col("origin.flow_name").alias("flow_name"),
                    "num_output_rows", "status", "dropped_records", "expectations")
            .orderBy(*newest_first()))


def latest_running_progress(events: DataFrame, pipeline: str) -> DataFrame:
    """The single newest RUNNING progress event of a pipeline (ties to the greater id)."""
    progress = with_details(of_pipeline(events, pipeline).where(F.col("event_type") == FLOW_PROGRESS))
    return (progress.where(F.col("status") == RUNNING)
            .orderBy(*newest_first()).limit(1)
            .select("id", "timestamp",
                    F.col("origin.update_id").alias("update_id"),
                    F.col("origin.flow_name").alias("flow_name"),
                    "num_output_rows", "status", "dropped_records", "expectations", "expectation_items"))


def latest_expectations(events: DataFrame, pipeline: str) -> DataFrame:
    """One row per rule of the newest RUNNING progress event."""
    latest = latest_running_progress(events, pipeline)
    return latest.select("id", F.inline("expectation_items")).select(
        "id", "name", "dataset", "passed_records", "failed_records")


def latest_update(events: DataFrame, pipeline: str) -> DataFrame:
    """The update id of the pipeline's newest ``create_update`` event, as ``id``."""
    return (of_pipeline(events, pipeline).where(F.col("event_type") == CREATE_UPDATE)
            .orderBy(*newest_first()).limit(1)
            .select(F.col("origin.update_id").alias("id")))


def _expectation_rows(progress: DataFrame) -> DataFrame:
    """One row per rule entry of each progress event (parseable details only)."""
    return progress.select("*", F.inline("expectation_items"))


def events_of_latest_update(events: DataFrame, pipeline: str) -> DataFrame:
    """The pipeline's flow progress events that belong to its latest update.

    The latest update is one row (a top-1), so joining to it is a broadcast
    of a proven single row.
    """
    latest = latest_update(events, pipeline)
    progress = of_pipeline(events, pipeline).where(F.col("event_type") == FLOW_PROGRESS)
    return progress.join(F.broadcast(latest), progress["origin.update_id"] == latest["id"], "left_semi")


def expectation_totals(events: DataFrame, pipeline: str) -> DataFrame:
    """Passed and failed totals per dataset and rule over the latest update."""
    progress = events_of_latest_update(events, pipeline)
    rows = _expectation_rows(with_details(dedupe_events(progress, ["id", "details"])))
    return (rows.groupBy("dataset", F.col("name").alias("expectation"))
            .agg(F.sum("passed_records").cast("bigint").alias("passing_records"),
                 F.sum("failed_records").cast("bigint").alias("failing_records")))


def _fail_rate(passed: str, failed: str) -> F.Column:
    total = F.col(passed) + F.col(failed)
    return F.when(total != 0, F.col(failed).cast("double") / total.cast("double"))


def expectation_history(events: DataFrame) -> DataFrame:
    """Totals per pipeline, update, dataset and rule over the whole log, with the
    update's start time from its ``create_update`` event."""
    events = dedupe_events(events.where(F.col("event_type").isin(FLOW_PROGRESS, CREATE_UPDATE)),
                           ["id", "timestamp", "event_type", "origin", "details"])
    keyed = events.select("*", F.col("origin.pipeline_name").alias("pipeline_name"),
                          F.col("origin.update_id").alias("update_id")).where(F.col("update_id").isNotNull())
    progress = with_details(keyed.where(F.col("event_type") == FLOW_PROGRESS))
    totals = (_expectation_rows(progress)
              .groupBy("pipeline_name", "update_id", "dataset", F.col("name").alias("expectation"))
              .agg(F.sum("passed_records").cast("bigint").alias("passing_records"),
                   F.sum("failed_records").cast("bigint").alias("failing_records")))
    starts = (keyed.where(F.col("event_type") == CREATE_UPDATE)
              .groupBy("pipeline_name", "update_id")
              .agg(F.min("timestamp").alias("update_started_at")))
    return (totals.join(starts, ["pipeline_name", "update_id"], "left")
            .select("pipeline_name", "update_id", "dataset", "expectation", "passing_records",
                    "failing_records", _fail_rate("passing_records", "failing_records").alias("fail_rate"),
                    "update_started_at"))


def rule_failure_changes(events: DataFrame) -> DataFrame:
    """How each rule's failure rate moved from one update to the next in which it had records.

    Updates follow each other by their earliest event, so one whose ``create_update`` event
    is missing keeps its place, then by id.
    """
    rates = expectation_history(events).where(F.col("passing_records") + F.col("failing_records") > 0).drop("update_started_at")
    times = events.where(F.col("origin.update_id").isNotNull()).groupBy(
        F.col("origin.pipeline_name").alias("_pipeline"), F.col("origin.update_id").alias("_update")).agg(
        F.min("timestamp").alias("updated_at"))
    timed = rates.join(times, F.col("pipeline_name").eqNullSafe(F.col("_pipeline")) & (F.col("update_id") == F.col("_update")))
    rules = ["pipeline_name", "dataset", "expectation"]
    return previous_in_key(timed, rules, ["updated_at", "update_id"], ["update_id", "fail_rate"], utc_month("updated_at")).select(
        *rules, "update_id", "updated_at", "fail_rate", F.col("previous.update_id").alias("previous_update_id"),
        F.col("previous.fail_rate").alias("previous_fail_rate"), (F.col("fail_rate") - F.col("previous.fail_rate")).alias("change"))


def table_load_status(events: DataFrame) -> DataFrame:
    """When each flow's table was last loaded, last received rows and last failed, and how often it failed.

    The newest event is the one with the greatest timestamp, then the greatest id.
    """
    flows = dedupe_events(events.where((F.col("event_type") == FLOW_PROGRESS) & F.col("origin.flow_name").isNotNull()),
                          ["id", "timestamp", "origin", "details", "error"])

    def newest(condition: F.Column, *fields: str) -> F.Column:
        return F.max(F.when(condition, F.struct("timestamp", "id", *fields)))

    completed, failed = F.col("status") == "COMPLETED", F.col("status") == "FAILED"
    status = with_details(flows).groupBy(
        F.col("origin.pipeline_name").alias("pipeline_name"), F.col("origin.flow_name").alias("flow_name")).agg(
        newest(completed | failed, "status").alias("ended"), newest(completed).alias("completed"),
        newest((F.col("status") == RUNNING) & (F.col("num_output_rows") > 0)).alias("fed"),
        F.count_if(failed).alias("failures"), newest(failed, "error").alias("failed"))
    return status.select(
        "pipeline_name", "flow_name", F.col("ended.status").alias("last_status"),
        F.col("completed.timestamp").alias("last_completed_at"), F.col("fed.timestamp").alias("last_rows_at"), "failures",
        F.col("failed.timestamp").alias("last_failed_at"), F.col("failed.error").alias("last_error"))


def rule_failure_daily(events: DataFrame) -> DataFrame:
    """Daily pass and fail totals per dataset and rule from RUNNING progress events."""
    progress = with_details(dedupe_events(events.where(F.col("event_type") == FLOW_PROGRESS),
                                          ["id", "timestamp", "details"]))
    rows = _expectation_rows(progress.where(F.col("status") == RUNNING))
    return (rows.groupBy(utc_date("timestamp").alias("day"), "dataset", F.col("name").alias("expectation"))
            .agg(F.sum("passed_records").cast("bigint").alias("passing_records"),
                 F.sum("failed_records").cast("bigint").alias("failing_records"))
            .withColumn("fail_rate", _fail_rate("passing_records", "failing_records")))


def _final_update_states(events: DataFrame) -> DataFrame:
    """Per (pipeline_name, update_id): the newest update_progress event whose state is final."""
    progress = with_details(events.where(F.col("event_type") == UPDATE_PROGRESS))
    final = progress.where(F.col("update_state").isin(*FINAL_STATES))
    newest = F.max(F.struct(F.col("timestamp"), F.col("id"), F.col("update_state"))).alias("_final")
    return (final.groupBy(F.col("origin.pipeline_name").alias("pipeline_name"),
                          F.col("origin.update_id").alias("update_id"))
            .agg(newest)
            .select("pipeline_name", "update_id", F.col("_final.timestamp").alias("ended_at"),
                    F.col("_final.update_state").alias("final_state")))


def latest_update_summary(events: DataFrame) -> DataFrame:
    """Per pipeline: newest update, when it started and its final state (NULL while running)."""
    creates = events.where(F.col("event_type") == CREATE_UPDATE)
    newest = (creates.groupBy(F.col("origin.pipeline_name").alias("pipeline_name"))
              .agg(F.max(F.struct("timestamp", "id", F.col("origin.update_id").alias("update_id"))).alias("_n"))
              .select("pipeline_name", F.col("_n.update_id").alias("latest_update_id"),
                      F.col("_n.timestamp").alias("started_at")))
    finals = _final_update_states(events).withColumnRenamed("update_id", "latest_update_id")
    return (newest.join(finals, ["pipeline_name", "latest_update_id"], "left")
            .select("pipeline_name", "latest_update_id", "started_at", "final_state"))


def update_outcomes(events: DataFrame) -> DataFrame:
    """One summary row per pipeline update: start, end, final state, batches, rows written."""
    events = dedupe_events(events.where(F.col("origin.update_id").isNotNull()),
                           ["id", "timestamp", "event_type", "origin", "details"])
    parsed = with_details(events).select(
        F.col("origin.pipeline_name").alias("pipeline_name"), F.col("origin.update_id").alias("update_id"),
        F.col("origin.flow_name").alias("flow_name"), "id", "timestamp", "event_type", "status",
        "num_output_rows", "update_state")
    is_running = (F.col("event_type") == FLOW_PROGRESS) & (F.col("status") == RUNNING)
    is_final = (F.col("event_type") == UPDATE_PROGRESS) & F.col("update_state").isin(*FINAL_STATES)
    is_failed_flow = (F.col("event_type") == FLOW_PROGRESS) & (F.col("status") == "FAILED")
    summary = parsed.groupBy("pipeline_name", "update_id").agg(
        F.min(F.when(F.col("event_type") == CREATE_UPDATE, F.col("timestamp"))).alias("started_at"),
        F.max(F.when(is_final, F.struct("timestamp", "id", "update_state"))).alias("_final"),
        F.count_if(is_running).alias("batches"),
        F.coalesce(F.sum(F.when(is_running, F.col("num_output_rows"))), F.lit(0)).cast("bigint").alias("output_rows"),
        F.count_distinct(F.when(is_failed_flow, F.col("flow_name"))).alias("failed_flows"),
    )
    return summary.select("pipeline_name", "update_id", "started_at",
                          F.col("_final.timestamp").alias("ended_at"),
                          F.col("_final.update_state").alias("final_state"),
                          "batches", "output_rows", "failed_flows")


def flow_volume_outliers(events: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Batches whose output rows lie more than ``threshold`` deviations from their flow's mean.

    Statistics come from one aggregate per flow and go to the batches, so no
    task holds all batches of a flow.
    """
    progress = with_details(dedupe_events(events.where(F.col("event_type") == FLOW_PROGRESS),
                                          ["id", "timestamp", "origin", "details"]))
    batches = progress.where((F.col("status") == RUNNING) & F.col("num_output_rows").isNotNull()).select(
        "id", F.col("origin.pipeline_name").alias("pipeline_name"), F.col("origin.flow_name").alias("flow_name"),
        F.col("origin.update_id").alias("update_id"), "timestamp", "num_output_rows")
    stats = batches.groupBy("pipeline_name", "flow_name").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("num_output_rows").alias("_mean"),
        F.stddev_samp("num_output_rows").alias("_sd"))
    stats = broadcast_if_small(stats.where((F.col("_n") >= 2) & (F.col("_sd") > 0)))
    joined = batches.join(stats, ["pipeline_name", "flow_name"], "inner")
    z = (F.col("num_output_rows") - F.col("_mean")) / F.col("_sd")
    return (joined.where(F.abs(F.col("num_output_rows") - F.col("_mean")) > F.lit(threshold) * F.col("_sd"))
            .select("id", "pipeline_name", "flow_name", "update_id", "timestamp", "num_output_rows",
                    z.cast("double").alias("z")))


def malformed_event_details(events: DataFrame) -> DataFrame:
    """Events whose ``details`` is not one complete JSON object (NULL counts), each once."""
    parsed = with_details(dedupe_events(events, ["id", "timestamp", "event_type", "origin", "details"]))
    return parsed.where(~F.col("details_valid")).select(
        "id", "timestamp", "event_type", F.col("origin.pipeline_name").alias("pipeline_name"), "details")


def batch_history(events: DataFrame, pipeline: str) -> DataFrame:
    """One row per committed batch and rule of a pipeline: the batch's update,
    event, time, flow, rows written and that rule's passed and failed counts."""
    progress = with_details(dedupe_events(
        of_pipeline(events, pipeline).where(F.col("event_type") == FLOW_PROGRESS),
        ["id", "timestamp", "origin", "details"]))
    running = progress.where(F.col("status") == RUNNING)
    return running.select(
        F.col("origin.update_id").alias("update_id"), F.col("id").alias("batch_event_id"), "timestamp",
        F.col("origin.flow_name").alias("flow_name"), "num_output_rows", F.inline("expectation_items")).select(
        "update_id", "batch_event_id", "timestamp", "flow_name", "num_output_rows",
        F.col("name").alias("expectation"), "passed_records", "failed_records")
