"""Event-log report jobs: each reads ``pipeline_events`` from ``tables_dir``.

The logic lives in :mod:`lakeward.operators.events`; these jobs bind it to the
landed event log and add the views and tables a report keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators import events as ops
from lakeward.sinks.event_log import publish_event_view
from lakeward.sinks.tables import save_table
from lakeward.sources.tables import PIPELINE_EVENTS, read_table, table_path

DEFAULT_PIPELINE = "markets_ingest"
DEFAULT_TABLE = "raw_farmers_market"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PIPELINE_EVENTS)


def flow_progress_history(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """A pipeline's flow progress events, each once, newest first, with rows written, status,
    dropped rows and the rule results as JSON text."""
    return ops.flow_progress_history(_events(spark, tables_dir), pipeline)


def latest_update(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """The update id of the pipeline's newest ``create_update`` event (ties to the greater event
    id); no row when there is none."""
    return ops.latest_update(_events(spark, tables_dir), pipeline)


def latest_running_progress(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """The pipeline's single newest RUNNING progress event with its progress fields."""
    return ops.latest_running_progress(_events(spark, tables_dir), pipeline).drop("expectation_items")


def latest_expectations(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """The rules of the pipeline's newest RUNNING progress event, one row each, with passed and
    failed counts."""
    return ops.latest_expectations(_events(spark, tables_dir), pipeline)


def events_of_latest_update(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE) -> DataFrame:
    """The pipeline's flow progress events of its latest update, columns unchanged."""
    return ops.events_of_latest_update(_events(spark, tables_dir), pipeline)


def expectation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passed and failed totals per pipeline, update, dataset and rule over the whole log, with fail
    rates and update start times."""
    return ops.expectation_history(_events(spark, tables_dir))


def expectation_totals(spark: SparkSession, tables_dir: str, pipeline: str = DEFAULT_PIPELINE,
                       table_name: str = "quality_metrics") -> DataFrame:
    """Rule totals of the pipeline's latest update, kept as table ``quality_metrics``.

    Also exposes the pipeline's events as view ``event_log_raw`` and its latest
    update as view ``latest_update`` for ad-hoc SQL.
    """
    events = ops.of_pipeline(_events(spark, tables_dir), pipeline)
    events.createOrReplaceTempView("event_log_raw")
    ops.latest_update(events, pipeline).createOrReplaceTempView("latest_update")
    totals = ops.expectation_totals(events, pipeline)
    return save_table(spark, totals, table_name, purpose="quality_metrics",
                      comment="Passed and failed records per dataset and rule for the latest update")


def update_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pipeline update: start, end, final state, RUNNING batches, rows written and
    failed flows."""
    return ops.update_outcomes(_events(spark, tables_dir))


def flow_volume_outliers(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Batches whose rows written lie more than ``threshold`` standard deviations from their flow's
    mean."""
    return ops.flow_volume_outliers(_events(spark, tables_dir), threshold)


def malformed_event_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose ``details`` is not one complete JSON object, each once, for quarantine."""
    return ops.malformed_event_details(_events(spark, tables_dir))


def dedupe_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log with each event once (delivered-twice copies removed)."""
    return ops.dedupe_events(_events(spark, tables_dir))


def rule_failure_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily passed and failed totals per dataset and rule from RUNNING progress events."""
    return ops.rule_failure_daily(_events(spark, tables_dir))


def rule_failure_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rule's failure rate per update beside that of the update before, to find the load in
    which quality broke."""
    return ops.rule_failure_changes(_events(spark, tables_dir))


def table_load_status(spark: SparkSession, tables_dir: str, view: str = "pipeline_event_log") -> DataFrame:
    """For every table that a pipeline feeds: its last load, last rows and last failure.

    The report reads the whole log through catalog view ``view``, which stays for other
    sessions and shows events logged later too; each call replaces it.
    """
    return ops.table_load_status(publish_event_view(spark, view, table_path(tables_dir, PIPELINE_EVENTS)))


def latest_update_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pipeline: its newest update, when it started and how it ended (NULL while running)."""
    return ops.latest_update_summary(_events(spark, tables_dir))


def event_log_scan(spark: SparkSession, tables_dir: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Every event of the pipelines that define ``table``."""
    return ops.event_log_scan(_events(spark, tables_dir), table)


def project_event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event flattened to its origin fields and the progress fields of its ``details``."""
    return ops.project_event_fields(_events(spark, tables_dir))


def filter_running_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow progress events whose status is RUNNING, columns unchanged."""
    return ops.running_progress(_events(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same event log, used by the tests as an
# independent statement of each report.  Pipeline 'markets_ingest' and table
# 'raw_farmers_market' are the jobs' defaults.

# A details text counts only when it is one complete JSON object.
_DETAILS_OK = "CASE WHEN json_valid(details) THEN json_type(details) = 'OBJECT' ELSE false END"
_EXPECTATIONS_JSON = "json_extract(details, '$.flow_progress.data_quality.expectations')"
_EXPECTATIONS_TYPE = ("'[{\"name\":\"VARCHAR\",\"dataset\":\"VARCHAR\",\"passed_records\":\"BIGINT\","
                      "\"failed_records\":\"BIGINT\"}]'")
_STATUS = "json_extract_string(details, '$.flow_progress.status')"
_ROWS = "TRY_CAST(json_extract_string(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT)"
_DROPPED = "TRY_CAST(json_extract_string(details, '$.flow_progress.data_quality.dropped_records') AS BIGINT)"

FLOW_PROGRESS_HISTORY_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (id) * FROM pipeline_events
            WHERE origin.pipeline_name = 'markets_ingest' AND event_type = 'flow_progress'),
p AS (SELECT *, {_DETAILS_OK} AS ok FROM ev)
SELECT id, "timestamp", origin.flow_name AS flow_name,
       CASE WHEN ok THEN {_ROWS} END AS num_output_rows,
       CASE WHEN ok THEN {_STATUS} END AS status,
       CASE WHEN ok THEN {_DROPPED} END AS dropped_records,
       CASE WHEN ok THEN CAST({_EXPECTATIONS_JSON} AS VARCHAR) END AS expectations
FROM p ORDER BY "timestamp" DESC, id DESC
"""

LATEST_UPDATE_SQL = """
SELECT pe.origin.update_id AS id FROM pipeline_events pe
WHERE pe.origin.pipeline_name = 'markets_ingest' AND pe.event_type = 'create_update'
ORDER BY pe."timestamp" DESC, pe.id DESC LIMIT 1
"""

_LATEST_RUNNING = f"""
p AS (SELECT *, {_DETAILS_OK} AS ok FROM pipeline_events
      WHERE origin.pipeline_name = 'markets_ingest' AND event_type = 'flow_progress'),
r AS (SELECT * FROM p WHERE (CASE WHEN ok THEN {_STATUS} END) = 'RUNNING'
      ORDER BY "timestamp" DESC, id DESC LIMIT 1)"""

LATEST_RUNNING_PROGRESS_SQL = f"""
WITH {_LATEST_RUNNING}
SELECT id, "timestamp", origin.update_id AS update_id, origin.flow_name AS flow_name,
       {_ROWS} AS num_output_rows, {_STATUS} AS status, {_DROPPED} AS dropped_records,
       CAST({_EXPECTATIONS_JSON} AS VARCHAR) AS expectations
FROM r
"""

LATEST_EXPECTATIONS_SQL = f"""
WITH {_LATEST_RUNNING},
x AS (SELECT id, unnest(from_json({_EXPECTATIONS_JSON}, {_EXPECTATIONS_TYPE})) AS e FROM r)
SELECT id, e.name AS name, e.dataset AS dataset, e.passed_records AS passed_records,
       e.failed_records AS failed_records
FROM x
"""

EXPECTATION_HISTORY_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (id) * FROM pipeline_events),
p AS (SELECT *, {_DETAILS_OK} AS ok FROM ev
      WHERE event_type = 'flow_progress' AND origin.update_id IS NOT NULL),
x AS (SELECT origin.pipeline_name AS pipeline_name, origin.update_id AS update_id,
             unnest(from_json(CASE WHEN ok THEN {_EXPECTATIONS_JSON} END, {_EXPECTATIONS_TYPE})) AS e FROM p),
t AS (SELECT pipeline_name, update_id, e.dataset AS dataset, e.name AS expectation,
             CAST(SUM(e.passed_records) AS BIGINT) AS passing_records,
             CAST(SUM(e.failed_records) AS BIGINT) AS failing_records
      FROM x GROUP BY pipeline_name, update_id, e.dataset, e.name),
s AS (SELECT origin.pipeline_name AS pipeline_name, origin.update_id AS update_id,
             MIN("timestamp") AS update_started_at
      FROM ev WHERE event_type = 'create_update' AND origin.update_id IS NOT NULL
      GROUP BY origin.pipeline_name, origin.update_id)
SELECT t.pipeline_name, t.update_id, t.dataset, t.expectation, t.passing_records, t.failing_records,
       CASE WHEN t.passing_records + t.failing_records <> 0
            THEN t.failing_records::DOUBLE / (t.passing_records + t.failing_records) END AS fail_rate,
       s.update_started_at
FROM t LEFT JOIN s ON s.pipeline_name IS NOT DISTINCT FROM t.pipeline_name AND s.update_id = t.update_id
"""

UPDATE_OUTCOMES_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (id) * FROM pipeline_events WHERE origin.update_id IS NOT NULL),
p AS (SELECT *, {_DETAILS_OK} AS ok FROM ev),
f AS (SELECT origin.pipeline_name AS pipeline_name, origin.update_id AS update_id, origin.flow_name AS flow_name,
             id, "timestamp", event_type,
             CASE WHEN ok THEN {_STATUS} END AS status,
             CASE WHEN ok THEN {_ROWS} END AS num_output_rows,
             CASE WHEN ok THEN json_extract_string(details, '$.update_progress.state') END AS state
      FROM p),
fin AS (SELECT pipeline_name, update_id, "timestamp" AS ended_at, state AS final_state,
               row_number() OVER (PARTITION BY pipeline_name, update_id ORDER BY "timestamp" DESC, id DESC) AS rn
        FROM f WHERE event_type = 'update_progress' AND state IN ('COMPLETED', 'FAILED')),
a AS (SELECT pipeline_name, update_id,
             MIN(CASE WHEN event_type = 'create_update' THEN "timestamp" END) AS started_at,
             CAST(count_if(event_type = 'flow_progress' AND status = 'RUNNING') AS BIGINT) AS batches,
             CAST(COALESCE(SUM(CASE WHEN event_type = 'flow_progress' AND status = 'RUNNING'
                                    THEN num_output_rows END), 0) AS BIGINT) AS output_rows,
             CAST(COUNT(DISTINCT CASE WHEN event_type = 'flow_progress' AND status = 'FAILED'
                                      THEN flow_name END) AS BIGINT) AS failed_flows
      FROM f GROUP BY pipeline_name, update_id)
SELECT a.pipeline_name, a.update_id, a.started_at, fin.ended_at, fin.final_state, a.batches, a.output_rows,
       a.failed_flows
FROM a LEFT JOIN fin ON fin.pipeline_name IS NOT DISTINCT FROM a.pipeline_name AND fin.update_id = a.update_id
                    AND fin.rn = 1
"""

MALFORMED_EVENT_DETAILS_SQL = f"""
SELECT DISTINCT ON (id) id, "timestamp", event_type, origin.pipeline_name AS pipeline_name, details
FROM pipeline_events WHERE NOT COALESCE({_DETAILS_OK}, false)
"""

DEDUPE_EVENT_LOG_SQL = "SELECT DISTINCT * FROM pipeline_events"

RULE_FAILURE_DAILY_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (id) * FROM pipeline_events WHERE event_type = 'flow_progress'),
p AS (SELECT *, {_DETAILS_OK} AS ok FROM ev),
r AS (SELECT * FROM p WHERE (CASE WHEN ok THEN {_STATUS} END) = 'RUNNING'),
x AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
             unnest(from_json({_EXPECTATIONS_JSON}, {_EXPECTATIONS_TYPE})) AS e FROM r),
t AS (SELECT day, e.dataset AS dataset, e.name AS expectation,
             CAST(SUM(e.passed_records) AS BIGINT) AS passing_records,
             CAST(SUM(e.failed_records) AS BIGINT) AS failing_records
      FROM x GROUP BY day, e.dataset, e.name)
SELECT *, CASE WHEN passing_records + failing_records <> 0
               THEN failing_records::DOUBLE / (passing_records + failing_records) END AS fail_rate
FROM t
"""

LATEST_UPDATE_SUMMARY_SQL = f"""
WITH c AS (SELECT origin.pipeline_name AS pipeline_name, origin.update_id AS latest_update_id,
                  "timestamp" AS started_at,
                  row_number() OVER (PARTITION BY origin.pipeline_name ORDER BY "timestamp" DESC, id DESC) AS rn
           FROM pipeline_events WHERE event_type = 'create_update'),
p AS (SELECT *, {_DETAILS_OK} AS ok FROM pipeline_events WHERE event_type = 'update_progress'),
s AS (SELECT *, CASE WHEN ok THEN json_extract_string(details, '$.update_progress.state') END AS state FROM p),
f AS (SELECT origin.pipeline_name AS pipeline_name, origin.update_id AS update_id, state AS final_state,
             row_number() OVER (PARTITION BY origin.pipeline_name, origin.update_id
                                ORDER BY "timestamp" DESC, id DESC) AS rn
      FROM s WHERE state IN ('COMPLETED', 'FAILED'))
SELECT c.pipeline_name, c.latest_update_id, c.started_at, f.final_state
FROM c LEFT JOIN f ON f.pipeline_name IS NOT DISTINCT FROM c.pipeline_name
                  AND f.update_id = c.latest_update_id AND f.rn = 1
WHERE c.rn = 1
"""

EXPECTATION_TOTALS_SQL = f"""
WITH lu AS (SELECT pe.origin.update_id AS latest_id FROM pipeline_events pe
            WHERE pe.origin.pipeline_name = 'markets_ingest' AND pe.event_type = 'create_update'
            ORDER BY pe."timestamp" DESC, pe.id DESC LIMIT 1),
ev AS (SELECT DISTINCT ON (e.id) e.* FROM pipeline_events e JOIN lu ON e.origin.update_id = lu.latest_id
       WHERE e.origin.pipeline_name = 'markets_ingest' AND e.event_type = 'flow_progress'),
p AS (SELECT *, {_DETAILS_OK} AS ok FROM ev),
x AS (SELECT unnest(from_json(CASE WHEN ok THEN {_EXPECTATIONS_JSON} END, {_EXPECTATIONS_TYPE})) AS e FROM p)
SELECT e.dataset AS dataset, e.name AS expectation, CAST(SUM(e.passed_records) AS BIGINT) AS passing_records,
       CAST(SUM(e.failed_records) AS BIGINT) AS failing_records
FROM x GROUP BY e.dataset, e.name
"""

EVENTS_OF_LATEST_UPDATE_SQL = """
WITH lu AS (SELECT pe.origin.update_id AS latest_id FROM pipeline_events pe
            WHERE pe.origin.pipeline_name = 'markets_ingest' AND pe.event_type = 'create_update'
            ORDER BY pe."timestamp" DESC, pe.id DESC LIMIT 1)
SELECT e.* FROM pipeline_events e JOIN lu ON e.origin.update_id = lu.latest_id
WHERE e.origin.pipeline_name = 'markets_ingest' AND e.event_type = 'flow_progress'
"""

EVENT_LOG_SCAN_SQL = """
SELECT * FROM pipeline_events
WHERE origin.pipeline_id IN (SELECT origin.pipeline_id FROM pipeline_events
                             WHERE origin.flow_name = 'raw_farmers_market')
"""

FILTER_RUNNING_PROGRESS_SQL = f"""
WITH p AS (SELECT *, {_DETAILS_OK} AS ok FROM pipeline_events WHERE event_type = 'flow_progress')
SELECT id, "timestamp", event_type, level, message, origin, details, error
FROM p WHERE (CASE WHEN ok THEN {_STATUS} END) = 'RUNNING'
"""

PROJECT_EVENT_FIELDS_SQL = f"""
WITH p AS (SELECT *, {_DETAILS_OK} AS ok FROM pipeline_events)
SELECT id, "timestamp", event_type, origin.pipeline_name AS pipeline_name, origin.update_id AS update_id,
       origin.flow_name AS flow_name,
       CASE WHEN ok THEN {_ROWS} END AS num_output_rows,
       CASE WHEN ok THEN {_STATUS} END AS status,
       CASE WHEN ok THEN {_DROPPED} END AS dropped_records,
       CASE WHEN ok THEN CAST({_EXPECTATIONS_JSON} AS VARCHAR) END AS expectations
FROM p
"""

FLOW_VOLUME_OUTLIERS_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (id) * FROM pipeline_events WHERE event_type = 'flow_progress'),
p AS (SELECT *, {_DETAILS_OK} AS ok FROM ev),
b AS (SELECT id, origin.pipeline_name AS pipeline_name, origin.flow_name AS flow_name,
             origin.update_id AS update_id, "timestamp", CASE WHEN ok THEN {_ROWS} END AS num_output_rows
      FROM p WHERE (CASE WHEN ok THEN {_STATUS} END) = 'RUNNING'),
s AS (SELECT pipeline_name, flow_name, COUNT(*) AS n, AVG(num_output_rows) AS mean,
             STDDEV_SAMP(num_output_rows) AS sd
      FROM b WHERE num_output_rows IS NOT NULL GROUP BY pipeline_name, flow_name)
SELECT b.id, b.pipeline_name, b.flow_name, b.update_id, b."timestamp", b.num_output_rows,
       (b.num_output_rows - s.mean) / s.sd AS z
FROM b JOIN s ON s.pipeline_name = b.pipeline_name AND s.flow_name = b.flow_name
WHERE b.num_output_rows IS NOT NULL AND s.n >= 2 AND s.sd > 0 AND abs(b.num_output_rows - s.mean) > 3 * s.sd
"""

RULE_FAILURE_CHANGES_SQL = f"""
WITH h AS ({EXPECTATION_HISTORY_SQL}),
u AS (SELECT origin.pipeline_name AS pipeline_name, origin.update_id AS update_id, MIN("timestamp") AS updated_at
      FROM pipeline_events GROUP BY 1, 2),
r AS (SELECT h.pipeline_name, dataset, expectation, h.update_id, updated_at, fail_rate
      FROM h JOIN u ON u.pipeline_name IS NOT DISTINCT FROM h.pipeline_name AND u.update_id = h.update_id
      WHERE passing_records + failing_records > 0)
SELECT *, lag(update_id) OVER w AS previous_update_id, lag(fail_rate) OVER w AS previous_fail_rate,
       fail_rate - lag(fail_rate) OVER w AS change
FROM r WINDOW w AS (PARTITION BY pipeline_name, dataset, expectation ORDER BY updated_at, update_id)
"""

TABLE_LOAD_STATUS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (id) id, "timestamp" AS stamp, origin.pipeline_name AS pipeline_name, origin.flow_name AS flow_name,
                  error, CASE WHEN {_DETAILS_OK} THEN details END AS d
           FROM pipeline_events WHERE event_type = 'flow_progress' AND origin.flow_name IS NOT NULL),
s AS (SELECT *, json_extract_string(d, '$.flow_progress.status') AS status,
             TRY_CAST(json_extract_string(d, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS n FROM e)
SELECT pipeline_name, flow_name,
       arg_max(status, row(stamp, id)) FILTER (status IN ('COMPLETED', 'FAILED')) AS last_status,
       max(stamp) FILTER (status = 'COMPLETED') AS last_completed_at, max(stamp) FILTER (status = 'RUNNING' AND n > 0) AS last_rows_at,
       CAST(count(*) FILTER (status = 'FAILED') AS BIGINT) AS failures, max(stamp) FILTER (status = 'FAILED') AS last_failed_at,
       arg_max(error, row(stamp, id)) FILTER (status = 'FAILED') AS last_error
FROM s GROUP BY pipeline_name, flow_name
"""
