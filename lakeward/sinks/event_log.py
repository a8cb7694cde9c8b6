"""Writing the pipeline event log.

The log is an append-only Parquet folder with ``EVENT_LOG_SCHEMA``.  Event ids
are deterministic where an event may be written twice (a batch replayed after
a failure), and every reader counts an id once, so a replay never doubles a
count.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession

from lakeward.functions.event_log import EVENT_LOG_SCHEMA

_NAMESPACE = uuid.UUID("6f1c2d4e-8a3b-4c5d-9e7f-0a1b2c3d4e5f")


def stable_id(*parts: object) -> str:
    """A deterministic event or pipeline id from its identifying parts."""
    return str(uuid.uuid5(_NAMESPACE, "/".join(str(p) for p in parts)))


def now_utc() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class FlowRef:
    """Where events come from: a pipeline, one of its runs (update) and a flow."""
    pipeline_name: str
    update_id: str
    flow_name: str

    @property
    def pipeline_id(self) -> str:
        return stable_id("pipeline", self.pipeline_name)


def event_row(event_id: str, event_type: str, flow: FlowRef, message: str, details: dict,
              level: str = "INFO", error: str | None = None, timestamp: datetime | None = None) -> dict:
    return {
        "id": event_id,
        "timestamp": (timestamp or now_utc()).isoformat(),
        "event_type": event_type,
        "level": level,
        "message": message,
        "origin": {"pipeline_id": flow.pipeline_id, "pipeline_name": flow.pipeline_name,
                   "update_id": flow.update_id, "flow_name": flow.flow_name},
        "details": json.dumps(details, separators=(",", ":")),
        "error": error,
    }


def append_events(spark: SparkSession, log_path: str, events: list[dict]) -> None:
    """Append a few event rows (a run's bookkeeping, never data rows)."""
    if not events:
        return
    rows = [Row(id=e["id"], timestamp=datetime.fromisoformat(e["timestamp"]), event_type=e["event_type"],
                level=e["level"], message=e["message"], origin=Row(**e["origin"]), details=e["details"],
                error=e["error"]) for e in events]
    # One slice: spread over the cluster's cores, a handful of rows costs a Python call for each core.
    spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), EVENT_LOG_SCHEMA).write.mode("append").parquet(log_path)


def read_events(spark: SparkSession, log_path: str) -> DataFrame:
    """The event log as a DataFrame (empty with the schema when nothing was logged yet)."""
    from lakeward.sinks import fs
    if not fs.exists(spark, log_path):
        return spark.createDataFrame([], EVENT_LOG_SCHEMA)
    return spark.read.schema(EVENT_LOG_SCHEMA).parquet(log_path)


def publish_event_view(spark: SparkSession, name: str, log_path: str, pipeline: str | None = None) -> DataFrame:
    """Keep the event log, or one pipeline's part of it, as catalog view ``name`` for any session.

    The view reads the log anew each time, so it shows later runs too.
    """
    where = "" if pipeline is None else " WHERE origin.pipeline_name = '{}'".format(
        pipeline.replace("\\", "\\\\").replace("'", "\\'"))
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{log_path}`{where}")
    return spark.table(name)


def create_update_event(flow: FlowRef, full_refresh: bool = False) -> dict:
    return event_row(stable_id("create_update", flow.pipeline_name, flow.update_id), "create_update", flow,
                     f"Update {flow.update_id} started.", {"create_update": {"full_refresh": full_refresh}})


def progress_event(flow: FlowRef, batch_key: str, rows: int, rule_counts: list[tuple[str, int, int]]) -> dict:
    expectations = [{"name": name, "dataset": flow.flow_name, "passed_records": passed, "failed_records": failed}
                    for name, passed, failed in rule_counts]
    details = {"flow_progress": {"status": "RUNNING", "metrics": {"num_output_rows": rows},
                                 "data_quality": {"dropped_records": 0, "expectations": expectations}}}
    return event_row(stable_id("batch", batch_key), "flow_progress", flow,
                     f"Flow '{flow.flow_name}' wrote a batch of {rows} rows.", details)


def closing_events(flow: FlowRef, failed: bool, error: str | None = None) -> list[dict]:
    state = "FAILED" if failed else "COMPLETED"
    level = "ERROR" if failed else "INFO"
    flow_done = event_row(stable_id("flow_done", flow.pipeline_name, flow.update_id, flow.flow_name),
                          "flow_progress", flow, f"Flow '{flow.flow_name}' is {state}.",
                          {"flow_progress": {"status": state}}, level=level, error=error)
    update_done = event_row(stable_id("update_done", flow.pipeline_name, flow.update_id), "update_progress", flow,
                            f"Update {flow.update_id} is {state}.", {"update_progress": {"state": state}},
                            level=level, error=error)
    return [flow_done, update_done]
