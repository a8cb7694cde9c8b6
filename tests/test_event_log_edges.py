"""Event-log reports on hand-built logs: ties, copies, cut-off JSON, large counters."""

from __future__ import annotations

import json
from datetime import datetime

from lakeward.functions.event_log import EVENT_LOG_SCHEMA
from lakeward.operators import events as ops


def _event(spark_rows, id_, ts, kind, details, update="u1", pipeline="p", flow="f"):
    origin = {"pipeline_id": "pid", "pipeline_name": pipeline, "update_id": update, "flow_name": flow}
    text = details if isinstance(details, str) or details is None else json.dumps(details)
    spark_rows.append((id_, ts, kind, "INFO", "m", origin, text, None))


def _progress(passed, failed, status="RUNNING", rows=10):
    return {"flow_progress": {"status": status, "metrics": {"num_output_rows": rows},
                              "data_quality": {"dropped_records": 0, "expectations": [
                                  {"name": "r", "dataset": "d", "passed_records": passed, "failed_records": failed}]}}}


def _log(spark):
    rows = []
    t1, t2 = datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 11)
    _event(rows, "a1", t1, "create_update", {"create_update": {}}, update="u1")
    _event(rows, "a2", t2, "create_update", {"create_update": {}}, update="u2")
    _event(rows, "a3", t2, "create_update", {"create_update": {}}, update="u3")  # tie: greater id wins
    _event(rows, "b1", t2, "flow_progress", _progress(3_000_000_000, 1), update="u3")
    _event(rows, "b1", t2, "flow_progress", _progress(3_000_000_000, 1), update="u3")  # delivered twice
    _event(rows, "b2", t2, "flow_progress", '{"flow_progress": {"status": "RUNNING", "data_qual', update="u3")
    _event(rows, "b3", t1, "flow_progress", _progress(5, 5, status="COMPLETED"), update="u3")
    _event(rows, "b4", t1, "flow_progress", None, update="u3")
    _event(rows, "c1", t1, "flow_progress", _progress(1, 1), update="u9")  # update without create_update
    return spark.createDataFrame(rows, EVENT_LOG_SCHEMA)


def test_latest_update_breaks_timestamp_ties_on_id(spark):
    assert [r["id"] for r in ops.latest_update(_log(spark), "p").collect()] == ["u3"]
    assert ops.latest_update(_log(spark), "other").collect() == []


def test_totals_count_each_event_once_keep_large_counters_and_skip_bad_json(spark):
    rows = ops.expectation_totals(_log(spark), "p").collect()
    assert [(r["dataset"], r["expectation"], r["passing_records"], r["failing_records"]) for r in rows] == [
        ("d", "r", 3_000_000_005, 6)]


def test_malformed_details_include_null_and_cut_off_text(spark):
    ids = sorted(r["id"] for r in ops.malformed_event_details(_log(spark)).collect())
    assert ids == ["b2", "b4"]


def test_latest_running_progress_and_its_expectations(spark):
    latest = ops.latest_running_progress(_log(spark), "p").collect()
    assert [r["id"] for r in latest] == ["b1"] and latest[0]["num_output_rows"] == 10
    exp = ops.latest_expectations(_log(spark), "p").collect()
    assert [(r["name"], r["passed_records"]) for r in exp] == [("r", 3_000_000_000)]


def test_history_leaves_start_null_when_create_update_is_missing(spark):
    rows = {r["update_id"]: r for r in ops.expectation_history(_log(spark)).collect()}
    assert rows["u9"]["update_started_at"] is None
    assert rows["u3"]["update_started_at"] == datetime(2024, 1, 1, 11)
    assert rows["u3"]["fail_rate"] == 6 / 3_000_000_011


def test_running_filter_keeps_copies_and_drops_bad_json(spark):
    ids = sorted(r["id"] for r in ops.running_progress(_log(spark)).collect())
    assert ids == ["b1", "b1", "c1"]
