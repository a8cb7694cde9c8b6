"""Streaming metrics, time windows, rule-table checks and fault injection, with values worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from lakeward.functions.event_log import EVENT_LOG_SCHEMA
from lakeward.plans import functional
from lakeward.session import SHUFFLE_PARTITIONS
from lakeward.streaming.events import distinct_counts_stream, file_stream
from lakeward.streaming.metrics import quality_metrics_stream, windowed_line_counts

from .conftest import data_dir


def test_an_event_counts_once_for_each_of_its_rules(spark, tmp_path):
    def event(number, *entries):
        details = {"flow_progress": {"status": "RUNNING", "data_quality": {"expectations": [
            {"name": name, "dataset": "d", "passed_records": passed, "failed_records": failed} for name, passed, failed in entries]}}}
        at = datetime(2024, 1, number, tzinfo=timezone.utc)
        return (f"e{number}", at, "flow_progress", "INFO", "", ("p", "pipe", "u", "flow"), json.dumps(details), None)

    rows = [event(1, ("a", 5, 1), ("a", 2, None), ("b", None, 3)), event(2, ("a", 1, 0)), event(2, ("a", 1, 0))]
    spark.createDataFrame(rows, EVENT_LOG_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "log"))
    found = quality_metrics_stream(spark, str(tmp_path / "log"), str(tmp_path / "state"), "metrics_of_repeated_rules")
    assert {tuple(r) for r in found.select("expectation", "passing_records", "failing_records", "events").collect()} == {
        ("a", 8, 1, 2), ("b", None, 3, 1)}


def test_lines_later_than_the_watermark_are_dropped(spark, tmp_path):
    # The first file moves the watermark to 14:00, which drops lines from the batch after next on.
    files = [["8/1/2023 10:15", "8/1/2023 10:45", "8/1/2023 20:00", "no time"], ["8/1/2023 19:00"],
             ["8/1/2023 10:30", "8/1/2023 15:10", "8/1/2023 20:59"]]
    for i, times in enumerate(files):
        spark.createDataFrame([(t,) for t in times], "InvoiceDate string").coalesce(1).write.parquet(str(tmp_path / "in" / str(i)))
        for name in os.listdir(tmp_path / "in" / str(i)):
            os.utime(tmp_path / "in" / str(i) / name, (1000 + i, 1000 + i))
    schema = spark.createDataFrame([], "InvoiceDate string").schema
    found = windowed_line_counts(spark, str(tmp_path / "in"), str(tmp_path / "state"), schema, max_files_per_trigger=1)
    hours = found.select(F.date_format("window_start", "H"), F.date_format("window_end", "H"), "lines").collect()
    assert {tuple(r) for r in hours} == {("10", "11", 2), ("15", "16", 1), ("19", "20", 1), ("20", "21", 2)}


def _state_partitions(root) -> int:
    return sum(name.isdigit() for name in os.listdir(root / "checkpoint" / "state" / "0"))


def test_window_state_has_as_many_partitions_as_the_cluster_has_cores(spark, tmp_path):
    lines = spark.createDataFrame([("8/1/2023 10:15",), ("8/1/2023 10:45",)], "InvoiceDate string")
    lines.coalesce(1).write.parquet(str(tmp_path / "in"))
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, "40")
    try:
        found = windowed_line_counts(spark, str(tmp_path / "in"), str(tmp_path / "state"), lines.schema)
        assert [r.lines for r in found.collect()] == [2]
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "40"
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
    assert _state_partitions(tmp_path / "state") == max(spark.sparkContext.defaultParallelism, 8)


def test_distinct_count_state_has_as_many_partitions_as_the_cluster_has_cores(spark, tmp_path):
    events = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1)], "kind string, id int")
    events.coalesce(1).write.parquet(str(tmp_path / "in"))
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, "40")
    try:
        found = distinct_counts_stream(spark, file_stream(spark, str(tmp_path / "in"), events.schema), {"kind": F.col("kind")},
                                       {"ids": F.col("id")}, str(tmp_path / "state"), "ids_by_kind")
        assert {tuple(r) for r in found.collect()} == {("a", 2), ("b", 1)}
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
    assert _state_partitions(tmp_path / "state") == max(spark.sparkContext.defaultParallelism, 8)


def test_faults_are_injected_into_the_second_wave_only(spark):
    tables = data_dir("sf0.001")
    landed = functional.inject_faults(spark, tables, seed=5, fraction=0.3, cap=8).collect()
    source = spark.read.parquet(f"{tables}/market_rows.parquet").select(*functional.MARKETS.data_columns)
    known = {tuple(r) for r in source.collect()}
    site = source.columns.index("Website")
    waves = {None: [], functional.EXTRA_VALUE: []}
    for row in landed:
        waves[row[functional.EXTRA_COLUMN]].append(tuple(row[c] for c in source.columns))
    assert [len(rows) for rows in waves.values()] == [8, 8]
    assert set(waves[None]) <= known
    for row in waves[functional.EXTRA_VALUE]:
        assert row[site] is None or row[site].endswith("@")
        plain = row[site] and row[site][:-1]
        assert {(*row[:site], plain, *row[site + 1:]), (*row[:site], plain or None, *row[site + 1:])} & known
