"""Whole files pass the gate or wait.  All rows are made up for the tests."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import types as T

from lakeward.operators.rules import Rule
from lakeward.streaming import gate as gates
from lakeward.streaming.gate import FileGate, admit_files

SCHEMA = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("source_file", T.StringType())])
FILES = {"clean": [1] * 20, "edge": [1] * 19 + [-1], "bad": [1] * 18 + [-1, None], "repeated": [2, 2, 2], "late": [-5]}
VERDICTS = {("clean", 20, 0, True), ("edge", 20, 1, True), ("bad", 20, 2, False), ("repeated", 3, 0, True)}


def land(spark, folder, names):
    for name in names:
        spark.createDataFrame([(v, name) for v in FILES[name]], SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def make(tmp_path, **options):
    return FileGate(str(tmp_path / "landing"), str(tmp_path / uuid.uuid4().hex), "gate_" + uuid.uuid4().hex[:8], SCHEMA,
                    [Rule("t", "validity", "positive", "v > 0"), Rule("t", "validity", "small", "v < 100")], **options)


def held_rows(spark, table):
    return Counter((r.source_file, r.v) for r in spark.table(table).collect())


def rows_of(*names):
    return Counter((name, v) for name in names for v in FILES[name])


@pytest.mark.parametrize("files_at_once", [1, 3, 100])
def test_verdicts_do_not_depend_on_batches(spark, tmp_path, files_at_once):
    land(spark, tmp_path / "landing", [name for name in FILES if name != "late"])
    gate = make(tmp_path, max_files_per_trigger=files_at_once)
    for _ in range(2):
        assert Counter(map(tuple, admit_files(spark, gate).collect())) == Counter(VERDICTS)
        assert held_rows(spark, gate.table) == rows_of("clean", "edge", "repeated")
        assert held_rows(spark, gate.table + "_held") == rows_of("bad")
    land(spark, tmp_path / "landing", ["late"])
    assert {*map(tuple, admit_files(spark, gate).collect())} == VERDICTS | {("late", 1, 1, False)}
    assert held_rows(spark, gate.table + "_held") == rows_of("bad", "late")


@pytest.mark.parametrize("stop_at", [1, 2, 3])
def test_a_stopped_run_goes_on_where_it_stood(spark, tmp_path, monkeypatch, stop_at):
    land(spark, tmp_path / "landing", [name for name in FILES if name != "late"])
    gate, steps = make(tmp_path), []

    def stopping(original):
        def step(*args, **options):
            steps.append(original)
            if len(steps) == stop_at:
                raise OSError("the machine is gone")
            return original(*args, **options)
        return step

    with monkeypatch.context() as patched:
        for name in ("append_batch", "publish"):
            patched.setattr(gates, name, stopping(getattr(gates, name)))
        with pytest.raises(StreamingQueryException):
            admit_files(spark, gate)
    assert Counter(map(tuple, admit_files(spark, gate).collect())) == Counter(VERDICTS)
    assert held_rows(spark, gate.table) == rows_of("clean", "edge", "repeated")
    assert held_rows(spark, gate.table + "_held") == rows_of("bad")
