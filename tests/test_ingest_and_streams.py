"""Incremental ingestion, event logging, streams and merges on small landings
built by the tests (made-up rows)."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators.conform import SchemaConflict
from lakeward.operators.events import expectation_totals, latest_update
from lakeward.operators.latest import merge_latest
from lakeward.operators.rules import Rule
from lakeward.sinks.batches import append_batch, ensure_batch_table, table_rows
from lakeward.sinks.event_log import read_events
from lakeward.streaming import ingest
from lakeward.streaming.events import dedupe_stream, distinct_counts_stream, file_stream
from lakeward.streaming.medallion import Medallion, refresh

STRINGS = T.StructType([T.StructField(c, T.StringType()) for c in ("Website", "State")])
CHECK = [Rule("markets", "character_validity", "invalid_character", "Website RLIKE '[^a-zA-Z0-9_ ]'")]


def _name() -> str:
    return "t_" + uuid.uuid4().hex[:10]


def _land(spark, rows, schema, folder, fmt="parquet"):
    writer = spark.createDataFrame(rows, schema).coalesce(1).write.mode("append")
    getattr(writer, fmt)(str(folder))


def test_rescue_ingestion_rules_events_and_reruns(spark, tmp_path):
    landing = tmp_path / "landing"
    _land(spark, [("http://a.org", "OH"), (None, "NY"), ("plain", None)], STRINGS, landing)
    ing = ingest.Ingestion(str(landing), "parquet", _name(), str(tmp_path / "state"), "p_rescue",
                           schema=STRINGS, rules=CHECK, comment="bronze", properties={"quality": "bronze"})
    first = ingest.run(spark, ing)
    assert (first.batches, first.rows) == (1, 3)
    # A drifted wave: '@' appended, an extra column, the checked column spelled in lower case.
    drift = T.StructType([T.StructField("website", T.StringType()), T.StructField("State", T.StringType()),
                          T.StructField("added_col", T.StringType())])
    _land(spark, [("x@", "OH", "sample_value"), (None, "TX", None)], drift, landing)
    second = ingest.run(spark, ing)
    assert (second.batches, second.rows) == (1, 2)
    third = ingest.run(spark, ing)
    assert (third.batches, third.rows) == (0, 0)
    rows = {(r["Website"], r["State"], r["_rescued"]) for r in ingest.table_rows(spark, ing).collect()}
    assert rows == {("http://a.org", "OH", None), (None, "NY", None), ("plain", None, None),
                    ("x@", "OH", json.dumps({"added_col": "sample_value"}, separators=(",", ":"))), (None, "TX", None)}
    props = dict(spark.sql(f"SHOW TBLPROPERTIES {ing.table}").collect())
    assert props.get("quality") == "bronze"

    log = read_events(spark, ing.log_path)
    kinds = log.groupBy("event_type").count().collect()
    assert {r["event_type"]: r["count"] for r in kinds}["create_update"] == 3
    running = ing.log_path
    totals = expectation_totals(read_events(spark, running), "p_rescue").collect()
    # the latest update ingested nothing, so its totals are empty
    assert totals == []
    latest = latest_update(log, "p_rescue").collect()[0]["id"]
    assert latest == third.update_id
    second_totals = (read_events(spark, running).where(F.col("origin.update_id") == second.update_id)
                     .where(F.get_json_object("details", "$.flow_progress.status") == "RUNNING")
                     .select(F.get_json_object("details", "$.flow_progress.data_quality.expectations[0].passed_records")
                             .cast("int").alias("p"),
                             F.get_json_object("details", "$.flow_progress.data_quality.expectations[0].failed_records")
                             .cast("int").alias("f")).collect())
    assert [(r["p"], r["f"]) for r in second_totals] == [(1, 1)]


def test_column_spelling_differs_only_in_case_within_one_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    _land(spark, [("a.org", "OH")], STRINGS, landing)
    lower = T.StructType([T.StructField("website", T.StringType()), T.StructField("State", T.StringType())])
    _land(spark, [("b@", "NY")], lower, landing)
    ing = ingest.Ingestion(str(landing), "parquet", _name(), str(tmp_path / "state"), "p_case", schema=STRINGS,
                           rules=CHECK)
    assert ingest.run(spark, ing).batches == 1
    rows = {(r["Website"], r["_rescued"]) for r in ingest.table_rows(spark, ing).collect()}
    assert rows == {("a.org", None), ("b@", None)}


def test_a_restart_in_a_new_table_registration_reads_only_new_files(spark, tmp_path):
    landing = tmp_path / "landing"
    _land(spark, [("a", "OH")], STRINGS, landing)
    state = str(tmp_path / "state")
    name = _name()
    ingest.run(spark, ingest.Ingestion(str(landing), "parquet", name, state, "p_restart", schema=STRINGS))
    spark.sql(f"DROP TABLE {name}")  # as after a new session: the catalog forgot the table
    _land(spark, [("b", "NY")], STRINGS, landing)
    again = ingest.Ingestion(str(landing), "parquet", name, state, "p_restart", schema=STRINGS)
    assert ingest.run(spark, again).rows == 1
    assert sorted(r["Website"] for r in ingest.table_rows(spark, again).collect()) == ["a", "b"]


def test_evolving_json_ingestion_widens_and_rejects_conflicts(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "f1.json").write_text('{"a": 1, "b": "x", "ts": "2024-01-01T00:00:00Z"}\n{"a": 2, "b": null}\n')
    ing = ingest.Ingestion(str(landing), "json", _name(), str(tmp_path / "state"), "p_evolve",
                           mode=ingest.EVOLVE, schema_hints={"ts": "timestamp"})
    ingest.run(spark, ing)
    (landing / "f2.json").write_text('{"a": 3, "b": "y", "fee": 2.5}\n')
    ingest.run(spark, ing)
    rows = {(r["a"], r["b"], r["fee"]) for r in ingest.table_rows(spark, ing).collect()}
    assert rows == {(1, "x", None), (2, None, None), (3, "y", 2.5)}
    schema = dict((f.name, f.dataType) for f in ingest.table_rows(spark, ing).schema.fields)
    assert schema["a"] == T.LongType() and schema["ts"] == T.TimestampType() and schema["fee"] == T.DoubleType()
    (landing / "f3.json").write_text('{"a": "not a number", "b": "z"}\n')
    with pytest.raises(Exception, match="saved as bigint"):
        ingest.run(spark, ing)
    assert ingest.table_rows(spark, ing).count() == 3
    states = [json.loads(r["details"]).get("update_progress", {}).get("state")
              for r in read_events(spark, ing.log_path).where("event_type = 'update_progress'").collect()]
    assert sorted(states) == ["COMPLETED", "COMPLETED", "FAILED"]


def test_types_of_landed_json_are_inferred_once_for_a_first_batch(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "f 1.json").write_text('{"a": 1, "b": null}\n\n{"a": null, "b": "x"}\n{"a": 1, "b": null}\n')
    (landing / "f2.json").write_text('{"a": 2.5}\n')
    inferred, reader = [], ingest._reader
    monkeypatch.setattr(ingest, "_reader", lambda spark_, ing_, infer=True: inferred.append(infer) or reader(spark_, ing_, infer))
    ing = ingest.Ingestion(str(landing), "json", _name(), str(tmp_path / "state"), "p_once", mode=ingest.EVOLVE)
    assert ingest.run(spark, ing).rows == 4
    assert inferred.count(True) == 1
    (landing / "f3.json").write_text('{"a": 3, "c": true}\n')
    ingest.run(spark, ing)
    assert inferred.count(True) == 2
    rows = [tuple(r) for r in ingest.table_rows(spark, ing).collect()]
    assert sorted(rows, key=str) == sorted(
        [(1.0, None, None), (None, "x", None), (1.0, None, None), (2.5, None, None), (3.0, None, True)], key=str)


def test_batches_of_some_landed_json_files_have_types_of_their_own(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "f1.json").write_text('{"a": 1.50}\n')
    (landing / "f2.json").write_text('{"a": "x"}\n')
    ing = ingest.Ingestion(str(landing), "json", _name(), str(tmp_path / "state"), "p_cut", mode=ingest.RESCUE,
                           max_files_per_trigger=1)
    assert ingest.run(spark, ing).batches == 2
    assert sorted(r["a"] for r in ingest.table_rows(spark, ing).collect()) == ["1.50", "x"]


def test_schema_conflict_type_is_raised_directly():
    from lakeward.operators.conform import evolve_schema
    saved = T.StructType([T.StructField("a", T.LongType())])
    with pytest.raises(SchemaConflict):
        evolve_schema(saved, T.StructType([T.StructField("a", T.StringType())]))
    widened, added = evolve_schema(saved, T.StructType([T.StructField("A", T.IntegerType()),
                                                       T.StructField("b", T.StringType())]))
    assert [f.name for f in widened.fields] == ["a", "b"] and [f.name for f in added] == ["b"]


def test_files_that_agree_are_opened_once_for_a_batch(spark, tmp_path, monkeypatch):
    landing = str(tmp_path / "in")
    spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string").repartition(2).write.parquet(landing)
    opened, reader = [], ingest._reader
    monkeypatch.setattr(ingest, "_reader", lambda *args, **options: opened.append(1) or reader(*args, **options))
    ing = ingest.Ingestion(landing, "parquet", _name(), str(tmp_path / "root"), "p",
                           schema=T.StructType([T.StructField("n", T.IntegerType()), T.StructField("s", T.StringType())]))
    assert ingest.run(spark, ing).rows == 2
    assert len(opened) == 1


def test_replayed_batch_is_written_once(spark, tmp_path):
    name = _name()
    location, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    schema = T.StructType([T.StructField("x", T.LongType())])
    ensure_batch_table(spark, name, location, schema)
    rows = spark.createDataFrame([(1,), (2,)], schema)
    assert append_batch(spark, name, location, staging, rows, 0)
    assert not append_batch(spark, name, location, staging, rows, 0)
    assert append_batch(spark, name, location, staging, rows, 1)
    assert table_rows(spark, name).count() == 4


ACTIVITY = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("user_id", T.LongType()),
                         T.StructField("action", T.StringType()), T.StructField("event_time", T.TimestampType()),
                         T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())])


def _activity_landing(spark, folder):
    from datetime import datetime
    day = datetime(2024, 1, 1, 10)
    waves = [
        [("e1", 1, "view", day, "f1", datetime(2024, 1, 1, 11)), ("e2", None, "BUY ", day, "f1", datetime(2024, 1, 1, 11))],
        [("e1", 1, "view", day, "f2", datetime(2024, 1, 3, 0)), ("e3", 2, " view", day, "f2", datetime(2024, 1, 3, 0))],
        [("e4", 1, "View", datetime(2023, 12, 1), "f3", datetime(2024, 1, 5, 0))],
    ]
    for i, wave in enumerate(waves):
        _land(spark, wave, ACTIVITY, folder / f"w{i}")
    return [r for wave in waves for r in wave]


def test_dedupe_stream_does_not_depend_on_batch_cuts(spark, tmp_path):
    _activity_landing(spark, tmp_path / "landing")
    results = []
    for size in (1, 10):
        out = dedupe_stream(spark, str(tmp_path / "landing"), str(tmp_path / f"s{size}"), _name(), ACTIVITY,
                            key="event_id", order=["landed_at", "source_file"], max_files_per_trigger=size)
        results.append(sorted((r["event_id"], r["source_file"]) for r in out.collect()))
    assert results[0] == results[1] == [("e1", "f1"), ("e2", "f1"), ("e3", "f2"), ("e4", "f3")]


def test_streaming_distinct_counts_equal_batch_counts(spark, tmp_path):
    rows = _activity_landing(spark, tmp_path / "landing")
    stream = file_stream(spark, str(tmp_path / "landing"), ACTIVITY, max_files_per_trigger=1)
    out = distinct_counts_stream(spark, stream, {"action": F.lower(F.trim("action"))},
                                 {"events": F.col("event_id"), "users": F.col("user_id")},
                                 str(tmp_path / "state"), _name())
    got = {r["action"]: (r["events"], r["users"]) for r in out.collect()}
    expected = {}
    for event_id, user, action, *_ in rows:
        key = action.strip().lower()
        ev, us = expected.setdefault(key, (set(), set()))
        ev.add(event_id)
        if user is not None:
            us.add(user)
    assert got == {k: (len(v[0]), len(v[1])) for k, v in expected.items()}


def test_medallion_in_portions_equals_full_refresh(spark, tmp_path):
    landing = tmp_path / "landing"
    rows = _activity_landing(spark, landing)
    chain = Medallion(str(landing), str(tmp_path / "chain"), ACTIVITY, bronze_table=_name(), silver_table=_name(),
                      gold_table=_name(), max_files_per_trigger=1)
    gold = {r["user_id"]: r["count"] for r in refresh(spark, chain).collect()}
    assert gold == {1: 3, 2: 1}
    assert {r["user_id"]: r["count"] for r in refresh(spark, chain).collect()} == gold
    rebuilt = {r["user_id"]: r["count"] for r in refresh(spark, chain, full_refresh=True).collect()}
    assert rebuilt == gold
    assert sum(gold.values()) == sum(1 for r in rows if r[1] is not None)


def test_merge_is_order_independent(spark):
    schema = "k int, v string, at int, f string"
    rows = [(1, "old", 1, "a"), (1, "new", 3, "a"), (2, "x", 2, "b"), (1, "late-old", 2, "z"), (2, "y", 2, "c")]
    name_all, name_one = _name(), _name()
    all_at_once = merge_latest(spark, name_all, spark.createDataFrame(rows, schema), ["k"], ["at", "f"], "merge_all")
    for row in rows:
        one = merge_latest(spark, name_one, spark.createDataFrame([row], schema), ["k"], ["at", "f"], "merge_one")
    assert sorted(all_at_once.collect()) == sorted(one.collect())
    assert sorted((r["k"], r["v"]) for r in one.collect()) == [(1, "new"), (2, "y")]


def test_a_failure_after_the_data_write_is_recovered_without_duplicates(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    _land(spark, [("a.org", "OH"), ("b", "NY")], STRINGS, landing)
    ing = ingest.Ingestion(str(landing), "parquet", _name(), str(tmp_path / "state"), "p_crash", schema=STRINGS,
                           rules=CHECK)
    real_append = ingest.append_events
    calls = {"progress": 0}

    def flaky(spark_, path, events):
        if any(e["event_type"] == "flow_progress" and "RUNNING" in e["details"] for e in events):
            calls["progress"] += 1
            if calls["progress"] == 1:
                raise RuntimeError("simulated loss right after the batch was published")
        return real_append(spark_, path, events)

    monkeypatch.setattr(ingest, "append_events", flaky)
    with pytest.raises(Exception):
        ingest.run(spark, ing)
    monkeypatch.setattr(ingest, "append_events", real_append)
    ingest.run(spark, ing)
    assert ingest.table_rows(spark, ing).count() == 2
    running = (read_events(spark, ing.log_path).where("event_type = 'flow_progress'")
               .where(F.get_json_object("details", "$.flow_progress.status") == "RUNNING"))
    assert running.select("id").distinct().count() == 1


def test_dedupe_stream_restart_reads_only_new_files(spark, tmp_path):
    from datetime import datetime
    landing, root, name = tmp_path / "landing", str(tmp_path / "state"), _name()
    t = datetime(2024, 1, 1)
    _land(spark, [("e1", 1, "view", t, "f1", datetime(2024, 1, 2)), ("e2", 2, "view", t, "f1", datetime(2024, 1, 2))],
          ACTIVITY, landing / "w0")
    first = dedupe_stream(spark, str(landing), root, name, ACTIVITY, "event_id", ["landed_at", "source_file"])
    assert first.count() == 2
    _land(spark, [("e1", 1, "view", t, "f2", datetime(2024, 1, 5)), ("e3", 3, "view", t, "f2", datetime(2024, 1, 5))],
          ACTIVITY, landing / "w1")
    second = dedupe_stream(spark, str(landing), root, name, ACTIVITY, "event_id", ["landed_at", "source_file"])
    assert sorted((r["event_id"], r["source_file"]) for r in second.collect()) == [
        ("e1", "f1"), ("e2", "f1"), ("e3", "f2")]
    again = dedupe_stream(spark, str(landing), root, name, ACTIVITY, "event_id", ["landed_at", "source_file"])
    assert again.count() == 3


def test_json_rescue_keeps_unfit_values_and_malformed_records(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up records; the last line is cut off on purpose
    (landing / "f1.json").write_text(
        '{"a": 1, "b": "x"}\n{"a": 1.5, "b": "y", "c": true}\n{"a": "z"}\n{"a": 2, "b": "w\n')
    pinned = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    ing = ingest.Ingestion(str(landing), "json", _name(), str(tmp_path / "state"), "p_json_rescue", schema=pinned)
    ingest.run(spark, ing)
    rows = ingest.table_rows(spark, ing).collect()
    assert len(rows) == 4
    by_b = {r["b"]: r for r in rows}
    assert (by_b["x"]["a"], by_b["x"]["_rescued"], by_b["x"]["_raw"]) == (1, None, None)
    assert by_b["y"]["a"] is None and json.loads(by_b["y"]["_rescued"]) in (
        {"a": "1.5", "c": True}, {"a": 1.5, "c": True})
    other = [r for r in rows if r["b"] is None]
    raw = [r for r in other if r["_raw"] is not None]
    assert len(raw) == 1 and raw[0]["_raw"].startswith('{"a": 2') and raw[0]["_rescued"] is None
    unfit = [r for r in other if r["_raw"] is None]
    assert len(unfit) == 1 and json.loads(unfit[0]["_rescued"]) == {"a": "z"}


def test_next_in_key_splits_hot_keys_and_matches_a_window(spark):
    from pyspark.sql.window import Window
    from lakeward.operators.latest import next_in_key
    rows = [("hot", i * 3) for i in range(500)] + [(f"c{i}", v) for i in range(40) for v in (5, 1, 9)] + [("solo", 7)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = {(r["k"], r["v"]): r["n"] for r in next_in_key(df, "k", "v", "n", span=100).collect()}
    want = {(r["k"], r["v"]): r["n"] for r in
            df.withColumn("n", F.lead("v").over(Window.partitionBy("k").orderBy("v"))).collect()}
    assert got == want
