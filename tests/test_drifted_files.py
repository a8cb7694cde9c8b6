"""Files whose columns, types or order change between landings, and odd event details.

All rows are made up for the tests.
"""

from __future__ import annotations

import gzip
import json
import random
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.event_log import EVENT_LOG_SCHEMA, with_details
from lakeward.operators.conform import conform_fixed, conform_rescue
from lakeward.operators.latest import next_in_key
from lakeward.sinks.event_log import publish_event_view
from lakeward.sources.peek import first_line, group_files
from lakeward.streaming import ingest
from lakeward.streaming.ingest import EVOLVE, FIXED, RESCUE, Ingestion, run, table_rows


def flow(tmp_path, file_format: str, mode: str, **options) -> Ingestion:
    (tmp_path / "in").mkdir(exist_ok=True)
    return Ingestion(str(tmp_path / "in"), file_format, f"drift_{uuid.uuid4().hex[:8]}", str(tmp_path / "state"), "drift",
                     mode=mode, **options)


@pytest.mark.parametrize("mode", [FIXED, EVOLVE])
def test_first_schema_covers_all_landed_files(spark, tmp_path, mode):
    ing = flow(tmp_path, "json", mode)
    for i in range(5):
        (tmp_path / "in" / f"{i}.json").write_text('{"a": 1}\n')
    (tmp_path / "in" / "9.json").write_text('{"a": 1.5, "b": "late"}\n')
    run(spark, ing)
    rows = [tuple(r) for r in table_rows(spark, ing).select("a", "b").collect()]
    assert sorted(rows, key=str) == sorted([(1.0, None)] * 5 + [(1.5, "late")], key=str)


def test_a_stop_after_adding_a_column_does_not_block_the_flow(spark, tmp_path):
    ing = flow(tmp_path, "json", EVOLVE)
    (tmp_path / "in" / "0.json").write_text('{"a": 1}\n')
    run(spark, ing)
    spark.sql(f"ALTER TABLE {ing.table} ADD COLUMNS (b STRING)")  # as left by a run that stopped right after it
    (tmp_path / "in" / "1.json").write_text('{"a": 2, "b": "x"}\n')
    run(spark, ing)
    assert {tuple(r) for r in table_rows(spark, ing).select("a", "b").collect()} == {(1, None), (2, "x")}


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    ing = flow(tmp_path, "csv", FIXED, schema=T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]))
    (tmp_path / "in" / "0.csv").write_text("id,name\n1,ann\n")
    (tmp_path / "in" / "1.csv").write_text("name,more,id\nbob,zz,2\n")
    run(spark, ing)
    assert {tuple(r) for r in table_rows(spark, ing).select("id", "name").collect()} == {(1, "ann"), (2, "bob")}


def test_struct_fields_are_matched_by_name(spark):
    landed = spark.sql("SELECT named_struct('b', 'x', 'a', 'y') AS s, array(named_struct('b', 'x', 'a', 'y')) AS l")
    schema = T.StructType.fromDDL("s struct<a: string, b: string>, l array<struct<a: string, b: string>>")
    for fitted in (conform_fixed(landed, schema), conform_rescue(landed, schema)):
        row = fitted.first()
        assert (row.s.a, row.s.b, row.l[0].a, row.l[0].b) == ("y", "x", "y", "x")


def test_next_value_does_not_depend_on_sampling(spark):
    pick = random.Random(2)
    rows = [(key, value, "payload" * 5) for key in ("hot", "b", None) for value in pick.sample(range(100_000), 1500)]
    spark.conf.set("spark.sql.execution.rangeExchange.sampleSizePerPartition", "1")
    try:
        found = next_in_key(spark.createDataFrame(rows, "k string, v long, p string"), "k", "v", "following", 500).collect()
    finally:
        spark.conf.unset("spark.sql.execution.rangeExchange.sampleSizePerPartition")
    for key in ("hot", "b", None):
        values = sorted(v for k, v, _ in rows if k == key)
        assert {r.v: r.following for r in found if r.k == key} == dict(zip(values, [*values[1:], None]))


def test_details_are_one_json_object_and_fields_fail_alone(spark):
    def progress(counter) -> str:
        return json.dumps({"flow_progress": {"status": "RUNNING", "metrics": {"num_output_rows": counter}}})

    expected = {
        '{"a":1} junk': (False, None, None), '{"a":1}{"b":2}': (False, None, None), '{"a":1},{"b":2}': (False, None, None),
        "{'a':1}": (False, None, None), "[1]": (False, None, None), "": (False, None, None), None: (False, None, None),
        progress(5)[:-2]: (False, None, None), '{"a":1}': (True, None, None),
        progress(5): (True, "RUNNING", 5), progress("12"): (True, "RUNNING", 12), progress(1.5): (True, "RUNNING", None),
        progress(2 ** 40): (True, "RUNNING", 2 ** 40), progress(2 ** 70): (True, "RUNNING", None),
    }
    rows = [(str(i), None, "flow_progress", None, None, None, text, None) for i, text in enumerate(expected)]
    found = with_details(spark.createDataFrame(rows, EVENT_LOG_SCHEMA)).orderBy(F.col("id").cast("int")).collect()
    assert {r.details: (r.details_valid, r.status, r.num_output_rows) for r in found} == expected


def test_csv_lines_with_surplus_values_are_kept_whole(spark, tmp_path):
    ing = flow(tmp_path, "csv", RESCUE, schema=T.StructType.fromDDL("id long, name string"))
    (tmp_path / "in" / "0.csv").write_text("id,name\n1,ann\n2,bob,extra\nx,cid\n")
    run(spark, ing)
    assert {tuple(r) for r in table_rows(spark, ing).select("id", "name", "_rescued", "_raw").collect()} == {
        (1, "ann", None, None), (2, "bob", None, "2,bob,extra"), (None, "cid", '{"id":"x"}', None)}


def test_event_view_serves_other_sessions_and_later_runs(spark, tmp_path):
    ing = flow(tmp_path, "json", FIXED)
    (tmp_path / "in" / "0.json").write_text('{"a": 1}\n')
    run(spark, ing)
    name = f"events_{uuid.uuid4().hex[:8]}"
    publish_event_view(spark, name, ing.log_path, pipeline="drift")
    publish_event_view(spark, f"{name}_other", ing.log_path, pipeline="it's another")
    run(spark, ing)
    other = spark.newSession()
    assert other.table(name).where("event_type = 'create_update'").count() == 2
    assert other.table(f"{name}_other").count() == 0


def test_many_files_of_alternating_types_need_a_few_jobs(spark, tmp_path):
    ing = flow(tmp_path, "parquet", RESCUE, schema=T.StructType.fromDDL("id long, day long"))
    days = {0: pa.array([5]), 1: pa.array(["x"]), 2: pa.array([1.5])}
    for i in range(300):
        columns = {"id": pa.array([i]), "day": days[i % 3]} | ({"more": pa.array(["m"])} if i % 2 else {})
        pq.write_table(pa.table(columns), tmp_path / "in" / f"{i} %.parquet")
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("alternating", "types")
    try:
        groups = ingest._mergeable_files(spark, ing, [f"file:{tmp_path}/in/{i} %.parquet" for i in range(300)])
        assert len(jobs.getJobIdsForGroup("alternating")) < 12
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(len(files) for _, files in groups) == [100, 100, 100]
    run(spark, ing)
    for row in table_rows(spark, ing).collect():
        lost = ({"day": ["", "x", 1.5][row.id % 3]} if row.id % 3 else {}) | ({"more": "m"} if row.id % 2 else {})
        assert (row.day, json.loads(row._rescued or "{}")) == (None if row.id % 3 else 5, lost)


def test_first_lines_of_long_packed_and_empty_files(spark, tmp_path):
    header = ",".join(f"column_{i}" for i in range(20_000))
    (tmp_path / "long.csv").write_text(header + "\r\n" + "1,2\n" * 9)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress((header + "\n3,4\n").encode()))
    (tmp_path / "empty.csv").write_text("")
    paths = [f"file:{tmp_path}/{name}" for name in ("long.csv", "packed.csv.gz", "empty.csv")]
    assert group_files(spark, [*paths, "viewfs://elsewhere/a.csv"], first_line) == {
        header: paths[:2], "": paths[2:], None: ["viewfs://elsewhere/a.csv"]}
