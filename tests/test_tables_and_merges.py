"""Merges of landed files, cleared tables, streams of overlapping files and odd rules.

All rows are made up for the tests.
"""

from __future__ import annotations

import random
import uuid
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators.latest import join_as_of, merge_new_files, previous_in_key
from lakeward.operators.rules import Rule, RuleError, rule_counts
from lakeward.operators.sample import FILE_ROW, sample_capped
from lakeward.sinks.batches import table_location
from lakeward.sinks.tables import clear_table, create_schema, save_table
from lakeward.streaming.events import dedupe_stream
from lakeward.streaming.ingest import RESCUE, Ingestion, run, table_rows


def _name() -> str:
    return "t_" + uuid.uuid4().hex[:10]


def test_only_new_files_are_merged(spark):
    name, columns = _name(), "k int, v string, at int, source_file string"

    def merge(rows, feed="feed"):
        merged = merge_new_files(spark, name, spark.createDataFrame(rows, columns), ["k"], ["at", "source_file"], feed, "merge_files")
        return {r.k: r.v for r in merged.collect()}, table_location(spark, name)

    rows = [(1, "new", 5, "a"), (2, "x", 1, "a"), (3, "no file", 1, None)]
    first, place = merge(rows)
    assert first == {1: "new", 2: "x", 3: "no file"}
    assert merge(rows) == (first, place)
    late, moved = merge([*rows, (1, "late and old", 2, "b")])
    assert late == first and moved != place
    assert merge([*rows, (2, "y", 2, "c")])[0] == {**first, 2: "y"}
    assert merge([*rows, (4, "later, no file", 1, None)])[0] == {**first, 2: "y", 4: "later, no file"}
    assert merge([(9, "z", 1, "a")], feed="other")[0] == {9: "z"}


def test_restated_files_replace_what_they_said(spark):
    name, columns = _name(), "k int, v string, at int, source_file string"

    def merge(rows):
        frame = spark.createDataFrame(rows, columns)
        return {r.k: r.v for r in merge_new_files(spark, name, frame, ["k"], ["at", "source_file"], "feed", "restated").collect()}

    assert merge([(1, "wrong", 9, "a"), (2, "gone later", 1, "a"), (3, "b", 1, "b")]) == {1: "wrong", 2: "gone later", 3: "b"}
    assert merge([(1, "right", 2, "a"), (3, "b", 1, "b")]) == {1: "right", 3: "b"}
    assert merge([(1, "right", 2, "a"), (3, "b", 1, "b"), (3, "c", 2, "c")]) == {1: "right", 3: "c"}


@pytest.mark.parametrize("span", [1, 7, 10_000])
def test_as_of_joins_match_a_plain_search(spark, span):
    draw = random.Random(4)
    versions = sorted({(draw.choice(["hot", "hot", "hot", "b", "c"]), draw.randrange(-50, 200)) for _ in range(60)})
    rows = [(i, draw.choice(["hot", "hot", "b", "none", None]), draw.choice([None, *range(-60, 260)])) for i in range(300)]
    rows += [(300 + i, key, since) for i, (key, since) in enumerate(versions)] + [(0, *rows[0][1:])]
    found = join_as_of(spark.createDataFrame(rows, "id int, k string, t long"),
                       spark.createDataFrame([*versions, (None, 1), ("b", None)], "k string, since long"), "k", "t", "since", span)
    wanted = [(*row, max((since for key, since in versions if key == row[1] and row[2] is not None and since <= row[2]), default=None))
              for row in rows]
    assert Counter((r.id, r.k, r.t, r.version and r.version.since) for r in found.collect()) == Counter(wanted)


@pytest.mark.parametrize("span", [1, 10, 1000])
def test_previous_rows_by_time_and_id(spark, span):
    draw = random.Random(5)
    rows = [*{(draw.choice(["hot", "hot", "b", None]), draw.randrange(60), draw.choice("xyz")) for _ in range(150)}]
    found = previous_in_key(spark.createDataFrame(rows, "k string, t long, id string"), ["k"], ["t", "id"], ["t", "id"], F.floor(F.col("t") / span))
    for row in found.collect():
        before = [other[1:] for other in rows if other[0] == row.k and other[1:] < (row.t, row.id)]
        assert (tuple(row.previous) if row.previous else None) == max(before, default=None)


def test_clearing_keeps_the_definition(spark, tmp_path):
    clear_table(spark, _name())  # absent: nothing happens
    for partition_by in (None, ["part"]):
        name = _name()
        rows = spark.createDataFrame([(1, "it's"), (2, None)], "id int, part string")
        save_table(spark, rows, name, "clear", comment="kept", properties={"quality": "bronze"}, partition_by=partition_by)
        assert spark.table(name).count() == 2
        clear_table(spark, name)
        assert spark.table(name).count() == 0
        assert set(spark.table(name).columns) == {"id", "part"}
        assert spark.catalog.getTable(name).description == "kept"
        assert spark.sql(f"SHOW TBLPROPERTIES {name}").where("key = 'quality'").first()["value"] == "bronze"


def test_schema_with_a_location(spark, tmp_path):
    name = _name()
    create_schema(spark, name, str(tmp_path / "place"))
    create_schema(spark, name)
    assert spark.catalog.getDatabase(name).locationUri.endswith("/place")


def test_earliest_copy_wins_whatever_file_it_comes_in(spark, tmp_path):
    schema = T.StructType.fromDDL("event_id string, landed_at timestamp, source_file string")
    files = [[("e1", 5, "b"), ("e2", 1, "b")], [("e1", 3, "a"), ("e3", 9, "a")], [("e1", 4, "c"), ("e3", 9, "c")]]
    for i, rows in enumerate(files):
        made = [(event, datetime(2024, 1, day), file) for event, day, file in rows]
        spark.createDataFrame(made, schema).coalesce(1).write.parquet(str(tmp_path / "landing" / str(i)))
    for size in (1, 10):
        found = dedupe_stream(spark, str(tmp_path / "landing"), str(tmp_path / f"s{size}"), _name(), schema, "event_id",
                              ["landed_at", "source_file"], max_files_per_trigger=size)
        assert sorted((r.event_id, r.landed_at.day, r.source_file) for r in found.collect()) == [
            ("e1", 3, "a"), ("e2", 1, "b"), ("e3", 9, "a")]
        assert found.schema.simpleString() == schema.simpleString()


def test_repeated_rows_are_drawn_independently(spark, tmp_path):
    spark.range(4000).select(F.lit("same").alias("v")).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    kept = sample_capped(rows, 0.25, 10_000, seed=3, row_id=FILE_ROW).count()
    assert 850 < kept < 1150
    assert sample_capped(rows.select("v"), 0.25, 10_000, seed=3, row_id=FILE_ROW).count() == kept


def test_a_rule_must_be_a_condition(spark):
    with pytest.raises(RuleError, match="not true or false"):
        rule_counts(spark.createDataFrame([("a",)], "q string"), [Rule("s", "t", "n", "length(q)")])


def test_parquet_files_that_disagree_on_a_type_are_rescued(spark, tmp_path):
    landing = str(tmp_path / "in")
    spark.createDataFrame([(1, "a")], "id long, v string").write.mode("append").parquet(landing)
    spark.createDataFrame([("2", "b"), ("two", "c")], "id string, v string").write.mode("append").parquet(landing)
    ing = Ingestion(landing, "parquet", _name(), str(tmp_path / "state"), "types", mode=RESCUE,
                    schema=T.StructType.fromDDL("id long, v string"))
    run(spark, ing)
    assert {tuple(r) for r in table_rows(spark, ing).select("id", "v", "_rescued").collect()} == {
        (1, "a", None), (2, "b", None), (None, "c", '{"id":"two"}')}


def test_json_values_are_rescued_one_by_one(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "0.json").write_text('{"id": 1}\n{"id": 1.5}\n{"id": 3}\n')
    ing = Ingestion(str(tmp_path / "in"), "json", _name(), str(tmp_path / "state"), "types", mode=RESCUE,
                    schema=T.StructType.fromDDL("id long"))
    run(spark, ing)
    assert {tuple(r) for r in table_rows(spark, ing).select("id", "_rescued").collect()} == {
        (1, None), (None, '{"id":"1.5"}'), (3, None)}
