"""Emptying and reloading ingested tables.  All rows are made up for the tests."""

from __future__ import annotations

import uuid

import pytest

from lakeward.sinks.landing import current_delivery, replace_landing
from lakeward.sinks.tables import clear_table
from lakeward.streaming.ingest import Ingestion, reload, run, table_rows


@pytest.fixture
def flow(tmp_path):
    name = "reload_" + uuid.uuid4().hex[:10]
    return Ingestion(str(tmp_path / "landing"), "json", name, str(tmp_path / "state"), "reload", comment="kept",
                     properties={"quality": "bronze"})


def deliver(folder, **files):
    for name, value in files.items():
        with open(f"{folder}/{name}.json", "w", encoding="utf-8") as out:
            out.write(f'{{"v": "{value}"}}\n')


def values(spark, flow):
    return sorted(row.v for row in table_rows(spark, flow).collect())


def definition(spark, flow):
    return (spark.catalog.getTable(flow.table).description,
            spark.sql(f"SHOW TBLPROPERTIES {flow.table}").where("key = 'quality'").first()["value"])


def test_reload_replaces_rows_of_returning_file_names(spark, flow):
    with replace_landing(spark, flow.source_path) as folder:
        deliver(folder, a="old a", b="old b")
    reload(spark, flow)
    assert values(spark, flow) == ["old a", "old b"]
    with replace_landing(spark, flow.source_path) as folder:
        deliver(folder, a="new a", c="new c")
        assert current_delivery(spark, flow.source_path) != folder  # readers keep the old delivery until this ends
    reload(spark, flow)
    assert values(spark, flow) == ["new a", "new c"] and definition(spark, flow) == ("kept", "bronze")
    assert run(spark, flow).rows == 0
    reload(spark, flow)
    assert values(spark, flow) == ["new a", "new c"]
    spark.sql(f"DROP TABLE {flow.table}")  # a catalog that ends with its session
    run(spark, flow)
    assert values(spark, flow) == ["new a", "new c"]


def test_a_failed_delivery_leaves_the_former_one(spark, flow):
    with replace_landing(spark, flow.source_path) as folder:
        deliver(folder, a="old")
    with pytest.raises(OSError), replace_landing(spark, flow.source_path) as folder:
        deliver(folder, a="half")
        raise OSError("the network is gone")
    reload(spark, flow)
    assert values(spark, flow) == ["old"]


def test_cleared_rows_stay_out_and_changed_files_come_in(spark, flow, tmp_path):
    (tmp_path / "landing").mkdir()
    deliver(flow.source_path, a="old")
    run(spark, flow)
    clear_table(spark, flow.table)
    assert values(spark, flow) == [] and definition(spark, flow) == ("kept", "bronze")
    spark.sql(f"DROP TABLE {flow.table}")
    deliver(flow.source_path, a="changed")
    run(spark, flow)
    assert values(spark, flow) == ["changed"]
    run(spark, flow)
    assert values(spark, flow) == ["changed"]
