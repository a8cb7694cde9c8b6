"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re
import uuid

from lakeward.operators.events import event_log_scan, expectation_totals, flow_volume_outliers
from lakeward.operators.latest import merge_latest
from lakeward.operators.profile import profile_columns
from lakeward.plans import retail
from lakeward.plans.landing import duplicate_counts

from .conftest import data_dir


def _scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_event_report_filters_reach_the_scan_and_broadcast_one_row(spark):
    events = spark.read.parquet(f"{data_dir('sf0.001')}/pipeline_events.parquet")
    plan = _plan(expectation_totals(events, "markets_ingest"))
    assert "PushedFilters: [IsNotNull(origin.pipeline_name), IsNotNull(event_type)" in plan
    assert "EqualTo(event_type,flow_progress)" in plan
    assert "TakeOrderedAndProject" in plan and "BroadcastExchange" in plan
    assert "Python" not in plan


def test_profiles_sort_no_values(spark):
    for table in ("taxi_trips", "invoice_lines"):
        plan = _plan(profile_columns(spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")))
        assert not re.search(r"^\(\d+\) Sort\b", plan, re.M)
        assert _scans(plan) == 2


def test_merge_does_not_shuffle_the_stored_table(spark):
    name = "t_" + uuid.uuid4().hex[:10]
    updates = spark.range(1000).selectExpr("id % 100 AS k", "id AS at", "CAST(id AS STRING) AS v")
    merge_latest(spark, name, updates, ["k"], ["at"], "plan_merge", buckets=8)
    stored = spark.table(name)
    assert "Bucketed: true" in _plan(stored.groupBy("k").count()) or "SelectedBucketsCount" in _plan(
        stored.groupBy("k").count())
    assert "Exchange" not in _plan(stored.groupBy("k").count())


def test_event_reports_do_not_shuffle_the_log_by_pipeline_or_flow(spark):
    events = spark.read.parquet(f"{data_dir('sf0.001')}/pipeline_events.parquet")
    scan = _plan(event_log_scan(events, "raw_farmers_market"))
    assert "BroadcastHashJoin" in scan and "hashpartitioning" not in scan
    outliers = _plan(flow_volume_outliers(events))
    assert "BroadcastHashJoin" in outliers and "hashpartitioning(pipeline_name" not in outliers


def test_repeated_rows_are_counted_without_shuffling_whole_rows(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/order_feed.parquet")
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", _plan(duplicate_counts(feed, "order_feed")))
    assert "ordered_products" in shuffled[0]
    assert not any(name in columns for columns in shuffled for name in ("order_number", "customer_name", "source_file"))


def test_repeats_of_nested_and_binary_values(spark):
    rows = spark.sql("""
        SELECT * FROM VALUES (array(named_struct('a', 'x', 'b', NULL)), X'FF', 'x'), (array(named_struct('a', NULL, 'b', 'x')), X'FF', 'x'),
                             (array(named_struct('a', 'x', 'b', NULL)), X'FF', 'x'), (NULL, NULL, NULL), (NULL, NULL, NULL) AS t(l, d, s)""")
    assert tuple(duplicate_counts(rows, "t").first()) == ("t", 5, 3, 2)
    assert tuple(duplicate_counts(rows.select("d"), "t").first()) == ("t", 5, 2, 3)
    assert tuple(duplicate_counts(rows.select("l"), "t").first()) == ("t", 5, 3, 2)
    assert tuple(duplicate_counts(rows.where("false"), "t").first()) == ("t", 0, 0, 0)
    collated = spark.sql("SELECT s COLLATE UTF8_LCASE AS s, n FROM VALUES ('a', 1), ('A', 1), ('b', 1) AS t(s, n)")
    assert tuple(duplicate_counts(collated, "t").first()) == ("t", 3, 2, 1)


def test_revenue_shuffles_no_product_texts(spark):
    plan = _plan(retail.retail_revenue_by_country_month(spark, data_dir("sf0.001")))
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert "invoice_no" in shuffled[0]
    assert not any(name in columns for columns in shuffled for name in ("Description", "description", "StockCode", "stock_code"))
    assert not re.search(r"^\(\d+\) Sort", plan, re.M)


def test_silver_lines_found_by_key_are_the_same(spark):
    line = ("536365", "85123A", "HEART HOLDER", "6", "12/1/2010 8:26", "2.55", "17850.0", "United Kingdom")
    changed = [line[:i] + (value,) + line[i + 1:] for i in range(8) for value in (None, "", f"{line[i]} ", "x")]
    blank = (None,) * 8
    swapped = [("1", None, "a") + blank[3:], ("1", "a", None) + blank[3:]]
    rows = [(*row, f"2024-01-0{day}") for row in [line, *changed, blank, *swapped] for day in (3, 1, 2)]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*retail.INVOICE_DATA_COLUMNS, "landed_at"]))
    plain, by_key = retail.silver_lines(lines), retail.silver_lines(lines, by_key=True)
    assert by_key.schema == plain.schema
    assert plain.count() == by_key.count() == 36
    assert plain.exceptAll(by_key).isEmpty() and by_key.exceptAll(plain).isEmpty()
