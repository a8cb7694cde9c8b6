"""Approximate reports stay within their stated error of the exact answer,
computed independently in DuckDB; sampling and look-alike generation keep
their laws on the real tables."""

from __future__ import annotations

import math

import pytest

from lakeward.plans import activity, markets, retail, synthetic, taxi

from .conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_per_day_within_five_percent(spark, folder):
    tables = data_dir(folder)
    exact = {d: (u, n) for d, u, n in duck(tables).sql(
        "SELECT CAST(timezone('UTC', event_time) AS DATE), COUNT(DISTINCT user_id), COUNT(*) "
        "FROM activity_feed GROUP BY 1").fetchall()}
    got = {r["day"]: (r["users"], r["events_rows"]) for r in activity.approx_distinct_users_daily(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for day, (users, rows) in exact.items():
        assert got[day][1] == rows
        assert abs(got[day][0] - users) <= 0.05 * users, day


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_per_country_within_five_percent(spark, folder):
    tables = data_dir(folder)
    exact = {c: (n, k) for c, n, k in duck(tables).sql(
        r"SELECT upper(trim(Country)), COUNT(*), COUNT(DISTINCT regexp_replace(trim(CustomerID), '\.0$', '')) "
        "FROM invoice_lines GROUP BY 1").fetchall()}
    got = {r["country"]: (r["lines"], r["customers"])
           for r in retail.approx_distinct_customers_by_country(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for country, (lines, customers) in exact.items():
        assert got[country][0] == lines
        assert abs(got[country][1] - customers) <= 0.05 * customers, country


def test_fare_quantiles_lie_near_their_exact_positions(spark):
    tables = data_dir("sf0.01")
    fares: dict[int, list[float]] = {}
    for zone, fare in duck(tables).sql(
            "SELECT PULocationID, fare_amount FROM taxi_trips WHERE fare_amount IS NOT NULL").fetchall():
        fares.setdefault(zone, []).append(fare)
    rows = taxi.taxi_fare_quantiles_approx(spark, tables).collect()
    assert {r["PULocationID"] for r in rows} == set(fares)
    for r in rows:
        values = sorted(fares[r["PULocationID"]])
        n = len(values)
        assert r["trips"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - exact_pos) for p in positions) <= max(0.01 * n, 1), (r, q)


def test_capped_market_sample_laws_on_the_table(spark):
    tables = data_dir("sf0.01")
    source = spark.read.parquet(f"{tables}/market_rows.parquet")
    rows = markets.sample_capped_markets(spark, tables, fraction=0.5, cap=25, seed=9).collect()
    assert len(rows) == 25
    again = markets.sample_capped_markets(spark, tables, fraction=0.5, cap=25, seed=9).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, again), key=repr)
    everything = {tuple(r) for r in source.collect()}
    assert all(tuple(r) in everything for r in rows)


def test_look_alike_taxi_rows_follow_the_fit(spark):
    tables = data_dir("sf0.01")
    observed = {c: (lo, hi, nulls) for c, lo, hi, nulls in duck(tables).sql(
        "SELECT 'fare_amount', MIN(fare_amount), MAX(fare_amount), AVG(CASE WHEN fare_amount IS NULL THEN 1.0 ELSE 0 END) "
        "FROM taxi_trips UNION ALL SELECT 'VendorID', MIN(VendorID), MAX(VendorID), "
        "AVG(CASE WHEN VendorID IS NULL THEN 1.0 ELSE 0 END) FROM taxi_trips").fetchall()}
    fake = synthetic.generate_like_taxi(spark, tables, rows=100_000, seed=5)
    stats = fake.selectExpr("min(fare_amount)", "max(fare_amount)", "min(VendorID)", "max(VendorID)",
                            "avg(CASE WHEN VendorID IS NULL THEN 1.0 ELSE 0 END)",
                            "count_if(fare_amount IS NULL)").collect()[0]
    lo, hi, _ = observed["fare_amount"]
    assert lo <= stats[0] and stats[1] <= hi and stats[5] == 0
    vlo, vhi, vnull = observed["VendorID"]
    assert vlo <= stats[2] and stats[3] <= vhi
    assert abs(float(stats[4]) - float(vnull)) <= 0.005
    same = synthetic.generate_like_taxi(spark, tables, rows=1000, seed=5, partitions=3).collect()
    assert same == synthetic.generate_like_taxi(spark, tables, rows=1000, seed=5, partitions=1).collect()


def test_landing_delays_count_exactly_and_bound_their_percentiles(spark):
    from lakeward.plans import landing
    tables = data_dir("sf0.01")
    exact = {(d, n, late, mx) for d, n, late, mx in duck(tables).sql(
        "SELECT CAST(timezone('UTC', event_time) AS DATE), COUNT(*), "
        "count_if(epoch_us(landed_at) - epoch_us(event_time) > 86400000000), "
        "MAX((epoch_us(landed_at) - epoch_us(event_time)) / 1000000.0) FROM activity_feed GROUP BY 1").fetchall()}
    rows = landing.landing_delay_by_table(spark, tables).where("table_name = 'activity_feed'").collect()
    got = {(r["day"], r["rows"], r["late_rows"], r["max_delay_seconds"]) for r in rows}
    assert {(d, n, late, round(mx, 3)) for d, n, late, mx in exact} == {
        (d, n, late, round(mx, 3)) for d, n, late, mx in got}
    assert all(r["p50_delay_seconds"] <= r["p90_delay_seconds"] <= r["p99_delay_seconds"] <= r["max_delay_seconds"]
               for r in rows)
