"""Generator, sampler and profile laws, checked against brute force."""

from __future__ import annotations

import statistics
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators.generate import (
    WORDS, Categorical, ColumnSpec, IntRange, SteppedDecimal, Template, build, fit_specs, specs_from_schema,
)
from lakeward.operators.profile import profile_columns
from lakeward.operators.sample import sample_capped
from lakeward.plans import synthetic

from .conftest import data_dir

SPECS = [
    ColumnSpec("i", T.LongType(), IntRange(1, 265, 0.01)),
    ColumnSpec("d", T.DoubleType(), SteppedDecimal(Decimal("-4.5"), Decimal("90.06"), Decimal("0.1"))),
    ColumnSpec("c", T.StringType(), Categorical(("Y", "N"), 0.2)),
    ColumnSpec("t", T.StringType(), Template(r"\w-\w")),
    ColumnSpec("k", T.LongType(), IntRange(7, 7)),
]


def test_generated_rows_do_not_depend_on_partitioning(spark):
    one = build(spark, SPECS, 2000, partitions=1, seed=5).collect()
    many = build(spark, SPECS, 2000, partitions=7, seed=5).collect()
    assert one == many
    other_seed = build(spark, SPECS, 2000, partitions=7, seed=6).collect()
    assert other_seed != one


def test_generated_values_stay_in_their_domains(spark):
    rows = build(spark, SPECS, 5000, partitions=3, seed=1).collect()
    ints = [r["i"] for r in rows if r["i"] is not None]
    assert min(ints) >= 1 and max(ints) <= 265
    doubles = [r["d"] for r in rows]
    assert min(doubles) >= -4.5 and max(doubles) <= 90.0
    assert all(abs(round((d + 4.5) * 10) - (d + 4.5) * 10) < 1e-6 for d in doubles)
    assert {r["c"] for r in rows} <= {"Y", "N", None}
    assert all(len(r["t"].split("-")) == 2 and set(r["t"].split("-")) <= set(WORDS) for r in rows)
    assert {r["k"] for r in rows} == {7}
    null_share = sum(r["c"] is None for r in rows) / len(rows)
    assert abs(null_share - 0.2) < 0.03


def test_zero_rows_keep_the_schema(spark):
    df = build(spark, SPECS, 0, partitions=2)
    assert df.count() == 0 and df.columns == [s.name for s in SPECS]


def test_cycling_without_randomness_follows_row_ids(spark):
    schema = T.StructType([T.StructField("b", T.LongType()), T.StructField("x", T.DoubleType()),
                           T.StructField("s", T.StringType())])
    rows = build(spark, specs_from_schema(schema), 5, partitions=2, random=False).collect()
    assert [r["b"] for r in rows] == [0, 1, 2, 3, 4]
    assert [r["x"] for r in rows] == [0.0, 0.1, 0.2, 0.3, 0.4]
    assert [r["s"] for r in rows] == WORDS[:5]


def test_generate_from_schema_matches_the_taxi_columns(spark):
    df = synthetic.generate_from_schema(spark, data_dir("sf0.001"), rows=0)
    assert df.count() == 0
    assert df.columns[0] == "VendorID" and df.columns[-1] == "airport_fee"
    assert synthetic.generate_from_schema(spark, data_dir("sf0.001"), rows=12, partitions=3).count() == 12


def test_fitted_look_alike_follows_ranges_and_null_shares(spark):
    source = spark.createDataFrame(
        [(i % 10 if i % 20 else None, i * 0.5 - 3, "w") for i in range(200)], "a bigint, b double, s string")
    specs = {s.name: s for s in fit_specs(source)}
    assert specs["a"].domain == IntRange(0, 9, 0.05)
    fake = build(spark, list(specs.values()), 20000, partitions=4, seed=3)
    stats = fake.agg(F.min("a"), F.max("a"), F.min("b"), F.max("b"),
                     F.avg(F.col("a").isNull().cast("double"))).collect()[0]
    assert stats[0] >= 0 and stats[1] <= 9 and stats[2] >= -3.0 and stats[3] <= 96.5
    assert abs(stats[4] - 0.05) < 0.01


def test_capped_sample_laws(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 7).alias("g"))
    few = sample_capped(df, 0.01, 10, seed=11).collect()
    assert len(few) <= 10
    ids = [r["id"] for r in few]
    assert len(set(ids)) == len(ids) and all(0 <= i < 5000 for i in ids)
    again = sample_capped(df.repartition(9), 0.01, 10, seed=11).collect()
    assert sorted(ids) == sorted(r["id"] for r in again)
    uncapped = sample_capped(df, 0.1, 100000, seed=4).count()
    assert 400 < uncapped < 600


def test_profile_matches_brute_force(spark):
    rows = [(1, 2.5, "b", None), (None, 3.5, "a", None), (3, None, "é", None), (3, 1.0, None, None)]
    df = spark.createDataFrame(rows, "n bigint, x double, s string, t timestamp")
    prof = {r["column_name"]: r for r in profile_columns(df, exact=True).collect()}
    assert prof["n"]["nulls"] == 1 and prof["n"]["distinct_count"] == 2
    assert prof["n"]["min_num"] == 1.0 and prof["n"]["max_num"] == 3.0
    assert abs(prof["n"]["stddev"] - statistics.stdev([1, 3, 3])) < 1e-9
    assert abs(prof["x"]["mean"] - 7.0 / 3) < 1e-9
    assert (prof["s"]["min_text"], prof["s"]["max_text"]) == ("a", "é")
    assert (prof["s"]["min_length"], prof["s"]["max_length"]) == (1, 1)
    assert prof["s"]["min_num"] is None and prof["x"]["min_text"] is None
    assert prof["t"]["nulls"] == 4 and prof["t"]["null_fraction"] == 1.0 and prof["t"]["min_num"] is None
    assert prof["t"]["data_type"] == "timestamp" and prof["n"]["data_type"] == "bigint"


def test_approximate_distinct_counts_stay_close(spark):
    tables = data_dir("sf0.01")
    approx = {r["column_name"]: r["distinct_count"]
              for r in profile_columns(spark.read.parquet(f"{tables}/invoice_lines.parquet")).collect()}
    exact = {r["column_name"]: r["distinct_count"]
             for r in profile_columns(spark.read.parquet(f"{tables}/invoice_lines.parquet"), exact=True).collect()}
    for name, value in exact.items():
        assert abs(approx[name] - value) <= 0.1 * value, name


def test_expression_columns_and_overrides(spark):
    from lakeward.operators.generate import Expression
    specs = [ColumnSpec("twice", T.LongType(), Expression("id * 2")),
             ColumnSpec("today", T.DateType(), Expression("current_date()"))]
    rows = build(spark, specs, 4, partitions=2).collect()
    assert [r["twice"] for r in rows] == [0, 2, 4, 6] and len({r["today"] for r in rows}) == 1
    tables = data_dir("sf0.001")
    fake = synthetic.generate_with_overrides(spark, tables, seed=3)
    assert fake.count() == spark.read.parquet(f"{tables}/taxi_trips.parquet").count()
    stats = fake.selectExpr("min(PULocationID)", "max(PULocationID)", "collect_set(VendorID)",
                            "collect_set(store_and_fwd_flag)", "min(fare_amount)", "max(fare_amount)").collect()[0]
    assert 1 <= stats[0] and stats[1] <= 265 and set(stats[2]) <= {1, 2} and set(stats[3]) <= {"Y", "N"}
    assert 0.0 <= stats[4] and stats[5] <= 500.0
