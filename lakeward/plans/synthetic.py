"""Synthetic taxi trips: from the table's schema alone, or fitted to its data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators.generate import Categorical, IntRange, SteppedDecimal, build, fit_specs, specs_from_schema
from lakeward.sources.tables import TAXI_TRIPS, data_columns, read_table


def _taxi_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = read_table(spark, tables_dir, TAXI_TRIPS)
    return trips.select(*data_columns(trips))


def generate_from_schema(spark: SparkSession, tables_dir: str, rows: int = 10, partitions: int = 1) -> DataFrame:
    """``rows`` rows in ``partitions`` partitions for the taxi data columns, with
    default domains cycling by row id (no data is read, only the schema)."""
    schema = _taxi_data(spark, tables_dir).schema
    return build(spark, specs_from_schema(schema), rows, partitions, random=False)


def generate_like_taxi(spark: SparkSession, tables_dir: str, rows: int = 100_000, seed: int = 42,
                       partitions: int | None = None) -> DataFrame:
    """Fit each taxi column's range and NULL share, then generate a look-alike of ``rows`` rows."""
    specs = fit_specs(_taxi_data(spark, tables_dir))
    return build(spark, specs, rows, partitions, seed=seed, random=True)


# Chosen domains for a few taxi columns: zones, vendors, flags and fares as the
# trips table describes them; every other column keeps its type's default.
TAXI_OVERRIDES = {
    "VendorID": IntRange(1, 2, 0.01),
    "PULocationID": IntRange(1, 265),
    "DOLocationID": IntRange(1, 265),
    "passenger_count": IntRange(0, 9, 0.01),
    "store_and_fwd_flag": Categorical(("Y", "N"), 0.01),
    "fare_amount": SteppedDecimal(Decimal("0"), Decimal("500"), Decimal("0.1")),
}


def generate_with_overrides(spark: SparkSession, tables_dir: str, seed: int = 42,
                            partitions: int | None = None) -> DataFrame:
    """Random rows for the taxi schema with per-type defaults and chosen columns
    overridden; as many rows as the trips table holds."""
    trips = _taxi_data(spark, tables_dir)
    rows = trips.count()
    return build(spark, specs_from_schema(trips.schema, TAXI_OVERRIDES), rows, partitions, seed=seed, random=True)
