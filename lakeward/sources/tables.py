"""Readers for the landed tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed tables of the ingestion domain and the quality rule table.
MARKET_ROWS = "market_rows"
INVOICE_LINES = "invoice_lines"
TAXI_TRIPS = "taxi_trips"
PIPELINE_EVENTS = "pipeline_events"
QUALITY_RULES = "quality_rules"
CUSTOMER_FEED = "customer_feed"
ORDER_FEED = "order_feed"
ACTIVITY_FEED = "activity_feed"

LANDED_TABLES = (MARKET_ROWS, INVOICE_LINES, TAXI_TRIPS, CUSTOMER_FEED, ORDER_FEED, ACTIVITY_FEED)

# Columns every landed table ends with: the landing file and the arrival time.
LANDING_COLUMNS = ("source_file", "landed_at")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def data_columns(df: DataFrame, exclude: tuple[str, ...] = LANDING_COLUMNS) -> list[str]:
    """The columns of a landed table without its landing bookkeeping."""
    return [c for c in df.columns if c not in exclude]
