"""Reports on the landing area itself: files, repeats and schema drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeward.functions.dates import ISO_SECONDS_FORMAT, US_24H_MINUTE_FORMAT, epoch_seconds_text, parse_utc, utc_date
from lakeward.functions.keys import plain_columns, row_key
from lakeward.sources.tables import (
    ACTIVITY_FEED, CUSTOMER_FEED, INVOICE_LINES, LANDED_TABLES, LANDING_COLUMNS, MARKET_ROWS, ORDER_FEED,
    PIPELINE_EVENTS, TAXI_TRIPS, read_table,
)

DUPLICATE_REPORT_TABLES = (MARKET_ROWS, INVOICE_LINES, TAXI_TRIPS, PIPELINE_EVENTS, CUSTOMER_FEED, ORDER_FEED,
                           ACTIVITY_FEED)
DRIFT_TABLES = (MARKET_ROWS, INVOICE_LINES, TAXI_TRIPS)


def file_inventory(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and arrival span of every landing file of one table."""
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at")).select(
        F.lit(table_name).alias("table_name"), "source_file", "rows", "first_landed_at", "last_landed_at")


def landing_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file per table with its row count and arrival times."""
    parts = [file_inventory(read_table(spark, tables_dir, t), t) for t in LANDED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def duplicate_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of one table.

    Rows are grouped by a short key in place of their plain columns, so that the
    shuffle doesn't carry whole rows; nested values are compared as they are,
    element by element, and NULL with NULL as equal.  Partial aggregation
    folds repeats on each partition before the shuffle.
    """
    plain = plain_columns(df)
    keys = [*row_key(*plain), *[c for c in df.columns if c not in plain]]
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(F.sum("_copies").cast("bigint").alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_rows",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("duplicate_rows"))


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of every landed table and the event log."""
    parts = [duplicate_counts(read_table(spark, tables_dir, t), t) for t in DUPLICATE_REPORT_TABLES]
    return reduce(DataFrame.unionByName, parts)


def drift_by_file(df: DataFrame, table_name: str) -> DataFrame:
    """Files where a column first carries a value, in landing order.

    One aggregate per file records which columns hold a value; the first file
    of each column is then a ``min`` over ``(first_landed_at, source_file)``.
    Nothing is windowed over a whole table.
    """
    columns = [c for c in df.columns if c not in LANDING_COLUMNS]
    per_file = df.groupBy("source_file").agg(
        F.min("landed_at").alias("first_landed_at"),
        *[F.max(F.col(c).isNotNull()).alias(f"_p{i}") for i, c in enumerate(columns)])
    order_key = F.struct("first_landed_at", "source_file")
    # Every file also "carries" an unnamed marker column, so the marker's first
    # file is the table's first file.
    entries = [F.struct(F.lit("").alias("column_name"), F.lit(True).alias("present"))] + [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_p{i}").alias("present")) for i, c in enumerate(columns)]
    present = per_file.select(order_key.alias("_file"), F.inline(F.array(*entries)))
    # One row per column of the schema: small by construction, so a window over
    # all of it is cheap.
    first_seen = (present.where("present").groupBy("column_name").agg(F.min("_file").alias("_file"))
                  .withColumn("_table_first", F.min("_file").over(Window.partitionBy())))
    new_cols = (first_seen.where((F.col("column_name") != "") & (F.col("_file") != F.col("_table_first")))
                .groupBy("_file").agg(F.array_sort(F.collect_list("column_name")).alias("new_columns")))
    return new_cols.select(F.lit(table_name).alias("table_name"), F.col("_file.source_file").alias("source_file"),
                           F.col("_file.first_landed_at").alias("first_landed_at"), "new_columns")


def _event_times() -> dict[str, F.Column]:
    """Each landed table's own event time, read from its data columns."""
    return {
        INVOICE_LINES: parse_utc("InvoiceDate", US_24H_MINUTE_FORMAT),
        TAXI_TRIPS: parse_utc("tpep_pickup_datetime", ISO_SECONDS_FORMAT),
        ACTIVITY_FEED: F.col("event_time"),
        ORDER_FEED: F.timestamp_seconds(epoch_seconds_text("order_datetime")),
        CUSTOMER_FEED: F.timestamp_seconds(epoch_seconds_text("valid_from")),
    }


def landing_delay_by_table(spark: SparkSession, tables_dir: str, late_after_seconds: int = 86_400) -> DataFrame:
    """How long rows take to land after their own event time, per table and UTC event day.

    Rows whose event time does not parse are left out.  Percentiles are
    approximate (mergeable quantile sketches); counts and the maximum are
    exact.  Used to size lateness watermarks for streams over landed files.
    """
    parts = []
    for table, event_time in _event_times().items():
        rows = read_table(spark, tables_dir, table).select(event_time.alias("_event"), "landed_at")
        delay = (F.unix_micros("landed_at") - F.unix_micros("_event")) / F.lit(1_000_000)
        rows = rows.where(F.col("_event").isNotNull()).select(utc_date("_event").alias("day"), delay.alias("_delay"))
        q = F.percentile_approx("_delay", [0.5, 0.9, 0.99], 10_000)
        parts.append(rows.groupBy("day").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_delay") > late_after_seconds).alias("late_rows"),
            q.alias("_q"), F.max("_delay").alias("max_delay_seconds")).select(
            F.lit(table).alias("table_name"), "day", "rows", "late_rows",
            F.col("_q")[0].alias("p50_delay_seconds"), F.col("_q")[1].alias("p90_delay_seconds"),
            F.col("_q")[2].alias("p99_delay_seconds"), "max_delay_seconds"))
    return reduce(DataFrame.unionByName, parts)


def schema_drift_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For markets, retail and taxi: the landing files where a column first carries values."""
    parts = [drift_by_file(read_table(spark, tables_dir, t), t) for t in DRIFT_TABLES]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

LANDING_FILE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, source_file, CAST(COUNT(*) AS BIGINT) AS rows, MIN(landed_at) AS first_landed_at, "
    f"MAX(landed_at) AS last_landed_at FROM {t} GROUP BY source_file"
    for t in LANDED_TABLES)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT COUNT(*) FROM {t}) AS BIGINT) AS rows, "
    f"CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicate_rows"
    for t in DUPLICATE_REPORT_TABLES)


def _drift_sql(table: str, columns: list[str]) -> str:
    present = ", ".join(f"bool_or({c} IS NOT NULL) AS {c}" for c in columns)
    unpivot = "\nUNION ALL ".join(f"SELECT '{c}' AS column_name, first_landed_at, source_file FROM f WHERE {c}"
                                  for c in columns)
    return f"""(WITH f AS (SELECT source_file, MIN(landed_at) AS first_landed_at, {present}
           FROM {table} GROUP BY source_file),
t AS (SELECT first_landed_at, source_file FROM f ORDER BY first_landed_at, source_file LIMIT 1),
p AS ({unpivot}),
c AS (SELECT column_name, arg_min(source_file, (first_landed_at, source_file)) AS source_file,
             MIN(first_landed_at) AS first_landed_at FROM p GROUP BY column_name)
SELECT '{table}' AS table_name, c.source_file, c.first_landed_at, list_sort(list(c.column_name)) AS new_columns
FROM c, t WHERE NOT (c.source_file = t.source_file AND c.first_landed_at = t.first_landed_at)
GROUP BY c.source_file, c.first_landed_at)"""


# Data columns of the drift tables, as landed.
_DRIFT_COLUMNS = {
    MARKET_ROWS: ["FMID", "MarketName", "Website", "Facebook", "Twitter", "Youtube", "OtherMedia", "street", "city",
                  "County", "State", "zip", "x", "y", "Location", "Organic", "Credit", "updateTime", "added_col"],
    INVOICE_LINES: ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID",
                    "Country", "added_col"],
    TAXI_TRIPS: ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
                 "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
                 "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
                 "congestion_surcharge", "airport_fee"],
}

SCHEMA_DRIFT_BY_FILE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM {_drift_sql(t, cols)}" for t, cols in _DRIFT_COLUMNS.items())
