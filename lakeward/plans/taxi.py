"""Taxi trip jobs: daily zone statistics, anomaly checks, fare quantiles, profiles and drift.

Every job but the last is one scan and one aggregate keyed by pickup zone; the hot zone is
absorbed by partial aggregation (sums, counts and quantile sketches all merge
per partition before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.dates import ISO_SECONDS_FORMAT, parse_utc, utc_date, utc_month
from lakeward.operators.drift import column_drift
from lakeward.operators.profile import profile_columns
from lakeward.sources.tables import INVOICE_LINES, TAXI_TRIPS, read_table

# Charges that make up a trip total.
TOTAL_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
               "congestion_surcharge"]

DRIFT_COLUMNS = ["VendorID", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID",
                 "DOLocationID", "payment_type", *TOTAL_PARTS, "total_amount", "airport_fee"]


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TAXI_TRIPS)


def taxi_daily_zone_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, passengers, fares, distance and tips per pickup day and zone."""
    trips = _trips(spark, tables_dir).withColumn("_pickup", parse_utc("tpep_pickup_datetime", ISO_SECONDS_FORMAT))
    return (trips.where(F.col("_pickup").isNotNull())
            .groupBy(utc_date("_pickup").alias("day"), "PULocationID")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("passenger_count").cast("bigint").alias("passengers"),
                 F.sum("fare_amount").alias("fare_total"), F.avg("trip_distance").alias("distance_mean"),
                 F.sum("tip_amount").alias("tip_total")))


def anomaly_checks() -> dict[str, F.Column]:
    """Named row checks that flag impossible trip values (TRUE = anomaly)."""
    pickup = parse_utc("tpep_pickup_datetime", ISO_SECONDS_FORMAT)
    dropoff = parse_utc("tpep_dropoff_datetime", ISO_SECONDS_FORMAT)
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in TOTAL_PARTS), F.lit(0.0))
    mismatch = F.round(F.coalesce(F.col("total_amount"), F.lit(0.0)) - parts, 2) != F.lit(0.0)
    return {
        "negative_amount": (F.col("fare_amount") < 0) | (F.col("total_amount") < 0),
        "negative_distance": F.col("trip_distance") < 0,
        "reversed_times": dropoff < pickup,
        "total_mismatch": mismatch,
    }


def taxi_trip_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each check, per pickup zone; zones without failures are absent."""
    checks = anomaly_checks()
    counts = _trips(spark, tables_dir).groupBy("PULocationID").agg(
        *[F.count_if(F.coalesce(expr, F.lit(False))).alias(name) for name, expr in checks.items()])
    entries = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("rows")) for name in checks])
    return (counts.select("PULocationID", F.inline(entries)).where(F.col("rows") > 0)
            .select("check_name", "PULocationID", "rows"))


def taxi_fare_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per pickup zone.

    ``percentile_approx`` keeps a mergeable quantile summary per partition; its
    rank error is at most ``1 / accuracy`` of the zone's trips.
    """
    trips = _trips(spark, tables_dir).where(F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("PULocationID", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def profile_taxi_columns(spark: SparkSession, tables_dir: str, exact: bool = False) -> DataFrame:
    """Profile of every taxi trips column."""
    return profile_columns(_trips(spark, tables_dir), exact=exact)


def profile_invoice_columns(spark: SparkSession, tables_dir: str, exact: bool = False) -> DataFrame:
    """Profile of every raw invoice line column, values taken as they are."""
    return profile_columns(read_table(spark, tables_dir, INVOICE_LINES), exact=exact)


def taxi_column_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each column's values moved from one landing month to the next.

    Shows a feed that changes without breaking any rule: a unit that was switched, a code that
    took over, a column that went quiet.
    """
    drift = column_drift(_trips(spark, tables_dir), utc_month("landed_at"), DRIFT_COLUMNS)
    return drift.withColumnRenamed("period", "month")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

_PICKUP = "try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')"
_DROPOFF = "try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S')"

TAXI_DAILY_ZONE_STATS_SQL = f"""
SELECT CAST({_PICKUP} AS DATE) AS day, PULocationID, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(SUM(passenger_count) AS BIGINT) AS passengers, SUM(fare_amount) AS fare_total,
       AVG(trip_distance) AS distance_mean, SUM(tip_amount) AS tip_total
FROM taxi_trips WHERE {_PICKUP} IS NOT NULL GROUP BY CAST({_PICKUP} AS DATE), PULocationID
"""

_PARTS = " + ".join(f"COALESCE({c}, 0)" for c in TOTAL_PARTS)

TAXI_TRIP_ANOMALIES_SQL = f"""
WITH t AS (SELECT PULocationID,
                  COALESCE(fare_amount < 0 OR total_amount < 0, false) AS negative_amount,
                  COALESCE(trip_distance < 0, false) AS negative_distance,
                  COALESCE({_DROPOFF} < {_PICKUP}, false) AS reversed_times,
                  COALESCE(round(COALESCE(total_amount, 0) - ({_PARTS}), 2) <> 0, false) AS total_mismatch
           FROM taxi_trips)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS check_name, PULocationID, CAST(count_if({c}) AS BIGINT) AS rows FROM t "
    f"GROUP BY PULocationID HAVING count_if({c}) > 0"
    for c in ("negative_amount", "negative_distance", "reversed_times", "total_mismatch"))

TAXI_COLUMN_DRIFT_SQL = """
WITH t AS (SELECT CAST(date_trunc('month', landed_at) AS DATE) AS month, * FROM taxi_trips WHERE landed_at IS NOT NULL),
months AS (SELECT month, COUNT(*) AS rows, lag(month) OVER (ORDER BY month) AS previous FROM t GROUP BY month)
""" + "\nUNION ALL\n".join(f"""
SELECT m.month, '{c}' AS column_name, CAST(m.rows AS BIGINT) AS rows,
       (SELECT COUNT(*) - COUNT({c}) FROM t WHERE t.month = m.month) / m.rows AS null_share, d.drift
FROM months m LEFT JOIN (
    SELECT month, MAX(abs(now / all_now - before / all_before)) AS drift
    FROM (SELECT month, SUM(now) OVER upto AS now, SUM(1 - now) OVER upto AS before,
                 SUM(now) OVER whole AS all_now, SUM(1 - now) OVER whole AS all_before
          FROM (SELECT m.month, CAST(t.month = m.month AS INTEGER) AS now, {c} AS v
                FROM months m JOIN t ON t.month IN (m.month, m.previous) WHERE {c} IS NOT NULL)
          WINDOW upto AS (PARTITION BY month ORDER BY v), whole AS (PARTITION BY month))
    WHERE all_now > 0 AND all_before > 0 GROUP BY month) d ON d.month = m.month""" for c in DRIFT_COLUMNS)
