"""User activity jobs over the landed ``activity_feed``.

Replayed events land again in later files with the same ``event_id``; batch
reports take each event once, from its earliest-landed copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.dates import utc_date, whole_seconds_between
from lakeward.functions.text import normalize_action
from lakeward.operators.latest import earliest_by_key
from lakeward.sources.tables import ACTIVITY_FEED, read_table

ACTIVITY_COLUMNS = ["event_id", "user_id", "event_time", "action", "device", "session_id", "payload",
                    "source_file", "landed_at"]


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACTIVITY_FEED)


def first_copies(activity: DataFrame) -> DataFrame:
    """Each event once: its earliest-landed copy (ties to the smaller source file)."""
    payload = [c for c in ACTIVITY_COLUMNS if c != "event_id"]
    return earliest_by_key(activity, ["event_id"], ["landed_at", "source_file"], payload)


def activity_late_arrivals(spark: SparkSession, tables_dir: str, lateness_seconds: int = 24 * 3600) -> DataFrame:
    """Events whose first copy landed more than ``lateness_seconds`` after they happened."""
    events = first_copies(_activity(spark, tables_dir))
    delay = whole_seconds_between("event_time", "landed_at")
    late = F.unix_micros("landed_at") - F.unix_micros("event_time") > F.lit(lateness_seconds * 1_000_000)
    return events.where(late).select("event_id", "user_id", "event_time", "landed_at",
                                     delay.alias("delay_seconds"))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session: user, first and last event, duration, events and purchases."""
    events = first_copies(_activity(spark, tables_dir))
    summary = events.groupBy("session_id").agg(
        F.max("user_id").alias("user_id"), F.min("event_time").alias("first_event_at"),
        F.max("event_time").alias("last_event_at"), F.count(F.lit(1)).alias("events"),
        F.count_if(normalize_action("action") == "purchase").alias("purchases"))
    return summary.select("session_id", "user_id", "first_event_at", "last_event_at",
                          whole_seconds_between("first_event_at", "last_event_at").alias("duration_seconds"),
                          "events", "purchases")


def approx_distinct_users_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active users (HyperLogLog++) and exact rows per UTC day."""
    activity = _activity(spark, tables_dir)
    return activity.groupBy(utc_date("event_time").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users"), F.count(F.lit(1)).alias("events_rows"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

_FIRST_COPIES_SQL = """
WITH f AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, source_file) AS rn
             FROM activity_feed) WHERE rn = 1)"""

ACTIVITY_LATE_ARRIVALS_SQL = _FIRST_COPIES_SQL + """
SELECT event_id, user_id, event_time, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM f WHERE epoch_us(landed_at) - epoch_us(event_time) > 86400000000
"""

SESSION_SUMMARY_SQL = _FIRST_COPIES_SQL + """
SELECT session_id, MAX(user_id) AS user_id, MIN(event_time) AS first_event_at, MAX(event_time) AS last_event_at,
       CAST(floor((epoch_us(MAX(event_time)) - epoch_us(MIN(event_time))) / 1000000.0) AS BIGINT) AS duration_seconds,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(count_if(lower(trim(action)) = 'purchase') AS BIGINT) AS purchases
FROM f GROUP BY session_id
"""

FIRST_COPIES_SQL = _FIRST_COPIES_SQL + "\nSELECT * FROM f"

DAILY_ACTION_COUNTS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, lower(trim(action)) AS action,
       CAST(COUNT(DISTINCT event_id) AS BIGINT) AS events, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM activity_feed GROUP BY 1, 2
"""
