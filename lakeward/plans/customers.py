"""Customer master jobs: current customers by merge, the version history, and what
customers ordered and did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.dates import epoch_seconds_text
from lakeward.functions.text import normalize_action
from lakeward.operators.latest import join_as_of, latest_by_key, merge_new_files, next_in_key
from lakeward.plans.activity import FIRST_COPIES_SQL, first_copies
from lakeward.plans.orders import ORDERS_UPSERT_LATEST_SQL, orders_upsert_latest
from lakeward.sinks.tables import save_table
from lakeward.sources.tables import ACTIVITY_FEED, CUSTOMER_FEED, read_table

CURRENT_COLUMNS = ["customer_id", "customer_name", "state", "city", "postcode", "street", "number", "unit",
                   "ship_to_address", "valid_from", "units_purchased", "loyalty_segment", "updated_at"]

MONTH_SECONDS = 30 * 86_400


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CUSTOMER_FEED)


def customer_updates(feed: DataFrame) -> DataFrame:
    """Feed rows shaped for the current table, with their ordering columns."""
    return feed.select(F.trim("customer_id").alias("customer_id"),
                       *[c for c in CURRENT_COLUMNS[1:-1]],
                       F.col("landed_at").alias("updated_at"), "source_file",
                       epoch_seconds_text("valid_from").alias("valid_from_seconds"))


def customers_current_upsert(spark: SparkSession, tables_dir: str, table: str = "customers_current") -> DataFrame:
    """Merge newly landed files of the feed into the current customers table and return it.

    A version wins with the greater integer ``valid_from``, then the later
    landing, then the greater source file, so a late-landing older version
    never replaces a newer one.
    """
    merged = merge_new_files(spark, table, customer_updates(_feed(spark, tables_dir)), keys=["customer_id"],
                               order=["valid_from_seconds", "updated_at", "source_file"], feed=tables_dir,
                               purpose="customers_current", comment="Current version of each customer")
    return merged.select(*CURRENT_COLUMNS)


def customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history with validity intervals derived from the next version's start.

    De-duplication is an aggregate; the next start per customer is found within
    spans of a month, so a customer with very many versions is split over
    several tasks instead of sorted in one.
    """
    feed = _feed(spark, tables_dir).select(
        F.trim("customer_id").alias("customer_id"), epoch_seconds_text("valid_from").alias("valid_from_s"),
        "landed_at", "source_file", "customer_name", "state", "city").where(F.col("valid_from_s").isNotNull())
    versions = latest_by_key(feed, ["customer_id", "valid_from_s"], ["landed_at", "source_file"],
                             ["customer_name", "state", "city"])
    return (next_in_key(versions, "customer_id", "valid_from_s", "_next", span=MONTH_SECONDS)
            .select("customer_id", F.timestamp_seconds("valid_from_s").alias("valid_from"),
                    F.timestamp_seconds("_next").alias("valid_until"), F.col("_next").isNull().alias("is_current"),
                    "customer_name", "state", "city"))


def orders_with_customer_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current order with the customer version that was valid when it was placed.

    The name, state and city are those of that version, not of the order.  An order whose
    customer or time is unknown, or that is older than its customer's first version, has none.
    """
    placed = orders_upsert_latest(spark, tables_dir).select(
        "order_number", "customer_id", F.col("customer_id").cast("string").alias("id"),
        epoch_seconds_text("order_datetime").alias("seconds"))
    versions = customer_versions(spark, tables_dir).select(
        F.col("customer_id").alias("id"), F.unix_seconds("valid_from").alias("since"), "valid_from", "customer_name", "state", "city")
    return join_as_of(placed, versions, "id", "seconds", "since", span=MONTH_SECONDS).select(
        "order_number", "customer_id", F.timestamp_seconds("seconds").alias("ordered_at"),
        F.col("version.valid_from").alias("version_from"), "version.customer_name", "version.state", "version.city")


def customer_overview(spark: SparkSession, tables_dir: str, table: str = "customer_overview") -> DataFrame:
    """Gold table with one row per customer of the master data, the orders or the activity.

    Each source is summed up per customer first, where a customer with a large share of the
    rows folds on every partition; the sums meet afterwards, as one more aggregate.
    """
    master = customers_current_upsert(spark, tables_dir).select(
        "customer_id", F.struct("customer_name", "state").alias("master"))
    products = F.transform("ordered_products", lambda product: F.coalesce(product["qty"], F.lit(0)))
    orders = orders_upsert_latest(spark, tables_dir).groupBy(F.col("customer_id").cast("string").alias("customer_id")).agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum(F.aggregate(products, F.lit(0).cast("bigint"), lambda a, b: a + b)), F.lit(0)).alias("items"),
        F.timestamp_seconds(F.max(epoch_seconds_text("order_datetime"))).alias("last_order_at"))
    events = first_copies(read_table(spark, tables_dir, ACTIVITY_FEED)).groupBy(
        F.col("user_id").cast("string").alias("customer_id")).agg(
        F.count("*").alias("events"), F.count_if(normalize_action("action") == "purchase").alias("purchases"),
        F.max("event_time").alias("last_event_at"))
    parts = master.unionByName(orders, allowMissingColumns=True).unionByName(events, allowMissingColumns=True)
    counted = ["orders", "items", "events", "purchases"]
    found = parts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("master").alias("master"), *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counted],
        *[F.max(c).alias(c) for c in ("last_order_at", "last_event_at")])
    return save_table(spark, found.select(
        "customer_id", "master.customer_name", "master.state", "orders", "items", "last_order_at", "events", "purchases",
        "last_event_at"), table, "customer_overview", comment="Master data, orders and activity per customer",
        properties={"quality": "gold"})


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

CUSTOMERS_CURRENT_UPSERT_SQL = """
SELECT trim(customer_id) AS customer_id, customer_name, state, city, postcode, street, number, unit, ship_to_address,
       valid_from, units_purchased, loyalty_segment, landed_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY trim(customer_id)
                                   ORDER BY TRY_CAST(trim(valid_from) AS BIGINT) DESC NULLS LAST,
                                            landed_at DESC, source_file DESC, customer_name DESC NULLS LAST,
                                            state DESC NULLS LAST, city DESC NULLS LAST, postcode DESC NULLS LAST,
                                            street DESC NULLS LAST, number DESC NULLS LAST, unit DESC NULLS LAST,
                                            ship_to_address DESC NULLS LAST, valid_from DESC NULLS LAST,
                                            units_purchased DESC NULLS LAST, loyalty_segment DESC NULLS LAST) AS rn
      FROM customer_feed)
WHERE rn = 1
"""

CUSTOMER_VERSIONS_SQL = """
WITH f AS (SELECT trim(customer_id) AS customer_id, TRY_CAST(trim(valid_from) AS BIGINT) AS vf, landed_at,
                  source_file, customer_name, state, city FROM customer_feed),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, vf
                                                  ORDER BY landed_at DESC, source_file DESC) AS rn
                     FROM f WHERE vf IS NOT NULL) WHERE rn = 1)
SELECT customer_id, to_timestamp(vf) AS valid_from, to_timestamp(lead(vf) OVER w) AS valid_until,
       lead(vf) OVER w IS NULL AS is_current, customer_name, state, city
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY vf)
"""

# The version with the greatest start not after the order, found by trying all of the customer's.
ORDERS_WITH_CUSTOMER_VERSION_SQL = f"""
WITH versions AS ({CUSTOMER_VERSIONS_SQL}),
placed AS (SELECT order_number, customer_id, to_timestamp(TRY_CAST(trim(order_datetime) AS BIGINT)) AS ordered_at
           FROM ({ORDERS_UPSERT_LATEST_SQL}))
SELECT o.order_number, o.customer_id, o.ordered_at, v.valid_from AS version_from, v.customer_name, v.state, v.city
FROM placed o LEFT JOIN versions v ON v.customer_id = CAST(o.customer_id AS VARCHAR) AND v.valid_from <= o.ordered_at
QUALIFY row_number() OVER (PARTITION BY o.order_number ORDER BY v.valid_from DESC NULLS LAST) = 1
"""

CUSTOMER_OVERVIEW_SQL = f"""
WITH master AS ({CUSTOMERS_CURRENT_UPSERT_SQL}),
placed AS (SELECT CAST(customer_id AS VARCHAR) AS customer_id, count(*) AS orders,
                  sum(coalesce(list_sum(list_transform(ordered_products, lambda p: coalesce(p.qty, 0))), 0)) AS items,
                  max(to_timestamp(TRY_CAST(trim(order_datetime) AS BIGINT))) AS last_order_at
           FROM ({ORDERS_UPSERT_LATEST_SQL}) GROUP BY ALL),
seen AS (SELECT CAST(user_id AS VARCHAR) AS customer_id, count(*) AS events,
                count(*) FILTER (lower(trim(action)) = 'purchase') AS purchases, max(event_time) AS last_event_at
         FROM ({FIRST_COPIES_SQL}) GROUP BY ALL),
ids AS (SELECT customer_id FROM master UNION SELECT customer_id FROM placed UNION SELECT customer_id FROM seen)
SELECT customer_id, customer_name, state, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(items, 0) AS BIGINT) AS items, last_order_at, CAST(coalesce(events, 0) AS BIGINT) AS events,
       CAST(coalesce(purchases, 0) AS BIGINT) AS purchases, last_event_at
FROM ids LEFT JOIN master USING (customer_id) LEFT JOIN placed USING (customer_id) LEFT JOIN seen USING (customer_id)
WHERE customer_id IS NOT NULL
"""
