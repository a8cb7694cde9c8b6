"""Sales order jobs: current orders by merge, product lines and customer totals.

A re-sent order (same ``order_number``) replaces its earlier version when it
landed later.  The hot customer placing many orders only meets aggregates,
which combine on each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.latest import latest_by_key, merge_new_files
from lakeward.sources.tables import ORDER_FEED, read_table

ORDER_COLUMNS = ["order_number", "customer_id", "customer_name", "order_datetime", "number_of_line_items",
                 "ordered_products", "clicked_items", "landed_at"]


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDER_FEED)


def current_orders(feed: DataFrame) -> DataFrame:
    """The latest landed version of each order (ties to the greater source file)."""
    return latest_by_key(feed, ["order_number"], ["landed_at", "source_file"], ORDER_COLUMNS[1:])


def orders_upsert_latest(spark: SparkSession, tables_dir: str, table: str = "sales_orders_current") -> DataFrame:
    """Merge the order feed into the current orders table and return it."""
    updates = _feed(spark, tables_dir).select(*ORDER_COLUMNS, "source_file")
    merged = merge_new_files(spark, table, updates, keys=["order_number"], order=["landed_at", "source_file"],
                               feed=tables_dir, purpose="sales_orders_current",
                               comment="Latest version of each sales order")
    return merged.select(*ORDER_COLUMNS)


def explode_lines(orders: DataFrame) -> DataFrame:
    """One row per product line of each order, with its 1-based position."""
    lines = orders.select("order_number", "customer_id", F.posexplode("ordered_products").alias("_pos", "_p"))
    amount = F.col("_p.price") * F.col("_p.qty")
    return lines.select(
        "order_number", (F.col("_pos") + 1).cast("int").alias("line_no"), "customer_id",
        F.col("_p.id").alias("product_id"), F.col("_p.name").alias("product_name"),
        F.upper(F.col("_p.curr")).alias("currency"), F.col("_p.price").alias("price"), F.col("_p.qty").alias("qty"),
        F.col("_p.unit").alias("unit"), amount.alias("line_amount"),
        F.col("_p.promotion_info.promo_id").alias("promo_id"),
        F.col("_p.promotion_info.promo_disc").alias("promo_disc"))


def order_lines_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product line of each current order, with its position, currency and amount."""
    return explode_lines(current_orders(_feed(spark, tables_dir)))


def customer_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, items and amount per customer and currency over current orders."""
    lines = order_lines_explode(spark, tables_dir).where(F.col("customer_id").isNotNull())
    return lines.groupBy("customer_id", "currency").agg(
        F.count_distinct("order_number").alias("orders"), F.sum("qty").cast("bigint").alias("items"),
        F.coalesce(F.sum("line_amount"), F.lit(0)).cast("bigint").alias("amount_cents"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

_CURRENT_ORDERS_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_number
                                                         ORDER BY landed_at DESC, source_file DESC) AS rn
                            FROM order_feed) WHERE rn = 1),
lines AS (SELECT order_number, customer_id, unnest(ordered_products) AS p,
                 generate_subscripts(ordered_products, 1) AS line_no FROM cur),
flat AS (SELECT order_number, CAST(line_no AS INTEGER) AS line_no, customer_id, p.id AS product_id,
                p.name AS product_name, upper(p.curr) AS currency, p.price AS price, p.qty AS qty, p.unit AS unit,
                p.price * p.qty AS line_amount, p.promotion_info.promo_id AS promo_id,
                p.promotion_info.promo_disc AS promo_disc FROM lines)"""

ORDERS_UPSERT_LATEST_SQL = _CURRENT_ORDERS_SQL + """
SELECT order_number, customer_id, customer_name, order_datetime, number_of_line_items, ordered_products,
       clicked_items, landed_at FROM cur
"""

ORDER_LINES_EXPLODE_SQL = _CURRENT_ORDERS_SQL + "\nSELECT * FROM flat"

CUSTOMER_ORDER_TOTALS_SQL = _CURRENT_ORDERS_SQL + """
SELECT customer_id, currency, CAST(COUNT(DISTINCT order_number) AS BIGINT) AS orders,
       CAST(SUM(qty) AS BIGINT) AS items, CAST(COALESCE(SUM(line_amount), 0) AS BIGINT) AS amount_cents
FROM flat WHERE customer_id IS NOT NULL GROUP BY customer_id, currency
"""
