"""Test copies of customer data in which nobody can be recognised but every join still works."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.sinks.tables import save_table
from lakeward.sources.tables import ACTIVITY_FEED, CUSTOMER_FEED, ORDER_FEED, read_table

# What names a person is masked, alike in all tables; what locates one is left out.
MASKED = ("customer_id", "user_id", "session_id", "customer_name", "tax_id")
LEFT_OUT = ("postcode", "street", "number", "unit", "lon", "lat", "ship_to_address")

# The copied tables with their id column and the name of its count.
COPIES = {CUSTOMER_FEED: ("customer_id", "customer_rows"), ORDER_FEED: ("customer_id", "order_rows"),
          ACTIVITY_FEED: ("user_id", "event_rows")}


def mask(value: Column, secret: str) -> Column:
    """SHA-256 of the secret and the value as text; NULL stays NULL."""
    return F.sha2(F.concat(F.lit(secret), value.cast("string")), 256)


def masked_copy(rows: DataFrame, secret: str, trimmed: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with the same columns, those that name a person masked and those that locate one NULL.

    Columns in ``trimmed`` lose the blanks around their values first, so that they match ids
    written without.
    """
    def column(name: str, kind: str) -> Column:
        value = F.col(f"`{name}`")
        if name in MASKED:
            return mask(F.trim(value) if name in trimmed else value, secret)
        return F.lit(None).cast(kind) if name in LEFT_OUT else value

    return rows.select(*[column(name, kind).alias(name) for name, kind in rows.dtypes])


def masked_customer_copy(spark: SparkSession, tables_dir: str, secret: str = "test", suffix: str = "masked") -> DataFrame:
    """Write masked copies of the customer, order and activity feeds; return the rows per masked id.

    The copies are tables named after the feeds with ``suffix``.  The secret is part of no
    table; whoever lacks it can't try out ids to find their masks.  Another secret gives other
    masks and the same counts.
    """
    counts = []
    for table, (key, name) in COPIES.items():
        masked = masked_copy(read_table(spark, tables_dir, table), secret, ("customer_id",) if table == CUSTOMER_FEED else ())
        copy = save_table(spark, masked, f"{table}_{suffix}", "masked", comment=f"Masked copy of {table} for tests")
        counts.append(copy.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("customer_id")).agg(F.count("*").alias(name)))
    names = [name for _, name in COPIES.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts).groupBy("customer_id").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

MASKED_CUSTOMER_COPY_SQL = """
WITH ids AS (SELECT trim(customer_id) AS id, 1 AS c, 0 AS o, 0 AS e FROM customer_feed
             UNION ALL SELECT CAST(customer_id AS VARCHAR), 0, 1, 0 FROM order_feed
             UNION ALL SELECT CAST(user_id AS VARCHAR), 0, 0, 1 FROM activity_feed)
SELECT sha256('test' || id) AS customer_id, CAST(SUM(c) AS BIGINT) AS customer_rows, CAST(SUM(o) AS BIGINT) AS order_rows,
       CAST(SUM(e) AS BIGINT) AS event_rows
FROM ids WHERE id IS NOT NULL GROUP BY id
"""
