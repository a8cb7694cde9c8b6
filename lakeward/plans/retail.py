"""Retail invoice jobs: typed silver lines and gold summaries.

The silver step folds exact repeated lines (equal in all eight data columns)
into one, keeps the earliest arrival, and types every column with ``try_*``
conversions, so a value that does not parse becomes NULL instead of failing the
job.  Gold reports aggregate silver; distinct counts are planned by Spark as a
two-level aggregate keyed first by (group, value), which spreads the one
wholesale customer holding a large share of lines over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeward.functions.dates import US_24H_MINUTE_FORMAT, parse_utc, utc_month
from lakeward.functions.keys import row_key
from lakeward.functions.text import integer_id, normalize_code, normalize_label
from lakeward.operators.broadcasts import broadcast_if_small
from lakeward.session import checkpoint_root
from lakeward.sinks.tables import save_table
from lakeward.sources.tables import INVOICE_LINES, read_table

INVOICE_DATA_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
                        "CustomerID", "Country"]
# Typed columns that reports on invoices read.
INVOICE_COLUMNS = ("invoice_no", "invoice_ts", "customer_id", "country", "amount")
MONEY = "decimal(20,2)"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INVOICE_LINES)


def silver_lines(lines: DataFrame, by_key: bool = False) -> DataFrame:
    """Typed, de-duplicated invoice lines.

    The result is the same with ``by_key``, which suits reports that read no more than
    ``INVOICE_COLUMNS``: lines that agree in these are told apart by a hash of the whole line, and
    columns that nobody reads don't reach the shuffle.  Where all are read, the line's own texts are shorter.
    """
    invoice_no = F.trim("InvoiceNo")
    quantity = F.trim("Quantity").try_cast("int")
    unit_price = F.trim("UnitPrice").try_cast("decimal(12,2)")
    typed = [
        invoice_no.alias("invoice_no"),
        invoice_no.startswith("C").alias("is_cancellation"),
        normalize_code("StockCode").alias("stock_code"),
        F.trim("Description").alias("description"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        parse_utc("InvoiceDate", US_24H_MINUTE_FORMAT).alias("invoice_ts"),
        integer_id("CustomerID").alias("customer_id"),
        normalize_label("Country").alias("country"),
        (quantity.cast("decimal(10,0)") * unit_price).try_cast("decimal(18,2)").alias("amount")]
    first_landed_at = F.min("landed_at").alias("first_landed_at")
    if not by_key:
        return lines.groupBy(*INVOICE_DATA_COLUMNS).agg(first_landed_at).select(*typed, "first_landed_at")
    names = lines.select(*typed).columns
    rows = lines.select(row_key(*INVOICE_DATA_COLUMNS)[0].alias("_line"), *typed, "landed_at")
    # Copies are equal in every typed column, so the largest value is the value of each.
    values = [F.max(name).alias(name) for name in names if name not in INVOICE_COLUMNS]
    return rows.groupBy("_line", *INVOICE_COLUMNS).agg(*values, first_landed_at).select(*names, "first_landed_at")


def retail_silver_typed(spark: SparkSession, tables_dir: str, table: str = "retail_silver") -> DataFrame:
    """Write the typed, de-duplicated silver table and return it."""
    return save_table(spark, silver_lines(_lines(spark, tables_dir)), table, purpose="retail_silver",
                      comment="Typed, de-duplicated invoice lines", properties={"quality": "silver"})


def _revenue(amount: str = "amount") -> F.Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def retail_revenue_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, lines, invoices and customers per country and UTC month."""
    silver = silver_lines(_lines(spark, tables_dir), by_key=True).where(F.col("invoice_ts").isNotNull())
    return (silver.groupBy("country", utc_month("invoice_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_no").alias("invoices"),
                 F.count_distinct("customer_id").alias("customers"), _revenue().alias("revenue")))


def retail_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, invoices and lines per customer over silver lines."""
    silver = silver_lines(_lines(spark, tables_dir)).where(F.col("customer_id").isNotNull())
    return (silver.groupBy("customer_id")
            .agg(F.count_distinct("invoice_no").alias("invoices"),
                 F.count_distinct(F.when(F.col("is_cancellation"), F.col("invoice_no"))).alias("cancelled_invoices"),
                 F.count(F.lit(1)).alias("lines"), _revenue().alias("revenue"),
                 F.min("invoice_ts").alias("first_invoice_at"), F.max("invoice_ts").alias("last_invoice_at")))


def top_stock_codes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` stock codes on the most invoice lines (ties by code), ranked 1..k.

    Counting is an aggregate; only the ``k`` winners are ranked, in one small
    task.
    """
    codes = (_lines(spark, tables_dir).select(normalize_code("StockCode").alias("stock_code"))
             .where(F.col("stock_code").isNotNull())
             .groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines")))
    top = codes.orderBy(F.col("lines").desc(), F.col("stock_code").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("stock_code").asc()))
    return top.select(rank.cast("int").alias("rank"), "stock_code", "lines")


def approx_distinct_customers_by_country(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and approximate distinct customers (HyperLogLog++) per country."""
    lines = _lines(spark, tables_dir)
    customer = F.regexp_replace(F.trim("CustomerID"), r"\.0$", "")
    return (lines.groupBy(normalize_label("Country").alias("country"))
            .agg(F.count(F.lit(1)).alias("lines"), F.approx_count_distinct(customer, rsd).alias("customers")))


def products_bought_together(spark: SparkSession, tables_dir: str, support: float = 1) -> DataFrame:
    """Pairs of stock codes that stand together on at least ``support`` percent of all invoices.

    A pair can't be more frequent than its codes, so codes below that share go first.  Few are
    left, whatever an invoice lists: on average no more than 100 / ``support`` times the
    codes of an invoice.  ``lift`` is how much more often a pair occurs than if its codes had
    nothing to do with each other.
    """
    listed = silver_lines(_lines(spark, tables_dir)).where(~F.col("is_cancellation") & F.col("stock_code").isNotNull())
    checkpoint_root(spark)
    baskets = listed.select("invoice_no", "stock_code").distinct().checkpoint()
    n = baskets.select("invoice_no").distinct().count()
    frequent = baskets.groupBy("stock_code").agg(F.count("*").alias("baskets")).where(F.col("baskets") * 100 >= support * n)
    frequent = broadcast_if_small(frequent)
    codes = F.sort_array(F.collect_list(F.struct(F.col("stock_code").alias("code"), "baskets")))
    lists = baskets.join(frequent, "stock_code").groupBy("invoice_no").agg(codes.alias("codes"))
    pairs = lists.select("codes", F.posexplode("codes").alias("at", "a")).select(
        "a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("b"))
    together = pairs.groupBy(F.col("a.code").alias("code_a"), F.col("b.code").alias("code_b")).agg(
        F.count("*").alias("baskets"), F.first("a.baskets").alias("baskets_a"), F.first("b.baskets").alias("baskets_b"))
    lift = F.col("baskets").cast("double") * n / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return together.where(F.col("baskets") * 100 >= support * n).withColumn("lift", lift)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

_SILVER_SQL = r"""
WITH d AS (SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
                  MIN(landed_at) AS first_landed_at
           FROM invoice_lines
           GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country),
s AS (SELECT trim(InvoiceNo) AS invoice_no, starts_with(trim(InvoiceNo), 'C') AS is_cancellation,
             replace(upper(trim(StockCode)), '@', '') AS stock_code, trim(Description) AS description,
             TRY_CAST(trim(Quantity) AS INTEGER) AS quantity, TRY_CAST(trim(UnitPrice) AS DECIMAL(12,2)) AS unit_price,
             try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS invoice_ts,
             TRY_CAST(regexp_replace(trim(CustomerID), '\.0$', '') AS BIGINT) AS customer_id,
             upper(trim(Country)) AS country, first_landed_at
      FROM d),
silver AS (SELECT invoice_no, is_cancellation, stock_code, description, quantity, unit_price, invoice_ts,
                  customer_id, country, TRY_CAST(quantity * unit_price AS DECIMAL(18,2)) AS amount, first_landed_at
           FROM s)"""

RETAIL_SILVER_TYPED_SQL = _SILVER_SQL + "\nSELECT * FROM silver"

RETAIL_REVENUE_BY_COUNTRY_MONTH_SQL = _SILVER_SQL + """
SELECT country, CAST(date_trunc('month', invoice_ts) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS invoices, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS revenue
FROM silver WHERE invoice_ts IS NOT NULL GROUP BY country, CAST(date_trunc('month', invoice_ts) AS DATE)
"""

RETAIL_CUSTOMER_TOTALS_SQL = _SILVER_SQL + """
SELECT customer_id, CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS invoices,
       CAST(COUNT(DISTINCT CASE WHEN is_cancellation THEN invoice_no END) AS BIGINT) AS cancelled_invoices,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS revenue,
       MIN(invoice_ts) AS first_invoice_at, MAX(invoice_ts) AS last_invoice_at
FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

TOP_STOCK_CODES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, stock_code) AS INTEGER) AS rank, stock_code, lines
FROM (SELECT replace(upper(trim(StockCode)), '@', '') AS stock_code, CAST(COUNT(*) AS BIGINT) AS lines
      FROM invoice_lines WHERE StockCode IS NOT NULL GROUP BY 1)
ORDER BY lines DESC, stock_code LIMIT 20
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _SILVER_SQL + """,
b AS (SELECT DISTINCT invoice_no, stock_code AS code FROM silver WHERE NOT is_cancellation AND stock_code IS NOT NULL),
c AS (SELECT code, COUNT(*) AS baskets FROM b GROUP BY code),
n AS (SELECT COUNT(DISTINCT invoice_no) AS n FROM b),
p AS (SELECT x.code AS code_a, y.code AS code_b, COUNT(*) AS baskets
      FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.code < y.code GROUP BY x.code, y.code)
SELECT code_a, code_b, p.baskets, ca.baskets AS baskets_a, cb.baskets AS baskets_b,
       CAST(p.baskets AS DOUBLE) * n / (CAST(ca.baskets AS DOUBLE) * cb.baskets) AS lift
FROM p JOIN c ca ON ca.code = code_a JOIN c cb ON cb.code = code_b, n WHERE p.baskets * 100 >= n
"""
