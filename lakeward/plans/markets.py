"""Farmers-market directory jobs over the landed ``market_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.dates import parse_us_date
from lakeward.functions.text import sanitize_identifier as identifier_of
from lakeward.functions.text import append_symbol as with_symbol
from lakeward.functions.text import strip_symbol as without_symbol
from lakeward.operators.latest import merge_new_files
from lakeward.operators.sample import FILE_ROW, sample_capped
from lakeward.sources.tables import MARKET_ROWS, read_table

# Data columns of a market row, in landing order.
MARKET_DATA_COLUMNS = ["FMID", "MarketName", "Website", "Facebook", "Twitter", "Youtube", "OtherMedia", "street",
                       "city", "County", "State", "zip", "x", "y", "Location", "Organic", "Credit", "updateTime"]


def _markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MARKET_ROWS)


def strip_symbol(spark: SparkSession, tables_dir: str, symbol: str = "@") -> DataFrame:
    """Market websites with every '@' removed; idempotent."""
    return _markets(spark, tables_dir).select("FMID", "source_file", without_symbol("Website", symbol).alias("Website"))


def append_symbol(spark: SparkSession, tables_dir: str, symbol: str = "@") -> DataFrame:
    """Market websites with '@' appended, the corruption a fault-injection wave applies."""
    return _markets(spark, tables_dir).select("FMID", "source_file", with_symbol("Website", symbol).alias("Website"))


def sanitize_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market names as identifiers: each non-ASCII-alphanumeric character becomes '_'."""
    return _markets(spark, tables_dir).select("FMID", "MarketName", identifier_of("MarketName").alias("identifier"))


def parse_update_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update times written as US 12-hour text, parsed to dates (NULL when they do not parse)."""
    return _markets(spark, tables_dir).select("FMID", "updateTime", parse_us_date("updateTime").alias("update_date"))


def market_duplicate_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets landed more than once, with the number of differing versions."""
    rows = _markets(spark, tables_dir)
    content = F.struct(*[F.col(c) for c in MARKET_DATA_COLUMNS + ["added_col"]])
    return (rows.groupBy("FMID")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(content).alias("versions"),
                 F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
            .where(F.col("copies") > 1))


def market_directory_current(spark: SparkSession, tables_dir: str, table: str = "market_directory") -> DataFrame:
    """Current directory: each market's latest landed version, website cleaned of '@'.

    The landed rows are merged into the directory table; a version replaces the
    stored one only when it landed later (ties to the greater source file).
    """
    rows = _markets(spark, tables_dir)
    updates = rows.select("FMID", "MarketName", without_symbol("Website").alias("Website"), "city", "State",
                          "updateTime", F.col("landed_at").alias("updated_at"), "source_file")
    merged = merge_new_files(spark, table, updates, keys=["FMID"], order=["updated_at", "source_file"],
                               feed=tables_dir, purpose="market_directory",
                               comment="Latest landed version of each market")
    return merged.select("FMID", "MarketName", "Website", "city", "State", "updateTime", "updated_at")


def sample_capped_markets(spark: SparkSession, tables_dir: str, fraction: float = 0.001, cap: int = 10,
                          seed: int = 7) -> DataFrame:
    """A seeded Bernoulli sample of market rows, at most ``cap`` of them."""
    return sample_capped(_markets(spark, tables_dir), fraction, cap, seed, row_id=FILE_ROW)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

STRIP_SYMBOL_SQL = "SELECT FMID, source_file, replace(Website, '@', '') AS Website FROM market_rows"

APPEND_SYMBOL_SQL = "SELECT FMID, source_file, Website || '@' AS Website FROM market_rows"

SANITIZE_IDENTIFIER_SQL = """
SELECT FMID, MarketName, regexp_replace(MarketName, '[^a-zA-Z0-9]', '_', 'g') AS identifier FROM market_rows
"""

PARSE_UPDATE_DATE_SQL = """
SELECT FMID, updateTime, CAST(try_strptime(updateTime, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS update_date
FROM market_rows
"""

MARKET_DUPLICATE_VERSIONS_SQL = """
SELECT FMID, CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(DISTINCT (FMID, MarketName, Website, Facebook, Twitter, Youtube, OtherMedia, street, city, County,
                            State, zip, x, y, Location, Organic, Credit, updateTime, added_col)) AS BIGINT) AS versions,
       MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at
FROM market_rows GROUP BY FMID HAVING COUNT(*) > 1
"""

MARKET_DIRECTORY_CURRENT_SQL = """
SELECT FMID, MarketName, replace(Website, '@', '') AS Website, city, State, updateTime, landed_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY FMID
                                   ORDER BY landed_at DESC, source_file DESC, MarketName DESC NULLS LAST,
                                            replace(Website, '@', '') DESC NULLS LAST, city DESC NULLS LAST,
                                            State DESC NULLS LAST, updateTime DESC NULLS LAST) AS rn
      FROM market_rows)
WHERE rn = 1
"""
