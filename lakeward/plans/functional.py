"""End-to-end functional checks: land faulty samples, ingest them under rules,
report the run from the event log.

A scenario takes two seeded samples of a dataset, corrupts the second (a
symbol appended to the checked column and an extra column added), lands both
as Parquet into a fresh landing folder, clears the bronze table, runs one
ingestion in rescue mode with the scenario's character-validity rules and
returns that update's rule totals.  Each check uses its own run folder, so it
never deletes data it did not create.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.text import with_symbol_appended
from lakeward.operators.conform import resolve
from lakeward.operators.events import expectation_totals
from lakeward.operators.sample import FILE_ROW, sample_capped
from lakeward.plans import bronze
from lakeward.session import join_path, new_run_folder, use_utc
from lakeward.sinks.event_log import read_events
from lakeward.sinks.tables import clear_table
from lakeward.sources.tables import INVOICE_LINES, MARKET_ROWS, QUALITY_RULES, read_table
from lakeward.streaming.ingest import run

# The value a corrupted wave carries in its extra column.
EXTRA_COLUMN = "added_col"
EXTRA_VALUE = "sample_value"


@dataclass(frozen=True)
class Scenario:
    source_table: str
    data_columns: tuple[str, ...]
    corrupt_column: str
    flow: bronze.BronzeFlow


MARKETS = Scenario(MARKET_ROWS, ("FMID", "MarketName", "Website", "Facebook", "Twitter", "Youtube", "OtherMedia",
                                 "street", "city", "County", "State", "zip", "x", "y", "Location", "Organic",
                                 "Credit", "updateTime"), "Website", bronze.MARKETS)
RETAIL = Scenario(INVOICE_LINES, ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
                                  "CustomerID", "Country"), "StockCode", bronze.RETAIL)


def fault_waves(source: DataFrame, scenario: Scenario, fraction: float, cap: int, seed: int
                ) -> tuple[DataFrame, DataFrame]:
    """An untouched sample and a corrupted one of the scenario's data columns."""
    wave1, wave2 = (sample_capped(source, fraction, cap, seed, wave, FILE_ROW).select(*scenario.data_columns)
                    for wave in ("wave1", "wave2"))
    wave2 = with_symbol_appended(wave2, resolve(wave2, scenario.corrupt_column))
    return wave1, wave2.withColumn(EXTRA_COLUMN, F.lit(EXTRA_VALUE))


def land_fault_waves(spark: SparkSession, source: DataFrame, scenario: Scenario, landing: str, fraction: float,
                     cap: int, seed: int) -> None:
    """Append the untouched wave, then the corrupted one, to a landing folder."""
    wave1, wave2 = fault_waves(source, scenario, fraction, cap, seed)
    wave1.write.mode("append").parquet(landing)
    wave2.write.mode("append").parquet(landing)


def inject_faults(spark: SparkSession, tables_dir: str, seed: int = 7, fraction: float = 0.01,
                  cap: int = 10) -> DataFrame:
    """Land an untouched and a corrupted market sample into a fresh folder and
    return what landed, read back with the union of both waves' columns."""
    root = new_run_folder(spark, "inject_faults")
    landing = join_path(root, "landing")
    land_fault_waves(spark, read_table(spark, tables_dir, MARKETS.source_table), MARKETS, landing, fraction, cap,
                     seed)
    return spark.read.option("mergeSchema", "true").parquet(landing)


def functional_check(spark: SparkSession, tables_dir: str, scenario: Scenario, seed: int = 7,
                     fraction: float = 0.001, cap: int = 10) -> DataFrame:
    """Reset, land both waves, ingest them once and report that update."""
    use_utc(spark)
    source = read_table(spark, tables_dir, scenario.source_table)
    rules = read_table(spark, tables_dir, QUALITY_RULES)
    root = new_run_folder(spark, f"functional_{scenario.flow.table}")
    landing = join_path(root, "landing")
    clear_table(spark, scenario.flow.table)
    land_fault_waves(spark, source, scenario, landing, fraction, cap, seed)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in scenario.data_columns])
    ingestion = bronze.make_ingestion(spark, scenario.flow, landing, join_path(root, "state"), rules=rules,
                                      schema=schema)
    run(spark, ingestion)
    landed_rows = spark.read.parquet(landing).count()
    totals = expectation_totals(read_events(spark, ingestion.log_path), scenario.flow.pipeline)
    checked = spark.createDataFrame([(r.name,) for r in ingestion.rules], "expectation string")
    report = checked.join(totals, "expectation", "left")
    return report.select(
        F.lit(scenario.flow.table).alias("dataset"), "expectation", F.lit(landed_rows).cast("bigint").alias("landed_rows"),
        F.coalesce("passing_records", F.lit(0)).cast("bigint").alias("passing_records"),
        F.coalesce("failing_records", F.lit(0)).cast("bigint").alias("failing_records"))


def market_functional_check(spark: SparkSession, tables_dir: str, seed: int = 7, fraction: float = 0.001,
                            cap: int = 10) -> DataFrame:
    """End-to-end check of the markets flow: land a clean and a corrupted sample, ingest, report the
    run."""
    return functional_check(spark, tables_dir, MARKETS, seed, fraction, cap)


def retail_functional_check(spark: SparkSession, tables_dir: str, seed: int = 7, fraction: float = 0.001,
                            cap: int = 10) -> DataFrame:
    """End-to-end check of the retail flow: land a clean and a corrupted sample, ingest, report the
    run."""
    return functional_check(spark, tables_dir, RETAIL, seed, fraction, cap)
