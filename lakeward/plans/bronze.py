"""Bronze ingestion flows: landing folders into tagged, rule-checked tables.

Each preset names the table, its comment and properties, the rule set and tag
checked during the write, and the schema regime.  Callers give the landing
folder, a state folder (below the cluster's shared checkpoint folder) and the
rule table; a run drains what has landed and stops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeward.operators.rules import rules_for_dataset
from lakeward.streaming.ingest import EVOLVE, FIXED, RESCUE, Ingestion, RunResult, run, table_rows


@dataclass(frozen=True)
class BronzeFlow:
    table: str
    pipeline: str
    file_format: str
    mode: str
    comment: str
    rule_set: str | None = None
    tag: str | None = None
    properties: tuple[tuple[str, str], ...] = (("quality", "bronze"),)


MARKETS = BronzeFlow("raw_farmers_market", "markets_ingest", "parquet", RESCUE,
                     "Raw farmers market rows as landed; Website keeps any '@'",
                     rule_set="markets", tag="character_validity")
RETAIL = BronzeFlow("raw_retail", "retail_ingest", "parquet", RESCUE,
                    "Raw retail invoice lines as landed",
                    rule_set="retail", tag="character_validity")
TAXI = BronzeFlow("nyctaxi_data", "nyctaxi_ingest", "json", EVOLVE,
                  "Taxi trips from JSON with inferred, saved and widened column types")
CUSTOMERS = BronzeFlow("customers", "retail_org_ingest", "csv", FIXED,
                       "Customer master rows from headed CSV, every column text")
SALES_ORDERS = BronzeFlow("sales_orders_raw", "retail_org_ingest", "json", FIXED,
                          "Sales orders from JSON with nested product lists")


def make_ingestion(spark: SparkSession, flow: BronzeFlow, landing: str, root: str,
                   rules: DataFrame | None = None, schema: T.StructType | None = None,
                   schema_hints: dict[str, str] | None = None, event_log: str | None = None,
                   max_files_per_trigger: int | None = 10_000) -> Ingestion:
    """An ingestion of ``landing`` into ``flow``'s table, with its rules selected from ``rules`` and
    state under ``root``."""
    selected = []
    if rules is not None and flow.rule_set and flow.tag:
        selected = rules_for_dataset(rules, flow.rule_set, flow.tag)
    return Ingestion(source_path=landing, file_format=flow.file_format, table=flow.table, root=root,
                     pipeline_name=flow.pipeline, mode=flow.mode, schema=schema,
                     schema_hints=dict(schema_hints or {}), rules=selected, event_log=event_log,
                     comment=flow.comment, properties=dict(flow.properties),
                     max_files_per_trigger=max_files_per_trigger)


def ingest(spark: SparkSession, ingestion: Ingestion) -> tuple[RunResult, DataFrame]:
    """One run of a flow; returns the run summary and the table."""
    result = run(spark, ingestion)
    return result, table_rows(spark, ingestion)
