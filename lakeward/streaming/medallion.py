"""Bronze, silver and gold tables refreshed in one update.

Bronze and silver are incremental: each is a file-sink stream with its own
checkpoint (Spark's file sink commits each batch exactly once through its
metadata log, and a stream reading that folder sees only committed files).
Gold is recomputed from all of silver after every update and stored as a new
version.  A full refresh starts a new generation of all three tables and
rebuilds them from the landed files alone.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.session import join_path, listing_parallelism
from lakeward.sinks import fs
from lakeward.sinks.tables import register_table, save_table
from lakeward.streaming.events import file_stream


@dataclass(frozen=True)
class Medallion:
    """Names and folders of one bronze/silver/gold chain."""
    landing: str
    root: str
    schema: T.StructType
    silver_predicate: str = "user_id IS NOT NULL"
    group_by: str = "user_id"
    bronze_table: str = "activity_bronze"
    silver_table: str = "activity_silver"
    gold_table: str = "activity_gold"
    max_files_per_trigger: int | None = 1000


def _generation(spark: SparkSession, chain: Medallion, full_refresh: bool) -> str:
    """The folder of the current generation; a full refresh starts a new one."""
    marker = join_path(chain.root, "CURRENT")
    current = fs.read_text(spark, marker)
    if current and not full_refresh:
        return current.strip()
    generation = join_path(chain.root, f"gen-{uuid.uuid4().hex}")
    fs.write_text(spark, marker, generation)
    return generation


def _stream_to_folder(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str) -> None:
    with listing_parallelism(spark):
        query = (stream.writeStream.format("parquet").option("path", path)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()


def refresh(spark: SparkSession, chain: Medallion, full_refresh: bool = False) -> DataFrame:
    """Run one update of the chain and return the gold table."""
    gen = _generation(spark, chain, full_refresh)
    bronze, silver = join_path(gen, "bronze"), join_path(gen, "silver")
    raw = file_stream(spark, chain.landing, chain.schema, max_files_per_trigger=chain.max_files_per_trigger)
    _stream_to_folder(spark, raw, bronze, join_path(gen, "checkpoints", "bronze"))
    if fs.exists(spark, bronze):
        register_table(spark, chain.bronze_table, bronze, "Landed activity rows, unchanged",
                       {"quality": "bronze"})
        bronze_stream = spark.readStream.table(chain.bronze_table)
        _stream_to_folder(spark, bronze_stream.where(F.expr(chain.silver_predicate)), silver,
                          join_path(gen, "checkpoints", "silver"))
    if fs.exists(spark, silver):
        register_table(spark, chain.silver_table, silver, f"Bronze rows where {chain.silver_predicate}",
                       {"quality": "silver"})
        silver_rows = spark.read.table(chain.silver_table)
    else:
        silver_rows = spark.createDataFrame([], chain.schema)
    gold = silver_rows.groupBy(chain.group_by).agg(F.count(F.lit(1)).alias("count"))
    return save_table(spark, gold, chain.gold_table, purpose="activity_gold",
                      location=join_path(gen, "gold", uuid.uuid4().hex),
                      comment=f"Rows per {chain.group_by}, recomputed from all of silver",
                      properties={"quality": "gold"})
