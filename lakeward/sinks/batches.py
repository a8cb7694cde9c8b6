"""Exactly-once appends from ``foreachBatch``: one folder per committed batch.

A micro-batch is written to a private staging folder, then renamed to
``<table>/_batch_id=N`` and added as a partition.  When a batch is replayed
after a failure, its folder already exists and nothing is written again.  The
batch folder can carry a small JSON note (for example the batch's progress
event) so a replay can finish bookkeeping.  Readers see the table through the
catalog, which lists only added partitions, so a half-written batch is never
visible.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.session import join_path
from lakeward.sinks import fs

BATCH_COLUMN = "_batch_id"
BATCH_NOTE = "_lakeward_batch.json"
# File that names a flow's current generation, and the table property that names a flow's state folder.
GENERATION = "current_generation"
FLOW_PROPERTY = "lakeward.flow"
# How the catalog lists the partition of rows without a value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _normalize(path: str) -> str:
    return path.rstrip("/").replace("file:///", "/").replace("file:/", "/")


def table_location(spark: SparkSession, table: str) -> str | None:
    """Storage location of a catalog table, as the catalog reports it."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row["col_name"] == "Location":
            return _normalize(row["data_type"])
    return None


def current_generation(spark: SparkSession, root: str) -> str:
    """The folder below ``root`` with the data and the checkpoint that count now.

    Each time its table is cleared, a flow starts a new generation.  Its own state says
    which one is current, so older rows stay out wherever the table is registered anew.
    """
    name = fs.read_text(spark, join_path(root, GENERATION))
    return join_path(root, name) if name else root


def start_generation(spark: SparkSession, root: str) -> str:
    """Begin a generation without rows or files read; returns its folder."""
    fs.write_text(spark, join_path(root, GENERATION), f"generation-{uuid.uuid4().hex}")
    return current_generation(spark, root)


def flow_root(spark: SparkSession, table: str) -> str | None:
    """The state folder of the flow that fills ``table``, if one does."""
    row = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == FLOW_PROPERTY).first()
    return row["value"] if row else None


def move_table(spark: SparkSession, table: str, location: str) -> None:
    """Point ``table`` at ``location``; its columns, comment and properties stay, and so do the old files."""
    partitioned = any(c.isPartition for c in spark.catalog.listColumns(table))
    if partitioned:
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
            parts = (unquote(part).split("=", 1) for part in row[0].split("/"))
            spec = ", ".join(f"`{k}` = " + ("NULL" if v == NULL_PARTITION else f"'{quote(v)}'") for k, v in parts)
            spark.sql(f"ALTER TABLE {table} DROP PARTITION ({spec})")
    fs.mkdirs(spark, location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{quote(location)}'")
    if partitioned and fs.list_names(spark, location):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def ensure_batch_table(spark: SparkSession, table: str, location: str, schema: T.StructType,
                       comment: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Create ``table`` over ``location``, partitioned by batch.

    A name that points elsewhere is re-pointed: the table moves if it belongs to the same
    flow, else it is defined anew.  Batches already committed at ``location`` (a restart in a
    new session) are registered again.
    """
    if spark.catalog.tableExists(table):
        if table_location(spark, table) == _normalize(location):
            return
        root = flow_root(spark, table)
        if root and root == (properties or {}).get(FLOW_PROPERTY):
            move_table(spark, table, location)
            return
        spark.sql(f"DROP TABLE {table}")
    clauses = [f"USING parquet PARTITIONED BY (`{BATCH_COLUMN}`) LOCATION '{quote(location)}'"]
    if comment:
        clauses.append(f"COMMENT '{quote(comment)}'")
    if properties:
        clauses.append("TBLPROPERTIES (" + ", ".join(
            f"'{quote(k)}' = '{quote(v)}'" for k, v in properties.items()) + ")")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(schema)}, `{BATCH_COLUMN}` BIGINT) " + " ".join(clauses))
    if fs.list_names(spark, location):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def batch_folder(location: str, batch_id: int) -> str:
    return join_path(location, f"{BATCH_COLUMN}={batch_id}")


def register_batch(spark: SparkSession, table: str, location: str, batch_id: int) -> None:
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (`{BATCH_COLUMN}` = {batch_id}) "
              f"LOCATION '{quote(batch_folder(location, batch_id))}'")


def committed_note(spark: SparkSession, location: str, batch_id: int) -> tuple[bool, dict | None]:
    """Whether batch ``batch_id`` is already committed, and its note."""
    folder = batch_folder(location, batch_id)
    if not fs.exists(spark, folder):
        return False, None
    text = fs.read_text(spark, join_path(folder, BATCH_NOTE))
    return True, (json.loads(text) if text else None)


def stage(df: DataFrame, staging: str, batch_id: int) -> str:
    """Write a batch's rows to a private staging folder; returns the folder."""
    staged = join_path(staging, f"{batch_id}-{uuid.uuid4().hex}")
    df.write.format("parquet").save(staged)
    return staged


def publish(spark: SparkSession, table: str, location: str, staged: str, batch_id: int,
            note: dict | None = None) -> bool:
    """Move a staged batch into the table; False when the batch was already there."""
    if note is not None:
        fs.write_text(spark, join_path(staged, BATCH_NOTE), json.dumps(note))
    if not fs.rename(spark, staged, batch_folder(location, batch_id)):
        fs.delete_own(spark, staged)
        return False
    register_batch(spark, table, location, batch_id)
    return True


def append_batch(spark: SparkSession, table: str, location: str, staging: str, df: DataFrame,
                 batch_id: int, note: dict | None = None) -> bool:
    """Stage and publish in one step; a replayed batch writes nothing."""
    done, _ = committed_note(spark, location, batch_id)
    if done:
        register_batch(spark, table, location, batch_id)
        return False
    return publish(spark, table, location, stage(df, staging, batch_id), batch_id, note)


def table_rows(spark: SparkSession, table: str) -> DataFrame:
    """A batch table without its bookkeeping column."""
    return spark.table(table).drop(BATCH_COLUMN)
