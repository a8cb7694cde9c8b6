"""Catalog tables backed by Parquet folders below the shared checkpoint root.

Tables are external: data lives at an explicit location, the catalog only
names it, carries its comment and properties (``quality = bronze`` and so on)
and, for partitioned tables, its partitions.  A rebuilt table is written to a
fresh folder and the name is pointed at it, so readers of the old version are
never disturbed and no earlier data is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeward.session import join_path, new_run_folder
from lakeward.sinks.batches import flow_root, move_table, start_generation


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def register_table(spark: SparkSession, name: str, location: str, comment: str | None = None,
                   properties: dict[str, str] | None = None, partitioned: bool = False,
                   schema: T.StructType | None = None) -> None:
    """Point catalog table ``name`` at the Parquet data in ``location``.

    With ``schema`` given, the folder may be empty or missing (a table with no
    rows yet); otherwise the schema is read from the files.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet", description=comment, schema=schema)
    if properties:
        props = ", ".join(f"'{_quote(k)}' = '{_quote(v)}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
    if partitioned:
        spark.catalog.recoverPartitions(name)


def save_table(spark: SparkSession, df: DataFrame, name: str, purpose: str, comment: str | None = None,
               properties: dict[str, str] | None = None, partition_by: list[str] | None = None,
               location: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder, register it as ``name`` and return the table.

    Reading the written table back cuts the lineage: later steps start from
    the stored files, not from a recomputation of ``df``.
    """
    location = location or new_run_folder(spark, purpose)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    register_table(spark, name, location, comment, properties, partitioned=bool(partition_by))
    return spark.table(name)


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create schema ``name`` if it is absent; its managed tables go below ``location``."""
    place = f" LOCATION '{_quote(location)}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name}{place}")


def clear_table(spark: SparkSession, name: str) -> None:
    """Empty table ``name`` of this library, keeping its columns, comment and properties.

    The table moves to a new empty folder; files stay for readers that still use them.  A
    table that an ingestion fills starts anew with it: files count as new again, whatever
    they are called, and the cleared rows stay out in every session.  An absent table is
    left absent.
    """
    if not spark.catalog.tableExists(name):
        return
    root = flow_root(spark, name)
    move_table(spark, name, join_path(start_generation(spark, root), "table") if root else new_run_folder(spark, "cleared"))
