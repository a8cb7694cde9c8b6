"""Admitting landed files to a trusted table as a whole.

A file in which too many rows fail a rule is often broken throughout, so its good rows
are not to be trusted either.  Each landed file is judged once, by all of its rows.  Files
that pass go to the trusted table with every row, the others to a table beside it, where
they wait for repair; a third table lists the verdicts.

Batches only decide when a file is judged, never how.  All three tables take a batch by
one rename each, the list of verdicts last: readers see a file whole or not at all, and a
run that was stopped in between goes on where it stood.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators.rules import Rule, check_rules, rule_expr
from lakeward.session import join_path, listing_parallelism
from lakeward.sinks.batches import append_batch, ensure_batch_table, publish, stage, table_rows
from lakeward.streaming.ingest import drain_new_files

VERDICT = "source_file string, rows bigint, failed_rows bigint, published boolean"


@dataclass
class FileGate:
    """A flow of files into ``table``, ``<table>_held`` and ``<table>_verdicts``, with its state under ``root``.

    ``file`` names the column that holds a row's landing file.
    """

    source_path: str
    root: str
    table: str
    schema: T.StructType
    rules: list[Rule]
    limit_percent: float = 5.0
    file_format: str = "parquet"
    file: str = "source_file"
    max_files_per_trigger: int = 1000


def admit_files(spark: SparkSession, gate: FileGate) -> DataFrame:
    """Judge every file landed since the last run and return all verdicts so far.

    A row fails if any rule is FALSE or NULL for it.  A file is published if at most
    ``limit_percent`` of its rows fail.  A file without rows has nothing to judge and no verdict.
    """
    tables = {name: (gate.table + suffix, join_path(gate.root, name)) for name, suffix in
              (("trusted", ""), ("held", "_held"), ("verdicts", "_verdicts"))}
    for name, comment in (("trusted", "Files that passed their rules, with all rows"),
                          ("held", "Files with too many failing rows, kept for repair"),
                          ("verdicts", "One row per judged file")):
        schema = T.StructType.fromDDL(VERDICT) if name == "verdicts" else gate.schema
        ensure_batch_table(spark, *tables[name], schema, comment)
    staging = join_path(gate.root, "staging")
    passes = reduce(Column.__and__, [rule_expr(rule.constraint) for rule in gate.rules], F.lit(True))

    def judge(paths: list[str], batch_id: int) -> None:
        landed = spark.read.format(gate.file_format).schema(gate.schema).load(paths)
        check_rules(landed, gate.rules)
        rows = landed.select("*", F.col("_metadata.file_path").alias("_path"))
        judged = rows.groupBy("_path").agg(
            F.max(gate.file).alias("source_file"), F.count("*").alias("rows"), F.count_if(~passes).alias("failed_rows"))
        staged = stage(judged.withColumn(
            "published", 100 * F.col("failed_rows") <= F.lit(gate.limit_percent) * F.col("rows")), staging, batch_id)
        verdicts = spark.read.parquet(staged)
        for name, kept in (("trusted", F.col("published")), ("held", ~F.col("published"))):
            # One row for each file of the batch, which max_files_per_trigger bounds.
            chosen = F.broadcast(verdicts.where(kept).select("_path"))
            append_batch(spark, *tables[name], staging, rows.join(chosen, "_path", "left_semi").select(*gate.schema.names), batch_id)
        publish(spark, *tables["verdicts"], staged, batch_id)

    with listing_parallelism(spark):
        drain_new_files(spark, gate.source_path, f"*.{gate.file_format}", join_path(gate.root, "checkpoint"),
                        gate.max_files_per_trigger, judge)
    return table_rows(spark, tables["verdicts"][0])
