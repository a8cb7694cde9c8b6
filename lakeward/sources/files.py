"""Batch readers for landing folders of CSV, JSON and Parquet files."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files read as text columns: no type inference, values kept as
    written (spaces and case), empty fields NULL."""
    return (spark.read.option("header", "true").option("inferSchema", "false")
            .option("recursiveFileLookup", "true").csv(path))


def scan_json_multiline(spark: SparkSession, path: str) -> DataFrame:
    """Whole-file JSON documents (an object or an array of objects per file), with
    the schema inferred: whole numbers bigint, fractions double, nested values
    as structs and arrays.

    Types are inferred from the files' texts.  Spark's own inference over multi-line
    files hands the list of all paths to each file, so its time grows with the square
    of the number of files, and few tasks share it.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    texts = files.select(files["value"].cast("binary")).rdd.map(lambda row: _json_text(bytes(row[0])))
    schema = spark.read.json(texts).schema
    reader = spark.read.option("multiLine", "true").option("recursiveFileLookup", "true")
    return (reader.schema(schema) if schema.fields else reader).json(path)


def _json_text(content: bytes) -> str:
    """A JSON file as text, in whichever Unicode encoding it is; wrong bytes make the whole file malformed."""
    try:
        return content.decode(json.detect_encoding(content))
    except UnicodeDecodeError:
        return "\ufffd"


def scan_parquet_merged(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet landing folder whose files differ in columns, read with the
    union of all file schemas; files without a column read NULL there."""
    return spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(path)
