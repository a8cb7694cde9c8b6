"""Incremental file ingestion into a bronze table, with rules and an event log.

A run streams the *paths* of newly landed files (Spark's file-stream source
tracks which files are done in the checkpoint) and, for each micro-batch,
reads exactly those files, fits them to the table schema (rescue, evolve or
fixed; see :mod:`lakeward.operators.conform`), counts every rule with
``observe`` during the write, and commits the batch.  ``availableNow`` drains
what has arrived and stops; the next run reads only new files.

Exactly-once output on an at-least-once ``foreachBatch``:

* a batch is written to a private staging folder and renamed to
  ``<table>/_batch_id=N``; a replayed batch finds that folder and writes
  nothing;
* the batch's progress event is stored beside its data and carries a
  deterministic id, so a replay can finish logging without double counting
  (readers count each event id once).

Reading the landed files inside the batch, rather than through a pinned file
stream schema, is what lets new columns and wrongly typed values be seen at
all: a pinned stream schema would silently drop them.
"""

from __future__ import annotations

import json
import traceback
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.operators.conform import (
    RAW_COLUMN, RESCUED_COLUMN, apply_hints, conform_fixed, conform_rescue, evolve_schema,
)
from lakeward.operators.rules import Rule, check_rules, pass_count_columns
from lakeward.session import join_path, listing_parallelism
from lakeward.sinks import fs
from lakeward.sinks.batches import (
    FLOW_PROPERTY, committed_note, current_generation, ddl, ensure_batch_table, flow_root, move_table, publish,
    register_batch, stage, start_generation,
)
from lakeward.sinks.batches import table_rows as batch_table_rows
from lakeward.sinks.event_log import (
    FlowRef, append_events, closing_events, create_update_event, progress_event, read_events,
)
from lakeward.sinks.landing import current_delivery
from lakeward.sources.peek import agreeing, column_types, first_line, group_files

RESCUE, EVOLVE, FIXED = "rescue", "evolve", "fixed"

# Fixed schema of Spark's binaryFile source; only ``path`` is ever selected,
# so file contents are not read by the stream.
FILE_LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


class IngestionError(RuntimeError):
    """An ingestion run that could not complete; its update is logged as FAILED."""


@dataclass
class Ingestion:
    """One incremental flow from a landing folder into a catalog table.

    ``root`` holds all of the flow's state: the table data, the streaming
    checkpoint, the saved schema and staging space.  It belongs under the
    shared checkpoint folder of the cluster.  ``place`` is the part of it with the current
    generation (see :func:`lakeward.sinks.tables.clear_table`); a run finds it by itself.
    """

    source_path: str
    file_format: str
    table: str
    root: str
    pipeline_name: str
    mode: str = RESCUE
    schema: T.StructType | None = None
    schema_hints: dict[str, str] = field(default_factory=dict)
    rules: list[Rule] = field(default_factory=list)
    event_log: str | None = None
    read_options: dict[str, str] = field(default_factory=dict)
    comment: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    max_files_per_trigger: int | None = 10_000
    file_glob: str | None = None
    place: str | None = None

    @property
    def table_location(self) -> str:
        return join_path(self.place or self.root, "table")

    @property
    def checkpoint(self) -> str:
        return join_path(self.place or self.root, "checkpoint")

    @property
    def schema_file(self) -> str:
        return join_path(self.root, "schema", "schema.json")

    @property
    def staging(self) -> str:
        return join_path(self.root, "staging")

    @property
    def log_path(self) -> str:
        return self.event_log or join_path(self.root, "event_log")

    @property
    def glob(self) -> str:
        return self.file_glob or f"*.{self.file_format}"

    @property
    def keeps_raw(self) -> bool:
        """Rescue of text formats keeps malformed records whole in ``_raw``."""
        return self.mode == RESCUE and self.file_format in ("json", "csv")


@dataclass
class LandedTypes:
    """The columns inferred from all files that had landed when a run began, and these files' paths
    (up to one more than a batch takes)."""

    schema: T.StructType
    paths: list[str]


@dataclass
class RunResult:
    update_id: str
    batches: int
    rows: int


# ---------------------------------------------------------------------------
# schema tracking

def _reader(spark: SparkSession, ing: Ingestion, infer: bool = True):
    reader = spark.read.format(ing.file_format).options(**ing.read_options)
    if ing.file_format == "parquet":
        reader = reader.option("mergeSchema", "true")
    if ing.file_format == "json" and infer:
        reader = reader.option("dropFieldIfAllNull", "true")
    if ing.file_format == "csv":
        reader = reader.option("header", ing.read_options.get("header", "true"))
    if ing.keeps_raw:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", RAW_COLUMN)
    return reader


def saved_schema(spark: SparkSession, ing: Ingestion) -> T.StructType | None:
    text = fs.read_text(spark, ing.schema_file)
    return T.StructType.fromJson(json.loads(text)) if text else None


def save_schema(spark: SparkSession, ing: Ingestion, schema: T.StructType) -> None:
    fs.write_text(spark, ing.schema_file, schema.json())


def resolve_schema(spark: SparkSession, ing: Ingestion) -> tuple[T.StructType, LandedTypes | None]:
    """The saved schema wins; else the pinned one; else inferred once from
    all landed files, then saved for later runs.  What was inferred comes with it."""
    schema = saved_schema(spark, ing)
    if schema is not None:
        return schema, None
    schema, landed = ing.schema, None
    if schema is None:
        inferred, landed = _infer(spark, ing)
        schema = apply_hints(inferred, ing.schema_hints)
    save_schema(spark, ing, schema)
    return schema, landed


def _infer(spark: SparkSession, ing: Ingestion) -> tuple[T.StructType, LandedTypes]:
    """Infer column names and types from all files that have landed so far."""
    missing = IngestionError(f"no files to infer a schema from in {ing.source_path} and no saved schema")
    if not fs.exists(spark, ing.source_path):
        raise missing
    landed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", ing.glob).load(ing.source_path).select("path"))
    most = ing.max_files_per_trigger
    paths = sorted(row["path"] for row in (landed.head(most + 1) if most else landed.collect()))
    if not paths:
        raise missing
    try:
        inferred = (_reader(spark, ing).option("recursiveFileLookup", "true").option("pathGlobFilter", ing.glob)
                    .load(ing.source_path).schema)
    except Exception as exc:
        raise IngestionError(f"cannot infer a schema from {ing.source_path}: {exc}") from exc
    columns = T.StructType([f for f in inferred.fields if f.name != RAW_COLUMN])
    if not columns.fields:
        raise IngestionError(f"no columns could be inferred from {ing.source_path}")
    return columns, LandedTypes(inferred, paths)


def table_schema(ing: Ingestion, schema: T.StructType) -> T.StructType:
    fields = list(schema.fields)
    if ing.mode == RESCUE:
        fields.append(T.StructField(RESCUED_COLUMN, T.StringType(), True))
    if ing.keeps_raw:
        fields.append(T.StructField(RAW_COLUMN, T.StringType(), True))
    return T.StructType(fields)


def ensure_table(spark: SparkSession, ing: Ingestion, schema: T.StructType) -> None:
    """Create the catalog table over the flow's data (and its committed batches)."""
    ensure_batch_table(spark, ing.table, ing.table_location, table_schema(ing, schema), ing.comment,
                       {**ing.properties, FLOW_PROPERTY: ing.root})


# ---------------------------------------------------------------------------
# one micro-batch

def _files_by_header(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """The CSV files of a batch in groups with the same first line."""
    groups = group_files(spark, paths, first_line)
    return [files for header, files in groups.items() if header is not None] + [[path] for path in groups.get(None, [])]


def _read_csv_batch(spark: SparkSession, ing: Ingestion, paths: list[str], schema: T.StructType) -> DataFrame:
    """Files with the same columns in another order, or other columns, are read by their own header.

    Rescue reads text, and keeps a line with more or fewer values than its header whole in ``_raw``.
    """
    types = {f.name.lower(): f for f in schema.fields}
    parts = []
    for files in _files_by_header(spark, paths):
        reader = _reader(spark, ing, infer=False)
        if ing.mode == FIXED:
            names = reader.load(files).columns
            reader = reader.schema(T.StructType([types.get(n.lower(), T.StructField(n, T.StringType())) for n in names]))
        elif ing.keeps_raw:
            names = [*reader.load(files).columns, RAW_COLUMN]
            reader = reader.schema(T.StructType([T.StructField(n, T.StringType()) for n in names]))
        parts.append(reader.load(files))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _read_batch(spark: SparkSession, ing: Ingestion, paths: list[str], schema: T.StructType | None,
                landed: LandedTypes | None = None) -> DataFrame:
    header = ing.read_options.get("header", "true").lower() == "true"
    if ing.file_format == "csv" and header and schema is not None and "multiLine" not in ing.read_options:
        return _read_csv_batch(spark, ing, paths, schema)
    if ing.mode == FIXED and schema is not None and ing.file_format != "parquet":
        return _reader(spark, ing, infer=False).schema(schema).load(paths)
    if ing.file_format == "json" and landed is not None and landed.paths == paths:
        # Inferring reads every record, and would find the same again.
        data = _reader(spark, ing, infer=False).schema(landed.schema).load(paths)
    else:
        data = _reader(spark, ing).load(paths)
    if ing.mode == RESCUE and ing.file_format == "json" and schema is not None:
        # As text, a value is judged on its own, not by the type that its neighbours suggest.
        plain = {f.name.lower() for f in schema.fields if not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))}
        seen = T.StructType([T.StructField(f.name, T.StringType()) if f.name.lower() in plain else f for f in data.schema])
        data = _reader(spark, ing, infer=False).schema(seen).load(paths)
    return data


def _mergeable_files(spark: SparkSession, ing: Ingestion, paths: list[str]) -> list[tuple[DataFrame, list[str]]]:
    """Parquet files in groups that agree on the type of every column they share, each with its rows."""
    try:
        return [(_reader(spark, ing).load(paths), paths)]
    except (PySparkException, Py4JJavaError) as exc:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(exc):
            raise
    found = group_files(spark, paths, column_types)
    alone = [[path] for path in found.pop(None, [])]
    groups = [[path for schema in members for path in found[schema]] for members in agreeing([*found])]
    return [(_reader(spark, ing).load(files), files) for files in groups + alone]


def _fitted_batch(spark: SparkSession, ing: Ingestion, paths: list[str], state: dict) -> DataFrame:
    """The rows of a batch's files, fitted to the table."""
    if ing.mode == RESCUE and ing.file_format == "parquet":
        return reduce(DataFrame.unionByName, [
            _conform(spark, ing, data, state) for data, _ in _mergeable_files(spark, ing, paths)])
    return _conform(spark, ing, _read_batch(spark, ing, paths, state["schema"], state["landed"]), state)


def _conform(spark: SparkSession, ing: Ingestion, data: DataFrame, state: dict) -> DataFrame:
    schema: T.StructType = state["schema"]
    if ing.mode == RESCUE:
        return conform_rescue(data, schema, raw=RAW_COLUMN if ing.keeps_raw else None)
    if ing.mode == EVOLVE:
        seen = apply_hints(data.schema, ing.schema_hints)
        widened, added = evolve_schema(schema, seen)
        if added:
            # A run that stopped before it saved the schema has added them already.
            present = {c.lower() for c in spark.table(ing.table).columns}
            absent = [f for f in added if f.name.lower() not in present]
            if absent:
                spark.sql(f"ALTER TABLE {ing.table} ADD COLUMNS ({ddl(T.StructType(absent))})")
            save_schema(spark, ing, widened)
            state["schema"] = widened
        return conform_fixed(data, widened)
    return conform_fixed(data, schema)


def _process(spark: SparkSession, ing: Ingestion, flow: FlowRef, state: dict, paths: list[str], batch_id: int) -> None:
    done, note = committed_note(spark, ing.table_location, batch_id)
    if done:
        # Replay of a committed batch: finish its bookkeeping, write no rows.
        register_batch(spark, ing.table, ing.table_location, batch_id)
        if note:
            append_events(spark, ing.log_path, [note])
        return
    conformed = _fitted_batch(spark, ing, paths, state)
    check_rules(conformed, ing.rules)
    observation = Observation(f"batch_{uuid.uuid4().hex}")
    observed = conformed.observe(observation, F.count(F.lit(1)).alias("_rows"), *pass_count_columns(ing.rules))
    staged = stage(observed, ing.staging, batch_id)
    metrics = observation.get
    rows = int(metrics["_rows"])
    counts = [(r.name, int(metrics[f"_pass_{i}"]), rows - int(metrics[f"_pass_{i}"])) for i, r in enumerate(ing.rules)]
    event = progress_event(flow, f"{ing.checkpoint}:{batch_id}", rows, counts)
    if publish(spark, ing.table, ing.table_location, staged, batch_id, note=event):
        append_events(spark, ing.log_path, [event])
        state["batches"] += 1
        state["rows"] += rows


# ---------------------------------------------------------------------------
# a run

def run(spark: SparkSession, ing: Ingestion, update_id: str | None = None) -> RunResult:
    """Ingest every file landed since the last run, then stop.

    Logs one ``create_update`` event, one RUNNING progress event per non-empty
    batch with per-rule counts, and closing COMPLETED or FAILED events.  Where the
    landing folder was replaced as a whole, only its current delivery counts.
    """
    ing = replace(ing, source_path=current_delivery(spark, ing.source_path), place=current_generation(spark, ing.root))
    flow = FlowRef(ing.pipeline_name, update_id or f"u-{uuid.uuid4().hex}", ing.table)
    append_events(spark, ing.log_path, [create_update_event(flow)])
    state = {"batches": 0, "rows": 0}
    try:
        with listing_parallelism(spark):
            _drain_files(spark, ing, flow, state)
    except Exception as exc:
        append_events(spark, ing.log_path, closing_events(flow, failed=True, error=_error_text(exc)))
        raise
    append_events(spark, ing.log_path, closing_events(flow, failed=False))
    return RunResult(flow.update_id, state["batches"], state["rows"])


def reload(spark: SparkSession, ing: Ingestion, update_id: str | None = None) -> RunResult:
    """Empty the flow's table and ingest everything that lies in the landing folder now.

    The table stays in place for its readers, with its comment and properties; it need not
    exist yet.  Files count as new even if files of their names were read before.
    """
    place = start_generation(spark, ing.root)
    if spark.catalog.tableExists(ing.table) and flow_root(spark, ing.table) == ing.root:
        move_table(spark, ing.table, join_path(place, "table"))
    return run(spark, ing, update_id)


def _drain_files(spark: SparkSession, ing: Ingestion, flow: FlowRef, state: dict) -> None:
    """Stream the paths of new files and process them batch by batch until drained."""
    state["schema"], state["landed"] = resolve_schema(spark, ing)
    ensure_table(spark, ing, state["schema"])
    drain_new_files(spark, ing.source_path, ing.glob, ing.checkpoint, ing.max_files_per_trigger,
                    lambda paths, batch_id: _process(spark, ing, flow, state, paths, batch_id))


def drain_new_files(spark: SparkSession, folder: str, glob: str, checkpoint: str, max_files: int | None,
                    process: Callable[[list[str], int], None]) -> None:
    """Call ``process`` with the paths of new files, batch by batch, until all are done.

    The checkpoint remembers which files are done.  After a stop the unfinished batch comes
    again, with the same number and the same files.  Files are taken whole.
    """
    def take(batch: DataFrame, batch_id: int) -> None:
        if paths := sorted(row["path"] for row in batch.select("path").collect()):
            process(paths, batch_id)

    files = (spark.readStream.format("binaryFile").schema(FILE_LISTING_SCHEMA)
             .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    if max_files:
        files = files.option("maxFilesPerTrigger", str(max_files))
    (files.load(folder).select("path").writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _error_text(exc: BaseException) -> str:
    return json.dumps({"exception": type(exc).__name__, "message": str(exc),
                       "trace": traceback.format_exception_only(type(exc), exc)[-1]})


def table_rows(spark: SparkSession, ing: Ingestion) -> DataFrame:
    """The flow's table without the batch bookkeeping column."""
    return batch_table_rows(spark, ing.table)


def events(spark: SparkSession, ing: Ingestion) -> DataFrame:
    return read_events(spark, ing.log_path)


__all__ = ["Ingestion", "RunResult", "run", "reload", "table_rows", "events", "IngestionError", "RESCUE", "EVOLVE", "FIXED"]
