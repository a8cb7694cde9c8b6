"""Looking into many landed files at once, without reading their rows.

A batch of thousands of files may differ in columns, types or order.  Each file is opened
by some task, which reads its footer or first line, and files that agree form a group.  So
a batch costs one job however many files differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def group_files(spark: SparkSession, paths: list[str], look: Callable[[fs.FileSystem, str], str]) -> dict[str | None, list[str]]:
    """``paths`` by what ``look`` finds in each; under None those in a store that Arrow can't open."""
    def open_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                try:
                    store, place = _opened(path)
                except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
                    found.append(None)
                else:
                    found.append(look(store, place))
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(found, pa.string())], ["path", "found"])

    tasks = min(len(paths), 4 * spark.sparkContext.defaultParallelism)
    files = spark.createDataFrame([(path,) for path in paths], "path string").repartition(tasks)
    groups = files.mapInArrow(open_each, "path string, found string").groupBy("found").agg(
        F.sort_array(F.collect_list("path")).alias("paths"))
    return {row.found: row.paths for row in groups.collect()}


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@%"))


def first_line(store: fs.FileSystem, path: str) -> str:
    """The first line of a text file, packed or not; nothing after it is read but the rest of its block."""
    read = b""
    with store.open_input_stream(path) as file:
        while b"\n" not in read and (more := file.read(1 << 16)):
            read += more
    return read.decode("utf-8-sig", "replace").split("\n", 1)[0].rstrip("\r")


def column_types(store: fs.FileSystem, path: str) -> str:
    """One line for each column of a Parquet file: its path, a tab and its type; from the footer alone."""
    with store.open_input_file(path) as file:
        schema = pq.ParquetFile(file).schema
    columns = [schema.column(i) for i in range(len(schema))]
    return "\n".join(sorted(f"{c.path}\t{c.physical_type} {c.logical_type}" for c in columns))


def agreeing(schemas: list[str]) -> list[list[str]]:
    """``column_types`` in groups in which every column has one type, as few as first-fit finds."""
    groups: list[tuple[dict[str, str], list[str]]] = []
    for schema in sorted(schemas):
        types = dict(line.split("\t", 1) for line in schema.split("\n") if line)
        for known, members in groups:
            if all(known.get(column, kind) == kind for column, kind in types.items()):
                known.update(types)
                members.append(schema)
                break
        else:
            groups.append((types, [schema]))
    return [members for _, members in groups]
