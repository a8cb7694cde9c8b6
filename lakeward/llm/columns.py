"""Column helpers and intermediate tables shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.session import new_run_folder

# Words are runs of anything but these ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"

# After A-Z have been lower-cased, words for matching are runs of letters and
# digits: every other ASCII character separates them, other scripts stay whole.
NON_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The same words of a text whose A-Z have not been lower-cased yet.
NON_ALPHANUMERIC_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression named inside a lambda is otherwise evaluated again for every
    array element, which makes work on an array quadratic in its length.
    """
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and only those, in lower case."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_words(text: Column, gap: str) -> Column:
    """The words of ``text`` between matches of ``gap``; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def small_side(df: DataFrame, most_rows: int = 200_000, most_bytes: int = 32_000_000) -> DataFrame:
    """A stored table marked for broadcast if it is small, else as it is.

    Rows may hold arrays of any length, so their size as text counts too.  Spark picks a
    shuffled join for larger tables.
    """
    if df.count() > most_rows:
        return df
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= most_bytes else df


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside the block, Spark removes a query's shuffle files once the query has ended.

    Meant for queries whose results lie in shared storage: their shuffles are of no more use.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder in shared storage and read back.

    Later stages then start from files every executor can read, whatever
    executors have been lost since.
    """
    path = new_run_folder(df.sparkSession, purpose)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
