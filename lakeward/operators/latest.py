"""Latest version per key and merges of change feeds into current tables.

The newest version of a key is a ``max`` over a struct that starts with the
ordering columns and carries the payload after them.  It is an ordinary
aggregate: partial on every partition, so a key holding a third of all rows
still reduces to one partial row per partition before the shuffle, and the
result does not depend on the order in which versions arrive.  That makes a
merge order-independent: merging files one at a time or all at once gives the
same table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeward.session import new_run_folder
from lakeward.sinks.tables import save_table


def latest_by_key(df: DataFrame, keys: list[str], order: list[Column | str],
                  payload: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (compared left to right).

    ``order`` entries may be expressions; they are compared, not returned.
    Returned columns: the keys, then ``payload`` (default: every other column).
    Exact ties on ``order`` go to the greater payload, so the choice is
    deterministic.
    """
    payload = payload if payload is not None else [c for c in df.columns if c not in keys]
    order_cols = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_cols, *[F.col(c).alias(c) for c in payload])
    newest = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return newest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload])


def earliest_by_key(df: DataFrame, keys: list[str], order: list[Column | str],
                    payload: list[str] | None = None) -> DataFrame:
    """Like :func:`latest_by_key` with the least ``order`` winning."""
    payload = payload if payload is not None else [c for c in df.columns if c not in keys]
    order_cols = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_cols, *[F.col(c).alias(c) for c in payload])
    oldest = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return oldest.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload])


def merge_latest(spark: SparkSession, table: str, updates: DataFrame, keys: list[str],
                 order: list[str], purpose: str, comment: str | None = None,
                 buckets: int | None = None, anew: bool = False) -> DataFrame:
    """Merge ``updates`` into catalog table ``table``, keeping the newest row per key.

    With ``anew`` the stored rows go and only those of ``updates`` count.

    ``order`` names columns present in both the table and the updates; a row
    replaces the stored one only when it is greater on them, so a late-landing
    older version never overwrites a newer one.

    The table is stored bucketed by the key.  A merge first reduces the
    updates to one winner per key, then full-outer-joins the stored table
    with them: the stored side is already partitioned by the key, so only the
    (small) update side is shuffled, and the result is written back bucketed
    without another exchange.  The new version is written beside the old one
    and the table then moves to it, so its name always resolves.  ``buckets``
    counts for a new table only.
    """
    payload = [c for c in updates.columns if c not in keys]
    winners = latest_by_key(updates, keys, list(order), payload).select(*updates.columns)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.catalog.tableExists(table):
        buckets = int(spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").first()["data_type"])
    if spark.catalog.tableExists(table) and not anew:
        current = spark.table(table)
        joined = current.alias("c").join(winners.alias("u"), on=keys, how="full_outer")
        take = _update_wins(keys, list(order) + [c for c in payload if c not in order])
        merged = joined.select(*keys, *[F.when(take, F.col(f"u.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
                                        for c in payload])
    else:
        merged = winners
    return _save_bucketed(spark, merged.select(*updates.columns), table, keys, buckets, purpose, comment)


def _update_wins(keys: list[str], order: list[str]) -> Column:
    """In a full outer join of stored rows ``c`` with update winners ``u``:
    take the update when there is no stored row or the update orders higher
    (on ``order``, then on the remaining columns, as :func:`latest_by_key`)."""
    stored_missing = F.coalesce(*[F.col(f"c.{k}").isNull() for k in keys])
    update_present = F.coalesce(*[F.col(f"u.{k}").isNotNull() for k in keys])
    newer = F.struct(*[F.col(f"u.{o}") for o in order]) > F.struct(*[F.col(f"c.{o}") for o in order])
    return update_present & (stored_missing | F.coalesce(newer, F.lit(False)))


def _save_bucketed(spark: SparkSession, df: DataFrame, table: str, keys: list[str], buckets: int,
                   purpose: str, comment: str | None) -> DataFrame:
    staged = f"{table}_next_{uuid.uuid4().hex[:8]}"
    location = new_run_folder(spark, purpose)
    (df.write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", location).saveAsTable(staged))
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
        spark.sql(f"DROP TABLE {staged}")  # only the name: both tables are external
    else:
        spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
    if comment:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('comment' = '{comment.replace(chr(39), chr(92) + chr(39))}')")
    return spark.table(table)


def merge_new_files(spark: SparkSession, table: str, updates: DataFrame, keys: list[str], order: list[str],
                    feed: str, purpose: str, comment: str | None = None, file: str = "source_file") -> DataFrame:
    """Merge the rows of those landed files that ``table`` has not merged before.

    ``file`` names the column with a row's landing file; ``<table>_files`` lists the files
    merged so far, each with its row count and a checksum of its rows.  A file whose
    contents have changed since was restated: what it said before must go, so the table is
    built anew from all files.  Without anything new nothing is written.  A stop before the
    list is written only means that files are merged again, which changes nothing.  Rows
    without a file count as one more file, whose new rows are merged without building anew.
    ``feed`` says where the files come from: a table built from another feed starts anew.
    """
    listed = f"{table}_files"
    checksum = F.sum(F.xxhash64(*updates.columns).cast("decimal(20,0)"))
    found = updates.groupBy(F.col(file).alias("file")).agg(F.count("*").alias("rows"), checksum.alias("checksum")).select(
        F.lit(feed).alias("feed"), "*").persist()
    try:
        known = spark.table(listed) if spark.catalog.tableExists(listed) and spark.catalog.tableExists(table) else None
        if known is None or "checksum" not in known.columns or not known.where(F.col("feed") != feed).isEmpty():
            return _rebuilt(spark, table, updates, found, keys, order, purpose, comment)
        before = known.select(F.col("file").alias("_file"), F.struct("rows", "checksum").alias("_before"))
        changed = found.join(before, F.col("file").eqNullSafe(F.col("_file")), "left").where(
            ~F.struct("rows", "checksum").eqNullSafe(F.col("_before"))).select(
            *found.columns, (F.col("_before").isNotNull() & F.col("file").isNotNull()).alias("restated"))
        if changed.isEmpty():
            return spark.table(table)
        if not changed.where("restated").isEmpty():
            return _rebuilt(spark, table, updates, found, keys, order, purpose, comment)
        new = updates.join(changed.select(F.col("file").alias("_file")), F.col(file).eqNullSafe(F.col("_file")), "left_semi")
        result = merge_latest(spark, table, new, keys, order, purpose, comment)
        kept = known.join(changed.select(F.col("file").alias("_file")), F.col("file").eqNullSafe(F.col("_file")), "left_anti")
        _list_files(spark, listed, kept.unionByName(changed.drop("restated")), purpose)
        return result
    finally:
        found.unpersist()


def _rebuilt(spark: SparkSession, table: str, updates: DataFrame, files: DataFrame, keys: list[str], order: list[str],
             purpose: str, comment: str | None) -> DataFrame:
    """``table`` with nothing but the newest rows of ``updates``, and its list of files."""
    if spark.catalog.tableExists(table) and spark.table(table).columns != updates.columns:
        spark.sql(f"DROP TABLE {table}")
    result = merge_latest(spark, table, updates, keys, order, purpose, comment, anew=True)
    _list_files(spark, f"{table}_files", files, purpose)
    return result


def _list_files(spark: SparkSession, listed: str, files: DataFrame, purpose: str) -> None:
    save_table(spark, files.coalesce(1), listed, f"{purpose}_files", comment="Landed files merged so far")


def next_in_key(df: DataFrame, key: str, order: str, out: str, span: int) -> DataFrame:
    """Add ``out``: the next greater ``order`` value within the same ``key`` (NULL for the last).

    A window over a whole key would sort a hot key's rows in one task.  Each key
    is cut into spans of ``span`` units of ``order``, a fixed function of the
    value.  The next value lies in the same span or is the first one of the key's next
    span, which an aggregate with one row per key and span knows.  ``order``
    values must be distinct whole numbers within a key.
    """
    spans = df.withColumn("__span", F.floor(F.col(order) / span))
    firsts = spans.groupBy(F.col(key).alias("__key"), F.col("__span").alias("__of")).agg(F.min(order).alias("__first"))
    firsts = firsts.withColumn("__following", F.lead("__first").over(Window.partitionBy("__key").orderBy("__of")))
    inside = Window.partitionBy(key, "__span").orderBy(order)
    joined = spans.withColumn("__inside", F.lead(order).over(inside)).join(
        firsts, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__span") == F.col("__of")), "left")
    return joined.withColumn(out, F.coalesce("__inside", "__following")).drop(
        "__span", "__key", "__of", "__first", "__following", "__inside")


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, span: int) -> DataFrame:
    """Add ``version``: the row of ``versions`` with the same ``key`` and the greatest ``since`` not after ``at``.

    ``at`` and ``since`` are whole numbers, for instance seconds.  Each row stays once; its
    version is NULL where the key or ``at`` is NULL or no version is that old.  Of versions
    with equal ``since`` the greatest counts.

    Each key is cut into spans of ``span`` units, so a key with very many rows is sorted by
    many tasks.  The version that holds when a span begins is the newest one of all earlier
    spans, which an aggregate with one row per key and span carries over.
    """
    datable = F.col(key).isNotNull() & F.col(at).isNotNull()
    # Rows without a key or time match nothing; they are dealt out evenly instead of sorted together.
    place = F.when(datable, F.floor(F.col(at) / span)).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(1000)))
    asked = rows.select(F.col(key).alias("_key"), place.alias("_span"), (~datable).alias("_free"), F.col(at).alias("_at"),
                        F.lit(1).alias("_asks"), F.struct(*rows.columns).alias("_row"))
    given = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.floor(F.col(since) / span).alias("_span"), F.lit(False).alias("_free"),
        F.col(since).alias("_at"), F.lit(0).alias("_asks"), F.struct(since, *[c for c in versions.columns if c != since]).alias("_version"))
    both = given.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_span", "_free").orderBy("_at", "_asks", "_version")
    inside = both.withColumn("_inside", F.last("_version", ignorenulls=True).over(so_far)).where("_asks = 1")
    earlier = Window.partitionBy("_of").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.where("NOT _free").groupBy(F.col("_key").alias("_of"), F.col("_span").alias("_in")).agg(
        F.max("_version").alias("_newest")).withColumn("_carried", F.last("_newest", ignorenulls=True).over(earlier))
    met = inside.join(carried, (F.col("_key") == F.col("_of")) & (F.col("_span") == F.col("_in")) & ~F.col("_free"), "left")
    return met.select("_row.*", F.when(~F.col("_free"), F.coalesce("_inside", "_carried")).alias("version"))


def previous_in_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str], span: Column) -> DataFrame:
    """Add ``previous``: the ``payload`` of the row just before, by ``order``, with the same ``keys`` (NULL for the first).

    ``span`` must not fall as ``order`` rises, for instance the month of its first column.  Rows
    are sorted within a span only; the last row of each span is carried to the next one that
    has any, so a key with very many rows is split over several tasks.  NULL keys are keys too.
    """
    spans = df.withColumn("_span", span)
    inside = F.lag(F.struct(*payload)).over(Window.partitionBy(*keys, "_span").orderBy(*order))
    last = F.max(F.struct(*order, F.struct(*payload).alias("_payload"))).alias("_last")
    names = {key: f"_of_{i}" for i, key in enumerate(keys)} | {"_span": "_in"}
    before = Window.partitionBy(*[names[key] for key in keys]).orderBy("_in")
    carried = spans.groupBy(*[F.col(c).alias(name) for c, name in names.items()]).agg(last).withColumn(
        "_carried", F.lag("_last._payload").over(before))
    same = [F.col(c).eqNullSafe(F.col(name)) for c, name in names.items()]
    return spans.withColumn("_inside", inside).join(carried, reduce(Column.__and__, same), "left").select(
        *df.columns, F.coalesce("_inside", "_carried").alias("previous"))
