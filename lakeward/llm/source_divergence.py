"""How far the word use of each source lies from that of the others.

Every group of documents (a source within a language) gives each term a price, its
smoothed share of the group's words in billionths.  Two groups differ by the sum of the
price differences over all terms.  A price follows from how often the term occurs in the
group, its *count level*, so it is enough to know how many terms stand at level ``i`` in
one group and at level ``j`` in the other.

With one indicator column for each group and level and one row for each term, the
columns' transpose times the columns holds these joint tables for all pairs of groups at
once.  Terms are dealt over tasks, which multiply a few rows at a time: their indicators
are zeros and ones, so the products are exact whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.columns import stored

UNIT = 1_000_000_000
# Counts that one task holds, terms that one product takes, and sources on each side of it.
CELLS, ROWS, SOURCES = 4_000_000, 64, 500

# Upper-case ASCII to lower case, every other ASCII character but letters to a blank.
_LETTERS = bytes(c if c >= 0x80 else ord(chr(c).lower()) if chr(c).isalpha() else 0x20 for c in range(256))


def count_terms(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang, source, term, count, docs`` over whole texts; nulls count as empty text.

    Terms are runs of ASCII letters and characters beyond ASCII, A-Z in lower case.  Each group
    also has a row with a null term, so that groups without terms are known.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, documents = {}, {}
            for *group, body in zip(*(column.to_pylist() for column in batch.columns)):
                terms = Counter(body.translate(_LETTERS).split())
                counts.setdefault(tuple(group), Counter()).update(terms)
                documents.setdefault(tuple(group), Counter()).update(terms.keys())
            rows = [(*group, term, n, documents[group][term]) for group, terms in counts.items() for term, n in terms.items()]
            rows += [(*group, None, 0, 0) for group in counts]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, [pa.string()] * 2 + [pa.binary()] + [pa.int64()] * 2)],
                ["lang", "source", "term", "count", "docs"])

    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source, text)]
    rows = docs.select(columns[0].alias("lang"), columns[1].alias("source"), columns[2].cast("binary").alias("text"))
    return rows.mapInArrow(count, "lang string, source string, term binary, count long, docs long").groupBy(
        "lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _prices(counts: np.ndarray, totals: np.ndarray, terms: int, smoothing: int) -> np.ndarray:
    """1 + floor(UNIT * share) for counts with a column per group; exact at any size."""
    if (int(counts.max(initial=0)) + smoothing) * UNIT >= 2 ** 63:
        counts = counts.astype(object)
    return ((counts + smoothing) * UNIT // (totals + smoothing * terms)).astype("i8") + 1


def _differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Summed price differences between every column of ``left`` and every column of ``right``."""
    def levels(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Indicators of (group, level), the price of each level and where each group's levels begin."""
        order = np.argsort(prices, axis=0)
        ranked = np.take_along_axis(prices, order, 0)
        new = np.ones(ranked.shape, bool)
        new[1:] = ranked[1:] != ranked[:-1]
        column = np.empty(ranked.shape, "i8")
        np.put_along_axis(column, order, (np.cumsum(new.T.ravel()) - 1).reshape(new.T.shape).T, 0)
        indicators = np.zeros((len(prices), new.sum()), "f4")
        np.put_along_axis(indicators, column, 1, 1)
        return indicators, ranked.T[new.T], np.append(0, np.cumsum(new.sum(axis=0))[:-1])

    (ones, price, begin), (others, other_price, other_begin) = levels(left), levels(right)
    joint = (ones.T @ others).astype("i8")
    joint *= np.abs(price[:, None] - other_price)
    return np.add.reduceat(np.add.reduceat(joint, begin, 0), other_begin, 1)


def divergence(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top: int = 50, lang: str = "lang",
               source: str = "source", text: str = "text") -> DataFrame:
    """``lang, source, part, item, value, rank``: how the sources of each language differ.

    A language keeps the terms that at least ``min_docs`` of its documents hold.  Part
    ``pair`` ranks all other sources by their summed price difference.  Part ``term`` ranks
    the ``top`` terms that are dearer in the source than in its whole language.  Ties go in
    the order of the item's bytes.

    Null texts, languages and sources count as empty text, which is a source like any other.
    A source without terms prices all terms alike; a language that keeps no term has pairs of
    value 0; an empty table gives an empty result.  Texts of any length count as a whole, repeated
    rows count each time, and other columns play no part.  The driver learns one number per
    group; the result holds the square of their number.
    """
    counts = stored(count_terms(docs, lang, source, text), "term-counts")
    kept = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("count").alias("everywhere"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs")
    entries = stored(counts.drop("docs").join(kept, ["lang", "term"], "left").where("everywhere IS NOT NULL OR term IS NULL"),
                     "kept-terms")
    vocabulary = {row.lang: row.terms for row in entries.groupBy("lang").agg(F.countDistinct("term").alias("terms")).collect()}
    groups: dict[str, dict[str, int]] = {}
    for row in entries.groupBy("lang", "source").agg(F.sum("count").alias("n")).orderBy("lang", "source").collect():
        groups.setdefault(row.lang, {})[row.source] = row.n
    blocks = max([1, *(-(-terms * len(groups[name]) // CELLS) for name, terms in vocabulary.items())])

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        name = key[0].as_py()
        names, totals = [*groups[name]], np.array([*groups[name].values()])
        rows = rows.filter(rows["term"].is_valid())
        terms = rows["term"].combine_chunks().dictionary_encode()
        where = {source: at for at, source in enumerate(names)}
        table = np.zeros((len(terms.dictionary), len(names)), "i8")
        table[terms.indices.to_numpy(), [where[source] for source in rows["source"].to_pylist()]] = rows["count"].to_numpy()
        prices = _prices(table, totals, vocabulary[name], smoothing) if len(table) else table
        found = []
        for a in range(0, len(names), SOURCES):
            for b in range(0, len(names), SOURCES):
                value = np.zeros((len(names[a:a + SOURCES]), len(names[b:b + SOURCES])), "i8")
                for at in range(0, len(prices), ROWS):
                    value += _differences(prices[at:at + ROWS, a:a + SOURCES], prices[at:at + ROWS, b:b + SOURCES])
                i, j = np.nonzero(np.arange(a, a + len(value))[:, None] != np.arange(b, b + value.shape[1]))
                found.append(pa.table({"lang": pa.array([name] * len(i), pa.string()), "source": pa.array(names).take(pa.array(i + a)),
                                       "item": pa.array(names).take(pa.array(j + b)), "value": value[i, j]}))
        return pa.concat_tables(found)

    dealt = entries.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    pairs = dealt.groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value long").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))

    size = F.sum("count").alias("total")
    shares = entries.where("term IS NOT NULL").join(entries.groupBy("lang", "source").agg(size), ["lang", "source"]).join(
        entries.groupBy("lang").agg(F.sum("count").alias("all"), F.countDistinct("term").alias("terms")), "lang")

    def price(count: str, total: str) -> Column:
        return F.expr(f"1 + CAST({count} + {smoothing} AS DECIMAL(19,0)) * {UNIT} DIV ({total} + {smoothing} * terms)")

    dearer = shares.where("count > 0").select(
        "lang", "source", F.col("term").alias("item"), (price("count", "total") - price("everywhere", "`all`")).alias("value"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").union(ranked(dearer.where("value > 0"), "term").where(F.col("rank") <= top))
