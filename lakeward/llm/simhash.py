"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

A fingerprint has 64 bits; bit ``i`` is set if it is set in over half of the
hashes of a text's shingles.  Two documents are linked if their fingerprints
differ in at most ``distance`` bits, and linked documents form components.

The search splits the bits into parts, correlated bits together, and gives part
``p`` a threshold ``t_p`` such that the sum of ``t_p + 1`` is ``distance + 1``:
fingerprints that differ in more than ``t_p`` bits of every part differ in more
than ``distance`` bits altogether, so any link shows in some part.  Dynamic
programming picks the thresholds with the fewest expected candidates.  Each
fingerprint is then listed under every part value within reach, the lists are
sorted by that value, and fingerprints that meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.columns import stored
from lakeward.llm.components import connected_components

BITS = 64


def text_fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of ``text`` as an unsigned number; 0 without words.

    A-Z are lower-cased and words lie between ASCII white space.  Repeated
    shingles count each time; a text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for block in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[block:block + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit number (same bits)."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        prints = (text_fingerprint(t.as_py(), shingle_words) for t in texts)
        return pa.array(np.fromiter(prints, dtype="u8", count=len(texts)).view("i8"))

    return of(text)


@dataclass(frozen=True)
class Part:
    """Bits that are searched together and the most of them that may differ."""

    bits: tuple[int, ...]
    threshold: int


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many of them set both bit i and bit j.

    Every partition sums its own 64 x 64 table; the tables are added up by Spark.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, total = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy().view("u8")
            for block in range(0, len(values), 1 << 14):
                part = values[block:block + (1 << 14), None]
                bits = (part >> np.arange(BITS, dtype="u8") & np.uint64(1)).astype(np.float32)
                both += bits.T @ bits
            total += len(values)
        cells = np.append(both.ravel(), total).astype("i8")
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    rows = prints.select("fingerprint").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    cells = np.zeros(BITS * BITS + 1)
    for cell, n in rows:
        cells[cell] = n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlated_groups(total: int, both: np.ndarray, groups: int) -> list[tuple[int, ...]]:
    """Split the bits into ``groups`` of equal size, each grown by its strongest correlations."""
    share = both / max(total, 1)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    strength = np.abs(share - np.outer(mean, mean)) / np.outer(spread, spread)
    free, parts = list(range(BITS)), []
    for left in range(groups, 0, -1):
        size = len(free) // left
        part = [free.pop(0)]
        while len(part) < size:
            best = max(free, key=lambda bit: (strength[bit, part].sum(), -bit))
            free.remove(best)
            part.append(best)
        parts.append(tuple(sorted(part)))
    return parts


def expected_cost(total: int, both: np.ndarray, bits: tuple[int, ...], threshold: int) -> float:
    """Rows listed for a part plus the pairs expected to meet in it.

    Two fingerprints differ in a bit set in share ``p`` of them with chance
    ``2p(1-p)``; bits are taken as independent for this estimate, which decides
    the speed of a search and never its result.
    """
    if threshold < 0:
        return 0.0
    mean = np.diag(both)[list(bits)] / max(total, 1)
    chance = np.zeros(threshold + 2)
    chance[0] = 1.0
    for differ in 2 * mean * (1 - mean):
        chance[1:] = chance[1:] * (1 - differ) + chance[:-1] * differ
        chance[0] *= 1 - differ
    listed = sum(comb(len(bits), k) for k in range(threshold + 1))
    return 20.0 * total * listed + total * total / 2 * chance[:threshold + 1].sum()


def choose_parts(total: int, both: np.ndarray, distance: int) -> list[Part]:
    """The split and thresholds of least expected cost, over 1 to ``distance + 1`` parts."""
    plans = []
    for groups in range(1, distance + 2):
        parts = correlated_groups(total, both, groups)
        # best[r]: cheapest thresholds so far that use up r of the distance + 1 units
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in parts:
            costs = [expected_cost(total, both, bits, t) for t in range(-1, distance + 1)]
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in best.items():
                for units in range(distance + 2 - used):
                    option = (cost + costs[units], [*chosen, units - 1])
                    if used + units not in step or option < step[used + units]:
                        step[used + units] = option
            best = step
        cost, thresholds = best[distance + 1]
        plans.append((cost, groups, [Part(b, t) for b, t in zip(parts, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[:2])[2]


def _listed(prints: DataFrame, parts: list[Part]) -> DataFrame:
    """One row per fingerprint, part and part value in reach; ``own`` marks its own value."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view("u8")
            for number, part in enumerate(parts):
                own = values & np.uint64(sum(1 << b for b in part.bits))
                for flips in range(part.threshold + 1):
                    for chosen in combinations(part.bits, flips):
                        near = own ^ np.uint64(sum(1 << b for b in chosen))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(values), number, "i4")), pa.array(near.view("i8")),
                             pa.array(np.full(len(values), flips == 0)), batch.column(0)],
                            ["part", "value", "own", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(expand, "part int, value long, own boolean, fingerprint long")


def _split_lists(listed: DataFrame, most: int) -> DataFrame:
    """Give lists of over ``most`` rows as pairs of blocks, so that none is compared in one task.

    Rows fall into blocks by hash and join the list of every pair that holds
    their block: any two rows still meet, and no list is longer than about
    twice ``most``.
    """
    long_lists = listed.groupBy("part", "value").count().where(F.col("count") > most).select(
        "part", "value", F.ceil(F.col("count") / most).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other)))
    return listed.join(long_lists, ["part", "value"], "left").withColumn("pair", F.explode(pairs)).drop("blocks")


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links among rows of equal (part, value, pair), which arrive sorted and side by side.

    Rows are compared with the next one, the one after, and so on while their
    list lasts, all lists of a batch at once.  A list is reported as links to
    the smallest fingerprint each row reaches in it, at most one per row.
    """
    held: list[np.ndarray] | None = None

    def links(columns: list[np.ndarray]) -> pa.RecordBatch:
        prints, own = columns[3].view("u8"), columns[4]
        n = len(prints)
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns[:3]], axis=0)) + 1
        end = np.repeat(np.append(change, n), np.diff(np.concatenate(([0], change, [n]))))
        left, right, at, step = [], [], np.flatnonzero(own), 1
        while len(at := at[at + step < end[at]]):
            near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
            left.append(near)
            right.append(near + step)
            step += 1
        a = np.concatenate(left) if left else np.empty(0, "i8")
        b = np.concatenate(right) if right else np.empty(0, "i8")
        root = np.arange(n)
        while len(a):
            before = root.copy()
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            root = root[root]
            if np.array_equal(root, before):
                break
        linked = np.flatnonzero(root != np.arange(n))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[3][linked]), pa.array(columns[3][root[linked]])], ["a", "b"])

    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        if not len(columns[0]):
            continue
        last = np.all([c == c[-1] for c in columns[:3]], axis=0)
        cut = len(last) - int(np.argmin(last[::-1])) if not last.all() else 0
        held = [c[cut:] for c in columns]
        if cut:
            yield links([c[:cut] for c in columns])
    if held is not None and len(held[0]):
        yield links(held)


def near_links(prints: DataFrame, distance: int = 3, most_in_list: int = 2000) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``distance`` bits into their components.

    ``prints`` holds distinct values in ``fingerprint``.  Pairs whose link
    already follows from others are left out.
    """
    parts = choose_parts(*bit_counts(prints), distance)
    lists = _split_lists(_listed(prints, parts), most_in_list)
    keys = ["part", "value", "pair"]
    ordered = lists.select(*keys, "fingerprint", "own").repartition(*keys).sortWithinPartitions(
        *keys, F.desc("own"), "fingerprint")
    return ordered.mapInArrow(lambda batches: _compare(batches, distance), "a long, b long")


def _grouped(docs: DataFrame, distance: int, shingle_words: int, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all rows, and for each fingerprint its component and the row that stands for it.

    Equal texts cost one fingerprint in the search however often they occur.
    """
    rows = stored(docs.select(
        F.col(key).alias("key"), F.xxhash64(key, text).alias("row_id"),
        fingerprint(F.col(text), shingle_words).alias("fingerprint")), "fingerprints")
    order = F.struct(F.col("key").isNull().alias("no_key"), "key", "row_id")
    firsts = stored(rows.groupBy("fingerprint").agg(F.min(order).alias("first")), "fingerprints")
    found = connected_components(near_links(firsts, distance)).withColumnRenamed("node", "fingerprint")
    rooted = firsts.join(found, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = rooted.groupBy("root").agg(F.min("first").alias("first_of_all"))
    return rows, rooted.join(components, "root").select(
        "fingerprint", F.col("first_of_all.key").alias("component_id"), F.col("first_of_all.row_id").alias("kept_row"))


def near_duplicates(docs: DataFrame, distance: int = 3, shingle_words: int = 3,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest key linked to the row through any chain of
    fingerprints at most ``distance`` bits apart, itself included.  Null and
    empty texts have fingerprint 0 and link like any other.  Rows with a null
    key take part; a component of null keys alone has a null id.
    """
    rows, groups = _grouped(docs, distance, shingle_words, key, text)
    return rows.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def one_of_each(docs: DataFrame, distance: int = 3, shingle_words: int = 3,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of every component: that of its smallest key.

    Of rows that repeat both key and text one stays.
    """
    _, groups = _grouped(docs, distance, shingle_words, key, text)
    kept = groups.select(F.col("kept_row").alias("_row")).distinct()
    rows = docs.withColumn("_row", F.xxhash64(key, text))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
