"""Passages that repeat across a corpus, found byte by byte and removed.

A byte goes if a string of ``length`` bytes that covers it also starts earlier, in a
document with a smaller key or further up in the same one.  Suffixes are compared by
prefix doubling: a rank stands for the first bytes of every suffix, and ranks of
``h`` bytes, paired at offset ``h``, give those of ``2 * h`` bytes.

Ranks of up to half the length are fingerprints, made where the text lies.  Then
Spark sorts, and suffixes leave as soon as their rank is unique:

* the string at a position is first known by the smallest rank among the halves in
  it.  Neighbours share that half, so a *stretch* of positions is one row.  Stretches
  with a unique half leave; of those that are equal as a whole the first one stays;
* stretches that share their half but not the whole are taken apart, and their
  positions are sorted by the pair of ranks that covers the full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.columns import stored

# Bytes ranked at a time: their ranks stay in a core's cache.
BLOCK = 1 << 16
# Numbers in a table that may be sent to every executor: 32 MB.
MOST_SENT = 4_000_000

# How much is known of a row before the sort: nothing, that an earlier copy exists, that
# its half occurs elsewhere, or that the row only says so about its rank.
OPEN, COPY, SHARED, MARKER = range(4)
ROWS = "rank long, whole long, doc long, version long, start long, n long, state int"

_BYTE_RANKS = np.random.default_rng(0).integers(0, 1 << 63, 256, dtype="u8")


def _paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One rank for each pair of ranks."""
    rank = left * np.uint64(0x9E3779B97F4A7C15)
    rank += right
    rank ^= rank >> np.uint64(29)
    rank *= np.uint64(0xBF58476D1CE4E5B9)
    return rank


def _ranks(data: np.ndarray, length: int) -> np.ndarray:
    """A rank for the ``length`` bytes from each position, by doubling; equal strings have equal ranks."""
    ranks, known = _BYTE_RANKS[data], 1
    while known < length:
        offset = min(known, length - known)
        ranks = _paired(ranks[:-offset], ranks[offset:])
        known += offset
    return ranks


def _stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Rank, whole, start and number of positions of every stretch in texts that end at ``ends``."""
    half = length // 2
    found = [(np.empty(0, "u8"), np.empty(0, "u8"), np.empty(0, "i8"), np.empty(0, "i8"))]
    for at in range(0, len(data) - length + 1, BLOCK):
        ranks = _ranks(data[at:at + BLOCK + length - 1], half)
        # The lowest bits hold the place, so that a half that returns at once starts a new stretch.
        least, seen = ranks >> np.uint64(17) << np.uint64(17) | np.arange(len(ranks), dtype="u8"), 1
        while seen < length - half + 1:
            step = min(seen, length - half + 1 - seen)
            least = np.minimum(least[:-step], least[step:])
            seen += step
        inside = np.ones(len(least), bool)
        for end in ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, at + len(least) + length)] - at:
            inside[max(0, end - length + 1):end] = False
        first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])))
        last = np.append(first[1:], len(least)) - 1
        first, last = first[inside[first]], last[inside[first]]
        whole = _paired(_paired(ranks[first], ranks[first + length - half]), _paired(ranks[last], ranks[last + length - half]))
        found.append((least[first] >> np.uint64(17), whole + (last - first).astype("u8"), first + at, last - first + 1))
    return tuple(np.concatenate(column) for column in zip(*found))


def _rows(rank: np.ndarray, whole: np.ndarray, doc: pa.Array, version: np.ndarray, start: np.ndarray,
          n: np.ndarray) -> pa.RecordBatch:
    """Rows for the sort, at most one for each rank that it has to bring together.

    Rows come in the order of their places.  A common string would otherwise meet
    itself in one task, once for each of its copies.
    """
    state = np.full(len(rank), OPEN, "i4")
    order = np.lexsort((whole, rank))
    ranks, wholes = rank[order], whole[order]
    new_rank = np.append(True, ranks[1:] != ranks[:-1])[:len(order)]
    new_whole = new_rank | np.append(True, wholes[1:] != wholes[:-1])[:len(order)]
    leader = order[np.flatnonzero(new_whole)][np.cumsum(new_whole) - 1]
    docs = doc.to_numpy(zero_copy_only=False) if not doc.null_count else doc.fill_null(np.iinfo("i8").min).to_numpy(zero_copy_only=False)
    # Rows that repeat a document word for word stand at the same place as it: they are no copies.
    same_place = (docs[order] == docs[leader]) & (version[order] == version[leader]) & (start[order] == start[leader])
    state[order[~new_whole & ~same_place]] = COPY
    group = np.cumsum(new_rank) - 1
    several = np.bincount(group, weights=new_whole)[group] > 1 if len(order) else new_rank
    state[order[several & (state[order] == OPEN)]] = SHARED
    marked = ranks[several & new_rank]
    # Rows whose state is known are dealt out by their place.
    dealt = np.where(state == OPEN, rank, _paired(_paired(docs.view("u8"), version.view("u8")), start.view("u8")))
    none = pa.nulls(len(marked), "int64")
    columns = [dealt.view("i8"), whole.view("i8"), doc, version, start, n, state]
    markers = [pa.array(marked.view("i8")), none, none, none, none, none, pa.array(np.full(len(marked), MARKER, "i4"))]
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([pa.array(c), m]) for c, m in zip(columns, markers)],
        ["rank", "whole", "doc", "version", "start", "n", "state"])


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each one ends."""
    texts = pa.concat_arrays([texts.cast("large_binary").fill_null(b"")])
    bounds = np.frombuffer(texts.buffers()[1], "i8", len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", "u1")[bounds[0]:bounds[-1]]
    return data, bounds[1:] - bounds[0]


def _in_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The documents of a batch as the whole corpus has them, null keys first."""
    keys = [("doc", "ascending"), ("version", "ascending")]
    return batch.take(pc.sort_indices(batch, sort_keys=keys, null_placement="at_start"))


def _settled(rows: DataFrame) -> DataFrame:
    """``doc, version, start, n, copied`` of the rows that are copies or share their rank."""
    same_rank, same_whole = Window.partitionBy("rank"), Window.partitionBy("rank", "whole")
    undecided, place = F.col("state").isin(OPEN, MARKER), F.struct("doc", "version", "start")
    whole = F.when(undecided, F.col("whole"))
    ranked = rows.withColumns({
        "members": F.count("*").over(same_rank),
        "shared": (F.min(whole).over(same_rank) < F.max(whole).over(same_rank)) | (F.max("state").over(same_rank) == MARKER)})
    known = F.col("state").isin(COPY, SHARED)
    met = ranked.where(known | (F.col("members") > 1)).withColumn("first", F.min(F.when(undecided, place)).over(same_whole))
    copied = (F.col("state") == COPY) | (undecided & (place > F.col("first")))
    kept = copied | F.col("shared") | (F.col("state") == SHARED)
    return met.where((F.col("state") != MARKER) & kept).select("doc", "version", "start", "n", copied.alias("copied"))


def _beside(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """``docs`` with the row of ``lists`` for each; a short table goes to the texts, else both are dealt out."""
    lists = stored(lists, "passages").withColumnsRenamed({"doc": "_doc", "version": "_version"})
    size = lists.agg(F.sum(F.size("runs") + 2)).first()[0] or 0
    same = F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version"))
    return docs.join(F.broadcast(lists) if size <= MOST_SENT else lists, same, how)


def _per_document(places: DataFrame) -> DataFrame:
    """The runs of positions in each document, joined where they touch and sorted."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, sizes, runs = batch.column("starts"), batch.column("sizes"), []
            for start, n in zip(starts, sizes):
                start, n = start.values.to_numpy(), n.values.to_numpy()
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate((start + n)[order])
                first = np.append(True, start[1:] > end[:-1])
                runs.append(np.stack([start[first], end[np.append(first[1:], True)]], 1).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("version"), pa.array(runs, pa.list_(pa.int64()))], ["doc", "version", "runs"])

    lists = places.groupBy("doc", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("sizes"))
    return lists.mapInArrow(join, "doc long, version long, runs array<long>")


def find_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, version, runs``: for each document with repeats, where strings of ``length`` bytes
    start that also start earlier.

    ``runs`` lists the first position of a run and the one after its last, in turn.
    ``version`` is a hash of the text: rows with equal keys and texts are one document, and
    those with equal keys and other texts are separate ones, in the order of that hash.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _in_order(batch)
            data, ends = _bytes_of(batch.column("text"))
            rank, whole, start, n = _stretches(data, ends, length)
            row = np.searchsorted(ends, start, "right")
            start -= np.append(0, ends)[row]
            yield _rows(rank, whole, batch.column("doc").take(pa.array(row)), batch.column("version").to_numpy()[row], start, n)

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = length // 2
        for batch in batches:
            batch = _in_order(batch)
            data, ends = _bytes_of(batch.column("text"))
            begins, rank, rest, row, start = np.append(0, ends), [], [], [], []
            for i, runs in enumerate(batch.column("runs")):
                for first, last in runs.values.to_numpy().reshape(-1, 2):
                    ranks = _ranks(data[begins[i] + first:begins[i] + last + length - 1], half)
                    rest.append(ranks[length - half:])
                    rank.append(_paired(ranks[:last - first], rest[-1]))
                    start.append(np.arange(first, last))
                    row.append(np.full(last - first, i))
            if row:
                row, start = np.concatenate(row), np.concatenate(start)
                yield _rows(np.concatenate(rank), np.concatenate(rest), batch.column("doc").take(pa.array(row)),
                            batch.column("version").to_numpy()[row], start, np.ones(len(row), "i8"))

    by_half = stored(_settled(texts.mapInArrow(stretches, ROWS)), "stretches")
    unclear = _beside(texts, _per_document(by_half.where("NOT copied")), "inner").select("doc", "version", "text", "runs")
    by_length = stored(_settled(unclear.mapInArrow(positions, ROWS)).where("copied"), "positions")
    return _per_document(by_half.where("copied").union(by_length))


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut repeated passages out of ``docs``.

    Returns one row per document: ``doc`` (its key), ``n_bytes``, ``removed`` (the cut runs as
    first byte and the byte after the last one, in turn) and ``kept`` (the remaining bytes, which may
    end inside a character).  Null texts are empty.  Texts of any length are compared as a
    whole; no string crosses from one text into the next.  Null keys come first, and
    repeated rows are one document: each gets that document's result.  An empty table
    gives an empty result, and other columns play no part.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _bytes_of(batch.column("text"))
            begins, removed, kept = np.append(0, ends), [], []
            for i, runs in enumerate(batch.column("runs")):
                own = data[begins[i]:begins[i + 1]]
                if not runs.is_valid:
                    removed.append([])
                    kept.append(own.tobytes())
                    continue
                runs = runs.values.to_numpy().reshape(-1, 2) + [0, length - 1]
                apart = np.append(True, runs[1:, 0] > runs[:-1, 1])
                spans = np.stack([runs[apart, 0], runs[np.append(apart[1:], True), 1]], 1).ravel()
                removed.append(spans)
                edges = [0, *spans.tolist(), len(own)]
                kept.append(b"".join(own[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(np.diff(begins)), pa.array(removed, pa.list_(pa.int64())),
                 pa.array(kept, pa.binary())], ["doc", "n_bytes", "removed", "kept"])

    texts = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    joined = _beside(texts, find_repeats(docs, length, key, text), "left").select("doc", "text", "runs")
    return joined.mapInArrow(cut, "doc long, n_bytes long, removed array<long>, kept binary")
