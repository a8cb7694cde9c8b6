"""Interleaving sources so that every prefix of the mix keeps the target weights.

A source of weight ``w`` out of ``W`` may release its block ``k`` at slot
``floor(k * W / w)`` and must have placed it by slot ``ceil((k + 1) * W / w)``.
Taking, in every slot, the released block with the earliest deadline meets all
deadlines, which keeps each source within one block of its share at any point.

The order repeats every ``W`` slots, so it is worked out once for a period, from
the weights alone, and blocks find their slot by arithmetic.  When a source runs
out, the others go on in the proportions of their weights: no row is left out or
repeated.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass
from heapq import heappop, heappush
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.ranks import number_rows, scattered


def period(weights: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source in one period of ``sum(weights)`` slots."""
    total = sum(weights.values())
    slots: dict[str, list[int]] = {name: [] for name in weights}
    waiting, released = [(0, name) for name in sorted(weights)], []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            name = heappop(waiting)[1]
            heappush(released, (-(-(len(slots[name]) + 1) * total // weights[name]), name))
        name = heappop(released)[1]
        slots[name].append(slot)
        heappush(waiting, (len(slots[name]) * total // weights[name], name))
    return slots


@dataclass(frozen=True)
class Stretch:
    """Blocks ``first`` to ``last - 1`` of a source, placed from slot ``start`` on."""

    name: str
    first: int
    last: int
    start: int
    length: int
    places: list[int]


def plan(weights: dict[str, int], blocks: dict[str, int]) -> list[Stretch]:
    """Stretches of all sources: a new one each time that some source runs out."""
    done, start, stretches = dict.fromkeys(blocks, 0), 0, []
    while left := {name: n - done[name] for name, n in blocks.items() if n > done[name]}:
        # Sources without weight follow when all others have run out, in equal parts.
        weighted = {name: n for name, n in left.items() if weights[name]}
        left, weights = (weighted, weights) if weighted else (left, dict.fromkeys(left, 1))
        divisor = gcd(*(weights[name] for name in left))
        places = period({name: weights[name] // divisor for name in left})
        length = sum(map(len, places.values()))
        ends = {n: (left[n] - 1) // len(p) * length + p[(left[n] - 1) % len(p)] + 1 for n, p in places.items()}
        end = min(ends.values())
        for name, own in places.items():
            taken = end // length * len(own) + bisect_left(own, end % length)
            stretches.append(Stretch(name, done[name], done[name] + taken, start, length, own))
            done[name] += taken
        start += end
    return stretches


def tempered_weights(rows: dict[str, int], exponent: float = 0.7, period_slots: int = 1000) -> dict[str, int]:
    """Whole-number weights in proportion to ``rows ** exponent``, at least 1 each.

    An exponent below 1 gives small sources more than their share of rows.
    """
    powers = {name: n ** exponent for name, n in rows.items()}
    total = sum(powers.values())
    return {name: max(1, round(period_slots * p / total)) for name, p in powers.items()}


def mix(rows: DataFrame, weights: dict[str, int] | None = None, source: str = "source",
        block_rows: int = 1, seed: int = 0) -> DataFrame:
    """Add ``position``, the place of each row in the mix, and ``block_slot``.

    ``weights`` maps source names to whole numbers of 0 or more; a source of weight 0 comes
    after all others.  Without it they come from the
    sources' row counts by ``tempered_weights``.  Sources missing from it get
    weight 1; null counts as a source named ``""`` and shares its weight.  A
    source's rows are taken in a repeatable shuffled order, ``block_rows`` at a
    time.  The plan holds one row per source and stretch and one number per slot
    of a period, whatever the number of rows.  An empty table stays empty.
    Input columns of the two added names are replaced; all others stay, whatever they are called.
    """
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    counts = {row.name: row["count"] for row in rows.groupBy(name.alias("name")).count().collect()}
    given = tempered_weights(counts) if weights is None else {name: weights.get(name, 1) for name in counts}
    stretches = plan(given, {name: -(-n // block_rows) for name, n in counts.items()})
    table = rows.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps([s.__dict__ for s in stretches])),
        "array<struct<name string, first long, last long, start long, length long, places array<int>>>")))

    bucket, order = scattered(rows, seed)
    packed = rows.select(F.struct("*").alias("row"), name.alias("of"), bucket.alias("bucket"), order.alias("order"))
    ranked = number_rows(packed, F.col("of"), F.col("bucket"), [F.col("order")], "at")
    block = F.floor(F.col("at") / block_rows) if block_rows > 1 else F.col("at")
    ranked = ranked.withColumn("block", block)
    here = (F.col("of") == F.col("name")) & (F.col("block") >= F.col("first")) & (F.col("block") < F.col("last"))
    since, each = F.col("block") - F.col("first"), F.size("places")
    slot: Column = F.col("start") + F.floor(since / each) * F.col("length") + F.get("places", (since % each).cast("int"))
    mixed = ranked.join(F.broadcast(table), here).withColumn("slot", slot.cast("long"))
    if block_rows > 1:  # the last block of a source may be short, so slots alone leave gaps
        buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        width = max(1, -(-sum(-(-n // block_rows) for n in counts.values()) // buckets))
        mixed = number_rows(mixed, F.lit(0), F.floor(F.col("slot") / width), [F.col("slot"), F.col("at")], "position")
    else:
        mixed = mixed.withColumn("position", F.col("slot"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("position", "block_slot")]
    return mixed.select(*kept, F.col("slot").alias("block_slot"), "position")
