"""Benchmark passages in training texts, found through a positional inverted index.

The index stores where each word of the benchmark stands in each training text.
A window of benchmark words is looked up by its two rarest words: their lists of
places, each moved back by the word's place in the item, must agree on where the
item would start.  Where they do, the lists of all its other words are intersected too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.columns import (
    NON_ALPHANUMERIC, NON_ALPHANUMERIC_ANY_CASE, let, lower_ascii, small_side, split_words, stored,
)

WINDOW = 10


def matching_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; none in a null text."""
    return split_words(lower_ascii(text), NON_ALPHANUMERIC)


def build_index(texts: DataFrame, vocabulary: DataFrame, text: str = "text") -> DataFrame:
    """Postings ``(term, text_id, place)`` of all words in ``vocabulary(term)``, stored.

    ``text_id`` is a 64-bit hash of the text, so copies share their matches.
    """
    words = texts.select(F.xxhash64(text).alias("text_id"), F.posexplode(matching_words(F.col(text))).alias("place", "term"))
    return stored(words.join(vocabulary, "term").select("term", "text_id", "place"), "postings")


def count_terms(index: DataFrame) -> DataFrame:
    """``(term, n)``: how often each word of the index stands in the training texts."""
    return stored(index.groupBy("term").agg(F.count("*").alias("n")), "term-counts")


def rare_pairs(items: DataFrame, counts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``items(item_no, item)`` with ``pairs``: the places of the two rarest words of each window.

    An item shorter than a window is one window.  Windows with a word that no
    training text has cannot occur and are left out.
    """
    placed = items.select("item_no", "item", F.posexplode("item").alias("at", "term"))
    counted = placed.join(counts, "term", "left").groupBy("item_no", "item").agg(
        F.sort_array(F.collect_set(F.struct("at", "n"))).alias("counts"))

    def pair(start: Column) -> Column:
        by_count = F.sort_array(F.transform(
            F.slice("counts", start + 1, F.least(F.lit(window), F.size("counts"))), lambda c: F.struct(c["n"], c["at"])))
        first, second = F.get(by_count, F.lit(0)), F.coalesce(F.get(by_count, F.lit(1)), F.get(by_count, F.lit(0)))
        return F.when(first["n"].isNotNull(), F.struct(first["at"].alias("first"), second["at"].alias("second")))

    starts = F.sequence(F.lit(0), F.greatest(F.size("counts") - window, F.lit(0)))
    pairs = F.array_compact(F.array_distinct(F.transform(starts, pair)))
    return counted.select("item_no", "item", pairs.alias("pairs")).where(F.size("pairs") > 0)


def phrase_candidates(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(text_id, item_no, shift)``: texts where both words of a pair fit an item starting at ``shift``."""
    places = F.array_distinct(F.flatten(F.transform("pairs", lambda p: F.array(p["first"], p["second"]))))
    sought = pairs.select("item_no", "item", F.explode(places).alias("at")).select(
        "item_no", "at", F.get("item", F.col("at")).alias("term"))
    hits = index.join(small_side(stored(sought, "sought")), "term")
    met = hits.groupBy("text_id", "item_no", (F.col("place") - F.col("at")).alias("shift")).agg(F.collect_set("at").alias("met"))
    both = F.exists("pairs", lambda p: F.array_contains("met", p["first"]) & F.array_contains("met", p["second"]))
    return met.join(
        small_side(pairs.select("item_no", "pairs")), "item_no").where(both).select("text_id", "item_no", "shift")


def rare_sets(items: DataFrame, counts: DataFrame, words: int, span: int) -> DataFrame:
    """``items(item_no, item)`` with ``sets``: the ``words`` rarest different words of each ``span`` words in a row.

    An item shorter than ``span`` is looked at as a whole; where there are fewer
    different words, all of them count.  Words that no training text has are
    passed over, and so is a stretch that is left with too few others.
    """
    placed = items.select("item_no", F.posexplode("item").alias("at", "term")).join(counts, "term", "left")
    counted = placed.groupBy("item_no").agg(F.sort_array(F.collect_set(F.struct("at", "n", "term"))).alias("counts"))

    def rarest(start: Column) -> Column:
        different = F.array_distinct(F.transform(F.slice("counts", start + 1, span), lambda c: F.struct(c["n"], c["term"])))
        known = F.slice(F.sort_array(F.filter(different, lambda c: c["n"].isNotNull())), 1, words)
        return F.when(F.size(known) == F.least(F.lit(words), F.size(different)), F.array_sort(known["term"]))

    starts = F.sequence(F.lit(0), F.greatest(F.size("counts") - span, F.lit(0)))
    sets = F.array_compact(F.array_distinct(F.transform(starts, rarest)))
    return counted.select("item_no", sets.alias("sets")).where(F.size("sets") > 0)


def near_items(index: DataFrame, items: DataFrame, counts: DataFrame, words: int = 3, span: int = 20) -> DataFrame:
    """``(text_id, item_no)`` where the ``words`` rarest words of a stretch of an item stand within ``span`` words.

    Unlike a phrase they may come in any order with anything between them.  A
    stretch is ``span`` words long, so any copy of one is a match.
    """
    sets = stored(rare_sets(items, counts, words, span), "rare-sets")
    sought = sets.select("item_no", F.explode(F.array_distinct(F.flatten("sets"))).alias("term"))
    hits = index.join(small_side(stored(sought, "sought")), "term").groupBy("text_id", "item_no").agg(
        F.sort_array(F.collect_set(F.struct("place", "term"))).alias("found"))

    def complete(first: Column, k: Column) -> Column:
        # A place holds one word, so no more than ``span`` of them can be near enough.
        near = F.filter(F.slice("found", k + 1, span), lambda f: f["place"] < first["place"] + span)
        return let(near["term"], lambda terms: F.exists("sets", lambda wanted: F.size(F.array_except(wanted, terms)) == 0))

    return hits.join(small_side(sets), "item_no").where(
        F.exists(F.transform("found", complete), lambda met: met)).select("text_id", "item_no")


def exact_phrases(index: DataFrame, candidates: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(text_id, item_id, places)``: the words of a text that lie in a window of an item.

    For each candidate all words of the item are looked up where they should
    stand; a window occurs if none of its words is missing there.
    """
    words = items.select("item_no", F.posexplode("item").alias("at", "term"))
    agreed = index.join(small_side(candidates), "text_id").withColumn("at", F.col("place") - F.col("shift")).join(
        small_side(stored(words, "item-words")), ["item_no", "at", "term"])
    runs = agreed.groupBy("text_id", "item_no", "shift").agg(F.sort_array(F.collect_set("at")).alias("found"))
    sizes = items.select("item_no", "item_id", F.least(F.lit(window), F.size("item")).alias("length"))
    last = F.col("length") - 1
    starts = F.filter("found", lambda at, k: F.coalesce(F.get("found", k + last) == at + last, F.lit(False)))
    places = F.array_distinct(F.flatten(F.transform(
        starts, lambda at: F.sequence(F.col("shift") + at, F.col("shift") + at + last))))
    return runs.join(small_side(sizes), "item_no").select("text_id", "item_id", places.alias("places")).where(F.size("places") > 0)


def match_texts(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``(text_id, n_hit, item_ids, near_item_ids)`` of every text that shares anything with the benchmark."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), matching_words(F.col(item_text)).alias("item"))
    items = stored(items.where(F.size("item") > 0).distinct().withColumn("item_no", F.xxhash64("item_id", "item")), "items")
    index = build_index(docs, small_side(stored(items.select(F.explode("item").alias("term")).distinct(), "vocabulary")), text)
    counts = count_terms(index)
    candidates = stored(phrase_candidates(index, stored(rare_pairs(items, counts, window), "rare-pairs")), "candidates")
    phrases = exact_phrases(index, candidates, items, window).groupBy("text_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
        F.collect_set("item_id").alias("item_ids"))
    near = near_items(index, items, counts).join(small_side(items.select("item_no", "item_id")), "item_no").groupBy(
        "text_id").agg(F.sort_array(F.collect_set("item_id")).alias("near_item_ids"))
    none = F.array().cast("array<string>")
    return stored(phrases.join(near, "text_id", "full").select(
        "text_id", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.sort_array(F.coalesce("item_ids", none)).alias("item_ids"),
        F.coalesce("near_item_ids", none).alias("near_item_ids")), "matches")


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options: str | int) -> DataFrame:
    """Add what each document shares with the benchmark, word for word.

    ``n_words``; ``n_hit``, words inside any occurrence of a window of ``window``
    consecutive benchmark words; ``item_ids``, the items whose windows occur,
    sorted as text; and ``near_item_ids``, items of which the rarest words of some
    stretch stand close together in any order.  An item shorter than a window is a window of its own; null
    and empty texts and items have no words and match nothing.  Repeated items
    count once, and every row of ``docs`` comes back, repeated ones included.
    """
    found = match_texts(docs, benchmark, text, **options).withColumnRenamed("text_id", "_found")
    rows = docs.drop("n_hit", "item_ids", "near_item_ids").withColumns({
        "n_words": F.size(split_words(F.col(text), NON_ALPHANUMERIC_ANY_CASE)).cast("long"), "_id": F.xxhash64(text)})
    none = F.array().cast("array<string>")
    return rows.join(found, F.col("_id") == F.col("_found"), "left").withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0)), "item_ids": F.coalesce("item_ids", none),
        "near_item_ids": F.coalesce("near_item_ids", none)}).drop("_id", "_found")


def without_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options: str | int) -> DataFrame:
    """The rows of ``docs`` that hold no window of the benchmark."""
    hit = stored(match_texts(docs, benchmark, text, **options).where("n_hit > 0").select(F.col("text_id").alias("_id")), "hit")
    return docs.withColumn("_id", F.xxhash64(text)).join(small_side(hit), "_id", "left_anti").drop("_id")
