"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent character n-grams, most frequent
first.  A text gets a profile of its own, and each of its n-grams adds the
difference between its two ranks, or the full profile length if the language's
profile lacks it.  The language with the smallest sum is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LENGTHS = (1, 2, 3)
PROFILE_SIZE = 300
UNKNOWN = "und"

Profiles = dict[str, list[int]]


class Letters:
    """Code points to themselves if they are letters, and to 0 otherwise."""

    _table: np.ndarray | None = None

    @classmethod
    def of(cls, text: str) -> np.ndarray:
        if cls._table is None:
            points = np.arange(0x110000, dtype="u4")
            letters = np.fromiter((chr(p).isalpha() for p in points), dtype=bool, count=len(points))
            cls._table = np.where(letters, points, 0).astype("u4")
        return cls._table[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")]


def ngrams(text: str) -> np.ndarray:
    """All n-grams of the lower-cased letters of ``text``, each packed in one number.

    Anything between words counts as one blank, 0, and so do both ends.  A code
    point takes 21 bits, so three fit.
    """
    points = np.concatenate(([0], Letters.of(text.lower()), [0])).astype("i8")
    points = points[np.append(True, (points[1:] != 0) | (points[:-1] != 0))]
    grams, found = points, [points[points != 0]]
    for n in LENGTHS[1:]:
        grams = grams[:-1] << 21 | points[n - 1:] if len(points) >= n else grams[:0]
        found.append(grams)
    return np.concatenate(found)


def most_frequent(grams: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """Distinct n-grams by falling count, equal counts by value; at most ``size``."""
    values, counts = np.unique(grams, return_counts=True)
    if len(values) > size:  # all that could be among the first, ties at the border included
        border = np.partition(counts, len(counts) - size)[len(counts) - size]
        values, counts = values[counts >= border], counts[counts >= border]
    return values[np.lexsort((values, -counts))][:size]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """The profile of every language in ``docs``, counted over all their whole texts.

    Rows with a null text or language teach nothing.  What reaches the driver is
    ``size`` numbers a language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting: dict[str, list[np.ndarray]] = {}
        held = 0

        def settle() -> None:
            for name, parts in waiting.items():
                values, counts = np.unique(np.concatenate(parts), return_counts=True)
                if name in totals:
                    values = np.concatenate((totals[name][0], values))
                    counts = np.concatenate((totals[name][1], counts))
                    values, at = np.unique(values, return_inverse=True)
                    counts = np.bincount(at, weights=counts).astype("i8")
                totals[name] = values, counts
            waiting.clear()

        for batch in batches:
            for words, name in zip(batch.column(0), batch.column(1)):
                grams = ngrams(words.as_py())
                waiting.setdefault(name.as_py(), []).append(grams)
                held += len(grams)
                if held > 3_000_000:
                    settle()
                    held = 0
        settle()
        for name, (values, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(values)), pa.array(values), pa.array(counts)], ["lang", "gram", "n"])

    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    totals = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = totals.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
    profiles: Profiles = {}
    for name, gram in ranked.orderBy("lang", "rank").select("lang", "gram").collect():
        profiles.setdefault(name, []).append(gram)
    return profiles


def predict_language(text: Column, profiles: Profiles) -> Column:
    """A struct of ``lang`` and ``score`` for a text column.

    ``score`` is 1 less the distance as a share of the largest possible one.
    Null texts, texts without a letter and any text when no profile was learned
    give ``und`` with score 0.  Equal distances go to the first name in order.
    """
    names = sorted(profiles)
    grams = np.unique(np.concatenate([np.array(profiles[n], dtype="i8") for n in names])) if names else np.empty(0, "i8")
    ranks = np.full((len(names), len(grams) + 1), -1, dtype="i4")  # the last column stands for unknown n-grams
    for row, name in enumerate(names):
        ranks[row, np.searchsorted(grams, profiles[name])] = np.arange(len(profiles[name]))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for value in texts:
            own = most_frequent(ngrams(value.as_py() or ""))
            if not names or not len(own):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            theirs = ranks[:, np.where(grams[at] == own, at, len(grams))]
            away = np.where(theirs < 0, PROFILE_SIZE, np.abs(theirs - np.arange(len(own)))).sum(axis=1)
            best = int(away.argmin())
            langs.append(names[best])
            scores.append(1.0 - float(away[best]) / (PROFILE_SIZE * len(own)))
        return pa.StructArray.from_arrays([pa.array(langs, "string"), pa.array(scores, "double")], ["lang", "score"])

    return predict(text)
