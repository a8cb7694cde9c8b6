"""Toxicity scores of texts whose insults may be disguised.

Disguises are undone first.  A word is read through a noisy channel: digits and
signs may stand for letters (``1d10t``), letters may be repeated (``idiooot``) or
set apart (``i d i o t``, ``i.d.i.o.t``).  All readings form a lattice, and the
Viterbi algorithm finds the likeliest under a letter model of the corpus.  Signs
around a word may be letters or punctuation, so there is a reading for each place
where the word may begin and end, besides the word as it stands.  All readings are
then scored by the beginnings of words that labelled toxic texts have and others
lack.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.columns import SPACES, split_words

# Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i", "*": "aeiou",
}
# Costs, as negative log chances, of the ways in which a letter gets disguised.
REPLACED, REPEATED, DOUBLED, SET_APART, WORD_BREAK, DROPPED_SIGN = 2.0, 0.5, 2.0, 0.3, 1.5, 12.0

# So many signs before the first letter of a word, or after its last, may stand for letters.
OUTER_SIGNS = 8
# Beginnings of words count as evidence up to this length, and so do whole words.
LONGEST_BEGINNING = 40

# Letter codes: 0 is anything between words, 1 to 26 are a to z, 27 is any other letter.
CODES = 28
CODE_OF_BYTE = bytes(b - 96 if 97 <= b <= 122 else 27 if b >= 0xC0 or b == 63 else 0 for b in range(256))

INSIDE_SIGN = re.compile(r"[\d\W_][^\W\d_]")
LETTER_RUN = re.compile(r"([^\W\d_])\1\1", re.I)
LETTER_PAIR = re.compile(r"([^\W\d_])\1", re.I)
LOOKALIKE = re.compile("[" + re.escape("".join(LOOKALIKES)) + "]")
SIGN_RUN = re.compile(r"([\W\d_])\1{2,}")
SPACED_OUT = re.compile(r"(?<!\S)\w(?:[ .\-_]\S){2,}(?!\S)")
LETTERS = re.compile(r"[^\W\d_]+")


def letter_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("latin-1", "replace").translate(CODE_OF_BYTE), dtype=np.uint8)


@cache
def letter_code(letter: str) -> int:
    return int(letter_codes(letter)[0])


def learn_letters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log chances of a letter after two others, counted over all whole texts.

    Every partition adds up one table of 28 x 28 x 28 counts, and Spark adds up the tables.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CODES ** 3, dtype="i8")
        for batch in batches:
            for value in batch.column(0):
                codes = letter_codes(f" {value.as_py()} ").astype("i4")
                total += np.bincount((codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:], minlength=CODES ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["letters", "n"])

    counts = np.zeros(CODES ** 3)
    known = docs.where(F.col(text).isNotNull()).select(text)
    for letters, n in known.mapInArrow(count, "letters long, n long").groupBy("letters").agg(F.sum("n")).collect():
        counts[letters] = n
    three = counts.reshape(CODES, CODES, CODES)
    two = three.sum(axis=0) + 1.0
    shorter = two / two.sum(axis=1, keepdims=True)
    return np.log((three + 5.0 * shorter[None]) / (three.sum(axis=2, keepdims=True) + 5.0))


def without_outer_marks(word: str) -> str:
    """``word`` without punctuation around it; ``@`` and ``$`` may begin it, and up to two ``$`` may end it."""
    start, end = 0, len(word)
    while start < end and not (word[start].isalnum() or word[start] in "_@$"):
        start += 1
    while end > start and not word[end - 1].isalnum():
        run = end - len(word[start:end].rstrip("$")) - start if word[end - 1] == "$" else 1
        if word[end - 1] == "$" and run < 3:
            break
        end -= run
    return word[start:end]


def restore_to(word: str, letters: np.ndarray, first_end: int, pairs: bool = False) -> list[str]:
    """The likeliest reading of each beginning of ``word`` that has ``first_end`` characters or more.

    With ``pairs`` a doubled letter may stand for one, else only longer runs may.  The work
    grows with the length of the word: each path only knows its last step and the path before.
    """
    word, found = word.lower(), []
    # The best reading for each pair of last letters: its cost and steps.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for at, sign in enumerate(word):
        if sign.isalpha():
            readings = [(sign, 0.0)]
            if at and word[at - 1] == sign:
                if word[max(0, at - 2):at] == sign * 2 or word[at:at + 2] == sign * 2:
                    readings.append(("", REPEATED))
                elif pairs:
                    readings.append(("", DOUBLED))
        else:
            readings = [(letter, REPLACED) for letter in LOOKALIKES.get(sign, "")]
            readings += [("", DROPPED_SIGN if readings else SET_APART), (" ", DROPPED_SIGN if readings else WORD_BREAK)]
        step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (before, last), (cost, steps) in paths.items():
            for reading, price in readings:
                if reading:
                    code = letter_code(reading)
                    state, total, taken = (last, code), cost + price - letters[before, last, code], (steps, reading)
                else:
                    state, total, taken = (before, last), cost + price, steps
                if state not in step or total < step[state][0]:
                    step[state] = (total, taken)
        paths = step
        if at + 1 >= first_end:
            steps = min(((cost - letters[before, last, 0], steps) for (before, last), (cost, steps) in paths.items()),
                        key=lambda path: path[0])[1]
            taken = []
            while steps:
                steps, reading = steps
                taken.append(reading)
            found.append("".join(reversed(taken)))
    return found


def restore(word: str, letters: np.ndarray) -> str:
    """The likeliest reading of a disguised ``word``; it may hold blanks between several words."""
    return restore_to(word, letters, len(word))[-1]


def word_readings(word: str, letters: np.ndarray) -> list[str]:
    """``word`` in lower case without outer punctuation, then what it may be in disguise.

    Only a word with letters can be in disguise: others are numbers or punctuation.
    """
    core = without_outer_marks(word)
    pair, run = LETTER_PAIR.search(word), LETTER_RUN.search(word)
    signs = LOOKALIKE.search(word) or INSIDE_SIGN.search(core)
    if not (pair or signs) or not LETTERS.search(word):
        return [core.lower()]
    readings = {core.lower(): None}
    # More than two equal signs say no more than two.
    word = SIGN_RUN.sub(r"\1\1", word)
    first, last = LETTERS.search(word).start(), max(m.end() for m in LETTERS.finditer(word))
    begin, end = first, last
    while begin and first - begin < OUTER_SIGNS and word[begin - 1] in LOOKALIKES:
        begin -= 1
    while end < len(word) and end - last < OUTER_SIGNS and word[end] in LOOKALIKES:
        end += 1
    for start in range(begin, first + 1):
        if signs or run:
            readings.update(dict.fromkeys(restore_to(word[start:end], letters, last - start)))
        if pair:
            readings.update(dict.fromkeys(restore_to(word[start:end], letters, last - start, pairs=True)))
    return [*readings]


def restored_words(text: str, letters: np.ndarray, known: dict[str, list[str]] | None = None) -> list[str]:
    """All readings of the words of ``text``, those written letter by letter included.

    ``known`` keeps the readings of words between calls.
    """
    known = {} if known is None else known
    if len(known) > 500_000:
        known.clear()
    words = []
    for word in text.split():
        if word not in known:
            known[word] = LETTERS.findall(" ".join(word_readings(word, letters)))
        words += known[word]
    return words + LETTERS.findall(" ".join(restore(run, letters) for run in SPACED_OUT.findall(text)))


def beginnings(word: str) -> list[str]:
    """Beginnings of 3 to ``LONGEST_BEGINNING`` letters, and the whole word marked by ``$`` if it is no longer."""
    whole = [word + "$"] if len(word) <= LONGEST_BEGINNING else []
    return [*(word[:n] for n in range(3, min(len(word), LONGEST_BEGINNING) + 1)), *whole]


@dataclass(frozen=True)
class ToxicityModel:
    """The letter model, and for telling beginnings of words the chance that a text with them is toxic."""

    letters: np.ndarray
    chances: dict[str, float]

    def word_score(self, word: str) -> float:
        found = (self.chances.get(start, 0.0) for w in restored_words(word, self.letters) for start in beginnings(w))
        return max(found, default=0.0)


def telling_beginnings(rows: list[tuple[str, int, int]]) -> dict[str, float]:
    """Chances by beginning from ``(beginning, toxic texts, texts)``.

    A beginning goes if it owes its toxic texts to a single longer one: then it is
    that one which tells.  It stays if the texts without any one longer beginning
    are still a tenth of its toxic texts at least, and most of them toxic.
    """
    counts = {start: (bad, n) for start, bad, n in rows}
    covered = set()
    for start, (bad, n) in counts.items():
        whole_bad, whole = counts.get(start[:-1], (0, 0))
        if whole and (whole_bad - bad < 0.1 * whole_bad or 2 * (whole_bad - bad) < whole - n):
            covered.add(start[:-1])
    return {start: (bad + 0.5) / (n + 1) for start, (bad, n) in counts.items() if start not in covered}


def distinct_texts(lessons: DataFrame, bands: int = 3, hashes: int = 4) -> DataFrame:
    """``lessons(text, _label)`` without most near-copies, whose shared words would pass for evidence.

    Texts with the same label count as one if ``hashes`` independent minimum hashes
    of three words in a row agree in any of ``bands`` groups: that holds for 96 of 100
    pairs that share nine tenths of these, and for fewer than 3 that share three
    tenths.  The first in the order of their characters stays.
    """
    threes = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    marked = lessons.withColumn("_words", split_words(F.col("text"), SPACES)).withColumn("_threes", threes)

    def smallest(seed: int) -> Column:
        return F.array_min(F.transform("_threes", lambda three: F.xxhash64(three, F.lit(seed))))

    names = [f"_band{i}" for i in range(bands)]
    left = marked.select("text", "_label", *(
        F.array(*(smallest(i * hashes + k) for k in range(hashes))).alias(name) for i, name in enumerate(names)))
    for name in names:
        left = left.groupBy("_label", name).agg(F.min(F.struct("text", *(n for n in names if n != name))).alias("_first")).select(
            "_label", name, "_first.*")
    return left.select("text", "_label")


def learn_toxicity(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   most_labelled: int = 20_000) -> ToxicityModel:
    """Learn from ``docs`` and ``labelled(key, label)``, whose label is 1 for toxic texts.

    The letter model counts all texts.  The classifier is fitted to at most
    ``most_labelled`` labelled rows, chosen by a hash of their key.  A beginning is
    kept if texts with it are toxic more often than chance explains given how many
    were tried.  Null keys, labels and texts teach nothing; without labels every
    text scores 0.
    """
    letters = learn_letters(docs, text)
    known = labelled.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).dropDuplicates(["_key"])
    chosen = known.orderBy(F.xxhash64("_key"), "_key").limit(most_labelled)
    lessons = distinct_texts(docs.where(F.col(text).isNotNull()).join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(
        F.col(text).alias("text"), F.col("_label")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        known: dict[str, list[str]] = {}

        def table() -> pa.RecordBatch:
            starts = [*seen[0].keys() | seen[1].keys()]
            columns = [pa.array(starts, "string"), *(pa.array([c[s] for s in starts], "int64") for c in (seen[1], seen[0]))]
            for counter in seen:
                counter.clear()
            return pa.RecordBatch.from_arrays(columns, ["start", "bad", "good"])

        for batch in batches:
            for value, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = set(restored_words(value.as_py(), letters, known))
                seen[toxic == 1].update({"", *(start for word in words for start in beginnings(word))})
                if len(seen[0]) + len(seen[1]) > 500_000:
                    yield table()
        yield table()

    counts = lessons.mapInArrow(count, "start string, bad long, good long").groupBy("start").agg(
        F.sum("bad").alias("bad"), (F.sum("bad") + F.sum("good")).alias("n")).cache()
    texts = counts.where("start = ''").first()
    if texts is None or not texts.bad:
        counts.unpersist()
        return ToxicityModel(letters, {})
    usual, share = (texts.bad + 1) / (texts.n + 2), F.col("bad") / F.col("n")
    # Chernoff's bound on the log chance of so many toxic texts if the beginning told nothing.
    surprise = F.col("bad") * F.log(share / usual) + F.when(
        F.col("bad") < F.col("n"), (F.col("n") - F.col("bad")) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    telling = counts.where((F.col("start") != "") & (share >= 0.5)).withColumn("surprise", surprise).where(
        F.col("surprise") > float(np.log(counts.count())) + 1)
    rows = telling.select("start", "bad", "n").orderBy("start").collect()
    counts.unpersist()
    return ToxicityModel(letters, telling_beginnings([tuple(row) for row in rows]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The chance from 0 to 1 that a text is toxic: that of its most telling word; 0 for null and empty texts.

    Texts and words of any length count as a whole, in time that grows with their length.
    """
    class Known(dict):
        def __missing__(self, word: str) -> float:
            if len(self) > 500_000:
                self.clear()
            self[word] = score = model.word_score(word)
            return score

    known = Known()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for value in texts:
            body = value.as_py() or ""
            best = max(map(known.__getitem__, body.split()), default=0.0)
            for run in SPACED_OUT.findall(body):
                best = max([best, *(known[word] for word in restore(run, model.letters).split())])
            scores.append(best)
        return pa.array(scores, "double")

    return score(text)


def restored_text(text: Column, model: ToxicityModel) -> Column:
    """All readings of the words of a text column, blank-separated; null stays null."""
    @F.arrow_udf("string")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([t if t is None else " ".join(restored_words(t, model.letters)) for t in texts.to_pylist()], "string")

    return words(text)
