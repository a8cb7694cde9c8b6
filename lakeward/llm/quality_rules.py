"""Document quality rules: a table of thresholds compiled into one projection.

Each rule bounds one measure of a text: its length, symbols, stop words, words
repeated in place, and its lines.  ``measure`` computes all measures of a row
with built-in functions and ``judge`` turns a rule table into the two verdict
columns, so filtering a corpus is one scan without a shuffle or Python.

Defined results: null and empty texts have no words and every count is 0; they
fail the length rule.  Rows are judged one by one, so repeated rows agree, and
input columns named like a measure are replaced by it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.columns import SPACES, let, split_words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "with", "on", "this", "be", "are", "was",
    "de", "la", "le", "les", "et", "des", "en", "du", "une", "est", "que", "dans", "qui", "pour", "sur",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine", "auf", "dem", "des",
    "el", "los", "las", "un", "una", "por", "con", "para", "del", "se", "es", "no", "al", "lo", "su",
)


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``least`` and ``most``; None leaves a side open."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def failed(self) -> Column:
        value = F.col(self.measure)
        below = F.lit(False) if self.least is None else value < self.least
        above = F.lit(False) if self.most is None else value > self.most
        return below | above


# Rules every corpus shares, then those on the character of a text.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeats_itself", "percent_repeat_words", most=50),
)
RULES = (
    Rule("odd_word_length", "mean_word_chars", least=2, most=16),
    Rule("many_symbols", "symbols_per_word", most=0.1),
    Rule("few_stop_words", "stop_word_share", least=0.02),
    Rule("repeated_lines", "duplicate_line_share", most=0.5),
    Rule("trailing_dots", "ellipsis_line_share", most=0.3),
    Rule("bullet_list", "bullet_line_share", most=0.9),
)


def repeated_word_count(words: Column) -> Column:
    """Words inside a window of three that occurs twice or more in ``words``.

    Windows are compared by 64-bit hash.  Only texts in which some hash comes
    back are sorted, which puts equal windows side by side; the places of those
    that have an equal neighbour are then united.
    """
    def hashes(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)))

    def repeated(ordered: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return F.coalesce(x["hash"] == F.get(ordered, k)["hash"], F.lit(False))

        return F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))

    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3)))),
            F.lit(0), lambda total, n: total + n)

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        places = F.sort_array(F.transform(let(ordered, repeated), lambda x: x["place"]))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(places, covered))

    return let(let(words, hashes), count).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one column per measure (counts are long, shares double)."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.withColumn("_words", split_words(body, SPACES)).withColumn(
        "_lines", F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    words, lines = F.col("_words"), F.col("_lines")

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    def lines_with(test: Callable[[Column], Column]) -> Column:
        return share(F.size(F.filter(lines, test)), F.size(lines))

    rows = rows.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_word_count(words),
        "stop_word_share": share(F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))), F.size(words)),
        "ellipsis_line_share": lines_with(lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…")),
        "bullet_line_share": lines_with(lambda x: F.substring(F.ltrim(x), 1, 2).isin("- ", "* ", "• ")),
        "n_lines": F.size(lines).cast("long"),
    }).drop("_words", "_lines")
    return rows.withColumns({
        "mean_word_chars": share(F.col("word_chars"), F.col("n_words")),
        "symbols_per_word": share(F.col("n_symbols"), F.col("n_words")),
        "percent_repeat_words": share(100 * F.col("n_repeat_words"), F.col("n_words")),
        "duplicate_line_share": share(F.col("n_dup_lines"), F.col("n_lines")),
    })


def judge(measured: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``failed_rules`` (names in table order), ``base_failed`` and ``kept``."""
    def names(table: tuple[Rule, ...]) -> Column:
        flags = [F.when(rule.failed(), F.lit(rule.name)) for rule in table]
        return F.filter(F.array(*flags), lambda name: name.isNotNull()) if flags else F.array().cast("array<string>")

    return measured.withColumns({
        "base_failed": F.size(names(base)) > 0,
        "failed_rules": names(base + rules),
    }).withColumn("kept", F.size("failed_rules") == 0)
