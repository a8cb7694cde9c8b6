"""Column helpers for cleaning and checking text.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters the character-validity rules accept: ASCII letters, digits,
# underscore and space.
ALLOWED_CHARACTER_CLASS = "a-zA-Z0-9_ "
# An identifier keeps only ASCII letters and digits.
IDENTIFIER_CHARACTER_CLASS = "a-zA-Z0-9"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_symbol(c: str | Column, symbol: str = "@") -> Column:
    """Remove every occurrence of ``symbol``; NULL stays NULL."""
    return F.replace(_col(c), F.lit(symbol), F.lit(""))


def append_symbol(c: str | Column, symbol: str = "@") -> Column:
    """Append ``symbol`` to the value; NULL stays NULL."""
    return F.concat(_col(c), F.lit(symbol))


def with_symbol_appended(df: DataFrame, column: str, symbol: str = "@") -> DataFrame:
    """DataFrame form of :func:`append_symbol`; keeps the column's spelling."""
    return df.withColumn(column, append_symbol(column, symbol))


def sanitize_identifier(c: str | Column) -> Column:
    """Replace each character outside ASCII letters and digits by one '_'.

    Java regular expressions work on code points, so an accented letter or a
    character outside the basic plane becomes exactly one underscore.
    """
    return F.regexp_replace(_col(c), f"[^{IDENTIFIER_CHARACTER_CLASS}]", "_")


def only_valid_characters(c: str | Column) -> Column:
    """TRUE when the text is not NULL and every character is allowed; never NULL."""
    col = _col(c)
    return F.coalesce(col.rlike(f"^[{ALLOWED_CHARACTER_CLASS}]*$"), F.lit(False))


def normalize_code(c: str | Column) -> Column:
    """Trim, upper-case, then drop every '@' (stock codes)."""
    return strip_symbol(F.upper(F.trim(_col(c))))


def normalize_label(c: str | Column) -> Column:
    """Trim and upper-case (countries, states)."""
    return F.upper(F.trim(_col(c)))


def normalize_action(c: str | Column) -> Column:
    """Trim and lower-case (activity actions)."""
    return F.lower(F.trim(_col(c)))


def integer_id(c: str | Column) -> Column:
    """Integer text that may carry a trailing '.0' (spreadsheet exports) as bigint."""
    return F.regexp_replace(F.trim(_col(c)), r"\.0$", "").try_cast("bigint")
