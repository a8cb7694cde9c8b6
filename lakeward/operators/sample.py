"""Seeded, repeatable row samples.

Each row's random draw is a hash of the seed and of what identifies the row, so
the same seed picks the same rows at any partition count.  Rows of files are told
apart by their place in the file (``FILE_ROW``), so exact repeats are drawn
independently; other rows are identified by their values.  A cap keeps the
``k`` kept rows with the smallest second draw: a top-k, which Spark runs as a
bounded per-partition selection, never a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1

# The place of a row in the files that a table is read from.
FILE_ROW = ("_metadata.file_name", "_metadata.row_index")


def uniform(seed: int, salt: str, columns: Sequence[str]) -> Column:
    """A draw in [0, 1) from the seed, a salt and the given columns."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in columns])
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / F.lit(float(_MANTISSA + 1))


def sample_capped(df: DataFrame, fraction: float, cap: int, seed: int, salt: str = "",
                  row_id: Sequence[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, then at most ``cap`` rows chosen by the seed.

    ``row_id`` names what identifies a row, by default all its values.
    """
    columns = df.columns
    ids = row_id or columns
    drawn = df.withColumns({"_keep": uniform(seed, "keep" + salt, ids), "_pick": uniform(seed, "pick" + salt, ids)})
    return drawn.where(F.col("_keep") < F.lit(fraction)).orderBy("_pick").limit(cap).select(*columns)
