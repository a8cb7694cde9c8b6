"""Broadcast joins whose small side has been counted first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import checkpoint_root


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``df``, computed once, and marked for broadcast if it has at most ``most_rows`` rows.

    Meant for narrow results such as ids or statistics per group.  A larger one
    is joined by a shuffle, whose skewed partitions adaptive execution splits.
    """
    checkpoint_root(df.sparkSession)
    held = df.checkpoint()
    return F.broadcast(held) if held.count() <= most_rows else held
