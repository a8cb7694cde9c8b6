"""Landing folders whose contents are replaced as a whole.

A delivery that restates everything must not mix with the one before it, and files of
both often have the same names.  So each delivery gets a folder of its own inside the
landing folder, and a small pointer file names the current one.  Readers see the old
delivery until the new one is complete.  Nothing is deleted: what earlier deliveries
left behind is for a retention job to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lakeward.session import join_path
from lakeward.sinks import fs

POINTER = "_current_delivery"


def current_delivery(spark: SparkSession, landing: str) -> str:
    """The folder whose files count as landed: the newest complete delivery, or ``landing`` itself."""
    name = fs.read_text(spark, join_path(landing, POINTER))
    return join_path(landing, name) if name else landing


@contextmanager
def replace_landing(spark: SparkSession, landing: str) -> Iterator[str]:
    """Replace the contents of ``landing`` by the files written to the folder given in the block.

    If the block fails, the former contents stay.
    """
    name = f"delivery-{uuid.uuid4().hex}"
    folder = join_path(landing, name)
    fs.mkdirs(spark, folder)
    yield folder
    fs.write_text(spark, join_path(landing, POINTER), name)
