"""The corpus pipeline on a small table: each stage's decision takes effect."""

from __future__ import annotations

import pytest

import corpus_pipeline
from lakeward.llm.columns import stored
from lakeward.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd"])
def test_stages_keep_columns_and_only_filter(spark, folder):
    tables = data_dir(folder)
    docs = read_table(spark, tables, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tables), name)
        sizes.append(docs.count())
        if name != "sharding":
            assert docs.columns == columns
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] == sizes[5] > sizes[0] / 2
    slots = docs.groupBy("shard").agg({"slot": "max", "*": "count"}).collect()
    assert all(row["max(slot)"] == row["count(1)"] - 1 for row in slots)
