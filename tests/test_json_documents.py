"""Whole-file JSON documents: types, encodings and how the work is shared.  All files are made up for the tests."""

from __future__ import annotations

import json

from lakeward.sources.files import scan_json_multiline


def test_types_and_encodings_of_json_documents(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([{"n": 1, "s": "é"}, {"n": 2, "items": [{"q": 1.5}]}], indent=1), "utf-8")
    (tmp_path / "b.json").write_text(json.dumps({"n": 3, "s": "ü"}, ensure_ascii=False, indent=1), "utf-16-le")
    found = scan_json_multiline(spark, str(tmp_path))
    assert dict(found.dtypes) == {"n": "bigint", "s": "string", "items": "array<struct<q:double>>"}
    assert {(r.n, r.s) for r in found.collect()} == {(1, "é"), (2, None), (3, "ü")}


def test_many_json_documents_are_inferred_by_all_cores(spark, tmp_path):
    for i in range(160):
        (tmp_path / f"{i}.json").write_text(json.dumps([{"n": i}]))
    context = spark.sparkContext
    context.setJobGroup("json-inference", "")
    try:
        scan_json_multiline(spark, str(tmp_path))
        status = context.statusTracker()
        stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("json-inference")
                  for s in status.getJobInfo(job).stageIds]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    # The listing of a single folder needs no job, so these are the tasks that read files.
    assert max(stage.numTasks for stage in stages) >= context.defaultParallelism
