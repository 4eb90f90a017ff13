"""Signature checks of uploaded files, suspect labels, versions against each other, and rebuilt models."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from petalflow import FEATURES
from petalflow.operators.model import ForestSettings, spread_for_scoring
from petalflow.operators.signatures import held_lines, signature_findings
from petalflow.operators.splitting import stratified_folds
from petalflow.plans.specimen_jobs import dataset_summary
from petalflow.plans.upload_jobs import score_uploaded_files

SIGNATURE = [("Height", "double"), ("Width", "bigint")]

# Made-up files: (lines after line 1's header, status of each line, columns at fault).
FILES = {
    "Id,Height,Note,Width\n1,2.5,x,3\n2,NA,x,3\n3,1\n4,inf,x,3\n5,\"2\",\"a,b\",-4": (["scored", "unscorable", "unscorable", "unscorable", "scored"], None),
    "Width,Height\n1,2\n": (["wrong_order"], ["Width"]),
    "height,Width\n1,2\n1\n": (["missing_column"] * 2, ["Height"]),
    "Height,Width\n1,2.5\n1,2\nx\n": (["wrong_type"] * 3, ["Width"]),
    "Height,Width\nx,y,z\n1,2\n": (["unscorable", "scored"], None),
    "Height,Width\n": ([], None),
}


def test_files_are_held_to_the_signature(spark):
    rows = [(f"f{i}", n, line) for i, text in enumerate(FILES) for n, line in enumerate(text.split("\n"), 1)]
    found = defaultdict(list)
    held = held_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"), SIGNATURE, ["a", "b"])
    for r in held.orderBy("file_name", "line_no").collect():
        found[r["file_name"]].append((r["status"], r["at_fault"]))
    for i, (statuses, fault) in enumerate(FILES.values()):
        assert found[f"f{i}"] == [(status, fault) for status in statuses]


def test_findings_name_order_type_and_uncastable_text(spark):
    table = spark.createDataFrame([("3", 1.0, "a"), ("x", None, "b"), (None, 2.0, "c")], "Width string, Height double, other string")
    found = [tuple(r)[1:] for r in signature_findings(table, [*SIGNATURE, ("Depth", "double")]).orderBy("position").collect()]
    assert found == [("Height", "double", 2, "double", True, 0, 1), ("Width", "bigint", 1, "string", False, 1, 1),
                     ("Depth", "double", None, None, None, None, None)]


def test_uploaded_files_are_scored_alike(spark, odd):
    rows = score_uploaded_files(spark, odd).collect()
    assert {r["status"] for r in rows} <= {"missing_column", "wrong_order", "wrong_type", "unscorable", "scored"}
    assert rows and all((r["predicted"] is not None) == (r["status"] == "scored") for r in rows)


@pytest.mark.parametrize("bits", [1, 16])
def test_folds_share_each_label_evenly(spark, bits):
    rows = [(i, "abc"[i % 7 % 3]) for i in range(400)] + [(1000, "rare")]
    table = spark.createDataFrame(rows, "id long, species string")
    dealt = {r["id"]: (r["species"], r["fold"]) for r in stratified_folds(table, 5, bucket_bits=bits).collect()}
    assert len(dealt) == len(rows)
    for label in "abc":
        sizes = [Counter(dealt.values())[label, fold] for fold in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1
    again = stratified_folds(table.orderBy("species").repartition(3), 5, bucket_bits=bits).collect()
    assert {r["id"]: (r["species"], r["fold"]) for r in again} == dealt


def test_scoring_is_dealt_by_rows(spark):
    assert spread_for_scoring(spark.range(9).coalesce(1), 120_000).rdd.getNumPartitions() == 3
