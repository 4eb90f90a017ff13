"""Write-once outputs: finished writes are kept, interrupted ones are done again, nothing is deleted."""

from __future__ import annotations

import os

import pytest

from petalflow.plans.storage import ATTEMPT, read_written, write_once


def test_write_once_keeps_the_first_finished_write(spark, scratch):
    assert write_once(spark.range(5), f"{scratch}/out") is True
    assert write_once(spark.range(9), f"{scratch}/out") is False
    assert read_written(spark, f"{scratch}/out").count() == 5


def test_an_interrupted_write_is_done_again_and_left_in_place(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_written(spark, f"{scratch}/half")
    # Files without a success marker, as a writer leaves them that was stopped; made up for the test.
    spark.range(3).write.parquet(f"{scratch}/half/{ATTEMPT}=0")
    os.remove(f"{scratch}/half/{ATTEMPT}=0/_SUCCESS")
    assert write_once(spark.range(5), f"{scratch}/half") is True
    assert read_written(spark, f"{scratch}/half").count() == 5
    assert os.path.isdir(f"{scratch}/half/{ATTEMPT}=0")


def test_folder_names_become_columns(spark, scratch):
    for batch in (1, 2):
        write_once(spark.range(batch), f"{scratch}/table/batch={batch}")
    rows = read_written(spark, f"{scratch}/table", "batch=*").groupBy("batch").count().collect()
    assert {r["batch"]: r["count"] for r in rows} == {1: 1, 2: 2}
