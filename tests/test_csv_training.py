"""Training on CSV files whose columns are not known beforehand."""

from __future__ import annotations

import os
import random

import pytest

from petalflow.plans.csv_training import open_csv_table, predict_table, train_csv_table
from petalflow.plans.storage import read_written
from petalflow.plans.training import TableCheckFailed, load_signature


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def boxes(n=300):
    """Made-up boxes: heavy ones are wide and high."""
    rng = random.Random(1)
    rows = ["No.,Height,split,width (cm),Kind"]
    for i in range(n):
        kind = rng.choice(["heavy", "light"])
        base = 50 if kind == "heavy" else 10
        rows.append(f"{i},{base + rng.randrange(20)},{rng.random():.3f},{base + rng.random():.2f},{kind}")
    return "\n".join(rows) + "\n"


def test_any_columns_train_to_eight_metrics(spark, scratch):
    path = write(scratch, "boxes.csv", boxes())
    data = open_csv_table(spark, path, "No.", "Kind")
    assert data.features == (("Height", "bigint"), ("split", "double"), ("width (cm)", "double")) and data.rows == 300
    run = train_csv_table(data, "boxes", scratch)
    assert len(run.metric_values) == 8 and run.metric_values["test_accuracy"] > 0.95
    assert load_signature(spark, run.model_path) == list(data.features)
    example = read_written(spark, f"{run.model_path}/input_example")
    assert example.columns == ["Height", "split", "width (cm)"] and example.count() == 5
    again = predict_table(spark, run.model_path, data.table)
    assert again.columns == [*data.table.columns, "prediction"]
    assert again.where("prediction = Kind").count() > 285


@pytest.mark.parametrize("text, failure", [
    ("id,a,y\n1,2,p,9\n2,3,q\n", (0, "")),
    ("a,b\n1,2\n", (2, "id,y")),
    ("id,a,y\n", (3, "")),
    ("id,a,y\n1,NA,p\n2,,q\n", (4, "a")),
    ("id,a,b,y\n1,5,p\n2,1,2,q\n", (4, "y")),
    ("id,a,y\n1,2,p\n2,3,p\n", (5, "")),
    ("id,y\n1,p\n2,q\n", (6, "")),
    ('id,a,b,y\n1,2,"x, ""y""\nz",p\n2,3,4,q\n', (7, "b")),
    ("id,a,y\n1,True,p\n2,False,q\n", (7, "a")),
    ("id,a,y\n1,2,p\n2,-inf,q\n", (8, "")),
])
def test_first_failing_check(spark, scratch, text, failure):
    data = open_csv_table(spark, write(scratch, "t.csv", text), "id", "y")
    assert data.failure == failure
    with pytest.raises(TableCheckFailed):
        train_csv_table(data, "t", scratch)


def test_line_breaks_in_fields_give_one_row(spark, scratch):
    text = 'id,note,y\n1,"first\nsecond, ""third""",p\n2,  plain ,q\n'
    data = open_csv_table(spark, write(scratch, "t.csv", text), "id", "y")
    assert [tuple(r) for r in data.table.orderBy("id").collect()] == [(1, 'first\nsecond, "third"', "p"), (2, "  plain ", "q")]


def test_types_are_the_narrowest_that_hold_all_values(spark, scratch):
    text = f"id,a,b,c,d\n1,5,5,5,{10 ** 30}\n2,-7,1e3,x,1\n3,,.5,,2\n"
    data = open_csv_table(spark, write(scratch, "t.csv", text), "id", "none")
    assert data.table.dtypes == [("id", "bigint"), ("a", "bigint"), ("b", "double"), ("c", "string"), ("d", "double")]


def test_missing_file_is_told_first(spark, scratch):
    with pytest.raises(FileNotFoundError):
        open_csv_table(spark, f"{scratch}/none.csv", "id", "y")
