"""The training flow on a small made-up table with well-separated classes and some unusable rows."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from compare import normalise
from petalflow.operators.observations import dedupe_observations
from petalflow.plans import scoring_jobs
from petalflow.plans import training as Tr
from petalflow.plans.storage import read_written
from petalflow.streaming import jobs as S

SCHEMA = ("id long, dataset_version string, sepal_length_cm double, sepal_width_cm double, "
          "petal_length_cm double, petal_width_cm double, species string, collected_at timestamp_ntz, "
          "notes string")
CENTRES = {"aurora": (5.0, 3.4, 1.5, 0.2), "borealis": (5.9, 2.8, 4.3, 1.3), "cinerea": (6.6, 3.0, 5.6, 2.0)}


def _specimens(spark):
    rng = random.Random(5)
    t = datetime(2026, 3, 1)
    rows, i = [], 1
    for label, centre in CENTRES.items():
        for _ in range(60):
            rows.append((i, "good", *[c + rng.uniform(-0.2, 0.2) for c in centre], label, t, None))
            i += 1
    # Made-up unusable rows: NaN and infinite features, missing labels, a reused id, a singleton class.
    rows += [(i, "good", float("nan"), 3.0, 1.0, 0.2, "aurora", t, None),
             (i + 1, "good", float("inf"), 3.0, 1.0, 0.2, "aurora", t, None),
             (i + 2, "good", 5.0, 3.0, 1.0, 0.2, "NA", t, None),
             (i + 3, "good", 5.0, 3.0, 1.0, 0.2, None, t, None),
             (1, "good", 7.7, 3.0, 6.0, 2.0, "cinerea", t, "reused"),
             (i + 4, "good", 5.0, 3.0, 1.0, 0.2, " aurora", t, None)]
    rows += [(1000 + k, "single", 5.0, 3.0, 1.0 + k / 10, 0.2, "aurora", t, None) for k in range(20)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("training"))
    return Tr.train_and_evaluate(_specimens(spark), "good", store), store


def test_eight_metrics_in_range(run):
    r, _ = run
    values = {(x["split"], x["metric"]): x["value"] for x in r.metrics.collect()}
    assert len(values) == 8
    assert all(0.0 <= v <= 1.0 for v in values.values())
    for split in ("train", "test"):
        assert values[(split, "recall_weighted")] == pytest.approx(values[(split, "accuracy")])
    assert values[("test", "accuracy")] >= 0.9


def test_split_follows_quotas(run):
    r, _ = run
    sizes = {x["split"]: x["count"] for x in r.split.groupBy("split").count().collect()}
    assert sizes == {"train": 143, "test": 36}  # both rows sharing id 1 are quarantined
    assert r.params["test_rows"] == "36" and r.params["class_count"] == "3"


def test_reload_and_records(run, spark):
    r, store = run
    assert r.disagreements == 0
    record = read_written(spark, f"{store}/run_records", "written=*").collect()
    assert len(record) == 1
    assert len(record[0]["params"]) == 9 and len(record[0]["tags"]) == 6 and len(record[0]["metrics"]) == 8
    signature = [(x["role"], x["position"], x["column_name"]) for x in
                 read_written(spark, f"{r.model_path}/signature").orderBy("role", "position").collect()]
    assert signature[-1] == ("output", 1, "prediction") and len(signature) == 5
    assert spark.read.parquet(f"{r.model_path}/input_example").count() == 5
    reasons = {x["reason"] for x in spark.read.parquet(f"{r.folder}/quarantine").collect()}
    assert reasons == {"missing_feature", "infinite_feature", "missing_label", "reused_id", "singleton_class"}
    assert spark.read.parquet(f"{store}/reports/confusion_matrix").count() == 9


def test_one_class_fails_check_five(spark, tmp_path):
    with pytest.raises(Tr.TableCheckFailed) as failure:
        Tr.train_and_evaluate(_specimens(spark), "single", str(tmp_path))
    assert failure.value.check_no == 5


def test_stream_scoring_equals_batch_scoring(run, spark, tmp_path):
    r, _ = run
    rng = random.Random(9)
    rows = []
    for k in range(120):
        centre = list(CENTRES.values())[k % 3]
        f = [c + rng.uniform(-0.3, 0.3) for c in centre]
        if k == 7:
            f[0] = float("nan")
        seen = datetime(2026, 6, 1, k % 24)
        rows.append((k, f"stn-{k % 4}", seen, seen, *f))
        if k % 10 == 0:  # a redelivery, received later
            rows.append((k, f"stn-{k % 4}", seen, datetime(2026, 6, 2), *f))
    obs = spark.createDataFrame(rows, "obs_id long, station string, observed_at timestamp_ntz, "
                                      "received_at timestamp_ntz, sepal_length_cm double, sepal_width_cm double, "
                                      "petal_length_cm double, petal_width_cm double")
    source = f"{tmp_path}/source"
    obs.repartition(4).write.parquet(source)
    streamed = S.score_observations(spark, source, r.model_path, f"{tmp_path}/table", f"{tmp_path}/ck",
                                    max_files=1)
    batch = Tr.score_rows(Tr.load_model(r.model_path), dedupe_observations(obs), ["obs_id", "station"])
    assert normalise([tuple(x) for x in streamed.collect()]) == normalise([tuple(x) for x in batch.collect()])
    statuses = {x["obs_id"]: x["status"] for x in batch.collect()}
    assert statuses[7] == "unscorable" and statuses[8] == "scored"
    assert batch.where(F.col("status") == "scored").where(F.col("predicted").isNull()).count() == 0


def test_seed_sensitivity_repeats_exactly(spark):
    rows = Tr.seed_sensitivity(_specimens(spark), "good", seeds=[1, 2, 1], parallel=3).collect()
    by_seed = {}
    for r in rows:
        by_seed.setdefault(r["seed"], []).append(tuple(r))
    assert by_seed[1][0] == by_seed[1][1]
    assert {r["test_rows"] for r in rows} == {36}


def test_every_version_trained_or_rejected(spark, tmp_path):
    out = Tr.train_per_dataset_version(_specimens(spark), str(tmp_path), parallel=2).collect()
    trained = [r for r in out if r["dataset_version"] == "good"]
    assert len(trained) == 8 and {r["status"] for r in trained} == {"trained"}
    rejected = [tuple(r) for r in out if r["dataset_version"] == "single"]
    assert rejected == [("single", "rejected", 5, None, None, None)]
    assert read_written(spark, f"{tmp_path}/run_records", "written=*").count() == 1


def test_serving_statuses(run, spark):
    r, _ = run
    from petalflow.plans.scoring_jobs import score_requests
    cols = '["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]'
    bodies = [
        '{"dataframe_split": {"columns": %s, "data": [[5.0, 3.4, 1.5, 0.2], [6.6, 3.0, 5.6, "2.0"]]}}' % cols,
        '{"dataframe_split": {"columns": ["sepal_length", "b", "c", "d"], "data": [[1, 2, 3, 4]]}}',
        '{"dataframe_split": {"columns": %s, "data": []}}' % cols,
        'not json',
    ]
    df = spark.createDataFrame([(i, "2026-05-01 00:00:00", "c", b) for i, b in enumerate(bodies)],
                               "request_id long, received_at string, client string, body string")
    got = sorted(((x["request_id"], x["row_index"], x["status"], x["predicted"])
                  for x in score_requests(Tr.load_model(r.model_path), df).collect()),
                 key=lambda t: (t[0], -1 if t[1] is None else t[1]))
    assert got == [(0, 0, "scored", "aurora"), (0, 1, "unscorable", None),
                   (1, 0, "signature_mismatch", None), (2, None, "ok", None),
                   (3, None, "invalid_json", None)]


def test_model_beats_majority_class(run, spark):
    r, _ = run
    from petalflow.operators.specimens import clean_specimens
    from petalflow.operators.splitting import majority_baseline, split_quotas
    clean = clean_specimens(_specimens(spark)).where("dataset_version = 'good'")
    baseline = majority_baseline(split_quotas(clean)).first()["baseline_accuracy"]
    assert r.metric_values["test_accuracy"] > baseline


def test_an_id_used_in_another_version_trains_in_neither(spark, tmp_path):
    rows = _specimens(spark)
    other = spark.createDataFrame([(7, "other", 5.0, 3.0, 1.0, 0.2, "aurora", datetime(2026, 3, 1), None)], SCHEMA)
    r = Tr.train_and_evaluate(rows.unionByName(other), "good", str(tmp_path), verify=False)
    assert r.split.where("id = 7").count() == 0
    assert r.split.count() == 178


def test_train_rows_follow_the_quotas_of_the_whole_table(spark, sf001, tmp_path):
    from petalflow.plans import specimen_jobs
    quotas = specimen_jobs.split_quotas(spark, sf001).where("dataset_version = 'v2026.06'").agg(
        F.sum("train_rows"), F.sum("test_rows")).first()
    specimens = spark.read.parquet(f"{sf001}/specimens.parquet")
    r = Tr.train_and_evaluate(specimens, "v2026.06", str(tmp_path), verify=False)
    sizes = {x["split"]: x["count"] for x in r.split.groupBy("split").count().collect()}
    assert (sizes["train"], sizes["test"]) == tuple(quotas)


def test_a_saved_model_scores_without_training(run, spark, odd, monkeypatch):
    r, _ = run
    monkeypatch.setattr(Tr, "train_and_evaluate", lambda *a, **k: pytest.fail("trained again"))
    first = scoring_jobs.batch_score_observations(spark, odd, model_path=r.model_path)
    again = scoring_jobs.batch_score_observations(spark, odd, model_path=r.model_path)
    assert normalise([tuple(x) for x in first.collect()]) == normalise([tuple(x) for x in again.collect()])
    assert scoring_jobs.score_inbound_requests(spark, odd, model_path=r.model_path).count() > 0


def test_forest_description(spark, sf001):
    rows = scoring_jobs.train_forest(spark, sf001).collect()
    assert len(rows) == 4 and {x["trees"] for x in rows} == {100} and {x["max_depth"] for x in rows} == {4}
    assert sum(x["importance"] for x in rows) == pytest.approx(1.0)


def test_an_empty_request_with_other_columns_breaks_the_signature(run, spark):
    r, _ = run
    # Request bodies made up for the test.
    bodies = [(1, '{"dataframe_split": {"columns": ["sepal_length"], "data": []}}'),
              (2, '{"dataframe_split": {"columns": ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", '
                  '"petal_width_cm"], "data": []}}')]
    requests = spark.createDataFrame([(i, datetime(2026, 3, 1), "caller", body) for i, body in bodies],
                                     "request_id long, received_at timestamp_ntz, client string, body string")
    got = {x["request_id"]: x["status"] for x in scoring_jobs.score_requests(r.model, requests).collect()}
    assert got == {1: "signature_mismatch", 2: "ok"}


def test_unsupported_primary_metrics_are_refused_before_training():
    with pytest.raises(ValueError, match="test_f1_weighted"):
        Tr.TrainingSettings(primary_metric="loss")


def test_tuned_runs_share_the_experiment_and_are_ranked(spark, sf001):
    rows = sorted(scoring_jobs.tune_forest_runs(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == [1, 2, 3, 4] and len({r["experiment_id"] for r in rows}) == 1
    scores = [r["metrics"]["test_f1_weighted"] for r in rows]
    assert scores == sorted(scores, reverse=True)


def test_tuned_runs_start_from_one_stored_split(spark, sf001, tmp_path):
    specimens = spark.read.parquet(f"{sf001}/specimens.parquet")
    grid = [Tr.ForestSettings(n_estimators=2, max_depth=depth) for depth in (1, 2)]
    runs = Tr.tune_forest(specimens, "v2026.04", str(tmp_path), grid, "depth", {})
    assert len({run.run_id for run in runs}) == 2 and len({run.folder for run in runs}) == 1
    alone = Tr.train_and_evaluate(specimens, "v2026.04", str(tmp_path), Tr.TrainingSettings(forest=grid[1]), verify=False)
    assert alone.metric_values == next(run for run in runs if run.params["max_depth"] == "2").metric_values


def test_importances_sum_to_one_per_version(spark, tmp_path):
    rows = Tr.feature_importance_by_version(_specimens(spark), str(tmp_path)).collect()
    assert {(r["dataset_version"], r["train_rows"]) for r in rows} == {("good", 143)}
    assert sum(r["importance"] for r in rows) == pytest.approx(1) and {r["rank"] for r in rows} == {1, 2, 3, 4}


def test_the_challenger_is_tested_on_later_labels_only(spark, sf001):
    rows = scoring_jobs.challenge_served_models(spark, sf001).collect()
    assert len(rows) == 6 and len({r["train_rows"] for r in rows}) == 1
    assert all(0 <= r["new_f1_weighted"] <= 1 and r["new_is_better"] == (r["new_f1_weighted"] > r["served_f1_weighted"])
               for r in rows)


def test_fits_do_not_depend_on_session_settings(spark, sf001):
    from petalflow.operators.model import fit_forest
    from petalflow.operators.specimens import clean_specimens
    rows = clean_specimens(spark.read.parquet(f"{sf001}/specimens.parquet")).persist()
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("4", "9"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            trees = fit_forest(rows.repartition(int(partitions))).stages[2].toDebugString
            found.append(trees.split("\n", 1)[1])  # the first line names the object
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        rows.unpersist()
    assert found[0] == found[1]
