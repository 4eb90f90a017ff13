"""The training flow on one dataset version, and the jobs built from it.

`train_and_evaluate` runs the whole flow: quarantine unusable rows, check the
clean table, split it exactly by class, fit a forest on the train rows, score
both splits, save the model with its signature and example rows, store the
test report and confusion matrix, append the run record, then reload the
saved model and count disagreements on the test rows.

The split is written once and read back, so fitting, evaluating and the
reload check all see the same rows without recomputing the upstream plan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petalflow import FEATURES
from petalflow.operators import evaluation as E
from petalflow.operators.model import ForestSettings, fit_forest, layout_partitions, predict
from petalflow.operators.runs import PRIMARY_METRICS, experiment_id
from petalflow.operators.specimens import (first_failing_check, validate_table,
                                           with_quarantine_reason)
from petalflow.operators.splitting import feature_list_json, split_quotas, stratified_split
from petalflow.plans.storage import new_part, read_written, write_once

METRICS = ("accuracy", "precision_weighted", "recall_weighted", "f1_weighted")
EXPERIMENT = "specimen-classifier"


class TableCheckFailed(ValueError):
    """The clean rows failed one of the ordered table checks."""

    def __init__(self, check_no: int, rule: str, detail: str = ""):
        self.check_no, self.rule, self.detail = check_no, rule, detail
        super().__init__(f"check {check_no} ({rule}) failed" + (f": {detail}" if detail else ""))


class SplitImpossible(ValueError):
    """A class has one row, or a side would have fewer rows than there are classes."""

    check_no = 8


@dataclass(frozen=True)
class TrainingSettings:
    test_fraction: float = 0.20
    forest: ForestSettings = ForestSettings()
    primary_metric: str = "test_f1_weighted"
    #: What callers of the saved model call its features, in order.
    input_names: tuple[str, ...] = FEATURES
    tags: dict = field(default_factory=lambda: {
        "model_type": "RandomForestClassifier", "project_version": "1.0.0",
        "author": "petalflow", "purpose": "species classification"})

    def __post_init__(self) -> None:
        if self.primary_metric not in PRIMARY_METRICS:
            raise ValueError(f"primary metric must be one of {', '.join(PRIMARY_METRICS)}, not {self.primary_metric}")


@dataclass
class TrainingRun:
    run_id: str
    dataset_version: str
    folder: str
    model_path: str
    model: PipelineModel
    split: DataFrame
    metrics: DataFrame
    metric_values: dict
    params: dict
    tags: dict
    disagreements: int | None = None
    experiment: str = EXPERIMENT


def version_rows(specimens: DataFrame, dataset_version: str) -> DataFrame:
    return specimens.where(F.col("dataset_version") == dataset_version)


def staged_specimens(specimens: DataFrame, store: str) -> DataFrame:
    """Every distinct specimen row with its quarantine reason, written once and laid out by version.

    An id is reused when another row of any version has it, so the whole table
    is cleaned before a version is picked; jobs on several versions share it.
    """
    staged = with_quarantine_reason(specimens)
    folder = f"{store.rstrip('/')}/specimens-{uuid.uuid4().hex[:12]}"
    write_once(staged, folder, ("dataset_version",))
    return read_written(specimens.sparkSession, folder, schema=staged.schema)


def check_clean_rows(clean: DataFrame) -> None:
    """Raise TableCheckFailed naming the first failing table check."""
    table = clean.select("dataset_version", "id", *FEATURES, "species")
    failures = first_failing_check(validate_table(table)).collect()
    if failures:
        f = failures[0]
        raise TableCheckFailed(f["failed_check"], f["rule"], f["detail"])
    if clean.limit(1).count() == 0:
        raise TableCheckFailed(3, "not_empty")


def split_metrics(pairs: DataFrame) -> DataFrame:
    """(split, metric, value) from (split, actual, predicted) rows."""
    counts = E.pair_counts(pairs, ["split"])
    acc = E.accuracy(counts, ["split"]).select("split", "accuracy")
    weighted = E.weighted_metrics(E.class_report(counts, ["split"]), ["split"])
    joined = acc.join(weighted, "split")
    return joined.unpivot(["split"], list(METRICS), "metric", "value")


def scored_split(model: PipelineModel, split: DataFrame) -> DataFrame:
    """(id, split, actual, predicted) for every row of the split table."""
    scored = predict(model, split.select("id", "split", "species", *FEATURES))
    return scored.select("id", "split", F.col("species").alias("actual"),
                         F.col("prediction").alias("predicted"))


SIGNATURE_SCHEMA = "role string, position int, column_name string, data_type string"


def save_model(model: PipelineModel, train: DataFrame, id_col: str, inputs: Sequence[tuple[str, str]], partitions: int,
               model_path: str) -> None:
    """Save the model with what it takes to use it and to fit it again.

    Beside the model lie its signature, which names its `inputs` (name, type) in
    the order it takes them, five example rows (lowest train ids), and the number of
    partitions that the train rows were laid out in.
    """
    spark = train.sparkSession
    model.write().save(f"{model_path}/model")
    signature = [("input", i, name, kind) for i, (name, kind) in enumerate(inputs, 1)]
    write_once(spark.createDataFrame([*signature, ("output", 1, "prediction", "string")], SIGNATURE_SCHEMA).coalesce(1),
               f"{model_path}/signature")
    features = model.stages[0].getInputCols()
    example = train.select(id_col, *features).orderBy(id_col).limit(5).select(*features)
    write_once(example.toDF(*[name for name, _ in inputs]).coalesce(1), f"{model_path}/input_example")
    write_once(spark.createDataFrame([(partitions,)], "partitions int"), f"{model_path}/layout")


def load_signature(spark: SparkSession, model_path: str) -> list[tuple[str, str]]:
    """(name, type) of a saved model's inputs, in the order it takes them."""
    rows = read_written(spark, f"{model_path}/signature").where(F.col("role") == "input").orderBy("position")
    return [(r["column_name"], r["data_type"]) for r in rows.collect()]


def load_model(model_path: str) -> PipelineModel:
    return PipelineModel.load(f"{model_path}/model")


@dataclass(frozen=True)
class StoredSplit:
    """A version's clean rows, dealt to train and test and written once; any number of forests can start from them."""
    folder: str
    rows: DataFrame
    train_rows: int
    test_rows: int
    classes: int


def store_split(staged: DataFrame, dataset_version: str, store: str, test_fraction: float, seed: int) -> StoredSplit:
    """Check one version of `staged_specimens`, split its clean rows and store them beside the quarantined ones."""
    reasons = version_rows(staged, dataset_version)
    clean = reasons.where(F.col("reason").isNull()).drop("reason")
    check_clean_rows(clean)
    # Quotas are small and read several times; a lost executor's blocks are
    # recomputed from the stored rows.
    quotas = split_quotas(clean, test_fraction).persist()
    if quotas.limit(1).count() == 0:
        raise SplitImpossible(
            f"version {dataset_version} cannot be split with every class on both sides")
    folder = f"{store.rstrip('/')}/runs/{uuid.uuid4().hex}"
    write_once(reasons.where(F.col("reason").isNotNull()), f"{folder}/quarantine")
    write_once(stratified_split(clean, quotas, seed, keep=FEATURES), f"{folder}/split")
    sizes = quotas.agg(F.sum("train_rows"), F.sum("test_rows"), F.count(F.lit(1))).first()
    quotas.unpersist()
    return StoredSplit(folder, read_written(staged.sparkSession, f"{folder}/split"), *sizes)


def train_and_evaluate(specimens: DataFrame, dataset_version: str, store: str,
                       settings: TrainingSettings = TrainingSettings(),
                       experiment: str = EXPERIMENT, verify: bool = True,
                       record: bool = True, staged: DataFrame | None = None,
                       ready: StoredSplit | None = None) -> TrainingRun:
    """Run the whole training flow for one dataset version; see the module docstring.

    With `record=False` the run record is not appended; the caller appends it
    (`append_run_records`), for example once for several concurrent runs.
    `staged` passes on the result of `staged_specimens` when it already exists, and
    `ready` that of `store_split` for the same version, test fraction and seed.
    """
    spark = specimens.sparkSession
    if ready is None:
        ready = store_split(staged if staged is not None else staged_specimens(specimens, store), dataset_version, store,
                            settings.test_fraction, settings.forest.seed)
    run_id, split = uuid.uuid4().hex, ready.rows
    train = split.where(F.col("split") == "train")
    partitions = layout_partitions(ready.train_rows)
    model = fit_forest(train, settings=settings.forest, partitions=partitions)
    # Scored pairs are small and read several times; lost blocks are scored again.
    pairs = scored_split(model, split).persist()
    model_path = f"{store.rstrip('/')}/models/{run_id}"
    inputs = [(name, "double") for name in settings.input_names]
    test_counts = E.pair_counts(pairs.where(F.col("split") == "test").withColumn("run_id", F.lit(run_id)))
    # Metrics, the saved model and the stored reports depend only on the fitted
    # model and the scored pairs; their Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        metric_rows = pool.submit(lambda: split_metrics(pairs).collect())
        saved = pool.submit(save_model, model, train, "id", inputs, partitions, model_path)
        reports = pool.submit(store_reports, test_counts, f"{store.rstrip('/')}/reports", run_id)
        values = {f"{r['split']}_{r['metric']}": r["value"] for r in metric_rows.result()}
        saved.result()
        reports.result()
    metrics = spark.createDataFrame(
        [(k.split("_", 1)[0], k.split("_", 1)[1], v) for k, v in sorted(values.items())],
        "split string, metric string, value double")

    pairs.unpersist()
    params = {"n_estimators": str(settings.forest.n_estimators),
              "max_depth": str(settings.forest.max_depth),
              "random_state": str(settings.forest.seed), "test_size": str(settings.test_fraction),
              "dataset_version": dataset_version, "feature_columns": feature_list_json(),
              "train_rows": str(ready.train_rows), "test_rows": str(ready.test_rows),
              "class_count": str(ready.classes)}
    tags = {**settings.tags, "dataset": dataset_version, "primary_metric": settings.primary_metric}
    run = TrainingRun(run_id, dataset_version, ready.folder, model_path, model, split, metrics, values,
                      params, tags)
    run.experiment = experiment
    if record:
        append_run_records(spark, [run], f"{store.rstrip('/')}/run_records")
    if verify:
        run.disagreements = reload_disagreements(run)
    return run


def store_reports(test_counts: DataFrame, reports_root: str, run_id: str) -> None:
    """Write the run's class report and confusion matrix under `<root>/<name>/run_id=<id>`.

    Each run writes only its own folders, once, so runs may store reports
    concurrently.
    """
    report = E.class_report(test_counts).drop("run_id")
    matrix = E.confusion_matrix(test_counts).drop("run_id")
    for name, df in (("class_report", report), ("confusion_matrix", matrix)):
        write_once(df, f"{reports_root}/{name}/run_id={run_id}")


RUN_RECORD_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("experiment_name", T.StringType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("model_uri", T.StringType()), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType())])


def append_run_records(spark: SparkSession, runs: list[TrainingRun], records: str) -> None:
    """Append one row per run in a single write, after the runs' models and reports exist."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = [(run.run_id, run.experiment, experiment_id(run.experiment), "FINISHED", run.params, run.tags,
             {k: float(v) for k, v in run.metric_values.items()}, f"{run.model_path}/model", now, now)
            for run in runs]
    if rows:
        write_once(spark.createDataFrame(rows, RUN_RECORD_SCHEMA).coalesce(1), f"{records}/{new_part('written')}")


def reload_disagreements(run: TrainingRun) -> int:
    """Reload the saved model and count test rows where it disagrees with the fitted one."""
    reloaded = load_model(run.model_path)
    test = run.split.where(F.col("split") == "test").select("id", *FEATURES)
    # Both models score the same rows in one narrow pass: no join, no shuffle.
    first = predict(run.model, test, "_pf_in_memory")
    both = predict(reloaded, first, "_pf_reloaded")
    return both.agg(F.count_if(~F.col("_pf_in_memory").eqNullSafe(F.col("_pf_reloaded")))).first()[0]


def reload_check(run: TrainingRun) -> DataFrame:
    """(rows_checked, disagreements) of the reload check on the test rows."""
    spark = run.split.sparkSession
    rows = run.split.where(F.col("split") == "test").count()
    disagreements = run.disagreements if run.disagreements is not None else reload_disagreements(run)
    return spark.createDataFrame([(rows, disagreements)], "rows_checked long, disagreements long")


def test_predictions(run: TrainingRun) -> DataFrame:
    """(id, actual, predicted) for the run's test rows."""
    return (scored_split(run.model, run.split.where(F.col("split") == "test"))
            .select("id", "actual", "predicted"))


def named_split_metrics(run: TrainingRun) -> DataFrame:
    """The eight metrics named train_* and test_*."""
    return run.metrics.select(F.concat_ws("_", "split", "metric").alias("name"), "value")


def signature_table(run: TrainingRun) -> DataFrame:
    """The stored signature of the run's model."""
    return read_written(run.split.sparkSession, f"{run.model_path}/signature")


def train_per_dataset_version(specimens: DataFrame, store: str,
                              settings: TrainingSettings = TrainingSettings(),
                              parallel: int = 4) -> DataFrame:
    """The training flow for every dataset version; rejected versions report their failed check.

    Versions are independent, so up to `parallel` flows run at once from
    driver threads; each writes only its own run folders, and the run records
    of all trained versions are appended together at the end.
    """
    spark = specimens.sparkSession
    staged = staged_specimens(specimens, store)
    versions = [r[0] for r in staged.select("dataset_version").distinct()
                .orderBy("dataset_version").collect()]

    def one(version: str):
        try:
            return version, train_and_evaluate(specimens, version, store, settings, verify=False,
                                               record=False, staged=staged)
        except (TableCheckFailed, SplitImpossible) as failure:
            return version, failure

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        outcomes = list(pool.map(one, versions))
    append_run_records(spark, [r for _, r in outcomes if isinstance(r, TrainingRun)],
                       f"{store.rstrip('/')}/run_records")
    out = []
    for version, result in outcomes:
        if not isinstance(result, TrainingRun):
            out.append((version, "rejected", result.check_no, None, None, None))
            continue
        for split_metric, value in sorted(result.metric_values.items()):
            split, metric = split_metric.split("_", 1)
            out.append((version, "trained", None, split, metric, float(value)))
    return spark.createDataFrame(out, "dataset_version string, status string, failed_check int, "
                                      "split string, metric string, value double")


def seed_sensitivity(specimens: DataFrame, dataset_version: str, seeds=range(1, 11),
                     settings: TrainingSettings = TrainingSettings(), parallel: int = 4) -> DataFrame:
    """Split and fit once per seed; report test rows, accuracy and weighted F1 of each.

    The fits are independent Spark jobs that write nothing, so up to
    `parallel` of them run at once from driver threads and share the cluster.
    """
    spark = specimens.sparkSession
    clean = version_rows(with_quarantine_reason(specimens), dataset_version) \
        .where(F.col("reason").isNull()).drop("reason").persist()
    quotas = split_quotas(clean, settings.test_fraction).persist()

    def one(seed: int) -> tuple:
        forest = ForestSettings(settings.forest.n_estimators, settings.forest.max_depth, seed,
                                settings.forest.max_bins, settings.forest.feature_subset,
                                settings.forest.impurity)
        split = stratified_split(clean, quotas, seed, keep=FEATURES).persist()
        try:
            model = fit_forest(split.where(F.col("split") == "train"), settings=forest)
            test = scored_split(model, split.where(F.col("split") == "test"))
            m = {r["metric"]: r["value"] for r in split_metrics(test).collect()}
            n = split.where(F.col("split") == "test").count()
        finally:
            split.unpersist()
        return int(seed), n, m.get("accuracy"), m.get("f1_weighted")

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            out = list(pool.map(one, list(seeds)))
    finally:
        clean.unpersist()
        quotas.unpersist()
    return spark.createDataFrame(out, "seed int, test_rows long, test_accuracy double, "
                                      "test_f1_weighted double")


def feature_importance_by_version(specimens: DataFrame, store: str, settings: TrainingSettings = TrainingSettings(),
                                  parallel: int = 4) -> DataFrame:
    """Share of each feature in the decisions of one forest per splittable dataset version, with its rank."""
    spark = specimens.sparkSession
    clean = staged_specimens(specimens, store).where(F.col("reason").isNull()).drop("reason")
    quotas = split_quotas(clean, settings.test_fraction)
    sizes = {r[0]: r[1] for r in quotas.groupBy("dataset_version").agg(F.sum("train_rows")).collect()}
    folder = f"{store.rstrip('/')}/splits"
    split = stratified_split(clean, quotas, settings.forest.seed, keep=FEATURES)
    write_once(split, folder, ("dataset_version",))
    split = read_written(spark, folder, schema=split.schema)

    def one(version: str) -> list[tuple]:
        train = version_rows(split, version).where(F.col("split") == "train")
        shares = fit_forest(train, settings=settings.forest).stages[2].featureImportances.toArray().tolist()
        order = sorted(range(len(FEATURES)), key=lambda i: -shares[i])
        return [(version, name, sizes[version], shares[i], order.index(i) + 1) for i, name in enumerate(FEATURES)]

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = [row for rows in pool.map(one, sorted(sizes)) for row in rows]
    return spark.createDataFrame(rows, "dataset_version string, feature string, train_rows long, importance double, "
                                       "rank int")


def tune_forest(specimens: DataFrame, dataset_version: str, store: str, grid: list[ForestSettings], experiment: str,
                tags: dict, primary_metric: str = "test_f1_weighted") -> list[TrainingRun]:
    """One run of the same experiment per forest setting, all on the same split; best run first.

    Runs are ranked by the primary metric, ties by fewer and then shallower
    trees. Their records are written together at the end.
    """
    settings = [TrainingSettings(forest=forest, primary_metric=primary_metric, tags=tags) for forest in grid]
    staged, splits, runs = staged_specimens(specimens, store), {}, []
    for one in settings:
        # Rows are checked, split and written once for all forests with the same seed.
        dealt = one.test_fraction, one.forest.seed
        if dealt not in splits:
            splits[dealt] = store_split(staged, dataset_version, store, *dealt)
        runs.append(train_and_evaluate(specimens, dataset_version, store, one, experiment, verify=False, record=False,
                                       ready=splits[dealt]))
    append_run_records(specimens.sparkSession, runs, f"{store.rstrip('/')}/run_records")
    return sorted(runs, key=lambda run: (-run.metric_values[primary_metric], int(run.params["n_estimators"]),
                                         int(run.params["max_depth"])))


def scorable() -> F.Column:
    """True when all four features are finite."""
    cond = F.lit(True)
    for f in FEATURES:
        c = F.col(f)
        cond = cond & c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return cond


def score_rows(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """(keep..., status, predicted): finite rows 'scored' with a label, others 'unscorable'.

    One narrow pass over the rows; rows with bad features are scored too and
    their label is masked.
    """
    ok = scorable()
    scored = predict(model, rows.select(*keep, *FEATURES), keep_invalid=True)
    return scored.select(*keep, F.when(ok, "scored").otherwise("unscorable").alias("status"),
                         F.when(ok, F.col("prediction")).alias("predicted"))
