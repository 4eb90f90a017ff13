"""Random-forest classification with Spark MLlib.

The model is a PipelineModel: assemble the feature columns into a vector,
index the string labels in code-point order, fit the forest, and map
predicted indices back to label text. Helper columns carry a `_pf_` prefix
because Spark column names are case-insensitive and a user table may already
hold a `label` or `prediction` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalflow import FEATURES

VECTOR, LABEL_INDEX, PRED_INDEX = "_pf_features", "_pf_label", "_pf_pred"
RAW, PROBABILITY = "_pf_raw", "_pf_prob"


@dataclass(frozen=True)
class ForestSettings:
    """Forest settings; trees, depth and seed match the training flow's defaults."""
    n_estimators: int = 100
    max_depth: int = 4
    seed: int = 42
    max_bins: int = 32
    feature_subset: str = "sqrt"
    impurity: str = "gini"


#: Train rows per partition, and the most partitions a fit is laid out in.
PARTITION_ROWS, MOST_PARTITIONS = 50_000, 10_000


def layout_partitions(rows: int) -> int:
    """How many partitions a fit on `rows` train rows is laid out in, whatever the session's settings."""
    return min(MOST_PARTITIONS, rows // PARTITION_ROWS + 1)


def _layout(train: DataFrame, id_col: str, order: Sequence[str], partitions: int) -> DataFrame:
    """Fix the row layout the forest sees: the same rows in the same partitions and order.

    MLlib's forest draws its bootstrap samples per partition, so the seed
    alone does not make a fit reproducible.
    """
    return train.repartition(partitions, F.col(id_col)).sortWithinPartitions(id_col, *order)


def fit_forest(train: DataFrame, label_col: str = "species", features: Sequence[str] = FEATURES,
               id_col: str = "id", settings: ForestSettings = ForestSettings(),
               prediction_col: str = "prediction", partitions: int | None = None) -> PipelineModel:
    """Fit assembler, label indexer, forest and label decoder on the train rows.

    Equal rows and settings give an equal model on any cluster: `partitions`, by
    default those of `layout_partitions`, fix where each row lies.
    """
    partitions = partitions or layout_partitions(train.count())
    indexer = StringIndexer(inputCol=label_col, outputCol=LABEL_INDEX,
                            stringOrderType="alphabetAsc").fit(train.select(label_col))
    forest = RandomForestClassifier(
        featuresCol=VECTOR, labelCol=LABEL_INDEX, predictionCol=PRED_INDEX,
        rawPredictionCol=RAW, probabilityCol=PROBABILITY, numTrees=settings.n_estimators,
        maxDepth=settings.max_depth, seed=settings.seed, maxBins=settings.max_bins,
        featureSubsetStrategy=settings.feature_subset, impurity=settings.impurity)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol=VECTOR),
        indexer, forest,
        IndexToString(inputCol=PRED_INDEX, outputCol=prediction_col, labels=indexer.labels)])
    return pipeline.fit(_layout(train, id_col, [*features, label_col], partitions))


#: Rows per partition when rows are scored: passing a row through all trees takes far longer than moving it.
SCORED_ROWS = 50_000


def spread_for_scoring(df: DataFrame, rows: int) -> DataFrame:
    """Deal `rows` rows to even partitions, as file sizes say little about the time that scoring takes."""
    return df.repartition(rows // SCORED_ROWS + 1)


def predict(model: PipelineModel, df: DataFrame, prediction_col: str = "prediction",
            keep_invalid: bool = False) -> DataFrame:
    """df's columns plus one predicted label.

    Scoring is a narrow map over the rows (no shuffle) and stays in the JVM.
    The label indexer is skipped, so rows need no label. With `keep_invalid`,
    rows with null or NaN features pass through instead of failing the job;
    their labels are meaningless and callers mask them.

    Count labels with `count_if` rather than after a filter: Spark moves a filter
    on the label below the scoring, which then runs several times for each row.
    """
    stages = [s for s in model.stages if not hasattr(s, "labelsArray")]
    out = df
    for stage in stages:
        if keep_invalid and isinstance(stage, VectorAssembler):
            stage = stage.copy({stage.handleInvalid: "keep"})
        if isinstance(stage, RandomForestClassificationModel):
            # Only the label is read, so votes and probabilities of the classes are not kept.
            stage = stage.copy({stage.rawPredictionCol: "", stage.probabilityCol: ""})
        out = stage.transform(out)
    keep = [c for c in df.columns if c != prediction_col]
    produced = model.stages[-1].getOutputCol()
    return out.select(*keep, F.col(produced).alias(prediction_col))


def model_labels(model: PipelineModel) -> list[str]:
    """The class labels the model can predict, in index order."""
    return list(model.stages[-1].getLabels())
