"""Hazard classifiers: exact median imputation, logistic regression and random forest,
model selection on validation F1, and the saved model bundle.

A bundle is a ``PipelineModel`` (imputation, classifier) plus a
metadata record. Imputation is a ``SQLTransformer`` whose statement carries the exact
train medians (Spark's ``Imputer`` uses an approximate median), so saving and loading
the pipeline keeps them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.operators.classifiers import OUTPUT, LogisticRegression, RandomForest
from levelwatch.operators.metrics import binary_metrics, confusion_matrix, one_row_join, roc_auc
from levelwatch.operators.quantiles import exact_medians
from levelwatch.schema import (
    DECISION_THRESHOLD, FEATURE_COLUMNS, HAZARD_PERCENTILE, HORIZON_STEPS, MAIN_SIGNAL, SEED, STEP_MINUTES,
)
from levelwatch.session import materialize

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
CANDIDATE_ORDER = [LOGISTIC, FOREST]  # a tie in validation F1 keeps the earlier candidate


class SingleClassError(ValueError):
    """Raised when the train split holds only one class."""


def train_medians(train: DataFrame, features: list[str] = FEATURE_COLUMNS) -> dict[str, tuple[float, int]]:
    """Exact median and non-null count of each feature over ``train``; 0 where all are NULL."""
    return {f: (0.0 if median is None else median, n) for f, (n, median) in exact_medians(train, features).items()}


def train_medians_frame(train: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row per feature in model order: position, feature, median, non_null."""
    medians = train_medians(train, features)
    counts = train.agg(*[F.count(F.col(f)).cast("long").alias(f) for f in features])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"),
                 F.lit(float(medians[f][0])).alias("median"), F.col(f).alias("non_null"))
        for i, f in enumerate(features)
    ])).alias("r")).select("r.*")


def imputer(medians: dict[str, float], features: list[str] = FEATURE_COLUMNS) -> SQLTransformer:
    """Adds ``_imp_<feature>`` = the feature, or its train median where NULL."""
    cols = ", ".join(f"coalesce(CAST(`{f}` AS DOUBLE), CAST({float(medians[f])!r} AS DOUBLE)) AS `_imp_{f}`"
                     for f in features)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def _pipeline(classifier: LogisticRegression | RandomForest, medians: dict[str, float], features: list[str]) -> Pipeline:
    return Pipeline(stages=[imputer(medians, features), classifier.setFeatures([f"_imp_{f}" for f in features])])


def logistic_regression() -> LogisticRegression:
    """L2 logistic regression with C = 1 on unscaled features: the sum of log losses plus half the squared weights."""
    return LogisticRegression(label="_label")


def random_forest(seed: int = SEED) -> RandomForest:
    """300 bootstrap trees, depth 10, 5 rows per leaf, 4 features tried per split, Gini."""
    return RandomForest(label="_label", numTrees=300, maxDepth=10, minInstancesPerNode=5, featuresPerSplit=4, seed=seed)


def class_one_probability(model: PipelineModel, df: DataFrame, name: str = "probability_1") -> DataFrame:
    """``df`` with the model's class-1 probability (``predict_proba[:, 1]``)."""
    return model.transform(df).select(*df.columns, F.col(OUTPUT).alias(name))


def _labelled_for_fit(train: DataFrame) -> DataFrame:
    return train.withColumn("_label", F.col("target").cast("double"))


def check_two_classes(train: DataFrame) -> None:
    """Raise if the train split holds fewer than two classes."""
    if train.select(F.countDistinct("target")).first()[0] < 2:
        raise SingleClassError("the train split holds a single class; a classifier cannot be fitted")


def fit_logistic(train: DataFrame, medians: dict[str, float], features: list[str] = FEATURE_COLUMNS) -> PipelineModel:
    check_two_classes(train)
    return _pipeline(logistic_regression(), medians, features).fit(_labelled_for_fit(train))


def class_sample(train: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` of the rows, the same share of each class; the same rows give the same sample in any order."""
    rows = train.groupBy("target").count().collect()
    total = sum(r["count"] for r in rows)
    if total <= max_rows:
        return train
    # Within each class, rows are drawn by a hash of all their values.
    draw = F.pmod(F.xxhash64(F.lit("sample"), *train.columns), F.lit(1 << 30))
    return train.where(draw < int((1 << 30) * max_rows / total))


def fit_forest(train: DataFrame, medians: dict[str, float], features: list[str] = FEATURE_COLUMNS,
               seed: int = SEED, max_rows: int | None = None) -> PipelineModel:
    """The forest, fitted on all train rows, or on a sample by class of about ``max_rows``.

    A sample of some million rows gives nearly the same forest in less time.
    """
    check_two_classes(train)
    rows = train if max_rows is None else class_sample(train, max_rows)
    return _pipeline(random_forest(seed), medians, features).fit(_labelled_for_fit(rows))


def logistic_coefficients(model: PipelineModel, features: list[str] = FEATURE_COLUMNS) -> list[tuple[str, float]]:
    """(feature, coefficient) in model order, then ('(intercept)', intercept)."""
    lr = model.stages[-1]
    return list(zip(features, lr.getOrDefault("coefficients"))) + [("(intercept)", lr.getOrDefault("intercept"))]


def split_metrics(scored: DataFrame, prefix: str, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """One row: precision, recall, F1 and ROC AUC of ``scored`` (target, probability_1), prefixed."""
    labelled = scored.withColumn("predicted_label", (F.col("probability_1") >= F.lit(threshold)).cast("int"))
    bm = binary_metrics(confusion_matrix(labelled))
    auc = roc_auc(labelled, score="probability_1").select("roc_auc")
    both = one_row_join(bm, auc)
    return both.select(*[F.col(m).alias(f"{prefix}_{m.replace('f1_score', 'f1')}")
                         for m in ("precision", "recall", "f1_score", "roc_auc")])


@dataclass
class ModelBundle:
    """A fitted pipeline with its metadata record."""

    model: PipelineModel
    meta: dict = field(default_factory=dict)

    def score(self, df: DataFrame, name: str = "probability_1") -> DataFrame:
        return class_one_probability(self.model, df, name)

    def save(self, path: str) -> None:
        """Write the pipeline and the metadata (one JSON record), overwriting."""
        spark = SparkSession.getActiveSession()
        self.model.write().overwrite().save(f"{path}/model")
        spark.createDataFrame([(json.dumps(self.meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ModelBundle":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return ModelBundle(PipelineModel.load(f"{path}/model"), meta)


def bundle_metadata(best: str, threshold: float | None, n_files: int, medians: dict[str, float],
                    features: list[str] = FEATURE_COLUMNS) -> dict:
    return {
        "main_signal": MAIN_SIGNAL,
        "resample_rule": f"{STEP_MINUTES}min",
        "prediction_horizon_steps": HORIZON_STEPS,
        "prediction_horizon_minutes": HORIZON_STEPS * STEP_MINUTES,
        "hazard_percentile": HAZARD_PERCENTILE,
        "hazard_threshold": threshold,
        "feature_columns": list(features),
        "best_model_name": best,
        "num_csv_files": n_files,
        "medians": {f: float(medians[f]) for f in features},
    }


def fit_candidates(train: DataFrame, features: list[str] = FEATURE_COLUMNS,
                   forest_rows: int | None = None) -> tuple[dict[str, PipelineModel], dict[str, float]]:
    """Both candidates fitted on ``train``, by name, and the train medians they impute."""
    medians = {f: m for f, (m, _) in train_medians(train, features).items()}
    return {
        LOGISTIC: fit_logistic(train, medians, features),
        FOREST: fit_forest(train, medians, features, max_rows=forest_rows),
    }, medians


def evaluate(model: PipelineModel, held: DataFrame, splits: Sequence[str] = ("valid", "test")) -> DataFrame:
    """One row: precision, recall, F1 and ROC AUC of the model on each split of ``held``, prefixed with its name."""
    scored = materialize(class_one_probability(model, held).select("split", "target", "probability_1"))
    return one_row_join(*(split_metrics(scored.where(F.col("split") == s), s) for s in splits))


def train_select(labelled: DataFrame, threshold: float | None, n_files: int, features: list[str] = FEATURE_COLUMNS,
                 forest_rows: int | None = None) -> tuple[ModelBundle, DataFrame, dict]:
    """Fit both candidates on train, score valid and test, pick the best validation F1.

    Returns the best bundle, the leaderboard (ordered by validation F1, descending) and
    all fitted pipelines by name. ``forest_rows`` bounds the rows the forest is fitted on
    (see ``fit_forest``); the bundle records it.
    """
    models, medians = fit_candidates(labelled.where(F.col("split") == "train"), features, forest_rows)
    held = labelled.where(F.col("split").isin("valid", "test")).select("split", "target", *features)
    boards = [evaluate(models[name], held).select(F.lit(name).alias("model"), F.lit(order).alias("_order"), "*")
              for order, name in enumerate(CANDIDATE_ORDER)]
    board = materialize(reduce(DataFrame.unionByName, boards).orderBy(F.desc("valid_f1"), "_order"))
    best = board.select("model").first().model
    meta = bundle_metadata(best, threshold, n_files, medians, features) | {"forest_rows": forest_rows}
    return ModelBundle(models[best], meta), board.drop("_order"), models
