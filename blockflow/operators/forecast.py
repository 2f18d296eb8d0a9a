"""Forecasts of a highly congested next block, by models that score every block.

Blocks early in a series lack the features that look far back. The forest learns from missing values as
they are; for the logistic regression they are filled with the mean of the training blocks. Both learn
from the oldest blocks, later ones choose their settings, and the newest only serve the result.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.operators.evaluation import FOREST, LOGISTIC, confusion_counts, roc_auc
from blockflow.operators.forests import ForestModel, fit_forest
from blockflow.operators.training import LABEL, chronological_split, score

REGULARISATION = [0.001, 0.01, 0.1]
FOREST_SHAPES = [(5, 20), (10, 20), (10, 4)]  # depth and smallest leaf
TREES = 100


def congestion_rows(engineered: DataFrame, features: list[str]) -> DataFrame:
    """All blocks but the last: label (1 if the next is highly congested), split by time and features.

    Features stand in columns of their own, for the logistic regression, and in one array, for the forest.
    Missing, infinite and NaN values are null.
    """
    values = [F.when(F.abs(F.col(name).cast("double")) < float("inf"), F.col(name).cast("double")).alias(name)
              for name in features]
    rows = engineered.where(F.col("target_next_block_number").isNotNull()).select(
        "block_number", F.col("target_next_congestion_flag_high").alias(LABEL), *values)
    return chronological_split(rows).withColumn("features", F.array(*features))


def fit_congestion_models(rows: DataFrame, features: list[str]
                          ) -> tuple[dict[str, PipelineModel | ForestModel], DataFrame]:
    """Both models with the settings that rank validation blocks best, and the AUC of all settings tried."""
    train, validation = (rows.where(F.col("split") == split) for split in ("train", "validation"))
    tried = {LOGISTIC: {}, FOREST: {}}
    prepared = _preparation(features).fit(train)
    ready = prepared.transform(train).select("scaled", LABEL).persist()
    for held_back in REGULARISATION:
        fitted = LogisticRegression(featuresCol="scaled", labelCol=LABEL, regParam=held_back).fit(ready)
        tried[LOGISTIC][json.dumps({"regParam": held_back})] = PipelineModel(stages=[*prepared.stages, fitted])
    ready.unpersist()
    for depth, leaf in FOREST_SHAPES:
        params = json.dumps({"numTrees": TREES, "maxDepth": depth, "minInstancesPerNode": leaf,
                             "featureSubsetStrategy": "sqrt"})
        tried[FOREST][params] = fit_forest(train, params)

    scores = None
    for name, settings in tried.items():
        for params, model in settings.items():
            scored = score(model, validation, name).withColumn("split", F.lit(params))
            scores = scored if scores is None else scores.unionByName(scored)
    found = {(row["model"], row["split"]): row["auc"] for row in roc_auc(scores).collect()}
    settings = [(name, params, found.get((name, params))) for name in tried for params in tried[name]]
    # Without both classes in the validation blocks there is no AUC, and the first setting is taken.
    chosen = {name: models[max(models, key=lambda params: found.get((name, params)) or 0.0)]
              for name, models in tried.items()}
    return chosen, rows.sparkSession.createDataFrame(settings, "model string, params string, validation_auc double")


def _preparation(features: list[str]) -> Pipeline:
    filled = [f"filled_{name}" for name in features]
    return Pipeline(stages=[Imputer(inputCols=features, outputCols=filled, strategy="mean"),
                            VectorAssembler(inputCols=filled, outputCol="filled"),
                            StandardScaler(inputCol="filled", outputCol="scaled", withMean=True)])


def forecast_quality(scores: DataFrame) -> DataFrame:
    """Per model and split: blocks, congested ones, the four outcomes and the AUC."""
    counts = confusion_counts(scores, ["model", "split"])
    return counts.join(roc_auc(scores), ["model", "split"]).select(
        "model", "split", F.col("rows").alias("blocks"), (F.col("tp") + F.col("fn")).alias("positives"),
        F.col("tp").alias("true_positives"), F.col("fp").alias("false_positives"),
        F.col("tn").alias("true_negatives"), F.col("fn").alias("false_negatives"), "auc")
