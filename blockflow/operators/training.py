"""Training and scoring classifiers that predict whether the next block uses more gas.

Features are assembled with `VectorAssembler`,
scaled with the training split's mean and population deviation, and logistic
regression and random forest are tuned over a stratified fold column
(`blockflow.operators.logistic` and `.forests`). Scored rows take the same shape as held scores
(model, split, block_number, actual, probability), so the evaluation jobs of
`blockflow.operators.evaluation` apply to both.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.operators.forests import ForestModel, fit_forest, search_forests
from blockflow.operators.logistic import fold_aucs
from blockflow.operators.ordered import with_row_position
from blockflow.schemas import MODEL_INPUTS, TARGET_COLUMNS

# Least share of numeric values for a candidate feature to be kept.
MIN_NUMERIC_SHARE = 0.8
# Seed of the reproducible split and fold assignment.
SPLIT_SEED = 42
TEST_SHARE = 0.2
VALIDATION_SHARE = 0.2
FOLDS = 5
LABEL = "label"

# Inverse regularisation strengths and iteration caps searched for logistic regression.
LOGISTIC_C = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
LOGISTIC_MAX_ITER = [500, 1000]
# Trees, depth (30 stands for unlimited), leaf size and feature subsets for the forest.
FOREST_TREES = [50, 100, 200]
FOREST_DEPTH = [5, 10, 15, 30]
FOREST_MIN_LEAF = [1, 2, 4]
FOREST_FEATURES = ["sqrt", "log2"]
MODELS = ["logistic_regression", "random_forest"]


def candidate_features(columns: list[str]) -> list[str]:
    """Columns that may serve as model features: numbers that are known once the block is made."""
    return [c for c in columns if c in MODEL_INPUTS]


def direction_labels(engineered: DataFrame) -> DataFrame:
    """Engineered rows with `label`: 1 when the next row used strictly more gas, else 0.

    The last row and rows where either gas value is missing are dropped.
    """
    known = (F.col("target_next_block_number").isNotNull() & F.col("gas_used").isNotNull()
             & F.col("target_next_gas_used").isNotNull())
    return (engineered.where(known)
            .withColumn(LABEL, (F.col("target_next_gas_used") > F.col("gas_used")).cast("int")))


def _numeric(c: str) -> F.Column:
    v = F.col(c).try_cast("double")
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def feature_coverage(labelled: DataFrame, candidates: list[str],
                     min_share: float = MIN_NUMERIC_SHARE) -> DataFrame:
    """Share of numeric values per candidate over labelled rows, and whether it is kept."""
    row = labelled.agg(F.count(F.lit(1)).alias("_n"), *[F.count(_numeric(c)).alias(c) for c in candidates])
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"),
                                 F.col(c).alias("numeric")) for i, c in enumerate(candidates)])
    long = row.select("_n", F.explode(entries).alias("e")).select("e.*", "_n")
    share = F.when(F.col("_n") > 0, F.col("numeric") / F.col("_n")).otherwise(F.lit(0.0))
    return long.select("position", "feature", share.alias("numeric_share"),
                       (share >= min_share).alias("kept"))


def kept_features(coverage: DataFrame) -> list[str]:
    """Names of kept features in column order; a small list collected from the coverage table."""
    rows = coverage.where("kept").orderBy("position").select("feature").collect()
    return [r["feature"] for r in rows]


def complete_cases(labelled: DataFrame, features: list[str]) -> DataFrame:
    """Labelled rows with every feature present, plus the assembled `features` vector.

    The values are gathered into one array and tested with one predicate, so the
    optimizer sees a single filter instead of one null test per feature (per-column
    filters over dozens of derived columns make constraint inference blow up).
    """
    return feature_vectors(labelled, features, ["block_number", LABEL])


def feature_vectors(rows: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """`keep` columns and the `features` vector of the rows that have every feature."""
    values = F.array(*[_numeric(c) for c in features])
    with_values = rows.select(*keep, values.alias("_values"))
    complete = with_values.where(F.forall("_values", lambda v: v.isNotNull()))
    return complete.select(*keep, array_to_vector("_values").alias("features"))


def _split_key() -> F.Column:
    """Non-negative hash of the seed and block number; a fixed function of the block alone."""
    return F.xxhash64(F.lit(SPLIT_SEED), F.col("block_number")).bitwiseAND(F.lit(0x3FFFFFFFFFFFFFFF))


def stratified_split(rows: DataFrame) -> DataFrame:
    """Adds `split` (train, validation, test) with exact per-label counts, and a CV `fold`.

    Within each label of m rows, blocks are ranked by a seeded hash of the block
    number: the first round(0.2 m) are test, the next round(0.2 (m - test))
    validation, the rest train. Train rows get fold = rank mod 5, so folds are
    stratified too.
    """
    keyed = rows.withColumn("_h", _split_key())
    ranked = with_row_position(keyed, "_h", group=LABEL, name="_rank", tiebreak="block_number")
    sizes = rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_m"))
    test_n = F.round(F.col("_m") * TEST_SHARE)
    val_n = F.round((F.col("_m") - test_n) * VALIDATION_SHARE)
    # One row per label: broadcast to the ranked rows.
    joined = ranked.join(F.broadcast(sizes), LABEL)
    split = (F.when(F.col("_rank") < test_n, F.lit("test"))
             .when(F.col("_rank") < test_n + val_n, F.lit("validation"))
             .otherwise(F.lit("train")))
    return (joined.withColumn("split", split)
            .withColumn("fold", (F.col("_rank") % FOLDS).cast("int"))
            .drop("_h", "_rank", "_m"))


def chronological_split(rows: DataFrame) -> DataFrame:
    """Adds `split` by time: the oldest 60% train, the next 20% validation, the newest 20% test."""
    positioned = with_row_position(rows, "block_number", name="_i")
    n = rows.select(F.count(F.lit(1))).scalar()
    split = (F.when(F.col("_i") < F.floor(n * 0.6), F.lit("train"))
             .when(F.col("_i") < F.floor(n * 0.8), F.lit("validation"))
             .otherwise(F.lit("test")))
    return (positioned.withColumn("split", split)
            .withColumn("fold", (F.col("_i") % FOLDS).cast("int")).drop("_i"))


def population_scaler(train: DataFrame) -> PipelineModel:
    """Z-scores with the training mean and population deviation.

    `StandardScaler` divides by the sample deviation; multiplying by
    sqrt(n / (n - 1)) turns that into the population deviation.
    """
    scaler = StandardScaler(inputCol="features", outputCol="_sample_scaled", withMean=True, withStd=True)
    model = Pipeline(stages=[scaler]).fit(train)
    n = train.count()
    width = len(train.select("features").first()["features"])
    factor = (n / (n - 1)) ** 0.5 if n > 1 else 1.0
    product = ElementwiseProduct(scalingVec=Vectors.dense([factor] * width), inputCol="_sample_scaled",
                                 outputCol="scaled")
    return PipelineModel(stages=[*model.stages, product])


def standardize_features(splits: DataFrame) -> DataFrame:
    """Every row's features scaled with the training split's statistics."""
    scaler = population_scaler(splits.where(F.col("split") == "train"))
    return scaler.transform(splits).drop("_sample_scaled")


def search_logistic(train: DataFrame, c_values: list[float] = LOGISTIC_C, max_iters: list[int] = LOGISTIC_MAX_ITER
                    ) -> tuple[LogisticRegressionModel, DataFrame]:
    """Stratified search over inverse L2 strengths and iteration caps.

    `train` has scaled features. Returns the best setting fitted on all of it, and every setting's mean
    and deviation of fold AUC, best first. The fits of the search settle before any of the usual caps,
    so settings that differ in their cap alone share their fits.
    """
    found = {row["strength"]: row for row in fold_aucs(train, c_values, FOLDS, min(max_iters)).collect()}
    settings = sorted(((json.dumps({"C": c, "maxIter": cap}), found[c]["mean_auc"], found[c]["std_auc"])
                       for c in c_values for cap in max_iters), key=lambda setting: -setting[1])
    best = json.loads(settings[0][0])
    model = LogisticRegression(featuresCol="scaled", labelCol=LABEL, elasticNetParam=0.0, standardization=False,
                               maxIter=best["maxIter"], regParam=1.0 / (best["C"] * max(train.count(), 1))).fit(train)
    return model, tuning_table(train, settings)


def search_forest(train: DataFrame, trees: list[int] = FOREST_TREES, depths: list[int] = FOREST_DEPTH,
                  min_leaf: list[int] = FOREST_MIN_LEAF, subsets: list[str] = FOREST_FEATURES
                  ) -> tuple[ForestModel, DataFrame]:
    """The best forest of all settings, fitted on all of `train`, and each setting's fold AUC, best first."""
    settings = [tuple(row) for row in search_forests(train, trees, depths, min_leaf, subsets).collect()]
    return fit_forest(train, settings[0][0]), tuning_table(train, settings)


def tuning_table(train: DataFrame, settings: list[tuple[str, float, float]]) -> DataFrame:
    """One row per setting searched, best first; there are as many as the grid has."""
    rows = [(i, *setting) for i, setting in enumerate(settings)]
    return train.sparkSession.createDataFrame(
        rows, "setting int, params string, mean_auc double, std_auc double").orderBy(F.col("mean_auc").desc(), "setting")


def score(model, rows: DataFrame, name: str) -> DataFrame:
    """Scored rows: model, split, block_number, actual, predicted class and class-1 probability."""
    out = model.transform(rows)
    return out.select(F.lit(name).alias("model"), "split", "block_number", F.col(LABEL).alias("actual"),
                      F.col("prediction").cast("int").alias("predicted"),
                      vector_to_array("probability")[1].alias("probability"))


def missing_feature_audit(engineered: DataFrame, features: list[str]) -> DataFrame:
    """Per block: the model features it lacks; a block lacking any is set aside unscored."""
    missing = F.array_compact(F.array(*[F.when(_numeric(c).isNull(), F.lit(c)) for c in features]))
    return engineered.select("block_number", missing.alias("missing_features")).withColumn(
        "scorable", F.size("missing_features") == 0)


def leakage_columns(features: list[str]) -> list[str]:
    return [c for c in features if c in TARGET_COLUMNS]


def save_bundle(path: str, models: dict[str, PipelineModel | ForestModel], features: list[str], spark,
                trained_from: str | None = None, tuning: DataFrame | None = None,
                target: str = "1 if the next block uses more gas than this one, else 0") -> None:
    """Saves each fitted pipeline and a record of what the models use, predict and were trained from.

    `tuning` (one row per setting searched) is stored beside them when given.
    """
    bad = leakage_columns(features)
    if bad:
        raise ValueError(f"feature list uses target columns: {bad}")
    for name, model in models.items():
        save_model(model, f"{path}/{name}", spark)
    record = {"features": features, "models": sorted(models), "trained_from": trained_from,
              "target": target}
    meta = spark.createDataFrame([(json.dumps(record),)], "meta string")
    meta.coalesce(1).write.mode("errorifexists").json(f"{path}/meta")
    if tuning is not None:
        tuning.write.parquet(f"{path}/tuning")


def load_bundle(path: str, spark) -> tuple[dict[str, PipelineModel | ForestModel], list[str]]:
    """Loads a bundle; rejects one whose features include target columns."""
    meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
    features = meta["features"]
    bad = leakage_columns(features)
    if bad:
        raise ValueError(f"bundle uses target columns as features: {bad}")
    return {name: load_model(name, f"{path}/{name}", spark) for name in meta["models"]}, features


def save_model(model: PipelineModel | ForestModel, path: str, spark) -> None:
    if isinstance(model, ForestModel):
        model.save(spark, path)
    else:
        model.write().save(path)


def load_model(name: str, path: str, spark) -> PipelineModel | ForestModel:
    """A saved model, by the name that all jobs give its kind."""
    return ForestModel.load(spark, path) if name == "random_forest" else PipelineModel.load(path)


def fit_scoring_pipeline(scaler: PipelineModel, best) -> PipelineModel:
    """Scaler and tuned model as one pipeline that maps `features` to predictions."""
    return PipelineModel(stages=[*scaler.stages, best])


def direction_calls(model: PipelineModel | ForestModel, vectors: DataFrame, name: str, keep: list[str]) -> DataFrame:
    """Per row: `higher` when the class-1 probability is at least 0.5, else `lower`, with confidence."""
    p = vector_to_array("probability")[1]
    scored = model.transform(vectors).select(*keep, p.alias("_p"))
    return scored.select(
        F.lit(name).alias("model"), *keep,
        F.when(F.col("_p") >= 0.5, F.lit("higher")).otherwise(F.lit("lower")).alias("direction"),
        F.greatest(F.col("_p"), 1 - F.col("_p")).alias("confidence"),
        F.col("_p").alias("probability_higher"))
