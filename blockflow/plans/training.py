"""Model training and scoring jobs over the block history, each a function of (spark, data_dir).

Each model is searched over its whole grid and fitted once per application and input; every
job that scores blocks loads the stored models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.operators import evaluation as E
from blockflow.operators import forecast
from blockflow.operators import training as M
from blockflow.plans.features import engineered
from blockflow.session import shared_dir, shared_folder, shared_stage, stage_table
from blockflow.sources.tables import input_signature, table_path


def labelled_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.direction_labels(engineered(spark, data_dir))


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["gas_used", "target_next_gas_used", "target_next_block_number"]
    return M.direction_labels(engineered(spark, data_dir, cols)).select("block_number", "label")


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = labelled_blocks(spark, data_dir)
    return M.feature_coverage(labelled, M.candidate_features(labelled.columns))


def prepared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Complete labelled rows with features, split and fold, stored once; and the feature names.

    Both stored tables are shared by the training jobs of one application over the
    same unchanged raw table.
    """
    signature = input_signature(spark, table_path(data_dir, "raw_blocks"))
    labelled = shared_stage(spark, "labelled-blocks", signature, lambda: labelled_blocks(spark, data_dir))
    features = M.kept_features(M.feature_coverage(labelled, M.candidate_features(labelled.columns)))
    rows = shared_stage(spark, "training-rows", signature,
                        lambda: M.stratified_split(M.complete_cases(labelled, features)))
    return rows, features


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = prepared(spark, data_dir)
    return rows.select("block_number", "label", "features")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stratified_split(direction_label(spark, data_dir)).select("block_number", "label", "split")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.chronological_split(direction_label(spark, data_dir)).select("block_number", "label", "split")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = prepared(spark, data_dir)
    scaled = M.standardize_features(rows)
    from pyspark.ml.functions import vector_to_array
    return scaled.select("block_number", "split", vector_to_array("scaled").alias("scaled_features"))


def _tuned(spark: SparkSession, data_dir: str, which: str) -> str:
    """Folder with one tuned model (`model`) and the settings searched (`tuning`)."""
    rows, _ = prepared(spark, data_dir)

    def search(path: str) -> None:
        train = rows.where(F.col("split") == "train")
        if which == "logistic_regression":
            scaler = M.population_scaler(train)
            best, results = M.search_logistic(scaler.transform(train))
            best = M.fit_scoring_pipeline(scaler, best)
        else:
            best, results = M.search_forest(train)
        M.save_model(best, f"{path}/model", spark)
        results.withColumn("model", F.lit(which)).write.parquet(f"{path}/tuning")

    return shared_folder(spark, f"tuned-{which}", input_signature(spark, table_path(data_dir, "raw_blocks")), search)


def _search_results(spark: SparkSession, data_dir: str, which: str) -> DataFrame:
    return spark.read.parquet(f"{_tuned(spark, data_dir, which)}/tuning").orderBy(F.col("mean_auc").desc(), "setting")


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold AUCs of all 12 logistic-regression settings, best first."""
    return _search_results(spark, data_dir, "logistic_regression")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold AUCs of all 72 random-forest settings, best first."""
    return _search_results(spark, data_dir, "random_forest")


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold AUCs of every setting of both models."""
    return train_logistic_regression(spark, data_dir).unionByName(train_random_forest(spark, data_dir))


def train_models(spark: SparkSession, data_dir: str):
    """Both tuned models, the prepared rows and the feature names."""
    rows, features = prepared(spark, data_dir)
    models = {name: M.load_model(name, f"{_tuned(spark, data_dir, name)}/model", spark) for name in M.MODELS}
    return models, rows, features


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and probability of every block with all features, by both models.

    Blocks whose successor is unknown, such as the newest, are scored too; their `actual` and `split`
    are null.
    """
    pipelines, rows, features = train_models(spark, data_dir)
    complete = M.feature_vectors(engineered(spark, data_dir), features, ["block_number"])
    blocks = complete.join(rows.select("block_number", M.LABEL, "split"), "block_number", "left")
    scored = [M.score(p, blocks, name) for name, p in pipelines.items()]
    return scored[0].unionByName(scored[1])


def train_direction_classifiers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Tunes both models, saves the bundle to `output` and returns every metric on every split."""
    pipelines, rows, features = train_models(spark, data_dir)
    M.save_bundle(output or shared_dir(spark, "model-bundle"), pipelines, features, spark,
                  trained_from=table_path(data_dir, "raw_blocks"),
                  tuning=grid_search_cv(spark, data_dir))
    scored = [M.score(p, rows, name) for name, p in pipelines.items()]
    return E.metric_values(scored[0].unionByName(scored[1]))


def train_congestion_forecast(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Trains both models to forecast a highly congested next block and returns their quality per split.

    `output` gets the models with their feature order, all settings tried (`tuning`) and the scores of the
    newest blocks (`test_scores`).
    """
    output = output or shared_dir(spark, "congestion-forecast")
    blocks = engineered(spark, data_dir)
    features = M.kept_features(M.feature_coverage(blocks, M.candidate_features(blocks.columns)))
    rows = stage_table(forecast.congestion_rows(blocks, features), "forecast-rows")
    models, tuning = forecast.fit_congestion_models(rows, features)
    M.save_bundle(output, models, features, spark, trained_from=table_path(data_dir, "raw_blocks"), tuning=tuning,
                  target="1 if the next block is highly congested, else 0")
    first, second = (M.score(model, rows, name) for name, model in models.items())
    scores = stage_table(first.unionByName(second), "forecast-scores")
    scores.where(F.col("split") == "test").select("model", "block_number", "actual", "probability").write.parquet(
        f"{output}/test_scores")
    return forecast.forecast_quality(scores)


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves and reloads the bundle; reloaded models must give the same probabilities."""
    pipelines, rows, features = train_models(spark, data_dir)
    path = shared_dir(spark, "model-bundle")
    M.save_bundle(path, pipelines, features, spark, trained_from=table_path(data_dir, "raw_blocks"))
    loaded, loaded_features = M.load_bundle(path, spark)
    out = []
    for name in pipelines:
        before = M.score(pipelines[name], rows, name).select("block_number", F.col("probability").alias("p0"))
        after = M.score(loaded[name], rows, name).select("block_number", F.col("probability").alias("p1"))
        out.append(before.join(after, "block_number").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.abs(F.col("p0") - F.col("p1")) > 1e-12).alias("changed"))
            .withColumn("model", F.lit(name)))
    result = out[0].unionByName(out[1])
    return result.select("model", "rows", "changed",
                         F.lit(loaded_features == features).alias("same_features"),
                         F.lit(len(features)).alias("features"))


def missing_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = labelled_blocks(spark, data_dir)
    features = M.kept_features(M.feature_coverage(labelled, M.candidate_features(labelled.columns)))
    return M.missing_feature_audit(engineered(spark, data_dir), features)


def direction_models(spark: SparkSession, data_dir: str, bundle: str | None = None):
    """Both models and their features: those saved in `bundle`, else those tuned on the stored history."""
    if bundle:
        return M.load_bundle(bundle, spark)
    pipelines, _, features = train_models(spark, data_dir)
    return pipelines, features
