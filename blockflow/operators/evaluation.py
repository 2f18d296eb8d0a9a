"""Evaluation of held classifier scores: metrics, exact ROC AUC, confusion counts.

Input rows are (model, split, block_number, actual, probability). Every metric is
a grouped aggregate; the AUC needs each score's count of negatives below it,
which is a prefix sum over scores computed in two bounded levels (see
`roc_auc`), so no group's scores are ever ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockflow.session import stage_table

METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]
# Probability above which the batch classifier predicts class 1 (0.5 itself gives 0).
BATCH_THRESHOLD = 0.5
# Probability from which the live service calls "higher" (0.5 itself gives higher).
LIVE_THRESHOLD = 0.5
LOGISTIC = "logistic_regression"
FOREST = "random_forest"
REPORTED_SPLITS = ["train", "test"]


def predicted_class(probability: Column) -> Column:
    return (probability > BATCH_THRESHOLD).cast("int")


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_counts(scores: DataFrame, keys: list[str]) -> DataFrame:
    pred = predicted_class(F.col("probability"))
    return scores.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("actual") == 1) & (pred == 1)).alias("tp"),
        F.count_if((F.col("actual") == 0) & (pred == 1)).alias("fp"),
        F.count_if((F.col("actual") == 1) & (pred == 0)).alias("fn"),
        F.count_if((F.col("actual") == 0) & (pred == 0)).alias("tn"),
    )


def classification_metrics(scores: DataFrame) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 per (model, split); 0 for a zero denominator."""
    c = confusion_counts(scores, ["model", "split"])
    precision = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    staged = c.select("model", "split", _safe_ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
                      precision.alias("precision"), recall.alias("recall"))
    f1 = _safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return staged.select("model", "split", "accuracy", "precision", "recall", f1.alias("f1"))


def roc_auc(scores: DataFrame) -> DataFrame:
    """Exact ROC AUC per (model, split); tied scores earn half credit; null without both classes.

    AUC = sum over positives of (negatives scored lower + half the negatives tied)
    / (positives x negatives). Rows are first folded to (group, score) counts,
    which are stored in score order, cut into parts of about equal length. The negatives
    below a score come from two prefix sums: over the parts, and over the scores of one part.
    """
    keys = ["model", "split"]
    per_score = (scores.groupBy(*keys, F.col("probability").alias("s"))
                 .agg(F.count_if(F.col("actual") == 1).alias("pos"),
                      F.count_if(F.col("actual") != 1).alias("neg")))
    per_score = stage_table(per_score.repartitionByRange(*keys, "s").withColumn("b", F.spark_partition_id()),
                            "score-counts")
    per_bucket = per_score.groupBy(*keys, "b").agg(F.sum("neg").alias("bneg"))
    # At most one row per part and group.
    before = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("neg_before_bucket", F.coalesce(F.sum("bneg").over(before), F.lit(0)))
    inside = Window.partitionBy(*keys, "b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (per_score.join(F.broadcast(per_bucket.select(*keys, "b", "neg_before_bucket")), [*keys, "b"])
              .withColumn("neg_below", F.col("neg_before_bucket")
                          + F.coalesce(F.sum("neg").over(inside), F.lit(0))))
    credit = F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))
    totals = ranked.groupBy(*keys).agg(F.sum(credit).alias("credit"), F.sum("pos").alias("p"),
                                       F.sum("neg").alias("n"))
    return totals.select(*keys, F.when((F.col("p") > 0) & (F.col("n") > 0),
                                       F.col("credit") / (F.col("p") * F.col("n"))).alias("auc"))


def confusion_matrix(scores: DataFrame, split: str = "test") -> DataFrame:
    """Counts of actual against predicted class per model on one split, zero cells included."""
    rows = scores.where(F.col("split") == split)
    counts = (rows.groupBy("model", F.col("actual").cast("int").alias("actual"),
                           predicted_class(F.col("probability")).alias("predicted"))
              .agg(F.count(F.lit(1)).alias("count")))
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in (0, 1) for p in (0, 1)])
    grid = rows.select("model").distinct().select("model", F.explode(cells).alias("c")).select(
        "model", "c.actual", "c.predicted")
    return (grid.join(counts, ["model", "actual", "predicted"], "left")
            .select("model", "actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def metric_values(scores: DataFrame) -> DataFrame:
    """Unrounded (model, split, metric, value) for the five reported metrics."""
    m = classification_metrics(scores).join(roc_auc(scores), ["model", "split"], "left")
    entries = F.array(*[F.struct(F.lit(name).alias("metric"), F.col("auc" if name == "roc_auc" else name)
                                 .cast("double").alias("value")) for name in METRICS])
    return m.select("model", "split", F.explode(entries).alias("e")).select("model", "split", "e.metric", "e.value")


def metrics_long_table(scores: DataFrame) -> DataFrame:
    """Train and test metrics as rows, rounded half away from zero to 4 decimals."""
    values = metric_values(scores.where(F.col("split").isin(REPORTED_SPLITS)))
    return values.select("model", "split", "metric", F.round("value", 4).alias("value"))


def model_comparison(scores: DataFrame) -> DataFrame:
    """Test and train value of each metric per model, and the train-minus-test gap."""
    values = metric_values(scores.where(F.col("split").isin(REPORTED_SPLITS)))
    wide = values.groupBy("model", "metric").agg(
        F.max(F.when(F.col("split") == "test", F.col("value"))).alias("test"),
        F.max(F.when(F.col("split") == "train", F.col("value"))).alias("train"))
    return wide.select("model", "metric", "test", "train", (F.col("train") - F.col("test")).alias("gap"))


def training_data_summary(scores: DataFrame) -> DataFrame:
    """Rows, positives and positive share per split over distinct scored blocks."""
    blocks = scores.select("split", "block_number", "actual").distinct()
    return blocks.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("actual") == 1).alias("positives")
    ).select("split", "rows", "positives", (F.col("positives") / F.col("rows")).alias("positive_share"))


def test_predictions(scores: DataFrame, split: str = "test") -> DataFrame:
    """Predictions of one split with the true block key: actual, predicted class, probability."""
    return scores.where(F.col("split") == split).select(
        "model", "block_number", F.col("actual").cast("int").alias("actual"),
        predicted_class(F.col("probability")).alias("predicted"), "probability")


def direction_columns(probability: Column) -> tuple[Column, Column]:
    higher = probability >= LIVE_THRESHOLD
    direction = F.when(higher, F.lit("higher")).when(probability.isNotNull(), F.lit("lower"))
    confidence = F.when(higher, probability).otherwise(1 - probability)
    return direction, confidence


def predict_direction(scores: DataFrame) -> DataFrame:
    """Each score as a higher or lower call with the chosen side's probability."""
    direction, confidence = direction_columns(F.col("probability"))
    return scores.select("model", "block_number", direction.alias("direction"),
                         confidence.alias("confidence"), F.col("probability").alias("probability_higher"))


def model_agreement(scores: DataFrame) -> DataFrame:
    """Per split: blocks scored by both models, same calls, and calls both right."""
    direction, _ = direction_columns(F.col("probability"))
    calls = scores.select("split", "block_number", "model", "actual", direction.alias("d"))
    per_block = calls.groupBy("split", "block_number").agg(
        F.max(F.when(F.col("model") == LOGISTIC, F.col("d"))).alias("lr"),
        F.max(F.when(F.col("model") == FOREST, F.col("d"))).alias("rf"),
        F.max("actual").alias("actual"))
    both = per_block.where(F.col("lr").isNotNull() & F.col("rf").isNotNull())
    truth = F.when(F.col("actual") == 1, F.lit("higher")).otherwise(F.lit("lower"))
    return both.groupBy("split").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(F.col("lr") == F.col("rf")).alias("agree"),
        F.count_if((F.col("lr") == truth) & (F.col("rf") == truth)).alias("both_right"))


def run_results(scores: DataFrame, tuning: DataFrame) -> DataFrame:
    """One nested record: settings searched, metrics per model and split, and the per-split data summary.

    The nested lists are built from small tables (settings, models x splits x metrics,
    and splits), never from scored rows. `tuning` has one row per setting of each model.
    """
    metrics = metric_values(scores)
    per_model = (metrics.groupBy("model").agg(
        F.sort_array(F.collect_list(F.struct("split", "metric", "value"))).alias("metrics")))
    summary = training_data_summary(scores)
    models = per_model.agg(F.sort_array(F.collect_list(F.struct("model", "metrics"))).alias("models"))
    splits = summary.agg(F.sort_array(F.collect_list(F.struct("split", "rows", "positives", "positive_share")))
                         .alias("data_summary"))
    searched = tuning.agg(F.sort_array(F.collect_list(F.struct("model", "setting", "params", "mean_auc", "std_auc")))
                          .alias("tuning"))
    return models.select(searched.select("tuning").scalar().alias("tuning"), "models",
                         splits.select("data_summary").scalar().alias("data_summary"))
