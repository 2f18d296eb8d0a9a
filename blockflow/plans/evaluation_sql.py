"""DuckDB SQL stating what the evaluation jobs over held scores return.

Tests compare these with the Spark jobs over the same stored tables; the jobs
never use them.
"""

_COUNTS = """
  SELECT model, split,
    count(*) AS n,
    sum(CASE WHEN (probability > 0.5) = (actual = 1) THEN 1 ELSE 0 END) AS correct,
    sum(CASE WHEN probability > 0.5 AND actual = 1 THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN probability > 0.5 AND actual <> 1 THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN probability <= 0.5 AND actual = 1 THEN 1 ELSE 0 END) AS fn
  FROM block_scores GROUP BY model, split
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({_COUNTS}), m AS (
  SELECT model, split,
    CAST(correct AS DOUBLE) / n AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall
  FROM c
)
SELECT model, split, accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

# Mann-Whitney form: for each positive, negatives scored lower plus half the tied ones.
ROC_AUC_SQL = """
WITH per_score AS (
  SELECT model, split, probability,
    sum(CASE WHEN actual = 1 THEN 1 ELSE 0 END) AS pos,
    sum(CASE WHEN actual = 1 THEN 0 ELSE 1 END) AS neg
  FROM block_scores GROUP BY model, split, probability
), running AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, split ORDER BY probability
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_score
)
SELECT model, split,
  CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
       ELSE CAST(sum(pos * neg_below + 0.5 * pos * neg) AS DOUBLE) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM running GROUP BY model, split
"""

CONFUSION_MATRIX_SQL = """
WITH models AS (SELECT DISTINCT model FROM block_scores WHERE split = 'test'),
cells AS (
  SELECT m.model, a.actual, p.predicted FROM models m,
    (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
),
counted AS (
  SELECT model, actual, CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS predicted, count(*) AS n
  FROM block_scores WHERE split = 'test' GROUP BY ALL
)
SELECT c.model, CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM cells c LEFT JOIN counted k USING (model, actual, predicted)
"""

_LONG = f"""
  WITH cm AS ({CLASSIFICATION_METRICS_SQL}), auc AS ({ROC_AUC_SQL})
  SELECT model, split, 'accuracy' AS metric, accuracy AS value FROM cm
  UNION ALL SELECT model, split, 'precision', precision FROM cm
  UNION ALL SELECT model, split, 'recall', recall FROM cm
  UNION ALL SELECT model, split, 'f1', f1 FROM cm
  UNION ALL SELECT model, split, 'roc_auc', auc FROM auc
"""

METRICS_LONG_TABLE_SQL = f"""
SELECT model, split, metric,
  CAST(sign(value) * floor(abs(value) * 10000 + 0.5) / 10000 AS DOUBLE) AS value
FROM ({_LONG}) l WHERE split IN ('train', 'test')
"""

MODEL_COMPARISON_SQL = f"""
WITH l AS ({_LONG}), keys AS (SELECT DISTINCT model, metric FROM l WHERE split IN ('train', 'test'))
SELECT k.model, k.metric, t.value AS test, r.value AS train, r.value - t.value AS gap
FROM keys k
LEFT JOIN l t ON t.model = k.model AND t.metric = k.metric AND t.split = 'test'
LEFT JOIN l r ON r.model = k.model AND r.metric = k.metric AND r.split = 'train'
"""

TRAINING_DATA_SUMMARY_SQL = """
SELECT split, count(*) AS rows, CAST(sum(CASE WHEN actual = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       CAST(sum(CASE WHEN actual = 1 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS positive_share
FROM (SELECT DISTINCT split, block_number, actual FROM block_scores) d
GROUP BY split
"""

PREDICT_DIRECTION_SQL = """
SELECT model, block_number,
  CASE WHEN probability >= 0.5 THEN 'higher' ELSE 'lower' END AS direction,
  CASE WHEN probability >= 0.5 THEN probability ELSE 1 - probability END AS confidence,
  probability AS probability_higher
FROM block_scores
"""

MODEL_AGREEMENT_SQL = """
WITH lr AS (SELECT DISTINCT split, block_number, actual, probability >= 0.5 AS up FROM block_scores
            WHERE model = 'logistic_regression'),
     rf AS (SELECT DISTINCT split, block_number, actual, probability >= 0.5 AS up FROM block_scores
            WHERE model = 'random_forest')
SELECT lr.split, count(*) AS blocks,
  CAST(sum(CASE WHEN lr.up = rf.up THEN 1 ELSE 0 END) AS BIGINT) AS agree,
  CAST(sum(CASE WHEN lr.up = (lr.actual = 1) AND rf.up = (rf.actual = 1) THEN 1 ELSE 0 END) AS BIGINT) AS both_right
FROM lr JOIN rf ON lr.block_number = rf.block_number AND lr.split = rf.split
GROUP BY lr.split
"""

WRITE_PREDICTIONS_SQL = """
SELECT DISTINCT model, block_number, actual, CAST(CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS INTEGER)
       AS predicted, probability
FROM block_scores WHERE split = 'test'
"""
