"""DuckDB SQL for the classifier and run comparisons."""

BINARY_METRICS = """
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / greatest(tp + fp, 1) AS pos_precision,
       tp / greatest(tp + fn, 1) AS pos_recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS pos_f1
FROM (
    SELECT model_name, count(*) FILTER (label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (label < prediction) AS fp, count(*) FILTER (label > prediction) AS fn,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn
    FROM score_log WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY model_name
)
"""

PER_CLASS_REPORT = """
WITH counts AS (
    SELECT model_name, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (label = class AND prediction = class) AS correct
    FROM (SELECT *, unnest([0, 1]) AS class FROM score_log)
    WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL
),
classes AS (
    SELECT *, correct / greatest(predicted, 1) AS p, correct / greatest(support, 1) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM counts
)
SELECT model_name, class::VARCHAR AS report_line, p AS class_precision, r AS class_recall, f AS class_f1, support
FROM classes
UNION ALL
SELECT model_name, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
       sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

VALID_SCORES = "SELECT * FROM score_log WHERE label IS NOT NULL AND NOT isnan(score)"

ROC_CURVE_POINTS = f"""
SELECT DISTINCT model_name, score AS threshold, (sum(label) OVER down)::BIGINT AS tp,
       (sum(1 - label) OVER down)::BIGINT AS fp,
       tp / nullif(sum(label) OVER model, 0) AS tpr, fp / nullif(sum(1 - label) OVER model, 0) AS fpr
FROM ({VALID_SCORES})
WINDOW model AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY score DESC)
"""

ROC_AUC_BY_MODEL = f"""
SELECT model_name, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
       (sum(label * midrank) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc
FROM (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS midrank
    FROM ({VALID_SCORES})
)
GROUP BY model_name
"""

FINISHED_RUNS = """
SELECT run_id, experiment, started_at, run_name, coalesce(nullif(classifier, ''), run_name) AS classifier,
       if(isnan(test_f1), NULL, test_f1) AS test_f1,
       if(isnan(test_roc_auc), NULL, test_roc_auc) AS test_roc_auc,
       if(isnan(accuracy_real), NULL, accuracy_real) AS accuracy_real,
       if(isnan(holdout_f1), NULL, holdout_f1) AS holdout_f1
FROM model_runs WHERE status = 'FINISHED'
"""

RUN_LEADERBOARD = f"""
SELECT run_id, experiment,
       row_number() OVER (PARTITION BY experiment ORDER BY test_f1 DESC NULLS LAST, started_at DESC, run_id)
           AS place,
       run_name, classifier, test_f1, test_roc_auc, accuracy_real, holdout_f1
FROM ({FINISHED_RUNS})
"""

BEST_RUN_PER_EXPERIMENT = f"""
WITH finished AS ({FINISHED_RUNS}),
chosen AS (
    SELECT experiment, CASE WHEN count(test_f1) > 0 THEN 'test_f1'
                            WHEN count(test_roc_auc) > 0 THEN 'test_roc_auc' ELSE 'accuracy_real' END AS metric
    FROM finished GROUP BY experiment
)
SELECT experiment, run_id, classifier, metric, metric_value
FROM (FROM finished UNPIVOT (metric_value FOR metric IN (test_f1, test_roc_auc, accuracy_real)))
JOIN chosen USING (experiment, metric)
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY metric_value DESC, started_at DESC, run_id) = 1
"""
