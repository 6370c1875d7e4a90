"""DuckDB reference SQL for the exact (non-approximate) ``evaluation`` queries."""

from journeykit.queries.common_sql import ratio

_CURVE_POINTS = """
scores AS (
    SELECT split_name, user_id, y_true, unnest(['logistic', 'forest', 'boosted']) AS model,
           unnest([prob_logistic, prob_forest, prob_boosted]) AS score
    FROM scored_users
),
cases AS (SELECT * FROM scores WHERE y_true IN (0, 1) AND score BETWEEN 0 AND 1),
counts AS (
    SELECT split_name, model, score AS threshold,
           count(*) FILTER (y_true = 1) AS pos, count(*) FILTER (y_true = 0) AS neg
    FROM cases GROUP BY ALL
    UNION ALL
    SELECT DISTINCT split_name, model, NULL, 0, 0 FROM cases
),
points AS (
    SELECT split_name, model, row_number() OVER down - 1 AS point_no, threshold,
           (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
           sum(pos) OVER whole AS p, sum(neg) OVER whole AS n
    FROM counts
    WINDOW whole AS (PARTITION BY split_name, model),
           down AS (PARTITION BY split_name, model ORDER BY threshold DESC NULLS FIRST)
),
youden AS (
    SELECT * FROM points
    QUALIFY row_number() OVER (PARTITION BY split_name, model ORDER BY tp * n - fp * p DESC, point_no) = 1
)"""

ROC_CURVE = f"""
WITH {_CURVE_POINTS} SELECT * EXCLUDE (p, n), tp / nullif(p, 0) AS tpr, fp / nullif(n, 0) AS fpr FROM points"""

PR_CURVE = f"""
WITH {_CURVE_POINTS}
SELECT split_name, model, point_no, threshold, if(point_no = 0, 1, tp / (tp + fp)) AS precision,
       if(point_no = 0, 0, tp / nullif(p, 0)) AS recall
FROM points"""

CURVE_AREAS = f"""
WITH {_CURVE_POINTS},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY split_name, model ORDER BY score)
              + (count(*) OVER (PARTITION BY split_name, model, score) - 1) / 2 AS mid_rank
    FROM cases
),
rank_sums AS (
    SELECT split_name, model, count(*) AS n_cases, count(*) FILTER (y_true = 1) AS n_positive,
           (sum(mid_rank * y_true) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * (n_cases - n_positive), 0) AS roc_auc
    FROM ranked GROUP BY split_name, model
),
trapezoids AS (
    SELECT split_name, model, (recall - lag(recall) OVER w) * (precision + lag(precision) OVER w) / 2 AS area
    FROM ({PR_CURVE}) WINDOW w AS (PARTITION BY split_name, model ORDER BY point_no)
)
SELECT * FROM rank_sums
JOIN (SELECT split_name, model, sum(area) AS pr_auc FROM trapezoids GROUP BY ALL) USING (split_name, model)"""

THRESHOLD_METRICS = f"""
WITH {_CURVE_POINTS},
cells AS (
    SELECT split_name, model, threshold_pct,
           count(*) FILTER (y_true = 1 AND score >= threshold_pct / 100) AS tp,
           count(*) FILTER (y_true = 0 AND score >= threshold_pct / 100) AS fp,
           count(*) FILTER (y_true = 1 AND score < threshold_pct / 100) AS fn,
           count(*) FILTER (y_true = 0 AND score < threshold_pct / 100) AS tn
    FROM (SELECT *, unnest(range(5, 96))::INT AS threshold_pct FROM cases) GROUP BY ALL
)
SELECT *, {ratio("tp", "tp + fp")} AS precision, {ratio("tp", "tp + fn")} AS recall,
       {ratio("2 * tp", "2 * tp + fp + fn")} AS f1,
       {ratio("tp * tn - fp * fn", "sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn))")} AS mcc
FROM cells"""

YOUDEN_THRESHOLD = f"""
WITH {_CURVE_POINTS}
SELECT split_name, model, threshold, {ratio("tp", "p")} - {ratio("fp", "n")} AS youden_j,
       {ratio("2 * tp", "tp + fp + p")} AS f1_youden
FROM youden"""

PRECISION_AT_TOP = f"""
WITH {_CURVE_POINTS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY split_name, model ORDER BY score DESC, user_id, y_true)
              <= ceil(count(*) OVER (PARTITION BY split_name, model) / 10) AS is_top
    FROM cases
)
SELECT split_name, model, count(*) AS n_cases, count(*) FILTER (is_top) AS n_top,
       avg(y_true) FILTER (is_top) AS precision_top10, avg(y_true) AS prevalence,
       precision_top10 / nullif(prevalence, 0) AS lift
FROM ranked GROUP BY split_name, model"""

CONFUSION_MATRIX = f"""
WITH {_CURVE_POINTS},
cells AS (
    SELECT split_name, model, unnest([0, 0, 1, 1]) AS y_true, unnest([0, 1, 0, 1]) AS y_pred,
           unnest([n - fp, fp, p - tp, tp])::BIGINT AS n_cases
    FROM youden
)
SELECT *, {ratio("n_cases", "sum(n_cases) OVER (PARTITION BY split_name, model, y_true)")} AS share_of_actual
FROM cells"""

MODEL_COMPARISON = f"""
SELECT split_name, model, roc_auc, pr_auc, f1, mcc, precision_top10,
       pr_auc IS NOT NULL AND row_number() OVER (
           PARTITION BY split_name
           ORDER BY round(pr_auc, 12) DESC NULLS LAST, list_position(['logistic', 'forest', 'boosted'], model)
       ) = 1 AS is_best
FROM ({CURVE_AREAS})
JOIN ({THRESHOLD_METRICS}) USING (split_name, model)
JOIN ({PRECISION_AT_TOP}) USING (split_name, model)
WHERE threshold_pct = 50"""

SCORE_CALIBRATION = f"""
WITH {_CURVE_POINTS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY split_name, model ORDER BY score DESC, user_id, y_true) AS r,
           count(*) OVER (PARTITION BY split_name, model) AS n
    FROM cases
)
SELECT split_name, model, (10 * (r - 1) // n + 1)::INT AS decile, count(*) AS n_cases,
       count(*) FILTER (y_true = 1) AS n_positive, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS mean_score, avg(y_true) AS purchase_rate
FROM ranked GROUP BY ALL"""

MODEL_DIFFERENCE_TEST = """
WITH pairs AS (
    SELECT split_name, y_true, unnest(['logistic', 'logistic', 'forest']) AS model_a,
           unnest(['forest', 'boosted', 'boosted']) AS model_b,
           unnest([prob_logistic, prob_logistic, prob_forest]) AS a,
           unnest([prob_forest, prob_boosted, prob_boosted]) AS b
    FROM scored_users
),
ranked AS (
    SELECT *, count(*) OVER pair - count(*) OVER class AS n_others,
           (rank() OVER (pair ORDER BY a) + count(*) OVER (pair ORDER BY a)
            - rank() OVER (class ORDER BY a) - count(*) OVER (class ORDER BY a)) / 2 AS others_below_a,
           (rank() OVER (pair ORDER BY b) + count(*) OVER (pair ORDER BY b)
            - rank() OVER (class ORDER BY b) - count(*) OVER (class ORDER BY b)) / 2 AS others_below_b
    FROM pairs WHERE y_true IN (0, 1) AND a BETWEEN 0 AND 1 AND b BETWEEN 0 AND 1
    WINDOW pair AS (PARTITION BY split_name, model_a, model_b),
           class AS (PARTITION BY split_name, model_a, model_b, y_true)
),
placed AS (SELECT *, (others_below_a - others_below_b) / nullif(n_others, 0) AS gap FROM ranked)
SELECT split_name, model_a, model_b,
       count(*) FILTER (y_true = 1) AS n_positive, count(*) FILTER (y_true = 0) AS n_negative,
       sum(y_true * others_below_a) / nullif(n_positive * n_negative, 0) AS auc_a,
       sum(y_true * others_below_b) / nullif(n_positive * n_negative, 0) AS auc_b, auc_a - auc_b AS auc_diff,
       sqrt(var_samp(gap) FILTER (y_true = 1) / n_positive + var_samp(gap) FILTER (y_true = 0) / n_negative)
           AS std_error,
       abs(auc_diff) > 1.96 * std_error AS significant
FROM placed GROUP BY split_name, model_a, model_b"""
