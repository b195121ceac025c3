"""DuckDB reference queries for the model evaluation jobs."""

from matchlens.plans.shared_sql import COMMON_CTES, risk_tier_sql

_EVALUATION_CTES = f"""{COMMON_CTES},
scores AS (SELECT * FROM scored_population WHERE boosted_probability IS NOT NULL),
judged AS (
    SELECT model, banned, if(model = 'boosted', boosted_probability, forest_probability) AS p
    FROM models LEFT JOIN scores ON true)
"""

SCORE_POPULATION = f"{_EVALUATION_CTES} SELECT row_id, playerId, banned, boosted_probability, forest_probability FROM scores"

CONFUSION_MATRIX = f"""{_EVALUATION_CTES}
SELECT model, c.banned, predicted, count(*) FILTER (j.banned = c.banned AND (p > 0.5)::int = predicted) AS row_count
FROM judged j, classes c, classes AS guesses(predicted) GROUP BY 1, 2, 3"""

CLASSIFICATION_METRICS = f"""{_EVALUATION_CTES}
SELECT model, count(p) AS scored_rows,
       coalesce(avg(((p > 0.5)::int = banned)::int), 0) AS accuracy,
       coalesce(avg(((p > 0.5)::int <> banned)::int), 0) AS error_rate,
       coalesce(avg(banned) FILTER (p > 0.5), 0) AS precision,
       coalesce(avg((p > 0.5)::int) FILTER (banned = 1), 0) AS recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM judged GROUP BY model"""

ROC_CURVE = f"""{_EVALUATION_CTES},
points AS (
    SELECT DISTINCT model, dense_rank() OVER descending AS point_no, p AS threshold,
           (sum(banned) OVER descending)::bigint AS tp, (sum(1 - banned) OVER descending)::bigint AS fp
    FROM judged WHERE p IS NOT NULL WINDOW descending AS (PARTITION BY model ORDER BY p DESC)
    UNION ALL SELECT model, 0, NULL, 0, 0 FROM models)
SELECT *, tp / nullif(max(tp) OVER own, 0) AS tpr, fp / nullif(max(fp) OVER own, 0) AS fpr
FROM points WINDOW own AS (PARTITION BY model)"""

ROC_AUC = f"""{_EVALUATION_CTES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY p) + (count(*) OVER (PARTITION BY model, p) - 1) / 2 AS place
    FROM judged)
SELECT model, count(*) FILTER (banned = 1) AS banned_rows, count(*) FILTER (banned = 0) AS normal_rows,
       (avg(place) FILTER (banned = 1) - (banned_rows + 1) / 2) / nullif(normal_rows, 0) AS roc_auc
FROM ranked GROUP BY model"""

LOG_LOSS = f"""{_EVALUATION_CTES}
SELECT model, count(p) AS scored_rows,
       avg(-ln(greatest(if(banned = 1, p, 1 - p), 1e-15))) FILTER (p IS NOT NULL) AS log_loss
FROM judged GROUP BY model"""

TIER_AGREEMENT = f"""{_EVALUATION_CTES}
SELECT b.tier AS boosted_tier, f.tier AS forest_tier, count(banned) AS row_count,
       count(*) FILTER (banned = 1) AS banned_rows, avg(banned) AS banned_share
FROM tiers b CROSS JOIN tiers f
LEFT JOIN scores ON {risk_tier_sql("boosted_probability")} = b.tier AND {risk_tier_sql("forest_probability")} = f.tier
GROUP BY ALL"""
