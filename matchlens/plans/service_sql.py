"""DuckDB SQL for the analysis service responses. JSON response bodies are tested by parsing them."""

from matchlens.operators.charts import CHARTED_FEATURES
from matchlens.plans.ingest_sql import READ_POPULATION_FILES
from matchlens.plans.shared_sql import COMMON_CTES, unpivot_sql, risk_tier_sql

_RESOLVED = f"""{COMMON_CTES},
resolved AS (
    SELECT request_id, route, feature, r.platform, player_name,
           first(playerId ORDER BY item_pos, playerId) AS playerId, count(playerId) AS candidates
    FROM (SELECT DISTINCT * FROM lookup_requests) r
    LEFT JOIN players p ON r.platform = p.platform AND player_name = name GROUP BY ALL)
"""

RESOLVE_PLAYER_NAMES = f"{_RESOLVED} SELECT * EXCLUDE (route, feature) FROM resolved"

SUMMARY_ANSWERS = f"""{_RESOLVED}
SELECT request_id, playerId, if(match_count IS NULL, 'error', 'success') AS status,
       verdicts.* EXCLUDE (platform, playerId)
FROM resolved LEFT JOIN verdicts USING (platform, playerId) WHERE route = 'summary'"""

DETAIL_ANSWERS = f"""{_RESOLVED}
SELECT request_id, playerId, if(count(match_id) = 0, 'error', 'success') AS status,
       count(match_id) AS record_count, string_agg(match_id, ',' ORDER BY match_pos, item_pos) AS match_ids
FROM resolved LEFT JOIN history USING (platform, playerId) WHERE route = 'details' GROUP BY ALL"""

ANSWER_PERCENTILE_REQUESTS = f"""{_RESOLVED}
SELECT request_id, playerId, feature, if(percentile IS NULL, 'not_found', 'success') AS status,
       player_mean, percentile, 100 - percentile AS remainder
FROM resolved LEFT JOIN percentiles USING (platform, playerId, feature) WHERE route = 'percentile'"""

EXPORT_REQUESTED_REPORTS = f"""{_RESOLVED},
demand AS (
    SELECT platform, playerId, player_name AS name, count(*) AS requests
    FROM resolved WHERE route = 'report' GROUP BY ALL)
SELECT platform, playerId, model, name, requests, count(*) AS report_rows,
       count(*) FILTER (prediction) AS positive_rows,
       count(*) FILTER (damageDealt_anomaly OR kills_anomaly OR longestKill_anomaly) AS flagged_rows
FROM demand JOIN reports USING (platform, playerId) GROUP BY ALL"""

ANSWER_CHART_REQUESTS = f"""{_RESOLVED},
baseline AS MATERIALIZED ({READ_POPULATION_FILES}),
means AS (
    SELECT platform, playerId, feature, avg(value) AS mean
    FROM ({unpivot_sql("history", "platform, playerId", CHARTED_FEATURES)}) GROUP BY ALL),
points(platform, playerId, chart, point_no, label, x, y) AS (
    SELECT platform, playerId, model || '_tiers', list_position(['normal', 'suspect', 'certain'], tier) - 1, tier,
           NULL::double, (count(*) FILTER ({risk_tier_sql("probability")} = tier))::double
    FROM history_by_model, tiers GROUP BY platform, playerId, model, tier
    UNION ALL
    SELECT platform, playerId, model || '_trend', row_number() OVER by_time - 1, match_id, timeSurvived, probability
    FROM history_by_model
    WINDOW by_time AS (PARTITION BY platform, playerId, model ORDER BY timeSurvived, match_id, match_pos, item_pos)
    UNION ALL
    SELECT platform, playerId, 'percentiles', list_position({list(CHARTED_FEATURES)}, feature) - 1, feature, mean,
           (sum((value < mean)::int + (value <= mean)::int) + max((value = mean)::int)) * 50 / count(value)
    FROM means LEFT JOIN ({unpivot_sql("baseline", "file_id", CHARTED_FEATURES)}) USING (feature)
    GROUP BY platform, playerId, feature, mean)
SELECT request_id, coalesce(chart, 'not_found') AS chart, coalesce(point_no, 0)::int AS point_no, playerId, label, x, y
FROM resolved LEFT JOIN points USING (platform, playerId) WHERE route = 'summary'"""
