"""DuckDB SQL equivalents of the player analysis jobs."""

from matchlens.plans.shared_sql import (
    IS_ACTIVE,
    IS_ACTIVE_SQUAD,
    LEADERBOARD_KEY_SQL,
    HISTORY_KEY_SQL,
    COMMON_CTES,
    expand_template,
    unpivot_sql,
    scoring_sql,
    risk_tier_sql,
    unnest_with_position_sql,
)
from matchlens.schema import ANOMALY_FEATURES, MODELS, SERVE_FEATURES

_OUTCOMES = (
    "beyond_cap",
    "unavailable",
    "other_mode",
    "not_in_match",
    "inactive",
    "kept",
)
_BOOSTED_TIER = risk_tier_sql("boosted_probability")

PLAYER_HISTORY = f"{COMMON_CTES} SELECT * FROM history"

HISTORY_ATTRITION = f"""{COMMON_CTES},
own AS (SELECT match_id, playerId, count(*) FILTER ({IS_ACTIVE}) AS active_items FROM participants GROUP BY ALL),
outcomes AS (
    SELECT e.platform, playerId, CASE
        WHEN match_pos >= 50 THEN 'beyond_cap'
        WHEN response_id IS NULL THEN 'unavailable'
        WHEN coalesce(gameMode, '') NOT IN ('squad', 'squad-fpp') THEN 'other_mode'
        WHEN active_items IS NULL THEN 'not_in_match'
        WHEN active_items = 0 THEN 'inactive'
        ELSE 'kept' END AS outcome
    FROM list_entries e LEFT JOIN matches USING (match_id) LEFT JOIN own USING (match_id, playerId))
SELECT platform, playerId, count(outcome) AS listed, {expand_template("count(*) FILTER (outcome = '#') AS #", _OUTCOMES)}
FROM players LEFT JOIN outcomes USING (platform, playerId) GROUP BY ALL"""

PLAYER_FEATURE_MEANS = f"""{COMMON_CTES}
SELECT platform, playerId, count(*) AS match_count, {expand_template("avg(#) AS #_mean", SERVE_FEATURES)}
FROM history GROUP BY ALL"""

PLAYER_RISK_SUMMARY = f"{COMMON_CTES} SELECT * FROM verdicts"

DETAILED_PREDICTIONS = f"""{COMMON_CTES}
SELECT {HISTORY_KEY_SQL}, match_id, timeSurvived, boosted_probability, forest_probability,
       {expand_template("printf('%.2f%%', floor(#_probability * 10000 + 0.5) / 100) AS #_label", MODELS)}
FROM scored_history"""

RISK_TIER_COUNTS = f"""{COMMON_CTES}
SELECT platform, playerId, model, tier, count(*) FILTER ({risk_tier_sql("probability")} = tier) AS matches
FROM history_by_model, tiers GROUP BY platform, playerId, model, tier"""

PROBABILITY_TREND = f"""{COMMON_CTES}
SELECT platform, playerId, (row_number() OVER by_time - 1)::int AS trend_pos,
       match_id, timeSurvived, boosted_probability, forest_probability
FROM scored_history
WINDOW by_time AS (PARTITION BY platform, playerId ORDER BY timeSurvived, match_id, match_pos, item_pos)"""

EXPORT_PLAYER_REPORTS = f"{COMMON_CTES} SELECT * FROM reports"

PERCENTILE_PROFILE = f"""{COMMON_CTES} SELECT * FROM percentiles WHERE feature IN ({expand_template("'#'", SERVE_FEATURES)})"""

POPULATION_ANOMALY_FLAGS = f"""{COMMON_CTES},
limits AS (
    SELECT {expand_template("quantile_cont(value, 0.99) FILTER (feature = '#') AS #_p99", ANOMALY_FEATURES)}
    FROM population_values)
SELECT {HISTORY_KEY_SQL}, match_id, limits.*, {expand_template("coalesce(# >= #_p99, false) AS #_anomaly", ANOMALY_FEATURES)}
FROM history, limits"""

TOP_SUSPECTS = f"""{COMMON_CTES},
counts AS (
    SELECT platform, playerId, name, count(*) AS match_count,
           count(*) FILTER ({_BOOSTED_TIER} = 'certain') AS certain_matches,
           count(*) FILTER ({_BOOSTED_TIER} = 'suspect') AS suspect_matches
    FROM scored_history JOIN players USING (platform, playerId) WHERE NOT is_banned GROUP BY ALL)
SELECT platform, (row_number() OVER worst_first)::int AS suspect_rank, * EXCLUDE (platform)
FROM counts WHERE certain_matches + suspect_matches > 0
WINDOW worst_first AS (PARTITION BY platform ORDER BY certain_matches DESC, suspect_matches DESC, playerId)
QUALIFY suspect_rank <= 100"""

LEADERBOARD_SCREENING = f"""{COMMON_CTES},
shares AS (
    SELECT platform, playerId, count(*) FILTER (boosted_probability > 0.5) / count(*) AS positive
    FROM scored_history GROUP BY ALL)
SELECT {LEADERBOARD_KEY_SQL}, count(*) AS listed_players, count(is_banned) AS known_players,
       count(*) FILTER (is_banned) AS banned_players, count(positive) AS analysed_players,
       count(*) FILTER (positive > 0.5) AS flagged_players,
       count(*) FILTER (positive > 0.5 AND NOT is_banned) AS flagged_unbanned
FROM (SELECT DISTINCT {LEADERBOARD_KEY_SQL}, playerId FROM board_entries)
LEFT JOIN players USING (platform, playerId) LEFT JOIN shares USING (platform, playerId) GROUP BY ALL"""

MATCH_RISK_SUMMARY = f"""{COMMON_CTES}
SELECT match_id, platform, count(*) AS scored_rows,
       count(*) FILTER ({_BOOSTED_TIER} = 'suspect') AS suspect_rows,
       count(*) FILTER ({_BOOSTED_TIER} = 'certain') AS certain_rows,
       max(boosted_probability) AS max_probability,
       first(playerId ORDER BY boosted_probability DESC, item_pos) AS top_playerId
FROM scored_squads WHERE boosted_probability IS NOT NULL GROUP BY ALL"""

BACKTEST_VERDICTS = f"""{COMMON_CTES},
firsts AS (
    SELECT * FROM player_fetches
    QUALIFY row_number() OVER (PARTITION BY platform, playerId ORDER BY fetched_at, response_id, item_pos) = 1),
followed AS (
    SELECT platform, playerId, f.entries, bool_or(l.is_banned) AS was_banned
    FROM firsts f JOIN player_fetches l USING (platform, playerId)
    WHERE NOT f.is_banned AND l.fetched_at > f.fetched_at GROUP BY ALL),
early AS MATERIALIZED (
    SELECT e.platform, match_pos, p.* EXCLUDE (platform)
    FROM (SELECT platform, playerId, {unnest_with_position_sql("entries[:50]", "entry", "match_pos")} FROM followed) e
    JOIN participants p ON p.match_id = (entry ->> 'id') AND p.playerId = e.playerId WHERE {IS_ACTIVE_SQUAD}),
{scoring_sql("early", HISTORY_KEY_SQL)},
judged AS (
    SELECT platform, playerId, was_banned, model,
           round_even(avg(if(model = 'boosted', boosted_probability, forest_probability)) * 100, 0) / 100 AS mean
    FROM scored_early JOIN followed USING (platform, playerId), models GROUP BY ALL)
SELECT model, tier, count(playerId) AS players, count(*) FILTER (was_banned) AS later_banned,
       avg(was_banned::int) AS banned_share
FROM models CROSS JOIN tiers LEFT JOIN (SELECT *, {risk_tier_sql("mean")} AS tier FROM judged) USING (model, tier)
GROUP BY ALL"""

EXPLAIN_FLAGGED_MATCHES = f"""{COMMON_CTES},
nodes AS (SELECT * FROM model_nodes WHERE model = 'boosted'),
reached AS (
    SELECT row_id, model, tree_no, leaf_value
    FROM population_walk JOIN nodes USING (model, tree_no, node_no) WHERE feature = 'leaf'),
known AS MATERIALIZED (
    SELECT tree_no, node_no, if(feature = 'leaf', leaf_value, mean) AS own
    FROM nodes LEFT JOIN (
        SELECT tree_no, node_no, avg(leaf_value) AS mean
        FROM population_walk JOIN reached USING (row_id, model, tree_no) GROUP BY ALL) USING (tree_no, node_no)),
worths AS (
    SELECT tree_no, node_no, coalesce(own, 0) AS worth, 0::double AS credit FROM known WHERE node_no = 0
    UNION ALL
    SELECT c.tree_no, c.node_no, coalesce(own, worth), coalesce(own - worth, 0)
    FROM worths p JOIN known c ON c.tree_no = p.tree_no AND c.node_no IN (2 * p.node_no + 1, 2 * p.node_no + 2)),
credits AS (
    SELECT {HISTORY_KEY_SQL}, p.feature, sum(credit) AS credit
    FROM history_walk w JOIN worths USING (tree_no, node_no)
    JOIN nodes p ON p.model = w.model AND p.tree_no = w.tree_no AND p.node_no = (w.node_no - 1) // 2 GROUP BY ALL),
flagged AS MATERIALIZED (SELECT * FROM scored_history WHERE boosted_probability >= 0.5)
SELECT {HISTORY_KEY_SQL}, feature, match_id, boosted_probability AS probability, value AS feature_value,
       (SELECT sum(worth) FROM worths WHERE node_no = 0) AS base_value, coalesce(credit, 0) AS contribution
FROM ({unpivot_sql("flagged", f"{HISTORY_KEY_SQL}, match_id, boosted_probability", SERVE_FEATURES)})
LEFT JOIN credits USING ({HISTORY_KEY_SQL}, feature)"""
