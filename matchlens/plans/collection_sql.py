"""DuckDB reference queries for the collection jobs."""

from matchlens.plans.shared_sql import LEADERBOARD_KEY_SQL, COMMON_CTES

_COLLECTION_CTES = f"""{COMMON_CTES},
members AS (
    SELECT {LEADERBOARD_KEY_SQL}, playerId, name, if(is_banned, 'abnormal', 'normal') AS user_type, count(*) AS times_listed
    FROM board_entries JOIN players USING (platform, playerId) GROUP BY ALL),
reached AS (
    SELECT DISTINCT {LEADERBOARD_KEY_SQL}, user_type, match_id, response_id,
           match_id IN (SELECT match_id FROM match_archive) AS is_stored
    FROM members JOIN list_entries USING (platform, playerId)
    LEFT JOIN (SELECT match_id, response_id FROM matches) USING (match_id)
    WHERE match_id IS NOT NULL),
storable AS (SELECT * FROM reached WHERE NOT is_stored AND response_id IS NOT NULL),
default_run AS (
    SELECT *, row_number() OVER (ORDER BY match_id) AS place FROM storable
    WHERE platform = 'kakao' AND season = 'season-38' AND game_mode = 'squad' AND user_type = 'normal')
"""

COLLECT_MATCHES = f"""{_COLLECTION_CTES}
SELECT match_id, response_id, platform, game_mode, user_type FROM default_run WHERE place <= 50"""

COLLECT_MATCHES_RESTART = f"""{_COLLECTION_CTES}
SELECT match_id, 0 AS run_no, NULL::bigint AS response_id FROM match_archive
UNION ALL
SELECT match_id, CASE WHEN place <= 20 THEN 1 WHEN place <= 70 THEN 2 ELSE 3 END, response_id
FROM default_run WHERE place <= 120"""

BACKFILL_MATCH_ARCHIVE = f"""{_COLLECTION_CTES}
SELECT match_id, response_id, platform, game_mode, user_type FROM storable
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY {LEADERBOARD_KEY_SQL}, user_type) = 1"""

MERGE_MATCH_ARCHIVE = f"""{COMMON_CTES}
SELECT match_id, 'stored' AS origin, platform, NULL::bigint AS response_id, strlen(body) AS body_bytes
FROM match_archive
UNION ALL
SELECT match_id, 'new', platform, response_id, strlen(body) FROM matches ANTI JOIN match_archive USING (match_id)"""

LEADERBOARD_COHORTS = f"{_COLLECTION_CTES} SELECT * FROM members"

PENDING_MATCH_IDS = f"""{COMMON_CTES}
SELECT match_id, count(*) AS listed_by, count(*) FILTER (is_banned) AS listed_by_banned,
       CASE WHEN match_id IN (SELECT match_id FROM matches) THEN 'ready'
            WHEN match_id IN (SELECT match_id FROM match_responses) THEN 'failed'
            ELSE 'unfetched' END AS fetch_state
FROM (SELECT DISTINCT * EXCLUDE (match_pos) FROM list_entries) ANTI JOIN match_archive USING (match_id)
WHERE match_id IS NOT NULL GROUP BY match_id"""

INGEST_FUNNEL = f"""{_COLLECTION_CTES},
runs AS (SELECT DISTINCT {LEADERBOARD_KEY_SQL}, unnest(['normal', 'abnormal']) AS user_type FROM leaderboard_responses),
listed AS (SELECT {LEADERBOARD_KEY_SQL}, count(DISTINCT playerId) AS n FROM board_entries GROUP BY ALL),
cohorts AS (SELECT {LEADERBOARD_KEY_SQL}, user_type, count(*) AS n FROM members GROUP BY ALL)
SELECT *, least(new_matches, 50) AS matches_to_store FROM (
    SELECT {LEADERBOARD_KEY_SQL}, user_type, coalesce(listed.n, 0) AS listed_players, coalesce(cohorts.n, 0) AS cohort_players,
           count(match_id) AS distinct_matches, count(*) FILTER (is_stored) AS already_stored,
           count(*) FILTER (NOT is_stored AND response_id IS NULL) AS unavailable,
           count(response_id) FILTER (NOT is_stored) AS new_matches
    FROM runs LEFT JOIN listed USING ({LEADERBOARD_KEY_SQL}) LEFT JOIN cohorts USING ({LEADERBOARD_KEY_SQL}, user_type)
    LEFT JOIN reached USING ({LEADERBOARD_KEY_SQL}, user_type) GROUP BY ALL)"""

IMPORT_MATCH_FOLDER = f"""{COMMON_CTES},
imported AS (
    SELECT match_id, if(a.doc IS NULL, if(m.doc IS NULL, 'lost', 'restored'), 'intact') AS state,
           if(a.doc IS NULL, m.response_id, NULL) AS response_id, coalesce(a.doc, m.doc) AS body
    FROM archived a LEFT JOIN matches m USING (match_id))
SELECT * EXCLUDE (body), strlen(body) AS body_bytes,
       len([1 FOR kind IN json_extract_string(body, '$.included[*].type') IF kind = 'participant']) AS participant_count
FROM imported"""
