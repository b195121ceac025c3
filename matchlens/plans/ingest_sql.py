"""DuckDB SQL equivalents of the ingest jobs."""

from matchlens.plans.shared_sql import (
    IS_ACTIVE,
    GAME_MODE,
    INCLUDED_ITEMS,
    COMMON_CTES,
    expand_template,
    from_json,
    unnest_with_position_sql,
)

_PARTICIPANT_COUNT = (
    f"len([item FOR item IN {INCLUDED_ITEMS} IF (item ->> 'type') = 'participant'])"
)
_REJECTED = "SELECT '#' AS source, response_id, platform, http_status, reason FROM #_judged WHERE reason IS NOT NULL"

QUARANTINE_BAD_RESPONSES = COMMON_CTES + expand_template(
    _REJECTED, ("leaderboard", "player", "match"), " UNION ALL "
)

LEADERBOARD_PLAYER_IDS = f"{COMMON_CTES} SELECT * FROM board_entries"

READ_PLAYER_DOCUMENTS = f"{COMMON_CTES} SELECT * EXCLUDE (entries) FROM player_fetches"

CURRENT_PLAYERS = f"""{COMMON_CTES}
SELECT platform, playerId, response_id, item_pos, fetched_at, name, ban_type, is_banned, listed_matches
FROM players"""

PLAYER_MATCH_IDS = f"""{COMMON_CTES}
SELECT platform, playerId, match_pos, match_id, match_pos < 50 AS in_first_50
FROM list_entries WHERE match_id IS NOT NULL"""

READ_MATCH_DOCUMENTS = f"""{COMMON_CTES}
SELECT match_id, response_id, platform, fetched_at, gameMode, {_PARTICIPANT_COUNT} AS participant_count,
       usable_responses
FROM matches"""

MATCH_PARTICIPANTS = f"{COMMON_CTES} SELECT * EXCLUDE (response_id) FROM participants"

READ_MATCH_ARCHIVE = f"""{COMMON_CTES}
SELECT match_id, doc IS NOT NULL AS is_readable, {GAME_MODE} AS gameMode,
       {expand_template("doc ->> '$.pipeline_settings.#' AS run_#", ("platform", "game_mode", "user_type"))},
       {_PARTICIPANT_COUNT} AS participant_count
FROM archived"""

READ_TRAINING_FILES = f"""
WITH files AS (
    SELECT file_id, cohort, CASE WHEN json_valid(content) THEN
        if(json_type(content) = 'ARRAY', json_extract(content, '$[*]'), [content::json]) END AS docs
    FROM training_files),
documents AS (SELECT file_id, cohort, {unnest_with_position_sql("docs", "doc", "doc_pos")} FROM files),
items AS (SELECT *, {unnest_with_position_sql("json_extract(doc, '$.participants[*]')", place="pos")} FROM documents)
SELECT file_id, doc_pos, pos, (cohort = 'banned')::int AS banned, {from_json("$")} FROM items"""

_NUMBER = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"

READ_POPULATION_FILES = rf"""
WITH lines AS (
    SELECT file_id, {unnest_with_position_sql(r"regexp_split_to_array(content, '\r?\n')", "line", "line_no")}
    FROM population_files),
split AS (
    SELECT *, [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
               FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM lines),
named AS (
    SELECT file_id, {expand_template("r.cells[list_position(h.cells, '#')] AS #")},
           {expand_template("r.cells[list_position(h.cells, '#')] AS #", ("playerId", "banned"))}
    FROM split r JOIN split h USING (file_id)
    WHERE h.line_no = 0 AND r.line_no > 0 AND r.line <> '' AND len(r.cells) = len(h.cells))
SELECT file_id, nullif(playerId, '') AS playerId, CASE banned WHEN '0' THEN 0 WHEN '1' THEN 1 END AS banned,
       {expand_template(f"CASE WHEN regexp_full_match(#, '{_NUMBER}') THEN #::double END AS #")}
FROM named"""

EXACT_DISTINCT_PLAYERS = f"""{COMMON_CTES}
SELECT platform, coalesce(gameMode, 'unknown') AS gameMode, count(DISTINCT match_id) AS matches,
       count(*) AS participant_rows, count(DISTINCT playerId) AS players,
       count(DISTINCT playerId) FILTER ({IS_ACTIVE}) AS active_players
FROM participants GROUP BY 1, 2"""
