"""DuckDB reference queries for the training-set jobs."""

from matchlens.plans.shared_sql import (
    IS_ACTIVE_SQUAD,
    STATISTIC_COLUMNS,
    HAS_TRAIN_FEATURES,
    GAME_MODE,
    INCLUDED_ITEMS,
    COMMON_CTES,
    expand_template,
    from_json,
    unnest_with_position_sql,
)
from matchlens.schema import TRAIN_FEATURES

_PREPARED_PROJECTION = "* EXCLUDE (heals, walkDistance) REPLACE (1 / killPlace AS killPlace, 1 / winPlace AS winPlace)"
_TRAINABLE_PREDICATE = f"{HAS_TRAIN_FEATURES} AND killPlace <> 0 AND winPlace <> 0"
_TRAINING_CTES = f"""
WITH items AS (
    SELECT 0 AS banned, doc_id, {unnest_with_position_sql("participants", place="pos")} FROM normal_documents),
banned_items AS (
    SELECT 1 AS banned, doc_id, {unnest_with_position_sql("participants", place="pos")} FROM banned_documents),
labelled AS (
    SELECT banned, doc_id, pos, item.playerId AS playerId, {expand_template("item.# AS #")} FROM items
    UNION ALL
    SELECT banned, doc_id, pos, item.playerId, {expand_template("item.#")} FROM banned_items),
prepared AS (SELECT {_PREPARED_PROJECTION} FROM labelled WHERE {_TRAINABLE_PREDICATE})
"""

BUILD_TRAINING_DOCUMENTS = f"""{COMMON_CTES},
archived_rows AS (
    SELECT match_id, item_pos, platform, gameMode, {from_json("$.attributes.stats")}
    FROM (SELECT match_id, platform, {GAME_MODE} AS gameMode, {unnest_with_position_sql(INCLUDED_ITEMS)} FROM archived)
    WHERE (item ->> 'type') = 'participant')
SELECT match_id, a.item_pos, playerId, is_banned::int AS banned, {STATISTIC_COLUMNS}
FROM archived_rows a JOIN players USING (platform, playerId) WHERE {IS_ACTIVE_SQUAD}"""

PREPARE_ARCHIVED_MATCHES = f"""
SELECT {_PREPARED_PROJECTION} FROM (
    SELECT banned, match_id, (row_number() OVER (PARTITION BY banned, match_id ORDER BY item_pos) - 1)::int AS pos,
           playerId, {STATISTIC_COLUMNS}
    FROM ({BUILD_TRAINING_DOCUMENTS}))
WHERE {_TRAINABLE_PREDICATE}"""

EXPORT_POPULATION_BASELINE = f"""{_TRAINING_CTES}
SELECT nullif(playerId, '') AS playerId, banned, {expand_template("if(isnan(#::double), NULL, #::double) AS #")}
FROM labelled WHERE {_TRAINABLE_PREDICATE}"""

LABEL_AND_UNION = f"{_TRAINING_CTES} SELECT * FROM labelled"

PREPARE_TRAINING_SET = f"{_TRAINING_CTES} SELECT * FROM prepared"

CLASS_BALANCE = f"""{_TRAINING_CTES},
sizes(stage, total_rows, normal_rows, banned_rows) AS (
    SELECT 'raw', count(*), count(*) FILTER (banned = 0), count(*) FILTER (banned = 1) FROM labelled
    UNION ALL
    SELECT 'prepared', count(*), count(*) FILTER (banned = 0), count(*) FILTER (banned = 1) FROM prepared)
SELECT *, normal_rows / nullif(banned_rows, 0) AS imbalance_ratio FROM sizes"""

_UNPIVOT_TEMPLATE = (
    "SELECT banned, doc_id, pos, '#' AS feature, #::double AS value FROM labelled"
)

MISSING_VALUE_PROFILE = f"""{_TRAINING_CTES},
cells AS (
    SELECT *, CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan'
                   WHEN value = 0 AND feature IN ('killPlace', 'winPlace') THEN 'zero_rank' END AS fault
    FROM ({expand_template(_UNPIVOT_TEMPLATE, TRAIN_FEATURES, " UNION ALL ")})),
counted AS (SELECT *, count(fault) OVER (PARTITION BY banned, doc_id, pos) AS faults FROM cells)
SELECT banned, feature, count(doc_id) AS total_rows,
       {expand_template("count(*) FILTER (fault = '#') AS #_rows", ("null", "nan", "zero_rank"))},
       count(fault) FILTER (faults = 1) AS sole_cause_rows
FROM (VALUES (0), (1)) c(banned) CROSS JOIN (VALUES {expand_template("('#')", TRAIN_FEATURES)}) f(feature)
LEFT JOIN counted USING (banned, feature) GROUP BY ALL"""

MINORITY_NEIGHBOURS = f"""{_TRAINING_CTES},
pairs AS (
    SELECT a.doc_id, a.pos, b.doc_id AS neighbour_doc_id, b.pos AS neighbour_pos,
           sqrt({expand_template("(a.# - b.#)::double * (a.# - b.#)", TRAIN_FEATURES, " + ")}) AS distance
    FROM prepared a, prepared b
    WHERE a.banned = 1 AND b.banned = 1 AND (a.doc_id <> b.doc_id OR a.pos <> b.pos))
SELECT doc_id, pos, (row_number() OVER nearest_first)::int AS neighbour_rank, * EXCLUDE (doc_id, pos)
FROM pairs WINDOW nearest_first AS (PARTITION BY doc_id, pos ORDER BY distance, neighbour_doc_id, neighbour_pos)
QUALIFY neighbour_rank <= 5"""
