"""CTEs and SQL fragments shared by the DuckDB queries. DuckDB evaluates only the CTEs that a query references."""

from collections.abc import Iterable

from matchlens.schema import SERVE_FEATURES, STATISTIC_TYPES, STATISTICS, TRAIN_FEATURES


def expand_template(
    template: str, names: Iterable[str] = STATISTICS, separator: str = ", "
) -> str:
    """Substitute each name for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", name) for name in names)


def from_json(path: str) -> str:
    """Build SQL that extracts the player ID and statistics under ``path`` from the JSON column ``item``."""
    fields = {"playerId": "varchar", **STATISTIC_TYPES}
    return ", ".join(
        f"(item ->> '{path}.{name}')::{sql_type} AS {name}"
        for name, sql_type in fields.items()
    )


def unnest_with_position_sql(
    array: str, item_alias: str = "item", place: str = "item_pos"
) -> str:
    """Build SQL that unnests an array into its elements and their zero-based positions, like ``posexplode``."""
    return (
        f"unnest({array}) AS {item_alias}, unnest(range(len({array})))::int AS {place}"
    )


def unpivot_sql(
    table: str, id_columns: str, features: Iterable[str] = STATISTICS
) -> str:
    """Build SQL that unpivots features into (id_columns, feature, value) rows, converting NaN to null."""
    template = f"SELECT {id_columns}, '#' AS feature, if(isnan(#::double), NULL, #::double) AS value FROM {table}"
    return expand_template(template, features, " UNION ALL ")


def risk_tier_sql(probability: str) -> str:
    """Build a CASE expression that maps a probability to its risk tier."""
    return (
        f"CASE WHEN {probability} >= 0.7 THEN 'certain' WHEN {probability} >= 0.5 THEN 'suspect' "
        f"WHEN {probability} < 0.5 THEN 'normal' END"
    )


def _validation_cte(response_type: str, required_array: str) -> str:
    return f"""{response_type}_judged AS (
        SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                       WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                       WHEN json_type(doc, '$.{required_array}') IS DISTINCT FROM 'ARRAY' THEN 'missing_field'
                  END AS reason
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {response_type}_responses))"""


def scoring_sql(table: str, key: str) -> str:
    """Build CTEs that score each row by recursively traversing every tree, one join per level."""
    feature_value = f"CASE n.feature {expand_template("WHEN '#' THEN r.#", SERVE_FEATURES, ' ')} END"
    return f"""{table}_walk AS (
        SELECT {key}, model, tree_no, node_no FROM {table}, model_nodes WHERE node_no = 0 AND {HAS_SERVE_FEATURES}
        UNION ALL
        SELECT {key}, model, tree_no, 2 * node_no + if({feature_value} < n.threshold, 1, 2)
        FROM {table}_walk JOIN model_nodes n USING (model, tree_no, node_no) JOIN {table} r USING ({key})
        WHERE n.feature <> 'leaf'),
    scored_{table} AS (
        SELECT * FROM {table} LEFT JOIN (
            SELECT {key}, 1 / (1 + exp(-sum(leaf_value) FILTER (model = 'boosted'))) AS boosted_probability,
                   avg(leaf_value) FILTER (model = 'forest') AS forest_probability
            FROM {table}_walk JOIN model_nodes USING (model, tree_no, node_no)
            WHERE feature = 'leaf' GROUP BY ALL) USING ({key}))"""


STATISTIC_COLUMNS = expand_template("#")
IS_ACTIVE = "damageDealt > 0 AND NOT isnan(damageDealt) AND timeSurvived >= 240"
IS_ACTIVE_SQUAD = f"gameMode IN ('squad', 'squad-fpp') AND {IS_ACTIVE}"
HAS_SERVE_FEATURES = expand_template(
    "coalesce(NOT isnan(#::double), false)", SERVE_FEATURES, " AND "
)
HAS_TRAIN_FEATURES = expand_template(
    "coalesce(NOT isnan(#::double), false)", TRAIN_FEATURES, " AND "
)
LEADERBOARD_KEY_SQL = "platform, season, game_mode"
HISTORY_KEY_SQL = "platform, playerId, match_pos, item_pos"
INCLUDED_ITEMS = "json_extract(doc, '$.included[*]')"
GAME_MODE = "doc ->> '$.data.attributes.gameMode'"

COMMON_CTES = f"""WITH RECURSIVE
models(model) AS (VALUES ('boosted'), ('forest')),
classes(banned) AS (VALUES (0), (1)),
tiers(tier) AS (VALUES ('normal'), ('suspect'), ('certain')),
statistic_names(feature) AS (VALUES {expand_template("('#')")}),
{_validation_cte("leaderboard", "included")},
{_validation_cte("player", "data")},
{_validation_cte("match", "included")},
board_entries AS (
    SELECT response_id, item_pos, {LEADERBOARD_KEY_SQL}, item ->> 'id' AS playerId
    FROM (SELECT response_id, {LEADERBOARD_KEY_SQL}, {unnest_with_position_sql(INCLUDED_ITEMS)} FROM leaderboard_judged WHERE reason IS NULL)
    WHERE (item ->> 'type') = 'player' AND (item ->> 'id') IS NOT NULL),
player_fetches AS (
    SELECT response_id, item_pos, platform, fetched_at, item ->> 'id' AS playerId,
           item ->> '$.attributes.name' AS name, item ->> '$.attributes.banType' AS ban_type,
           json_exists(item, '$.attributes.banType') AND ban_type IS DISTINCT FROM 'Innocent' AS is_banned,
           json_extract(item, '$.relationships.matches.data[*]') AS entries, len(entries) AS listed_matches
    FROM (SELECT response_id, platform, fetched_at, {unnest_with_position_sql("json_extract(doc, '$.data[*]')")}
          FROM player_judged WHERE reason IS NULL)
    WHERE (item ->> 'id') IS NOT NULL),
players AS (
    SELECT * FROM player_fetches
    QUALIFY row_number() OVER (
        PARTITION BY platform, playerId ORDER BY fetched_at DESC, response_id DESC, item_pos) = 1),
list_entries AS (
    SELECT platform, playerId, is_banned, match_pos, entry ->> 'id' AS match_id
    FROM (SELECT platform, playerId, is_banned, {unnest_with_position_sql("entries", "entry", "match_pos")} FROM players)),
usable_matches AS (SELECT *, {GAME_MODE} AS gameMode FROM match_judged WHERE reason IS NULL),
matches AS (
    SELECT *, count(*) OVER (PARTITION BY match_id) AS usable_responses FROM usable_matches
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, response_id) = 1),
fetched AS MATERIALIZED (
    SELECT response_id, match_id, item_pos, platform, gameMode, {from_json("$.attributes.stats")}
    FROM (SELECT response_id, match_id, platform, gameMode, {unnest_with_position_sql(INCLUDED_ITEMS)} FROM usable_matches)
    WHERE (item ->> 'type') = 'participant'),
participants AS (SELECT * FROM fetched SEMI JOIN matches USING (response_id)),
{scoring_sql("fetched", "response_id, item_pos")},
scored_squads AS (SELECT * FROM scored_fetched SEMI JOIN matches USING (response_id) WHERE {IS_ACTIVE_SQUAD}),
history AS MATERIALIZED (
    SELECT e.platform, playerId, match_pos, item_pos, match_id, gameMode, {STATISTIC_COLUMNS}
    FROM list_entries e JOIN participants USING (match_id, playerId) WHERE match_pos < 50 AND {IS_ACTIVE_SQUAD}),
{scoring_sql("history", HISTORY_KEY_SQL)},
history_by_model AS (
    SELECT *, if(model = 'boosted', boosted_probability, forest_probability) AS probability
    FROM scored_history, models),
verdicts AS (
    SELECT platform, playerId, count(*) AS match_count, {expand_template('''
        round_even(avg(#_probability) * 100, 0) / 100 AS #_avg_prediction,
        round_even(count(*) FILTER (#_probability > 0.5) / count(*) * 100, 0) / 100 AS #_positive_ratio''',
        ("boosted", "forest"))}
    FROM scored_history GROUP BY ALL),
reports AS (
    SELECT {HISTORY_KEY_SQL}, model, match_id, gameMode, {STATISTIC_COLUMNS},
           probability AS prediction_probability, probability >= 0.5 AS prediction, {expand_template('''
           coalesce(# >= quantile_cont(#, 0.99) OVER own, false) AS #_anomaly''',
           ("damageDealt", "kills", "longestKill"))}
    FROM history_by_model WINDOW own AS (PARTITION BY platform, playerId, model)),
archived AS (
    SELECT match_id, platform,
           CASE WHEN json_valid(body) THEN if(json_type(body, '$.included') = 'ARRAY', body, NULL) END AS doc
    FROM match_archive),
population_values AS ({unpivot_sql("population", "playerId, banned")}),
population_steps AS (
    SELECT feature, value, count(*) AS ties,
           sum(count(*)) OVER (PARTITION BY feature ORDER BY value) AS at_or_below
    FROM population_values WHERE value IS NOT NULL GROUP BY feature, value),
percentiles AS (
    SELECT platform, playerId, m.feature, player_mean,
           (2 * coalesce(at_or_below, 0) + if(value = player_mean, 1 - ties, 0))::double * 50 / n AS percentile
    FROM (SELECT platform, playerId, feature, avg(value) AS player_mean
          FROM ({unpivot_sql("history", "platform, playerId")}) WHERE value IS NOT NULL GROUP BY ALL) m
    JOIN (SELECT feature, sum(ties) AS n FROM population_steps GROUP BY ALL) USING (feature)
    ASOF LEFT JOIN population_steps s ON m.feature = s.feature AND player_mean >= value),
{scoring_sql("population", "row_id")}
"""
