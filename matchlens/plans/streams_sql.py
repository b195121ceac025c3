"""DuckDB SQL for the expected final output of the streaming jobs."""

from matchlens.plans.service_sql import SUMMARY_ANSWERS
from matchlens.plans.shared_sql import IS_ACTIVE_SQUAD, COMMON_CTES, risk_tier_sql

STREAM_SCORE_MATCHES = f"""{COMMON_CTES}
SELECT response_id, item_pos, match_id, platform, playerId, boosted_probability, forest_probability,
       {risk_tier_sql("boosted_probability")} AS boosted_tier, {risk_tier_sql("forest_probability")} AS forest_tier
FROM scored_fetched WHERE {IS_ACTIVE_SQUAD}"""

STREAM_PLAYER_RISK = f"""{COMMON_CTES}
SELECT platform, playerId, count(*) AS match_count, count(boosted_probability) AS scored_rows,
       count(*) FILTER (boosted_probability > 0.5) AS positive_rows, avg(boosted_probability) AS avg_probability
FROM scored_squads WHERE playerId IS NOT NULL GROUP BY ALL"""

STREAM_CURRENT_PLAYERS = f"""{COMMON_CTES}
SELECT platform, playerId, response_id, fetched_at, name, is_banned, listed_matches FROM players"""

STREAM_ANSWER_REQUESTS = SUMMARY_ANSWERS

USABLE_MATCH_RESPONSES = (
    f"{COMMON_CTES} SELECT match_id, response_id FROM usable_matches"
)
