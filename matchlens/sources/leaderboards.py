"""Parse leaderboard responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.schema import LEADERBOARD_KEY
from matchlens.sources.responses import is_usable, parse_responses

LEADERBOARD_TYPE = "struct<included: array<struct<type: string, id: string>>>"


def parse_leaderboards(
    responses: DataFrame,
    platform: str | None = None,
    season: str | None = None,
    game_mode: str | None = None,
) -> DataFrame:
    """Parse leaderboard responses, optionally filtered by platform, season and game mode."""
    for column, filter_value in zip(LEADERBOARD_KEY, (platform, season, game_mode)):
        if filter_value is not None:
            responses = responses.filter(F.col(column) == filter_value)
    return parse_responses(responses, LEADERBOARD_TYPE, "included")


def extract_leaderboard_entries(parsed: DataFrame) -> DataFrame:
    """Deduplicate usable responses and return one row per player item, with its position among all items."""
    player_ids = F.transform(
        "document.included", lambda item: F.when(item["type"] == "player", item["id"])
    )
    return (
        parsed.filter(is_usable())
        .select("response_id", *LEADERBOARD_KEY, player_ids.alias("ids"))
        .dropDuplicates(["response_id"])
        .select(
            "response_id",
            *LEADERBOARD_KEY,
            F.posexplode("ids").alias("item_pos", "playerId")
        )
        .filter(F.col("playerId").isNotNull())
        .select("response_id", "item_pos", *LEADERBOARD_KEY, "playerId")
    )


def get_leaderboard_players(parsed: DataFrame) -> DataFrame:
    """Return one row per leaderboard and player, with the number of appearances as ``times_listed``."""
    return (
        extract_leaderboard_entries(parsed)
        .groupBy(*LEADERBOARD_KEY, "playerId")
        .agg(F.count("*").alias("times_listed"))
    )
