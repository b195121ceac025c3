"""Parse player responses and maintain the table of each player's latest document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators.grouping import last_per_key
from matchlens.schema import PLAYER_KEY
from matchlens.sources.commits import UpsertTable
from matchlens.sources.responses import is_usable, parse_responses

# Attributes are parsed as a map because a missing banType means not banned, while a null one means banned.
# A struct cannot distinguish the two.
PLAYERS_TYPE = """struct<data: array<struct<
    id: string,
    attributes: map<string, string>,
    relationships: struct<matches: struct<data: array<struct<id: string>>>>>>>"""
NOT_BANNED = "Innocent"

PLAYER_TABLE_SCHEMA = (
    "platform string, playerId string, response_id bigint, item_pos int, fetched_at timestamp, name string, "
    "ban_type string, is_banned boolean, listed_matches bigint, match_ids array<string>"
)


def parse_players(responses: DataFrame) -> DataFrame:
    """Parse player responses, flagging unusable ones."""
    return parse_responses(responses, PLAYERS_TYPE, "data")


def is_banned(attributes: Column) -> Column:
    """Return true if ``banType`` is present with any value other than ``Innocent``, including null."""
    has_ban_type = F.coalesce(F.map_contains_key(attributes, "banType"), F.lit(False))
    return has_ban_type & ~attributes["banType"].eqNullSafe(NOT_BANNED)


def extract_player_documents(parsed: DataFrame) -> DataFrame:
    """Return one row per player fetch. ``match_ids`` lists the matches newest first and retains null IDs."""
    attributes = F.col("item.attributes")
    match_ids = F.coalesce(
        F.col("item.relationships.matches.data.id"), F.array().cast("array<string>")
    )
    return (
        parsed.filter(is_usable())
        .select(
            "response_id",
            "platform",
            "fetched_at",
            F.posexplode("document.data").alias("item_pos", "item"),
        )
        .filter(F.col("item.id").isNotNull())
        .select(
            "response_id",
            "item_pos",
            "platform",
            "fetched_at",
            F.col("item.id").alias("playerId"),
            attributes["name"].alias("name"),
            attributes["banType"].alias("ban_type"),
            is_banned(attributes).alias("is_banned"),
            F.size(match_ids).cast("bigint").alias("listed_matches"),
            match_ids.alias("match_ids"),
        )
    )


def _recency() -> Column:
    return F.struct("fetched_at", "response_id", -F.col("item_pos"))


def get_latest_documents(
    parsed: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each player's latest document, shuffling only the given ``columns``."""
    return last_per_key(
        extract_player_documents(parsed), PLAYER_KEY, _recency(), columns
    )


def get_initially_unbanned_players(parsed: DataFrame) -> DataFrame:
    """Return players who were not banned in their first document and were fetched again later.

    ``match_ids`` comes from the first document, and ``later_banned`` is true if any later document shows a ban.
    """
    sort_key = F.struct("fetched_at", "response_id", "item_pos")
    player_history = (
        extract_player_documents(parsed)
        .groupBy(*PLAYER_KEY)
        .agg(
            F.min_by(F.struct("fetched_at", "is_banned", "match_ids"), sort_key).alias(
                "first"
            ),
            F.max("fetched_at").alias("last_seen"),
            F.max(F.when(F.col("is_banned"), F.col("fetched_at"))).alias("last_banned"),
        )
    )
    first_seen = F.col("first.fetched_at")
    later_banned = F.coalesce(F.col("last_banned") > first_seen, F.lit(False)).alias(
        "later_banned"
    )
    eligible_players = player_history.filter(
        ~F.col("first.is_banned") & (F.col("last_seen") > first_seen)
    )
    return eligible_players.select(*PLAYER_KEY, "first.match_ids", later_banned)


def open_player_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the player table, which keeps each player's latest fetch regardless of upsert order."""
    return UpsertTable(spark, path, PLAYER_TABLE_SCHEMA, PLAYER_KEY, _recency())
