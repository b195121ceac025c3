"""Find leaderboard players' matches that are missing from the archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.operators.history import explode_match_ids
from matchlens.schema import LEADERBOARD_KEY, PLAYER_KEY
from matchlens.sources.responses import is_usable

USER_TYPES = ("normal", "abnormal")
RUN_KEYS = (*LEADERBOARD_KEY, "user_type")


def user_type(is_banned: Column) -> Column:
    """Return a player's cohort: ``abnormal`` if banned, otherwise ``normal``."""
    return F.when(is_banned, "abnormal").otherwise("normal")


def build_cohorts(leaderboard_players: DataFrame, players: DataFrame) -> DataFrame:
    """Inner join leaderboard players to their current documents and add ``user_type``."""
    return leaderboard_players.join(players, list(PLAYER_KEY)).withColumn(
        "user_type", user_type(F.col("is_banned"))
    )


def get_cohort_matches(cohort_players: DataFrame) -> DataFrame:
    """Return the distinct match ids for each leaderboard and cohort."""
    return explode_match_ids(cohort_players).select(*RUN_KEYS, "match_id").distinct()


def get_first_run_per_match(cohort_players: DataFrame) -> DataFrame:
    """Return each match with the ``settings`` of the alphabetically first run that includes it.

    Runs are aggregated per player first, so each player's match list is exploded only once.
    """
    players = cohort_players.groupBy(*PLAYER_KEY).agg(
        F.min(F.struct(*RUN_KEYS)).alias("run"), F.first("match_ids").alias("match_ids")
    )
    matches = (
        explode_match_ids(players).groupBy("match_id").agg(F.min("run").alias("run"))
    )
    return matches.select(
        "match_id",
        F.struct("run.platform", "run.game_mode", "run.user_type").alias("settings"),
    )


def with_fetch_state(
    matches: DataFrame, fetches: DataFrame, stored_matches: DataFrame
) -> DataFrame:
    """Add ``fetch_state``: ``stored``, ``ready`` (has a usable response), ``failed`` or ``unfetched``."""
    status_flags = fetches.select("match_id", is_usable()).unionByName(
        stored_matches.select("match_id", F.lit(True).alias("stored")),
        allowMissingColumns=True,
    )
    state = (
        F.when(F.bool_or("stored"), "stored")
        .when(F.bool_or("usable"), "ready")
        .otherwise("failed")
    )
    states = status_flags.groupBy("match_id").agg(state.alias("fetch_state"))
    return matches.join(states, "match_id", "left").fillna(
        "unfetched", subset=["fetch_state"]
    )


def count_match_listings(players: DataFrame) -> DataFrame:
    """Count the players who list each match, and how many of them are banned."""
    return (
        explode_match_ids(
            players.withColumn("match_ids", F.array_distinct("match_ids"))
        )
        .groupBy("match_id")
        .agg(
            F.count("*").alias("listed_by"),
            F.count_if("is_banned").alias("listed_by_banned"),
        )
    )


def build_funnel(
    leaderboards: DataFrame,
    leaderboard_players: DataFrame,
    cohort_players: DataFrame,
    matches: DataFrame,
    max_matches: int,
) -> DataFrame:
    """Count the players and matches remaining at each stage of a run, per leaderboard and user type.

    ``matches`` holds each run's distinct matches with their ``fetch_state``.
    """
    state = F.col("fetch_state")
    match_counts = matches.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("distinct_matches"),
        F.count_if(state == "stored").alias("already_stored"),
        F.count_if(state.isin("failed", "unfetched")).alias("unavailable"),
        F.count_if(state == "ready").alias("new_matches"),
    )
    return (
        leaderboards.join(
            leaderboard_players.groupBy(*LEADERBOARD_KEY).agg(
                F.count("*").alias("listed_players")
            ),
            list(LEADERBOARD_KEY),
            "left",
        )
        .withColumn("user_type", F.explode(F.lit(list(USER_TYPES))))
        .join(
            cohort_players.groupBy(*RUN_KEYS).agg(F.count("*").alias("cohort_players")),
            list(RUN_KEYS),
            "left",
        )
        .join(match_counts, list(RUN_KEYS), "left")
        .fillna(0)
        .withColumn("matches_to_store", F.least("new_matches", F.lit(max_matches)))
    )
