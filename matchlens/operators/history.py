"""Build and aggregate each player's recent match history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.values import is_active, is_squad, present
from matchlens.operators.grouping import unpivot_features, with_feature_names
from matchlens.operators.joins import salted_join
from matchlens.schema import HISTORY_KEY, PLAYER_KEY
from matchlens.sources.matches import explode_participants

RECENT_MATCHES = 50
OUTCOMES = ("unavailable", "other_mode", "not_in_match", "inactive", "kept")


def explode_match_ids(
    players_df: DataFrame, max_matches: int | None = None
) -> DataFrame:
    """Explode ``match_ids`` into one row per non-null id, using only the first ``max_matches`` entries if set."""
    match_ids = (
        F.col("match_ids")
        if max_matches is None
        else F.slice("match_ids", 1, max_matches)
    )
    return (
        players_df.select("*", F.posexplode(match_ids).alias("match_pos", "match_id"))
        .filter(F.col("match_id").isNotNull())
        .drop("match_ids")
    )


def get_player_history(
    players_df: DataFrame, participants_df: DataFrame, max_matches: int = RECENT_MATCHES
) -> DataFrame:
    """Join each player to their participant rows in their most recent matches, keeping other player columns.

    The limit is applied before the join, so filtered or unknown matches count towards it. The join key includes
    both match and player, so neither a popular match nor the id shared by bots causes skew.
    """
    history_df = explode_match_ids(players_df, max_matches).join(
        participants_df, ["match_id", "playerId"]
    )
    return history_df.select(
        *HISTORY_KEY, *(name for name in history_df.columns if name not in HISTORY_KEY)
    )


def feature_means(history_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per player with ``match_count`` and each feature's mean under the feature's name."""
    mean_exprs = (F.avg(present(name)).alias(name) for name in features)
    return history_df.groupBy(*PLAYER_KEY).agg(
        F.count("*").alias("match_count"), *mean_exprs
    )


def unpivot_feature_means(history_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return feature means as (player, feature, player_mean) rows, omitting null means."""
    means_df = unpivot_features(
        feature_means(history_df, features), PLAYER_KEY, features
    ).dropna(subset="value")
    return with_feature_names(means_df, features).withColumnRenamed(
        "value", "player_mean"
    )


def count_history_exclusions(
    players_df: DataFrame, matches_df: DataFrame, max_matches: int = RECENT_MATCHES
) -> DataFrame:
    """Count each player's listed matches by the first rule that excludes them from the history.

    ``matches_df`` has one row per match with ``gameMode`` and ``participants``. Both inputs are read twice.
    """
    entries_df = players_df.select(
        *PLAYER_KEY,
        F.col("listed_matches").alias("listed"),
        F.posexplode_outer(F.slice("match_ids", 1, max_matches)).alias(
            "match_pos", "match_id"
        ),
    )
    modes_df = matches_df.select(
        "match_id", is_squad(F.col("gameMode")).alias("is_squad")
    )
    activity_df = (
        explode_participants(matches_df.filter(is_squad(F.col("gameMode"))), "match_id")
        .groupBy("match_id", "playerId")
        .agg(
            F.bool_or(is_active(F.col("damageDealt"), F.col("timeSurvived"))).alias(
                "was_active"
            )
        )
    )
    outcomes_df = (
        salted_join(
            entries_df, modes_df, ["match_id"], spread_by=PLAYER_KEY, how="left"
        )
        .join(activity_df, ["match_id", "playerId"], "left")
        .withColumn("outcome", F.when(F.col("match_pos").isNotNull(), _entry_outcome()))
    )
    return outcomes_df.groupBy(*PLAYER_KEY, "listed").agg(
        (F.col("listed") - F.count("match_pos")).alias("beyond_cap"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ),
    )


def _entry_outcome() -> Column:
    return (
        F.when(F.col("is_squad").isNull(), "unavailable")
        .when(~F.col("is_squad"), "other_mode")
        .when(F.col("was_active").isNull(), "not_in_match")
        .when(~F.col("was_active"), "inactive")
        .otherwise("kept")
    )
