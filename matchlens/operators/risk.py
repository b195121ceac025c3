"""Aggregate scored rows into risk summaries for players, matches and leaderboards.

Windows partitioned by player are safe here, because each history is limited to the player's most recent matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.scores import (
    TIERS,
    is_flagged,
    is_positive,
    probability_of,
    risk_tier,
    round_score,
)
from matchlens.operators.anomalies import flag_in_small_groups
from matchlens.operators.grouping import fill_missing_groups
from matchlens.operators.scoring import unpivot_scores
from matchlens.schema import (
    ANOMALY_FEATURES,
    HISTORY_KEY,
    LEADERBOARD_KEY,
    MODELS,
    PLAYER_KEY,
    STATISTICS,
)

ANOMALY_FLAGS = tuple(f"{name}_anomaly" for name in ANOMALY_FEATURES)
QUEUE_LENGTH = 100


def _count_in_tier(model: str, tier: str) -> Column:
    return F.count_if(risk_tier(probability_of(model)) == tier)


def summarize_players(
    scored_df: DataFrame, *extra_aggs: Column, models: Sequence[str] = MODELS
) -> DataFrame:
    """Compute each player's mean probability and positive match ratio per model, rounded to two decimal places.

    Unscored rows count towards ``match_count`` and the ratio's denominator. ``extra_aggs`` adds further aggregates.
    """
    model_aggs = []
    for model in models:
        probability = probability_of(model)
        model_aggs += [
            round_score(F.avg(probability)).alias(f"{model}_avg_prediction"),
            round_score(F.count_if(is_positive(probability)) / F.count("*")).alias(
                f"{model}_positive_ratio"
            ),
        ]
    return scored_df.groupBy(*PLAYER_KEY).agg(
        F.count("*").alias("match_count"), *extra_aggs, *model_aggs
    )


def tier_counts(scored_df: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Count each player's matches per model and risk tier, including empty tiers."""
    tier_aggs = (
        F.struct(
            F.lit(model).alias("model"),
            F.lit(tier).alias("tier"),
            _count_in_tier(model, tier).alias("matches"),
        )
        for model in models
        for tier in TIERS
    )
    return (
        scored_df.groupBy(*PLAYER_KEY)
        .agg(F.array(*tier_aggs).alias("cells"))
        .select(*PLAYER_KEY, F.inline("cells"))
    )


def count_bans_by_tier(
    scored_df: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Count total and ``later_banned`` players per model and risk tier, based on their rounded mean probability."""
    summary_df = summarize_players(
        scored_df, F.bool_or("later_banned").alias("later_banned"), models=models
    )
    tier_cols = [
        risk_tier(F.col(f"{model}_avg_prediction")).alias(model) for model in models
    ]
    counts = summary_df.unpivot("later_banned", tier_cols, "model", "tier").groupBy(
        "model", "tier"
    )
    counts = counts.agg(
        F.count("*").alias("players"), F.count_if("later_banned").alias("later_banned")
    )
    counts = fill_missing_groups(
        counts, ["players", "later_banned"], model=models, tier=TIERS
    )
    return counts.withColumn("banned_share", F.try_divide("later_banned", "players"))


def build_probability_trend(
    scored_df: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Return each player's probabilities with a zero-based ``trend_pos``, ordered by time survived."""
    window = Window.partitionBy(*PLAYER_KEY).orderBy(
        "timeSurvived", "match_id", "match_pos", "item_pos"
    )
    trend_pos = (F.row_number().over(window) - 1).alias("trend_pos")
    return scored_df.select(
        *PLAYER_KEY, trend_pos, "match_id", "timeSurvived", *map(probability_of, models)
    )


def report_rows(scored_df: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Return one row per history row and model, with the prediction and per-player anomaly flags."""
    detail_cols = ["match_id", "gameMode", *STATISTICS]
    unpivoted_df = unpivot_scores(
        flag_in_small_groups(scored_df, PLAYER_KEY),
        [*HISTORY_KEY, *detail_cols, *ANOMALY_FLAGS],
        models,
    )
    return unpivoted_df.select(
        *HISTORY_KEY,
        "model",
        *detail_cols,
        F.col("probability").alias("prediction_probability"),
        is_flagged(F.col("probability")).alias("prediction"),
        *ANOMALY_FLAGS,
    )


def count_report_rows(report_df: DataFrame) -> DataFrame:
    """Count the total, predicted positive and anomalous report rows per player and model."""
    return report_df.groupBy(*PLAYER_KEY, "model").agg(
        F.count("*").alias("report_rows"),
        F.count_if("prediction").alias("positive_rows"),
        F.count_if(F.greatest(*ANOMALY_FLAGS)).alias("flagged_rows"),
    )


def build_suspect_queue(
    scored_df: DataFrame, model: str = "boosted", length: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the top ``length`` players per platform, ranked by ``certain`` and then ``suspect`` match counts.

    Spark applies the rank limit in every task before the shuffle, so no task receives all of a platform's rows.
    """
    counts_df = scored_df.groupBy(*PLAYER_KEY, "name").agg(
        F.count("*").alias("match_count"),
        _count_in_tier(model, "certain").alias("certain_matches"),
        _count_in_tier(model, "suspect").alias("suspect_matches"),
    )
    window = Window.partitionBy("platform").orderBy(
        F.desc("certain_matches"), F.desc("suspect_matches"), "playerId"
    )
    return (
        counts_df.filter(F.col("certain_matches") + F.col("suspect_matches") > 0)
        .select(
            "platform",
            F.row_number().over(window).alias("suspect_rank"),
            *counts_df.columns[1:],
        )
        .filter(F.col("suspect_rank") <= length)
    )


def summarize_matches(scored_df: DataFrame, model: str = "boosted") -> DataFrame:
    """Count the suspected cheaters in each match and identify the participant with the highest probability."""
    probability = probability_of(model)
    return scored_df.groupBy("match_id", "platform").agg(
        F.count(probability).alias("scored_rows"),
        _count_in_tier(model, "suspect").alias("suspect_rows"),
        _count_in_tier(model, "certain").alias("certain_rows"),
        F.max(probability).alias("max_probability"),
        F.max_by("playerId", F.struct(probability, -F.col("item_pos"))).alias(
            "top_playerId"
        ),
    )


def screen_leaderboards(
    leaderboard_df: DataFrame,
    players_df: DataFrame,
    scored_df: DataFrame,
    model: str = "boosted",
) -> DataFrame:
    """Count each leaderboard's known, banned and flagged players (those with over half their matches positive)."""
    is_majority_positive = 2 * F.count_if(is_positive(probability_of(model))) > F.count(
        "*"
    )
    flags_df = scored_df.groupBy(*PLAYER_KEY).agg(
        is_majority_positive.alias("is_flagged")
    )
    known_players_df = players_df.select(*PLAYER_KEY, "is_banned").join(
        flags_df, list(PLAYER_KEY), "left"
    )
    return (
        leaderboard_df.join(known_players_df, list(PLAYER_KEY), "left")
        .groupBy(*LEADERBOARD_KEY)
        .agg(
            F.count("*").alias("listed_players"),
            F.count("is_banned").alias("known_players"),
            F.count_if("is_banned").alias("banned_players"),
            F.count("is_flagged").alias("analysed_players"),
            F.count_if("is_flagged").alias("flagged_players"),
            F.count_if(F.col("is_flagged") & ~F.col("is_banned")).alias(
                "flagged_unbanned"
            ),
        )
    )
