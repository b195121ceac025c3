"""Build the data points for player charts."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.scores import TIERS
from matchlens.operators import risk
from matchlens.operators.grouping import unpivot_features, with_feature_names
from matchlens.operators.history import feature_means
from matchlens.operators.percentiles import percentile_ranks
from matchlens.operators.scoring import unpivot_scores
from matchlens.schema import PLAYER_KEY

# Features shown in the percentile chart, from left to right.
CHARTED_FEATURES = (
    "DBNOs",
    "assists",
    "boosts",
    "damageDealt",
    "headshotKills",
    "kills",
    "longestKill",
)
_POINT_SCHEMA = (
    "struct<chart: string, point_no: int, label: string, x: double, y: double>"
)


def _point_struct(
    chart: Column, point_no: Column | str, *label_x_y: Column | str
) -> Column:
    return F.struct(chart, point_no, *label_x_y).cast(_POINT_SCHEMA).alias("point")


def build_chart_points(scored_df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return one row per player with the ``points`` for their tier, probability trend and percentile charts."""
    tier_idx = F.array_position(F.lit(list(TIERS)), F.col("tier")) - 1
    tier_point = _point_struct(
        F.concat("model", F.lit("_tiers")), tier_idx, "tier", F.lit(None), "matches"
    )
    trends = unpivot_scores(
        risk.build_probability_trend(scored_df),
        [*PLAYER_KEY, "trend_pos", "match_id", "timeSurvived"],
    )
    trend_point = _point_struct(
        F.concat("model", F.lit("_trend")),
        "trend_pos",
        "match_id",
        "timeSurvived",
        "probability",
    )

    means = unpivot_features(
        feature_means(scored_df, CHARTED_FEATURES), PLAYER_KEY, CHARTED_FEATURES
    )
    means = with_feature_names(
        means.withColumn("place", F.col("feature_no")), CHARTED_FEATURES
    )
    means = means.withColumnRenamed("value", "player_mean")
    percentiles = percentile_ranks(means.dropna(), baseline, CHARTED_FEATURES).select(
        *PLAYER_KEY, "place", "percentile"
    )
    percentile_point = _point_struct(
        F.lit("percentiles"), "place", "feature", "player_mean", "percentile"
    )

    charts = [
        (risk.tier_counts(scored_df), tier_point),
        (trends, trend_point),
        (means.join(percentiles, [*PLAYER_KEY, "place"], "left"), percentile_point),
    ]
    points = reduce(
        DataFrame.union, (df.select(*PLAYER_KEY, point) for df, point in charts)
    )
    return points.groupBy(*PLAYER_KEY).agg(F.collect_list("point").alias("points"))


def points_or_not_found() -> Column:
    """Return the ``points`` column, replacing null with a single ``not_found`` placeholder point."""
    return F.coalesce(
        "points",
        F.array(_point_struct(F.lit("not_found"), F.lit(0), *[F.lit(None)] * 3)),
    )
