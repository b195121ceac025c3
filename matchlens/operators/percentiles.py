"""Percentile ranks of player means relative to the population rows.

With n population values, L below the mean and R at or below it, the percentile is (L + R + 1) * 50 / n if
R > L and (L + R) * 50 / n otherwise, so ties receive their average rank.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.values import count_below
from matchlens.operators.grouping import unpivot_features
from matchlens.operators.joins import salted_join
from matchlens.operators.ordering import with_running_totals
from matchlens.operators.quantiles import sketched_quantiles
from matchlens.schema import PLAYER_KEY
from matchlens.workspace import checkpoint

log = logging.getLogger(__name__)

GRID_POINTS = 511


def percentile_ranks(
    means_df: DataFrame, population_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add the exact ``percentile`` to rows of (player, feature, player_mean).

    The distinct means are merged into the population's sorted value counts with a weight of 0, so one running total
    gives R for every mean. Features with no population values are omitted.
    """
    features = _get_available_features(population_df, features)
    indexed_df = means_df.withColumn(
        "feature_no",
        (F.array_position(F.lit(features), F.col("feature")) - 1).cast("int"),
    )
    probes_df = checkpoint(indexed_df.withColumn("value", F.col("player_mean")))
    keys = ["feature_no", "value"]
    value_counts_df = (
        unpivot_features(population_df, [], features)
        .dropna()
        .withColumn("is_probe", F.lit(False))
        .union(probes_df.select(*keys, F.lit(True)))
        .groupBy(*keys)
        .agg(
            F.count_if(~F.col("is_probe")).alias("n"),
            F.bool_or("is_probe").alias("is_probe"),
        )
    )
    tie_count = F.col("n")
    cumulative_count = F.col("n_running")
    total_count = F.col("n_total")
    percentile = (
        (2 * cumulative_count - tie_count + (tie_count > 0).cast("int"))
        * 50.0
        / total_count
    )
    ranks_df = with_running_totals(
        value_counts_df, ["feature_no"], ["value"], ["n"]
    ).filter(F.col("is_probe") & (total_count > 0))
    joined_df = salted_join(
        probes_df,
        ranks_df.select(*keys, percentile.alias("percentile")),
        keys,
        spread_by=PLAYER_KEY,
    )
    return joined_df.select(*means_df.columns, "percentile")


def approximate_percentile_ranks(
    means_df: DataFrame,
    population_df: DataFrame,
    features: Sequence[str],
    grid_points: int = GRID_POINTS,
) -> DataFrame:
    """Approximate :func:`percentile_ranks` using a broadcast quantile grid to avoid a sort.

    With the default grid, the maximum error is about 0.12 + 50 / n percentile points.
    """
    probabilities = [(i + 0.5) / grid_points for i in range(grid_points)]
    quantiles_df = sketched_quantiles(
        population_df,
        [],
        _get_available_features(population_df, features),
        probabilities,
    )
    grid = F.col("estimates")
    mean = F.col("player_mean")
    rank_sum = count_below(grid, mean, grid_points) + count_below(
        grid, mean, grid_points, inclusive=True
    )
    return means_df.join(F.broadcast(quantiles_df), "feature").select(
        *means_df.columns, (rank_sum * 50.0 / grid_points).alias("percentile")
    )


def _get_available_features(
    population_df: DataFrame, features: Sequence[str]
) -> list[str]:
    missing_features = [name for name in features if name not in population_df.columns]
    if len(missing_features) == len(features):
        raise ValueError(
            f"The population has none of these features: {', '.join(features)}"
        )
    if missing_features:
        log.warning(
            "No percentiles for features that the population lacks: %s",
            ", ".join(missing_features),
        )
    return [name for name in features if name not in missing_features]
