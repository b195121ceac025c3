"""Exploratory analysis of banned and normal rows in the population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.values import is_complete
from matchlens.operators import statistics
from matchlens.operators.anomalies import drop_outliers, flag_in_groups
from matchlens.operators.quantiles import sketched_quantiles
from matchlens.schema import ANOMALY_FEATURES, STATISTICS, TRAIN_FEATURES
from matchlens.sources.tables import Tables

TESTED_FEATURES = ("kills", "headshotKills", "damageDealt", "win")
PERCENTILE_LEVELS = (25, 50, 75, 99)


def _read_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["population"]


def cohort_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test between banned and normal rows for kills, headshots, damage and win rate."""
    population = _read_population(spark, data_dir).withColumn(
        "win", (F.col("winPlace") == 1).cast("int")
    )
    return statistics.welch_test(population, TESTED_FEATURES)


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min-max scaled mean of each statistic per class, for a radar chart."""
    return statistics.class_profile(_read_population(spark, data_dir), STATISTICS)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among all statistics and the ban label."""
    return statistics.correlations(
        _read_population(spark, data_dir), [*STATISTICS, "banned"]
    )


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of each statistic per class."""
    return statistics.histograms(_read_population(spark, data_dir), STATISTICS)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and exact quartiles of each statistic per class."""
    return statistics.class_summary(_read_population(spark, data_dir), STATISTICS)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of each statistic per class, in a single scan."""
    probabilities = [level / 100 for level in PERCENTILE_LEVELS]
    sketches = sketched_quantiles(
        _read_population(spark, data_dir), ["banned"], STATISTICS, probabilities
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILE_LEVELS)), "estimates")
    )
    return sketches.select(
        "*", exploded_estimates.alias("percent_point", "estimate")
    ).select("banned", "feature", "percent_point", "value_count", "estimate")


def filter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete rows, then outliers in damage, kills or longest kill.

    The training jobs skip this step, because cheaters are the outliers.
    """
    complete_rows = _read_population(spark, data_dir).filter(
        is_complete(TRAIN_FEATURES)
    )
    return drop_outliers(
        complete_rows.select("row_id", "playerId", "banned", *ANOMALY_FEATURES)
    )


def player_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows at or above the player's own 99th percentile of damage, kills or longest kill."""
    player_rows = _read_population(spark, data_dir).filter(
        F.col("playerId").isNotNull()
    )
    flagged = flag_in_groups(
        player_rows.select("row_id", "playerId", *ANOMALY_FEATURES),
        ["playerId"],
        ["row_id"],
    )
    result_columns = (
        f"{name}_{suffix}" for suffix in ("p99", "anomaly") for name in ANOMALY_FEATURES
    )
    return flagged.select("row_id", "playerId", *result_columns)


def banned_anomaly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of each banned player's mean statistics against the normal rows, for a heatmap."""
    return statistics.banned_z_scores(_read_population(spark, data_dir), STATISTICS)


def survival_kills_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by class, minutes survived and kills, for a scatter chart."""
    return statistics.count_by_survival_and_kills(_read_population(spark, data_dir))
