"""Flag matches with extreme statistics, and drop outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.values import present
from matchlens.operators.joins import salted_join
from matchlens.operators.quantiles import exact_quantiles
from matchlens.schema import ANOMALY_FEATURES
from matchlens.workspace import materialize

ANOMALY_QUANTILE = 0.99
MAX_WINDOW_ROWS = 100_000


def _add_anomaly_flags(df: DataFrame, thresholds: Mapping[str, Column]) -> DataFrame:
    """Add each feature's threshold as ``_p99`` and a non-null ``_anomaly`` flag for values at or above it."""
    df = df.withColumns(
        {f"{name}_p99": threshold for name, threshold in thresholds.items()}
    )
    return df.withColumns(
        {
            f"{name}_anomaly": F.coalesce(
                present(name) >= F.col(f"{name}_p99"), F.lit(False)
            )
            for name in thresholds
        }
    )


def flag_in_small_groups(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str] = ANOMALY_FEATURES
) -> DataFrame:
    """Flag values at or above their group's 99th percentile. Each group must fit in a single task."""
    group_window = Window.partitionBy(*group_cols)
    return _add_anomaly_flags(
        df,
        {
            name: F.percentile(present(name), ANOMALY_QUANTILE).over(group_window)
            for name in features
        },
    )


def flag_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    row_key: Sequence[str],
    features: Sequence[str] = ANOMALY_FEATURES,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Flag values at or above their group's 99th percentile, for groups of any size with non-null keys.

    Small groups use a single window. Skewed groups, such as the bots' shared account, use distributed
    percentiles, so their rows are never shuffled into one partition.
    """
    group_sizes = df.groupBy(*group_cols).agg(F.count("*").alias("_size"))
    large_groups = materialize(
        group_sizes.filter(F.col("_size") > max_window_rows), "large-groups"
    )
    if large_groups.isEmpty():
        return flag_in_small_groups(df, group_cols, features)

    skewed_df = salted_join(df, large_groups, group_cols, row_key)
    percentiles = exact_quantiles(
        skewed_df, group_cols, features, {"p99": ANOMALY_QUANTILE}
    )
    threshold_map = F.map_from_entries(
        F.collect_list(F.struct("feature", "p99"))
    ).alias("_limits")
    thresholds = materialize(
        large_groups.join(
            percentiles.groupBy(*group_cols).agg(threshold_map),
            list(group_cols),
            "left",
        ),
        "group-limits",
    )

    joined_df = salted_join(df, thresholds, group_cols, row_key, "left")
    small_flagged_df = flag_in_small_groups(
        joined_df.filter(F.col("_size").isNull()), group_cols, features
    )
    large_flagged_df = _add_anomaly_flags(
        joined_df.filter(F.col("_size").isNotNull()),
        {name: F.col("_limits")[name] for name in features},
    )
    return small_flagged_df.unionByName(large_flagged_df).drop("_size", "_limits")


def flag_against_population(
    df: DataFrame, population: DataFrame, features: Sequence[str] = ANOMALY_FEATURES
) -> DataFrame:
    """Flag values at or above the 99th percentile of the whole population."""
    thresholds = dict(
        exact_quantiles(population, [], features, {"p99": ANOMALY_QUANTILE}).collect()
    )
    return _add_anomaly_flags(
        df, {name: F.lit(thresholds.get(name)).cast("double") for name in features}
    )


def drop_outliers(
    df: DataFrame,
    features: Sequence[str] = ANOMALY_FEATURES,
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Keep rows whose features all lie within ``iqr_multiplier`` interquartile ranges of the quartiles (Tukey's fences).

    The bounds are collected as literals to allow predicate pushdown.
    """
    for feature, q1, q3 in exact_quantiles(
        df, [], features, {"q1": 0.25, "q3": 0.75}
    ).collect():
        margin = iqr_multiplier * (q3 - q1)
        df = df.filter(F.col(feature).between(q1 - margin, q3 + margin))
    return df
