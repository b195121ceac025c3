"""Descriptive statistics for normal and banned rows. Null and NaN values are excluded per feature."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.student import two_sided_p_value
from matchlens.functions.values import present
from matchlens.operators.grouping import (
    unpivot_features,
    with_feature_names,
    fill_missing_groups,
)
from matchlens.operators.quantiles import exact_quantiles
from matchlens.schema import CLASSES

SIGNIFICANCE = 0.001
HISTOGRAM_BINS = 20


def describe_features(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute counts, mean, sample variance, min and max per group and feature. Spark prunes unused aggregates."""
    # Force the variance of a constant feature to 0, since merging partial variances can introduce rounding error.
    has_variance = (F.min("value") < F.max("value")).cast("int")
    stats = (
        unpivot_features(df, group_cols, features)
        .groupBy(*group_cols, "feature_no")
        .agg(
            F.count("value").alias("value_count"),
            (F.count("*") - F.count("value")).alias("missing_count"),
            F.avg("value").alias("mean"),
            (F.var_samp("value") * has_variance).alias("variance"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return with_feature_names(stats, features)


def welch_test(
    df: DataFrame, features: Sequence[str], significance: float = SIGNIFICANCE
) -> DataFrame:
    """Run Welch's t-test on each feature (banned mean minus normal mean).

    The test result is null if either class has fewer than two values or both have zero variance.
    """

    def class_value(label: int, value: Column) -> Column:
        return F.max(F.when(F.col("banned") == label, value))

    stats = describe_features(df, ["banned"], features)
    count = F.col("value_count")
    mean = F.col("mean")
    se_squared = F.try_divide("variance", "value_count")
    total_se_squared = class_value(0, se_squared) + class_value(1, se_squared)
    test_results = stats.groupBy("feature").agg(
        class_value(0, count).alias("normal_n"),
        class_value(1, count).alias("banned_n"),
        class_value(0, mean).alias("normal_mean"),
        class_value(1, mean).alias("banned_mean"),
        F.try_divide(
            class_value(1, mean) - class_value(0, mean), F.sqrt(total_se_squared)
        ).alias("t_statistic"),
        F.try_divide(
            total_se_squared**2, F.sum(F.try_divide(se_squared**2, count - 1))
        ).alias("degrees_of_freedom"),
    )
    return (
        fill_missing_groups(test_results, ["normal_n", "banned_n"], feature=features)
        .withColumn(
            "p_value",
            two_sided_p_value(F.col("t_statistic"), F.col("degrees_of_freedom")),
        )
        .withColumn("significant", F.col("p_value") < significance)
    )


def class_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean per class and feature, both raw and min-max scaled using the range across both classes."""
    stats = describe_features(df, ["banned"], features)
    feature_window = Window.partitionBy("feature")
    feature_min = F.min("min_value").over(feature_window)
    feature_max = F.max("max_value").over(feature_window)
    clamped_mean = F.when(
        F.col("mean").isNotNull(), F.least(F.greatest("mean", "min_value"), "max_value")
    )
    scaled_mean = F.try_divide(clamped_mean - feature_min, feature_max - feature_min)
    profile = stats.select(
        "banned", "feature", "value_count", "mean", scaled_mean.alias("scaled_mean")
    )
    return fill_missing_groups(
        profile, ["value_count"], banned=CLASSES, feature=features
    )


def class_summary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quartiles per class and feature."""
    stats = describe_features(df, ["banned"], features).withColumn(
        "stddev", F.sqrt("variance")
    )
    quartiles = exact_quantiles(
        df, ["banned"], features, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    count_cols = ["value_count", "missing_count"]
    summary = stats.join(quartiles, ["banned", "feature"], "left").select(
        "banned",
        "feature",
        *count_cols,
        "mean",
        "stddev",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    )
    return fill_missing_groups(summary, count_cols, banned=CLASSES, feature=features)


def correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute Pearson correlations over pairwise-complete rows. The result is null if either variable is constant."""
    names = sorted(variables)
    num_vars = len(names)
    own_idx, other_idx = F.col("own"), F.col("other")
    count = F.min("n")
    centred_norm = F.when(
        F.col("varies"), F.sqrt(F.col("squares") - F.col("total") ** 2 / F.col("n"))
    )
    co_moment = F.min("product") - F.product("total") / count
    pair_correlations = (
        _pair_sums(df, names)
        .groupBy(
            (
                F.least(own_idx, other_idx) * num_vars + F.greatest(own_idx, other_idx)
            ).alias("pair")
        )
        .agg(
            count.alias("pair_rows"),
            F.when(
                F.bool_and("varies"), F.try_divide(co_moment, F.product(centred_norm))
            ).alias("correlation"),
        )
    )
    pair_ids = [a * num_vars + b for a, b in combinations(range(num_vars), 2)]
    return fill_missing_groups(pair_correlations, ["pair_rows"], pair=pair_ids).select(
        F.lit(names)[(F.col("pair") / num_vars).cast("int")].alias("feature_a"),
        F.lit(names)[F.col("pair") % num_vars].alias("feature_b"),
        "pair_rows",
        present("correlation").alias("correlation"),
    )


def _pair_sums(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute sums for each mean-centred variable (``own``) over rows where ``other`` is also present.

    Rows are pre-aggregated by null bitmask, so each row is exploded once per variable rather than once per pair.
    """
    means = df.agg(*(F.avg(present(name)) for name in names)).first()
    centred_values = F.array(
        *(present(name) - (mean or 0.0) for name, mean in zip(names, means))
    )
    null_mask = F.expr(
        " + ".join(f"if(values[{i}] IS NULL, {1 << i}, 0)" for i in range(len(names)))
    )
    products = F.expr(
        f"array({', '.join(f'sum(x * values[{i}])' for i in range(len(names)))})"
    )
    partial_sums = (
        df.select(centred_values.alias("values"))
        .withColumn("gaps", null_mask)
        .select("*", F.posexplode_outer("values").alias("own", "x"))
        .groupBy("gaps", "own")
        .agg(
            F.count("x").alias("n"),
            F.sum("x").alias("total"),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
            products.alias("products"),
        )
    )
    return (
        partial_sums.select(
            "*", F.posexplode_outer("products").alias("other", "product")
        )
        .filter(F.col("product").isNotNull() & (F.col("own") != F.col("other")))
        .groupBy("own", "other")
        .agg(
            *(F.sum(name).alias(name) for name in ("n", "total", "product")),
            F.sum(F.col("products")[F.col("own")]).alias("squares"),
            (F.min("low") < F.max("high")).alias("varies"),
        )
    )


def histograms(
    df: DataFrame, features: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms with the same bin edges for both classes, including empty bins."""
    values = unpivot_features(df, ["banned"], features).dropna()
    ranges = values.groupBy("feature_no").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    low = F.col("low")
    value_range = F.col("high") - F.col("low")
    bin_idx = F.coalesce(
        F.floor(F.try_divide(bins * (F.col("value") - low), value_range)), F.lit(0)
    )
    counts = (
        values.join(F.broadcast(ranges), "feature_no")
        .groupBy(
            *ranges.columns,
            "banned",
            F.least(bin_idx, F.lit(bins - 1)).cast("int").alias("bin_no"),
        )
        .agg(F.count("*").alias("row_count"))
    )
    bin_key = F.struct("banned", "bin_no")
    return (
        with_feature_names(counts, features)
        .groupBy("feature", "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_key, "row_count"))).alias(
                "cells"
            )
        )
        .withColumn("banned", F.explode(F.lit(list(CLASSES))))
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            "feature",
            "banned",
            "bin_no",
            (low + F.col("bin_no") * value_range / bins).alias("bin_low"),
            (low + (F.col("bin_no") + 1) * value_range / bins).alias("bin_high"),
            F.coalesce(F.col("cells")[bin_key], F.lit(0)).alias("row_count"),
        )
    )


def banned_z_scores(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute z-scores of each banned player's feature means, using the normal class's mean and standard deviation."""
    banned_df = df.filter((F.col("banned") == 1) & F.col("playerId").isNotNull())
    player_stats = describe_features(banned_df, ["playerId"], features).select(
        "playerId", "feature", "value_count", F.col("mean").alias("player_mean")
    )
    baseline = describe_features(df.filter(F.col("banned") == 0), [], features).select(
        "feature", "mean", "variance"
    )
    z_score = F.try_divide(F.col("player_mean") - F.col("mean"), F.sqrt("variance"))
    return player_stats.join(F.broadcast(baseline), "feature").select(
        *player_stats.columns, z_score.alias("z_score")
    )


def count_by_survival_and_kills(df: DataFrame) -> DataFrame:
    """Count rows by class, whole minutes survived and number of kills."""
    return (
        df.dropna(subset=["timeSurvived", "kills"])
        .groupBy(
            "banned",
            F.floor(F.col("timeSurvived") / 60).alias("survived_minutes"),
            "kills",
        )
        .agg(F.count("*").alias("row_count"))
    )
