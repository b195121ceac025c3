"""Exact and approximate quantiles of feature columns. Null and NaN values are always ignored."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.values import double_array, present
from matchlens.operators.grouping import unpivot_features, with_feature_names
from matchlens.operators.joins import prefilter
from matchlens.operators.ordering import with_running_totals
from matchlens.workspace import checkpoint

BANDS_PER_E_FOLD = 256
SKETCH_SIZE = 16_384
SKETCH_FAN_IN = 256


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per non-empty group and feature, with an exact quantile column for each named probability.

    The quantile for probability q is linearly interpolated at rank q * (n - 1) among the n sorted values. Spark's
    ``percentile`` gives the same result, but holds all of a group's distinct values in one task's memory. Here the
    first pass builds a histogram of narrow logarithmic buckets (fewer than 400,000 cover all doubles). The second
    pass sorts only the buckets containing a target rank, using a distributed sort to handle buckets of any size.
    """
    keys = [*group_cols, "feature_no"]
    target_ranks = {
        name: probability * (F.col("total") - 1)
        for name, probability in probabilities.items()
    }
    end_rank = F.col("through")
    start_rank = F.col("through") - F.col("n")
    has_target_rank = reduce(
        or_,
        (
            (start_rank <= F.ceil(rank)) & (F.floor(rank) < end_rank)
            for rank in target_ranks.values()
        ),
    )

    value = F.col("value")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BANDS_PER_E_FOLD)
    values_df = (
        unpivot_features(df, group_cols, features)
        .dropna(subset="value")
        .withColumn("band", bucket)
    )
    window = Window.partitionBy(*keys)
    bucket_keys = [*keys, "band"]
    buckets_df = checkpoint(
        values_df.groupBy(*bucket_keys)
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "through": F.sum("n").over(window.orderBy("band")),
                "total": F.sum("n").over(window),
            }
        )
        .filter(has_target_rank)
        .select(*bucket_keys, "total", start_rank.alias("below_band"))
    )

    counts_df = (
        prefilter(values_df, buckets_df, *bucket_keys)
        .groupBy(*bucket_keys, "value")
        .agg(F.count("*").alias("n"))
    )
    ranked_df = with_running_totals(
        counts_df.join(buckets_df, bucket_keys), bucket_keys, ["value"], ["n"]
    )
    bounds_df = ranked_df.withColumn(
        "through", F.col("below_band") + F.col("n_running")
    ).filter(has_target_rank)

    def interpolate(rank: Column) -> Column:
        lower, upper = (
            F.min(F.when(end_rank > index, value))
            for index in (F.floor(rank), F.ceil(rank))
        )
        return F.least(lower + (upper - lower) * F.min(rank - F.floor(rank)), upper)

    quantiles_df = bounds_df.groupBy(*keys).agg(
        *(interpolate(rank).alias(name) for name, rank in target_ranks.items())
    )
    return with_feature_names(quantiles_df, features)


def sketched_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    probabilities: Sequence[float],
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Return ``value_count`` and quantile ``estimates`` at ``probabilities`` for each non-empty group and feature.

    Builds KLL sketches (Karnin, Lang and Liberty, 2016) in one pass, with a rank error of about 0.02% at the default
    size. Sketches are merged in two stages, so no single task receives a sketch from every other task.
    """
    partial_df = df.groupBy(
        *group_cols, (F.spark_partition_id() / SKETCH_FAN_IN).cast("int").alias("lot")
    ).agg(
        F.array(*(F.count(present(name)) for name in features)).alias("counts"),
        F.array(
            *(F.kll_sketch_agg_double(present(name), sketch_size) for name in features)
        ).alias("sketches"),
    )
    merged_df = (
        partial_df.select(
            *group_cols,
            "counts",
            F.posexplode_outer("sketches").alias("feature_no", "sketch"),
        )
        .withColumn("n", F.col("counts")[F.col("feature_no")])
        .filter(F.col("n") > 0)
        .groupBy(*group_cols, "feature_no")
        .agg(
            F.sum("n").alias("value_count"),
            F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
    )
    estimates = F.kll_sketch_get_quantile_double("sketch", double_array(probabilities))
    return with_feature_names(
        merged_df.withColumn("estimates", estimates).drop("sketch"), features
    )
