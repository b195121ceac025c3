"""Helpers for grouping, deduplicating and reshaping DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.values import present


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the smallest ``order_by`` value.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return _deduplicate_by_key(df, keys, order_by, columns, F.min_by)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the largest ``order_by`` value; see :func:`first_per_key`."""
    return _deduplicate_by_key(df, keys, order_by, columns, F.max_by)


def _deduplicate_by_key(df, keys, order_by, columns, agg_func) -> DataFrame:
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(agg_func(F.struct(*columns), order_by).alias("chosen"))
        .select(*keys, "chosen.*")
    )


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot feature columns into (``id_cols``, feature_no, value) rows, with null for missing values.

    Indices are cheaper grouping keys than names. Use :func:`with_feature_names` to restore the names afterwards.
    """
    return df.select(
        *id_cols,
        F.posexplode(F.array(*map(present, features))).alias("feature_no", "value")
    )


def with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``feature_no`` index with the corresponding ``feature`` name."""
    named_df = df.withColumn("feature_no", F.lit(list(features))[F.col("feature_no")])
    return named_df.withColumnRenamed("feature_no", "feature")


def build_group_combinations(
    spark: SparkSession, **group_values: Sequence
) -> DataFrame:
    """Return the Cartesian product of the values given for each column. Intended for short value lists."""
    combinations_df = spark.range(1, numPartitions=1).select()
    for name, values in group_values.items():
        combinations_df = combinations_df.withColumn(
            name, F.explode(F.lit(list(values)))
        )
    return combinations_df


def fill_missing_groups(
    summary_df: DataFrame, count_cols: Sequence[str], **group_values: Sequence
) -> DataFrame:
    """Return a row for every combination of ``group_values``, filling ``count_cols`` with 0 for empty groups."""
    combinations_df = build_group_combinations(summary_df.sparkSession, **group_values)
    return combinations_df.join(summary_df, list(group_values), "left").fillna(
        0, subset=list(count_cols)
    )
