"""Transform training documents into labelled feature rows."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.errors import TrainingDataError
from matchlens.functions.values import is_complete
from matchlens.operators.grouping import fill_missing_groups
from matchlens.schema import CLASSES, RANK_COLUMNS, STATISTICS, TRAIN_FEATURES

log = logging.getLogger(__name__)


class ClassCounts(NamedTuple):
    """Row counts per class, indexed by label."""

    normal: int
    banned: int

    def require(self, min_rows: int = 1) -> "ClassCounts":
        """Raise :class:`TrainingDataError` unless both classes have at least ``min_rows`` rows."""
        if min(self) < min_rows:
            raise TrainingDataError(
                f"Each class needs at least {min_rows} rows, but there are {self.normal} normal and "
                f"{self.banned} banned."
            )
        return self

    def report(self, stage: str) -> "ClassCounts":
        """Log the counts."""
        log.info(
            "%s: %d rows, %d normal and %d banned",
            stage,
            sum(self),
            self.normal,
            self.banned,
        )
        return self


def count_classes(df: DataFrame) -> ClassCounts:
    """Count both classes in one pass."""
    return ClassCounts(
        *df.agg(*(F.count_if(F.col("banned") == label) for label in CLASSES)).first()
    )


def flatten_participants(documents: DataFrame, label: int) -> DataFrame:
    """Explode ``participants`` into one labelled row per element, selecting fields by name.

    ``pos`` is the element's array index, offset by ``first_pos`` if that column exists.
    """
    offset = F.col("first_pos") if "first_pos" in documents.columns else F.lit(0)
    exploded_df = documents.select(
        "doc_id",
        offset.alias("first"),
        F.posexplode("participants").alias("place", "item"),
    )
    fields = (f"item.{name}" for name in ("playerId", *STATISTICS))
    return exploded_df.select(
        F.lit(label).alias("banned"),
        "doc_id",
        (F.col("first") + F.col("place")).alias("pos"),
        *fields,
    )


def label_participants(normal_df: DataFrame, banned_df: DataFrame) -> DataFrame:
    """Union the participants of both inputs, labelled by source, without any cleaning."""
    return flatten_participants(normal_df, 0).unionByName(
        flatten_participants(banned_df, 1)
    )


def is_trainable() -> Column:
    """Return true if no training feature is missing and both ranks are nonzero, so they can be inverted."""
    return is_complete(TRAIN_FEATURES, nonzero=RANK_COLUMNS)


def invert_ranks(df: DataFrame, rank_cols: Sequence[str] = RANK_COLUMNS) -> DataFrame:
    """Replace each rank with its reciprocal, so that higher is better. A rank of 0 becomes null."""
    return df.withColumns({name: F.try_divide(F.lit(1.0), name) for name in rank_cols})


def prepare_training_rows(df: DataFrame) -> DataFrame:
    """Filter to trainable rows, drop statistics that are not training features, and invert the ranks."""
    unused_cols = (name for name in STATISTICS if name not in TRAIN_FEATURES)
    return invert_ranks(df.filter(is_trainable()).drop(*unused_cols))


def class_sizes(df: DataFrame) -> DataFrame:
    """Compute class sizes and the imbalance ratio for all labelled rows (``raw``) and trainable rows (``prepared``)."""

    def build_stage_stats(stage: str, condition: Column) -> Column:
        normal_count, banned_count = (
            F.count_if(condition & (F.col("banned") == label)) for label in CLASSES
        )
        return F.struct(
            F.lit(stage).alias("stage"),
            (normal_count + banned_count).alias("total_rows"),
            normal_count.alias("normal_rows"),
            banned_count.alias("banned_rows"),
            F.try_divide(normal_count, banned_count).alias("imbalance_ratio"),
        )

    stages = F.array(
        build_stage_stats("raw", F.lit(True)),
        build_stage_stats("prepared", F.col("trainable")),
    )
    return (
        df.withColumn("trainable", is_trainable())
        .agg(stages.alias("stages"))
        .select(F.inline("stages"))
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Count, per class, the rows where each training feature is null, NaN, a zero rank, or the only invalid value.

    Rows are pre-aggregated by their invalid-value bitmasks, which have low cardinality.
    """

    def build_bitmask(predicate: str, features: Sequence[str]) -> Column:
        bits = (
            f"if({predicate.format(name)}, {1 << TRAIN_FEATURES.index(name)}, 0)"
            for name in features
        )
        return F.expr(" + ".join(bits))

    bitmask_counts = df.groupBy(
        "banned",
        build_bitmask("{} IS NULL", TRAIN_FEATURES).alias("nulls"),
        build_bitmask("isnan({})", TRAIN_FEATURES).alias("nans"),
        build_bitmask("{} = 0", RANK_COLUMNS).alias("zeros"),
    ).agg(F.count("*").alias("n"))
    conditions = {
        "total_rows": "true",
        "null_rows": "getbit(nulls, bit) = 1",
        "nan_rows": "getbit(nans, bit) = 1",
        "zero_rank_rows": "getbit(zeros, bit) = 1",
        "sole_cause_rows": "nulls + nans + zeros = shiftleft(1, bit)",
    }
    profile = (
        bitmask_counts.select(
            "*", F.posexplode(F.lit(list(TRAIN_FEATURES))).alias("bit", "feature")
        )
        .groupBy("banned", "feature")
        .agg(
            *(
                F.expr(f"sum(n) FILTER (WHERE {condition})").alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return fill_missing_groups(
        profile, list(conditions), banned=CLASSES, feature=TRAIN_FEATURES
    )
