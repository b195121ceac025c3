"""Build, inspect, split and rebalance training sets."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import features, sampling
from matchlens.operators.joins import salted_join
from matchlens.operators.neighbours import (
    APPROXIMATE_REACH,
    nearest_neighbours,
    neighbour_pairs,
)
from matchlens.operators.smote import synthetic_rows
from matchlens.schema import PLAYER_KEY, SEED, STATISTICS, TRAIN_FEATURES, TRAINING_KEY
from matchlens.sources.archive import parse_archive
from matchlens.sources.matches import (
    filter_active_squad_participants,
    explode_participants,
)
from matchlens.sources.players import get_latest_documents, parse_players
from matchlens.sources.population_files import (
    read_population_folder,
    write_population_folder,
)
from matchlens.sources.tables import Tables
from matchlens.sources.training_files import (
    COHORTS,
    read_training_documents,
    write_training_documents,
)
from matchlens.workspace import new_scratch_path, materialize, write_table

log = logging.getLogger(__name__)


def labelled_archive_rows(archive: DataFrame, player_responses: DataFrame) -> DataFrame:
    """Label active squad participants in archived matches with their own ban status, dropping unknown players.

    Labelling a whole match by its source cohort would mark a cheater's opponents as banned.
    """
    matches = filter_active_squad_participants(parse_archive(archive)).select(
        "match_id", "platform", "is_readable", "participants"
    )
    matches = materialize(matches, "archived-matches")
    corrupt_count, example_id = (
        matches.filter(~F.col("is_readable"))
        .agg(F.count("*"), F.min("match_id"))
        .first()
    )
    if corrupt_count:
        log.warning(
            "Skipped %d archived matches whose body is broken, such as %s",
            corrupt_count,
            example_id,
        )
    players = get_latest_documents(parse_players(player_responses), ["is_banned"])
    joined = salted_join(
        explode_participants(matches, "match_id", "platform"),
        players,
        PLAYER_KEY,
        spread_by=["match_id"],
    )
    return joined.select(
        "match_id",
        "item_pos",
        "playerId",
        F.col("is_banned").cast("int").alias("banned"),
        *STATISTICS,
    )


def prepared_rows(tables: Tables) -> DataFrame:
    """Return the complete training rows of both classes, with ranks converted to reciprocals."""
    return features.prepare_training_rows(
        features.label_participants(
            tables["normal_documents"], tables["banned_documents"]
        )
    )


def build_training_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write normal and banned training documents from the match archive and return the labelled rows."""
    tables = Tables(spark, data_dir)
    labelled = materialize(
        labelled_archive_rows(tables["match_archive"], tables["player_responses"]),
        "labelled",
    )
    write_training_documents(
        labelled, output or new_scratch_path(spark, "training-documents")
    )
    return labelled


def prepare_archived_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the archive to JSON training documents, then to prepared rows keyed by match and position."""
    output = output or new_scratch_path(spark, "training-documents")
    build_training_documents(spark, data_dir, output)
    inputs = (
        read_training_documents(spark, f"{output}/{cohort}", multi_line=False)
        for cohort in COHORTS
    )
    return features.prepare_training_rows(
        features.label_participants(*inputs)
    ).withColumnRenamed("doc_id", "match_id")


def export_population_baseline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export complete training rows as baseline CSV, without transformation or oversampling, and read them back."""
    output = output or new_scratch_path(spark, "baseline")
    write_population_folder(
        label_and_union(spark, data_dir).filter(features.is_trainable()), output
    )
    return read_population_folder(spark, output).drop("file_id")


def label_and_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten both training inputs, label them by source and union them without cleaning."""
    tables = Tables(spark, data_dir)
    return features.label_participants(
        tables["normal_documents"], tables["banned_documents"]
    )


def prepare_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training set: complete, labelled rows with both ranks converted to reciprocals."""
    prepared = write_table(
        prepared_rows(Tables(spark, data_dir)),
        output or new_scratch_path(spark, "prepared"),
    )
    features.count_classes(prepared).report("Prepared")
    return prepared


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class sizes and imbalance ratio before and after dropping incomplete rows."""
    return features.class_sizes(label_and_union(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing or invalid values that exclude rows from training, per class and feature."""
    return features.profile_missing_values(label_and_union(spark, data_dir))


def balance_training_set(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Keep all normal rows, and oversample the banned rows to about the same number."""
    prepared = prepared_rows(Tables(spark, data_dir))
    counts = features.count_classes(prepared).report("Before balancing")
    balanced = sampling.balance_classes(prepared, seed=seed, counts=counts)
    counts._replace(banned=balanced.filter(F.col("banned") == 1).count()).report(
        "After balancing"
    )
    return balanced.select(*TRAINING_KEY, "copy_no", *TRAIN_FEATURES)


def split_by_row(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Hold out a random 30% of the prepared rows."""
    return sampling.split_rows(
        prepared_rows(Tables(spark, data_dir)).select(*TRAINING_KEY), seed=seed
    )


def split_by_player(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Hold out a random 30% of the players so that models are evaluated on unseen players."""
    return sampling.split_players(
        prepared_rows(Tables(spark, data_dir)).select(*TRAINING_KEY, "playerId"),
        seed=seed,
    )


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign the prepared rows to three folds, stratified by class."""
    return sampling.assign_folds(
        prepared_rows(Tables(spark, data_dir)).select(*TRAINING_KEY), seed=seed
    )


def minority_neighbours(
    spark: SparkSession, data_dir: str, reach: float = 1.0
) -> DataFrame:
    """Find the exact five nearest neighbours of each row within the banned class."""
    banned_df = features.prepare_training_rows(
        features.flatten_participants(Tables(spark, data_dir)["banned_documents"], 1)
    )
    key_cols = ["doc_id", "pos"]
    return neighbour_pairs(
        nearest_neighbours(banned_df, key_cols, TRAIN_FEATURES, reach=reach), key_cols
    )


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per row within the banned class, searching only the closest cells."""
    return minority_neighbours(spark, data_dir, APPROXIMATE_REACH)


def smote_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate SMOTE rows by interpolating between minority-class neighbours until the classes are balanced."""
    return synthetic_rows(prepared_rows(Tables(spark, data_dir)), seed=seed)


def split_leakage_audit(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Measure train/test leakage when oversampling before versus after the split."""
    row_keys = materialize(
        prepared_rows(Tables(spark, data_dir)).select(*TRAINING_KEY), "keys"
    )
    counts = features.count_classes(row_keys)
    oversampled_df = sampling.balance_classes(row_keys, seed=seed, counts=counts)
    split_df = sampling.split_rows(row_keys, seed=seed)
    train_df = sampling.balance_classes(
        split_df.filter(~F.col("is_test")), seed=seed
    ).drop("copy_no")
    scenarios = {
        "balance_first": sampling.split_rows(
            oversampled_df, [*TRAINING_KEY, "copy_no"], seed=seed
        ),
        "split_first": train_df.unionByName(split_df.filter("is_test")),
    }
    size_cols = [
        F.lit(size).cast("bigint").alias(f"{name}_rows")
        for name, size in counts._asdict().items()
    ]
    audits = (
        sampling.leakage(df).select(F.lit(order).alias("step_order"), *size_cols, "*")
        for order, df in scenarios.items()
    )
    return reduce(DataFrame.union, audits)
