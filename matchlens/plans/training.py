"""Train, tune, compare and publish detectors."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.scores import is_positive, probability_of
from matchlens.functions.values import is_complete
from matchlens.operators import features, metrics, risk, sampling, tuning
from matchlens.operators.learning import (
    SERVING_FEATURE_SET,
    TRAINING_FEATURE_SET,
    Detector,
    FeatureSet,
    TrainingSet,
)
from matchlens.operators.recipes import Boosting, Forest, Recipe
from matchlens.operators.scoring import unpivot_scores, score_rows
from matchlens.operators.smote import synthetic_rows
from matchlens.plans.datasets import (
    label_and_union,
    labelled_archive_rows,
    prepared_rows,
)
from matchlens.plans.players import player_history
from matchlens.schema import (
    MODELS,
    PLAYER_KEY,
    SERVE_FEATURES,
    TRAIN_FEATURES,
    TRAINING_KEY,
)
from matchlens.sources.model_nodes import build_node_table
from matchlens.sources.tables import Tables
from matchlens.workspace import (
    new_scratch_path,
    materialize,
    require_unused_path,
    write_table,
)

log = logging.getLogger(__name__)

RATE_METRICS = ("accuracy", "error_rate", "precision", "recall", "f1")
DEFAULT_MODELS = {"boosted": Boosting(), "forest": Forest()}


def _fit_all(
    rows: DataFrame,
    models: Mapping[str, Recipe],
    feature_set: FeatureSet = TRAINING_FEATURE_SET,
) -> dict[str, Detector]:
    return dict(
        zip(
            models,
            TrainingSet(rows, feature_set).fit_all(
                [(recipe, 0) for recipe in models.values()]
            ),
        )
    )


def _save_and_load(
    detectors: Mapping[str, Detector], folder: str
) -> dict[str, Detector]:
    for name, detector in detectors.items():
        detector.save(f"{folder}/{name}")
    return {name: Detector.load(f"{folder}/{name}") for name in detectors}


def _oversample_with_smote(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Balance the classes with SMOTE. ``synthetic_no`` is null for original rows, and ``keys`` for synthetic rows."""
    synthetic_df = synthetic_rows(rows, keys).select(
        "synthetic_no", "banned", *TRAIN_FEATURES
    )
    original_df = rows.select("banned", *keys, *TRAIN_FEATURES)
    return materialize(
        original_df.unionByName(synthetic_df, allowMissingColumns=True), "equalized"
    )


def _with_prediction(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("prediction", is_positive(F.col("probability")))


def _compute_test_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute confusion matrix counts, rate metrics and ROC AUC per ``model``."""
    auc_df = metrics.exact_auc(scored_df, ["model"]).select("model", "roc_auc")
    return metrics.with_rates(metrics.outcome_counts(scored_df, ["model"])).join(
        auc_df, "model"
    )


def _train_for_serving(
    spark: SparkSession, data_dir: str, parameters: Recipe, output: str | None
):
    population_df = Tables(spark, data_dir)["population"].filter(
        is_complete(SERVE_FEATURES)
    )
    split_df = sampling.split_rows(population_df, ["row_id"])
    detector = TrainingSet(split_df.filter(~F.col("is_test")), SERVING_FEATURE_SET).fit(
        parameters
    )
    detector.save(output or new_scratch_path(spark, "model"))
    return _with_prediction(
        detector.score(split_df).select("row_id", "banned", "is_test", "probability")
    )


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Boosting = Boosting(),
) -> DataFrame:
    """Fit and save boosted trees on 70% of the population using the serving features, and score both splits."""
    return _train_for_serving(spark, data_dir, parameters, output)


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Forest = Forest(),
) -> DataFrame:
    """Fit and save a random forest on 70% of the population using the serving features, and score both splits."""
    return _train_for_serving(spark, data_dir, parameters, output)


def train_detector_split_first(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    parameters: Boosting = Boosting(),
) -> DataFrame:
    """Train without leakage: split by player, oversample only the training set, and test at the true class ratio."""
    split_df = materialize(
        sampling.split_players(prepared_rows(Tables(spark, data_dir))), "split"
    )
    train_df = split_df.filter(~F.col("is_test"))
    features.count_classes(train_df).require().report("Training side")
    detector = TrainingSet(_oversample_with_smote(train_df, ["doc_id", "pos"])).fit(
        parameters
    )
    detector.save(output or new_scratch_path(spark, "model"))
    scored_df = materialize(
        detector.score_prepared(split_df).select(
            *TRAINING_KEY, "playerId", "is_test", "probability"
        ),
        "scored",
    )
    scored_test_df = scored_df.filter("is_test").withColumn("model", F.lit("boosted"))
    for row in (
        _compute_test_metrics(scored_test_df).select(*RATE_METRICS, "roc_auc").collect()
    ):
        log.info("Test metrics: %s", row.asDict())
    return _with_prediction(scored_df)


def cross_validate_boosted(
    spark: SparkSession, data_dir: str, parameters: Boosting = Boosting()
) -> DataFrame:
    """Return the out-of-fold probability of each prepared row, along with its fold's ROC AUC."""
    scored_df = tuning.out_of_fold_scores(
        prepared_rows(Tables(spark, data_dir)), parameters
    )
    scored_df = materialize(
        scored_df.select(*TRAINING_KEY, "fold", "probability"), "scored"
    )
    fold_auc_df = metrics.exact_auc(scored_df, ["fold"]).select(
        "fold", F.col("roc_auc").alias("fold_auc")
    )
    return scored_df.join(F.broadcast(fold_auc_df), "fold").select(
        *scored_df.columns, "fold_auc"
    )


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, parameters: Boosting = Boosting()
) -> DataFrame:
    """Compute training and test log loss after each boosting round, to show where overfitting starts."""
    split_df = materialize(
        sampling.split_rows(prepared_rows(Tables(spark, data_dir))), "split"
    )
    train_df = split_df.filter(~F.col("is_test"))
    test_df = split_df.filter("is_test")
    detector = TrainingSet(train_df).fit(parameters)
    row_count = split_df.count()
    losses = zip(detector.loss_per_tree(train_df), detector.loss_per_tree(test_df))
    return spark.createDataFrame(
        [
            (round_no, row_count, *round_losses)
            for round_no, round_losses in enumerate(losses, start=1)
        ],
        "round_no int, prepared_rows bigint, train_log_loss double, test_log_loss double",
    )


def compare_models(
    spark: SparkSession, data_dir: str, models: Mapping[str, Recipe] = DEFAULT_MODELS
) -> DataFrame:
    """Train boosted trees and a random forest on the same balanced rows, and return test metrics per model."""
    split_df = materialize(
        sampling.split_rows(prepared_rows(Tables(spark, data_dir))), "split"
    )
    detectors = _fit_all(
        sampling.balance_classes(split_df.filter(~F.col("is_test"))), models
    )
    test_df = split_df.filter("is_test")
    for name, detector in detectors.items():
        test_df = detector.score_prepared(test_df, f"{name}_probability")
    return _compute_test_metrics(
        materialize(unpivot_scores(test_df, ["banned"], list(models)), "scored")
    ).select(
        "model",
        F.lit(split_df.count()).cast("bigint").alias("prepared_rows"),
        sum(map(F.col, metrics.OUTCOMES)).alias("test_rows"),
        *metrics.OUTCOMES,
        *(metric for metric in RATE_METRICS if metric != "error_rate"),
        "roc_auc",
    )


def model_save_reload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: Mapping[str, Recipe] = DEFAULT_MODELS,
) -> DataFrame:
    """Save and reload both model types, and score the raw population before and after the round trip."""
    fitted = _fit_all(prepared_rows(Tables(spark, data_dir)), models)
    reloaded = _save_and_load(fitted, output or new_scratch_path(spark, "models"))
    df = Tables(spark, data_dir)["population"].filter(features.is_trainable())
    for name in models:
        df = reloaded[name].score(
            fitted[name].score(df, f"{name}_before"), f"{name}_after"
        )
    stack_args = ", ".join(f"'{name}', {name}_before, {name}_after" for name in models)
    stack_expr = F.expr(
        f"stack({len(models)}, {stack_args}) AS (model, probability_before, probability_after)"
    )
    return df.select("row_id", "banned", stack_expr).select(
        "row_id", "model", "banned", "probability_before", "probability_after"
    )


def retrain_and_rescore(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: Mapping[str, Recipe] = DEFAULT_MODELS,
) -> DataFrame:
    """Add the archived matches to the training data, refit and save both models, and recompute all risk summaries."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "retrained")
    summary_path = require_unused_path(spark, f"{output}/summary")
    archived_df = labelled_archive_rows(
        tables["match_archive"], tables["player_responses"]
    )
    combined_df = label_and_union(spark, data_dir).unionByName(
        archived_df, allowMissingColumns=True
    )
    prepared_df = materialize(features.prepare_training_rows(combined_df), "prepared")
    class_counts = features.count_classes(prepared_df).report("Prepared")
    balanced_df = sampling.balance_classes(
        prepared_df, [*TRAINING_KEY, "match_id", "item_pos"], counts=class_counts
    )
    detectors = _save_and_load(_fit_all(balanced_df, models), f"{output}/models")

    scored_df = score_rows(player_history(spark, data_dir), detectors)
    summary_df = risk.summarize_players(
        scored_df, F.count(probability_of(MODELS[0])).alias("scored_rows")
    )
    training_row_count = F.lit(sum(class_counts)).cast("bigint").alias("training_rows")
    return write_table(
        summary_df.select(
            *PLAYER_KEY, training_row_count, *summary_df.drop(*PLAYER_KEY).columns
        ),
        summary_path,
    )


def publish_served_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: Mapping[str, Recipe] = DEFAULT_MODELS,
) -> DataFrame:
    """Fit both serving models on the whole population, and write them as the node table used by the analysis jobs."""
    path = require_unused_path(
        spark, f"{output or new_scratch_path(spark, 'served')}/model_nodes.parquet"
    )
    population_df = Tables(spark, data_dir)["population"].filter(
        is_complete(SERVE_FEATURES)
    )
    return write_table(
        build_node_table(
            spark, list(_fit_all(population_df, models, SERVING_FEATURE_SET).values())
        ).repartition(1),
        path,
    )


def random_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    candidates: Sequence[Boosting] | None = None,
) -> DataFrame:
    """Evaluate 50 random boosted-tree candidates by 3-fold cross-validated ROC AUC, then refit and save the best."""
    result = tuning.search(
        prepared_rows(Tables(spark, data_dir)), candidates or tuning.draw_candidates()
    )
    result.detector.save(output or new_scratch_path(spark, "model"))
    return result.table(spark)


def train_detector(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    candidates: Sequence[Boosting] | None = None,
) -> DataFrame:
    """Run the full training pipeline on the two document tables; see :func:`train_from_documents`."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "detector")
    return train_from_documents(
        tables["normal_documents"], tables["banned_documents"], output, candidates
    )


def train_from_documents(
    normal: DataFrame,
    banned: DataFrame,
    output: str,
    candidates: Sequence[Boosting] | None = None,
) -> DataFrame:
    """Prepare, oversample, split, apply SMOTE, tune, refit and evaluate, then return a one-row summary.

    Writes ``model``, ``candidates``, ``roc_curve`` and ``confusion_matrix`` under ``output``. Oversampling runs
    before the split, so duplicates of banned training rows leak into the test set and inflate the metrics.
    Use :func:`train_detector_split_first` to estimate performance on unseen players.
    """
    spark = normal.sparkSession
    paths = {
        name: require_unused_path(spark, f"{output}/{name}")
        for name in ("candidates", "roc_curve", "confusion_matrix")
    }
    prepared_df = materialize(
        features.prepare_training_rows(features.label_participants(normal, banned)),
        "prepared",
    )
    original_counts = features.count_classes(prepared_df).report("Before balancing")
    oversampled_key = [*TRAINING_KEY, "copy_no"]
    split_df = materialize(
        sampling.split_rows(
            sampling.balance_classes(prepared_df, counts=original_counts),
            oversampled_key,
        ),
        "split",
    )
    balanced_counts = features.count_classes(split_df).report("After balancing")
    train_df = _oversample_with_smote(
        split_df.filter(~F.col("is_test")), oversampled_key[1:]
    )

    result = tuning.search(
        train_df,
        candidates or tuning.draw_candidates(),
        [*oversampled_key, "synthetic_no"],
    )
    log.info(
        "Best parameters: %s, with a cross-validated AUC of %.4f",
        result.best,
        result.best_auc,
    )
    result.detector.save(f"{output}/model")
    result.table(spark).write.parquet(paths["candidates"])

    scored_test_df = result.detector.score_prepared(split_df.filter("is_test"))
    scored_test_df = materialize(
        scored_test_df.select(F.lit("boosted").alias("model"), "banned", "probability"),
        "scored",
    )
    metrics.roc_points(scored_test_df, [], spark.range(1)).write.parquet(
        paths["roc_curve"]
    )
    metrics.confusion_cells(
        metrics.outcome_counts(scored_test_df, []), []
    ).write.parquet(paths["confusion_matrix"])

    row_counts = {
        "normal_rows": original_counts.normal,
        "banned_rows": original_counts.banned,
        "balanced_rows": sum(balanced_counts),
        "test_rows": scored_test_df.count(),
        "synthetic_rows": train_df.filter(F.col("synthetic_no").isNotNull()).count(),
    }
    return _compute_test_metrics(scored_test_df).select(
        *(
            F.lit(count).cast("bigint").alias(name)
            for name, count in row_counts.items()
        ),
        *(F.lit(value).alias(name) for name, value in asdict(result.best).items()),
        F.lit(result.best_auc).alias("cv_auc"),
        *metrics.OUTCOMES,
        *RATE_METRICS,
        "roc_auc",
    )
