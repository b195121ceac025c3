"""Evaluate the served models on the labelled population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.scores import probability_of
from matchlens.functions.values import is_complete
from matchlens.operators import metrics
from matchlens.operators.grouping import build_group_combinations, fill_missing_groups
from matchlens.operators.scoring import unpivot_scores, score_rows
from matchlens.schema import MODELS, SERVE_FEATURES
from matchlens.sources.model_nodes import load_ensembles
from matchlens.sources.tables import Tables

_MODEL_KEYS = ["model"]


def score_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete row of the population with both served models."""
    tables = Tables(spark, data_dir)
    scored = score_rows(
        tables["population"].filter(is_complete(SERVE_FEATURES)),
        load_ensembles(tables["model_nodes"]),
    )
    return scored.select("row_id", "playerId", "banned", *map(probability_of, MODELS))


def _score_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_scores(score_population(spark, data_dir), ["banned"])


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = metrics.outcome_counts(_score_by_model(spark, data_dir), _MODEL_KEYS)
    return fill_missing_groups(counts, metrics.OUTCOMES, model=MODELS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted class for each model."""
    return metrics.confusion_cells(_confusion_counts(spark, data_dir), _MODEL_KEYS)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, error rate, precision, recall and F1 for each model."""
    counts = _confusion_counts(spark, data_dir).withColumn(
        "scored_rows", sum(map(F.col, metrics.OUTCOMES))
    )
    return metrics.with_rates(counts).drop(*metrics.OUTCOMES)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all ROC curve points for each model."""
    return metrics.roc_points(
        _score_by_model(spark, data_dir),
        _MODEL_KEYS,
        build_group_combinations(spark, model=MODELS),
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    auc_df = metrics.exact_auc(_score_by_model(spark, data_dir), _MODEL_KEYS)
    return fill_missing_groups(auc_df, metrics.CLASS_SIZES, model=MODELS)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002 from a histogram, for routine checks."""
    auc_df = metrics.binned_auc(_score_by_model(spark, data_dir), _MODEL_KEYS)
    return fill_missing_groups(auc_df, metrics.CLASS_SIZES, model=MODELS)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log loss for each model."""
    losses = metrics.mean_log_loss(_score_by_model(spark, data_dir), _MODEL_KEYS)
    return fill_missing_groups(losses, ["scored_rows"], model=MODELS)


def tier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the two models' risk tiers, with the actual ban rate for each pair of tiers."""
    return metrics.tier_pairs(score_population(spark, data_dir))
