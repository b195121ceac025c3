"""Apply models to rows of statistics."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from matchlens.functions.scores import probability_of
from matchlens.schema import MODELS


class Scorer(Protocol):
    """Scoring interface shared by pretrained tree ensembles and trained detectors."""

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the ban probability to raw rows. Rows that cannot be scored are kept with a null probability."""


def score_rows(df: DataFrame, models: Mapping[str, Scorer]) -> DataFrame:
    """Add a ``<name>_probability`` column for each model."""
    for name, model in models.items():
        df = model.score(df, f"{name}_probability")
    return df


def unpivot_scores(
    scored_df: DataFrame, id_cols: Sequence[str], models: Sequence[str] = MODELS
) -> DataFrame:
    """Unpivot the per-model probability columns into (``id_cols``, model, probability) rows."""
    probability_cols = [probability_of(name).alias(name) for name in models]
    return scored_df.unpivot(list(id_cols), probability_cols, "model", "probability")
