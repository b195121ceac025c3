"""Tests for pretrained models and model training. Trainers use few trees here; the steps are the same with more."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from matchlens.errors import ModelError, OutputExistsError, TrainingDataError
from matchlens.operators.learning import Detector
from matchlens.plans import datasets_sql, players, training
from matchlens.schema import TRAINING_KEY
from matchlens.sources.model_nodes import load_ensembles
from tests.builders import as_frame, model_nodes, make_participant
from tests.support import pairwise_auc, run_sql

KEY = list(TRAINING_KEY)


@pytest.fixture(scope="module")
def prepared(medium_dir):
    return run_sql(datasets_sql.PREPARE_TRAINING_SET, medium_dir).to_pandas()


def assert_beats_kills_baseline(
    scored_pdf: pd.DataFrame, score_col: str = "probability"
):
    assert scored_pdf[score_col].between(0, 1).all()
    assert pairwise_auc(scored_pdf["banned"], scored_pdf[score_col]) > pairwise_auc(
        scored_pdf["banned"], scored_pdf["kills"]
    )


@pytest.mark.parametrize(
    ("nodes", "message"),
    [
        (model_nodes()[:5], "'forest': it has no nodes"),
        (model_nodes()[:-1], "'forest': node 6 of tree 0 is missing"),
        (
            [{**model_nodes()[0], "feature": "1); --"}, *model_nodes()[1:]],
            "'boosted': node 0 .* unknown feature",
        ),
        (
            [{**model_nodes()[0], "threshold": None}, *model_nodes()[1:]],
            "no finite value",
        ),
        ([{**model_nodes()[0], "threshold": 9.0}, *model_nodes()], "node 0 twice"),
    ],
)
def test_malformed_model_raises(spark, nodes, message):
    with pytest.raises(ModelError, match=message):
        load_ensembles(as_frame(spark, "model_nodes", nodes))


def test_oversized_models_are_not_collected(spark):
    with pytest.raises(ModelError, match="over 9 nodes"):
        load_ensembles(as_frame(spark, "model_nodes", model_nodes()), max_nodes=9)


@pytest.mark.usefixtures("spark")
def test_missing_or_corrupt_detector_raises(tmp_path):
    version_dir = tmp_path / "damaged" / "commit-00000000-rows-0"
    version_dir.mkdir(parents=True)
    # Synthetic test model, deliberately corrupt.
    (version_dir / "part-00000.parquet").write_text("not Parquet")
    (version_dir / "_SUCCESS").touch()
    for name in ("absent", "damaged"):
        with pytest.raises(ModelError, match=name):
            Detector.load(str(tmp_path / name))


@pytest.mark.parametrize(
    ("job", "written"),
    [
        (training.train_detector, "roc_curve"),
        (training.retrain_and_rescore, "summary"),
        (training.publish_served_models, "model_nodes.parquet"),
    ],
)
def test_trainers_reject_existing_output_before_fitting(
    spark, empty_dir, tmp_path, job, written
):
    (tmp_path / written).mkdir()
    with pytest.raises(OutputExistsError, match=written):
        job(spark, empty_dir, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "banned_rows"),
    [
        (training.train_detector, 0),
        (training.train_detector_split_first, 0),
        (training.train_boosted_trees, 0),
        (training.train_random_forest, 0),
        (training.random_search, 2),
    ],
)
def test_trainers_reject_class_with_too_few_rows(spark, make_tables, job, banned_rows):
    data_dir = make_tables(
        normal_documents=[
            {"doc_id": 1, "participants": [make_participant(f"p{i}") for i in range(9)]}
        ],
        banned_documents=[
            {"doc_id": 1, "participants": [make_participant()] * banned_rows}
        ],
        population=[{"row_id": i, "banned": 0, **make_participant()} for i in range(9)],
    )
    with pytest.raises(TrainingDataError, match=f"{banned_rows} banned"):
        job(spark, data_dir)
