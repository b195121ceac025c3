import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from matchlens.operators.cells import (
    Cells,
    enclosing_radius,
    find_nearest_within_radius,
)
from matchlens.plans import datasets, datasets_sql
from matchlens.schema import TRAIN_FEATURES
from tests.support import run_sql, collect_sorted

KEY = ["doc_id", "pos"]
NEIGHBOUR_KEY = ["neighbour_doc_id", "neighbour_pos"]


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))


@settings(max_examples=60, deadline=None, database=None)
@given(
    arrays(
        np.float64,
        st.tuples(st.integers(1, 60), st.just(3)),
        elements=st.integers(-4, 4),
    ),
    st.floats(0, 4),
)
def test_candidate_cells_cover_all_points_within_radius(points, radius):
    cells = Cells.around(points, 1, 2)
    indices_by_cell = dict(cells.holding(points))
    is_candidate = np.zeros((len(points), len(points)), bool)
    for cell, query_indices in cells.within(points, np.full(len(points), radius)):
        is_candidate[np.ix_(query_indices, indices_by_cell[cell])] = True
    assert is_candidate[pairwise_distances(points) <= radius].all()


def test_local_knn_search_matches_brute_force():
    points = np.random.default_rng(1).integers(0, 12, (1500, 3)) * 1.0
    _, neighbour_indices, _ = find_nearest_within_radius(
        points, enclosing_radius(points, 6), points, 6, reach=1.0
    )
    assert (
        neighbour_indices.reshape(-1, 6)
        == np.argsort(pairwise_distances(points), kind="stable")[:, :6]
    ).all()


def test_approximate_neighbours_have_high_recall(spark, medium_dir):
    exact_pdf = run_sql(datasets_sql.MINORITY_NEIGHBOURS, medium_dir).to_pandas()
    approx_pdf = datasets.minority_neighbours_approx(spark, medium_dir).toPandas()
    assert (
        len(approx_pdf) == len(exact_pdf)
        and not approx_pdf.duplicated(KEY + NEIGHBOUR_KEY).any()
    )
    kth_distance = approx_pdf.join(
        exact_pdf.groupby(KEY)["distance"].max().rename("fifth"), on=KEY
    )["fifth"]
    assert (approx_pdf["distance"] <= kth_distance + 1e-9).mean() >= 0.95


def test_smote_rows_interpolate_between_exact_neighbours(spark, medium_dir):
    training_pdf = run_sql(datasets_sql.PREPARE_TRAINING_SET, medium_dir).to_pandas()
    banned_pdf = training_pdf[training_pdf["banned"] == 1].set_index(KEY)[
        list(TRAIN_FEATURES)
    ]
    synthetic_pdf = datasets.smote_rows(spark, medium_dir).toPandas()

    assert sorted(synthetic_pdf["synthetic_no"]) == list(
        range(len(training_pdf) - 2 * len(banned_pdf))
    )
    base, neighbour = (
        banned_pdf.loc[pd.MultiIndex.from_frame(synthetic_pdf[key])].to_numpy()
        for key in (KEY, NEIGHBOUR_KEY)
    )
    assert np.allclose(
        synthetic_pdf[list(TRAIN_FEATURES)],
        base + synthetic_pdf[["gap"]].to_numpy() * (neighbour - base),
    )
    assert synthetic_pdf["gap"].between(0, 1, "left").all() and synthetic_pdf[
        "gap"
    ].mean() == pytest.approx(0.5, abs=0.02)
    assert synthetic_pdf.groupby(KEY).ngroups == len(banned_pdf)
    ranks = synthetic_pdf.merge(
        run_sql(datasets_sql.MINORITY_NEIGHBOURS, medium_dir).to_pandas()
    )["neighbour_rank"]
    assert len(ranks) == len(synthetic_pdf)
    assert list(ranks.value_counts(normalize=True)) == pytest.approx(
        [0.2] * 5, abs=0.03
    )
