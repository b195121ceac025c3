"""Tests for array-based decision tree traversal."""

from unittest.mock import MagicMock

import numpy as np

from matchlens.operators.trees import Tree

ROWS = np.array([[0.0, 9.0], [1.0, 4.0], [1.0, 5.0], [np.nan, 9.0]])


def test_predict_reads_features_once_per_tree_level():
    thresholds = np.array([1, np.nan, 5, np.nan, np.nan])
    tree = Tree(
        np.array([0, 0, 1, 0, 0]), thresholds, np.array([1, 1, 3, 3, 4]), np.arange(5.0)
    )
    mock_features = MagicMock(wraps=ROWS, shape=ROWS.shape)
    mock_features.__len__.return_value = len(ROWS)
    assert tree.predict(mock_features).tolist() == [1, 3, 4, 1]
    assert mock_features.take.call_count == 2


def test_single_leaf_tree_predicts_constant_value():
    tree = Tree(np.array([0]), np.array([np.nan]), np.array([0]), np.array([0.25]))
    assert (
        tree.predict(ROWS).tolist() == [0.25] * 4 and tree.predict(ROWS[:0]).size == 0
    )
