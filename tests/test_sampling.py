import math

import pytest
from matchlens.plans import datasets, datasets_sql
from matchlens.schema import TRAIN_FEATURES, TRAINING_KEY
from tests.support import run_sql

KEY = list(TRAINING_KEY)


@pytest.fixture(scope="module")
def prepared(medium_dir):
    return run_sql(datasets_sql.PREPARE_TRAINING_SET, medium_dir).to_pandas()


def is_about_30_percent(test_count: int, total_count: int) -> bool:
    return abs(test_count - 0.3 * total_count) <= 4 * math.sqrt(0.21 * total_count)


def assert_each_row_once(actual_pdf, expected_pdf):
    assert (
        len(actual_pdf)
        == len(expected_pdf)
        == len(actual_pdf.drop_duplicates(KEY).merge(expected_pdf[KEY]))
    )


def test_row_split_holds_out_30_percent_of_each_class(spark, medium_dir, prepared):
    split_pdf = datasets.split_by_row(spark, medium_dir).toPandas()
    assert_each_row_once(split_pdf, prepared)
    assert all(
        is_about_30_percent(is_test.sum(), len(is_test))
        for _, is_test in split_pdf.groupby("banned")["is_test"]
    )


def test_player_split_assigns_each_player_to_either_train_or_test(
    spark, medium_dir, prepared
):
    split_pdf = datasets.split_by_player(spark, medium_dir).toPandas()
    assert_each_row_once(split_pdf, prepared)
    is_test_by_player = split_pdf.groupby("playerId")["is_test"]
    assert (is_test_by_player.nunique() == 1).all()
    assert is_about_30_percent(
        is_test_by_player.first().sum(), is_test_by_player.ngroups
    )


@pytest.mark.usefixtures("many_slices")
def test_fold_sizes_per_class_differ_by_at_most_one_row(spark, medium_dir, prepared):
    folds_pdf = datasets.stratified_folds(spark, medium_dir).toPandas()
    assert_each_row_once(folds_pdf, prepared)
    for _, fold_ids in folds_pdf.groupby("banned")["fold"]:
        fold_sizes = fold_ids.value_counts()
        assert (
            sorted(fold_sizes.index) == [0, 1, 2]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )


def test_balancing_oversamples_banned_rows_to_normal_count(
    spark, medium_dir, prepared, caplog
):
    with caplog.at_level("INFO", "matchlens"):
        balanced_pdf = datasets.balance_training_set(spark, medium_dir).toPandas()
    normal_count = (prepared["banned"] == 0).sum()
    banned_count = (balanced_pdf["banned"] == 1).sum()
    assert len(balanced_pdf) - banned_count == normal_count and abs(
        banned_count - normal_count
    ) <= 4 * math.sqrt(normal_count)
    assert len(balanced_pdf.merge(prepared, on=[*KEY, *TRAIN_FEATURES])) == len(
        balanced_pdf
    )
    assert all(
        sorted(copy_numbers) == list(range(len(copy_numbers)))
        for _, copy_numbers in balanced_pdf.groupby(KEY)["copy_no"]
    )
    assert (
        f"After balancing: {len(balanced_pdf)} rows, {normal_count} normal and {banned_count} banned"
        in caplog.text
    )


def test_leakage_occurs_only_when_balancing_before_split(spark, medium_dir, prepared):
    balance_first, split_first = (
        datasets.split_leakage_audit(spark, medium_dir).orderBy("step_order").collect()
    )
    assert (
        balance_first.normal_rows + balance_first.banned_rows == len(prepared)
        and balance_first[1:3] == split_first[1:3]
    )
    assert is_about_30_percent(balance_first.test_rows, 2 * balance_first.normal_rows)
    assert (
        0.99 * balance_first.test_banned_rows
        <= balance_first.leaked_rows
        <= balance_first.test_banned_rows
    )
    assert is_about_30_percent(split_first.test_rows, len(prepared))
    assert is_about_30_percent(split_first.test_banned_rows, split_first.banned_rows)
    assert split_first.leaked_rows == 0
