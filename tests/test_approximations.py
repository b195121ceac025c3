"""Check that sketch-based jobs match the exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from matchlens.operators.quantiles import sketched_quantiles
from matchlens.plans import exploration, ingest, ingest_sql, players, players_sql
from matchlens.schema import STATISTICS
from tests.support import run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def join_with_exact(approx, query, data_dir, estimated_columns):
    """Join approximate and exact results on all non-estimated columns, which must match row for row."""
    approx, exact = approx.toPandas(), run_sql(query, data_dir).to_pandas()
    joined = approx.merge(
        exact,
        on=[name for name in approx if name not in estimated_columns],
        suffixes=("", "_exact"),
    )
    assert len(joined) == len(approx) == len(exact) > 0
    return joined


def test_distinct_players(spark, data_dir):
    estimated_columns = ["players", "active_players"]
    approx_df = ingest.distinct_players_approx(spark, data_dir)
    joined = join_with_exact(
        approx_df, ingest_sql.EXACT_DISTINCT_PLAYERS, data_dir, estimated_columns
    )
    for name in estimated_columns:
        assert np.allclose(joined[name], joined[f"{name}_exact"], rtol=0.03)


def test_percentiles(spark, data_dir):
    approx_df = players.percentile_profile_approx(spark, data_dir)
    joined = join_with_exact(
        approx_df, players_sql.PERCENTILE_PROFILE, data_dir, ["percentile"]
    )
    value_counts = joined["feature"].map(
        pd.read_parquet(f"{data_dir}/population.parquet").count()
    )
    assert (
        (joined["percentile"] - joined["percentile_exact"]).abs()
        <= 0.15 + 50 / value_counts
    ).all()
    for _, ranks in joined.sort_values("player_mean").groupby("feature")["percentile"]:
        assert ranks.is_monotonic_increasing and ranks.between(0, 100).all()


def test_quantiles(spark, data_dir):
    population = pd.read_parquet(f"{data_dir}/population.parquet")
    actual = exploration.feature_quantiles_approx(spark, data_dir).collect()
    assert (
        len(actual)
        == 4 * (population.groupby("banned")[list(STATISTICS)].count() > 0).sum().sum()
    )
    for row in actual:
        values = population.loc[
            population["banned"] == row.banned, row.feature
        ].dropna()
        probability = row.percent_point / 100
        assert row.value_count == len(values)
        assert (
            (values < row.estimate).mean() - 0.001
            <= probability
            <= (values <= row.estimate).mean() + 0.001
        )


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    probabilities = [0.25, 0.5, 0.99]
    (actual,) = sketched_quantiles(
        spark.range(2_000_000, numPartitions=9), [], ["id"], probabilities
    ).collect()
    assert [
        estimate / actual.value_count for estimate in actual.estimates
    ] == pytest.approx(probabilities, abs=0.0005)
