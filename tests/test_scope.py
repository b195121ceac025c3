"""Jobs scoped to player names or stored inputs return the same rows as the corresponding part of a full run."""

import pytest

from matchlens.plans import ingest, players, service
from matchlens.plans.players import Scope
from matchlens.sources.population_files import write_population_folder
from matchlens.sources.tables import Tables
from tests.support import assert_same_rows
from tests.test_files import write_files


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("stored")
    ingest.current_players(spark, small_dir, f"{folder}/players")
    ingest.match_participants(spark, small_dir, f"{folder}/participants")
    write_population_folder(
        Tables(spark, small_dir)["population"], f"{folder}/baseline"
    )
    return Scope(
        None, f"{folder}/players", f"{folder}/participants", f"{folder}/baseline"
    )


@pytest.mark.parametrize(
    "job", [players.player_history, players.risk_tier_counts, players.probability_trend]
)
def test_scope_filters_by_player_name(spark, small_dir, job):
    resolved_df = service.resolve_player_names(spark, small_dir)
    names = [
        tuple(row) for row in resolved_df.select("platform", "player_name").collect()
    ]
    unfiltered_df = job(spark, small_dir)
    expected_df = unfiltered_df.join(resolved_df, ["platform", "playerId"], "left_semi")
    assert 0 < expected_df.count() < unfiltered_df.count()
    assert_same_rows(job(spark, small_dir, scope=Scope(names)), expected_df)


@pytest.mark.parametrize(
    "job",
    [
        players.player_history,
        players.percentile_profile,
        players.population_anomaly_flags,
    ],
)
def test_stored_inputs_override_source_tables(spark, small_dir, empty_dir, stored, job):
    assert_same_rows(job(spark, empty_dir, scope=stored), job(spark, small_dir))


def test_charts_read_baseline_from_folder(spark, odd_dir, tmp_path):
    scope = Scope(
        baseline=write_files(
            Tables(spark, odd_dir)["population_files"], tmp_path, "csv"
        )
    )
    charts_df = service.answer_chart_requests(spark, odd_dir, scope)
    assert_same_rows(charts_df, service.answer_chart_requests(spark, odd_dir))


def test_missing_player_table_raises(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no player table"):
        players.player_history(spark, odd_dir, Scope(players=str(tmp_path)))
