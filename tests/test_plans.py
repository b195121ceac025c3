"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from matchlens.plans import (
    collection,
    datasets,
    evaluation,
    exploration,
    ingest,
    players,
)
from matchlens.sources.tables import Tables
from tests.support import physical_plan


@pytest.fixture(autouse=True)
def whole_plans(spark):
    config_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    for key in config_keys:
        spark.conf.set(key, "10000")
    yield
    for key in config_keys:
        spark.conf.unset(key)


def test_risk_summary_scans_each_table_once_and_stays_in_jvm(spark, small_dir):
    plan = physical_plan(players.player_risk_summary(spark, small_dir))
    assert plan.count("FileScan") == 2
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_each_body_is_parsed_once(spark, small_dir):
    assert (
        physical_plan(players.player_history(spark, small_dir)).count(
            "from_json(StructField(items"
        )
        == 2
    )


def test_semi_join_filters_matches_before_parse_or_shuffle(spark, small_dir):
    match_ids_df = spark.range(1).selectExpr("string(id) AS match_id")
    plan = physical_plan(
        collection.join_fetched_documents(Tables(spark, small_dir), match_ids_df)
    )
    pre_parse_plan = plan[plan.rindex("from_json") : plan.index("FileScan")]
    assert "Exchange" not in pre_parse_plan[pre_parse_plan.index("LeftSemi") :]


def test_only_required_statistics_are_parsed(spark, small_dir):
    assert "StructField(heals" not in physical_plan(
        players.population_anomaly_flags(spark, small_dir)
    )


def test_http_status_filter_is_pushed_down(spark, small_dir):
    assert (
        physical_plan(players.player_history(spark, small_dir)).count(
            "http_status,200)"
        )
        == 2
    )


def test_leaderboard_filters_are_pushed_down(spark, small_dir):
    plan = physical_plan(
        ingest.leaderboard_player_ids(
            spark, small_dir, platform="steam", game_mode="duo"
        )
    )
    assert "EqualTo(platform,steam)" in plan and "EqualTo(game_mode,duo)" in plan


def test_score_filter_does_not_reevaluate_trees(spark, odd_dir):
    scored_df = evaluation.score_population(spark, odd_dir).filter(
        "boosted_probability BETWEEN 0.2 AND 0.9"
    )
    plan = physical_plan(scored_df)
    assert plan.count("EXP(") == 1 and "Exchange" not in plan


def test_top_suspects_applies_window_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit.*100, Partial",
        physical_plan(players.top_suspects(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [datasets.split_by_row, datasets.split_by_player, datasets.balance_training_set],
)
def test_splitting_and_balancing_do_not_shuffle(spark, small_dir, job):
    assert "Exchange" not in physical_plan(job(spark, small_dir))


def test_scan_prunes_unused_columns(spark, small_dir):
    plan = physical_plan(exploration.survival_kills_grid(spark, small_dir))
    assert "ReadSchema: struct<kills:bigint,timeSurvived:bigint,banned:int>" in plan
