"""Tests with hand-computed results, which ensure the jobs and their reference SQL follow the same business rules."""

import json

import pytest
from pyspark.sql import functions as F

from matchlens.operators import risk, statistics
from matchlens.operators.anomalies import drop_outliers, flag_in_small_groups
from matchlens.operators.percentiles import percentile_ranks
from matchlens.plans import evaluation, exploration, exploration_sql, ingest, players
from matchlens.schema import PLAYER_KEY
from tests.builders import NAN, make_response, make_participant
from tests.odd_tables import BAD_BODIES, PATH_UNSAFE_NAME
from tests.support import assert_matches_sql, collect_sorted


def make_single_player_df(spark, ddl, values):
    df = spark.createDataFrame([(value,) for value in values], ddl)
    return df.select(
        F.lit("kakao").alias("platform"), F.lit("p").alias("playerId"), "*"
    )


def test_rejected_responses_get_first_applicable_reason(spark, odd_dir):
    rejected_df = (
        ingest.quarantine_bad_responses(spark, odd_dir)
        .filter("source = 'player'")
        .orderBy("response_id")
    )
    assert [row.reason for row in rejected_df.collect()] == [
        "http_error",
        *BAD_BODIES.values(),
    ]


def test_name_and_ban_status_come_from_latest_record(spark, odd_dir):
    assert collect_sorted(
        ingest.current_players(spark, odd_dir).select(
            *PLAYER_KEY, "name", "is_banned", "listed_matches"
        )
    ) == [
        ("kakao", "ann", PATH_UNSAFE_NAME, False, 10),
        ("kakao", "bob", "Twin", True, 4),
        ("kakao", "cat", "Twin", False, 2),
        ("kakao", "dan", None, False, 0),
        ("kakao", "eve", None, False, 1),
        ("kakao", "fay", "", True, 1),
        ("kakao", "long", "Long", False, 52),
        ("steam", "ann", "Twin", True, 1),
    ]


def test_type_mismatch_nulls_only_affected_field(spark, make_tables):
    roster = {"type": "roster", "attributes": {"stats": [1, 2]}}
    participant = {
        "type": "participant",
        "attributes": {"stats": make_participant("a", assists="many", kills=4)},
    }
    body = json.dumps({"data": [], "included": [roster, participant]})
    data_dir = make_tables(match_responses=[make_response(1, body, match_id="m")])
    participants_df = ingest.match_participants(spark, data_dir).select(
        "item_pos", "gameMode", "playerId", "assists", "kills"
    )
    assert collect_sorted(participants_df) == [(1, None, "a", None, 4)]


def test_fifty_match_limit_is_applied_before_filters(spark, odd_dir):
    history_df = players.player_history(spark, odd_dir).filter("playerId = 'long'")
    assert collect_sorted(history_df.select("match_pos", "match_id")) == [
        (49, "long49")
    ]


@pytest.mark.parametrize(
    ("probabilities", "verdict", "tiers"),
    [
        (
            [0.2, 0.5, 0.6, 0.7, 0.9],
            (5, 0.58, 0.6),
            {"normal": 1, "suspect": 2, "certain": 2},
        ),
        ([0.9, 0.7, None], (3, 0.8, 0.67), {"normal": 0, "suspect": 0, "certain": 2}),
        ([None], (1, None, 0.0), {"normal": 0, "suspect": 0, "certain": 0}),
    ],
)
def test_unscored_rows_count_as_matches_but_have_no_tier(
    spark, probabilities, verdict, tiers
):
    scored_df = make_single_player_df(
        spark, "boosted_probability double", probabilities
    )
    assert risk.summarize_players(scored_df, models=["boosted"]).first()[2:] == verdict
    assert (
        dict(
            risk.tier_counts(scored_df, ["boosted"]).select("tier", "matches").collect()
        )
        == tiers
    )


@pytest.mark.parametrize(
    ("kills", "limit", "flagged"),
    [([10, 20, 30, 40, 100, None], 97.6, 1), ([0, 0, 0], 0, 3)],
)
def test_flags_values_at_or_above_player_p99(spark, kills, limit, flagged):
    rows = flag_in_small_groups(
        make_single_player_df(spark, "kills long", kills), PLAYER_KEY, ["kills"]
    ).collect()
    assert rows[0].kills_p99 == pytest.approx(limit)
    assert sum(row.kills_anomaly for row in rows) == flagged


def test_drop_outliers_keeps_values_on_iqr_bounds(spark):
    df = spark.createDataFrame(
        [(value,) for value in (-2, -1, 2, 2, 3, 4, 4, 7, 8)], "kills long"
    )
    assert [kills for (kills,) in collect_sorted(drop_outliers(df, ["kills"]))] == [
        -1,
        2,
        2,
        3,
        4,
        4,
        7,
    ]


@pytest.mark.usefixtures("many_slices")
def test_percentiles_use_mean_rank_for_ties(spark, caplog):
    population_df = spark.createDataFrame(
        [(kills,) for kills in (1, 2, 3, 3, 4, None)], "kills long"
    )
    means_df = make_single_player_df(
        spark, "player_mean double", [0.0, 1.0, 2.5, 3.0, 4.0, 9.0]
    )
    means_df = means_df.withColumn("feature", F.explode(F.lit(["kills", "heals"])))
    ranked_df = percentile_ranks(means_df, population_df, ["heals", "kills"])
    assert [row[-1] for row in collect_sorted(ranked_df)] == [0, 20, 40, 70, 100, 100]
    assert "population lacks: heals" in caplog.text
    with pytest.raises(ValueError, match="none of these features"):
        percentile_ranks(means_df, population_df, ["heals"])


def test_welch_test_requires_two_values_per_class_and_nonzero_variance(spark):
    rows = [(0, value, 0.1, value) for value in (1, 2, 3, 4)] + [
        (1, value, 0.7, None) for value in (4, 6, 8)
    ]
    rows = spark.createDataFrame(
        [*rows, (1, 10, 0.7, 5)], "banned int, full long, flat double, thin long"
    )
    flat, full, thin = collect_sorted(
        statistics.welch_test(rows, ["full", "flat", "thin"])
    )
    assert full[1:] == pytest.approx(
        (4, 4, 2.5, 7, 3.1177, 4.4118, 0.0311, False), abs=1e-4
    )
    assert flat[5:] == thin[5:] == (None,) * 4


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_welch_statistics_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual_df = exploration.cohort_ttest(spark, data_dir).drop("p_value", "significant")
    assert_matches_sql(actual_df, exploration_sql.WELCH_STATISTICS, data_dir)


def test_scoring_keeps_zero_rank_but_drops_row_with_null_unused_feature(
    spark, make_tables
):
    rows = [
        make_participant(kills=1),
        make_participant(kills=2, winPlace=0),
        make_participant(kills=5, roadKills=None),
        make_participant(walkDistance=NAN),
    ]
    data_dir = make_tables(
        population=[
            {"row_id": row_id, "banned": 0, **row} for row_id, row in enumerate(rows)
        ]
    )
    scored = collect_sorted(
        evaluation.score_population(spark, data_dir).select(
            "boosted_probability", "forest_probability"
        )
    )
    assert scored == [
        (pytest.approx(0.1192029), 0.15625),
        (0.5, 0.5),
        (pytest.approx(0.8807971), 0.75),
    ]
