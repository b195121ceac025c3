"""Check hand-computed results on synthetic rows. The models classify under 2 kills as normal and 5 or more as certain."""

import math

import pytest

from matchlens.plans import (
    collection,
    datasets,
    evaluation,
    exploration,
    players,
    service,
)
from matchlens.plans.players import Scope
from tests.builders import (
    NAN,
    make_leaderboard_response,
    make_match_body,
    make_player,
    make_player_response,
    make_response,
    make_participant,
)
from tests.support import collect_sorted

LEADERBOARD = ("kakao", "season-38", "squad")
HIGH_PROBABILITY = pytest.approx(1 / (1 + math.exp(-2)))


@pytest.fixture(scope="module")
def run(spark, make_tables):
    first_fetch = [
        make_player("ann", ["m1", "m2", "duo", "failed", "unseen", None], name="Ann"),
        make_player("bob", ["m1", "m2", "m1"], name="Bob", banType="PermanentBan"),
        make_player("cat", ["m1", "m2"], name="Cat"),
        make_player("dan", ["m2"], name="Dan"),
    ]
    m1 = [
        make_participant("ann", kills=9),
        make_participant("bob", kills=6),
        make_participant("cat", kills=3),
        make_participant("dan", kills=None),
    ]
    m2 = [
        make_participant("ann", kills=5, timeSurvived=300),
        make_participant("cat", damageDealt=0.0),
        make_participant("dan", kills=1),
    ]
    data_dir = make_tables(
        leaderboard_responses=[
            make_leaderboard_response(1, ["ann", "ann", "bob", "cat", "stranger", None])
        ],
        player_responses=[
            make_player_response(1, first_fetch),
            make_player_response(
                2,
                [first_fetch[0], make_player("dan", name="Dan", banType=None)],
                minute=1,
            ),
        ],
        match_responses=[
            make_response(1, make_match_body(m1), match_id="m1"),
            make_response(2, make_match_body(m2), match_id="m2"),
            make_response(
                3, make_match_body([make_participant("ann")], "duo"), match_id="duo"
            ),
            make_response(4, None, status=500, match_id="failed"),
        ],
        match_archive=[{"match_id": "m2", "platform": "kakao", "body": "{"}],
        normal_documents=[
            {
                "doc_id": 1,
                "participants": [
                    make_participant(),
                    make_participant(winPlace=0),
                    make_participant(winPlace=0, damageDealt=NAN),
                    None,
                ],
            }
        ],
        population=[
            {
                "row_id": row_id,
                "banned": banned,
                **make_participant("cheat" if banned else "fair", kills=kills),
            }
            for row_id, (banned, kills) in enumerate(
                [(0, 0), (0, 1), (0, 2), (0, None), (1, 4), (1, 20)]
            )
        ],
        population_files=[{"file_id": 1, "content": "kills\n1\n7\n7\n8\n"}],
    )
    return lambda job, **options: job(spark, data_dir, **options)


def test_ingest_funnel(run):
    assert collect_sorted(run(collection.ingest_funnel)) == [
        (*LEADERBOARD, "abnormal", 4, 1, 2, 1, 0, 1, 1),
        (*LEADERBOARD, "normal", 4, 2, 5, 1, 2, 2, 2),
    ]


def test_pending_match_ids(run):
    assert collect_sorted(run(collection.pending_match_ids)) == [
        ("duo", 1, 0, "ready"),
        ("failed", 1, 0, "failed"),
        ("m1", 3, 1, "ready"),
        ("unseen", 1, 0, "unfetched"),
    ]


def test_history_attrition(run):
    assert collect_sorted(run(players.history_attrition).drop("platform")) == [
        ("ann", 6, 0, 3, 1, 0, 0, 2),
        ("bob", 3, 0, 0, 0, 1, 0, 2),
        ("cat", 2, 0, 0, 0, 0, 1, 1),
        ("dan", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_top_suspects(run):
    suspects_df = run(players.top_suspects).drop("platform")
    assert collect_sorted(suspects_df) == [
        (1, "ann", "Ann", 2, 2, 0),
        (2, "cat", "Cat", 1, 0, 1),
    ]


def test_leaderboard_screening(run):
    assert collect_sorted(run(players.leaderboard_screening)) == [
        (*LEADERBOARD, 4, 3, 1, 3, 2, 1)
    ]


def test_match_risk_summary(run):
    summary_df = run(players.match_risk_summary).drop("platform")
    assert collect_sorted(summary_df) == [
        ("m1", 3, 1, 2, HIGH_PROBABILITY, "ann"),
        ("m2", 2, 0, 1, HIGH_PROBABILITY, "ann"),
    ]


def test_missing_value_profile(run):
    profile_df = run(datasets.missing_value_profile).filter(
        "feature IN ('damageDealt', 'kills', 'winPlace')"
    )
    assert collect_sorted(profile_df.filter("banned = 0").drop("banned")) == [
        ("damageDealt", 4, 1, 1, 0, 0),
        ("kills", 4, 1, 0, 0, 0),
        ("winPlace", 4, 1, 0, 2, 1),
    ]


def test_feature_histogram(run):
    nonempty_bins_df = (
        run(exploration.feature_histogram)
        .filter("feature = 'kills' AND row_count > 0")
        .drop("feature")
    )
    assert collect_sorted(nonempty_bins_df) == [
        (0, 0, 0, 1, 1),
        (0, 1, 1, 2, 1),
        (0, 2, 2, 3, 1),
        (1, 4, 4, 5, 1),
        (1, 19, 19, 20, 1),
    ]


def test_cohort_profile(run):
    assert collect_sorted(
        run(exploration.cohort_profile).filter("feature IN ('heals', 'kills')")
    ) == [
        (0, "heals", 4, 1, None),
        (0, "kills", 3, 1, 0.05),
        (1, "heals", 2, 1, None),
        (1, "kills", 2, 12, 0.6),
    ]


def test_banned_anomaly_matrix(run):
    matrix_df = run(exploration.banned_anomaly_matrix).filter(
        "feature IN ('heals', 'kills')"
    )
    assert collect_sorted(matrix_df) == [
        ("cheat", "heals", 2, 1, None),
        ("cheat", "kills", 2, 12, 11),
    ]


def test_tier_agreement(run):
    assert collect_sorted(run(evaluation.tier_agreement).filter("row_count > 0")) == [
        ("certain", "certain", 1, 1, 1),
        ("normal", "normal", 2, 0, 0),
        ("suspect", "suspect", 2, 1, 0.5),
    ]


def test_backtest_verdicts(run):
    backtest_df = (
        run(players.backtest_verdicts).filter("model = 'forest'").drop("model")
    )
    assert collect_sorted(backtest_df) == [
        ("certain", 1, 0, 0),
        ("normal", 1, 1, 1),
        ("suspect", 0, 0, None),
    ]


def test_explain_flagged_matches(run):
    contributions_df = run(players.explain_flagged_matches).filter("contribution != 0")
    base_value = pytest.approx(-0.4)
    assert collect_sorted(
        contributions_df.select(
            "feature", "feature_value", "base_value", "contribution"
        ).distinct()
    ) == [
        ("kills", kills, base_value, pytest.approx(contribution))
        for kills, contribution in ((3, 0.4), (5, 2.4), (6, 2.4), (9, 2.4))
    ]


def test_charts_by_name(run):
    charts_df = run(
        service.answer_chart_requests,
        scope=Scope([("kakao", "Ann"), ("kakao", "Dan"), ("steam", "Ann")]),
    )
    chart_filter = (
        "chart NOT LIKE 'forest%' AND (chart != 'percentiles' OR point_no >= 5)"
    )
    assert collect_sorted(charts_df.filter(chart_filter)) == [
        (0, "boosted_tiers", 0, "ann", "normal", None, 0),
        (0, "boosted_tiers", 1, "ann", "suspect", None, 0),
        (0, "boosted_tiers", 2, "ann", "certain", None, 2),
        (0, "boosted_trend", 0, "ann", "m2", 300, HIGH_PROBABILITY),
        (0, "boosted_trend", 1, "ann", "m1", 600, HIGH_PROBABILITY),
        (0, "percentiles", 5, "ann", "kills", 7, 62.5),
        (0, "percentiles", 6, "ann", "longestKill", 1, None),
        (1, "not_found", 0, "dan", None, None, None),
        (2, "not_found", 0, None, None, None, None),
    ]
