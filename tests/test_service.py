import json
from pathlib import Path

import pandas as pd
import pytest

from matchlens.plans import players_sql, service, service_sql
from matchlens.sources.reports import ReportStore
from tests.builders import (
    make_lookup_request,
    make_match_body,
    make_player,
    make_player_response,
    make_response,
    make_participant,
)
from tests.support import assert_matches_sql, run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_or_none(value: float | None):
    return None if value is None else pytest.approx(value, rel=1e-12)


def assert_is_error(reply: dict):
    assert reply["status"] == "error" and reply["message"] and "data" not in reply


def test_summary_replies(spark, data_dir, tmp_path):
    replies_df = service.answer_summary_requests(
        spark, data_dir, str(tmp_path / "replies")
    )
    assert_matches_sql(replies_df.drop("reply"), service_sql.SUMMARY_ANSWERS, data_dir)
    records = [
        json.loads(line)
        for path in tmp_path.glob("*/part-*")
        for line in path.read_text().splitlines()
    ]
    written_replies = {record["request_id"]: record["reply"] for record in records}
    for row in replies_df.collect():
        reply = json.loads(row.reply)
        assert written_replies[row.request_id] == reply
        if row.status == "error":
            assert_is_error(reply)
            continue
        expected_summary = {
            "model1": {
                "avg_prediction": row.boosted_avg_prediction,
                "positive_ratio": row.boosted_positive_ratio,
            },
            "model2": {
                "avg_prediction": row.forest_avg_prediction,
                "positive_ratio": row.forest_positive_ratio,
            },
            "match_count": row.match_count,
        }
        assert reply == {"status": "success", "data": {"summary": expected_summary}}


def test_detail_replies(spark, data_dir):
    replies_df = service.answer_detail_requests(spark, data_dir)
    assert_matches_sql(replies_df.drop("reply"), service_sql.DETAIL_ANSWERS, data_dir)
    predictions = run_sql(
        f"{players_sql.DETAILED_PREDICTIONS} ORDER BY match_pos, item_pos", data_dir
    ).to_pylist()
    platform_by_request_id = {
        row["request_id"]: row["platform"]
        for row in run_sql("FROM lookup_requests", data_dir).to_pylist()
    }
    for row in replies_df.collect():
        if row.status == "error":
            assert_is_error(json.loads(row.reply))
            continue
        expected_records = [
            {
                "match_id": match["match_id"],
                "timeSurvived": match["timeSurvived"],
                "xgb_prediction": approx_or_none(match["boosted_probability"]),
                "rf_prediction": match["forest_probability"],
            }
            for match in predictions
            if (match["platform"], match["playerId"])
            == (platform_by_request_id[row.request_id], row.playerId)
        ]
        assert json.loads(row.reply) == {"status": "success", "data": expected_records}


def test_rerun_overwrites_only_requested_reports(spark, odd_dir, make_tables, tmp_path):
    def read_stored_reports() -> dict[tuple, pd.DataFrame]:
        reports = {}
        for *key, location in ReportStore(spark, str(tmp_path)).locations().collect():
            (path,) = Path(location).glob("*.csv")
            assert path.resolve().is_relative_to(tmp_path)
            reports[tuple(key)] = pd.read_csv(path)
        return reports

    manifest_rows = service.export_requested_reports(
        spark, odd_dir, str(tmp_path)
    ).collect()
    row_counts = {row[:3]: row.report_rows for row in manifest_rows}
    assert {
        key: len(report) for key, report in read_stored_reports().items()
    } == row_counts
    for (platform, player_id, model), report in read_stored_reports().items():
        assert set(zip(report["platform"], report["playerId"])) == {
            (platform, player_id)
        }
        assert ("prediction_rf" in report) == (model == "forest")

    rerun_dir = make_tables(
        player_responses=[
            make_player_response(1, [make_player("ann", ["m"], name="Renamed")])
        ],
        match_responses=[
            make_response(1, make_match_body([make_participant("ann")]), match_id="m")
        ],
        lookup_requests=[make_lookup_request(1, "report", "Renamed")],
    )
    service.export_requested_reports(spark, rerun_dir, str(tmp_path))
    updated_counts = {("kakao", "ann", "boosted"): 1, ("kakao", "ann", "forest"): 1}
    assert (
        {key: len(report) for key, report in read_stored_reports().items()}
        == row_counts | updated_counts
        != row_counts
    )
