import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchlens.plans import collection
from matchlens.plans.collection import CollectorOptions, collect_matches, open_archive
from matchlens.sources.archive import parse_archive, read_match_files
from matchlens.sources.tables import Tables
from tests.builders import (
    make_leaderboard_response,
    make_match_body,
    make_player,
    make_player_response,
    make_response,
    make_participant,
)
from tests.support import assert_same_rows, collect_sorted


def ids(df):
    return sorted(row.match_id for row in df.collect())


def test_collection_resumes_from_previous_run(spark, make_tables, tmp_path, caplog):
    unavailable_ids = [f"m2-{i}" for i in range(30)]
    data_dir = make_tables(
        leaderboard_responses=[make_leaderboard_response(1, ["a"])],
        player_responses=[
            make_player_response(
                1, [make_player("a", ["m5", "m4", "m3", "m1", *unavailable_ids])]
            )
        ],
        match_responses=[
            make_response(i, make_match_body([]), match_id=f"m{i}")
            for i in (1, 3, 4, 5)
        ]
        + [make_response(9, None, status=404, match_id="m2-7")],
        match_archive=[{"match_id": "m1", "platform": "kakao", "body": ""}],
    )
    with caplog.at_level("INFO", "matchlens"):
        ids_per_run = [
            ids(
                collect_matches(
                    spark, data_dir, str(tmp_path), CollectorOptions(num_matches=2)
                )
            )
            for _ in range(3)
        ]
    assert ids_per_run == [["m3", "m4"], ["m5"], []]
    assert "Found 1 normal players with 34 distinct matches" in caplog.text
    assert "Skipped 1 match responses: http_error" in caplog.text
    assert "Run 2 has stored 1 matches" in caplog.text


def test_abnormal_cohort_collects_matches_of_banned_players(spark, odd_dir):
    stored_df = collect_matches(
        spark, odd_dir, options=CollectorOptions(user_type="abnormal")
    )
    assert collect_sorted(stored_df) == [
        (match_id, response_id, "kakao", "squad", "abnormal")
        for match_id, response_id in (("m1", 200), ("m2", 2), ("nomode", 5))
    ]


@pytest.mark.parametrize(
    "option",
    [
        {"platform": "Kakao"},
        {"game_mode": "trio"},
        {"user_type": "banned"},
        {"num_matches": -1},
    ],
)
def test_invalid_options_are_rejected(option):
    with pytest.raises(ValueError, match=next(iter(option))):
        CollectorOptions(**option)


def test_backfill_stores_full_documents_with_pipeline_settings_once(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    added_count = collection.backfill_match_archive(
        spark, odd_dir, str(tmp_path)
    ).count()
    assert collection.backfill_match_archive(spark, odd_dir, str(tmp_path)).isEmpty()

    body_by_response_id = dict(
        tables["match_responses"].select("response_id", "body").collect()
    )
    stored_rows = (
        open_archive(tables, str(tmp_path)).read().filter("run_no > 0").collect()
    )
    assert len(stored_rows) == added_count > 0
    for row in stored_rows:
        original = json.loads(body_by_response_id[row.response_id])
        assert json.loads(row.body) == {
            **original,
            "pipeline_settings": row.settings.asDict(),
        }


def test_archive_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_df = collection.merge_match_archive(spark, odd_dir, str(tmp_path))
    second_df = collection.merge_match_archive(spark, odd_dir, str(tmp_path))
    assert_same_rows(second_df, first_df)
    assert not second_df.filter("origin = 'new'").isEmpty()


@pytest.mark.parametrize("split_bytes", ["128m", "2k"])
def test_all_hot_key_rejects_are_logged_regardless_of_split_size(
    spark, make_tables, caplog, split_bytes
):
    responses = [
        make_response(
            n, make_match_body([]), status=503 if n % 60 == 7 else 200, match_id="hot"
        )
        for n in range(2400)
    ]
    data_dir = make_tables(
        leaderboard_responses=[make_leaderboard_response(1, ["a"])],
        player_responses=[make_player_response(1, [make_player("a", ["hot"])])],
        match_responses=responses,
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        assert collect_sorted(
            collect_matches(spark, data_dir).select("match_id", "response_id")
        ) == [("hot", 0)]
        merged_df = collection.merge_match_archive(spark, data_dir)
        assert collect_sorted(merged_df.select("match_id", "response_id")) == [
            ("hot", 0)
        ]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert "Skipped 40 match responses: http_error" in caplog.text


def test_imported_matches_are_repaired_once_and_skipped_by_collector(
    spark, make_tables, tmp_path
):
    fetched_body = make_match_body([make_participant()])
    intact_body = json.dumps(
        json.loads(make_match_body([make_participant("é"), make_participant()])),
        indent=2,
    )
    # Synthetic test data with deliberately corrupt files.
    files = {
        "a+b c": intact_body,
        "cut": intact_body[:-5],
        "no bytes%": "",
        "gone": "<html>",
    }
    (tmp_path / "files").mkdir()
    for match_id, text in files.items():
        (tmp_path / "files" / f"{match_id}.json").write_text(text)
    available_ids = ["a+b c", "cut", "no bytes%", "other"]
    data_dir = make_tables(
        leaderboard_responses=[make_leaderboard_response(1, ["a"])],
        player_responses=[make_player_response(1, [make_player("a", available_ids)])],
        match_responses=[
            make_response(i, fetched_body, match_id=available_id)
            for i, available_id in enumerate(available_ids)
        ],
    )
    output_dir = str(tmp_path / "archive")
    for _ in range(2):
        assert collect_sorted(
            collection.import_match_folder(
                spark, data_dir, output_dir, str(tmp_path / "files")
            )
        ) == [
            ("a+b c", "intact", None, len(intact_body), 2),
            ("cut", "restored", 1, len(fetched_body), 1),
            ("gone", "lost", None, None, None),
            ("no bytes%", "restored", 2, len(fetched_body), 1),
        ]
    archived_df = (
        open_archive(Tables(spark, data_dir), output_dir)
        .read()
        .select("match_id", "body")
    )
    assert collect_sorted(archived_df) == [
        ("a+b c", intact_body),
        ("cut", fetched_body),
        ("no bytes%", fetched_body),
    ]
    quarantined_df = (
        collection.open_quarantine(spark, output_dir).read().select("match_id", "body")
    )
    assert collect_sorted(quarantined_df) == sorted(files.items())[1:]
    assert {
        path.stem: path.read_text() for path in (tmp_path / "files").iterdir()
    } == files
    assert ids(collect_matches(spark, data_dir, output_dir)) == ["other"]


def test_reads_match_folder_as_archive(spark, tmp_path: Path):
    body = json.dumps(
        json.loads(make_match_body([make_participant(), make_participant()], "duo")),
        indent=4,
    )
    (tmp_path / "a+b c.json").write_text(body)
    (tmp_path / "cut.json").write_text(body[:-9])
    (tmp_path / "notes.txt").write_text("not a match")
    parsed_df = parse_archive(read_match_files(spark, str(tmp_path), "steam"))
    actual_df = parsed_df.select(
        "match_id",
        "platform",
        "is_readable",
        "gameMode",
        F.array_size("participants").alias("size"),
    )
    assert collect_sorted(actual_df) == [
        ("a+b c", "steam", True, "duo", 2),
        ("cut", "steam", False, None, None),
    ]
