"""Tests that the streaming archive stores the correct response bodies without shuffling them. All responses are synthetic."""

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matchlens.operators.joins import prefilter
from matchlens.plans import streams
from matchlens.sources.archive import MatchArchive
from matchlens.sources.commits import AppendTable
from matchlens.streaming import arrivals
from tests.builders import as_arrow, make_match_body, make_response, make_participant
from tests.support import collect_sorted


def write_landing_files(landing_dir: Path, **files: list[dict]) -> None:
    landing_dir.mkdir(exist_ok=True)
    for name, rows in files.items():
        pq.write_table(
            as_arrow("match_responses", rows), landing_dir / f"{name}.parquet"
        )


def make_usable_response(
    response_id: int | None, match_id: str | None, **fields
) -> dict:
    return make_response(
        response_id,
        make_match_body([make_participant(f"player-{response_id}")]),
        match_id=match_id,
        **fields,
    )


def test_bodies_are_neither_shuffled_nor_checkpointed(
    spark, empty_dir, tmp_path, monkeypatch, capsys
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_append = AppendTable.append
    checkpointed_columns = set()

    def record_columns_and_checkpoint(df):
        checkpointed_columns.update(df.columns)
        return original_checkpoint(df)

    def explain_and_append(table, df):
        df.explain("formatted")
        return original_append(table, df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_columns_and_checkpoint)
    monkeypatch.setattr(AppendTable, "append", explain_and_append)
    write_landing_files(
        tmp_path / "in",
        only=[
            make_usable_response(1, "a"),
            make_usable_response(2, "a"),
            make_usable_response(3, "b"),
        ],
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        streams.stream_archive_matches(
            spark, empty_dir, str(tmp_path / "out"), str(tmp_path / "in")
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any("body" in columns for columns in shuffle_inputs)
    assert checkpointed_columns and "body" not in checkpointed_columns


def test_archive_deduplicates_edge_case_responses_and_logs_invalid_ones(
    spark, make_tables, tmp_path, caplog
):
    data_dir = make_tables(
        match_archive=[{"match_id": "old", "platform": "kakao", "body": "{"}]
    )
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    duplicate = make_usable_response(1, "copied")
    earliest = make_usable_response(3, "refetched", minute=-1)
    edge_cases = [
        make_usable_response(4, None),
        make_usable_response(5, ""),
        make_usable_response(6, "undated", fetched_at=None, platform=None),
        make_usable_response(None, "no id"),
    ]
    redundant = [
        make_usable_response(2, "refetched"),
        make_usable_response(7, None),
        make_usable_response(8, "undated"),
        make_usable_response(9, "old"),
    ]
    # The invalid bodies are synthetic test data.
    invalid = [
        make_response(10, None, status=None, match_id="retried"),
        make_response(11, None, match_id="retried"),
        make_response(12, '{"included": [', minute=-5, match_id="refetched"),
        make_response(13, "{}", match_id="old"),
    ]
    write_landing_files(
        landing_dir,
        one=[*redundant, duplicate, duplicate, *invalid],
        two=[*edge_cases, duplicate, earliest, *invalid],
    )
    streams.stream_archive_matches(spark, data_dir, output_dir, str(landing_dir))
    write_landing_files(landing_dir, empty=[])
    streams.stream_archive_matches(spark, data_dir, output_dir, str(landing_dir))
    later_responses = [
        make_usable_response(14, "retried"),
        make_usable_response(15, None),
    ]
    write_landing_files(
        landing_dir,
        three=[
            duplicate,
            make_usable_response(16, "refetched", minute=-9),
            *later_responses,
        ],
    )
    streams.stream_archive_matches(spark, data_dir, output_dir, str(landing_dir))

    columns = ["response_id", "match_id", "platform", "body"]
    expected = sorted(
        [duplicate, earliest, *edge_cases, *later_responses],
        key=lambda row: row["response_id"] or 0,
    )
    archive_df = MatchArchive(spark, f"{output_dir}/archive").read().select(columns)
    assert collect_sorted(archive_df) == [
        tuple(row[name] for name in columns) for row in expected
    ]
    assert [
        message for message in caplog.messages if message.startswith("Skipped")
    ] == [
        "Skipped 1 match responses: http_error",
        "Skipped 2 match responses: malformed",
        "Skipped 1 match responses: missing_field",
    ]


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_filter_by_position_is_exact_when_prefilter_is_saturated(
    spark, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(arrivals, "MAX_BROADCAST_STRAYS", most_broadcast)
    monkeypatch.setattr(arrivals, "prefilter", partial(prefilter, max_keys=1))
    spark.range(600, numPartitions=3).write.parquet(str(tmp_path / "in"))
    batch_df = arrivals.with_position(spark.read.parquet(str(tmp_path / "in")))
    filtered_df = arrivals.filter_by_position(
        batch_df, batch_df.filter("id % 3 = 0"), batch_df
    )
    assert collect_sorted(filtered_df.select("id")) == [(i,) for i in range(0, 600, 3)]
