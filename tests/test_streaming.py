"""Streams end with the batch result, whatever the order of arrival and wherever they are stopped."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchlens.plans import collection_sql, streams, streams_sql
from matchlens.sources import seen
from matchlens.sources.commits import AppendTable
from matchlens.sources.model_nodes import load_ensembles
from matchlens.streaming import arrivals
from matchlens.streaming.risk import PlayerRiskStore
from tests.builders import (
    as_arrow,
    as_frame,
    make_match_body,
    model_nodes,
    make_response,
    make_participant,
)
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_matches_sql, run_sql, collect_sorted

ARCHIVED_IDS = f"SELECT match_id, origin FROM ({collection_sql.MERGE_MATCH_ARCHIVE})"
STREAMS = {
    streams.stream_archive_matches: ("match_responses", ARCHIVED_IDS),
    streams.stream_score_matches: ("match_responses", streams_sql.STREAM_SCORE_MATCHES),
    streams.stream_player_risk: ("match_responses", streams_sql.STREAM_PLAYER_RISK),
    streams.stream_current_players: (
        "player_responses",
        streams_sql.STREAM_CURRENT_PLAYERS,
    ),
    streams.stream_answer_requests: (
        "lookup_requests",
        streams_sql.STREAM_ANSWER_REQUESTS,
    ),
}


def write_landing_batches(table: str, landing: Path):
    """Deliver the first half of the odd rows, then all of them in random order."""
    rows = make_edge_case_tables()[table]
    landing.mkdir()
    for number, part in enumerate(
        [rows[: len(rows) // 2], random.Random(5).sample(rows, len(rows))]
    ):
        pq.write_table(as_arrow(table, part), landing / f"{number}.parquet")
        yield number


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_batch_that_is_stopped_after_writing_is_replayed_without_harm(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    table, statement = STREAMS[job]
    append = AppendTable.append

    def append_and_stop(*args, **kwargs):
        append(*args, **kwargs)
        raise RuntimeError("stopped")

    def run():
        return job(
            spark, odd_dir, output=str(tmp_path / "out"), landing=str(tmp_path / "in")
        )

    for number in write_landing_batches(table, tmp_path / "in"):
        if number == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(AppendTable, "append", append_and_stop)
                run()
        result = run()
    assert_matches_sql(
        result.select(run_sql(statement, odd_dir).column_names), statement, odd_dir
    )


def test_the_streamed_archive_holds_usable_responses(spark, medium_dir):
    archive = streams.stream_archive_matches(spark, medium_dir)
    assert_matches_sql(archive.drop("response_id"), ARCHIVED_IDS, medium_dir)
    usable = {
        tuple(row.values())
        for row in run_sql(streams_sql.USABLE_MATCH_RESPONSES, medium_dir).to_pylist()
    }
    for match_id, origin, response_id in archive.collect():
        assert (
            (match_id, response_id) in usable
            if origin == "new"
            else response_id is None
        )


def test_a_table_of_several_files_is_streamed_in_place(spark, odd_dir, tmp_path):
    list(
        write_landing_batches("player_responses", tmp_path / "player_responses.parquet")
    )
    current = streams.stream_current_players(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_matches_sql(current, streams_sql.STREAM_CURRENT_PLAYERS, odd_dir)
    assert not (tmp_path / "out" / "landing").exists()


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_repeats_are_dropped_within_and_across_batches(
    spark, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(arrivals, "MAX_BROADCAST_KEYS", most_broadcast)
    written = AppendTable(spark, str(tmp_path / "out"), "id bigint")
    written.append(spark.range(3))
    spark.range(20).selectExpr("id % 6 AS id").write.parquet(str(tmp_path / "in"))
    batch = arrivals.with_arrival_id(spark.read.parquet(str(tmp_path / "in")))
    assert collect_sorted(
        arrivals.deduplicate_batch(batch, written, "id").select("id")
    ) == [(3,), (4,), (5,)]


def test_an_earlier_response_takes_back_what_later_ones_added(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(seen, "MERGE_FROM_COMMITS", 2)
    book = PlayerRiskStore(
        spark,
        str(tmp_path),
        load_ensembles(as_frame(spark, "model_nodes", model_nodes()))["forest"],
    )
    versions = [
        (
            make_match_body([make_participant("a", kills=9), make_participant("b")]),
            [("a", 1, 1, 1, 0.75), ("b", 1, 1, 0, 0.15625)],
        ),
        (make_match_body([make_participant("a")], "duo"), []),
        (make_match_body([make_participant("a", kills=None)]), [("a", 1, 0, 0, None)]),
    ]
    for number, (body, expected) in enumerate(versions):
        book.record(
            as_frame(
                spark,
                "match_responses",
                [make_response(number, body, minute=-number, match_id="m")],
            )
        )
        book.settle()
        assert collect_sorted(book.summary().drop("platform")) == expected
