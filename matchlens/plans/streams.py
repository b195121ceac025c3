"""Structured Streaming jobs.

Given a ``landing`` directory, a job processes the files that have arrived since it last ran with the same ``output``.
Otherwise it backfills from the source table. A multi-file table is streamed in place. A single-file table is
replayed in several batches; the job stops after each batch and resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matchlens.operators.requests import accounts_by_name, key_results_by_name
from matchlens.operators.risk import summarize_players
from matchlens.plans.collection import open_archive
from matchlens.plans.players import (
    get_match_history,
    known_players,
    with_serving_scores,
)
from matchlens.schema import PLAYER_KEY
from matchlens.sources.commits import AppendTable
from matchlens.sources.model_nodes import load_ensembles
from matchlens.sources.players import open_player_table
from matchlens.sources.tables import Tables
from matchlens.streaming.archive import archive_matches
from matchlens.streaming.arrivals import run_available_now, read_landing_stream, replay
from matchlens.streaming.players import track_players
from matchlens.streaming.requests import ANSWER_SCHEMA, answer_summaries
from matchlens.streaming.risk import PlayerRiskStore
from matchlens.streaming.scoring import SCORE_SCHEMA, score_matches
from matchlens.workspace import new_scratch_path, materialize


def _run_stream(
    tables: Tables,
    table_name: str,
    job: Callable[[DataFrame], DataStreamWriter],
    output: str,
    landing: str | None,
) -> None:
    if landing is not None:
        run_available_now(
            job(read_landing_stream(tables.spark, landing, table_name)),
            f"{output}/progress",
        )
        return
    source_df = tables[table_name]
    landing = f"{output}/landing"
    if len(source_df.inputFiles()) > 1:
        _run_stream(tables, table_name, job, output, tables.path(table_name))
        return
    for _ in replay(source_df, landing, arrival_id=source_df.columns[0]):
        _run_stream(tables, table_name, job, output, landing)


def get_summaries_by_name(tables: Tables) -> DataFrame:
    """Precompute the risk summary for each current player name, for reuse across all requests."""
    accounts_df = materialize(
        accounts_by_name(known_players(tables, "name", "item_pos")), "accounts"
    )
    scored_df = with_serving_scores(
        tables, get_match_history(tables, accounts_df.select(*PLAYER_KEY, "match_ids"))
    )
    return materialize(
        key_results_by_name(accounts_df, summarize_players(scored_df)), "summaries"
    )


def stream_archive_matches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Archive each new match in the response stream once, and return a listing of the archive."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "stream")
    archive = open_archive(tables, f"{output}/archive")
    _run_stream(
        tables,
        "match_responses",
        lambda responses: archive_matches(responses, archive),
        output,
        landing,
    )
    origin = F.when(F.col("run_no") > 0, "new").otherwise("stored")
    return archive.read().select("match_id", origin.alias("origin"), "response_id")


def stream_score_matches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Score the active squad participants of each match response as it arrives."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "stream")
    models = load_ensembles(tables["model_nodes"])
    score_table = AppendTable(spark, f"{output}/scores", SCORE_SCHEMA)
    _run_stream(
        tables,
        "match_responses",
        lambda responses: score_matches(responses, models, score_table),
        output,
        landing,
    )
    return score_table.read().drop("commit_no")


def stream_player_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain a running risk summary for every player in the match stream."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "stream")
    risk_store = PlayerRiskStore(
        spark, output, load_ensembles(tables["model_nodes"], ["boosted"])["boosted"]
    )
    _run_stream(tables, "match_responses", risk_store.follow, output, landing)
    return risk_store.summary()


def stream_current_players(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Upsert each player's latest name and ban status from responses that may arrive out of order."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "stream")
    player_table = open_player_table(spark, f"{output}/players")
    _run_stream(
        tables,
        "player_responses",
        lambda responses: track_players(responses, player_table),
        output,
        landing,
    )
    return player_table.read().select(
        *PLAYER_KEY, "response_id", "fetched_at", "name", "is_banned", "listed_matches"
    )


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Answer summary requests as they arrive, using the stored players, matches and models."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "stream")
    summaries_df = get_summaries_by_name(tables)
    answer_table = AppendTable(spark, f"{output}/answers", ANSWER_SCHEMA)
    _run_stream(
        tables,
        "lookup_requests",
        lambda requests: answer_summaries(requests, summaries_df, answer_table),
        output,
        landing,
    )
    return answer_table.read().drop("commit_no")
