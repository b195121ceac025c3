"""Ingest matches into the archive by resolving leaderboards to players, and players to matches."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import collection
from matchlens.operators.history import explode_match_ids
from matchlens.operators.joins import MAX_BROADCAST_KEYS
from matchlens.schema import LEADERBOARD_KEY
from matchlens.sources.archive import MatchArchive, parse_archive, read_match_files
from matchlens.sources.commits import AppendTable
from matchlens.sources.leaderboards import get_leaderboard_players, parse_leaderboards
from matchlens.sources.matches import (
    get_documents_and_rejects,
    get_earliest_documents,
    parse_matches,
)
from matchlens.sources.players import get_latest_documents, parse_players
from matchlens.sources.responses import is_usable, log_rejected_responses
from matchlens.sources.tables import Tables
from matchlens.workspace import checkpoint, new_scratch_path, materialize

log = logging.getLogger(__name__)

# Allowed values for the collector options.
CHOICES = {
    "platform": ("kakao", "steam"),
    "game_mode": ("solo", "duo", "squad"),
    "user_type": collection.USER_TYPES,
}
MATCHES_PER_RUN = 50
LOOK_AHEAD = 4


@dataclass(frozen=True)
class CollectorOptions:
    """The leaderboard and cohort to collect from, and the maximum number of new matches to store."""

    platform: str = "kakao"
    season: str = "season-38"
    game_mode: str = "squad"
    user_type: str = "normal"
    num_matches: int = MATCHES_PER_RUN

    def __post_init__(self):
        for name, allowed in CHOICES.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"Unknown {name} {getattr(self, name)!r}; choose from {', '.join(allowed)}."
                )
        if self.num_matches < 0:
            raise ValueError("num_matches must not be negative.")


class CollectorRun:
    """A single collector run. The archive is the only state carried over from previous runs."""

    def __init__(
        self, tables: Tables, archive: MatchArchive, options: CollectorOptions
    ):
        self.run_no = archive.next_run_no()
        self.stored = 0
        self._archive = archive
        self._options = options
        self._responses = tables["match_responses"]
        self._unexamined = archive.lacking(self._cohort_matches(tables))

    def store(self, limit: int) -> None:
        """Store up to ``limit`` more matches in ascending match ID order.

        Only responses for the next batch of IDs are parsed. If too few are usable, the run processes
        progressively larger batches until it reaches the target or runs out of IDs.
        """
        target = min(self.stored + limit, self._options.num_matches)
        batch_size = min(LOOK_AHEAD * limit, MAX_BROADCAST_KEYS)
        while self.stored < target:
            batch_ids = checkpoint(
                self._unexamined.orderBy("match_id").limit(batch_size)
            )
            num_ids, last_id = batch_ids.agg(F.count("*"), F.max("match_id")).first()
            if num_ids:
                self._store_first(batch_ids, min(target - self.stored, num_ids))
            if num_ids < batch_size or self.stored == target:
                self._unexamined = self._archive.lacking(self._unexamined)
                break
            self._unexamined = self._unexamined.filter(F.col("match_id") > last_id)
            batch_size = min(LOOK_AHEAD * batch_size, MAX_BROADCAST_KEYS)
        log.info("Run %d has stored %d matches", self.run_no, self.stored)

    def finish(self) -> DataFrame:
        """Store matches up to the run's limit and return the provenance of every match stored by this run."""
        self.store(self._options.num_matches)
        return _select_provenance(
            self._archive.read().filter(F.col("run_no") == self.run_no)
        )

    def _cohort_matches(self, tables: Tables) -> DataFrame:
        """Return the distinct match IDs listed by the players in this run's cohort."""
        options = self._options
        board_filter = {name: getattr(options, name) for name in LEADERBOARD_KEY}
        boards = parse_leaderboards(tables["leaderboard_responses"], **board_filter)
        players = parse_players(
            tables["player_responses"].filter(F.col("platform") == options.platform)
        )
        boards = checkpoint(boards.drop("body"))
        players = checkpoint(players.drop("body"))
        log_rejected_responses(leaderboard=boards, player=players)
        members = collection.build_cohorts(
            get_leaderboard_players(boards),
            get_latest_documents(players, ["is_banned", "match_ids"]),
        )
        cohort = checkpoint(
            members.filter(F.col("user_type") == options.user_type).select("match_ids")
        )
        match_ids = checkpoint(explode_match_ids(cohort).select("match_id").distinct())
        log.info(
            "Found %d %s players with %d distinct matches",
            cohort.count(),
            options.user_type,
            match_ids.count(),
        )
        return match_ids

    def _store_first(self, match_ids: DataFrame, limit: int) -> None:
        """Store the first ``limit`` matches in ``match_ids`` that have a usable response, in a single commit."""
        responses = parse_matches(
            self._responses.join(F.broadcast(match_ids), "match_id", "left_semi"),
            statistics=(),
        )
        responses = checkpoint(get_documents_and_rejects(responses))
        log_rejected_responses(match=responses)
        documents = responses.filter(is_usable())
        first_ids = documents.select("match_id").orderBy("match_id").limit(limit)
        documents = documents.join(F.broadcast(first_ids), "match_id")
        settings = F.struct(
            *(F.lit(getattr(self._options, name)).alias(name) for name in CHOICES)
        )
        added = self._archive.add(
            documents.withColumn("settings", settings), self.run_no, is_batch=True
        )
        self.stored += added.count()


def _select_provenance(stored: DataFrame) -> DataFrame:
    return stored.select("match_id", "response_id", "settings.*")


def open_archive(tables: Tables, output: str | None = None) -> MatchArchive:
    """Open an archive that uses the ``match_archive`` table as its base and appends new matches to ``output``."""
    return MatchArchive(
        tables.spark,
        output or new_scratch_path(tables.spark, "archive"),
        tables["match_archive"],
    )


def _read_listed_players(tables: Tables) -> DataFrame:
    return get_leaderboard_players(parse_leaderboards(tables["leaderboard_responses"]))


def _read_current_players(tables: Tables, *columns: str) -> DataFrame:
    return get_latest_documents(
        parse_players(tables["player_responses"]), ["is_banned", *columns]
    )


def _read_first_fetches(tables: Tables) -> DataFrame:
    return parse_matches(tables.first_fetches(), statistics=())


def join_fetched_documents(tables: Tables, matches: DataFrame) -> DataFrame:
    """Inner join ``matches`` to each match's earliest usable response. Other response bodies are rarely parsed."""
    responses = parse_matches(tables.first_fetches(matches), statistics=())
    return get_earliest_documents(responses, ["response_id", "platform", "body"]).join(
        matches, "match_id"
    )


def collect_matches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: CollectorOptions = CollectorOptions(),
) -> DataFrame:
    """Store new matches for one leaderboard's normal or banned players, tagged with the run's options."""
    tables = Tables(spark, data_dir)
    return CollectorRun(tables, open_archive(tables, output), options).finish()


def collect_matches_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: CollectorOptions = CollectorOptions(),
    stop_after: int = 20,
    restarts: int = 2,
) -> DataFrame:
    """Stop a run early, restart the collector, and return each archived match with the run that stored it."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "archive")
    CollectorRun(tables, open_archive(tables, output), options).store(stop_after)
    for _ in range(restarts):
        collect_matches(spark, data_dir, output, options)
    return (
        open_archive(tables, output).read().select("match_id", "run_no", "response_id")
    )


def backfill_match_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill all cohorts in one job, tagging each match with the settings of the first run that would find it."""
    tables = Tables(spark, data_dir)
    archive = open_archive(tables, output)
    matches = collection.get_first_run_per_match(
        collection.build_cohorts(
            _read_listed_players(tables), _read_current_players(tables, "match_ids")
        )
    )
    new_matches = materialize(archive.lacking(matches), "wanted")
    return _select_provenance(
        archive.add(join_fetched_documents(tables, new_matches), archive.next_run_no())
    )


def merge_match_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append fetched matches that are not yet archived, with bodies unchanged, and list the full archive."""
    tables = Tables(spark, data_dir)
    archive = open_archive(tables, output)
    new_match_ids = materialize(
        archive.lacking(tables["match_responses"].select("match_id").distinct()),
        "wanted",
    )
    archive.add(join_fetched_documents(tables, new_match_ids), archive.next_run_no())
    return archive.read().select(
        "match_id",
        F.when(F.col("run_no") > 0, "new").otherwise("stored").alias("origin"),
        "platform",
        "response_id",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
    )


def open_quarantine(spark: SparkSession, output: str) -> AppendTable:
    """Open the quarantine table, which holds the raw text of corrupt files found when importing into ``output``."""
    return AppendTable(
        spark, f"{output}/quarantine", "match_id string, platform string, body string"
    )


def import_match_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
    platform: str = CollectorOptions.platform,
) -> DataFrame:
    """Import match files into an archive, quarantining corrupt files and restoring them from saved responses.

    Reads the files in ``folder`` for a single ``platform``, or the ``match_archive`` table if no folder is given.
    The source is not modified and the import is idempotent. The collector skips the imported matches if it is
    given the same ``output``.
    """
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "archive")
    files = (
        tables["match_archive"]
        if folder is None
        else read_match_files(spark, folder, platform)
    )

    def with_parse_metadata(documents: DataFrame) -> DataFrame:
        count = F.array_size("participants").cast("bigint").alias("participant_count")
        return materialize(
            parse_archive(documents, statistics=()).select(
                *documents.columns, "is_readable", count
            ),
            "files",
        )

    files = with_parse_metadata(files)
    corrupt = files.filter(~F.col("is_readable"))
    quarantine = open_quarantine(spark, output)
    quarantine.append(corrupt.join(quarantine.read(), "match_id", "left_anti"))
    restored = with_parse_metadata(
        join_fetched_documents(tables, corrupt.select("match_id"))
    )
    imported = files.filter("is_readable").unionByName(
        restored, allowMissingColumns=True
    )
    MatchArchive(spark, output).add(imported, run_no=0)

    state = (
        F.when(F.col("response_id").isNull(), "intact")
        .otherwise("restored")
        .alias("state")
    )
    body_bytes = F.octet_length("body").cast("bigint").alias("body_bytes")
    unrecoverable = corrupt.join(restored, "match_id", "left_anti").select(
        "match_id", F.lit("lost").alias("state")
    )
    results = imported.select(
        "match_id", state, "response_id", body_bytes, "participant_count"
    )
    return results.unionByName(unrecoverable, allowMissingColumns=True)


def leaderboard_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each leaderboard's known players to the normal or abnormal cohort."""
    tables = Tables(spark, data_dir)
    members = collection.build_cohorts(
        _read_listed_players(tables), _read_current_players(tables, "name")
    )
    return members.select(
        *LEADERBOARD_KEY, "playerId", "name", "user_type", "times_listed"
    )


def pending_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches in players' match lists that are not yet archived, with their fetch state."""
    tables = Tables(spark, data_dir)
    listing_counts = collection.count_match_listings(
        _read_current_players(tables, "match_ids")
    )
    matches = collection.with_fetch_state(
        listing_counts, _read_first_fetches(tables), tables["match_archive"]
    )
    return matches.filter(F.col("fetch_state") != "stored")


def ingest_funnel(
    spark: SparkSession, data_dir: str, num_matches: int = MATCHES_PER_RUN
) -> DataFrame:
    """Count what a run would find, skip and store, for every leaderboard and user type."""
    tables = Tables(spark, data_dir)
    boards = tables["leaderboard_responses"].select(*LEADERBOARD_KEY).distinct()
    listed_players = checkpoint(_read_listed_players(tables))
    members = checkpoint(
        collection.build_cohorts(
            listed_players, _read_current_players(tables, "match_ids")
        )
    )
    cohort_matches = collection.get_cohort_matches(members)
    matches = collection.with_fetch_state(
        cohort_matches, _read_first_fetches(tables), tables["match_archive"]
    )
    return collection.build_funnel(
        boards, listed_players, members, matches, num_matches
    )
