"""Ingest saved responses and files into tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.values import is_active
from matchlens.operators.history import RECENT_MATCHES, explode_match_ids
from matchlens.schema import PLAYER_KEY
from matchlens.sources.archive import parse_archive
from matchlens.sources.leaderboards import (
    extract_leaderboard_entries,
    parse_leaderboards,
)
from matchlens.sources.matches import (
    ACTIVITY_STATISTICS,
    get_earliest_documents,
    fetch_order,
    parse_matches,
    explode_participants,
)
from matchlens.sources.players import (
    get_latest_documents,
    parse_players,
    extract_player_documents,
    open_player_table,
)
from matchlens.sources.population_files import parse_population_files
from matchlens.sources.responses import is_usable
from matchlens.sources.tables import Tables, get_column_names
from matchlens.sources.training_files import extract_training_documents
from matchlens.workspace import new_scratch_path, write_table

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def quarantine_bad_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition responses into ``verdict=usable`` and ``verdict=rejected``, and return rejections with reasons.

    Both partitions retain the raw bodies. Each body is parsed once and never shuffled.
    """
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "responses")
    parsed_by_source = {
        "leaderboard": parse_leaderboards(tables["leaderboard_responses"]),
        "player": parse_players(tables["player_responses"]),
        "match": parse_matches(tables["match_responses"], statistics=()),
    }
    verdict = F.when(is_usable(), "usable").otherwise("rejected").alias("verdict")
    source_dfs = (
        df.select(
            *get_column_names(f"{source}_responses"),
            "reason",
            F.lit(source).alias("source"),
            verdict,
        )
        for source, df in parsed_by_source.items()
    )
    responses = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs
    )
    responses.write.partitionBy("verdict", "source").parquet(output)
    rejected = (
        spark.read.schema(responses.schema)
        .parquet(output)
        .filter(F.col("verdict") == "rejected")
    )
    return rejected.select(
        "source", "response_id", "platform", "http_status", "reason"
    ).distinct()


def leaderboard_player_ids(
    spark: SparkSession,
    data_dir: str,
    platform: str | None = None,
    season: str | None = None,
    game_mode: str | None = None,
) -> DataFrame:
    """Extract player IDs from usable leaderboard responses, optionally filtered by platform, season and mode."""
    responses = Tables(spark, data_dir)["leaderboard_responses"]
    return extract_leaderboard_entries(
        parse_leaderboards(responses, platform, season, game_mode)
    )


def read_player_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player fetch, with the name, ban flag and match count at fetch time."""
    documents = extract_player_documents(
        parse_players(Tables(spark, data_dir)["player_responses"])
    )
    return documents.drop("match_ids").distinct()


def current_players(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all fetched players into the player table at ``output``, and return the latest record per player."""
    player_table = open_player_table(
        spark, output or new_scratch_path(spark, "players")
    )
    player_table.upsert(
        get_latest_documents(parse_players(Tables(spark, data_dir)["player_responses"]))
    )
    return player_table.read().drop("match_ids")


def player_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each player's latest match list, and flag the entries within the recent-match limit."""
    players = get_latest_documents(
        parse_players(Tables(spark, data_dir)["player_responses"]), ["match_ids"]
    )
    return explode_match_ids(players).select(
        *PLAYER_KEY,
        "match_pos",
        "match_id",
        (F.col("match_pos") < RECENT_MATCHES).alias("in_first_50"),
    )


def read_match_documents(
    spark: SparkSession, data_dir: str, with_body: bool = False
) -> DataFrame:
    """Return each match's metadata from its earliest usable response; ``with_body`` adds the raw response body."""
    parsed = parse_matches(Tables(spark, data_dir)["match_responses"], statistics=())
    document = F.struct(
        "response_id",
        "platform",
        "fetched_at",
        "gameMode",
        F.array_size("participants").cast("bigint").alias("participant_count"),
        *(["body"] if with_body else []),
    )
    return (
        parsed.filter(is_usable())
        .groupBy("match_id")
        .agg(
            F.min_by(document, fetch_order()).alias("earliest"),
            F.count_distinct("response_id").alias("usable_responses"),
        )
        .select("match_id", "earliest.*", "usable_responses")
    )


def match_participants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate matches and write the fact table, with one row per match and participant."""
    parsed = parse_matches(Tables(spark, data_dir).first_fetches())
    matches = get_earliest_documents(parsed, ["platform", "gameMode", "participants"])
    df = explode_participants(matches, "match_id", "platform", "gameMode")
    key_columns = ["match_id", "item_pos"]
    return write_table(
        df.select(*key_columns, *df.drop(*key_columns).columns),
        output or new_scratch_path(spark, "participants"),
    )


def read_match_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived match's parse status, actual game mode and the settings of the run that stored it."""
    return parse_archive(
        Tables(spark, data_dir)["match_archive"], statistics=()
    ).select(
        "match_id",
        "is_readable",
        "gameMode",
        *(
            F.col("settings")[name].alias(f"run_{name}")
            for name in ("platform", "game_mode", "user_type")
        ),
        F.array_size("participants").cast("bigint").alias("participant_count"),
    )


def read_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read JSON training files into labelled participant rows, skipping malformed files."""
    documents = extract_training_documents(Tables(spark, data_dir)["training_files"])
    pos = (F.col("first_pos") + F.col("place")).alias("pos")
    return documents.select(
        "*", F.posexplode("participants").alias("place", "item")
    ).select(
        "file_id",
        "doc_pos",
        pos,
        (F.col("cohort") == "banned").cast("int").alias("banned"),
        "item.*",
    )


def read_population_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read baseline CSV files into typed rows, resolving columns from each file's header."""
    return parse_population_files(Tables(spark, data_dir)["population_files"])


def distinct_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and participant rows per platform and mode, and estimate distinct players with HyperLogLog."""
    parsed = parse_matches(Tables(spark, data_dir).first_fetches(), ACTIVITY_STATISTICS)
    participants = get_earliest_documents(
        parsed, ["platform", "gameMode", "participants"]
    ).select(
        "platform",
        F.coalesce("gameMode", F.lit("unknown")).alias("gameMode"),
        F.posexplode("participants.stats").alias("place", "stats"),
    )
    player_id = F.col("stats.playerId")
    active_player_id = F.when(
        is_active(F.col("stats.damageDealt"), F.col("stats.timeSurvived")), player_id
    )
    return participants.groupBy("platform", "gameMode").agg(
        F.count_if(F.col("place") == 0).alias("matches"),
        F.count("*").alias("participant_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(player_id, HLL_PRECISION_BITS)).alias(
            "players"
        ),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(active_player_id, HLL_PRECISION_BITS)
        ).alias("active_players"),
    )
