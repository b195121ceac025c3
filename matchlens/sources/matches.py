"""Parse match responses and extract their participants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.values import is_active, is_squad, present
from matchlens.operators.grouping import first_per_key
from matchlens.schema import STATISTIC_TYPES, STATISTICS, participant_type
from matchlens.sources.responses import is_usable, parse_responses
from matchlens.workspace import checkpoint

HOT_MATCH_MIN_FETCHES = 2000
MAX_HOT_MATCHES = 500
NUM_PROBES = 8

ACTIVITY_STATISTICS = ("damageDealt", "timeSurvived")
SETTINGS_KEY = "pipeline_settings"
SETTINGS_TYPE = "struct<platform: string, game_mode: string, user_type: string>"


def match_type(statistics: Sequence[str] = STATISTICS) -> str:
    """Return the DDL schema of a match document. Only archived documents include the collector's settings."""
    return f"""struct<
        data: struct<attributes: struct<gameMode: string>>,
        included: array<struct<type: string, attributes: struct<stats: {participant_type(statistics)}>>>,
        {SETTINGS_KEY}: {SETTINGS_TYPE}>"""


def with_match_fields(parsed: DataFrame) -> DataFrame:
    """Extract ``gameMode`` and ``participants``, an array of (item_pos, stats), from ``document``."""

    def to_participant(item: Column, position: Column) -> Column:
        participant = F.struct(
            position.alias("item_pos"), item["attributes"]["stats"].alias("stats")
        )
        return F.when(item["type"] == "participant", participant)

    return parsed.withColumns(
        {
            "gameMode": F.col("document.data.attributes.gameMode"),
            "participants": F.array_compact(
                F.transform("document.included", to_participant)
            ),
        }
    )


def parse_matches(
    responses: DataFrame, statistics: Sequence[str] = STATISTICS
) -> DataFrame:
    """Parse match responses, flagging unusable ones and reading only the given statistics."""
    return with_match_fields(
        parse_responses(responses, match_type(statistics), "included")
    )


def filter_active_squad_participants(matches: DataFrame) -> DataFrame:
    """Filter the ``participants`` array to active players in squad matches.

    No rows are dropped, so this can shrink documents before the shuffle that deduplicates matches.
    """
    active_participants = F.filter(
        "participants",
        lambda item: is_active(
            item["stats"]["damageDealt"], item["stats"]["timeSurvived"]
        ),
    )
    return matches.withColumn(
        "participants", F.when(is_squad(F.col("gameMode")), active_participants)
    )


def fetch_order() -> Column:
    """Return the sort key that orders a match's responses from earliest to latest."""
    return F.struct("fetched_at", "response_id")


def get_earliest_documents(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns from each match's earliest usable response."""
    return first_per_key(
        parsed.filter(is_usable()), ["match_id"], fetch_order(), columns
    )


def prune_hot_match_refetches(
    responses: DataFrame, min_fetches: int = HOT_MATCH_MIN_FETCHES
) -> DataFrame:
    """Drop refetches of hot matches before parsing, keeping each match's earliest usable response.

    Identical bodies compress very well, so one input split can hold enough of them to cause a straggler task. Hot
    matches are detected without reading bodies, and only their first few HTTP 200 responses are parsed. If none of
    those is usable, all responses for the match are kept.
    """
    ok_responses = responses.filter(F.col("http_status") == 200)
    fetch_counts = (
        ok_responses.groupBy("match_id").count().filter(F.col("count") >= min_fetches)
    )
    hot_ids = [
        row.match_id
        for row in fetch_counts.orderBy(F.desc("count"), "match_id").take(
            MAX_HOT_MATCHES
        )
    ]
    if not hot_ids:
        return responses
    rank = F.dense_rank().over(
        Window.partitionBy("match_id").orderBy("fetched_at", "response_id")
    )
    earliest = (
        ok_responses.filter(F.col("match_id").isin(hot_ids))
        .withColumn("place", rank)
        .filter(F.col("place") <= NUM_PROBES)
    )
    probe_ids = [
        row.response_id for row in earliest.select("response_id").distinct().collect()
    ]
    probes = responses.filter(F.col("response_id").isin(probe_ids)).dropDuplicates(
        ["response_id"]
    )
    value_columns = responses.drop("match_id").columns
    deduped = checkpoint(get_earliest_documents(parse_matches(probes), value_columns))
    return responses.join(
        F.broadcast(deduped.select("match_id")), "match_id", "left_anti"
    ).unionByName(deduped)


def get_documents_and_rejects(
    parsed: DataFrame, content: Sequence[str] = ("body",)
) -> DataFrame:
    """Return each match's earliest usable response and every distinct rejected response.

    ``content`` names the raw body column or the columns that locate it. These are null for rejected responses.
    """
    masked_content = {name: F.when(is_usable(), F.col(name)) for name in content}
    flagged = parsed.withColumns(
        {"rejected_id": F.when(~is_usable(), F.col("response_id")), **masked_content}
    )
    columns = ["usable", "reason", "response_id", "platform", *content]
    return first_per_key(
        flagged, ["match_id", "rejected_id"], fetch_order(), columns
    ).drop("rejected_id")


def explode_participants(matches: DataFrame, *columns: str) -> DataFrame:
    """Return one row per participant with the given match columns, ``item_pos``, ``playerId`` and the statistics."""
    df = (
        matches.select(*columns, F.inline_outer("participants"))
        # With a plain inline, Spark checks the array's size first, which evaluates the array twice.
        .filter(F.col("item_pos").isNotNull()).select(*columns, "item_pos", "stats.*")
    )
    return df.withColumns(
        {
            name: present(name)
            for name in df.columns
            if STATISTIC_TYPES.get(name) == "double"
        }
    )


def get_active_squad_rows(
    responses: DataFrame, *columns: str, statistics: Sequence[str] = STATISTICS
) -> DataFrame:
    """Return the active participants of deduplicated squad matches, parsing only the required statistics."""
    parsed = parse_matches(
        responses,
        [name for name in STATISTICS if name in (*statistics, *ACTIVITY_STATISTICS)],
    )
    matches = get_earliest_documents(
        filter_active_squad_participants(parsed), [*columns, "participants"]
    )
    return explode_participants(matches, "match_id", *columns)
