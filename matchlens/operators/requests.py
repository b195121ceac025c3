"""Process lookup requests in bulk.

Results are computed once per account and joined to the requests last, so a name that is requested
millions of times is analysed only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.operators.joins import salted_join
from matchlens.schema import PLAYER_KEY

NAME = ("platform", "player_name")
NO_HISTORY_MESSAGE = "No player of this name has recent matches to analyse."
_KEEP_NULLS = {"ignoreNullFields": "false"}


def distinct_requests(requests_df: DataFrame, route: str | None = None) -> DataFrame:
    """Deduplicate requests by ``request_id``, optionally filtering by ``route`` first."""
    if route is not None:
        requests_df = requests_df.filter(F.col("route") == route)
    return requests_df.select("request_id", *NAME, "feature").dropDuplicates(
        ["request_id"]
    )


def accounts_by_name(players_df: DataFrame) -> DataFrame:
    """Return the first matching account and the number of ``candidates`` for each platform and current name.

    Names and platforms must match exactly. Candidates are ordered by position in their response, then by
    ascending player id.
    """
    detail_cols = [
        name
        for name in players_df.columns
        if name not in ("platform", "name", "item_pos")
    ]
    first_account = F.min_by(F.struct(*detail_cols), F.struct("item_pos", "playerId"))
    return (
        players_df.groupBy("platform", F.col("name").alias("player_name"))
        .agg(first_account.alias("hit"), F.count("*").alias("candidates"))
        .select(*NAME, "hit.*", "candidates")
    )


def requested_accounts(requests_df: DataFrame, players_df: DataFrame) -> DataFrame:
    """Return the rows of :func:`accounts_by_name` that match at least one request."""
    return accounts_by_name(players_df).join(
        requests_df.select(*NAME).distinct(), list(NAME), "left_semi"
    )


def join_answers(
    requests_df: DataFrame, results_df: DataFrame, keys: Sequence[str] = NAME
) -> DataFrame:
    """Left join requests to their results on ``keys``, with nulls for unmatched requests."""
    return salted_join(
        requests_df, results_df, keys, spread_by=["request_id"], how="left"
    )


def key_results_by_name(accounts_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Key per-player results by the requested name. An account without a result keeps its ``playerId``."""
    return accounts_df.select(*NAME, "playerId").join(
        results_df, list(PLAYER_KEY), "left"
    )


def status(succeeded: Column, failure: str = "error") -> Column:
    """Build the ``status`` column: "success" where ``succeeded`` is true, otherwise ``failure``."""
    return F.when(succeeded, "success").otherwise(failure).alias("status")


def _success_reply(data: Column) -> Column:
    return F.to_json(
        F.struct(F.lit("success").alias("status"), data.alias("data")), _KEEP_NULLS
    )


def reply_or_error() -> Column:
    """Return the ``reply`` column, replacing nulls with the JSON error reply."""
    error_reply = F.to_json(
        F.struct(
            F.lit("error").alias("status"), F.lit(NO_HISTORY_MESSAGE).alias("message")
        )
    )
    return F.coalesce("reply", error_reply).alias("reply")


def build_summary_replies(summary_df: DataFrame) -> DataFrame:
    """Add each player's JSON ``reply``, in which model1 is the boosted model and model2 the forest."""

    def build_metrics(model: str) -> Column:
        return F.struct(
            *(
                F.col(f"{model}_{name}").alias(name)
                for name in ("avg_prediction", "positive_ratio")
            )
        )

    body = F.struct(
        build_metrics("boosted").alias("model1"),
        build_metrics("forest").alias("model2"),
        "match_count",
    )
    return summary_df.withColumn(
        "reply", _success_reply(F.struct(body.alias("summary")))
    )


def build_detail_replies(scored_df: DataFrame) -> DataFrame:
    """Return one row per player with a JSON ``reply`` that lists their recent matches in order."""
    record = F.struct(
        "match_id",
        "timeSurvived",
        F.col("boosted_probability").alias("xgb_prediction"),
        F.col("forest_probability").alias("rf_prediction"),
    )
    records = F.sort_array(
        F.collect_list(F.struct("match_pos", "item_pos", record.alias("record")))
    )["record"]
    return (
        scored_df.groupBy(*PLAYER_KEY)
        .agg(F.count("*").alias("record_count"), records.alias("records"))
        .withColumns(
            {
                "match_ids": F.array_join("records.match_id", ","),
                "reply": _success_reply(F.col("records")),
            }
        )
        .drop("records")
    )
