"""Handle user requests to the analysis service. If set, ``scope.names`` overrides the stored requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.json_text import append_key
from matchlens.operators import risk
from matchlens.operators.charts import build_chart_points, points_or_not_found
from matchlens.operators.history import unpivot_feature_means
from matchlens.operators.percentiles import percentile_ranks
from matchlens.operators.requests import (
    NAME,
    accounts_by_name,
    key_results_by_name,
    join_answers,
    build_detail_replies,
    distinct_requests,
    reply_or_error,
    requested_accounts,
    status,
    build_summary_replies,
)
from matchlens.plans.players import (
    Scope,
    get_match_history,
    known_players,
    with_serving_scores,
)
from matchlens.schema import PLAYER_KEY, STATISTICS
from matchlens.sources.players import get_latest_documents, parse_players
from matchlens.sources.population_files import (
    parse_population_files,
    read_population_folder,
)
from matchlens.sources.reports import ReportStore
from matchlens.sources.tables import Tables
from matchlens.workspace import new_scratch_path, materialize


class _RouteContext:
    """A route's requests, their resolved accounts, and the match history restricted to those accounts."""

    def __init__(
        self, spark: SparkSession, data_dir: str, route: str, scope: Scope = Scope()
    ):
        self.tables = Tables(spark, data_dir)
        if scope.names is None:
            self.requests = materialize(
                distinct_requests(self.tables["lookup_requests"], route), "requests"
            )
        else:
            self.requests = scope.requests(spark)
        players = known_players(self.tables, "name", "item_pos", scope=scope)
        self.accounts = materialize(
            requested_accounts(self.requests, players), "accounts"
        )
        self.history = get_match_history(
            self.tables,
            self.accounts.select(*PLAYER_KEY, "match_ids"),
            scope=scope,
            are_few=True,
        )

    def scored_history(self) -> DataFrame:
        return with_serving_scores(self.tables, self.history)

    def answer(self, results: DataFrame) -> DataFrame:
        """Join each request to its player's row in ``results``."""
        return join_answers(self.requests, key_results_by_name(self.accounts, results))


def resolve_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's player name and platform to a single account."""
    tables = Tables(spark, data_dir)
    players = get_latest_documents(
        parse_players(tables["player_responses"]), ["name", "item_pos"]
    )
    resolved = join_answers(
        distinct_requests(tables["lookup_requests"]), accounts_by_name(players)
    )
    return resolved.select(
        "request_id",
        *NAME,
        "playerId",
        F.coalesce("candidates", F.lit(0)).alias("candidates")
    )


def answer_summary_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Answer each summary request with the player's risk summary or an error, and write the replies as JSON."""
    context = _RouteContext(spark, data_dir, "summary", scope)
    summary = risk.summarize_players(context.scored_history())
    answers = context.answer(build_summary_replies(summary)).select(
        "request_id",
        "playerId",
        status(F.col("reply").isNotNull()),
        *summary.drop(*PLAYER_KEY).columns,
        reply_or_error()
    )
    return _write_replies(answers, output)


def answer_detail_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Answer each request for per-match predictions, and write the replies as JSON."""
    context = _RouteContext(spark, data_dir, "details", scope)
    answers = context.answer(build_detail_replies(context.scored_history())).select(
        "request_id",
        "playerId",
        status(F.col("reply").isNotNull()),
        F.coalesce("record_count", F.lit(0)).alias("record_count"),
        "match_ids",
        reply_or_error(),
    )
    return _write_replies(answers, output)


def _write_replies(answers: DataFrame, output: str | None) -> DataFrame:
    """Write one JSON record per answer with the reply as a nested field, then read the records back."""
    spark = answers.sparkSession
    output = output or new_scratch_path(spark, "replies")
    envelope_json = F.to_json(F.struct(*answers.drop("reply").columns))
    answers.select(append_key(envelope_json, "reply", F.col("reply"))).write.text(
        output
    )
    return spark.read.schema(answers.schema).json(output, mode="FAILFAST")


def answer_percentile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each percentile request with the population percentile of the player's mean for one statistic."""
    context = _RouteContext(spark, data_dir, "percentile")
    requested_features = (
        context.requests.filter(F.col("feature").isin(*STATISTICS))
        .select("feature")
        .distinct()
    )
    features = (
        sorted(row.feature for row in requested_features.collect()) or STATISTICS[:1]
    )
    ranks = percentile_ranks(
        unpivot_feature_means(context.history, features),
        context.tables["population"],
        features,
    )
    ranks_by_feature = F.map_from_entries(
        F.collect_list(F.struct("feature", F.struct("player_mean", "percentile")))
    )
    answers = context.answer(
        ranks.groupBy(*PLAYER_KEY).agg(ranks_by_feature.alias("ranks"))
    )
    return answers.withColumn("rank", F.col("ranks")[F.col("feature")]).select(
        "request_id",
        "playerId",
        "feature",
        status(F.col("rank").isNotNull(), failure="not_found"),
        "rank.*",
        (100 - F.col("rank.percentile")).alias("remainder"),
    )


def answer_chart_requests(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return chart data points for each summary request, ranking the player against the baseline CSV files."""
    context = _RouteContext(spark, data_dir, "summary", scope)
    if scope.baseline is None:
        baseline = parse_population_files(context.tables["population_files"])
    else:
        baseline = read_population_folder(spark, scope.baseline)
    points = materialize(
        build_chart_points(materialize(context.scored_history(), "scored"), baseline),
        "points",
    )
    answers = context.answer(points).select(
        "request_id", "playerId", F.inline(points_or_not_found())
    )
    return answers.select(
        "request_id", "chart", "point_no", "playerId", "label", "x", "y"
    )


def export_requested_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Publish one CSV per requested player and model, and return a manifest of the written reports."""
    context = _RouteContext(spark, data_dir, "report", scope)
    report = materialize(risk.report_rows(context.scored_history()), "report")
    ReportStore(spark, output or new_scratch_path(spark, "reports")).publish(report)
    request_counts = context.requests.groupBy(*NAME).agg(F.count("*").alias("requests"))
    row_counts = risk.count_report_rows(report)
    return (
        context.accounts.join(request_counts, list(NAME))
        .join(row_counts, list(PLAYER_KEY))
        .select(
            *PLAYER_KEY,
            "model",
            F.col("player_name").alias("name"),
            "requests",
            *row_counts.drop(*PLAYER_KEY, "model").columns
        )
    )
