"""Analyse the recent matches of all players, or of those selected by an :class:`Scope`."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.scores import is_flagged, percent_label, probability_of
from matchlens.functions.values import is_active, is_complete, is_squad
from matchlens.operators import risk
from matchlens.operators.anomalies import flag_against_population
from matchlens.operators.explaining import explain
from matchlens.operators.history import (
    RECENT_MATCHES,
    count_history_exclusions,
    feature_means,
    explode_match_ids,
    unpivot_feature_means,
    get_player_history,
)
from matchlens.operators.learning import Detector
from matchlens.operators.percentiles import (
    approximate_percentile_ranks,
    percentile_ranks,
)
from matchlens.operators.requests import requested_accounts
from matchlens.operators.scoring import score_rows
from matchlens.schema import (
    ANOMALY_FEATURES,
    HISTORY_KEY,
    MODELS,
    PLAYER_KEY,
    SERVE_FEATURES,
    STATISTICS,
)
from matchlens.sources.leaderboards import get_leaderboard_players, parse_leaderboards
from matchlens.sources.matches import (
    ACTIVITY_STATISTICS,
    get_active_squad_rows,
    get_earliest_documents,
    parse_matches,
)
from matchlens.sources.model_nodes import load_ensembles
from matchlens.sources.players import (
    get_latest_documents,
    get_initially_unbanned_players,
    parse_players,
    open_player_table,
)
from matchlens.sources.population_files import read_population_folder
from matchlens.sources.reports import write_reports
from matchlens.sources.tables import Tables
from matchlens.workspace import new_scratch_path, materialize


@dataclass(frozen=True)
class Scope:
    """The players to analyse, and optional input paths that override the default tables.

    ``names`` lists (platform, name) pairs; None selects all players. ``players`` and ``participants`` are the
    output paths of the ``current_players`` and ``match_participants`` jobs, and avoid parsing the raw responses.
    ``baseline`` is a directory of CSV files to rank against.
    """

    names: Sequence[tuple[str, str]] | None = None
    players: str | None = None
    participants: str | None = None
    baseline: str | None = None

    def requests(self, spark: SparkSession) -> DataFrame:
        """Build a DataFrame of requests from ``names``, with request IDs starting at 0."""
        rows = [
            (request_id, *name_key) for request_id, name_key in enumerate(self.names)
        ]
        return spark.createDataFrame(
            rows, "request_id bigint, platform string, player_name string"
        )


def known_players(tables: Tables, *columns: str, scope: Scope = Scope()) -> DataFrame:
    """Return the match list and the given ``columns`` from each player's latest document."""
    if scope.players is None:
        return get_latest_documents(
            parse_players(tables["player_responses"]), ["match_ids", *columns]
        )
    player_table = open_player_table(tables.spark, scope.players)
    if not player_table.log.commits():
        raise FileNotFoundError(f"There is no player table at {scope.players}.")
    return player_table.read().select(*PLAYER_KEY, "match_ids", *columns)


def get_match_history(
    tables: Tables,
    players: DataFrame,
    statistics: Sequence[str] = STATISTICS,
    scope: Scope = Scope(),
    are_few: bool = False,
) -> DataFrame:
    """Return each player's active squad rows from their most recent matches, with at least the given ``statistics``.

    Set ``are_few`` to parse only these players' matches when ``players`` is small and cheap to read twice.
    """
    if scope.participants is not None:
        is_active_squad = is_squad(F.col("gameMode")) & is_active(
            F.col("damageDealt"), F.col("timeSurvived")
        )
        return get_player_history(
            players,
            tables.spark.read.parquet(scope.participants)
            .filter(is_active_squad)
            .drop("platform"),
        )
    responses = tables.first_fetches(
        explode_match_ids(players, RECENT_MATCHES) if are_few else None
    )
    return get_player_history(
        players, get_active_squad_rows(responses, "gameMode", statistics=statistics)
    )


def with_serving_scores(
    tables: Tables, rows: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Add a probability column for each serving model."""
    return score_rows(rows, load_ensembles(tables["model_nodes"], models))


def _get_scored_history(
    spark: SparkSession,
    data_dir: str,
    scope: Scope,
    statistics: Sequence[str] = SERVE_FEATURES,
) -> DataFrame:
    return with_serving_scores(
        Tables(spark, data_dir), player_history(spark, data_dir, scope, statistics)
    )


def _load_baseline(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    return (
        read_population_folder(spark, scope.baseline)
        if scope.baseline
        else Tables(spark, data_dir)["population"]
    )


def player_history(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    statistics: Sequence[str] = STATISTICS,
) -> DataFrame:
    """Return each player's active squad rows from their 50 most recent matches."""
    tables = Tables(spark, data_dir)
    if scope.names is None:
        return get_match_history(
            tables, known_players(tables, scope=scope), statistics, scope
        )
    accounts = requested_accounts(
        scope.requests(spark), known_players(tables, "name", "item_pos", scope=scope)
    )
    return get_match_history(
        tables,
        materialize(accounts.select(*PLAYER_KEY, "match_ids"), "accounts"),
        statistics,
        scope,
        are_few=True,
    )


def history_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's listed matches by exclusion reason, to diagnose sparse histories."""
    tables = Tables(spark, data_dir)
    parsed = parse_matches(tables.first_fetches(), ACTIVITY_STATISTICS)
    matches = materialize(
        get_earliest_documents(parsed, ["gameMode", "participants"]), "matches"
    )
    return count_history_exclusions(
        materialize(known_players(tables, "listed_matches"), "players"), matches
    )


def player_feature_means(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Average every serving feature over each player's history."""
    means = feature_means(
        player_history(spark, data_dir, scope, SERVE_FEATURES), SERVE_FEATURES
    )
    return means.withColumnsRenamed({name: f"{name}_mean" for name in SERVE_FEATURES})


def player_risk_summary(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Compute each player's mean cheating probability and fraction of positive matches per model.

    Uses the two detectors saved under ``model_dir`` if given, otherwise the models in the ``model_nodes`` table.
    """
    if model_dir is None:
        return risk.summarize_players(_get_scored_history(spark, data_dir, scope))
    detectors = {name: Detector.load(f"{model_dir}/{name}") for name in MODELS}
    return risk.summarize_players(
        score_rows(player_history(spark, data_dir, scope), detectors)
    )


def detailed_predictions(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return both models' probabilities and percentage labels for every match in each player's history."""
    labels = (
        percent_label(probability_of(model) * 100).alias(f"{model}_label")
        for model in MODELS
    )
    return _get_scored_history(spark, data_dir, scope).select(
        *HISTORY_KEY, "match_id", "timeSurvived", *map(probability_of, MODELS), *labels
    )


def risk_tier_counts(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Count each player's matches by model and risk tier (normal, suspect or certain)."""
    return risk.tier_counts(_get_scored_history(spark, data_dir, scope))


def probability_trend(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Order each player's probabilities by survival time."""
    return risk.build_probability_trend(_get_scored_history(spark, data_dir, scope))


def export_player_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Write every player's history with predictions and anomaly flags as CSV, one directory per model."""
    report = materialize(
        risk.report_rows(_get_scored_history(spark, data_dir, scope, STATISTICS)),
        "report",
    )
    write_reports(report, output or new_scratch_path(spark, "reports"))
    return report


def percentile_profile(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute exact percentile ranks of each player's serving feature means against the population rows."""
    means = unpivot_feature_means(
        player_history(spark, data_dir, scope, SERVE_FEATURES), SERVE_FEATURES
    )
    return percentile_ranks(
        means, _load_baseline(spark, data_dir, scope), SERVE_FEATURES
    )


def percentile_profile_approx(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Estimate percentile ranks of each player's feature means from a quantile sketch of the population."""
    means = unpivot_feature_means(
        player_history(spark, data_dir, scope, SERVE_FEATURES), SERVE_FEATURES
    )
    return approximate_percentile_ranks(
        means, _load_baseline(spark, data_dir, scope), SERVE_FEATURES
    )


def population_anomaly_flags(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Flag recent matches at or above the population's 99th percentile of damage, kills or longest kill."""
    history = player_history(spark, data_dir, scope, ANOMALY_FEATURES)
    history = history.select(*HISTORY_KEY, "match_id", *ANOMALY_FEATURES)
    return flag_against_population(
        history, _load_baseline(spark, data_dir, scope)
    ).drop(*ANOMALY_FEATURES)


def top_suspects(
    spark: SparkSession, data_dir: str, length: int = risk.QUEUE_LENGTH
) -> DataFrame:
    """Return the top ``length`` unbanned players per platform, ranked by cheating risk in their recent matches."""
    tables = Tables(spark, data_dir)
    unbanned_players = known_players(tables, "name", "is_banned").filter(
        ~F.col("is_banned")
    )
    scored_history = with_serving_scores(
        tables, get_match_history(tables, unbanned_players, SERVE_FEATURES), ["boosted"]
    )
    return risk.build_suspect_queue(scored_history, length=length)


def leaderboard_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the banned, model-flagged, and flagged but unbanned players on each leaderboard."""
    tables = Tables(spark, data_dir)
    players = materialize(known_players(tables, "is_banned"), "players")
    history = get_match_history(
        tables, players.select(*PLAYER_KEY, "match_ids"), SERVE_FEATURES
    )
    scored_history = with_serving_scores(tables, history, ["boosted"])
    leaderboard_players = get_leaderboard_players(
        parse_leaderboards(tables["leaderboard_responses"])
    )
    return risk.screen_leaderboards(leaderboard_players, players, scored_history)


def match_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cheating risk per squad match by scoring its active participants, including unknown players."""
    tables = Tables(spark, data_dir)
    participants = get_active_squad_rows(
        tables.first_fetches(), "platform", statistics=SERVE_FEATURES
    )
    return risk.summarize_matches(
        with_serving_scores(
            tables, participants.filter(is_complete(SERVE_FEATURES)), ["boosted"]
        )
    )


def backtest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count later bans among initially unbanned players, grouped by their risk tier at the first fetch."""
    tables = Tables(spark, data_dir)
    players = get_initially_unbanned_players(parse_players(tables["player_responses"]))
    return risk.count_bans_by_tier(
        with_serving_scores(tables, get_match_history(tables, players, SERVE_FEATURES))
    )


def explain_flagged_matches(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute feature contributions to each flagged match's boosted score, relative to the population baseline."""
    tables = Tables(spark, data_dir)
    model = load_ensembles(tables["model_nodes"], ["boosted"])["boosted"]
    history = player_history(spark, data_dir, scope, SERVE_FEATURES)
    flagged = model.score(history).filter(is_flagged(F.col("probability")))
    return explain(flagged, model, _load_baseline(spark, data_dir, scope)).select(
        *HISTORY_KEY,
        "feature",
        "match_id",
        "probability",
        "feature_value",
        "base_value",
        "contribution",
    )
