"""Every job with an exact result returns the same rows as its DuckDB reference query."""

import pytest

from matchlens.plans import (
    collection,
    collection_sql,
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    ingest,
    ingest_sql,
    players,
    players_sql,
    service,
    service_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    ingest.quarantine_bad_responses: ingest_sql.QUARANTINE_BAD_RESPONSES,
    ingest.leaderboard_player_ids: ingest_sql.LEADERBOARD_PLAYER_IDS,
    ingest.read_player_documents: ingest_sql.READ_PLAYER_DOCUMENTS,
    ingest.current_players: ingest_sql.CURRENT_PLAYERS,
    ingest.player_match_ids: ingest_sql.PLAYER_MATCH_IDS,
    ingest.read_match_documents: ingest_sql.READ_MATCH_DOCUMENTS,
    ingest.match_participants: ingest_sql.MATCH_PARTICIPANTS,
    ingest.read_match_archive: ingest_sql.READ_MATCH_ARCHIVE,
    ingest.read_training_files: ingest_sql.READ_TRAINING_FILES,
    ingest.read_population_files: ingest_sql.READ_POPULATION_FILES,
    collection.collect_matches: collection_sql.COLLECT_MATCHES,
    collection.collect_matches_restart: collection_sql.COLLECT_MATCHES_RESTART,
    collection.backfill_match_archive: collection_sql.BACKFILL_MATCH_ARCHIVE,
    collection.merge_match_archive: collection_sql.MERGE_MATCH_ARCHIVE,
    collection.import_match_folder: collection_sql.IMPORT_MATCH_FOLDER,
    collection.leaderboard_cohorts: collection_sql.LEADERBOARD_COHORTS,
    collection.pending_match_ids: collection_sql.PENDING_MATCH_IDS,
    collection.ingest_funnel: collection_sql.INGEST_FUNNEL,
    players.player_history: players_sql.PLAYER_HISTORY,
    players.history_attrition: players_sql.HISTORY_ATTRITION,
    players.player_feature_means: players_sql.PLAYER_FEATURE_MEANS,
    players.player_risk_summary: players_sql.PLAYER_RISK_SUMMARY,
    players.detailed_predictions: players_sql.DETAILED_PREDICTIONS,
    players.risk_tier_counts: players_sql.RISK_TIER_COUNTS,
    players.probability_trend: players_sql.PROBABILITY_TREND,
    players.export_player_reports: players_sql.EXPORT_PLAYER_REPORTS,
    players.percentile_profile: players_sql.PERCENTILE_PROFILE,
    players.population_anomaly_flags: players_sql.POPULATION_ANOMALY_FLAGS,
    players.backtest_verdicts: players_sql.BACKTEST_VERDICTS,
    players.explain_flagged_matches: players_sql.EXPLAIN_FLAGGED_MATCHES,
    players.top_suspects: players_sql.TOP_SUSPECTS,
    players.leaderboard_screening: players_sql.LEADERBOARD_SCREENING,
    players.match_risk_summary: players_sql.MATCH_RISK_SUMMARY,
    service.resolve_player_names: service_sql.RESOLVE_PLAYER_NAMES,
    service.answer_percentile_requests: service_sql.ANSWER_PERCENTILE_REQUESTS,
    service.answer_chart_requests: service_sql.ANSWER_CHART_REQUESTS,
    service.export_requested_reports: service_sql.EXPORT_REQUESTED_REPORTS,
    datasets.build_training_documents: datasets_sql.BUILD_TRAINING_DOCUMENTS,
    datasets.prepare_archived_matches: datasets_sql.PREPARE_ARCHIVED_MATCHES,
    datasets.export_population_baseline: datasets_sql.EXPORT_POPULATION_BASELINE,
    datasets.label_and_union: datasets_sql.LABEL_AND_UNION,
    datasets.prepare_training_set: datasets_sql.PREPARE_TRAINING_SET,
    datasets.class_balance: datasets_sql.CLASS_BALANCE,
    datasets.missing_value_profile: datasets_sql.MISSING_VALUE_PROFILE,
    datasets.minority_neighbours: datasets_sql.MINORITY_NEIGHBOURS,
    evaluation.score_population: evaluation_sql.SCORE_POPULATION,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.log_loss: evaluation_sql.LOG_LOSS,
    evaluation.tier_agreement: evaluation_sql.TIER_AGREEMENT,
    exploration.cohort_profile: exploration_sql.COHORT_PROFILE,
    exploration.feature_correlation: exploration_sql.FEATURE_CORRELATION,
    exploration.feature_histogram: exploration_sql.FEATURE_HISTOGRAM,
    exploration.feature_summary: exploration_sql.FEATURE_SUMMARY,
    exploration.filter_outliers: exploration_sql.FILTER_OUTLIERS,
    exploration.player_anomaly_flags: exploration_sql.PLAYER_ANOMALY_FLAGS,
    exploration.banned_anomaly_matrix: exploration_sql.BANNED_ANOMALY_MATRIX,
    exploration.survival_kills_grid: exploration_sql.SURVIVAL_KILLS_GRID,
    streams.stream_score_matches: streams_sql.STREAM_SCORE_MATCHES,
    streams.stream_player_risk: streams_sql.STREAM_PLAYER_RISK,
    streams.stream_current_players: streams_sql.STREAM_CURRENT_PLAYERS,
    streams.stream_answer_requests: streams_sql.STREAM_ANSWER_REQUESTS,
}


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(request, job_results, job, tables):
    assert_matches_sql(
        job_results[job, tables].result(),
        SQL_BY_JOB[job],
        request.getfixturevalue(tables),
    )
