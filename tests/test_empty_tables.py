"""On empty input, jobs succeed and return either no rows or a fixed set of zero-valued rows."""

import pytest

from matchlens import cli
from matchlens.plans import datasets, training

FIXED_ROW_COUNTS = {
    "class_balance": 2,
    "missing_value_profile": 28,
    "confusion_matrix": 8,
    "classification_metrics": 2,
    "roc_curve": 2,
    "roc_auc": 2,
    "roc_auc_approx": 2,
    "log_loss": 2,
    "tier_agreement": 9,
    "backtest_verdicts": 6,
    "cohort_ttest": 4,
    "cohort_profile": 32,
    "feature_correlation": 136,
    "feature_summary": 32,
}
JOBS_REQUIRING_BOTH_CLASSES = (
    datasets.balance_training_set,
    datasets.split_leakage_audit,
)
JOBS = [
    job
    for job in cli.discover_jobs().values()
    if job.__module__ != training.__name__ and job not in JOBS_REQUIRING_BOTH_CLASSES
]


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables(job_results, job, tables):
    assert job_results[job, tables].result().num_rows == FIXED_ROW_COUNTS.get(
        job.__name__, 0
    )
