"""Jobs that sample, partition or write return the same rows after shuffle output loss (simulated executor failure)."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from matchlens.plans import collection, datasets, evaluation
from tests.support import assert_same_rows

# Spark aborts a stage after four failed attempts.
NUM_OUTPUT_LOSSES = 3


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    "job",
    [evaluation.roc_curve, datasets.smote_rows, collection.backfill_match_archive],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, job):
    expected = job(spark, small_dir).toArrow()
    spark_env = spark._jsc.sc().env()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: job(spark, small_dir).toArrow())
        for _ in range(NUM_OUTPUT_LOSSES):
            wait([future], timeout=0.4)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(future.result(), expected)
