"""Test that corpus jobs return the same rows when shuffle outputs are lost, as after an executor failure."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from matchlens.llm import jobs
from tests.support import assert_same_rows
from tests.test_lost_outputs import NUM_OUTPUT_LOSSES


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    "job",
    [jobs.exact_copies, jobs.packed_pieces, jobs.token_file_index, jobs.near_copies],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, medium_dir, job):
    expected = job(spark, medium_dir).toArrow()
    spark_env = spark._jsc.sc().env()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: job(spark, medium_dir).toArrow())
        for _ in range(NUM_OUTPUT_LOSSES):
            wait([future], timeout=0.4)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(future.result(), expected)
