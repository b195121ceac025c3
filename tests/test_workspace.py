"""Tests that scratch tables are cleaned up after use and that nothing else is deleted."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from matchlens.workspace import (
    new_scratch_path,
    scratch_space,
    materialize_result,
    write_table,
)


def made_folder(spark) -> Path:
    scratch_dir = Path(new_scratch_path(spark, "test"))
    (scratch_dir / "inside").mkdir(parents=True)
    return scratch_dir


def test_scratch_space_removes_only_dirs_from_its_own_scope_and_thread(spark, tmp_path):
    existing_dir = made_folder(spark)
    with scratch_space(spark), ThreadPoolExecutor(1) as pool:
        outer_dir = made_folder(spark)
        with scratch_space(spark):
            inner_dir = made_folder(spark)
            other_thread_dir = pool.submit(made_folder, spark).result()
            output_df = write_table(spark.range(3), str(tmp_path / "given"))
        assert outer_dir.exists() and not inner_dir.exists()
    assert not outer_dir.exists()
    assert (
        existing_dir.exists() and other_thread_dir.exists() and output_df.count() == 3
    )


def test_scratch_space_cleans_up_on_exception(spark):
    with pytest.raises(RuntimeError, match="stopped"), scratch_space(spark):
        scratch_dir = made_folder(spark)
        raise RuntimeError("stopped")
    assert not scratch_dir.exists()


def test_materialized_result_is_readable_after_intermediate_table_cleanup(spark):
    scratch_paths = []

    def build_result():
        scratch_paths.append(new_scratch_path(spark, "numbers"))
        return write_table(spark.range(10), scratch_paths[0]).filter("id < 4")

    assert materialize_result(spark, build_result, "few").count() == 4
    assert not Path(scratch_paths[0]).exists()
