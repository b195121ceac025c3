"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from matchlens.errors import OutputExistsError

_RUN_FOLDER = f"matchlens-{uuid.uuid4().hex}"
_SCRATCH_SPACE_PROPERTY = "matchlens.scratchSpace"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="matchlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path. Inside :func:`scratch_space`, it is deleted when the block exits."""
    parent_dir = (
        spark.sparkContext.getLocalProperty(_SCRATCH_SPACE_PROPERTY)
        or f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER}"
    )
    return f"{parent_dir}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store this thread's scratch tables in a new directory, and delete it when the block exits.

    Data needed after the block must be written to a path allocated outside it.
    """
    sc = spark.sparkContext
    scratch_dir = new_scratch_path(spark, "scratch")
    previous_dir = sc.getLocalProperty(_SCRATCH_SPACE_PROPERTY)
    sc.setLocalProperty(_SCRATCH_SPACE_PROPERTY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SPACE_PROPERTY, previous_dir)
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def require_unused_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or fail fast with :class:`OutputExistsError` if it already exists."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path):
        raise OutputExistsError(
            f"{path} exists already, and nothing is overwritten. Choose another output."
        )
    return path


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy steps on small inputs, which AQE would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch table, so that it is computed once and downstream steps read only what they need."""
    return write_table(df, new_scratch_path(df.sparkSession, name))


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Write the result of ``build_df`` as :func:`materialize` does, then delete its intermediate scratch tables."""
    path = new_scratch_path(spark, name)
    with scratch_space(spark):
        return write_table(build_df(), path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. Unlike :func:`materialize`, this preserves partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
