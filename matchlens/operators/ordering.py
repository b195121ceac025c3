"""Running totals over groups that are too large for one task.

An ordered window sends each group to a single task. These operators instead split the rows into range partitions
of roughly equal size, sum each partition independently, and add the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.workspace import checkpoint


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_running``, which includes the current row, and the group's ``<weight>_total``.

    ``group_cols`` must not contain nulls, and ``order_by`` must have no ties within a group.
    """
    partitioned_df = _range_partition(df, [*group_cols, *order_by])
    keys = ["_slice", *group_cols]
    subtotals_df = partitioned_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    offsets_df = subtotals_df.select(
        *keys,
        *(
            _sum_preceding_partitions(name, group_cols).alias(f"_{name}_before")
            for name in weight_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy(*group_cols)).alias(f"{name}_total")
            for name in weight_cols
        ),
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("_seat")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        # Hash partitioning would assign several ranges to some tasks and none to others.
        partitioned_df.repartitionById(
            max(partitioned_df.rdd.getNumPartitions(), 1), "_slice"
        )
        .join(offsets_df, keys)
        .select(
            *df.columns,
            *(
                (F.col(f"_{name}_before") + F.sum(name).over(window)).alias(
                    f"{name}_running"
                )
                for name in weight_cols
            ),
            *(f"{name}_total" for name in weight_cols),
        )
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group."""
    partitioned_df = _range_partition(df, [*group_cols, *order_by])
    keys = ["_slice", *group_cols]
    sizes_df = partitioned_df.groupBy(*keys).agg(
        F.count("*").alias("_size"), F.min("_seat").alias("_first_seat")
    )
    offsets_df = sizes_df.select(
        *keys,
        (_sum_preceding_partitions("_size", group_cols) - F.col("_first_seat")).alias(
            "_offset"
        ),
    )
    return partitioned_df.join(offsets_df, keys).select(
        *df.columns, (F.col("_seat") + F.col("_offset")).alias(output_col)
    )


def _range_partition(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range partition and sort, adding the partition id (``_slice``) and a row id consecutive within it (``_seat``).

    Partition boundaries are sampled, so the result is checkpointed to keep them stable across reads.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_seat": F.monotonically_increasing_id()}
        )
    )


def _sum_preceding_partitions(col_name: str, group_cols: Sequence[str]) -> Column:
    """Sum a column over the group's preceding partitions. The window holds only one row per partition."""
    return F.sum(col_name).over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    ) - F.col(col_name)
