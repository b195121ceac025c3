"""Corpus table definitions and DataFrame helpers shared by multiple operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.workspace import materialize_result

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
WHITESPACE_CHAR_CLASS = r"\x20\x09-\x0D"
MAX_BROADCAST_ROWS = 1_000_000
BATCH_BYTES = 6 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if at least half the cores would otherwise be idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless a limit is already configured.

    Each batch is held off-heap by both the executor and its Python worker.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and limit the session's Arrow batch size.

    Pruning the other columns avoids reading them and prevents name collisions with intermediate columns.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty())


def word_count() -> Column:
    """Count the whitespace-separated words in ``text``, returning 0 for null."""
    return F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE_CHAR_CLASS}]+")).cast(
        "bigint"
    )


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``keys`` ahead of a join on potentially skewed keys.

    Adaptive query execution splits a skewed partition only if both sides of the join are freshly shuffled.
    Grouping by a struct prevents the planner from reusing the aggregation's partitioning for the join.
    """
    aggregated_df = rows.groupBy(F.struct(*keys).alias("_keys")).agg(*agg_exprs)
    return aggregated_df.select("_keys.*", *aggregated_df.columns[1:])


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most :data:`MAX_BROADCAST_ROWS`.

    Assumes narrow rows. Larger inputs are returned unchanged for a shuffle join.
    """
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent an automatic broadcast.

    Spark bases its estimates on file sizes, and heavily duplicated text compresses to very small files.
    """
    return rows.hint("merge")


def broadcast_model[M](spark: SparkSession, model: M) -> Callable[[], M]:
    """Broadcast a dataclass of fixed-size arrays and return a function that tasks call to reconstruct it."""
    model_cls, broadcast_fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**broadcast_fields.value)


def filter_kept_documents(
    docs: DataFrame, decision_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter ``docs`` by the (doc_id, kept) decisions from ``decision_fn(docs)``, preserving all columns.

    Rows that share an ID are retained if any of them is marked as kept, then deduplicated by ID and text. Rows with
    a null ID cannot be matched to a decision and are all retained. The only temporary table left behind is the one
    listing dropped and duplicate IDs.
    """

    def find_dropped_or_duplicate_ids() -> DataFrame:
        decisions = (
            decision_fn(docs).filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
        )
        decisions = decisions.agg(
            F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
        )
        return decisions.filter(~F.col("kept") | (F.col("copies") > 1))

    affected_ids = materialize_result(
        docs.sparkSession, find_dropped_or_duplicate_ids, "touched"
    )
    affected_count, duplicate_count = affected_ids.agg(
        F.count("*"), F.count_if("kept")
    ).first()
    filtered_df = docs.join(
        broadcast_if_small(affected_ids.select("doc_id"), affected_count),
        "doc_id",
        "left_anti",
    )
    if duplicate_count:
        duplicates_df = docs.join(
            broadcast_if_small(
                affected_ids.filter("kept").select("doc_id"), duplicate_count
            ),
            "doc_id",
            "left_semi",
        )
        filtered_df = filtered_df.unionByName(
            duplicates_df.dropDuplicates(["doc_id", "text"])
        )
    return filtered_df.select(*(f"`{name}`" for name in docs.columns))
