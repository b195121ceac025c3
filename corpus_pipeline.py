"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All stages except the last return rows of ``docs`` with every column
preserved, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.exact_dedup import drop_exact_duplicates
from matchlens.llm.jobs import PACKING_END_ID, PACKING_TOKENIZER
from matchlens.llm.language import drop_unidentified, train_language_model
from matchlens.llm.mixing import cyclic_weights, plan_mix
from matchlens.llm.near_dedup import NearDuplicateDetector
from matchlens.llm.packing import pack_documents
from matchlens.llm.tables import read_table, repartition_if_needed
from matchlens.llm.tokenizing import resolve_tokenizer_path
from matchlens.workspace import materialize_result


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identification model on the ``lang`` labels and drop the documents it rejects.

    Texts that are null or contain no letters are dropped. Null labels are allowed, but if every label is null, all
    documents are dropped. Rows with null IDs and duplicate rows are classified by their text like any other row.
    """
    return drop_unidentified(repartition_if_needed(docs), train_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest ID.

    Null text is treated as empty. Duplicate rows are collapsed, and rows with a null ID are kept.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster, linked by five-word shingle similarity of at least 0.8.

    Texts with no words and rows with a null ID are kept. Duplicate rows are collapsed.
    """
    return NearDuplicateDetector().drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match source weights that cycle through 1, 2 and 3.

    The total word count is roughly preserved. A null source is its own source, and null text counts as zero words.
    """
    return plan_mix(docs, cyclic_weights).take(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1024-token sequences and return the segments with checksums."""
    segments_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Outputs are written to the shared directory, and each is deleted once the next stage completes.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        stage_name, stage_fn = STAGES[num_stages - 1]

        def compute_stage() -> DataFrame:
            return stage_fn(spark, run_stages(num_stages - 1), sf_dir)

        return materialize_result(spark, compute_stage, stage_name)

    return run_stages(len(STAGES))
