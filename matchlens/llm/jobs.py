"""Jobs that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.exact_dedup import StreamingDeduplicator
from matchlens.llm.hamming_search import find_nearest_codes, binarize_embeddings
from matchlens.llm.language import identify_languages, train_language_model
from matchlens.llm.mixing import cyclic_weights, plan_mix
from matchlens.llm.near_dedup import NearDuplicateDetector
from matchlens.llm.packing import pack_documents
from matchlens.llm.quality import score_quality, train_quality_model
from matchlens.llm.tables import read_table, repartition_if_needed, word_count
from matchlens.llm.token_counts import WordPieces, count_tokens
from matchlens.llm.token_files import read_token_files, write_token_files
from matchlens.llm.tokenizing import resolve_tokenizer_path
from matchlens.workspace import new_scratch_path, materialize

PIECE_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
QUALITY_THRESHOLD = 0.7
NEAR_DUPLICATE_PERCENT = 85
QUERY_SAMPLE_INTERVAL = 20


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's words and greedy longest-match word pieces."""
    vocabulary = WordPieces.from_file(
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(_read_documents(spark, data_dir), vocabulary)


def exact_copies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run streaming exact deduplication and map each document to its retained copy.

    Rerunning with the same ``output`` processes only new files.
    """
    output_dir = output or new_scratch_path(spark, "exact-copies")
    return (
        StreamingDeduplicator(spark, f"{data_dir}/documents.parquet", output_dir)
        .catch_up()
        .decisions()
        .drop("first_id")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents in Hilbert curve order and return each piece's location and token id checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        _read_documents(spark, data_dir), tokenizer_path, PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights of 1, 2 and 3, and return the number of words sampled per document."""
    doc_sizes = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        ),
        "sizes",
    )
    plan = plan_mix(doc_sizes, cyclic_weights, size=F.col("size"))
    quotas = F.broadcast(plan.quotas.withColumnRenamed("source", "quota_source"))
    copy_counts = plan.with_copies(doc_sizes).join(
        quotas, F.col("source").eqNullSafe(F.col("quota_source"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as Arrow shards, then read them back to list each document's location."""
    output_dir = output or new_scratch_path(spark, "token-files")
    tokenizer_path = resolve_tokenizer_path(FILE_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        FILE_END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every twentieth id, find the ``k`` nearest embeddings in the full table by sign-bit Hamming distance."""
    codes = materialize(
        binarize_embeddings(read_table(spark, data_dir, "embeddings")), "signs"
    )
    return find_nearest_codes(
        codes, codes.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), k
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality using a model trained with the labels of one of four folds held out."""
    held_out = _in_fold(2, 4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = train_quality_model(read_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(_read_documents(spark, data_dir), model).select(
        "doc_id", held_out, "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained with one of five folds held out."""
    held_out = _in_fold(0, 5)
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def near_copies(
    spark: SparkSession, data_dir: str, percent: int = NEAR_DUPLICATE_PERCENT
) -> DataFrame:
    """Group near-duplicate documents into connected components by the similarity of their five-word shingle sets."""
    return NearDuplicateDetector(percent).find(_read_documents(spark, data_dir))
