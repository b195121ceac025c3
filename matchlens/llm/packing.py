"""Pack documents into fixed-length sequences along a space-filling curve, so that adjacent documents are similar."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    view_values_and_offsets,
    split_batches,
)
from matchlens.llm.hilbert import hilbert_keys
from matchlens.llm.tables import select_id_and_text, hint_shuffle_join
from matchlens.llm.tokenizing import ENCODE_SLICE_BYTES, ID_TYPE, BroadcastTokenizer
from matchlens.operators.ordering import number_rows, with_running_totals
from matchlens.workspace import new_scratch_path, materialize

SEQUENCE_LENGTH = 1024
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "curve_key bigint, copy_no bigint, ids binary"
)


@dataclass(frozen=True)
class HilbertProjector:
    """Maps a document's tokens to a Hilbert curve key using feature hashing and a low-dimensional random projection."""

    dimensions: int = 6
    buckets: int = 512
    seed: int = 42

    def keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each document's Hilbert key, independently of all other documents."""
        num_docs = len(offsets) - 1
        bits = min(62 // self.dimensions, 16)
        hashed = (
            ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> 16
        ) * self.buckets >> 16
        counts = np.bincount(
            parent_indices(offsets) * self.buckets + hashed,
            minlength=num_docs * self.buckets,
        )
        # Square roots of relative frequencies form a unit vector and keep the most common tokens from dominating.
        vectors = np.sqrt(
            counts.reshape(num_docs, self.buckets)
            / np.maximum(np.diff(offsets), 1)[:, None]
        )
        points = vectors @ np.random.default_rng(self.seed).standard_normal(
            (self.buckets, self.dimensions)
        )
        # A unit vector's projections are standard normal, so this sigmoid makes them roughly uniform on (0, 1).
        normalized = 1 / (1 + np.exp(-1.7 * points))
        return hilbert_keys((normalized * ((1 << bits) - 1)).astype(np.int64), bits)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    projector: HilbertProjector = HilbertProjector(),
) -> DataFrame:
    """Concatenate all documents in Hilbert order, split every ``length`` tokens, and return the pieces.

    A piece holds ``length`` token ids of its document from ``start`` on, as little-endian 32-bit integers in ``ids``,
    and begins at ``offset`` in the sequence ``sequence_id``. All sequences but the last are full. Only keys and token
    counts are range-sorted; the token ids are computed once and shuffled once.

    Ties are broken by ``doc_id``, nulls first, and the result does not depend on partitioning. A null or empty text
    is encoded as just ``end_id``. Duplicate rows are all packed, each with its own ``copy_no``. Rows are sorted by
    ``copy_no`` before the curve key, so a document is not followed by its own duplicates. Other columns are ignored,
    and empty input produces empty output.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    id_type = tokenizer.id_type(end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in split_batches(batches, max_bytes=ENCODE_SLICE_BYTES):
            ids, offsets = encoder.encode_documents(batch["text"], end_id)
            columns = [batch["doc_id"], projector.keys(ids, offsets), np.diff(offsets)]
            names = ["doc_id", "curve_key", "doc_tokens", "ids"]
            yield pa.record_batch(
                [*columns, to_binary_array(ids.astype(id_type), offsets)], names
            )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(batch, id_type, length)
            for batch in split_batches(batches, "ids")
        )

    encoded = select_id_and_text(docs).mapInArrow(
        encode, "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
    )
    encoded = encoded.withColumn("row_no", F.monotonically_increasing_id())
    path = new_scratch_path(spark, "tokens")
    encoded.write.parquet(path, compression="zstd")
    encoded = spark.read.schema(encoded.schema).parquet(path)

    keys = encoded.drop("ids").withColumn("identity", F.xxhash64("doc_id", "curve_key"))
    keys = materialize(
        number_rows(keys, ["identity"], ["row_no"], "copy_no"), "curve-keys"
    )
    ordered = with_running_totals(
        keys, [], ["copy_no", "curve_key", "doc_id", "row_no"], ["doc_tokens"]
    )
    position = (F.col("doc_tokens_running") - F.col("doc_tokens")).alias("doc_position")
    positions = ordered.select("row_no", "copy_no", position)
    return (
        hint_shuffle_join(encoded)
        .join(positions, "row_no")
        .mapInArrow(split_documents, PIECE_SCHEMA)
    )


def _split_into_pieces(
    batch: pa.RecordBatch, id_type: np.dtype, length: int
) -> pa.RecordBatch:
    ids, offsets = view_values_and_offsets(batch["ids"], id_type)
    doc_starts = batch["doc_position"].to_numpy()
    doc_ends = doc_starts + np.diff(offsets)
    counts = (doc_ends - 1) // length - doc_starts // length + 1
    doc_idx = parent_indices(sizes_to_offsets(counts))
    sequence_ids = concat_ranges(doc_starts // length, counts)
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * length)
    sizes = np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * length) - piece_starts
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": sizes,
            "doc_tokens": (doc_ends - doc_starts)[doc_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts - sequence_ids * length,
            "curve_key": batch["curve_key"].take(doc_idx),
            "copy_no": batch["copy_no"].take(doc_idx),
            "ids": to_binary_array(ids.astype(ID_TYPE), sizes_to_offsets(sizes)),
        }
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: ``input_ids`` padded to ``length``, ``n_tokens``, and piece doc ids and offsets."""

    def concat_and_pad(parts: pa.Array) -> pa.Array:
        ids, offsets = view_values_and_offsets(pc.binary_join(parts, b""), ID_TYPE)
        padded = np.full((len(parts), length), pad_id, np.int32)
        padded[np.arange(length) < np.diff(offsets)[:, None]] = ids
        return to_list_array(padded.ravel(), length * np.arange(len(offsets)))

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        F.arrow_udf(concat_and_pad, "array<int>")("pieces.ids").alias("input_ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
