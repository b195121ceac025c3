"""Store token ids in Arrow files that a training loop can memory-map.

A shard is an Arrow IPC file, whose footer indexes every record batch. Each row is one sequence:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a large vocabulary;
- ``attention_mask``: a fixed-size list of bits, false for the padding at the end of the shard's last sequence;
- ``documents``: the id, offset and length of each document that begins in the sequence.

Documents are packed contiguously and never span shards. All batches but the last have the same number of rows, so a
sequence's location can be computed from its index. The Parquet table ``manifest`` lists the shards in order.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm.batches import to_binary_array, sizes_to_offsets, split_batches
from matchlens.llm.tables import select_id_and_text
from matchlens.llm.tokenizing import ENCODE_SLICE_BYTES, ID_TYPE, BroadcastTokenizer
from matchlens.workspace import get_parallelism, write_table

SEQUENCE_LENGTH = 1024
SEQUENCES_PER_BATCH = 1024
MANIFEST_SCHEMA = "shard int, file string, n_sequences bigint, n_tokens bigint"


class TokenShard:
    """Random-access reader for the sequences in one shard. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(uri)
        source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(source)
        self._batch_rows = self._reader.get_batch(0).num_rows
        self.sequence_length = self._reader.schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        last_batch_idx = self._reader.num_record_batches - 1
        return (
            last_batch_idx * self._batch_rows
            + self._reader.get_batch(last_batch_idx).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the file."""
        batch_idx, row_idx = divmod(range(len(self))[index], self._batch_rows)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, which may span sequences."""
        tokens_per_batch = self._batch_rows * self.sequence_length
        chunks = []
        for batch_idx in range(
            start // tokens_per_batch, (stop - 1) // tokens_per_batch + 1
        ):
            ids = self._reader.get_batch(batch_idx)["input_ids"].values.to_numpy()
            chunks.append(
                ids[
                    max(start - batch_idx * tokens_per_batch, 0) : stop
                    - batch_idx * tokens_per_batch
                ]
            )
        return np.concatenate(chunks)

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order, as batches of (doc_id, start, n_tokens, ids)."""
        position = 0
        for batch_idx in range(self._reader.num_record_batches):
            entries = self._reader.get_batch(batch_idx)["documents"].flatten()
            if len(entries):
                offsets = sizes_to_offsets(entries.field("n_tokens").to_numpy())
                yield pa.record_batch(
                    {
                        "doc_id": entries.field("doc_id"),
                        "start": base_offset + position + offsets[:-1],
                        "n_tokens": entries.field("n_tokens"),
                        "ids": to_binary_array(
                            self.tokens(position, position + offsets[-1]).astype(
                                ID_TYPE
                            ),
                            offsets,
                        ),
                    }
                )
                position += offsets[-1]


def _build_sequence_batch(
    ids: np.ndarray, documents: pa.RecordBatch, position: int, seq_len: int
) -> pa.RecordBatch:
    """Pack the ids starting at ``position`` into padded sequences, each listing the documents that begin in it."""
    n_rows = -(-len(ids) // seq_len)
    row_indices, offsets = np.divmod(documents["start"].to_numpy() - position, seq_len)
    entries = [
        documents["doc_id"],
        pa.array(offsets.astype(np.int32)),
        documents["n_tokens"],
    ]
    entries = pa.StructArray.from_arrays(entries, ["doc_id", "offset", "n_tokens"])
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(ids, (0, n_rows * seq_len - len(ids))), seq_len
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(n_rows * seq_len) < len(ids), seq_len
            ),
            "documents": pa.ListArray.from_arrays(
                np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32),
                entries,
            ),
        }
    )


def _rebatch_sequences(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    seq_len: int,
    batch_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Regroup (doc_ids, ids, offsets) into batches of ``batch_rows`` sequences."""
    tokens_per_batch = batch_rows * seq_len
    position = 0
    buffer = ()
    documents = None
    for doc_ids, ids, offsets in encoded:
        starts = position + len(buffer) + offsets[:-1]
        new_documents = pa.record_batch(
            {"doc_id": doc_ids, "start": starts, "n_tokens": np.diff(offsets)}
        )
        buffer = ids if documents is None else np.concatenate([buffer, ids])
        documents = (
            new_documents
            if documents is None
            else pa.concat_batches([documents, new_documents])
        )
        while len(buffer) >= tokens_per_batch:
            n_docs = np.searchsorted(
                documents["start"].to_numpy(), position + tokens_per_batch
            )
            yield _build_sequence_batch(
                buffer[:tokens_per_batch], documents[:n_docs], position, seq_len
            )
            position = position + tokens_per_batch
            buffer = buffer[tokens_per_batch:]
            documents = documents[n_docs:]
    if len(buffer):
        yield _build_sequence_batch(buffer, documents, position, seq_len)


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so that Arrow and Spark use the same file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    seq_len: int = SEQUENCE_LENGTH,
    n_shards: int | None = None,
    batch_rows: int = SEQUENCES_PER_BATCH,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and write shards in ``doc_id`` order. Return the manifest.

    ``folder`` must be shared by all executors and must not already contain a manifest. Each task streams its shard batch
    by batch. Retries are safe: every attempt writes a unique file, and only files listed in the manifest are read.
    A null or empty text encodes to just ``end_id``, null ids sort first, duplicate rows are preserved, other columns are
    ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    uri = _resolve_uri(spark, folder)
    id_type = tokenizer.id_type(end_id)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in split_batches(batches, max_bytes=ENCODE_SLICE_BYTES):
            ids, offsets = tokenizer.encoder().encode_documents(batch["text"], end_id)
            yield batch["doc_id"], ids.astype(id_type), offsets

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _rebatch_sequences(encode_batches(batches), seq_len, batch_rows)
        if (first_batch := next(sequences, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        filename = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.arrow"
        n_rows = 0
        n_tokens = 0
        filesystem, path = fs.FileSystem.from_uri(uri)
        with filesystem.open_output_stream(
            f"{path}/{filename}"
        ) as sink, pa.ipc.new_file(sink, first_batch.schema) as writer:
            for batch in chain([first_batch], sequences):
                writer.write_batch(batch)
                n_rows, n_tokens = (
                    n_rows + batch.num_rows,
                    n_tokens + pc.sum(batch["attention_mask"].values).as_py(),
                )
        yield pa.record_batch(
            {
                "shard": np.int32([shard_id]),
                "file": [filename],
                "n_sequences": [n_rows],
                "n_tokens": [n_tokens],
            }
        )

    hashed_df = select_id_and_text(docs).withColumn("tie", F.xxhash64("text"))
    sorted_df = hashed_df.repartitionByRange(
        n_shards or get_parallelism(spark), "doc_id", "tie"
    )
    sorted_df = sorted_df.sortWithinPartitions("doc_id", "tie")
    return write_table(
        sorted_df.mapInArrow(write_shard, MANIFEST_SCHEMA), f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit integers.
    """
    uri = _resolve_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenShard(f"{uri}/{shard['file']}").documents(
                shard["tokens_before"]
            )

    # An unpartitioned window is safe here because the manifest has only one row per shard.
    shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .withColumn("tokens_before", shard_offset)
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return manifest.repartitionById(get_parallelism(spark), "shard").mapInArrow(
        read_shards, schema
    )
