"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Spark partitions the codes into shards and the queries into blocks, both of bounded size. Each task indexes one shard
and searches it for one query block, and a window merges the per-shard results. Shards are searched in waves of
increasing size. The current k-th neighbour bounds the search radius in the next wave, so the number of results to
merge grows logarithmically with the number of shards.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from matchlens.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    view_values_and_offsets,
    slice_by_size,
)
from matchlens.workspace import materialize

CODES_PER_SHARD = 1_000_000
QUERIES_PER_BLOCK = 200_000
CANDIDATES_AT_ONCE = 1 << 19
WAVE_GROWTH = 8
_NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, distance bigint"


def binarize_embeddings(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, code) with one bit per ``embedding`` component: 1 if positive, 0 if non-positive, null or NaN.

    A null or empty embedding produces a null code.
    """

    def pack_sign_bits(embeddings: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(embeddings).fill_null(0).to_numpy()
        offsets = sizes_to_offsets(-(-sizes // 8))
        bits = np.zeros(8 * offsets[-1], bool)
        bits[concat_ranges(8 * offsets[:-1], sizes)] = (
            embeddings.flatten().to_numpy(zero_copy_only=False) > 0
        )
        return to_binary_array(np.packbits(bits), offsets)

    code = F.when(
        F.size("embedding") > 0, F.arrow_udf(pack_sign_bits, "binary")("embedding")
    )
    return vectors.select("vec_id", code.alias("code"))


class MultiIndex:
    """Hamming search index with one hash table for each of ``m`` code segments.

    Codes at distance ``d`` differ by at most ``d // m`` bits in some segment. More precisely, once all tables have been
    probed below radius ``r`` and tables 0 to ``j`` at ``r``, every code within ``m * r + j`` has been visited.
    """

    def __init__(self, codes: np.ndarray):
        self._words = _to_uint64_words(codes)
        self._bits = 8 * codes.shape[1]
        num_tables = -(-self._bits // max(len(codes).bit_length(), 4))
        self._segments = np.array_split(np.arange(self._bits), num_tables)
        self._tables = []
        for segment in self._segments:
            keys = _segment_keys(codes, segment)
            self._tables.append(
                (
                    np.argsort(keys),
                    sizes_to_offsets(np.bincount(keys, minlength=1 << len(segment))),
                )
            )

    def search(
        self, queries: np.ndarray, k: int, max_distances: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of up to ``k`` nearest codes per query, breaking ties by lowest index.

        Each query is searched up to its maximum distance. Unfilled result slots get a distance above that maximum.
        """
        max_distances = (
            np.full(len(queries), self._bits)
            if max_distances is None
            else max_distances
        )
        num_codes = len(self._words)
        query_words = _to_uint64_words(queries)
        keys = [_segment_keys(queries, segment) for segment in self._segments]
        # Encode each neighbour as distance * num_codes + row. The initial sentinels sort after every valid entry.
        best = (max_distances[:, None] + 1) * num_codes + np.arange(min(k, num_codes))
        pending = np.arange(len(queries))
        for covered_distance in count():
            radius, table_idx = divmod(covered_distance, len(self._tables))
            rows, offsets = self._tables[table_idx]
            flip_masks = np.flatnonzero(
                np.bitwise_count(np.arange(len(offsets) - 1)) == radius
            )
            for query_batch in slice_by_size(
                np.full(len(pending), len(flip_masks)), CANDIDATES_AT_ONCE
            ):
                buckets = (
                    keys[table_idx][pending[query_batch], None] ^ flip_masks
                ).ravel()
                starts = offsets[buckets]
                probe_queries = np.repeat(pending[query_batch], len(flip_masks))
                sizes = offsets[buckets + 1] - starts
                for chunk in slice_by_size(sizes, CANDIDATES_AT_ONCE):
                    query_idx = np.repeat(probe_queries[chunk], sizes[chunk])
                    code_idx = rows[concat_ranges(starts[chunk], sizes[chunk])]
                    distance = np.bitwise_count(
                        query_words[query_idx] ^ self._words[code_idx]
                    ).sum(axis=1, dtype=np.int64)
                    _keep_best(best, query_idx, distance * num_codes + code_idx)
            pending = pending[
                np.minimum(best[pending, -1] // num_codes, max_distances[pending])
                > covered_distance
            ]
            if not len(pending):
                return np.divmod(best, num_codes)


def _keep_best(best: np.ndarray, asker: np.ndarray, entry: np.ndarray) -> None:
    """Merge candidates into each query's sorted top-k row of ``best`` in place, dropping duplicates.

    ``entry`` holds the encoded candidates and ``asker`` holds the query index of each.
    """
    is_better = entry < best[asker, -1]
    if is_better.any():
        updated_rows = np.unique(asker[is_better])
        stride = best[updated_rows, -1].max() + 1
        merged = np.union1d(
            updated_rows[:, None] * stride + best[updated_rows],
            asker[is_better] * stride + entry[is_better],
        )
        best[updated_rows] = (
            merged[
                np.searchsorted(merged, updated_rows * stride)[:, None]
                + np.arange(best.shape[1])
            ]
            % stride
        )


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


def _segment_keys(codes: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return sum(
        (codes[:, bit // 8] >> (bit % 8) & 1).astype(np.int64) << shift
        for shift, bit in enumerate(segment)
    )


def _code_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    data, offsets = view_values_and_offsets(column)
    codes = np.zeros(len(column) * width, np.uint8)
    codes[concat_ranges(np.arange(len(column)) * width, np.diff(offsets))] = data
    return codes.reshape(-1, width)


def _search_shard(shard: pa.Table, block: pa.Table, k: int, width: int) -> pa.Table:
    """Return each query's ``k`` nearest codes, excluding those ranked after its (``last_distance``, ``last_id``)."""
    if not len(shard) or not len(block):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "distance"], pa.array([], pa.int64()))
        )
    shard = shard.sort_by([("code", "ascending"), ("vec_id", "ascending")])
    codes = _code_matrix(shard["code"], width)
    ids = shard["vec_id"].to_numpy()
    # Among identical codes, only the k smallest ids can appear in a result. Identical queries are searched once.
    candidate_rows = np.flatnonzero(
        np.append(
            np.ones(min(k, len(ids)), bool), (codes[k:] != codes[:-k]).any(axis=1)
        )
    )
    candidate_rows = candidate_rows[np.argsort(ids[candidate_rows])]
    queries, inverse = np.unique(
        _code_matrix(block["code"], width), axis=0, return_inverse=True
    )
    last_distance, last_id = (
        block[name].to_numpy()[:, None] for name in ("last_distance", "last_id")
    )
    max_distances = np.zeros(len(queries), np.int64)
    np.maximum.at(max_distances, inverse, last_distance.ravel())
    distances, rows = MultiIndex(codes[candidate_rows]).search(
        queries, k, max_distances
    )
    distances = distances[inverse]
    neighbour_ids = ids[candidate_rows][rows[inverse]]
    within_cutoff = np.nonzero(
        (distances < last_distance)
        | ((distances == last_distance) & (neighbour_ids <= last_id))
    )
    return pa.table(
        {
            "query_id": block["vec_id"].take(within_cutoff[0]),
            "vec_id": neighbour_ids[within_cutoff],
            "distance": distances[within_cutoff],
        }
    )


def _plan_shard_waves(num_shards: int) -> Iterator[range]:
    """Yield shard ranges that each grow the total searched by a factor of up to :data:`WAVE_GROWTH`."""
    wave = range(0)
    while wave.stop < num_shards:
        wave = range(wave.stop, min(num_shards, WAVE_GROWTH * max(wave.stop, 1)))
        yield wave


def _build_search_tiles(
    codes: DataFrame, queries: DataFrame, wave: range, num_blocks: int
) -> Iterator[GroupedData]:
    """Replicate and group the codes and queries so each (``shard``, ``block``) pair in the wave gets its own task."""
    codes = codes.filter(F.col("shard").between(wave[0], wave[-1]))
    tile = ((F.col("shard") - wave.start) * num_blocks + F.col("block")).cast("int")
    for df, replica_col, replica_ids in (
        (codes, "block", range(num_blocks)),
        (queries, "shard", wave),
    ):
        replicated = df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(replica_ids[0]), F.lit(replica_ids[-1]))),
        )
        tiled = replicated.withColumn("tile", tile).drop("shard", "block")
        yield tiled.repartitionById(len(wave) * num_blocks, "tile").groupBy("tile")


def _deduplicate_codes(codes: DataFrame) -> DataFrame:
    valid_codes = (
        codes.select(F.col("vec_id").cast("bigint"), "code")
        .filter(F.octet_length("code") > 0)
        .dropna()
    )
    return materialize(
        valid_codes.groupBy("vec_id").agg(F.min("code").alias("code")), "codes"
    )


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    codes_per_shard: int = CODES_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's ``k`` nearest codes: ``query_id``, 1-based ``rank``, ``vec_id`` and Hamming ``distance``.

    Both inputs are (vec_id, code). A query never matches its own id, and ties go to the smaller id. If there are fewer
    than ``k`` other codes, all are returned. Rows with a null id or a null or empty code are dropped. Rows are
    deduplicated by id, keeping the smallest code. Shorter codes are zero-padded, and other columns are ignored.
    """
    codes = _deduplicate_codes(codes)
    queries = _deduplicate_codes(queries)
    size_aggs = F.count("*"), F.coalesce(F.max(F.octet_length("code")), F.lit(1))
    (num_codes, code_bytes), (num_queries, query_bytes) = (
        codes.agg(*size_aggs).first(),
        queries.agg(*size_aggs).first(),
    )
    min_splits = math.ceil(
        math.sqrt(2 * codes.sparkSession.sparkContext.defaultParallelism)
    )
    num_shards = max(min_splits, -(-num_codes // codes_per_shard))
    num_blocks = max(min_splits, -(-num_queries // queries_per_block))
    codes = codes.withColumn("shard", F.pmod(F.hash("vec_id"), F.lit(num_shards)))
    queries = queries.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(num_blocks)))
    width = max(code_bytes, query_bytes)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k + 1, width)

    default_cutoffs = {"last_distance": 8 * width, "last_id": np.iinfo(np.int64).max}
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    top_k = codes.sparkSession.createDataFrame(
        [], f"{_NEIGHBOUR_SCHEMA}, rank int"
    ).limit(0)
    for wave in _plan_shard_waves(num_shards):
        top_k = materialize(top_k, "nearest") if wave.start else top_k
        cutoffs = (
            top_k.filter(F.col("rank") == k)
            .drop("rank")
            .toDF("vec_id", "last_id", "last_distance")
        )
        code_tiles, query_tiles = _build_search_tiles(
            codes,
            queries.join(cutoffs, "vec_id", "left").fillna(default_cutoffs),
            wave,
            num_blocks,
        )
        candidates = (
            code_tiles.cogroup(query_tiles)
            .applyInArrow(search_tile, _NEIGHBOUR_SCHEMA)
            .filter(F.col("query_id") != F.col("vec_id"))
        )
        top_k = (
            candidates.union(top_k.drop("rank"))
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
        )
    return top_k.select("query_id", "rank", "vec_id", "distance")
