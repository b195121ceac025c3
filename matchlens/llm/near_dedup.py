"""Group near-duplicate documents with b-bit MinHash.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Sets that share an LSH band are candidates. Each bucket is assigned to its smallest id, its *hub*, so that every
   candidate pair falls in the *neighbourhood* (the union of the buckets) of one hub.
3. Each neighbourhood is partitioned into blocks of bounded size. Within a block, pairs are filtered by signature and
   verified by exact Jaccard similarity. Only edges that merge two components are emitted, never all pairs.
4. If a neighbourhood spans several blocks and is not yet a single component, its blocks are compared with each other,
   pruning comparisons that provably cannot add an edge. Bucket sizes therefore need no cap.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.batches import (
    to_binary_array,
    segment_sums,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    view_values_and_offsets,
    split_batches,
)
from matchlens.llm.components import EDGE_SCHEMA, connected_components
from matchlens.llm.minhash import MinHash
from matchlens.llm.tables import (
    select_id_and_text,
    filter_kept_documents,
    hint_shuffle_join,
    aggregate_for_skew_join,
)
from matchlens.operators.joins import prefilter
from matchlens.workspace import materialize, get_parallelism

JACCARD_THRESHOLD_PERCENT = 80
DOCUMENTS_PER_BLOCK = 1024
# When sizing blocks, a document with more shingles than this counts as proportionally more documents.
SHINGLES_PER_DOCUMENT = 1024
_SIZE_STEP = math.log(1.03)


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose shingle sets meet the Jaccard threshold ``100 * intersection >= percent * union``."""

    percent: int = JACCARD_THRESHOLD_PERCENT
    minhash: MinHash = MinHash()
    documents_per_block: int = DOCUMENTS_PER_BLOCK

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` per input row.

        A null or empty text has no shingles and no edges. A row with a null id has no edges and a null component,
        and is kept. Rows that share an id are treated as one document, with the edges of all its texts. Other
        columns are ignored. Shingles are compared as 64-bit hashes.
        """
        docs = select_id_and_text(docs)
        schema = "doc_ids array<bigint>, n_shingles bigint, digest binary, bands array<bigint>"
        sketches = materialize(docs.mapInArrow(self._sketch, schema), "sketches")
        min_id = F.array_min("doc_ids")
        exploded_id = F.explode("doc_ids").alias("doc_id")
        linkable = sketches.filter(min_id.isNotNull() & (F.col("n_shingles") > 0))
        originals = linkable.groupBy("digest", "n_shingles", "bands").agg(
            F.min(min_id).alias("doc_id")
        )
        originals = materialize(originals, "originals")
        duplicates = linkable.join(
            originals.select("digest", F.col("doc_id").alias("original")), "digest"
        )
        duplicates = duplicates.select(exploded_id, "original").filter(
            F.col("doc_id") != F.col("original")
        )

        members = materialize(self._neighbourhoods(originals), "neighbourhoods")
        candidates = (
            prefilter(docs, members, "doc_id")
            .join(members, "doc_id", "left_semi")
            .distinct()
        )
        schema = "doc_id bigint, n_shingles bigint, signature binary, shingles binary"
        sets = candidates.mapInArrow(self._full_sets, schema).withColumn(
            "set_no", F.monotonically_increasing_id()
        )
        sets = materialize(sets, "sets")

        components = connected_components(
            duplicates.union(self._links_within_blocks(members, sets))
        )
        if not (multi_block_members := members.filter(F.col("blocks") > 1)).isEmpty():
            edges = self._links_between_blocks(multi_block_members, sets, components)
            components = (
                components
                if edges.isEmpty()
                else connected_components(components.union(edges))
            )
        grouped = _with_component(
            sketches.select(exploded_id, "n_shingles"), components
        )
        return grouped.withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Keep each component's first document, with all columns. See :func:`filter_kept_documents` on duplicate ids."""
        return filter_kept_documents(docs, self.find)

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per distinct shingle set in each batch slice, to combine duplicates before the shuffle."""
        for batch in split_batches(batches):
            shingles, offsets = self.minhash.shingle_sets(batch["text"])
            digests = [
                xxhash.xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets)
            ]
            digests = pa.array(digests).dictionary_encode()
            set_no = digests.indices.to_numpy()
            _, first_rows, counts = np.unique(
                set_no, return_index=True, return_counts=True
            )
            doc_ids = batch["doc_id"].take(np.argsort(set_no))
            sizes = np.diff(offsets)[first_rows]
            minima = self.minhash.minima(
                shingles[concat_ranges(offsets[first_rows], sizes)],
                sizes_to_offsets(sizes),
            )
            band_keys = self.minhash.band_keys(minima)
            band_offsets = np.arange(
                0, band_keys.size + 1, band_keys.shape[1], dtype=np.int32
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        sizes_to_offsets(counts).astype(np.int32), doc_ids
                    ),
                    "n_shingles": sizes,
                    "digest": digests.dictionary,
                    "bands": pa.ListArray.from_arrays(band_offsets, band_keys.ravel()),
                }
            )

    def _full_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = self.minhash.shingle_sets(batch["text"])
            signatures = self.minhash.signatures(self.minhash.minima(shingles, offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "signature": to_binary_array(
                        signatures, np.arange(len(offsets)) * signatures.shape[1]
                    ),
                    "shingles": to_binary_array(shingles, offsets),
                }
            )

    def _neighbourhoods(self, originals: DataFrame) -> DataFrame:
        entries = originals.select(
            "doc_id", "n_shingles", F.explode("bands").alias("bucket")
        )
        hubs = aggregate_for_skew_join(
            entries,
            ["bucket"],
            F.min("doc_id").alias("hub"),
            F.count("*").alias("entries"),
        )
        members = entries.join(hubs.filter(F.col("entries") > 1), "bucket").select(
            "hub", "doc_id", "n_shingles"
        )
        return self._with_blocks(members.distinct(), ["hub"])

    def _with_blocks(self, df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        """Add the number of ``blocks`` that each group needs and the ``block_no`` assigned to each row."""
        load = (
            F.sum(F.greatest("n_shingles", F.lit(SHINGLES_PER_DOCUMENT)))
            / SHINGLES_PER_DOCUMENT
        )
        counts = aggregate_for_skew_join(
            df, group_keys, F.ceil(load / self.documents_per_block).alias("blocks")
        )
        return df.join(counts, list(group_keys)).withColumn(
            "block_no", F.pmod(F.xxhash64("hub", "doc_id"), "blocks")
        )

    def _links_within_blocks(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Find edges within blocks. Replicating the hub to every block is enough to connect a mutually similar group."""
        all_blocks = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
        assigned_blocks = F.when(F.col("doc_id") == F.col("hub"), all_blocks).otherwise(
            F.array("block_no")
        )
        assignments = members.select(
            "hub", "doc_id", F.explode(assigned_blocks).alias("tile")
        )
        assignments = assignments.withColumns(
            {"block": F.col("tile"), "component_id": F.col("doc_id")}
        )
        return self._compare(assignments.join(hint_shuffle_join(sets), "doc_id"))

    def _links_between_blocks(
        self, members: DataFrame, sets: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Compare documents outside a neighbourhood's largest component (``is_stray``) with the whole neighbourhood.

        Sets are regrouped into blocks of similar size and ``reach`` (the largest set size they can match). Two
        blocks are compared only if each block's minimum set size is within the other's maximum reach.
        """
        members = _with_component(members.select("hub", "doc_id"), components)
        sizes = members.groupBy("hub", "component_id").count()
        largest = F.max(F.struct("count", "component_id"))["component_id"].alias(
            "largest"
        )
        split_hubs = aggregate_for_skew_join(
            sizes, ["hub"], largest, F.count("*").alias("parts")
        ).filter(F.col("parts") > 1)
        outside_largest = (F.col("component_id") != F.col("largest")).alias("is_stray")
        members = materialize(
            members.join(split_hubs, "hub").select(
                "hub", "doc_id", "component_id", outside_largest
            ),
            "crowded",
        )

        size_bins = {
            f"{name}_class": F.floor(F.log(name) / _SIZE_STEP)
            for name in ("n_shingles", "reach")
        }
        candidates = members.join(
            self._reaches(sets.join(members, "doc_id", "left_semi")), "doc_id"
        ).withColumns(size_bins)
        group_keys = ["hub", "is_stray", *size_bins]
        assignments = self._with_blocks(materialize(candidates, "reaching"), group_keys)
        assignments = materialize(
            assignments.withColumn("block", F.xxhash64(*group_keys, "block_no")),
            "seats",
        )

        blocks = assignments.groupBy("hub", "is_stray", "block").agg(
            F.min("n_shingles"), F.max("reach")
        )
        left_blocks = (
            blocks.toDF("hub", "is_stray", "ours", "our_size", "our_reach")
            .filter("is_stray")
            .drop("is_stray")
        )
        right_blocks = blocks.toDF(
            "hub", "is_stray", "theirs", "their_size", "their_reach"
        )
        tiles = left_blocks.join(right_blocks, "hub").filter(
            (F.col("our_size") <= F.col("their_reach"))
            & (F.col("their_size") <= F.col("our_reach"))
            & (~F.col("is_stray") | (F.col("ours") <= F.col("theirs")))
        )
        tile_blocks = F.explode(F.array_distinct(F.array("ours", "theirs")))
        tiles = tiles.select(
            F.xxhash64("ours", "theirs").alias("tile"), tile_blocks.alias("block")
        )
        assignments = assignments.select("hub", "block", "component_id", "set_no").join(
            hint_shuffle_join(sets), "set_no"
        )
        return materialize(self._compare(assignments.join(tiles, "block")), "links")

    def _reaches(self, sets: DataFrame) -> DataFrame:
        """Return the sets that could match another input set, with ``reach``: the size of the largest possible match.

        A match requires ``intersection * (100 + percent) >= percent * (size + other size)``, and a shingle unique to
        one set cannot be in any intersection. This prunes documents that only have boilerplate in common.
        """

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "shingles"):
                shingles, offsets = view_values_and_offsets(batch["shingles"], np.int64)
                yield pa.record_batch(
                    {
                        "shingle": shingles,
                        "set_no": batch["set_no"].take(parent_indices(offsets)),
                    }
                )

        shingles = sets.select("set_no", "shingles").mapInArrow(
            explode_shingles, "shingle bigint, set_no bigint"
        )
        frequencies = shingles.groupBy("shingle").agg(
            F.min("set_no").alias("set_no"), F.count("*").alias("holders")
        )
        unique_counts = (
            frequencies.filter(F.col("holders") == 1).groupBy("set_no").count()
        )
        shared_count = F.col("n_shingles") - F.coalesce("count", F.lit(0))
        max_match_size = F.floor(
            shared_count * (100 + self.percent) / self.percent
        ) - F.col("n_shingles")
        set_stats = sets.select("set_no", "doc_id", "n_shingles").join(
            unique_counts, "set_no", "left"
        )
        return set_stats.filter(
            100 * shared_count >= self.percent * F.col("n_shingles")
        ).withColumn("reach", max_match_size)

    def _compare(self, assignments: DataFrame) -> DataFrame:
        def find_edges(tile: pa.Table) -> pa.Table:
            return self._link_tile(tile.sort_by("block"))

        assignments = assignments.select(
            "hub", "tile", "block", "component_id", "signature", "shingles"
        )
        tiles = assign_tiles_round_robin(
            assignments, get_parallelism(assignments.sparkSession)
        ).groupBy("task", "hub", "tile")
        return tiles.applyInArrow(find_edges, EDGE_SCHEMA)

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        """Return the edges that merge components, comparing sets within one block or across two blocks."""
        signatures = view_values_and_offsets(tile["signature"], np.uint64)[0].reshape(
            len(tile), -1
        )
        shingles, offsets = view_values_and_offsets(tile["shingles"], np.uint64)
        codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
        sizes = np.diff(offsets)
        blocks = tile["block"].to_numpy()
        initial = tile["component_id"].to_numpy()
        second_block_start = np.searchsorted(blocks, blocks[-1])
        component = initial.copy()
        last_seen_row = np.full(len(codes), -1, np.int32)
        min_similarity = self.minhash.least_estimate(self.percent / 100)
        for row in range(second_block_start or len(tile) - 1):
            start = max(row + 1, second_block_start)
            candidates = start + np.flatnonzero(component[start:] != component[row])
            candidates = candidates[
                self.minhash.similarity(signatures[row], signatures[candidates])
                >= min_similarity
            ]
            if not len(candidates):
                continue
            last_seen_row[codes[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    codes[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            intersection = segment_sums(is_shared, sizes_to_offsets(sizes[candidates]))
            matches = candidates[
                100 * intersection
                >= self.percent * (sizes[row] + sizes[candidates] - intersection)
            ]
            if len(matches):
                merged = np.append(component[matches], component[row])
                component[np.isin(component, merged)] = merged.min()
        return pa.table(
            {
                "doc_id": initial[initial != component],
                "component_id": component[initial != component],
            }
        )


def assign_tiles_round_robin(df: DataFrame, num_tasks: int) -> DataFrame:
    """Partition each hub's tiles round-robin, adding ``task``. Hashing would give some tasks several full tiles."""
    slot = F.hash("hub").cast("bigint") + F.pmod("tile", F.lit(num_tasks))
    return df.withColumn(
        "task", F.pmod(slot, F.lit(num_tasks)).cast("int")
    ).repartitionById(num_tasks, "task")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
