"""Mix sources to target weights when a document may belong to several of them.

Documents with the same set of sources form a *pattern*. A min-cost flow over the pattern sizes determines how many
words each pattern contributes to each source. A seeded hash assigns a pattern's documents to a fixed number of
buckets (the ``lot`` column), which are sampled whole. This avoids sorting the documents and lets sources of any size
be aggregated before the shuffle.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.flow import allocate_capped_shares, solve_min_cost_flow
from matchlens.llm.tables import broadcast_if_small, word_count
from matchlens.workspace import materialize

MAX_PASSES = 3
NUM_BUCKETS = 4096
BUCKETS_PER_BLOCK = 128
MAX_PATTERNS = 200_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def cyclic_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign weights of 1, 2, 3, 1, 2, ... to the sources in the order given."""
    return {source: 1 + i % 3 for i, source in enumerate(sources)}


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that determines how many times each document appears in the mix.

    ``quotas`` has one row per ``source``: its ``source_size``, its ``target``, and the words ``routed`` to it.
    ``routed`` falls short of the target only if the sources that share its documents cannot all meet their targets.
    """

    quotas: DataFrame
    shelves: DataFrame
    pattern: Column
    lot: Column

    def with_copies(
        self, docs: DataFrame, copies_col: str = "copies", drawn_for: str | None = None
    ) -> DataFrame:
        """Add or replace the copy count ``copies_col`` and, if given, the ``drawn_for`` array of each copy's source."""
        block_col = f"shelf_{uuid.uuid4().hex}"
        blocks = self.shelves.select(F.struct("*").alias(block_col))
        block = F.col(block_col)
        join_condition = (self.pattern == block["pattern"]) & (
            F.floor(self.lot / BUCKETS_PER_BLOCK) == block["shelf"]
        )
        sources = F.coalesce(
            block["outcomes"][block["choices"][self.lot % BUCKETS_PER_BLOCK]], F.array()
        )
        new_columns = {copies_col: F.size(sources)} | (
            {drawn_for: sources} if drawn_for else {}
        )
        return (
            docs.join(blocks, join_condition, "left")
            .withColumns(new_columns)
            .drop(block_col)
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row repeated by its copy count and its columns unchanged."""
        copies_col = f"copies_{uuid.uuid4().hex}"
        docs_with_copies = self.with_copies(docs, copies_col)
        return docs_with_copies.withColumn(
            copies_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
        ).drop(copies_col)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    sources: Column | None = None,
    size: Column | None = None,
    share: float = 1.0,
    max_passes: int = MAX_PASSES,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus size, sampling each document at most ``max_passes`` times.

    ``sources`` is each document's array of sources (default: just its ``source``), and ``size`` defaults to its word
    count. ``weights`` maps sources to weights (0 if missing), or is a callable that builds that mapping from all
    sources in code point order. Each target is capped at ``max_passes`` times the source's size, and the excess is
    redistributed. Documents are sampled whole, so a source misses its target by at most half a bucket per pattern.

    Null is treated as a regular source and sorts last. A null size is 0. Documents without sources are never sampled.
    Duplicate rows each count, and rows with the same pattern and ``doc_id``, including null, are sampled together.
    Empty input gives an empty mix. Raises ``ValueError`` if there are more than :data:`MAX_PATTERNS` patterns.
    """
    spark = docs.sparkSession
    sources = (F.array("source") if sources is None else sources).cast("array<string>")
    pattern = F.to_json(F.array_sort(F.array_distinct(F.coalesce(sources, F.array()))))
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint")), F.lit(NUM_BUCKETS)
    ).cast("int")
    word_sum = F.sum(
        F.coalesce((word_count() if size is None else size).cast("bigint"), F.lit(0))
    ).alias("words")
    bucket_sizes = materialize(
        docs.groupBy(pattern.alias("pattern"), bucket.alias("lot")).agg(word_sum),
        "lots",
    )

    pattern_totals = bucket_sizes.groupBy("pattern").agg(
        F.sum("words").alias("words"), F.count("*").alias("lots")
    )
    patterns = sorted(pattern_totals.take(MAX_PATTERNS + 1))
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(
            f"There are more than {MAX_PATTERNS} combinations of sources; merge the rare sources."
        )
    pattern_sources = [json.loads(row.pattern) for row in patterns]
    source_sizes = Counter()
    for row, source_names in zip(patterns, pattern_sources):
        source_sizes.update(dict.fromkeys(source_names, row.words))
    source_names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = weights(source_names) if callable(weights) else weights
    caps = {name: max_passes * source_sizes[name] for name in source_names}
    total_target = share * sum(row.words for row in patterns)
    targets = allocate_capped_shares(
        total_target, {name: weights.get(name, 0) for name in source_names}, caps
    )

    rounded_targets = {name: round(target) for name, target in targets.items()}
    flows = solve_min_cost_flow(
        [row.words for row in patterns], pattern_sources, rounded_targets, max_passes
    )
    routed = Counter()
    for flow in flows:
        routed.update(flow)
    broadcast_flows = spark.sparkContext.broadcast(
        {row.pattern: flow for row, flow in zip(patterns, flows)}
    )

    def assign_pattern_buckets(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by("lot")
        assignments = assign_buckets(
            buckets["words"].to_numpy(),
            broadcast_flows.value[buckets["pattern"][0].as_py()],
            max_passes,
        )
        return _encode_bucket_blocks(
            buckets["pattern"][0],
            dict(zip(buckets["lot"].to_pylist(), map(tuple, assignments))),
        )

    schema = "pattern string, shelf bigint, outcomes array<array<string>>, choices array<tinyint>"
    blocks = broadcast_if_small(
        bucket_sizes.groupBy("pattern").applyInArrow(assign_pattern_buckets, schema),
        sum(row.lots for row in patterns),
    )
    quotas = pa.table(
        {
            "source": pa.array(source_names, pa.string()),
            "source_size": pa.array(
                [source_sizes[name] for name in source_names], pa.int64()
            ),
            "target": pa.array([targets[name] for name in source_names], pa.float64()),
            "routed": pa.array([routed[name] for name in source_names], pa.int64()),
        }
    )
    return MixPlan(spark.createDataFrame(quotas), blocks, pattern, bucket)


def _encode_bucket_blocks(
    pattern: pa.Scalar, assignments: Mapping[int, tuple[Source, ...]]
) -> pa.Table:
    """Dictionary-encode the assignments as one row per block (``shelf``) of consecutive buckets.

    ``outcomes`` holds the block's few distinct assignments, and ``choices`` holds each bucket's index into them.
    """
    block_ids = sorted({bucket // BUCKETS_PER_BLOCK for bucket in assignments})
    outcomes = []
    choices = []
    for block_id in block_ids:
        block_assignments = [
            assignments.get(block_id * BUCKETS_PER_BLOCK + offset, ())
            for offset in range(BUCKETS_PER_BLOCK)
        ]
        outcomes.append(list(dict.fromkeys(block_assignments)))
        choices.append(list(map(outcomes[-1].index, block_assignments)))
    return pa.table(
        {
            "pattern": pa.repeat(pattern, len(block_ids)),
            "shelf": block_ids,
            "outcomes": pa.array(outcomes, pa.list_(pa.list_(pa.string()))),
            "choices": pa.array(choices, pa.list_(pa.int8())),
        }
    )


def assign_buckets(
    bucket_sizes: np.ndarray, flow: Mapping[Source, int], max_passes: int
) -> list[list[Source]]:
    """Return the sources that each bucket of one pattern is sampled for.

    Each source first gets full passes over the pattern. The remainder is filled first-fit, starting with the least
    used buckets. The smallest skipped bucket is then added, and others removed to offset it, if that gets closer to
    the target.
    """
    total, bucket_sizes = max(int(bucket_sizes.sum()), 1), bucket_sizes.tolist()

    def first_fit(
        buckets: Iterable[int], capacity: int
    ) -> tuple[list[int], list[int], int]:
        fitting, overflow = [], []
        for bucket in buckets:
            if bucket_sizes[bucket] <= capacity:
                fitting.append(bucket)
                capacity -= bucket_sizes[bucket]
            else:
                overflow.append(bucket)
        return fitting, overflow, capacity

    full_pass_sources = [
        source for source, amount in flow.items() for _ in range(amount // total)
    ]
    assignments = [list(full_pass_sources) for _ in bucket_sizes]
    for source, amount in flow.items():
        eligible = (
            [
                bucket
                for bucket, sources in enumerate(assignments)
                if len(sources) < max_passes
            ]
            if amount % total
            else []
        )
        selected, skipped, shortfall = first_fit(
            sorted(eligible, key=lambda bucket: len(assignments[bucket])),
            amount % total,
        )
        if skipped:
            smallest_skipped = min(skipped, key=bucket_sizes.__getitem__)
            _, remaining, excess = first_fit(
                reversed(selected), bucket_sizes[smallest_skipped] - shortfall
            )
            selected = (
                [*remaining, smallest_skipped] if excess < shortfall else selected
            )
        for bucket in selected:
            assignments[bucket].append(source)
    return assignments
