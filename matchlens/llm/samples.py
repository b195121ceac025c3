"""Bounded sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.draws import uniform
from matchlens.llm.flow import allocate_capped_shares
from matchlens.workspace import scratch_space, materialize

MAX_LABELS = 10_000
# Oversample slightly to make up for rows lost to deduplication.
_OVERSAMPLING_FACTOR = 1.25


@dataclass(frozen=True)
class SampleConfig:
    """Samples up to ``max_documents`` untruncated texts by seeded hash, stopping once ``max_bytes`` is reached."""

    max_documents: int
    max_bytes: int
    seed: int = 42

    def draw(self, df: DataFrame, key: str, balanced: bool = False) -> DataFrame:
        """Sample slightly more than ``max_documents`` distinct rows, adding ``draw``. Only sampled rows are shuffled.

        If ``balanced``, every ``label`` gets an equal quota, capped at its row count.
        """
        counts = dict(df.groupBy("label").count().take(MAX_LABELS + 1))
        if len(counts) > MAX_LABELS:
            raise ValueError(f"There are more than {MAX_LABELS} different labels.")
        population = F.lit(sum(counts.values()))
        quota = self.max_documents
        if balanced and counts:
            population = F.map_from_arrays(
                F.lit(list(counts)), F.lit(list(counts.values()))
            )[F.col("label")]
            quota = max(
                allocate_capped_shares(
                    self.max_documents, dict.fromkeys(counts, 1), counts
                ).values()
            )
        candidates = df.withColumn(
            "draw", uniform([key, "label"], "sample", self.seed) * population
        )
        return candidates.filter(
            F.col("draw") < _OVERSAMPLING_FACTOR * quota
        ).distinct()

    def first(self, sampled: DataFrame) -> DataFrame:
        """Return the ``max_documents`` rows with the lowest ``draw``. They go to one task, so must not include texts."""
        return sampled.orderBy("draw").limit(self.max_documents)

    def fetch(self, sampled: DataFrame) -> tuple[pa.Array, list]:
        """Collect the texts and labels of the sampled rows within both limits, ordered by ``draw``.

        The limits are applied to text sizes alone, so no task or driver collects more text than is returned.
        """
        bytes_before = F.sum("bytes").over(Window.orderBy("draw")) - F.col("bytes")
        with scratch_space(sampled.sparkSession):
            texts = materialize(
                sampled.select(
                    "draw", "text", "label", F.octet_length("text").alias("bytes")
                ),
                "sample",
            )
            sizes = self.first(texts.select("draw", "bytes")).withColumn(
                "fits", bytes_before < self.max_bytes
            )
            table = (
                texts.join(F.broadcast(sizes.filter("fits")), "draw", "left_semi")
                .toArrow()
                .sort_by("draw")
            )
        return table["text"].combine_chunks(), table["label"].to_pylist()
