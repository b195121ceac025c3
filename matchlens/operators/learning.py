"""Fit, save, load and apply cheater detectors."""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.errors import ModelError
from matchlens.functions.values import with_expensive_column
from matchlens.operators.cells import as_matrix
from matchlens.operators.features import ClassCounts
from matchlens.operators.growing import Fit, grow
from matchlens.operators.recipes import Recipe
from matchlens.operators.splitting import Bins
from matchlens.operators.trees import Tree, pairwise_sum
from matchlens.schema import CLASSES, RANK_COLUMNS, SEED, SERVE_FEATURES, TRAIN_FEATURES
from matchlens.sources.commits import AppendTable
from matchlens.workspace import materialize

# Above this size, compiling the trees costs more than traversing them as arrays. The probabilities are the same.
MAX_COMPILED_NODES = 1500
ROWS_PER_BLOCK = 256

_SAVED_MODEL_SCHEMA = (
    "tree_no int, kind string, base double, names array<string>, inverted array<string>, "
    "feature array<bigint>, threshold array<double>, left array<bigint>, value array<double>"
)


@dataclass(frozen=True)
class FeatureSet:
    """A model's input feature names, and the subset that is transformed to reciprocals."""

    names: tuple[str, ...]
    inverted: tuple[str, ...] = ()


TRAINING_FEATURE_SET = FeatureSet(TRAIN_FEATURES, RANK_COLUMNS)
SERVING_FEATURE_SET = FeatureSet(SERVE_FEATURES)


def feature_vector(feature_exprs: Sequence[str]) -> Column:
    """Assemble SQL expressions into a ``vector`` column holding an array of doubles."""
    return F.expr(
        f"array({', '.join(f'double({expr})' for expr in feature_exprs)})"
    ).alias("vector")


@dataclass(frozen=True)
class Detector:
    """A tree ensemble: ``boosted`` adds leaf values to the ``base`` log-odds, and ``forest`` averages them.

    The feature list and the rank inversion are saved and loaded with the trees. Scoring needs no join or shuffle.
    """

    kind: str
    features: FeatureSet
    trees: Sequence[Tree]
    base: float = 0.0

    @classmethod
    def load(cls, path: str) -> "Detector":
        """Load the latest model version at ``path``, raising :class:`ModelError` if it is missing or unreadable."""
        model_table = AppendTable(SparkSession.active(), path, _SAVED_MODEL_SCHEMA)
        try:
            first, *_ = rows = sorted(
                model_table.read(model_table.commits()[-1:]).collect()
            )
        except (Py4JError, PySparkException, ValueError) as error:
            raise ModelError(
                f"Cannot load the model at {path}: it is missing or unreadable."
            ) from error
        trees = [Tree(*(np.array(row[name]) for name in Tree._fields)) for row in rows]
        return cls(
            first.kind,
            FeatureSet(tuple(first.names), tuple(first.inverted)),
            trees,
            first.base,
        )

    def save(self, path: str) -> None:
        """Save a new model version, which supersedes earlier versions once it is committed."""
        spark = SparkSession.active()
        metadata = (self.kind, self.base, self.features.names, self.features.inverted)
        rows = [
            (tree_no, *metadata, *(array.tolist() for array in tree))
            for tree_no, tree in enumerate(self.trees)
        ]
        AppendTable(spark, path, _SAVED_MODEL_SCHEMA).append(
            spark.createDataFrame(rows, _SAVED_MODEL_SCHEMA).repartition(1)
        )

    def score(self, rows: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the ban probability to raw rows, or null where a feature is missing or not invertible."""
        names = self.features.names
        inverted = self.features.inverted
        return self._score(
            rows,
            [f"try_divide(1D, {name})" if name in inverted else name for name in names],
            output_col,
        )

    def score_prepared(
        self, rows: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Score training rows whose ranks are already inverted; see :meth:`score`."""
        return self._score(rows, self.features.names, output_col)

    def first_trees(self, num_trees: int) -> "Detector":
        """Return the boosted model truncated to ``num_trees`` trees, equivalent to fitting with that many."""
        return replace(self, trees=self.trees[:num_trees])

    def margins(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the log-odds of the prepared rows after each boosting iteration."""
        return (
            self.base + leaf_sum
            for leaf_sum in accumulate(tree.predict(matrix) for tree in self.trees)
        )

    def loss_per_tree(self, prepared_df: DataFrame) -> list[float]:
        """Compute the mean log loss after each boosting iteration in one pass. Losses are 0 for empty input."""

        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                signs = 1 - 2 * batch["banned"].to_numpy()
                losses = [
                    np.logaddexp(0, signs * margin).sum()
                    for margin in self.margins(as_matrix(batch["vector"]))
                ]
                yield pa.record_batch(
                    {
                        "tree": range(len(losses)),
                        "loss": losses,
                        "rows": [len(batch)] * len(losses),
                    }
                )

        vectors_df = prepared_df.select("banned", feature_vector(self.features.names))
        batch_losses_df = vectors_df.mapInArrow(
            sum_losses, "tree bigint, loss double, rows bigint"
        )
        mean_losses = dict(
            batch_losses_df.groupBy("tree").agg(F.sum("loss") / F.sum("rows")).collect()
        )
        return [mean_losses.get(tree_no, 0.0) for tree_no in range(len(self.trees))]

    def _score(
        self, rows: DataFrame, feature_exprs: Sequence[str], output_col: str
    ) -> DataFrame:
        trees = self.trees

        def predict_batch(vectors: pa.Array) -> pa.Array:
            matrix = (
                vectors.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(feature_exprs))
            )
            return pa.array(
                pairwise_sum(trees, lambda tree: tree.predict(matrix), np.add)
            )

        if sum(len(tree.left) for tree in trees) <= MAX_COMPILED_NODES:
            leaf_sum = F.expr(
                pairwise_sum(
                    trees, lambda tree: tree.sql(feature_exprs), "({} + {})".format
                )
            )
        else:
            leaf_sum = F.arrow_udf(predict_batch, "double")(
                feature_vector(feature_exprs)
            )
        probability = (
            1 / (1 + F.exp(-(leaf_sum + self.base)))
            if self.kind == "boosted"
            else leaf_sum / len(trees)
        )
        # The lambda excludes this projection from whole-stage code generation, which would put all trees in
        # one method too large for the JIT compiler. Compiled separately, the trees run five times faster.
        has_all_features = F.expr(
            f"forall(array({', '.join(feature_exprs)}), x -> x IS NOT NULL AND NOT isnan(x))"
        )
        return with_expensive_column(
            rows, output_col, F.when(has_all_features, probability)
        )


class TrainingSet:
    """Prepared training data, binned once and reused across fits. Each fit trains on one of the ``subsets``."""

    def __init__(
        self,
        rows: DataFrame,
        features: FeatureSet = TRAINING_FEATURE_SET,
        subsets: Sequence[Column] | None = None,
    ):
        self.features = features
        subsets = [F.lit(True)] if subsets is None else subsets
        subset_mask = sum(
            subset.cast("bigint") * (1 << bit) for bit, subset in enumerate(subsets)
        ).alias("subsets")
        row_hash = F.xxhash64(*rows.columns).alias("hashes")
        examples_df = materialize(
            rows.select(
                *features.names, F.col("banned").alias("labels"), row_hash, subset_mask
            ),
            "examples",
        )
        group_counts = examples_df.groupBy("subsets", "labels").count().collect()
        self._rows = sum(count for *_, count in group_counts)
        self.counts = [
            ClassCounts(
                *(
                    sum(
                        count
                        for mask, label, count in group_counts
                        if mask >> bit & 1 and label == class_label
                    )
                    for class_label in CLASSES
                )
            ).require()
            for bit in range(len(subsets))
        ]
        self._bins = bins = Bins.of(examples_df, features.names)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                arrays = {
                    "binned": bins.binned(as_matrix(batch["vector"]).T),
                    "labels": batch["labels"].to_numpy().astype(np.int8),
                    "hashes": batch["hashes"].to_numpy().view(np.uint64),
                    "subsets": batch["subsets"].to_numpy(),
                }
                spans = [
                    slice(start, start + ROWS_PER_BLOCK)
                    for start in range(0, len(batch), ROWS_PER_BLOCK)
                ]
                blocks = [
                    pickle.dumps(
                        {name: array[..., span] for name, array in arrays.items()}
                    )
                    for span in spans
                ]
                yield pa.record_batch({"block": blocks})

        # Offset each task's block ids by a hash of its partition id, so partitioning by block id is balanced.
        block_id = F.monotonically_increasing_id() + F.pmod(
            F.hash(F.spark_partition_id()), F.lit(1 << 30)
        )
        # Spark transfers one array column to Python much faster than one column per feature.
        vectors_df = examples_df.select(
            feature_vector(features.names), "labels", "hashes", "subsets"
        )
        self._blocks = vectors_df.mapInArrow(serialize_blocks, "block binary").select(
            block_id, "block"
        )

    def fit(self, recipe: Recipe, subset: int = 0, seed: int = SEED) -> Detector:
        """Fit one model."""
        return self.fit_all([(recipe, subset)], seed)[0]

    def fit_all(
        self, model_specs: Sequence[tuple[Recipe, int]], seed: int = SEED
    ) -> list[Detector]:
        """Fit one model per (recipe, subset) pair, sharing passes over the data."""
        fits = [
            Fit(recipe, subset, recipe.base(*self.counts[subset]))
            for recipe, subset in model_specs
        ]
        blocks_rdd = self._blocks.rdd.mapValues(pickle.loads)
        ensembles = grow(blocks_rdd, self._rows, self._bins, fits, seed)
        return [
            Detector(fit.recipe.kind, self.features, trees, fit.base)
            for fit, trees in zip(fits, ensembles)
        ]
