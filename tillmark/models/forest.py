"""A histogram-based random forest for large datasets.

Features are discretised into 32 bins, and rows with the same label and bins are aggregated into one *cell*. A
cell of n rows gets a Poisson(n) bootstrap count, which is equivalent to sampling each row Poisson(1) times.
Samples are drawn once and stored with the cells. Each scan then grows all trees by one level: each task builds
histograms for one block of cells, and Spark shuffles them by tree to select the splits. Every tree samples from
the full dataset, and no task holds more than one block.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillmark.operators.quantiles import quantile_neighbours
from tillmark.runtime import materialize

# A split gain below this threshold is floating-point noise in a pure node.
GAIN_TOLERANCE = 1e-12

_BINS = 32
_CELLS_PER_BLOCK = 200_000
_TREES_PER_TASK = 32
_UINT8_MAX = 255
_TREE_SCHEMA = "tree long, input array<byte>, cut array<double>, left array<int>, share array<double>, gain array<double>"


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` using NumPy's fastest lookup. The indices must be in bounds."""
    return values.take(indices, mode="wrap")


class Tree(NamedTuple):
    """Tree nodes in breadth-first order, each with its weighted positive-class ``share`` and split ``gain``.

    A row goes to node ``left``, or ``left + 1`` if feature ``input`` exceeds threshold ``cut``. Leaves self-loop.
    """

    input: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    share: np.ndarray
    gain: np.ndarray

    def leaves_of(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``features``."""
        return self.leaves_at(
            features.ravel(), np.arange(0, features.size, features.shape[1])
        )

    def leaves_at(self, flat_features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the leaf indices for the rows starting at ``offsets`` in ``flat_features``."""
        node = np.zeros(len(offsets), np.intp)
        left = self.left.astype(np.intp)
        feature_ids = self.input.astype(np.intp)
        max_node_id = 0
        while max_node_id < len(left) - 1:
            indices = _take_unchecked(feature_ids, node)
            indices += offsets
            goes_right = _take_unchecked(flat_features, indices) > _take_unchecked(
                self.cut, node
            )
            node = _take_unchecked(left, node)
            node += goes_right
            max_node_id = left[: max_node_id + 1].max() + 1
        return node


def _make_leaves(first: int, shares: np.ndarray) -> Tree:
    num_leaves = len(shares)
    node_ids = np.arange(first, first + num_leaves, dtype=np.int32)
    return Tree(
        np.zeros(num_leaves, np.int8),
        np.full(num_leaves, np.inf),
        node_ids,
        shares,
        np.zeros(num_leaves),
    )


def _to_arrow_row(**fields: int | bytes | np.ndarray) -> pa.Table:
    """Build a single-row Arrow table. Spark copies binary values in bulk, but arrays element by element."""
    return pa.table(
        {
            name: (
                pa.ListArray.from_arrays([0, value.size], value.ravel())
                if isinstance(value, np.ndarray)
                else [value]
            )
            for name, value in fields.items()
        }
    )


def _read_array(rows: pa.Table | pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return rows[name][row].values.to_numpy()


def _unpack_array(
    rows: pa.Table | pa.RecordBatch, name: str, row: int, kind: type
) -> np.ndarray:
    return np.frombuffer(rows[name][row].as_buffer(), kind)


def _collect_trees(trees: DataFrame) -> dict[int, Tree]:
    table = trees.toArrow()
    tree_rows = sorted(
        (tree_id, row) for row, tree_id in enumerate(table["tree"].to_pylist())
    )
    return {
        tree_id: Tree(*(_read_array(table, name, row) for name in Tree._fields))
        for tree_id, row in tree_rows
    }


def _compute_bin_edges(rows: DataFrame, names: Sequence[str]) -> list[list[float]]:
    """Compute each feature's upper bin edges from its distinct exact quantiles."""
    unpivoted_df = rows.unpivot([], list(names), "input", "value")
    quantile_rows = quantile_neighbours(
        unpivoted_df, ["input"], [step / _BINS for step in range(1, _BINS)]
    ).collect()
    min_values = rows.agg(*[F.min(name).alias(name) for name in names]).first()
    edges = []
    for name in names:
        quantiles = {row.lower for row in quantile_rows if row.input == name}
        # If one value dominates the feature, add a separate bin for the few rows below it.
        if len(quantiles) < _BINS - 1 and min_values[name] < min(quantiles):
            quantiles.add(math.nextafter(min(quantiles), -math.inf))
        edges.append(sorted(quantiles))
    return edges


def _count_binned_rows(
    rows: DataFrame, names: Sequence[str], label_col: str, edges: Sequence[list[float]]
) -> DataFrame:
    """Count rows per label and combination of bins. A value's bin index is the number of edges below it."""

    # Comparing against every edge in SQL generates a method too large for the JVM to compile.
    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = [
                np.searchsorted(col_edges, batch[name].to_numpy()).astype(np.int8)
                for name, col_edges in zip(names, edges)
            ]
            yield pa.record_batch([*bins, batch[label_col]], names=[*names, label_col])

    features_df = rows.select(
        *[col(name).cast("double") for name in names], col(label_col).cast("byte")
    )
    binned_df = features_df.mapInArrow(
        assign_bins, ", ".join(f"`{name}` byte" for name in features_df.columns)
    )
    return binned_df.groupBy(*names, label_col).count()


def _bootstrap(sizes: np.ndarray, seed: int, tree: int, block: int) -> np.ndarray:
    """Draw one tree's Poisson bootstrap count for each cell in a block."""
    return np.random.default_rng([seed, tree, block, 2]).poisson(sizes)


def _with_bootstrap_samples(blocks: DataFrame, trees: int, seed: int) -> DataFrame:
    """Add bootstrap counts per tree and cell: capped to uint8 in ``drawn``, with counts of 255 or more in ``large``."""

    def draw_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, record in enumerate(
                batch.select(["run", "bins", "labels"]).to_pylist()
            ):
                sizes = _unpack_array(batch, "sizes", row, np.int64)
                block_id = batch["block"][row].as_py()
                capped_counts, overflow_counts = [], []
                for tree_id in range(record["run"] * _TREES_PER_TASK, trees)[
                    :_TREES_PER_TASK
                ]:
                    counts = _bootstrap(sizes, seed, tree_id, block_id)
                    capped_counts.append(
                        counts.clip(max=_UINT8_MAX).astype(np.uint8).tobytes()
                    )
                    overflow_counts.append(counts[counts >= _UINT8_MAX].tobytes())
                yield pa.RecordBatch.from_pylist(
                    [dict(record, drawn=capped_counts, large=overflow_counts)]
                )

    return blocks.mapInArrow(
        draw_samples,
        "run long, bins binary, labels binary, drawn array<binary>, large array<binary>",
    )


def _build_training_blocks(
    rows: DataFrame,
    names: Sequence[str],
    label_col: str,
    edges: Sequence[list[float]],
    trees: int,
) -> DataFrame:
    """Pack cells into one row per block and tree group (``run``), regardless of input partitioning and order."""
    cells = materialize(_count_binned_rows(rows, names, label_col, edges))
    num_blocks = math.ceil(cells.count() / _CELLS_PER_BLOCK)
    num_tree_groups = math.ceil(trees / _TREES_PER_TASK)

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in (*names, label_col)])
        return _to_arrow_row(
            block=block["block"][0].as_py(),
            bins=np.column_stack([block[name].to_numpy() for name in names]).tobytes(),
            labels=block[label_col].to_numpy().tobytes(),
            sizes=block["count"].to_numpy().tobytes(),
        )

    return (
        cells.withColumn("block", pmod(xxhash64(*names), lit(num_blocks)).cast("int"))
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            pack_block, "block long, bins binary, labels binary, sizes binary"
        )
        .withColumn("run", explode(sequence(lit(0), lit(num_tree_groups - 1))))
        .repartitionById(
            num_blocks * num_tree_groups,
            (col("block") * num_tree_groups + col("run")).cast("int"),
        )
    )


def _get_bootstrap_sample(
    samples: pa.RecordBatch, tree_offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-bag cell indices and their bootstrap counts for one tree in a tree group."""
    capped_counts = _unpack_array(samples, "drawn", tree_offset, np.uint8)
    in_bag_indices = np.flatnonzero(capped_counts > 0)
    counts = _take_unchecked(capped_counts, in_bag_indices).astype(float)
    counts[counts == _UINT8_MAX] = _unpack_array(
        samples, "large", tree_offset, np.int64
    )
    return in_bag_indices, counts


class _TreeFrontier(NamedTuple):
    """The active ``trees`` and the ``first`` node of each one's frontier: the newest leaves, eligible to split."""

    trees: dict[int, Tree]
    first: dict[int, int]
    inputs: int
    class_weights: np.ndarray
    seed: int

    def candidates(self, tree_id: int) -> np.ndarray:
        """Sample ``ceil(sqrt(inputs))`` candidate split features for each frontier leaf."""
        first = self.first[tree_id]
        rng = np.random.default_rng([self.seed, tree_id, first, 1])
        shuffled_features = rng.random(
            (len(self.trees[tree_id].left) - first, self.inputs)
        ).argsort(axis=1)
        return shuffled_features[:, : math.ceil(math.sqrt(self.inputs))]

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a sparse histogram per block and active tree, as non-empty ``slots`` and their ``counts``."""
        for batch in batches:
            for row, tree_group in enumerate(batch["run"].to_pylist()):
                bins, labels = (
                    _unpack_array(batch, name, row, np.int8)
                    for name in ("bins", "labels")
                )
                samples = pa.record_batch(
                    {name: batch[name][row].values for name in ("drawn", "large")}
                )
                for tree_offset in range(samples.num_rows):
                    if (
                        tree_id := tree_group * _TREES_PER_TASK + tree_offset
                    ) in self.trees:
                        counts = self._histogram(
                            tree_id,
                            bins,
                            labels,
                            *_get_bootstrap_sample(samples, tree_offset),
                        )
                        slots = np.flatnonzero(counts > 0)
                        packed = {
                            "slots": slots.tobytes(),
                            "counts": counts[slots].tobytes(),
                        }
                        yield from _to_arrow_row(tree=tree_id, **packed).to_batches()

    def _histogram(
        self,
        tree_id: int,
        bins: np.ndarray,
        labels: np.ndarray,
        in_bag_indices: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Count sampled rows by candidate feature, frontier leaf, class and bin."""
        tree = self.trees[tree_id]
        offsets = in_bag_indices * self.inputs
        leaf_ids = tree._replace(
            cut=tree.cut.clip(max=_BINS).astype(np.int8)
        ).leaves_at(bins, offsets)
        # Number frontier leaves from 1. All older leaves map to index 0, which is dropped from the result.
        leaf_ids -= self.first[tree_id] - 1
        np.maximum(leaf_ids, 0, out=leaf_ids)
        slots = leaf_ids * (2 * _BINS)
        slots += _take_unchecked(labels, in_bag_indices) * _BINS
        counts = []
        for feature_ids in self.candidates(tree_id).T:
            indices = _take_unchecked(np.append(0, feature_ids), leaf_ids)
            indices += offsets
            np.add(slots, _take_unchecked(bins, indices), out=indices)
            counts.append(
                np.bincount(indices, weights, (len(feature_ids) + 1) * 2 * _BINS)[
                    2 * _BINS :
                ]
            )
        return np.concatenate(counts, dtype=float)

    def split(self, histograms: pa.Table) -> pa.Table:
        """Merge one tree's histograms and return the tree with each frontier leaf's highest-gain split applied."""
        tree_id = histograms["tree"][0].as_py()
        tree = self.trees[tree_id]
        first = self.first[tree_id]
        candidates = self.candidates(tree_id)
        counts = np.zeros(candidates.size * 2 * _BINS)
        for row in range(histograms.num_rows):
            counts[_unpack_array(histograms, "slots", row, np.intp)] += _unpack_array(
                histograms, "counts", row, float
            )

        cumulative = counts.reshape(-1, len(candidates), 2, _BINS).cumsum(axis=3)
        left_totals = (
            cumulative.transpose(2, 1, 0, 3).reshape(2, len(candidates), -1)
            * self.class_weights[:, None, None]
        )
        node_totals = left_totals[:, :, -1]
        (left_weight, left_share), (right_weight, right_share) = (
            _compute_weight_and_share(left_totals),
            _compute_weight_and_share(node_totals[:, :, None] - left_totals),
        )
        split_scores = left_weight * right_weight * np.square(left_share - right_share)
        weight, share = _compute_weight_and_share(node_totals)
        leaf_ids = np.flatnonzero(
            split_scores.max(axis=1) > GAIN_TOLERANCE * np.square(weight)
        )
        best_splits = split_scores.argmax(axis=1)[leaf_ids]

        children = _make_leaves(
            len(tree.left),
            np.column_stack(
                [left_share[leaf_ids, best_splits], right_share[leaf_ids, best_splits]]
            ).ravel(),
        )
        new_tree = Tree(*map(np.concatenate, zip(tree, children)))
        new_tree.share[first : len(tree.left)] = share
        new_tree.input[first + leaf_ids] = candidates[leaf_ids, best_splits // _BINS]
        new_tree.cut[first + leaf_ids] = best_splits % _BINS
        new_tree.left[first + leaf_ids] = children.left[::2]
        new_tree.gain[first + leaf_ids] = (
            split_scores[leaf_ids, best_splits] / weight[leaf_ids]
        )
        return _to_arrow_row(tree=tree_id, **new_tree._asdict())


def _compute_weight_and_share(
    class_totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight of both classes and the positive class's share of it."""
    weight = class_totals[0] + class_totals[1]
    return weight, class_totals[1] / np.where(weight > 0, weight, 1)


def _grow_level(blocks: DataFrame, frontier: _TreeFrontier) -> dict[int, Tree]:
    histograms = blocks.mapInArrow(
        frontier.count, "tree long, slots binary, counts binary"
    )
    num_partitions = max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        blocks.rdd.getNumPartitions() // 2,
    )
    by_tree = histograms.repartition(num_partitions, "tree").groupBy("tree")
    return _collect_trees(
        by_tree.applyInArrow(lambda rows: frontier.split(rows), _TREE_SCHEMA)
    )


def grow_trees(
    rows: DataFrame,
    names: Sequence[str],
    label_col: str,
    class_weights: Sequence[float],
    trees: int,
    depth: int,
    seed: int,
) -> list[Tree]:
    """Train classification trees using Gini impurity. Features in ``names`` must be finite and labels 0 or 1."""
    edges = _compute_bin_edges(rows, names)
    seed = seed % 2**64
    blocks = materialize(
        _with_bootstrap_samples(
            _build_training_blocks(rows, names, label_col, edges, trees), trees, seed
        )
    )
    forest = dict.fromkeys(range(trees), _make_leaves(0, np.zeros(1)))
    frontier_starts = dict.fromkeys(forest, 0)
    for _ in range(depth):
        active_trees = {tree_id: forest[tree_id] for tree_id in frontier_starts}
        forest |= _grow_level(
            blocks,
            _TreeFrontier(
                active_trees, frontier_starts, len(names), np.array(class_weights), seed
            ),
        )
        frontier_starts = {
            tree_id: len(old.left)
            for tree_id, old in active_trees.items()
            if len(forest[tree_id].left) > len(old.left)
        }
        if not frontier_starts:
            break
    thresholds = np.array(
        [col_edges + [np.inf] * (_BINS - len(col_edges)) for col_edges in edges]
    )
    return [
        tree._replace(
            cut=thresholds[tree.input, tree.cut.clip(max=_BINS - 1).astype(int)]
        )
        for tree in forest.values()
    ]


class BinnedForest(Transformer, HasInputCols, HasPredictionCol, MLReadable, MLWritable):
    """A transformer that averages the probabilities predicted by ``trees``. Mirrors the ``pyspark.ml`` forest API."""

    def __init__(self, trees: Sequence[Tree] = (), **column_params: str | list[str]):
        super().__init__()
        self.trees = list(trees)
        self._set(**column_params)

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return len(self.trees)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's normalised impurity decrease, averaged over the trees."""
        num_features = len(self.getInputCols())
        importances = [
            np.bincount(tree.input, tree.gain, num_features) / (tree.gain.sum() or 1)
            for tree in self.trees
        ]
        return DenseVector(np.mean(importances, axis=0))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [tree._replace(gain=None) for tree in self.trees]

        @arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            matrix = features.flatten().to_numpy().reshape(len(features), -1)
            return pa.array(
                sum(tree.share.take(tree.leaves_of(matrix)) for tree in trees)
                / len(trees)
            )

        return dataset.withColumn(
            self.getPredictionCol(), predict_probability(array(*self.getInputCols()))
        )

    def write(self) -> DefaultParamsWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ForestReader(cls)


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        rows = [
            _to_arrow_row(tree=tree_id, **tree._asdict())
            for tree_id, tree in enumerate(self.instance.trees)
        ]
        self.sparkSession.createDataFrame(
            pa.concat_tables(rows), _TREE_SCHEMA
        ).write.parquet(f"{path}/data")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> BinnedForest:
        forest = super().load(path)
        trees_df = self.sparkSession.read.schema(_TREE_SCHEMA).parquet(f"{path}/data")
        forest.trees = list(_collect_trees(trees_df).values())
        return forest
