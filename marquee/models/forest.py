"""Random forest regression, grown on the executors.

Rows are cut into bins like those of the boosted trees. A node with more than ``NODE_ROWS`` rows is split by sums that every task
makes over its own rows and that are added up per tree; only the chosen splits reach the driver. The rows of smaller nodes are
brought together, and one task grows all that is below such a node. No task needs all rows, and no number of rows makes the steps more than the depth of a tree.

Which rows a tree draws and which features a node tries follow from hashes, so the spread of the rows does not change the trees. A tree
is kept as compressed arrays of a fixed length. The whole forest is therefore limited in size: at depth 15, a hundred trees take 46 MB before compression.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.models.boosting import Block, Tree, binned_rows

PARTITION_ROWS = 10_000
NODE_ROWS = 50_000
TASK_ROWS = 500_000
# Chances that a row is drawn at most 0, 1, 2, ... times when as many rows are drawn as there are.
DRAWN_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(times) for times in range(15)])


@dataclass(frozen=True)
class ForestSettings:
    """The square root of the number of features is tried per split, on rows drawn with replacement."""

    trees: int = 100
    depth: int = 15
    min_leaf_rows: int = 2
    seed: int = 42


def empty_tree(depth: int) -> Tree:
    nodes = (2 << depth) - 1
    return Tree(np.full(nodes, -1, np.int16), np.zeros(nodes, np.uint8), np.zeros(nodes, np.float32))


def packed(tree: Tree) -> bytes:
    return zlib.compress(tree.feature.tobytes() + tree.value.tobytes() + tree.cut.tobytes(), 1)


def unpacked(data: bytes) -> Tree:
    data = bytearray(zlib.decompress(data))
    nodes = len(data) // 7
    return Tree(np.frombuffer(data, np.int16, nodes), np.frombuffer(data, np.uint8, nodes, 6 * nodes),
                np.frombuffer(data[2 * nodes:6 * nodes], np.float32))


def mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def bin_sums(x: np.ndarray, label: np.ndarray, drawn: np.ndarray, place: np.ndarray, tried: np.ndarray, bins: np.ndarray) -> Iterator[np.ndarray]:
    """For each column of ``tried``, sums of labels and numbers of rows per node and bin of the feature that the node tries.

    ``place`` is the node of each row.
    """
    values, row = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
    drawn = drawn.astype(float)
    label = label * drawn
    for features in tried.T:
        ends = np.cumsum(bins[features])
        cell = values.take(row + features.take(place)) + (ends - bins[features]).take(place)
        yield np.stack([np.bincount(cell, label, ends[-1]), np.bincount(cell, drawn, ends[-1])])


def best_splits(sums: Iterable[np.ndarray], tried: np.ndarray, bins: np.ndarray, min_leaf_rows: int) -> np.ndarray:
    """Per node, the split that lowers the squared error most: feature (-1 if none does), last bin that goes left, rows and mean label of both sides.

    ``sums`` is what ``bin_sums`` returns.
    """
    best, gains = np.full((len(tried), 6), -1.0), np.zeros(len(tried))
    for both, features in zip(sums, tried.T):
        ends = np.cumsum(bins[features])
        starts, node = ends - bins[features], np.repeat(np.arange(len(features)), bins[features])
        running = np.cumsum(both, axis=1)
        left = running - (running[:, starts] - both[:, starts])[:, node]
        total = left[:, ends - 1]
        right = total[:, node] - left
        with np.errstate(divide="ignore", invalid="ignore"):
            before = total[0] ** 2 / total[1]
            gain = left[0] ** 2 / left[1] + right[0] ** 2 / right[1] - before[node]
        gain = np.where(np.minimum(left[1], right[1]) >= min_leaf_rows, gain, 0)
        highest = np.maximum.reduceat(gain, starts)
        cells = np.flatnonzero(gain == highest[node])
        first = cells[np.searchsorted(cells, starts)]
        better = highest > np.maximum(gains, 1e-9 * np.nan_to_num(before))  # below this, a gain is rounding
        gains[better] = highest[better]
        at = first[better]
        best[better] = np.stack([features[better], at - starts[better], left[1, at], right[1, at],
                                 left[0, at] / left[1, at], right[0, at] / right[1, at]], 1)
    return best


@dataclass
class Grower:
    """Takes the steps of growing trees; ``bins`` has the number of bins of each feature."""

    bins: np.ndarray
    settings: ForestSettings

    def salt(self, number: int) -> np.ndarray:
        return mixed(np.array([(self.settings.seed << 32) + number + 1], np.uint64))

    def drawn(self, number: int, rows: np.ndarray) -> np.ndarray:
        """How many times the tree of this number draws each row."""
        return np.searchsorted(DRAWN_AT_MOST, (mixed(rows ^ self.salt(number)) >> np.uint64(11)) / (1 << 53), "right").astype(np.uint8)

    def tried(self, number: int, nodes: np.ndarray) -> np.ndarray:
        """Different features for each node, every set of them as likely as any other; features with one value are left out."""
        used = np.flatnonzero(self.bins > 1)
        count = min(len(used), math.ceil(math.sqrt(len(self.bins))))
        picks = np.empty((len(nodes), count), np.int64)
        for k in range(count):
            last = len(used) - count + k
            pick = mixed(mixed(nodes.astype(np.uint64) * np.uint64(count) + np.uint64(k)) ^ self.salt(number)) % np.uint64(last + 1)
            picks[:, k] = np.where((picks[:, :k] == pick[:, None].astype(np.int64)).any(axis=1), last, pick)
        return used[picks]

    def split(self, tree: Tree, nodes: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split nodes as ``best_splits`` tells; returns the new nodes that can be split further, and their numbers of rows."""
        split = splits[:, 0] >= 0
        nodes, splits = nodes[split], splits[split]
        tree.feature[nodes], tree.cut[nodes] = splits[:, 0], splits[:, 1]
        new, rows = np.stack([2 * nodes + 1, 2 * nodes + 2], 1).ravel(), splits[:, 2:4].ravel()
        tree.value[new] = splits[:, 4:].ravel()
        further = (rows >= 2 * self.settings.min_leaf_rows) & (new < (1 << self.settings.depth) - 1)
        return new[further], rows[further]

    def sums_of_level(self, block: Block, trees: list[bytes], large: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        """For each tree, what the rows of a block add to the sums of its large nodes."""
        for number, nodes in large.items():
            x, label, drawn, node = self.rows_below(block, trees[number], number, nodes)
            place, tried = np.searchsorted(nodes, node), self.tried(number, nodes)
            if tried.size:
                yield number, np.concatenate(list(bin_sums(x, label, drawn, place, tried, self.bins)), axis=1)

    def choose(self, number: int, sums: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        tried = self.tried(number, nodes)
        each = np.split(sums, np.cumsum(self.bins[tried].sum(axis=0))[:-1], axis=1)
        return best_splits(each, tried, self.bins, self.settings.min_leaf_rows)

    def rows_below(self, block: Block, tree: bytes, number: int, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Bins, label, times drawn and node of the drawn rows that have come to one of some nodes."""
        drawn, node = self.drawn(number, block.row), unpacked(tree).reached(block.bins)
        some = np.flatnonzero((drawn > 0) & np.isin(node, nodes))
        return block.bins[some], (block.label - block.predicted)[some], drawn[some], node[some]

    def rows_of_nodes(self, block: Block, trees: list[bytes], small: dict[int, np.ndarray]) -> Iterator[tuple[tuple[int, int], tuple]]:
        for number, nodes in small.items():
            x, label, drawn, node = self.rows_below(block, trees[number], number, nodes)
            for one in np.unique(node):
                rows = node == one
                yield (number, int(one)), (np.asfortranarray(x[rows]), label[rows], drawn[rows])  # bins of a feature side by side compress well

    def grow_below(self, number: int, top: int, parts: Iterable[tuple]) -> tuple[np.ndarray, ...]:
        """Grow all that is below a node from its rows; returns the split nodes with their features, cuts and the values of both sides."""
        x, label, drawn = map(np.concatenate, zip(*parts))
        x, tree, nodes = np.ascontiguousarray(x), empty_tree(self.settings.depth), np.array([top])
        node, position = np.full(len(x), top), np.full(len(tree.feature), -1)
        while len(nodes):
            position[nodes] = np.arange(len(nodes))
            place, tried = position[node], self.tried(number, nodes)
            sums = bin_sums(x, label, drawn, place, tried, self.bins)
            further, _ = self.split(tree, nodes, best_splits(sums, tried, self.bins, self.settings.min_leaf_rows))
            position[nodes], position[further] = -1, 0
            feature = tree.feature[node]
            node = np.where(feature >= 0, 2 * node + 1 + (x[np.arange(len(x)), feature] > tree.cut[node]), 0)
            stay = (feature >= 0) & (position[node] >= 0)
            x, label, drawn, node, nodes = x[stay], label[stay], drawn[stay], node[stay], further
        split = np.flatnonzero(tree.feature >= 0)
        return split, tree.feature[split], tree.cut[split], tree.value[2 * split + 1], tree.value[2 * split + 2]

    @staticmethod
    def joined(tree: bytes, parts: Iterable[tuple[np.ndarray, ...]]) -> bytes:
        tree = unpacked(tree)
        for split, feature, cut, left, right in parts:
            tree.feature[split], tree.cut[split], tree.value[2 * split + 1], tree.value[2 * split + 2] = feature, cut, left, right
        return packed(tree)


class ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        trees = self.sparkSession.createDataFrame(list(enumerate(self.instance.forest)), "number int, tree binary")
        trees.write.parquet(f"{path}/trees")


class ForestReader(DefaultParamsReader):
    def load(self, path: str) -> RandomForestModel:
        model = super().load(path)
        model.forest = [bytes(r.tree) for r in self.sparkSession.read.parquet(f"{path}/trees").orderBy("number").collect()]
        return model


class RandomForestModel(Model, HasFeaturesCol, HasPredictionCol, MLReadable, MLWritable):
    """Predicts the mean of its trees."""

    start = Param(Params._dummy(), "start", "mean label, to which the trees add", TypeConverters.toFloat)
    edges = Param(Params._dummy(), "edges", "values between which features are cut, one feature after another", TypeConverters.toListFloat)
    edgeCounts = Param(Params._dummy(), "edgeCounts", "number of edges of each feature", TypeConverters.toListInt)

    @keyword_only
    def __init__(self, featuresCol="features", predictionCol="prediction", start=0.0, edges=None, edgeCounts=None):
        super().__init__()
        self.forest: list[bytes] = []
        self._set(**self._input_kwargs)

    def write(self) -> ForestWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> ForestReader:
        return ForestReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        start, forest = self.getOrDefault(self.start), self.forest
        edges = np.split(np.array(self.getOrDefault(self.edges)), np.cumsum(self.getOrDefault(self.edgeCounts))[:-1])

        @F.pandas_udf("double")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            trees = [unpacked(tree) for tree in forest]
            for features in batches:
                known = features.notna().to_numpy()
                predicted = np.full(len(features), np.nan)
                if known.any():
                    x = np.stack(features[known].to_numpy())
                    bins = np.stack([np.searchsorted(e, x[:, k]) for k, e in enumerate(edges)], 1).astype(np.uint8)
                    predicted[known] = start + sum(tree.value[tree.reached(bins)].astype(float) for tree in trees) / len(trees)
                yield pd.Series(predicted).astype(object).where(known, None)

        return dataset.withColumn(self.getPredictionCol(), predict(self.getFeaturesCol()))


class RandomForest(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Fits squared error on an ``array<double>`` features column and a double label column.

    Rows without features or a label are left out. Rows are drawn by a hash of their values, so equal rows are drawn together.
    """

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction", settings=ForestSettings()):
        super().__init__()
        self.settings = settings
        self._set(featuresCol=featuresCol, labelCol=labelCol, predictionCol=predictionCol)

    def _fit(self, dataset: DataFrame) -> RandomForestModel:
        rows = binned_rows(dataset, self.getFeaturesCol(), self.getLabelCol(), PARTITION_ROWS)
        start, context = rows.start, dataset.sparkSession.sparkContext
        blocks = rows.stored.rdd.mapPartitions(lambda part: Block.of_rows(part, start)).persist(StorageLevel.MEMORY_AND_DISK)
        grower = Grower(np.array([len(e) + 1 for e in rows.edges]), self.settings)
        trees = [packed(empty_tree(self.settings.depth))] * self.settings.trees
        small: dict[int, np.ndarray] = {}
        large = {number: np.array([0]) for number in range(len(trees))}
        if rows.count <= NODE_ROWS:
            small, large = large, small
        while large:
            found = (blocks.flatMap(lambda block: grower.sums_of_level(block, trees, large)).reduceByKey(np.add, context.defaultParallelism)
                     .map(lambda tree: (tree[0], grower.choose(*tree, large[tree[0]]))).collect())
            nodes, large = large, {}
            for number, splits in found:
                tree = unpacked(trees[number])
                new, count = grower.split(tree, nodes[number], splits)
                trees[number] = packed(tree)
                small[number] = np.append(small.get(number, np.array([], int)), new[count <= NODE_ROWS])
                if (count > NODE_ROWS).any():
                    large[number] = new[count > NODE_ROWS]
        tasks = max(context.defaultParallelism, math.ceil(rows.count * len(trees) / TASK_ROWS))
        grown = (blocks.flatMap(lambda block: grower.rows_of_nodes(block, trees, small)).groupByKey(tasks)
                 .map(lambda node: (node[0][0], grower.grow_below(*node[0], node[1])))
                 .groupByKey(context.defaultParallelism).map(lambda tree: (tree[0], grower.joined(trees[tree[0]], tree[1]))).collect())
        for number, tree in grown:
            trees[number] = tree
        blocks.unpersist()
        model = RandomForestModel(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(), start=float(start),
                                  edges=[float(v) for e in rows.edges for v in e], edgeCounts=[len(e) for e in rows.edges])
        model.forest = trees
        return model
