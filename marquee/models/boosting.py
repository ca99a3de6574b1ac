"""Gradient-boosted regression trees, grown level by level from histograms of gradients.

Every feature is cut into at most 256 bins once, and the binned rows are stored. For each level of a tree, every task sums the gradients and counts of its rows
per node, feature and bin. These histograms are added up per node on the executors, which choose the node's best split by the second-order
gain with an L2 term. Only the chosen splits reach the driver: a few numbers per node, whatever the number of rows and features.

Each tree sees its own share of the rows and of the features. A fit runs hundreds of short steps over the same rows, so
executors keep them as blocks of arrays in an RDD; a lost executor's blocks are built again from the stored rows. Up to
``PARTITION_ROWS`` rows are a single task's work anyway. That task then takes all steps itself, which saves a job for each of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import new_run_dir

PARTITION_ROWS = 50_000
BLOCK_ROWS = 10_000
MAX_EDGES = 255  # bin numbers fit into a byte
TREES_PER_UPDATE = 20


@dataclass(frozen=True)
class BoostingSettings:
    rounds: int = 120
    depth: int = 5
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    l2: float = 1.0
    min_child_rows: int = 1
    seed: int = 42

    def as_text(self) -> dict[str, str]:
        return {name: str(value) for name, value in asdict(self).items()}


@dataclass
class Tree:
    """Node k has the children 2k + 1 and 2k + 2; ``feature`` is -1 at leaves.

    A row goes left if its value of ``feature`` is at most ``cut``, and right if it is higher or not a number.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def leaf(cls, depth: int) -> Tree:
        nodes = (2 << depth) - 1
        return cls(np.full(nodes, -1), np.zeros(nodes), np.zeros(nodes))

    def split(self, level: int, splits: np.ndarray) -> bool:
        """Split the nodes of a level as ``best_splits`` tells; returns whether any was."""
        first = (1 << level) - 1
        if level == 0:
            self.value[0] = splits[0, 2]
        for k in np.flatnonzero(splits[:, 0] >= 0):
            node = first + k
            self.feature[node], self.cut[node] = splits[k, :2]
            self.value[2 * node + 1:2 * node + 3] = splits[k, 3:]
        return bool((splits[:, 0] >= 0).any())

    def reached(self, x: np.ndarray) -> np.ndarray:
        """The node at which each row of ``x`` ends."""
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while (inner := self.feature[node] >= 0).any():
            right = ~(x[rows, self.feature[node]] <= self.cut[node])
            node = np.where(inner, 2 * node + 1 + right, node)
        return node


def add_trees(start: np.ndarray, trees: list[Tree], x: np.ndarray) -> np.ndarray:
    return start + sum((tree.value[tree.reached(x)] for tree in trees), np.zeros(len(x)))


def bin_edges(rows: DataFrame, features: str) -> list[np.ndarray]:
    """For each feature, ascending values between which it is cut: its lowest value and its quantiles."""
    value = F.col("value")
    found = (rows.select(F.posexplode(features).alias("feature", "value")).groupBy("feature")
             .agg(F.bool_and(value.isin(0.0, 1.0)).alias("indicator"), F.min("value").alias("lowest"), F.max("value").alias("highest"))
             .orderBy("feature").collect())
    quantiles = {}
    if others := [r.feature for r in found if not r.indicator]:  # an indicator can only be cut in one place
        shares = [k / MAX_EDGES for k in range(1, MAX_EDGES)]
        pairs = F.array(*[F.struct(F.lit(k).alias("feature"), F.col(features)[k].alias("value")) for k in others])
        quantiles = dict(rows.select(F.inline(pairs)).groupBy("feature")
                         .agg(F.percentile_approx("value", shares, 10 * MAX_EDGES)).collect())
    edges = [np.unique([r.lowest, *quantiles.get(r.feature, [])]) for r in found]
    return [e[e < r.highest] for e, r in zip(edges, found)]


def _binned(batches, edges: list[np.ndarray]):
    for rows in batches:
        if len(rows):
            x = np.stack(rows["features"].to_numpy())
            bins = np.stack([np.searchsorted(e, x[:, k]) for k, e in enumerate(edges)], 1).astype(np.uint8)
            yield pd.DataFrame({"row": rows["row"], "bins": [b.tobytes() for b in bins], "label": rows["label"]})


@dataclass
class BinnedRows:
    """Stored rows with their bins, their number, their mean label and the edges of the bins."""

    stored: DataFrame
    count: int
    start: float
    edges: list[np.ndarray]


def binned_rows(dataset: DataFrame, features: str, label: str, partition_rows: int) -> BinnedRows:
    """Store the rows that have features and a label, about ``partition_rows`` in a partition."""
    folder = new_run_dir(dataset.sparkSession, "binned")
    rows = (dataset.select(F.col(features).alias("features"), F.col(label).cast("double").alias("label"))
            .where("features IS NOT NULL AND label IS NOT NULL").withColumn("row", F.xxhash64("features", "label")))
    count, start = rows.agg(F.count("*"), F.avg("label")).first()
    if not count:
        raise ValueError("no rows to fit")
    edges = bin_edges(rows, "features")
    (rows.repartition(math.ceil(count / partition_rows), "row").sortWithinPartitions("row")
     .mapInPandas(lambda batches: _binned(batches, edges), "row long, bins binary, label double").write.parquet(folder + "/rows"))
    return BinnedRows(dataset.sparkSession.read.parquet(folder + "/rows"), count, start, edges)


@dataclass
class Block:
    """Some training rows: a hash, the bins and the label of each, and what the trees so far predict."""

    row: np.ndarray
    bins: np.ndarray
    label: np.ndarray
    predicted: np.ndarray

    @classmethod
    def of_rows(cls, rows, start: float) -> Iterator[Block]:
        rows = iter(rows)
        while some := list(islice(rows, BLOCK_ROWS)):
            row, bins, label = zip(*some)
            yield cls(np.array(row).astype(np.uint64), np.frombuffer(b"".join(bins), np.uint8).reshape(len(row), -1), np.array(label),
                      np.full(len(row), start))

    def with_trees(self, trees: list[Tree]) -> Block:
        return replace(self, predicted=add_trees(self.predicted, trees, self.bins))

    def sampled(self, number: int, share: float) -> np.ndarray:
        """Which rows the tree of this number sees."""
        mixed = self.row ^ np.uint64(number * 0x9E3779B97F4A7C15 % (1 << 64))
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(11)) < share * (1 << 53)

    def gradient_sums(self, trees: list[Tree], tree: Tree, level: int, seen: tuple[int, float], chosen: np.ndarray,
                      starts: np.ndarray) -> np.ndarray:
        """Sums of gradients, and counts, per place: the node within the level, then the feature and its bin as ``starts`` lays them out."""
        node = tree.reached(self.bins) - ((1 << level) - 1)
        growing = (node >= 0) & self.sampled(*seen)  # rows below 0 ended in a leaf further up
        x, node = self.bins[growing], node[growing]
        gradient = add_trees(self.predicted[growing], trees, x) - self.label[growing]
        return self.sums_per_place(growing, chosen, gradient, node, 1 << level, starts)

    def sums_per_place(self, growing: np.ndarray, chosen: np.ndarray, gradient: np.ndarray, node: np.ndarray, nodes: int,
                       starts: np.ndarray) -> np.ndarray:
        place, places = (self.bins[growing][:, chosen] + starts[:-1] + node[:, None] * starts[-1]).ravel(), nodes * starts[-1]
        return np.stack([np.bincount(place, np.repeat(gradient, len(chosen)), places), np.bincount(place, minlength=places)])


@dataclass
class SparseBlock(Block):
    """Adds up only values above the lowest bin of their feature, which few are: most features are indicators that are seldom 1.

    ``higher`` has the row and the feature of each such value. The lowest bin has what the others leave of the node's total.
    """

    higher: tuple[np.ndarray, np.ndarray] | None = None

    def __post_init__(self):
        if self.higher is None:
            row, feature = np.nonzero(self.bins)
            self.higher = row.astype(np.int32), feature.astype(np.int32)

    def sums_per_place(self, growing: np.ndarray, chosen: np.ndarray, gradient: np.ndarray, node: np.ndarray, nodes: int,
                       starts: np.ndarray) -> np.ndarray:
        first, places = np.full(self.bins.shape[1], -1), nodes * starts[-1]
        first[chosen] = starts[:-1]
        number = np.cumsum(growing) - 1
        row, feature = self.higher
        used = np.flatnonzero(growing[row] & (first[feature] >= 0))
        row, feature = row[used], feature[used]
        place, row = first[feature] + self.bins[row, feature], number[row]
        place += node[row] * starts[-1]
        sums = np.stack([np.bincount(place, gradient[row], places), np.bincount(place, minlength=places)]).reshape(2, nodes, -1)
        total = np.stack([np.bincount(node, gradient, nodes), np.bincount(node, minlength=nodes)])
        sums[:, :, starts[:-1]] = total[:, :, None] - np.add.reduceat(sums, starts[:-1], axis=2)
        return sums.reshape(2, -1)


def best_splits(gradients: np.ndarray, counts: np.ndarray, chosen: np.ndarray, starts: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    """Per node, the split that lowers the loss most: feature (-1 if none does), last bin that goes left, values of the node, its left and its right side.

    ``gradients`` and ``counts`` have a row per node and a column per bin of the chosen features.
    """
    ends = starts[1:] - 1
    feature = np.repeat(np.arange(len(chosen)), np.diff(starts))

    def up_to_bin(sums: np.ndarray) -> np.ndarray:
        running = np.cumsum(sums, axis=1)
        before = np.concatenate([np.zeros((len(sums), 1), running.dtype), running[:, ends[:-1]]], axis=1)
        return running - before[:, feature]

    def value(gradient, count):
        return -settings.learning_rate * gradient / (count + settings.l2)

    def score(gradient, count):
        return gradient ** 2 / (count + settings.l2)

    left, left_count = up_to_bin(gradients), up_to_bin(counts)
    total, count = left[:, ends[:1]], left_count[:, ends[:1]]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = score(left, left_count) + score(total - left, count - left_count) - score(total, count)
    allowed = np.minimum(left_count, count - left_count) >= max(1, settings.min_child_rows)
    gain = np.where(allowed, gain, 0)
    best = gain.argmax(axis=1)
    least = 1e-9 * np.maximum(score(total, count)[:, 0], 1e-300)  # below this, a gain is rounding
    nodes = np.arange(len(gain))
    split = gain[nodes, best] > least
    total, count = total[:, 0], count[:, 0]
    gradient, rows = left[nodes, best], left_count[nodes, best]
    with np.errstate(divide="ignore", invalid="ignore"):
        values = value(total, count), value(gradient, rows), value(total - gradient, count - rows)
    return np.stack([np.where(split, chosen[feature[best]], -1), best - starts[feature[best]], *values], 1)


class HeldBlocks:
    """Blocks in the memory of one task."""

    def __init__(self, blocks: Iterable[Block]):
        self.blocks = list(blocks)

    def splits(self, sums: Callable[[Block], np.ndarray], choose: Callable[[np.ndarray, np.ndarray], np.ndarray], nodes: int) -> np.ndarray:
        return choose(*sum(map(sums, self.blocks)).reshape(2, nodes, -1))

    def update(self, change: Callable[[Block], Block]) -> None:
        self.blocks = list(map(change, self.blocks))

    def should_update(self, newest: list[Tree]) -> bool:
        return len(newest) == TREES_PER_UPDATE


class SpreadBlocks:
    """Blocks held by the executors.

    A step takes one task per partition and one more, which adds up sums whose size does not depend on the number of rows.
    """

    def __init__(self, blocks: RDD):
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.outdated: list[RDD] = []

    def splits(self, sums: Callable[[Block], np.ndarray], choose: Callable[[np.ndarray, np.ndarray], np.ndarray], nodes: int) -> np.ndarray:
        found = (self.blocks.flatMap(lambda block: enumerate(sums(block).reshape(2, nodes, -1).swapaxes(0, 1)))
                 .reduceByKey(np.add, 1).mapValues(lambda both: choose(both[:1], both[1:])[0]).collectAsMap())
        while self.outdated:  # the step has made the blocks that follow from them
            self.outdated.pop().unpersist()
        return np.stack([found[node] for node in range(nodes)])

    def update(self, change: Callable[[Block], Block]) -> None:
        self.outdated.append(self.blocks)
        self.blocks = self.blocks.map(change).persist(StorageLevel.MEMORY_AND_DISK)

    def should_update(self, newest: list[Tree]) -> bool:
        return len(newest) == max(1, TREES_PER_UPDATE // 4)  # every step applies the newest trees again

    def release(self) -> None:
        for blocks in [*self.outdated, self.blocks]:
            blocks.unpersist()


def grow_trees(blocks: HeldBlocks | SpreadBlocks, bins: np.ndarray, settings: BoostingSettings) -> list[Tree]:
    """All trees of a model; ``bins`` has the number of bins of each feature."""
    random = np.random.default_rng(settings.seed)
    used = np.flatnonzero(bins > 1)
    trees, newest = [], []
    for number in range(settings.rounds if len(used) else 0):
        chosen = np.sort(random.choice(used, max(1, round(settings.feature_share * len(used))), replace=False))
        starts = np.append(0, np.cumsum(bins[chosen]))
        tree, seen = Tree.leaf(settings.depth), (number, settings.row_share)
        for level in range(settings.depth):
            splits = blocks.splits(lambda block: block.gradient_sums(newest, tree, level, seen, chosen, starts),
                                   lambda gradients, counts: best_splits(gradients, counts, chosen, starts, settings), 1 << level)
            if not tree.split(level, splits):
                break
        newest.append(tree)
        if blocks.should_update(newest):
            done = newest
            blocks.update(lambda block: block.with_trees(done))
            trees, newest = trees + done, []
    return trees + newest


class BoostedTreesModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """The trees one after another, each with the same number of nodes."""

    start = Param(Params._dummy(), "start", "prediction before the first tree", TypeConverters.toFloat)
    nodes = Param(Params._dummy(), "nodes", "nodes per tree", TypeConverters.toInt)
    splitFeatures = Param(Params._dummy(), "splitFeatures", "feature each node splits by, -1 at leaves", TypeConverters.toListInt)
    splitValues = Param(Params._dummy(), "splitValues", "highest value that goes left", TypeConverters.toListFloat)
    nodeValues = Param(Params._dummy(), "nodeValues", "what a leaf adds to the prediction", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, featuresCol="features", predictionCol="prediction", start=0.0, nodes=1, splitFeatures=None,
                 splitValues=None, nodeValues=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def trees(self) -> list[Tree]:
        shape = (-1, self.getOrDefault(self.nodes))
        columns = [np.array(self.getOrDefault(p)).reshape(shape) for p in (self.splitFeatures, self.splitValues, self.nodeValues)]
        return [Tree(*parts) for parts in zip(*columns)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        start, trees = self.getOrDefault(self.start), self.trees()

        @F.pandas_udf("double")
        def predict(features: pd.Series) -> pd.Series:
            known = features.notna().to_numpy()
            predicted = np.full(len(features), np.nan)
            if known.any():
                predicted[known] = add_trees(np.full(known.sum(), start), trees, np.stack(features[known].to_numpy()))
            return pd.Series(predicted).astype(object).where(known, None)

        return dataset.withColumn(self.getPredictionCol(), predict(self.getFeaturesCol()))


class BoostedTrees(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Fits squared error on an ``array<double>`` features column and a double label column.

    Rows without features or a label are left out. Rows are sampled by a hash of their values, so equal rows are sampled together
    and the order or partitioning of the input does not matter.
    """

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction", settings=BoostingSettings()):
        super().__init__()
        self.settings = settings
        self._set(featuresCol=featuresCol, labelCol=labelCol, predictionCol=predictionCol)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        settings = self.settings
        rows = binned_rows(dataset, self.getFeaturesCol(), self.getLabelCol(), min(BLOCK_ROWS, PARTITION_ROWS))
        stored, start, edges = rows.stored, rows.start, rows.edges
        bins = np.array([len(e) + 1 for e in edges])
        if rows.count <= PARTITION_ROWS:
            trees, = stored.rdd.coalesce(1).mapPartitions(
                lambda part: [grow_trees(HeldBlocks(Block.of_rows(part, start)), bins, settings)]).collect()
        else:
            spread = SpreadBlocks(stored.rdd.coalesce(math.ceil(rows.count / PARTITION_ROWS))
                                  .mapPartitions(lambda part: SparseBlock.of_rows(part, start)))
            trees = grow_trees(spread, bins, settings)
            spread.release()
        cuts = [float(edges[f][int(c)]) if f >= 0 else 0.0 for t in trees for f, c in zip(t.feature, t.cut)]
        return BoostedTreesModel(
            featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(), start=float(start), nodes=(2 << settings.depth) - 1,
            splitFeatures=[int(f) for t in trees for f in t.feature], splitValues=cuts, nodeValues=[float(v) for t in trees for v in t.value])
