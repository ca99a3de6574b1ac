"""Boosted trees against an exhaustive search, and the same trees however the rows are spread."""

import numpy as np
import pytest

from marquee.models import boosting
from marquee.models.boosting import BoostedTrees, BoostedTreesModel, BoostingSettings


def made_up_rows(count=400, seed=3):
    """Made-up features: a number, an indicator that is rarely 1, a constant, and small whole numbers."""
    random = np.random.default_rng(seed)
    x = np.stack([random.normal(size=count), random.random(count) < 0.01, np.full(count, 7.0), random.integers(0, 5, count)], 1).astype(float)
    x[0, 1] = 1
    return x, 3 * (x[:, 0] > 0.3) + 50 * x[:, 1] + x[:, 3] + random.normal(scale=0.1, size=count)


def frame(spark, x, y):
    return spark.createDataFrame([(row.tolist(), float(label)) for row, label in zip(x, y)], "features array<double>, label double")


def predicted(model, rows):
    return np.array([r.prediction for r in model.transform(rows).select("prediction").collect()])


def best_stump(x, y, l2):
    """What one tree of depth 1 predicts, by trying every cut of every feature."""
    gradient = y.mean() - y
    best = (0, None)
    for feature in range(x.shape[1]):
        for cut in np.unique(x[:, feature])[:-1]:
            left = x[:, feature] <= cut
            gain = sum(gradient[side].sum() ** 2 / (side.sum() + l2) for side in (left, ~left))
            best = max(best, (gain, (feature, cut)), key=lambda found: found[0])
    feature, cut = best[1]
    left = x[:, feature] <= cut
    return y.mean() - np.where(left, gradient[left].sum() / (left.sum() + l2), gradient[~left].sum() / ((~left).sum() + l2))


@pytest.mark.parametrize("l2", [0.0, 1.0, 25.0])
def test_one_split_is_the_best_of_all(spark, l2):
    x, y = made_up_rows(200)
    rows = frame(spark, x, y)
    model = BoostedTrees(settings=BoostingSettings(rounds=1, depth=1, learning_rate=1.0, row_share=1.0, feature_share=1.0, l2=l2)).fit(rows)
    assert np.allclose(predicted(model, rows), best_stump(x, y, l2))


def test_spread_rows_grow_the_same_trees(spark, monkeypatch, tmp_path):
    x, y = made_up_rows()
    rows, settings = frame(spark, x, y), BoostingSettings(rounds=6, depth=3)
    monkeypatch.setattr(boosting, "TREES_PER_UPDATE", 4)
    one_task = BoostedTrees(settings=settings).fit(rows)
    monkeypatch.setattr(boosting, "PARTITION_ROWS", 150)
    many_tasks = BoostedTrees(settings=settings).fit(rows.repartition(5))
    assert np.allclose(predicted(one_task, rows), predicted(many_tasks, rows))
    one_task.save(str(tmp_path / "model"))
    assert np.allclose(predicted(BoostedTreesModel.load(str(tmp_path / "model")), rows), predicted(one_task, rows))


def test_learns_held_out_rows_and_odd_ones(spark):
    x, y = made_up_rows()
    model = BoostedTrees().fit(frame(spark, x, y))
    x, y = made_up_rows(seed=4)
    error = predicted(model, frame(spark, x, y)) - y
    assert np.sqrt((error ** 2).mean()) < 0.3 * y.std()
    odd = spark.createDataFrame([([float("nan")] * 4,), (None,)], "features array<double>")
    nan, null = predicted(model, odd)
    assert np.isfinite(nan) and null is None


def test_rows_without_a_label_or_a_difference(spark):
    rows = spark.createDataFrame([([1.0], 2.0), ([1.0], 4.0), ([5.0], None), (None, 9.0)], "features array<double>, label double")
    model = BoostedTrees().fit(rows)
    assert predicted(model, rows.where("features IS NOT NULL")).tolist() == [3.0, 3.0, 3.0]
    with pytest.raises(ValueError):
        BoostedTrees().fit(rows.where("label IS NULL"))


def test_executors_choose_the_splits(spark):
    """What is gathered per node is what was chosen for it, not its histograms."""
    blocks = boosting.SpreadBlocks(spark.sparkContext.parallelize([1.0, 2.0, 3.0, 4.0], 3))
    splits = blocks.splits(lambda block: block * np.arange(12), lambda gradients, counts: np.hstack([gradients.sum(1), counts.max(1)])[None], 2)
    assert splits.tolist() == [[10 * (0 + 1 + 2), 10 * 8], [10 * (3 + 4 + 5), 10 * 11]]
    blocks.blocks.unpersist()


def test_a_step_adds_up_all_nodes_in_one_task(spark):
    """Hundreds of steps send the driver a report per task, so nodes must not multiply the tasks."""
    context = spark.sparkContext
    blocks = boosting.SpreadBlocks(context.parallelize([1.0, 2.0, 3.0, 4.0], 3))
    context.setJobGroup("one-step", "a step over 16 nodes")
    try:
        blocks.splits(lambda block: block * np.arange(64), lambda gradients, counts: np.hstack([gradients.sum(1), counts.max(1)])[None], 16)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("one-step") for stage in tracker.getJobInfo(job).stageIds]
    assert sum(tracker.getStageInfo(stage).numTasks for stage in stages) == 3 + 1
    blocks.release()


def test_sparse_sums_equal_full_ones():
    """Also for features left out, nodes without rows, and rows that have stopped growing."""
    random = np.random.default_rng(5)
    bins = np.stack([random.integers(0, 9, 300), random.random(300) < 0.05, np.zeros(300), random.random(300) < 0.9], 1).astype(np.uint8)
    parts = random.integers(0, 1 << 62, 300).astype(np.uint64), bins, random.normal(size=300), np.zeros(300)
    tree = boosting.Tree.leaf(3)
    tree.feature[:3], tree.cut[:3] = [0, 1, -1], [4, 0, 0]
    chosen, starts = np.array([0, 1, 3]), np.array([0, 9, 11, 13])
    full, sparse = (kind(*parts).gradient_sums([tree], tree, 2, (1, 0.8), chosen, starts) for kind in (boosting.Block, boosting.SparseBlock))
    assert full.any() and np.allclose(full, sparse)


def test_edges_of_indicators_and_numbers(spark):
    """Each feature is cut below its highest value; one value cannot be cut."""
    rows = spark.createDataFrame([([0.0, 1.0, 0.5, -1.0],), ([1.0, 1.0, 1.0, 2.0],), ([0.0, 1.0, 0.0, 7.0],)], "features array<double>")
    assert [e.tolist() for e in boosting.bin_edges(rows, "features")] == [[0.0], [], [0.0, 0.5], [-1.0, 2.0]]
