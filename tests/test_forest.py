"""The random forest: best splits against an exhaustive search, and the same trees however the rows are spread."""

import numpy as np
import pytest

from marquee.models import forest
from marquee.models.forest import ForestSettings, Grower, RandomForest, RandomForestModel
from tests.test_boosting import frame, made_up_rows, predicted


def test_best_split_of_each_node_is_the_best_of_all():
    random = np.random.default_rng(5)
    x, label, node = random.integers(0, 4, (200, 3)).astype(np.uint8), random.normal(size=200), random.integers(0, 2, 200)
    drawn, bins, tried = random.integers(1, 3, 200), np.array([4, 4, 4]), np.array([[0, 2], [1, 0]])
    sums = forest.bin_sums(x, label, drawn, node, tried, bins)
    for k, (feature, cut, *rest) in enumerate(forest.best_splits(sums, tried, bins, 2)):
        error = {}
        for f in tried[k]:
            for c in range(3):
                sides = [np.repeat(label[side], drawn[side]) for side in ((node == k) & (x[:, f] <= c), (node == k) & (x[:, f] > c))]
                error[f, c] = sum(((side - side.mean()) ** 2).sum() for side in sides), [*map(len, sides), *(side.mean() for side in sides)]
        best = min(error, key=lambda split: error[split][0])
        assert best == (feature, cut) and np.allclose(rest, error[best][1])


def test_spread_rows_grow_the_same_trees(spark, monkeypatch, tmp_path):
    """Trees whose upper nodes are split by sums over several tasks equal those that one task grows."""
    x, y = made_up_rows(600)
    rows, settings = frame(spark, x, y), ForestSettings(trees=7, depth=6)
    one_task = RandomForest(settings=settings).fit(rows)
    monkeypatch.setattr(forest, "PARTITION_ROWS", 150)
    monkeypatch.setattr(forest, "NODE_ROWS", 60)
    many_tasks = RandomForest(settings=settings).fit(rows.repartition(5))
    for one, other in zip(one_task.forest, many_tasks.forest):
        one, other = forest.unpacked(one), forest.unpacked(other)
        assert (one.feature >= 0).sum() > 10
        assert np.array_equal(one.feature, other.feature) and np.array_equal(one.cut, other.cut) and np.allclose(one.value, other.value, atol=1e-5)
    one_task.save(str(tmp_path / "model"))
    assert np.array_equal(predicted(RandomForestModel.load(str(tmp_path / "model")), rows), predicted(one_task, rows))


def test_learns_held_out_rows_and_odd_ones(spark):
    x, y = made_up_rows()
    model = RandomForest().fit(frame(spark, x, y))
    x, y = made_up_rows(seed=4)
    error = predicted(model, frame(spark, x, y)) - y
    assert np.sqrt((error ** 2).mean()) < 0.7 * y.std()
    odd = spark.createDataFrame([([float("nan")] * 4,), (None,)], "features array<double>")
    nan, null = predicted(model, odd)
    assert np.isfinite(nan) and null is None


def test_rows_without_a_label_or_a_difference(spark):
    rows = spark.createDataFrame([([1.0], 2.0), ([1.0], 4.0), ([5.0], None), (None, 9.0)], "features array<double>, label double")
    model = RandomForest().fit(rows)
    assert predicted(model, rows.where("features IS NOT NULL")).tolist() == [3.0, 3.0, 3.0]
    with pytest.raises(ValueError):
        RandomForest().fit(rows.where("label IS NULL"))


def test_nodes_try_different_features_and_trees_draw_different_rows():
    grower = Grower(np.array([2] * 99 + [1]), ForestSettings())
    tried = grower.tried(3, np.arange(20_000))
    assert tried.shape == (20_000, 10) and all(len(set(t)) == 10 for t in tried[:500].tolist())
    counts = np.bincount(tried.ravel(), minlength=100)
    assert counts[99] == 0 and np.abs(counts[:99] / (200_000 / 99) - 1).max() < 0.15
    rows = np.arange(100_000).astype(np.uint64)
    drawn = np.stack([grower.drawn(number, rows) for number in range(3)]).astype(float)
    assert np.allclose(drawn.mean(axis=1), 1, atol=0.02) and np.allclose(drawn.var(axis=1), 1, atol=0.03)
    assert np.abs(np.corrcoef(drawn) - np.eye(3)).max() < 0.02
