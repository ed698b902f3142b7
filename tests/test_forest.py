"""Forests grown by Spark.  The small tables are made up for the tests."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from matchframe.operators import forest, ml
from matchframe.operators.forest import Forest, ForestModel


@pytest.fixture(scope="module")
def rows(spark):
    """3,000 rows whose class and number follow from two of five features, with some noise."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 5)).round(3)
    y = (x[:, 0] > 0).astype(int) + (x[:, 1] > 0.5)
    noisy = np.where(rng.random(3000) < 0.1, rng.integers(0, 3, 3000), y)
    df = spark.createDataFrame([(i, float(c), *map(float, r)) for i, (c, r) in enumerate(zip(noisy, x))], "match_id long, label double, a double, b double, c double, d double, e double")
    return VectorAssembler(inputCols=list("abcde"), outputCol="features").transform(df).cache()


def predictions(model, rows):
    return {r[0]: r[1] for r in model.transform(rows).select("match_id", "prediction").collect()}


def test_a_deep_forest_takes_few_jobs(spark, rows):
    spark.sparkContext.setJobGroup("deep forest", "fit")
    ml.forest_regressor("label", trees=40, depth=15, leaf=2).fit(rows)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("deep forest")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) <= 12  # not several for every level


@pytest.mark.parametrize("classify", [True, False])
def test_forests_split_by_histograms_and_in_groups_predict_well(rows, monkeypatch, classify):
    train, test = rows.where("match_id % 4 > 0"), rows.where("match_id % 4 = 0")
    errors = []
    for limit in (100_000, 300):  # all levels in groups; the upper ones by histograms
        monkeypatch.setattr(forest, "GROUP_ROWS", limit)
        model = Forest("label", 30, 8, 3, classify=classify).fit(train)
        errors.append(model.transform(test).agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0])
        shares = model.featureImportances.toArray()
        assert abs(shares.sum() - 1) < 1e-9 and shares[:2].sum() > 0.6
        assert predictions(Forest("label", 30, 8, 3, classify=classify).fit(train.repartition(5)), test) == predictions(model, test)
    assert max(errors) < 0.25 and abs(errors[0] - errors[1]) < 0.05


def test_smaller_forests_are_parts_of_larger_ones(rows):
    whole = Forest("label", 12, 9, 1, classify=True).fit(rows).nested(rows, (4, 12), (3, 9)).select("match_id", "nested").collect()
    for i, (trees, depth) in enumerate([(4, 3), (4, 9), (12, 3), (12, 9)]):
        assert {r[0]: r[1][i] for r in whole} == predictions(Forest("label", trees, depth, 1, classify=True).fit(rows), rows)


def test_saved_forests_predict_alike(rows, scratch_dir):
    model = Forest("label", 5, 6, 2).fit(rows)
    model.save(f"{scratch_dir}/forest")
    assert predictions(ForestModel.load(f"{scratch_dir}/forest"), rows) == predictions(model, rows)


def test_shallow_forests_over_many_rows_bring_no_rows_together(rows, monkeypatch):
    train, test = rows.where("match_id % 4 > 0"), rows.where("match_id % 4 = 0")
    monkeypatch.setattr(forest, "MANY_ROWS", 1000, raising=False)
    monkeypatch.setattr(forest, "GROUP_ROWS", 300)
    moved, subtrees = [], Forest._subtrees
    monkeypatch.setattr(Forest, "_subtrees", lambda *args: moved.append(subtrees(*args)) or moved[-1])
    for classify in (True, False):
        model = Forest("label", 30, 6, 3, classify=classify).fit(train)
        assert model.transform(test).agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0] < 0.25
        assert predictions(Forest("label", 30, 6, 3, classify=classify).fit(train.repartition(5)), test) == predictions(model, test)
        assert all((t["value"].sum(axis=1) > 0.999).all() for t in model.trees if classify)  # every node has its shares
    assert moved == [[]] * 4


def test_sums_of_whole_and_broken_labels_are_exact():
    """Checked against plain sums; the rows are random numbers made up for the test."""
    rng = np.random.default_rng(3)
    x, node, weight = rng.integers(0, forest.BINS, (4, 500)).astype(np.uint8), rng.integers(0, 3, 500), rng.integers(1, 5, 500).astype(float)
    columns = np.array([[0, 2], [1, 3], [3, 0]])
    for y, classes in ((rng.integers(0, 3, 500), 3), (rng.integers(0, 9, 500).astype(float), 0), (rng.integers(-9, 9, 500) / 4, 0)):
        found = forest.histograms(x, node, columns, y, weight, classes)
        for n in range(3):
            for j, f in enumerate(columns[n]):
                for b in range(forest.BINS):
                    at = (node == n) & (x[f] == b)
                    wanted = [weight[at].sum(), *([weight[at & (y == k)].sum() for k in range(3)] if classes else [(weight * y)[at].sum()])]
                    assert found[n, j, :, b].tolist() == wanted


@pytest.mark.parametrize("classes", [0, 2, 3])
def test_nodes_of_few_rows_are_split_as_by_histograms(monkeypatch, classes):
    """The rows are random numbers made up for the test."""
    rng = np.random.default_rng(4)
    x, y, weight = rng.integers(0, forest.BINS, (6, 900)).astype(np.uint8), rng.integers(0, classes or 9, 900).astype(float), rng.integers(1, 6, 900)
    for leaf, wanted in ((1, 3), (4, 6)):
        sorted_rows = forest.grow(x, y, weight, classes, 12, leaf, wanted, (1, 2))
        monkeypatch.setattr(forest, "FEW", 0)
        by_bins = forest.grow(x, y, weight, classes, 12, leaf, wanted, (1, 2))
        monkeypatch.undo()
        assert len(by_bins["child"]) > 50 and all((sorted_rows[name] == by_bins[name]).all() for name in by_bins)


def test_few_rows_reach_each_task_once_and_grow_the_same_trees(rows, monkeypatch):
    settings = Forest("label", 30, 8, 3, classify=True)
    together = settings.fit(rows)
    monkeypatch.setattr(Forest, "_whole_trees", Forest._subtrees)
    for a, b in zip(together.trees, settings.fit(rows).trees):
        assert all((a[name] == b[name]).all() for name in a)
