"""Boosted trees grown by Spark.  The small tables are made up for the tests."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from matchframe.operators import boosting
from matchframe.operators.boosting import Boosted, BoostedModel, fit_boosted


@pytest.fixture(scope="module")
def rows(spark):
    """2,000 rows whose number and class follow from two of four features, with some noise."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(2000, 4)).round(3)
    y = np.sin(2 * x[:, 0]) + x[:, 1] + rng.normal(size=2000) / 5
    df = spark.createDataFrame([(i, float(v), float(v > 0), *map(float, r)) for i, (v, r) in enumerate(zip(y, x))],
                               "match_id long, y double, positive double, a double, b double, c double, d double")
    return VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(df).cache()


def predictions(model, rows):
    return {r[0]: r[1] for r in model.transform(rows).select("match_id", "prediction").collect()}


def test_models_grown_in_one_task_and_in_passes_are_alike_and_predict_well(spark, rows, monkeypatch):
    train, test = rows.where("match_id % 4 > 0"), rows.where("match_id % 4 = 0")
    settings = [Boosted("y", 12, 4, 0.1, 0.8, 0.8), Boosted("positive", 8, 3, 0.1, classify=True)]
    alone = [predictions(m, test) for m in fit_boosted(settings, train)]
    monkeypatch.setattr(boosting, "TASK_ROWS", 400)
    monkeypatch.setattr(boosting, "KEPT_ROUNDS", 5)
    spark.sparkContext.setJobGroup("boosted", "fit")
    number, positive = fit_boosted(settings, train.repartition(3))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("boosted")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 12 * 4 + 12  # one a level for both models together
    assert [predictions(m, test) for m in (number, positive)] == alone
    assert number.transform(test).agg(F.avg(F.abs(F.col("prediction") - F.col("y")))).first()[0] < 0.35
    assert positive.transform(test).agg(F.avg((F.col("prediction") == F.col("positive")).cast("int"))).first()[0] > 0.85
    shares = number.featureImportances.toArray()
    assert abs(shares.sum() - 1) < 1e-9 and shares[:2].sum() > 0.9


def test_saved_boosted_trees_predict_alike(rows, scratch_dir):
    model = Boosted("positive", 4, 3, classify=True).fit(rows)
    model.save(f"{scratch_dir}/boosted")
    assert predictions(BoostedModel.load(f"{scratch_dir}/boosted"), rows) == predictions(model, rows)
