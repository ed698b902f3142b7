"""Logistic models of many groups.  The rows are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from matchframe.operators import group_logistic, ml


def test_groups_fitted_together_equal_single_fits(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 3)).round(3) * [1, 10, 0.1]
    label = np.clip(np.round(1 + x[:, 0] + rng.normal(size=600) * 0.7), 0, 2)
    rows = spark.createDataFrame([(i, i % 3, i, float(c), *map(float, r)) for i, (c, r) in enumerate(zip(label, x))],
                                 "match_id long, league_id long, kickoff long, label double, a double, b double, c double").cache()
    spark.sparkContext.setJobGroup("groups", "fit")
    models = group_logistic.fit_groups(rows, "league_id", "abc", (0.05,)).withColumnRenamed("grp", "league_id").select("league_id", "weights", "intercepts").collect()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("groups")) <= 3  # all groups at once
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    names = ("p0", "p1", "p2")
    table = spark.createDataFrame(models, "league_id long, weights array<array<double>>, intercepts array<double>")
    got = {r[0]: r[1:] for r in group_logistic.group_probabilities(rows, table, "league_id", "abc", names).select("match_id", *names).collect()}
    assert len(got) == 600
    for group in range(3):
        one = rows.where(F.col("league_id") == group)
        ready = ml.assemble(ml.standardise(one, ml.scaler_stats(one, "abc")), "abc")
        want = ml.probabilities(ml.classifier("logistic", reg=0.05).fit(ready).transform(ready)).select("match_id", "p").collect()
        assert all(np.allclose(got[r[0]], r[1], atol=1e-4) for r in want)
