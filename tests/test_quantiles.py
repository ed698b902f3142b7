"""Distributed exact quantiles against numpy on made-up skewed groups."""

import numpy as np

from matchframe.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = [("big", float(v)) for v in rng.normal(1500, 40, 5000)]      # one group holds most rows
    rows += [("small", float(v)) for v in rng.integers(0, 5, 37)]       # many ties
    rows += [("one", 3.5), ("nulls", None), ("nulls", 2.0), ("nulls", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.25, 0.5, 0.75]
    got = {r["g"]: [r["q0"], r["q1"], r["q2"]] for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in ("big", "small", "one", "nulls"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        want = np.quantile(vals, probs, method="linear")
        assert np.allclose(got[g], want, rtol=0, atol=1e-9), (g, got[g], want)
