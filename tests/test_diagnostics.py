"""Feature diagnostics against reference SQL on the sf0.01 and odd tables."""

import pytest

from matchframe.plans import diagnostics as d
from tests.compare import assert_same

CASES = [
    (d.feature_correlations, d.FEATURE_CORRELATIONS_SQL),
    (d.feature_profile, d.FEATURE_PROFILE_SQL),
    (d.split_drift, d.SPLIT_DRIFT_SQL),
    (d.naive_baselines, d.NAIVE_BASELINES_SQL),
    (d.class_histograms, d.CLASS_HISTOGRAMS_SQL),
    (d.sparse_row_filter, d.SPARSE_ROW_FILTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, duck, job, sql):
    assert assert_same(job(spark, root), duck, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_on_odd_rows(spark, odd_root, odd_duck, job, sql):
    assert_same(job(spark, odd_root), odd_duck, sql)


def test_ordered_index_is_exact_and_gap_free(spark):
    from matchframe.operators.indexing import with_ordered_index
    df = spark.range(0, 5000).selectExpr("id", "(id * 7919) % 5000 AS k").repartition(7)
    rows = with_ordered_index(df, ["k"], start=10, name="i").collect()
    assert sorted(r["i"] for r in rows) == list(range(10, 5010))
    assert all(r["i"] == r["k"] + 10 for r in rows)
