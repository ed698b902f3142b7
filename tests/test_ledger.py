"""Ledger jobs against reference SQL on the sf0.01 and odd tables, plus ledger laws."""

import pytest
from pyspark.sql import functions as F

from matchframe.plans import ledger
from matchframe.sources.tables import read_table
from tests.compare import assert_same

CASES = [
    (ledger.scoreline_prediction, ledger.SCORELINE_PREDICTION_SQL),
    (ledger.settle_predictions, ledger.SETTLE_PREDICTIONS_SQL),
    (ledger.prediction_benchmarks, ledger.PREDICTION_BENCHMARKS_SQL),
    (ledger.classification_report, ledger.CLASSIFICATION_REPORT_SQL),
    (ledger.confusion_matrix, ledger.CONFUSION_MATRIX_SQL),
    (ledger.regression_metrics, ledger.REGRESSION_METRICS_SQL),
    (ledger.scoreline_metrics, ledger.SCORELINE_METRICS_SQL),
    (ledger.accuracy_by_league, ledger.ACCURACY_BY_LEAGUE_SQL),
    (ledger.model_leaderboard, ledger.MODEL_LEADERBOARD_SQL),
    (ledger.model_performance, ledger.MODEL_PERFORMANCE_SQL),
    (ledger.prediction_history, ledger.PREDICTION_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, duck, job, sql):
    assert assert_same(job(spark, root), duck, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_on_odd_rows(spark, odd_root, odd_duck, job, sql):
    assert_same(job(spark, odd_root), odd_duck, sql)


def test_record_predictions_appends_under_new_ids(spark, root):
    led = read_table(spark, root, "predictions")
    out = ledger.record_predictions(spark, root)
    batch = led.filter(F.col("match_id").isNull()).count()
    assert out.count() == led.count() + batch
    top = led.agg(F.max("prediction_id")).first()[0]
    new = out.filter(F.col("prediction_id") > top)
    assert new.count() == batch and new.select("prediction_id").distinct().count() == batch
    kept = out.filter(F.col("prediction_id") <= top).select(*ledger.LEDGER_COLUMNS)
    assert kept.exceptAll(led.select(*ledger.LEDGER_COLUMNS)).count() == 0


def test_empty_batch_changes_nothing(spark, root):
    """An empty batch (made from the ledger's own schema) leaves the ledger as it is."""
    led = read_table(spark, root, "predictions")
    out = ledger.append_predictions(led, led.limit(0).drop("prediction_id"))
    assert out.count() == led.count()


def test_settling_twice_changes_nothing(spark, root):
    from matchframe.operators.ledger import settle
    once = ledger.settled_ledger(spark, root)
    cols = [c for c in read_table(spark, root, "predictions").columns]
    twice = settle(once.select(*cols), ledger.results_with_names(spark, root))
    a = once.select("prediction_id", "actual_home_goals", "actual_away_goals", "correct_outcome", "goal_error")
    b = twice.select("prediction_id", "actual_home_goals", "actual_away_goals", "correct_outcome", "goal_error")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_confusion_cells_sum_to_settled_rows(spark, root):
    cm = ledger.confusion_matrix(spark, root).collect()
    settled = ledger.settled_ledger(spark, root).filter("is_settled").count()
    assert sum(r["pred_a"] + r["pred_d"] + r["pred_h"] for r in cm) == settled and len(cm) == 3


AS_OF = "2025-02-01 00:00:00"


def test_matchup_insight_on_replayed_feed(spark, root):
    """Replaying the feed at an earlier instant leaves pre-kick-off rounds unplayed."""
    import duckdb
    from matchframe.sources.tables import TABLES, table_path
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name}_all AS SELECT * FROM read_parquet('{table_path(root, name)}')")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_all")
    con.execute(f"CREATE OR REPLACE VIEW fixture_feed AS SELECT * FROM fixture_feed_all WHERE fetched_at <= TIMESTAMP '{AS_OF}'")
    assert assert_same(ledger.matchup_insight(spark, root, as_of=AS_OF), con, ledger.MATCHUP_INSIGHT_SQL) > 0


def test_matchup_insight_on_whole_feed_agrees(spark, root, duck):
    assert_same(ledger.matchup_insight(spark, root), duck, ledger.MATCHUP_INSIGHT_SQL)
