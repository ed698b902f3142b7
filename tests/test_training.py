"""Training, saved runs, walking forward and projected tables.  Small matches, teams and chances are made up for the tests."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.operators import ml
from matchframe.plans import models, projection, scoring
from matchframe.plans.model_runs import ModelRuns, runs_for
from matchframe.plans.prematch import FEATURES

AS_OF = "2025-02-01 00:00:00"


@pytest.fixture(scope="module")
def small_frame(spark):
    """400 matches over a year whose outcome follows from one feature."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, len(FEATURES))).round(3)
    rows = [(i, int(i % 3), "HDA"[int(v > -0.4) + int(v > 0.4)], int(v < 0), int(v > 0), *map(float, r)) for i, (r, v) in enumerate(zip(x, x[:, 0]))]
    df = spark.createDataFrame(rows, "match_id long, league_id long, outcome string, home_goals int, away_goals int, " + ", ".join(f"{f} double" for f in FEATURES))
    return df.withColumn("kickoff", F.expr("timestamp'2024-01-01 12:00:00' + make_interval(0, 0, 0, cast(match_id as int))")).cache()


@pytest.fixture()
def landed(monkeypatch, small_frame):
    """The training jobs see the small frame instead of a parsed feed."""
    frames = {"rows": small_frame}
    monkeypatch.setattr(models, "load_prematch", lambda spark, root, as_of=None: frames["rows"])
    return frames


def test_forests_do_not_depend_on_shuffle_settings(spark, landed, small_frame):
    found = []
    for parts in (3, 7):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        landed["rows"] = small_frame.repartition(parts)
        t = models.fit_goal_forest(models.split_frame(spark, "x"), trees=10, depth=6)
        rows = models.apply_goal_models(t, t.predictions.where("part = 'test'")).select("match_id", "pred_home", "pred_away", "pred_total")
        found.append(sorted(map(tuple, rows.collect())))
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert len(found[0]) == 80 and found[0] == found[1]


def test_walking_forward_uses_earlier_months_only(spark, landed, small_frame):
    def run():
        return {r["match_id"]: r for r in models.walk_forward_backtest(spark, "x", trees=10, depth=5).collect()}

    first = run()
    months = small_frame.select("match_id", F.trunc("kickoff", "month").alias("m")).collect()
    by_id = {r["match_id"]: r["m"] for r in months}
    for i, r in first.items():
        assert r["month"] == by_id[i] and r["train_rows"] == sum(m < by_id[i] for m in by_id.values()) >= 50
        chances = [r["prob_home"], r["prob_draw"], r["prob_away"]]
        assert abs(sum(chances) - 1) < 1e-9 and r["predicted"] == "HDA"[chances.index(max(chances))]
    assert len(first) == sum(sum(m < x for m in by_id.values()) >= 50 for x in by_id.values())
    landed["rows"] = small_frame.withColumn("outcome", F.when(F.col("match_id") == 300, "A").otherwise(F.col("outcome")))
    late = by_id[300]
    changed = run()
    assert all(changed[i][5:] == r[5:] for i, r in first.items() if r["month"] <= late)
    report = models.backtest_accuracy(spark.createDataFrame(list(first.values()))).where("month is null").first()
    assert report["matches"] == len(first) and report["accuracy"] > 0.6


def test_compared_models_are_saved_logged_and_ranked(spark, landed, scratch_dir, monkeypatch, root):
    monkeypatch.setattr(models, "runs_for", lambda spark, root: ModelRuns(spark, scratch_dir))
    monkeypatch.setitem(models.OUTCOME_PRESETS, "boosted", {"rounds": 3, "depth": 3, "step": 0.3})
    monkeypatch.setitem(models.OUTCOME_PRESETS, "random_forest", {"trees": 10, "depth": 5, "leaf": 2})
    rows = models.compare_outcome_models(spark, root).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3] and [r["best"] for r in rows] == [True, False, False]
    assert all(r["train_samples"] + r["test_samples"] == r["total_samples"] == 400 for r in rows)
    runs = ModelRuns(spark, scratch_dir)
    assert runs.log().count() == 3 and runs.best([r["model_name"] for r in rows])["model_name"] == rows[0]["model_name"]
    # loaded models predict as the fitted ones did
    frame, _ = models.league_frame(spark, root)
    for run in runs.as_of().collect():
        t = runs.load(run)
        scored = models.outcome_probabilities(t.models, t.ready(frame.where("part = 'test'")))
        assert abs(scored.agg(F.avg((F.col("predicted") == F.col("outcome")).cast("double"))).first()[0] - run["metrics"]["accuracy"]) < 1e-12
    assert runs.as_of("2024-02-01").count() == 0


def test_grid_search_grows_one_forest_per_fold_and_leaf_size(spark, landed, scratch_dir, monkeypatch):
    monkeypatch.setattr(models, "runs_for", lambda spark, root: ModelRuns(spark, scratch_dir))
    monkeypatch.setattr(models, "GRID", {"trees": (4, 8), "depth": (2, 5), "leaf": (1, 3)})
    grown, fit = [], models.Forest.fit
    monkeypatch.setattr(models.Forest, "fit", lambda self, train: (grown.append((self.trees, self.depth, self.leaf)), fit(self, train))[1])
    rows = models.grid_search(spark, "x", folds=2).collect()
    assert grown[:-1] == [(8, 5, 1)] * 2 + [(8, 5, 3)] * 2
    chosen = [r for r in rows if r["chosen"]]
    assert len(rows) == len({r[:3] for r in rows}) == 8 and len(chosen) == 1 and grown[-1] == chosen[0][:3]
    assert chosen[0]["mean_accuracy"] == max(r["mean_accuracy"] for r in rows) > 0.6


def test_outcome_metrics_equal_plain_counts(spark):
    pairs = [("H", "H")] * 5 + [("H", "D")] * 2 + [("D", "H")] * 3 + [("A", "A")] * 4 + [("A", "H")]
    got = models.outcome_metrics(spark.createDataFrame(pairs, "actual string, predicted string"))
    assert got["accuracy"] == 9 / 15 and got["draw_f1"] == 0 and abs(got["away_win_f1"] - 2 * 0.8 / 1.8) < 1e-12
    assert abs(got["f1_score_macro"] - (got["home_win_f1"] + got["away_win_f1"]) / 3) < 1e-12


def test_scoring_loads_saved_models_and_ignores_later_results(spark, root, monkeypatch):
    members = {"forest": lambda label, pred: ml.forest_regressor(label, 5, 4, 5, prediction=pred),
               "boosted": lambda label, pred: ml.boosted_regressor(label, 2, 3, prediction=pred)}
    models.save_ensemble(spark, root, AS_OF, members)
    models.save_league_models(spark, root, AS_OF)
    cutoffs = {r["cutoff"].isoformat() for r in runs_for(spark, root).log().collect()}
    assert max(cutoffs) < AS_OF

    def no_fit(*args, **kwargs):
        raise AssertionError("scoring must not train")

    for job in ("save_ensemble", "save_league_models", "fit_outcome"):
        monkeypatch.setattr(models, job, no_fit)
    for job in (scoring.predict_fixtures, scoring.outcome_prediction, scoring.explain_predictions):
        first, again = (sorted(map(tuple, job(spark, root, as_of=AS_OF).collect())) for _ in range(2))
        assert first and first == again
    best = scoring.explain_predictions(spark, root, as_of=AS_OF).groupBy("match_id").agg(F.count("rank").alias("n")).where("n <> 10")
    assert best.count() == 0


def plain_chances(points, games):
    """Title chances by adding up every ending of the season."""
    won = dict.fromkeys(points, 0.0)
    for ending in itertools.product(range(3), repeat=len(games)):
        total, chance = dict(points), 1.0
        for k, (home, away, *p) in zip(ending, games):
            chance *= p[k]
            total[home] += (3, 1, 0)[k]
            total[away] += (0, 1, 3)[k]
        top = [t for t, n in total.items() if n == max(total.values())]
        for t in top:
            won[t] += chance / len(top)
    return won


def test_title_chances_equal_full_enumeration(spark):
    results = [(1, 2, 2, 0), (3, 4, 1, 1), (2, 3, 0, 1), (4, 1, 0, 2), (5, 1, 0, 3), (2, 5, 3, 0)]
    games = [(1, 3, 0.5, 0.3, 0.2), (2, 4, 0.4, 0.3, 0.3), (3, 2, 0.2, 0.3, 0.5), (3, 5, None, None, None)]
    played = spark.createDataFrame([(9, 2024, *r) for r in results] + [(9, 2023, 4, 5, 9, 0)],
                                   "league_id long, season int, home_team_id long, away_team_id long, home_goals int, away_goals int")
    unplayed = spark.createDataFrame([(9, 2024, *g) for g in games], "league_id long, season int, home_team_id long, away_team_id long, "
                                     "prob_home double, prob_draw double, prob_away double")
    rows = {r["team_id"]: r for r in projection.project_table(played, unplayed).collect()}
    points = {1: 9, 2: 3, 3: 4, 4: 1, 5: 0}
    assert {t: r["points"] for t, r in rows.items()} == points and rows[3]["remaining"] == 3 and rows[4]["played"] == 2
    want = plain_chances(points, [(h, a, *(p if p[0] is not None else (1 / 3,) * 3)) for h, a, *p in games])
    assert all(abs(rows[t]["title_chance"] - want[t]) < 0.02 for t in points) and abs(sum(r["title_chance"] for r in rows.values()) - 1) < 1e-6
    assert rows[4]["title_chance"] == rows[5]["title_chance"] == 0
    assert abs(rows[1]["expected_points"] - (9 + 3 * 0.5 + 0.3)) < 1e-9


def test_training_rows_are_dealt_to_several_tasks_by_their_number_alone(spark):
    for size, parts in ((2_000, 1), (60_000, 3)):
        rows = ml.laid_out(spark.range(size).withColumnRenamed("id", "match_id"))
        assert (rows.rdd.getNumPartitions(), rows.count()) == (parts, size)
        rows.unpersist()
