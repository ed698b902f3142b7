"""Fixture features equal the training definitions; scoring laws on a replayed feed."""

from pyspark.sql import functions as F

from matchframe.plans import scoring
from matchframe.plans.prematch import FEATURES, prematch_frame
from matchframe.sources.fixture_feed import feed_as_of, played_matches, unplayed_fixtures
from matchframe.sources.tables import read_table

AS_OF = "2025-02-01 00:00:00"


def test_fixture_features_equal_training_features(spark, root):
    """A fixture's features as of a replay instant equal its training row once it is played,
    for fixtures that are their teams' first unplayed match."""
    feed = read_table(spark, root, "fixture_feed")
    then = feed_as_of(feed, AS_OF)
    fx = scoring.fixture_features(then)
    unplayed = unplayed_fixtures(then).select("match_id", "kickoff", "home_team_id", "away_team_id")
    sides = unplayed.select("match_id", "kickoff", F.explode(F.array("home_team_id", "away_team_id")).alias("t"))
    first = sides.groupBy("t").agg(F.min_by("match_id", F.struct("kickoff", "match_id")).alias("first_id"))
    ok = (sides.join(first, "t").withColumn("is_first", F.col("match_id") == F.col("first_id"))
          .groupBy("match_id").agg(F.min(F.col("is_first").cast("int")).alias("f")).filter("f = 1").select("match_id"))
    later = played_matches(feed).join(unplayed.select("match_id"), "match_id").join(ok, "match_id")
    base = played_matches(then).join(unplayed.select("match_id"), "match_id", "left_anti")
    train_rows = prematch_frame(base.unionByName(later.select(*base.columns))).join(later.select("match_id"), "match_id")
    got = fx.join(ok, "match_id").select("match_id", *FEATURES)
    want = train_rows.select("match_id", *FEATURES)
    common = got.join(want.select("match_id"), "match_id")
    assert common.count() > 0
    r = lambda c: F.round(F.col(c), 6).alias(c)
    a = common.select("match_id", *[r(c) for c in FEATURES])
    b = want.join(common.select("match_id"), "match_id").select("match_id", *[r(c) for c in FEATURES])
    assert a.exceptAll(b).count() == 0


def test_outcome_and_market_laws(spark, root):
    out = scoring.outcome_prediction(spark, root, as_of=AS_OF).collect()
    assert out
    for r in out:
        assert abs(r["prob_home"] + r["prob_draw"] + r["prob_away"] - 1) < 1e-9
        assert r["confidence"] == max(r["prob_home"], r["prob_draw"], r["prob_away"])
    mk = scoring.market_prediction(spark, root, as_of=AS_OF).collect()
    assert mk
    for r in mk:
        assert 0 <= r["yes_pct"] <= 100 and 50 <= r["confidence"] <= 100
        assert r["label"] == (1 if r["yes_pct"] >= 50 else 0)


def test_no_unplayed_fixtures_gives_empty_results(spark, root):
    assert scoring.outcome_prediction(spark, root).count() == 0
    assert scoring.predict_fixtures(spark, root).count() == 0
