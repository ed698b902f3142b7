"""Feature tables: column counts, gates, no-leak law and agreement with the single-purpose jobs."""

import pytest
from pyspark.sql import functions as F

from matchframe.plans import features, form
from matchframe.sources.fixture_feed import played_matches
from matchframe.sources.tables import read_table

TABLES = {
    features.features_basic: 13, features.features_advanced: 52, features.features_form: 32,
    features.features_goals: 32, features.features_odds: 17, features.features_production: 27,
    features.features_rich: 44, features.features_compact: 10,
}
ID_COLS = {"league_code", "match_date", "home_team", "away_team", "match_id", "league_id", "home_team_id",
           "away_team_id", "result", "outcome", "home_goals", "away_goals", "total_goals", "over_2_5"}


@pytest.mark.parametrize("job,n", list(TABLES.items()), ids=[j.__name__ for j in TABLES])
def test_feature_count_and_rows(spark, root, job, n):
    df = job(spark, root)
    feats = [c for c in df.columns if c not in ID_COLS]
    assert len(feats) == n, feats
    assert df.count() > 0


def test_goal_and_odds_columns_by_hand(spark):
    """Three made-up matches of teams 1 and 2; the third sees one earlier home match of 1 and none away of 2."""
    rows = [(1, 1, 3, 4, 1), (2, 2, 3, 0, 2), (3, 1, 2, 1, 1)]
    played = spark.createDataFrame(rows, "match_id long, home_team_id long, away_team_id long, home_goals int, away_goals int")
    played = played.withColumn("kickoff", F.expr("timestamp'2024-01-01 15:00:00' + make_interval(0, 0, 0, cast(match_id as int))"))
    played = played.withColumn("match_date", F.to_date("kickoff")).withColumn("league_id", F.lit(7)).withColumn("season", F.lit(2024))
    row = features.goal_features(features.wide_history(played)).where("match_id = 3").first()
    assert (row["home_venue_avg_scored"], row["home_venue_avg_conceded"], row["away_venue_avg_scored"]) == (4.0, 1.0, 0.0)
    assert row["scoring_trend"] == 0.1
    prices = spark.createDataFrame([(2.0, 3.0, 4.0), (None, None, None)], "home_odds double, draw_odds double, away_odds double")
    prices = prices.withColumns({f"{s}_prob_norm": F.lit(0.3) for s in ("home", "draw", "away")})
    got = [(r["combined_attacking"], r["odds_diff"], r["home_prob_norm"]) for r in features.odds_block(prices).collect()]
    assert got == [(0.75, -2.0, 0.3), (0.0, 0.0, 0.0)]


def test_form_features_agree_with_form_totals(spark, root):
    a = features.features_form(spark, root).select("match_id", "home_points", "away_goals_conceded", "h2h_draws")
    b = form.form_totals(spark, root).select("match_id", "home_points", "away_goals_conceded")
    h = form.head_to_head_report(spark, root).select("match_id", "h2h_draws")
    assert a.exceptAll(b.join(h, "match_id")).count() == 0


def test_changing_a_score_leaves_earlier_rows(spark, root):
    """Pre-match features of a match never depend on its own result or any later one."""
    played = played_matches(read_table(spark, root, "fixture_feed"))
    last = played.agg(F.max(F.struct("kickoff", "match_id")).alias("m")).first()["m"]
    changed = played.withColumn("home_goals", F.when(F.col("match_id") == last["match_id"], F.col("home_goals") + 5)
                                .otherwise(F.col("home_goals")))
    cols = ["match_id", "home_avg_scored", "away_avg_conceded", "home_win_streak", "h2h_home_goals_avg",
            "home_pool_form_points"]
    a = features.wide_history(played).select(*cols)
    b = features.wide_history(changed).select(*cols)
    assert a.exceptAll(b).count() == 0
