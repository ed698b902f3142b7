"""Elo, snapshot and league-table jobs against reference SQL on the sf0.01 and odd tables."""

import pytest
from pyspark.sql import functions as F

from matchframe.plans import ratings, table
from tests.compare import assert_same

CASES = [
    (ratings.elo_ratings_report, ratings.ELO_RATINGS_SQL),
    (ratings.latest_elo, ratings.LATEST_ELO_SQL),
    (ratings.elo_leaderboard, ratings.ELO_LEADERBOARD_SQL),
    (ratings.elo_distribution, ratings.ELO_DISTRIBUTION_SQL),
    (ratings.team_snapshot, ratings.TEAM_SNAPSHOT_SQL),
    (table.standings_as_of, table.STANDINGS_AS_OF_SQL),
    (table.table_context, table.TABLE_CONTEXT_SQL),
    (table.team_strength, table.TEAM_STRENGTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, duck, job, sql):
    assert assert_same(job(spark, root), duck, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_on_odd_rows(spark, odd_root, odd_duck, job, sql):
    assert_same(job(spark, odd_root), odd_duck, sql)


def test_league_mean_elo_stays_at_start(spark, root):
    """Every update moves equal points between the sides, so a league's mean rating is 1500."""
    from pyspark.sql import functions as F
    rated = ratings.rated_matches(spark, root)
    rows = ratings._elo_team_rows(rated)
    final = rows.groupBy("league_id", "team_id").agg(F.max_by("after", F.struct("kickoff", "match_id")).alias("r"))
    for row in final.groupBy("league_id").agg(F.avg("r").alias("m")).collect():
        assert abs(row["m"] - 1500.0) < 1e-6


def test_split_fold_equals_single_pass(spark, root, odd_root):
    """Folding by season phase and schedule component gives the same ratings as one pass per league."""
    from matchframe.operators.elo import elo_ratings
    from matchframe.sources.fixture_feed import played_matches
    from matchframe.sources.tables import read_table
    for folder in (root, odd_root):
        played = played_matches(read_table(spark, folder, "fixture_feed"))
        cols = ["match_id", "home_elo_before", "away_elo_before", "home_elo_after", "away_elo_after"]
        one = elo_ratings(played).select(*[F.round(c, 9).alias(c) if c != "match_id" else c for c in cols])
        split = elo_ratings(played, split_above=0).select(*[F.round(c, 9).alias(c) if c != "match_id" else c
                                                            for c in cols])
        assert one.count() == split.count() > 0
        assert one.exceptAll(split).count() == 0


def test_elo_components_partition_the_schedule(spark, root):
    comps = ratings.elo_components(spark, root)
    from matchframe.sources.fixture_feed import played_matches
    from matchframe.sources.tables import read_table
    assert comps.agg(F.sum("matches")).first()[0] == played_matches(read_table(spark, root, "fixture_feed")).count()
    assert comps.filter(F.col("league_id") == 7).count() > comps.select("phase").distinct().count()
