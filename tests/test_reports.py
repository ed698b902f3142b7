"""Match-store reports against reference SQL on the sf0.01 and odd tables."""

import pytest

from matchframe.plans import reports
from tests.compare import assert_same

CASES = [
    (reports.table_counts, reports.TABLE_COUNTS_SQL),
    (reports.matches_by_league, reports.MATCHES_BY_LEAGUE_SQL),
    (reports.matches_by_season, reports.MATCHES_BY_SEASON_SQL),
    (reports.outcome_share, reports.OUTCOME_SHARE_SQL),
    (reports.dataset_overview, reports.DATASET_OVERVIEW_SQL),
    (reports.goal_histograms, reports.GOAL_HISTOGRAMS_SQL),
    (reports.home_advantage, reports.HOME_ADVANTAGE_SQL),
    (reports.outcome_crosstab, reports.OUTCOME_CROSSTAB_SQL),
    (reports.monthly_matches, reports.MONTHLY_MATCHES_SQL),
    (reports.match_targets, reports.MATCH_TARGETS_SQL),
    (reports.target_distributions, reports.TARGET_DISTRIBUTIONS_SQL),
    (reports.team_leagues, reports.TEAM_LEAGUES_SQL),
    (reports.team_matches, reports.TEAM_MATCHES_SQL),
    (reports.latest_matches, reports.LATEST_MATCHES_SQL),
    (reports.most_active_teams, reports.MOST_ACTIVE_TEAMS_SQL),
    (reports.top_win_rates, reports.TOP_WIN_RATES_SQL),
    (reports.lineup_coverage, reports.LINEUP_COVERAGE_SQL),
    (reports.matches_missing_lineups, reports.MATCHES_MISSING_LINEUPS_SQL),
    (reports.matches_missing_weather, reports.MATCHES_MISSING_WEATHER_SQL),
    (reports.named_matches, reports.NAMED_MATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, duck, job, sql):
    assert assert_same(job(spark, root), duck, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_on_odd_rows(spark, odd_root, odd_duck, job, sql):
    assert_same(job(spark, odd_root), odd_duck, sql)


def test_seasons_are_picked_per_league(spark, root, duck):
    from tests.compare import assert_same
    latest = reports.latest_season_matches(spark, root)
    assert assert_same(latest, duck, reports.LATEST_SEASON_MATCHES_SQL) > 0
    league, season = latest.select("league_id", "season").first()
    one = reports.season_matches(spark, root, league, season).collect()
    assert one == [r for r in latest.collect() if r["league_id"] == league] == sorted(one, key=lambda r: (r["fixture_date"], r["match_id"]))


def test_leagues_stack_by_column_name(spark):
    """Made-up leagues with different columns."""
    frames = {"A": spark.createDataFrame([("2024-01-02", 1)], "match_date string, shots int"), "B": spark.createDataFrame([(7, "2024-01-01")], "fouls int, match_date string")}
    rows = reports.union_leagues(frames).select("match_date", "league", "shots", "fouls").collect()
    assert [tuple(r) for r in rows] == [("2024-01-01", "B", None, 7), ("2024-01-02", "A", 1, None)]
