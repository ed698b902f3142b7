"""League-table jobs: standings on every match date, table context and team strength."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators import standings
from matchframe.operators.indexing import shared
from matchframe.plans.feed_sql import with_fixture_ctes
from matchframe.sources.fixture_feed import played_matches
from matchframe.sources.tables import read_table


def _played(spark, root):
    return shared(played_matches(read_table(spark, root, "fixture_feed")))


def standings_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The table of each league on each of its match dates, from matches on earlier dates."""
    return standings.standings_as_of(_played(spark, root)).drop("teams_in_table")


def table_context(spark: SparkSession, root: str) -> DataFrame:
    """Each side's table standing going into each match, with gaps and top/bottom-six flags."""
    return standings.table_context(_played(spark, root))


def team_strength(spark: SparkSession, root: str) -> DataFrame:
    """Attack and defence strength against the league's scoring so far, with expected goals."""
    return standings.team_strength(_played(spark, root))


# --- Reference SQL (DuckDB): brute-force tables per (league, date) ---------------------------

_TABLE = """,
dates AS (SELECT DISTINCT league_id, match_date AS as_of FROM played),
tbl AS (
  SELECT d.league_id, d.as_of, t.team_id, count(*) AS played,
         count(*) FILTER (WHERE t.gf > t.ga) AS wins, count(*) FILTER (WHERE t.gf = t.ga) AS draws,
         count(*) FILTER (WHERE t.gf < t.ga) AS losses, sum(t.gf) AS goals_for, sum(t.ga) AS goals_against,
         sum(t.pts) AS points
  FROM dates d JOIN team_pts t ON t.league_id = d.league_id AND t.match_date < d.as_of
  GROUP BY d.league_id, d.as_of, t.team_id
),
ranked AS (
  SELECT *, goals_for - goals_against AS goal_diff,
         row_number() OVER (PARTITION BY league_id, as_of
                            ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team_id) AS position,
         count(*) OVER (PARTITION BY league_id, as_of) AS n
  FROM tbl
)"""

STANDINGS_AS_OF_SQL = with_fixture_ctes(_TABLE + """
SELECT league_id, as_of, team_id, CAST(played AS INTEGER) AS played, CAST(wins AS INTEGER) AS wins,
  CAST(draws AS INTEGER) AS draws, CAST(losses AS INTEGER) AS losses, CAST(goals_for AS INTEGER) AS goals_for,
  CAST(goals_against AS INTEGER) AS goals_against, CAST(goal_diff AS INTEGER) AS goal_diff,
  CAST(points AS INTEGER) AS points, points / played AS ppg, CAST(position AS INTEGER) AS position
FROM ranked""")

TABLE_CONTEXT_SQL = with_fixture_ctes(_TABLE + """
SELECT p.match_id, CAST(h.position AS INTEGER) AS home_position, CAST(a.position AS INTEGER) AS away_position,
  CAST(h.points AS INTEGER) AS home_points, CAST(a.points AS INTEGER) AS away_points,
  h.points / h.played AS home_ppg, a.points / a.played AS away_ppg,
  CAST(h.goal_diff AS INTEGER) AS home_gd, CAST(a.goal_diff AS INTEGER) AS away_gd,
  CAST(a.position - h.position AS INTEGER) AS position_diff, CAST(h.goal_diff - a.goal_diff AS INTEGER) AS gd_diff,
  CASE WHEN h.position <= 6 THEN 1 ELSE 0 END AS home_top_6, CASE WHEN a.position <= 6 THEN 1 ELSE 0 END AS away_top_6,
  CASE WHEN h.position >= h.n - 5 THEN 1 ELSE 0 END AS home_bottom_6,
  CASE WHEN a.position >= a.n - 5 THEN 1 ELSE 0 END AS away_bottom_6,
  abs(h.points / h.played - a.points / a.played) AS quality_gap
FROM played p
JOIN ranked h ON h.league_id = p.league_id AND h.as_of = p.match_date AND h.team_id = p.home_team_id
JOIN ranked a ON a.league_id = p.league_id AND a.as_of = p.match_date AND a.team_id = p.away_team_id""")

TEAM_STRENGTH_SQL = with_fixture_ctes(""",
side AS (
  SELECT p.match_id, p.league_id, p.match_date, t.team_id, t.is_home, count(e.match_id) AS n,
         sum(e.gf) AS gf, sum(e.ga) AS ga
  FROM played p JOIN team_pts t ON t.match_id = p.match_id
  LEFT JOIN team_pts e ON e.team_id = t.team_id AND e.league_id = p.league_id AND e.match_date < p.match_date
  GROUP BY p.match_id, p.league_id, p.match_date, t.team_id, t.is_home
),
mu AS (
  SELECT p.match_id, avg(q.home_goals + q.away_goals) AS mu
  FROM played p JOIN played q ON q.league_id = p.league_id AND q.match_date < p.match_date
  GROUP BY p.match_id
)
SELECT h.match_id,
  CASE WHEN m.mu <> 0 THEN h.gf / h.n / m.mu END AS home_attack_strength,
  CASE WHEN m.mu <> 0 AND h.ga <> 0 THEN m.mu / (h.ga / h.n) END AS home_defense_strength,
  CASE WHEN m.mu <> 0 THEN a.gf / a.n / m.mu END AS away_attack_strength,
  CASE WHEN m.mu <> 0 AND a.ga <> 0 THEN m.mu / (a.ga / a.n) END AS away_defense_strength,
  h.gf / h.n + a.gf / a.n AS expected_goals,
  (h.gf / h.n) / greatest(a.ga / a.n, 0.5) AS home_attack_vs_away_defense
FROM side h JOIN side a ON a.match_id = h.match_id AND NOT a.is_home
LEFT JOIN mu m ON m.match_id = h.match_id
WHERE h.is_home AND h.n >= 1 AND a.n >= 1""")


def current_standings(spark: SparkSession, root: str) -> DataFrame:
    """Each league's table over all played matches (the batch form of the live standings stream)."""
    from matchframe.sources.fixture_feed import stored_matches
    from matchframe.streaming.live_standings import league_tables
    return league_tables(stored_matches(read_table(spark, root, "fixture_feed")))
