"""Reports over the match store built from the fixture feed.

Stored matches are the fixtures that were ever FT, each with its latest
finished state.  Every report is a handful of partial-plus-final aggregates;
per-group top-k uses ranking windows that Spark limits before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.football import goal_range, outcome_letter
from matchframe.plans.feed_sql import with_fixture_ctes
from matchframe.sources.feeds import PLAYER_BODY_SCHEMA, lineup_entries
from matchframe.sources.fixture_feed import fixture_objects, stored_matches
from matchframe.sources.tables import read_table

STORE_FIELDS = ("kickoff", "fixture_date", "match_date", "league_id", "season", "home_team_id",
                "away_team_id", "home_goals", "away_goals")


def _stored(spark, root) -> DataFrame:
    return stored_matches(read_table(spark, root, "fixture_feed"), STORE_FIELDS)


def _played(spark, root) -> DataFrame:
    return _stored(spark, root).filter(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headline row counts: matches, finished matches, players, teams, leagues, predictions."""
    matches = (fixture_objects(read_table(spark, root, "fixture_feed"))
               .filter(F.col("match_status") == "FT").agg(F.countDistinct("match_id").alias("v")))
    players = (read_table(spark, root, "player_feed")
               .select(F.explode(F.from_json("body", PLAYER_BODY_SCHEMA).getField("response")).alias("r"))
               .agg(F.countDistinct("r.player.id").alias("v")))
    teams = read_table(spark, root, "teams").agg(F.count(F.lit(1)).alias("v"))
    leagues = read_table(spark, root, "leagues").agg(F.count(F.lit(1)).alias("v"))
    preds = read_table(spark, root, "predictions").agg(F.count(F.lit(1)).alias("v"))
    parts = [("matches", matches), ("finished_matches", matches), ("players", players), ("teams", teams),
             ("leagues", leagues), ("predictions", preds)]
    out = None
    for name, df in parts:
        one = df.select(F.lit(name).alias("metric"), F.col("v").cast("bigint").alias("value"))
        out = one if out is None else out.unionByName(one)
    return out


def matches_by_league(spark: SparkSession, root: str) -> DataFrame:
    """Stored matches per known league, largest first."""
    counts = _stored(spark, root).groupBy("league_id").agg(F.count(F.lit(1)).alias("matches"))
    leagues = read_table(spark, root, "leagues").select("league_id", "league_name")
    return (counts.join(leagues, "league_id").select("league_id", "league_name", "matches")
            .orderBy(F.desc("matches"), F.asc("league_name")))


def matches_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Stored matches per season, newest first."""
    return (_stored(spark, root).groupBy("season").agg(F.count(F.lit(1)).alias("matches"))
            .orderBy(F.desc("season")))


def outcome_share(spark: SparkSession, root: str) -> DataFrame:
    """Count and percentage of home wins, draws and away wins (percentages rounded half up)."""
    counts = (_stored(spark, root).select(outcome_letter("home_goals", "away_goals").alias("outcome"))
              .filter(F.col("outcome").isNotNull()).groupBy("outcome").agg(F.count(F.lit(1)).alias("count")))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("outcome", "count", F.round(100.0 * F.col("count") / total, 2).alias("percentage"))


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Date range, span, size and distinct leagues, seasons and teams of the stored matches."""
    m = _stored(spark, root)
    teams = m.select(F.explode(F.array("home_team_id", "away_team_id")).alias("t")).agg(
        F.countDistinct("t").alias("teams"))
    base = m.agg(F.min("match_date").alias("first_date"), F.max("match_date").alias("last_date"),
                 F.count(F.lit(1)).alias("matches"), F.countDistinct("league_id").alias("leagues"),
                 F.countDistinct("season").alias("seasons"))
    return base.crossJoin(teams).select(
        "first_date", "last_date", F.datediff("last_date", "first_date").alias("span_days"), "matches",
        "leagues", "seasons", "teams")


HISTOGRAM_EDGES = {"home_goals": (0, 7), "away_goals": (0, 7), "total_goals": (0, 11), "goal_diff": (-6, 6)}


def goal_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Unit bins of home, away and total goals and goal difference; the last bin is closed."""
    m = _played(spark, root)
    values = F.array(
        F.struct(F.lit("home_goals").alias("series"), F.col("home_goals").alias("v")),
        F.struct(F.lit("away_goals").alias("series"), F.col("away_goals").alias("v")),
        F.struct(F.lit("total_goals").alias("series"), (F.col("home_goals") + F.col("away_goals")).alias("v")),
        F.struct(F.lit("goal_diff").alias("series"), (F.col("home_goals") - F.col("away_goals")).alias("v")),
    )
    spark_bins = [(s, b) for s, (lo, hi) in HISTOGRAM_EDGES.items() for b in range(lo, hi)]
    bins = spark.createDataFrame(spark_bins, "series string, bin_start int")
    bounds = F.create_map(*[x for s, (lo, hi) in HISTOGRAM_EDGES.items() for x in (F.lit(s), F.array(F.lit(lo), F.lit(hi)))])
    v = m.select(F.inline(values)).withColumn("b", bounds[F.col("series")])
    lo, hi = F.col("b")[0], F.col("b")[1]
    kept = v.filter((F.col("v") >= lo) & (F.col("v") <= hi))
    counts = kept.groupBy("series", F.least(F.col("v"), hi - 1).alias("bin_start")).agg(F.count(F.lit(1)).alias("count"))
    return (bins.join(F.broadcast(counts), ["series", "bin_start"], "left")
            .select("series", "bin_start", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def home_advantage(spark: SparkSession, root: str) -> DataFrame:
    """Outcome rates, the home edge in points, mean goals and high/low-scoring shares."""
    m = _played(spark, root)
    h, a = F.col("home_goals"), F.col("away_goals")
    tot = h + a

    def pct(cond):
        return 100.0 * F.avg(cond.cast("double"))

    return m.agg(
        F.count(F.lit(1)).alias("matches"), pct(h > a).alias("home_win_pct"), pct(h == a).alias("draw_pct"),
        pct(h < a).alias("away_win_pct"), F.avg(h.cast("double")).alias("avg_home_goals"),
        F.avg(a.cast("double")).alias("avg_away_goals"), F.avg(tot.cast("double")).alias("avg_total_goals"),
        F.avg((h - a).cast("double")).alias("avg_goal_diff"), pct(tot >= 3).alias("high_scoring_pct"),
        pct(tot <= 1).alias("low_scoring_pct"),
    ).select("matches", "home_win_pct", "draw_pct", "away_win_pct",
             (F.col("home_win_pct") - F.col("away_win_pct")).alias("home_advantage_pts"),
             "avg_home_goals", "avg_away_goals", "avg_total_goals", "avg_goal_diff",
             "high_scoring_pct", "low_scoring_pct")


def outcome_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Row-normalised outcome percentages by league name and by season."""
    m = _played(spark, root).withColumn("outcome", outcome_letter("home_goals", "away_goals"))
    leagues = read_table(spark, root, "leagues").select("league_id", "league_name")
    by_league = m.join(leagues, "league_id").select(F.lit("league").alias("dimension"),
                                                     F.col("league_name").alias("group"), "outcome")
    by_season = m.select(F.lit("season").alias("dimension"), F.col("season").cast("string").alias("group"), "outcome")
    both = by_league.unionByName(by_season)

    def pct(letter):
        return 100.0 * F.avg((F.col("outcome") == letter).cast("double"))

    return both.groupBy("dimension", "group").agg(
        F.count(F.lit(1)).alias("matches"), pct("A").alias("pct_a"), pct("D").alias("pct_d"), pct("H").alias("pct_h"))


def monthly_matches(spark: SparkSession, root: str) -> DataFrame:
    """Stored matches per calendar month, empty months included as zero."""
    m = _stored(spark, root).select(F.last_day("match_date").alias("month_end"))
    counts = m.groupBy("month_end").agg(F.count(F.lit(1)).alias("matches"))
    span = counts.agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    months = span.select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                              F.expr("INTERVAL 1 MONTH"))).alias("m")).select(
        F.last_day("m").alias("month_end"))
    return (months.join(counts, "month_end", "left")
            .select("month_end", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")))


def match_target_columns(m: DataFrame) -> DataFrame:
    tot = F.col("home_goals") + F.col("away_goals")
    return m.select(
        "match_id", tot.cast("int").alias("total_goals"), (F.col("home_goals") - F.col("away_goals")).cast("int").alias("goal_diff"),
        (tot > 1.5).cast("int").alias("over_1_5"), (tot > 2.5).cast("int").alias("over_2_5"),
        (tot > 3.5).cast("int").alias("over_3_5"),
        ((F.col("home_goals") > 0) & (F.col("away_goals") > 0)).cast("int").alias("btts"),
        (tot >= 3).cast("int").alias("high_scoring"), goal_range(tot).alias("goal_range"),
        outcome_letter("home_goals", "away_goals").alias("outcome"),
    )


def match_targets(spark: SparkSession, root: str) -> DataFrame:
    """Goal-based targets of every stored match."""
    return match_target_columns(_played(spark, root))


def target_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Counts and rates of each value of total goals, over 2.5, both-teams-score and goal range."""
    t = match_target_columns(_played(spark, root))
    vals = F.array(
        F.struct(F.lit("total_goals").alias("target"), F.col("total_goals").cast("string").alias("value")),
        F.struct(F.lit("over_2_5").alias("target"), F.col("over_2_5").cast("string").alias("value")),
        F.struct(F.lit("btts").alias("target"), F.col("btts").cast("string").alias("value")),
        F.struct(F.lit("goal_range").alias("target"), F.col("goal_range").alias("value")),
    )
    counts = t.select(F.inline(vals)).groupBy("target", "value").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("target"))
    return counts.select("target", "value", "count", (F.col("count") / total).alias("rate"))


def _team_side_rows(m: DataFrame) -> DataFrame:
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("was_home"),
                 F.col("away_team_id").alias("opponent_id"), F.col("home_goals").alias("goals_for"),
                 F.col("away_goals").alias("goals_against")),
        F.struct(F.col("away_team_id").alias("team_id"), F.lit(False).alias("was_home"),
                 F.col("home_team_id").alias("opponent_id"), F.col("away_goals").alias("goals_for"),
                 F.col("home_goals").alias("goals_against")),
    )
    return m.select("match_id", "fixture_date", "league_id", "season", F.inline(sides))


def team_leagues(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (team, league) pairs with stored matches, with counts and season range."""
    rows = _team_side_rows(_stored(spark, root))
    return rows.groupBy("team_id", "league_id").agg(
        F.count(F.lit(1)).alias("matches"), F.min("season").alias("first_season"), F.max("season").alias("last_season"))


def team_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every team's stored matches numbered newest first, with the opponent's name."""
    rows = _team_side_rows(_stored(spark, root))
    w = Window.partitionBy("team_id").orderBy(F.desc("fixture_date"), F.desc("match_id"))
    teams = read_table(spark, root, "teams").select(F.col("team_id").alias("opponent_id"),
                                                    F.col("team_name").alias("opponent_name"))
    return (rows.withColumn("rank", F.row_number().over(w)).join(teams, "opponent_id", "left")
            .select("team_id", F.col("rank").cast("int"), "match_id", "fixture_date", "was_home", "opponent_id",
                    "opponent_name", "goals_for", "goals_against"))


def latest_matches(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n most recent stored matches with team names (a top-k report)."""
    m = _stored(spark, root)
    top = m.orderBy(F.desc("fixture_date"), F.desc("match_id")).limit(n)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("fixture_date"), F.desc("match_id"))))
    teams = read_table(spark, root, "teams").select("team_id", "team_name")
    home = teams.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team"))
    away = teams.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team"))
    return (top.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
            .select(F.col("rank").cast("int"), "match_id", "fixture_date", "home_team", "away_team",
                    "home_goals", "away_goals"))


def most_active_teams(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n teams with the most stored matches; teams without any count zero."""
    rows = _team_side_rows(_stored(spark, root))
    counts = rows.groupBy("team_id").agg(F.countDistinct("match_id").alias("matches"))
    teams = read_table(spark, root, "teams").select("team_id", "team_name")
    all_teams = teams.join(counts, "team_id", "left").withColumn("matches", F.coalesce("matches", F.lit(0)).cast("bigint"))
    w = Window.orderBy(F.desc("matches"), F.asc("team_id"))
    top = all_teams.orderBy(F.desc("matches"), F.asc("team_id")).limit(n)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "team_id", "team_name", "matches")


def top_win_rates(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten best home and the ten best away win percentages."""
    rows = _team_side_rows(_played(spark, root)).withColumn(
        "venue", F.when(F.col("was_home"), "home").otherwise("away"))
    per = rows.groupBy("venue", "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum((F.col("goals_for") > F.col("goals_against")).cast("long")).alias("wins"))
    per = per.withColumn("win_pct", 100.0 * F.col("wins") / F.col("matches"))
    w = Window.partitionBy("venue").orderBy(F.desc("win_pct"), F.asc("team_id"))
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("venue", F.col("rank").cast("int"), "team_id", "matches", "wins", "win_pct"))


def lineup_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Finished matches, those with a stored lineup (a listed starter), and the share covered."""
    finished = (fixture_objects(read_table(spark, root, "fixture_feed")).filter(F.col("match_status") == "FT")
                .select("match_id").distinct())
    with_lineup = (lineup_entries(read_table(spark, root, "lineup_feed")).filter(F.col("is_starter"))
                   .select("match_id").distinct())
    joined = finished.join(with_lineup.withColumn("has", F.lit(1)), "match_id", "left")
    agg = joined.agg(F.count(F.lit(1)).alias("finished_matches"), F.count("has").alias("with_lineups"))
    return agg.select("finished_matches", "with_lineups",
                      F.coalesce(F.try_divide(100.0 * F.col("with_lineups"), F.col("finished_matches")),
                                 F.lit(0.0)).alias("coverage_pct"))


def matches_missing_lineups(spark: SparkSession, root: str, n: int = 80) -> DataFrame:
    """The n most recent finished matches with no lineup row yet (collection planning)."""
    m = _stored(spark, root)
    has = read_table(spark, root, "lineup_feed").select("match_id")
    missing = m.join(has, "match_id", "left_anti")
    top = missing.orderBy(F.desc("fixture_date"), F.desc("match_id")).limit(n)
    w = Window.orderBy(F.desc("fixture_date"), F.desc("match_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "match_id", "fixture_date", "league_id",
                      "home_team_id", "away_team_id")


def matches_missing_weather(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The n most recent finished matches whose home ground has coordinates and no weather yet."""
    m = _stored(spark, root)
    teams = (read_table(spark, root, "teams")
             .filter(F.col("stadium_lat").isNotNull() & F.col("stadium_lon").isNotNull()
                     & (F.col("stadium_lat") != 0) & (F.col("stadium_lon") != 0))
             .select(F.col("team_id").alias("home_team_id"), "stadium_lat", "stadium_lon"))
    has = read_table(spark, root, "weather_feed").select("match_id")
    eligible = m.join(teams, "home_team_id").join(has, "match_id", "left_anti")
    top = eligible.orderBy(F.desc("fixture_date"), F.desc("match_id")).limit(n)
    w = Window.orderBy(F.desc("fixture_date"), F.desc("match_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "match_id", "fixture_date", "home_team_id",
                      "stadium_lat", "stadium_lon")


# --- Reference SQL (DuckDB) ---------------------------------------------------------------

TABLE_COUNTS_SQL = with_fixture_ctes(""",
pl AS (
  SELECT count(DISTINCT r.player.id) AS v FROM (
    SELECT unnest(from_json(body, '{"response":[{"player":{"id":"BIGINT"}}]}').response) AS r FROM player_feed)
),
ft AS (SELECT count(DISTINCT match_id) AS v FROM fixture_objects WHERE match_status = 'FT')
SELECT 'matches' AS metric, CAST(v AS BIGINT) AS value FROM ft
UNION ALL SELECT 'finished_matches', CAST(v AS BIGINT) FROM ft
UNION ALL SELECT 'players', CAST(v AS BIGINT) FROM pl
UNION ALL SELECT 'teams', CAST(count(*) AS BIGINT) FROM teams
UNION ALL SELECT 'leagues', CAST(count(*) AS BIGINT) FROM leagues
UNION ALL SELECT 'predictions', CAST(count(*) AS BIGINT) FROM predictions""")

MATCHES_BY_LEAGUE_SQL = with_fixture_ctes("""
SELECT s.league_id, l.league_name, count(*) AS matches
FROM stored s JOIN leagues l ON l.league_id = s.league_id
GROUP BY s.league_id, l.league_name ORDER BY matches DESC, l.league_name""")

MATCHES_BY_SEASON_SQL = with_fixture_ctes("""
SELECT season, count(*) AS matches FROM stored GROUP BY season ORDER BY season DESC""")

OUTCOME_SHARE_SQL = with_fixture_ctes(""",
c AS (SELECT outcome, count(*) AS cnt FROM stored WHERE outcome IS NOT NULL GROUP BY outcome)
SELECT outcome, cnt AS count, round(100.0 * cnt / sum(cnt) OVER (), 2) AS percentage FROM c""")

DATASET_OVERVIEW_SQL = with_fixture_ctes("""
SELECT min(match_date) AS first_date, max(match_date) AS last_date,
  CAST(date_diff('day', min(match_date), max(match_date)) AS INTEGER) AS span_days, count(*) AS matches,
  count(DISTINCT league_id) AS leagues, count(DISTINCT season) AS seasons,
  (SELECT count(DISTINCT t) FROM (SELECT home_team_id AS t FROM stored UNION ALL SELECT away_team_id FROM stored)) AS teams
FROM stored""")

GOAL_HISTOGRAMS_SQL = with_fixture_ctes(""",
edges AS (SELECT * FROM (VALUES ('home_goals', 0, 7), ('away_goals', 0, 7), ('total_goals', 0, 11),
                                ('goal_diff', -6, 6)) e(series, lo, hi)),
bins AS (SELECT series, unnest(range(lo, hi)) AS bin_start, hi FROM edges),
vals AS (
  SELECT 'home_goals' AS series, home_goals AS v FROM played UNION ALL
  SELECT 'away_goals', away_goals FROM played UNION ALL
  SELECT 'total_goals', home_goals + away_goals FROM played UNION ALL
  SELECT 'goal_diff', home_goals - away_goals FROM played
)
SELECT b.series, CAST(b.bin_start AS INTEGER) AS bin_start,
  (SELECT count(*) FROM vals v WHERE v.series = b.series
     AND ((v.v >= b.bin_start AND v.v < b.bin_start + 1) OR (b.bin_start = b.hi - 1 AND v.v = b.hi))) AS count
FROM bins b""")

HOME_ADVANTAGE_SQL = with_fixture_ctes("""
SELECT count(*) AS matches,
  100.0 * avg(CASE WHEN home_goals > away_goals THEN 1 ELSE 0 END) AS home_win_pct,
  100.0 * avg(CASE WHEN home_goals = away_goals THEN 1 ELSE 0 END) AS draw_pct,
  100.0 * avg(CASE WHEN home_goals < away_goals THEN 1 ELSE 0 END) AS away_win_pct,
  100.0 * avg(CASE WHEN home_goals > away_goals THEN 1 ELSE 0 END)
    - 100.0 * avg(CASE WHEN home_goals < away_goals THEN 1 ELSE 0 END) AS home_advantage_pts,
  avg(home_goals) AS avg_home_goals, avg(away_goals) AS avg_away_goals,
  avg(home_goals + away_goals) AS avg_total_goals, avg(home_goals - away_goals) AS avg_goal_diff,
  100.0 * avg(CASE WHEN home_goals + away_goals >= 3 THEN 1 ELSE 0 END) AS high_scoring_pct,
  100.0 * avg(CASE WHEN home_goals + away_goals <= 1 THEN 1 ELSE 0 END) AS low_scoring_pct
FROM played""")

OUTCOME_CROSSTAB_SQL = with_fixture_ctes(""",
g AS (
  SELECT 'league' AS dimension, l.league_name AS grp, p.outcome FROM played p JOIN leagues l ON l.league_id = p.league_id
  UNION ALL SELECT 'season', CAST(season AS VARCHAR), outcome FROM played
)
SELECT dimension, grp AS "group", count(*) AS matches,
  100.0 * avg(CASE WHEN outcome = 'A' THEN 1 ELSE 0 END) AS pct_a,
  100.0 * avg(CASE WHEN outcome = 'D' THEN 1 ELSE 0 END) AS pct_d,
  100.0 * avg(CASE WHEN outcome = 'H' THEN 1 ELSE 0 END) AS pct_h
FROM g GROUP BY dimension, grp""")

MONTHLY_MATCHES_SQL = with_fixture_ctes(""",
months AS (
  SELECT last_day(m) AS month_end FROM (
    SELECT unnest(generate_series(date_trunc('month', min(match_date)), date_trunc('month', max(match_date)),
                                  INTERVAL 1 MONTH)) AS m FROM stored)
)
SELECT CAST(month_end AS DATE) AS month_end,
  (SELECT count(*) FROM stored s WHERE last_day(s.match_date) = months.month_end) AS matches
FROM months""")

MATCH_TARGETS_SQL = with_fixture_ctes("""
SELECT match_id, CAST(home_goals + away_goals AS INTEGER) AS total_goals,
  CAST(home_goals - away_goals AS INTEGER) AS goal_diff,
  CASE WHEN home_goals + away_goals > 1.5 THEN 1 ELSE 0 END AS over_1_5,
  CASE WHEN home_goals + away_goals > 2.5 THEN 1 ELSE 0 END AS over_2_5,
  CASE WHEN home_goals + away_goals > 3.5 THEN 1 ELSE 0 END AS over_3_5,
  CASE WHEN home_goals > 0 AND away_goals > 0 THEN 1 ELSE 0 END AS btts,
  CASE WHEN home_goals + away_goals >= 3 THEN 1 ELSE 0 END AS high_scoring,
  CASE WHEN home_goals + away_goals <= 1 THEN '0-1' WHEN home_goals + away_goals <= 3 THEN '2-3' ELSE '4+' END AS goal_range,
  outcome
FROM played""")

TARGET_DISTRIBUTIONS_SQL = with_fixture_ctes(""",
t AS (
  SELECT 'total_goals' AS target, CAST(home_goals + away_goals AS VARCHAR) AS value FROM played UNION ALL
  SELECT 'over_2_5', CASE WHEN home_goals + away_goals > 2.5 THEN '1' ELSE '0' END FROM played UNION ALL
  SELECT 'btts', CASE WHEN home_goals > 0 AND away_goals > 0 THEN '1' ELSE '0' END FROM played UNION ALL
  SELECT 'goal_range', CASE WHEN home_goals + away_goals <= 1 THEN '0-1' WHEN home_goals + away_goals <= 3 THEN '2-3'
                            ELSE '4+' END FROM played
),
c AS (SELECT target, value, count(*) AS cnt FROM t GROUP BY target, value)
SELECT target, value, cnt AS count, cnt / sum(cnt) OVER (PARTITION BY target) AS rate FROM c""")

_SIDES_SQL = """,
sides AS (
  SELECT match_id, fixture_date, league_id, season, home_team_id AS team_id, TRUE AS was_home,
         away_team_id AS opponent_id, home_goals AS goals_for, away_goals AS goals_against FROM stored
  UNION ALL
  SELECT match_id, fixture_date, league_id, season, away_team_id, FALSE, home_team_id, away_goals, home_goals FROM stored
)"""

TEAM_LEAGUES_SQL = with_fixture_ctes(_SIDES_SQL + """
SELECT team_id, league_id, count(*) AS matches, min(season) AS first_season, max(season) AS last_season
FROM sides GROUP BY team_id, league_id""")

TEAM_MATCHES_SQL = with_fixture_ctes(_SIDES_SQL + """
SELECT s.team_id, CAST(row_number() OVER (PARTITION BY s.team_id ORDER BY s.fixture_date DESC, s.match_id DESC) AS INTEGER) AS rank,
  s.match_id, s.fixture_date, s.was_home, s.opponent_id, t.team_name AS opponent_name, s.goals_for, s.goals_against
FROM sides s LEFT JOIN teams t ON t.team_id = s.opponent_id""")

LATEST_MATCHES_SQL = with_fixture_ctes(""",
top AS (SELECT *, row_number() OVER (ORDER BY fixture_date DESC, match_id DESC) AS rnk FROM stored)
SELECT CAST(rnk AS INTEGER) AS rank, match_id, fixture_date, h.team_name AS home_team, a.team_name AS away_team,
  home_goals, away_goals
FROM top LEFT JOIN teams h ON h.team_id = top.home_team_id LEFT JOIN teams a ON a.team_id = top.away_team_id
WHERE rnk <= 5""")

MOST_ACTIVE_TEAMS_SQL = with_fixture_ctes(_SIDES_SQL + """,
c AS (
  SELECT t.team_id, t.team_name, count(DISTINCT s.match_id) AS matches
  FROM teams t LEFT JOIN sides s ON s.team_id = t.team_id GROUP BY t.team_id, t.team_name
),
r AS (SELECT *, row_number() OVER (ORDER BY matches DESC, team_id) AS rnk FROM c)
SELECT CAST(rnk AS INTEGER) AS rank, team_id, team_name, matches FROM r WHERE rnk <= 10""")

TOP_WIN_RATES_SQL = with_fixture_ctes(""",
sides AS (
  SELECT 'home' AS venue, home_team_id AS team_id, home_goals > away_goals AS won FROM played UNION ALL
  SELECT 'away', away_team_id, away_goals > home_goals FROM played
),
per AS (
  SELECT venue, team_id, count(*) AS matches, count(*) FILTER (WHERE won) AS wins,
         100.0 * count(*) FILTER (WHERE won) / count(*) AS win_pct
  FROM sides GROUP BY venue, team_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY venue ORDER BY win_pct DESC, team_id) AS rnk FROM per)
SELECT venue, CAST(rnk AS INTEGER) AS rank, team_id, matches, wins, win_pct FROM r WHERE rnk <= 10""")

LINEUP_COVERAGE_SQL = with_fixture_ctes(""",
lu AS (
  SELECT DISTINCT match_id FROM (
    SELECT match_id, unnest(from_json(body, '{"response":[{"startXI":[{"player":{"id":"BIGINT"}}]}]}').response) AS t
    FROM lineup_feed)
  WHERE len(t.startXI) > 0
),
fin AS (SELECT DISTINCT match_id FROM fixture_objects WHERE match_status = 'FT')
SELECT count(*) AS finished_matches, count(lu.match_id) AS with_lineups,
  CASE WHEN count(*) > 0 THEN 100.0 * count(lu.match_id) / count(*) ELSE 0.0 END AS coverage_pct
FROM fin LEFT JOIN lu ON lu.match_id = fin.match_id""")

MATCHES_MISSING_LINEUPS_SQL = with_fixture_ctes(""",
r AS (
  SELECT *, row_number() OVER (ORDER BY fixture_date DESC, match_id DESC) AS rnk
  FROM stored s WHERE NOT EXISTS (SELECT 1 FROM lineup_feed l WHERE l.match_id = s.match_id)
)
SELECT CAST(rnk AS INTEGER) AS rank, match_id, fixture_date, league_id, home_team_id, away_team_id
FROM r WHERE rnk <= 80""")

MATCHES_MISSING_WEATHER_SQL = with_fixture_ctes(""",
r AS (
  SELECT s.*, t.stadium_lat, t.stadium_lon, row_number() OVER (ORDER BY s.fixture_date DESC, s.match_id DESC) AS rnk
  FROM stored s JOIN teams t ON t.team_id = s.home_team_id
  WHERE t.stadium_lat IS NOT NULL AND t.stadium_lon IS NOT NULL AND t.stadium_lat <> 0 AND t.stadium_lon <> 0
    AND NOT EXISTS (SELECT 1 FROM weather_feed w WHERE w.match_id = s.match_id)
)
SELECT CAST(rnk AS INTEGER) AS rank, match_id, fixture_date, home_team_id, stadium_lat, stadium_lon
FROM r WHERE rnk <= 50""")


def named_matches(spark: SparkSession, root: str) -> DataFrame:
    """Stored matches with both team names and the league name (inner joins to the dimensions)."""
    m = _stored(spark, root)
    teams = read_table(spark, root, "teams").select("team_id", "team_name")
    leagues = read_table(spark, root, "leagues").select("league_id", "league_name")
    return (m.join(leagues, "league_id")
            .join(teams.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team")), "home_team_id")
            .join(teams.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team")), "away_team_id")
            .select("match_id", "fixture_date", "league_id", "league_name", "season", "home_team_id", "home_team",
                    "away_team_id", "away_team", "home_goals", "away_goals", "outcome"))


def season_matches(spark: SparkSession, root: str, league_id: int, season: int) -> DataFrame:
    """One league-season of the store, in date order (the filters reach the aggregated store)."""
    return (named_matches(spark, root).filter((F.col("league_id") == league_id) & (F.col("season") == season))
            .orderBy("fixture_date", "match_id"))


def latest_season_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every league's most recent season of the store, in date order."""
    m = named_matches(spark, root)
    latest = m.groupBy("league_id").agg(F.max("season").alias("season"))
    return m.join(latest, ["league_id", "season"], "left_semi").select(*m.columns).orderBy("league_id", "fixture_date", "match_id")


def union_leagues(frames: dict) -> DataFrame:
    """Stack per-league frames by column name (gaps as nulls) with a league tag, in time order."""
    out = None
    for league, df in frames.items():
        tagged = df.withColumn("league", F.lit(league))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    order = [c for c in ("match_date", "fixture_date", "kickoff") if c in out.columns]
    return out.orderBy(*order) if order else out


NAMED_MATCHES_SQL = with_fixture_ctes("""
SELECT s.match_id, s.fixture_date, s.league_id, l.league_name, s.season, s.home_team_id, h.team_name AS home_team,
  s.away_team_id, a.team_name AS away_team, s.home_goals, s.away_goals, s.outcome
FROM stored s JOIN leagues l ON l.league_id = s.league_id JOIN teams h ON h.team_id = s.home_team_id
JOIN teams a ON a.team_id = s.away_team_id""")

LATEST_SEASON_MATCHES_SQL = f"""
WITH named AS ({NAMED_MATCHES_SQL})
SELECT n.* FROM named n JOIN (SELECT league_id, max(season) AS season FROM named GROUP BY league_id) l ON l.league_id = n.league_id AND l.season = n.season"""
