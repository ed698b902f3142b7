"""Ingest jobs that build the match store from the landed feeds, and views over the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators.indexing import shared
from matchframe.plans.feed_sql import with_fixture_ctes
from matchframe.sources import feeds
from matchframe.sources.bucket_store import BucketedTable
from matchframe.sources.fixture_feed import (fixture_objects, fixture_teams, ingest_fixture_feed,
                                             stored_matches)
from matchframe.sources.store import insert_if_absent, next_ids, write_table
from matchframe.sources.tables import read_table


def ingest_fixture_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Match store rows from the fixture feed: one per fixture ever FT, late results applied."""
    return ingest_fixture_feed(read_table(spark, root, "fixture_feed"))


MATCH_MUTABLE = ("home_goals", "away_goals", "home_halftime_goals", "away_halftime_goals", "match_status",
                 "outcome", "outcome_numeric")


def fixture_tables(spark: SparkSession, store_dir: str) -> tuple[BucketedTable, BucketedTable]:
    """Teams and matches of the store below ``store_dir``."""
    return BucketedTable(spark, f"{store_dir}/teams", ["team_id"]), BucketedTable(spark, f"{store_dir}/matches", ["match_id"])


def load_fixture_feed(spark: SparkSession, feed: DataFrame, store_dir: str) -> None:
    """Upsert teams and matches from a batch of fixture fetches into the store below ``store_dir``.

    Only buckets with new or changed rows are written; rerunning the same fetches writes nothing.
    """
    teams, matches = fixture_tables(spark, store_dir)
    teams.upsert(fixture_teams(feed), ["team_name", "logo_url"])
    matches.upsert(ingest_fixture_feed(feed), MATCH_MUTABLE)


def _maybe_read(spark, path):
    """The stored table, or None if it does not exist yet; an unreadable table raises and stays as it is."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
    return spark.read.parquet(path) if exists else None


def ingest_lineup_feed(spark: SparkSession, root: str) -> DataFrame:
    """Stored lineups: one row per starter per match, the earliest fetch winning."""
    return feeds.stored_lineups(read_table(spark, root, "lineup_feed"))


def append_lineups(spark: SparkSession, lineup_feed: DataFrame, path: str) -> DataFrame:
    """Insert only absent (match, player) keys into the lineup table at ``path``; returns the rows added."""
    batch = feeds.stored_lineups(lineup_feed)
    added = insert_if_absent(_maybe_read(spark, path), batch, ["match_id", "player_id"])
    write_table(added, path, mode="append")
    return added


def ingest_player_feed(spark: SparkSession, root: str) -> DataFrame:
    """Season statistics per (player, team, league, season) from the first statistics entry."""
    return feeds.player_season_stats(read_table(spark, root, "player_feed"))


def ingest_injury_feed(spark: SparkSession, root: str) -> DataFrame:
    """One appended injury row per listed injury per fetch, under unique ids."""
    return feeds.injury_rows(read_table(spark, root, "injury_feed"))


def append_injuries(spark: SparkSession, injury_feed: DataFrame, path: str) -> DataFrame:
    """Append a batch of injury fetches to the injury table under ids above the stored maximum."""
    first = next_ids(_maybe_read(spark, path), "injury_id")
    rows = feeds.injury_rows(injury_feed, first)
    write_table(rows, path, mode="append")
    return rows


def ingest_weather_feed(spark: SparkSession, root: str) -> DataFrame:
    """One weather record per match; later fetches overwrite temperature, condition and rain."""
    return feeds.weather_records(read_table(spark, root, "weather_feed"))


def ingest_odds_feed(spark: SparkSession, root: str) -> DataFrame:
    """Mean head-to-head prices per odds event from its latest snapshot."""
    return feeds.event_consensus(read_table(spark, root, "odds_feed"))


def key_players(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """Each team's most frequent starters by matches started (ties to the smaller player id)."""
    starters = feeds.lineup_entries(read_table(spark, root, "lineup_feed")).filter(F.col("is_starter"))
    order = F.struct("fetched_at", "tpos", "lpos", "ppos")
    stored = starters.groupBy("match_id", "player_id").agg(
        F.min_by(F.struct("team_id", "player_name", "fetched_at"), order).alias("r"))
    rows = stored.select("match_id", "player_id", "r.team_id", "r.player_name", "r.fetched_at")
    per = rows.groupBy("team_id", "player_id").agg(
        F.countDistinct("match_id").alias("starts"),
        F.min_by("player_name", F.struct("fetched_at", "match_id")).alias("player_name"))
    w = Window.partitionBy("team_id").orderBy(F.desc("starts"), F.asc("player_id"))
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("team_id", F.col("rank").cast("int"), "player_id", "player_name", "starts"))


def complete_matches(spark: SparkSession, root: str) -> DataFrame:
    """Stored matches with league name, both team names and weather attached (left joins)."""
    m = ingest_fixture_feed(read_table(spark, root, "fixture_feed"))
    leagues = read_table(spark, root, "leagues").select("league_id", "league_name")
    teams = read_table(spark, root, "teams").select("team_id", "team_name")
    weather = feeds.weather_records(read_table(spark, root, "weather_feed")).select(
        "match_id", "temperature", "weather_condition", "precipitation")
    return (m.join(leagues, "league_id", "left")
            .join(teams.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team")),
                  "home_team_id", "left")
            .join(teams.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team")),
                  "away_team_id", "left")
            .join(weather, "match_id", "left")
            .select("match_id", "fixture_date", "league_name", "season", "round", "home_team", "away_team",
                    "home_goals", "away_goals", "outcome", "temperature", "weather_condition", "precipitation"))


RULES = ("null_fixture_date", "null_home_team", "null_away_team", "unknown_league", "unknown_home_team",
         "unknown_away_team", "same_teams", "negative_goals", "team_twice_on_date", "duplicate_in_body")


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Violating rows per rule: (rule, match_id or team_id, detail) - written beside the report."""
    feed = read_table(spark, root, "fixture_feed")
    m = ingest_fixture_feed(feed).withColumn("match_date", F.to_date("fixture_date"))
    leagues = read_table(spark, root, "leagues").select("league_id")
    teams = read_table(spark, root, "teams").select("team_id")

    def rows(rule, df, ref="match_id", detail=None):
        return df.select(F.lit(rule).alias("rule"), F.col(ref).cast("bigint").alias("ref_id"),
                         (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))

    known_home = m.join(teams.withColumnRenamed("team_id", "home_team_id"), "home_team_id", "left_semi")
    known_away = m.join(teams.withColumnRenamed("team_id", "away_team_id"), "away_team_id", "left_semi")
    sides = m.select("match_id", "match_date", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    twice = (sides.filter(F.col("team_id").isNotNull() & F.col("match_date").isNotNull())
             .groupBy("team_id", "match_date").agg(F.countDistinct("match_id").alias("n")).filter("n > 1"))
    dup = (fixture_objects(feed).groupBy("fetch_id", "match_id").count().filter("count > 1")
           .select("match_id").distinct())
    parts = [
        rows("null_fixture_date", m.filter(F.col("fixture_date").isNull())),
        rows("null_home_team", m.filter(F.col("home_team_id").isNull())),
        rows("null_away_team", m.filter(F.col("away_team_id").isNull())),
        rows("unknown_league", m.filter(F.col("league_id").isNotNull()).join(leagues, "league_id", "left_anti")),
        rows("unknown_home_team", m.filter(F.col("home_team_id").isNotNull()).join(known_home, "match_id", "left_anti")),
        rows("unknown_away_team", m.filter(F.col("away_team_id").isNotNull()).join(known_away, "match_id", "left_anti")),
        rows("same_teams", m.filter(F.col("home_team_id") == F.col("away_team_id"))),
        rows("negative_goals", m.filter((F.col("home_goals") < 0) | (F.col("away_goals") < 0))),
        rows("team_twice_on_date", twice, "team_id", F.col("match_date")),
        rows("duplicate_in_body", dup),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_match_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Number of stored matches breaking each schema rule (0 included)."""
    v = constraint_violations(spark, root).groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
    rules = spark.createDataFrame([(r,) for r in RULES], "rule string")
    return rules.join(v, "rule", "left").select("rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def write_validation(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the report and the violating rows of each rule beside it."""
    write_table(validate_match_constraints(spark, root), f"{out_dir}/report")
    write_table(constraint_violations(spark, root), f"{out_dir}/violations", partition_by="rule")


def active_injuries(spark: SparkSession, root: str) -> DataFrame:
    """For every stored match, the players of either team with an injury active on match day."""
    m = stored_matches(read_table(spark, root, "fixture_feed"), ("match_date", "home_team_id", "away_team_id", "home_goals", "away_goals"))
    return injured_on_match_day(m, read_table(spark, root, "injury_feed"))


def injured_on_match_day(matches: DataFrame, injury_feed: DataFrame) -> DataFrame:
    """Players of either side reported injured up to the day of each match, with their latest report.

    Responses name no return date, so an injury lasts.  Matches meet one row per injured player of the team; the report that
    counted on match day is then looked up in each player's own time line, so work grows with the result and not with
    every earlier report.
    """
    daily = feeds.injury_rows(injury_feed).groupBy("team_id", "player_id", "injury_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("player_name").alias("player_name"), F.min(F.struct("injury_type", "injury_reason")).alias("tr"))
    daily = shared(daily)
    sides = matches.select("match_id", "match_date", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).distinct()
    first = daily.groupBy("team_id", "player_id").agg(F.min("injury_date").alias("since"))
    days = sides.join(first, "team_id").filter(F.col("match_date") >= F.col("since")).select("team_id", "player_id", F.col("match_date").alias("day"), "match_id")
    reports = daily.select("team_id", "player_id", F.col("injury_date").alias("day"), F.struct("injury_date", "player_name", "tr").alias("report"), "n")
    line = Window.partitionBy("team_id", "player_id").orderBy("day", F.col("match_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = reports.unionByName(days, allowMissingColumns=True).withColumns(
        {"report": F.last("report", ignorenulls=True).over(line), "reports": F.sum("n").over(line)}).filter(F.col("match_id").isNotNull())
    return known.select("match_id", "team_id", "player_id", "report.player_name", "report.tr.injury_type", "report.tr.injury_reason",
                        F.col("report.injury_date").alias("latest_report"), F.col("reports").cast("bigint"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile head-to-head prices per bookmaker and side."""
    prices = feeds.odds_prices(read_table(spark, root, "odds_feed"))
    agg = prices.groupBy("bookmaker", "side").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.1, 0.5, 0.9], 10000).alias("q"))
    return agg.select("bookmaker", "side", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct players appearing in lineups per league (HyperLogLog++, 1% error)."""
    entries = feeds.lineup_entries(read_table(spark, root, "lineup_feed")).select("match_id", "player_id")
    league_of = (fixture_objects(read_table(spark, root, "fixture_feed"))
                 .select("match_id", "league_id").distinct())
    return (entries.join(league_of, "match_id").groupBy("league_id")
            .agg(F.approx_count_distinct("player_id", 0.01).cast("double").alias("approx_players")))


# --- Reference SQL (DuckDB) ---------------------------------------------------------------

INGEST_FIXTURE_FEED_SQL = with_fixture_ctes(""",
ft AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS last_rn,
         row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, fetch_id, pos) AS first_rn
  FROM fixture_objects WHERE match_status = 'FT'
)
SELECT l.match_id, f.fixture_date, l.league_id, l.season, f.round, f.venue_name, f.venue_city,
  f.home_team_id, f.away_team_id, l.home_goals, l.away_goals, l.home_halftime_goals, l.away_halftime_goals,
  l.match_status,
  CASE WHEN l.home_goals IS NULL OR l.away_goals IS NULL THEN NULL WHEN l.home_goals > l.away_goals THEN 'H'
       WHEN l.home_goals = l.away_goals THEN 'D' ELSE 'A' END AS outcome,
  CASE WHEN l.home_goals IS NULL OR l.away_goals IS NULL THEN NULL WHEN l.home_goals > l.away_goals THEN 1
       WHEN l.home_goals = l.away_goals THEN 0 ELSE 2 END AS outcome_numeric
FROM ft l JOIN ft f ON f.match_id = l.match_id AND f.first_rn = 1
WHERE l.last_rn = 1""")

_LINEUP_JSON = ('{"response":[{"team":{"id":"BIGINT"},"formation":"VARCHAR",'
                '"startXI":[{"player":{"id":"BIGINT","name":"VARCHAR","number":"INTEGER","pos":"VARCHAR","grid":"VARCHAR"}}]}]}')

INGEST_LINEUP_FEED_SQL = f"""
WITH raw AS (SELECT match_id, fetched_at, from_json(body, '{_LINEUP_JSON}').response AS r FROM lineup_feed),
teams_x AS (SELECT match_id, fetched_at, i AS tpos, r[i] AS t FROM raw, LATERAL (SELECT unnest(generate_series(1, len(r))) AS i)),
players AS (
  SELECT match_id, fetched_at, tpos, j AS ppos, t.team.id AS team_id, t.formation AS formation, t.startXI[j].player AS p
  FROM teams_x, LATERAL (SELECT unnest(generate_series(1, len(t.startXI))) AS j)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, p.id ORDER BY fetched_at, tpos, ppos) AS rn FROM players
)
SELECT match_id, team_id, p.id AS player_id, p.name AS player_name, p.number AS shirt_number, p.pos AS position,
  p.grid AS grid, formation, TRUE AS is_starter
FROM ranked WHERE rn = 1"""

_PLAYER_JSON = ('{"response":[{"player":{"id":"BIGINT","name":"VARCHAR","age":"INTEGER"},"statistics":[{'
                '"team":{"id":"BIGINT"},"league":{"id":"BIGINT","season":"INTEGER"},'
                '"games":{"position":"VARCHAR","rating":"VARCHAR","appearences":"INTEGER","minutes":"INTEGER"},'
                '"goals":{"total":"INTEGER","assists":"INTEGER"},"shots":{"total":"INTEGER","on":"INTEGER"},'
                '"passes":{"total":"INTEGER","accuracy":"INTEGER"},"tackles":{"total":"INTEGER"},'
                '"duels":{"won":"INTEGER"},"cards":{"yellow":"INTEGER","red":"INTEGER"}}]}]}')

INGEST_PLAYER_FEED_SQL = f"""
WITH resp AS (SELECT fetched_at, body, unnest(from_json(body, '{_PLAYER_JSON}').response) AS r FROM player_feed),
e AS (SELECT fetched_at, body, r.player AS pl, r.statistics[1] AS s FROM resp),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pl.id, s.team.id, s.league.id, s.league.season
                               ORDER BY fetched_at DESC, body DESC) AS rn FROM e
)
SELECT pl.id AS player_id, s.team.id AS team_id, s.league.id AS league_id, s.league.season AS season,
  pl.name AS player_name, pl.age AS age, s.games.position AS position, TRY_CAST(s.games.rating AS DOUBLE) AS rating,
  coalesce(s.games.appearences, 0) AS appearances, coalesce(s.games.minutes, 0) AS minutes,
  coalesce(s.goals.total, 0) AS goals, coalesce(s.goals.assists, 0) AS assists,
  coalesce(s.shots.total, 0) AS shots, coalesce(s.shots.on, 0) AS shots_on_target,
  coalesce(s.passes.total, 0) AS passes, coalesce(s.passes.accuracy, 0) AS pass_accuracy,
  coalesce(s.tackles.total, 0) AS tackles, coalesce(s.duels.won, 0) AS duels_won,
  coalesce(s.cards.yellow, 0) AS yellow_cards, coalesce(s.cards.red, 0) AS red_cards
FROM ranked WHERE rn = 1"""

_WEATHER_JSON = ('{"main":{"temp":"DOUBLE","feels_like":"DOUBLE","humidity":"INTEGER"},'
                 '"weather":[{"main":"VARCHAR","description":"VARCHAR"}],"wind":{"speed":"DOUBLE"},'
                 '"clouds":{"all":"INTEGER"},"rain":{"1h":"DOUBLE"}}')

_WEATHER_ROWS = f"""
w AS (SELECT match_id, fetched_at, row_number() OVER () AS row_ord, from_json(body, '{_WEATHER_JSON}') AS b FROM weather_feed),
late AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, row_ord DESC) AS rn FROM w),
early AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, row_ord DESC) AS rn FROM w),
weather AS (
  SELECT l.match_id, l.b.main.temp AS temperature, e.b.main.feels_like AS feels_like, e.b.main.humidity AS humidity,
    l.b.weather[1].main AS weather_condition, e.b.weather[1].description AS weather_description,
    e.b.wind.speed AS wind_speed, e.b.clouds.all AS cloud_cover, coalesce(l.b.rain['1h'], 0.0) AS precipitation
  FROM late l JOIN early e ON e.match_id = l.match_id AND e.rn = 1 WHERE l.rn = 1
)"""

INGEST_WEATHER_FEED_SQL = "WITH " + _WEATHER_ROWS.strip() + "\nSELECT * FROM weather"

_ODDS_JSON = ('{"commence_time":"VARCHAR","home_team":"VARCHAR","away_team":"VARCHAR","bookmakers":[{"key":"VARCHAR",'
              '"markets":[{"key":"VARCHAR","outcomes":[{"name":"VARCHAR","price":"DOUBLE"}]}]}]}')

_ODDS_PRICES = f"""
snaps AS (SELECT event_id, fetched_at, from_json(body, '{_ODDS_JSON}') AS b FROM odds_feed),
books AS (SELECT event_id, fetched_at, b.commence_time AS ct, b.home_team AS ht, b.away_team AS at_, unnest(b.bookmakers) AS bk FROM snaps),
mk AS (SELECT event_id, fetched_at, ct, ht, at_, bk.key AS bookmaker, unnest(bk.markets) AS m FROM books),
outs AS (SELECT event_id, fetched_at, ct, ht, at_, bookmaker, unnest(m.outcomes) AS o FROM mk WHERE m.key = 'h2h'),
prices AS (
  SELECT event_id, fetched_at, ct, ht, at_, bookmaker,
    CASE WHEN o.name = ht THEN 'home' WHEN o.name = at_ THEN 'away' WHEN o.name = 'Draw' THEN 'draw' END AS side,
    o.price AS price
  FROM outs
)"""

INGEST_ODDS_FEED_SQL = "WITH " + _ODDS_PRICES.strip() + """,
latest AS (SELECT event_id, max(fetched_at) AS f FROM odds_feed GROUP BY event_id),
cur AS (SELECT p.* FROM prices p JOIN latest l ON l.event_id = p.event_id AND l.f = p.fetched_at WHERE side IS NOT NULL),
agg AS (
  SELECT event_id, any_value(ct) AS ct, any_value(ht) AS home_team, any_value(at_) AS away_team,
    avg(price) FILTER (WHERE side = 'home') AS home_odds, avg(price) FILTER (WHERE side = 'draw') AS draw_odds,
    avg(price) FILTER (WHERE side = 'away') AS away_odds, CAST(count(DISTINCT bookmaker) AS INTEGER) AS n_bookmakers
  FROM cur GROUP BY event_id
)
SELECT event_id, CAST(substr(ct, 1, 10) AS DATE) AS match_date, home_team, away_team, home_odds, draw_odds, away_odds,
  n_bookmakers
FROM agg WHERE home_odds IS NOT NULL AND away_odds IS NOT NULL"""

KEY_PLAYERS_SQL = f"""
WITH raw AS (SELECT match_id, fetched_at, from_json(body, '{_LINEUP_JSON}').response AS r FROM lineup_feed),
teams_x AS (SELECT match_id, fetched_at, i AS tpos, r[i] AS t FROM raw, LATERAL (SELECT unnest(generate_series(1, len(r))) AS i)),
players AS (
  SELECT match_id, fetched_at, tpos, j AS ppos, t.team.id AS team_id, t.startXI[j].player AS p
  FROM teams_x, LATERAL (SELECT unnest(generate_series(1, len(t.startXI))) AS j)
),
stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id, p.id ORDER BY fetched_at, tpos, ppos) AS rn FROM players)
  WHERE rn = 1
),
per AS (
  SELECT team_id, p.id AS player_id, count(DISTINCT match_id) AS starts,
         arg_min(p.name, (fetched_at, match_id)) AS player_name
  FROM stored GROUP BY team_id, p.id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY starts DESC, player_id) AS rnk FROM per)
SELECT team_id, CAST(rnk AS INTEGER) AS rank, player_id, player_name, starts FROM ranked WHERE rnk <= 3"""

COMPLETE_MATCHES_SQL = with_fixture_ctes(""",
ft AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS last_rn,
         row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, fetch_id, pos) AS first_rn
  FROM fixture_objects WHERE match_status = 'FT'
),
m AS (
  SELECT l.match_id, f.fixture_date, l.league_id, l.season, f.round, f.home_team_id, f.away_team_id,
    l.home_goals, l.away_goals, l.outcome_raw AS outcome
  FROM (SELECT *, CASE WHEN home_goals IS NULL OR away_goals IS NULL THEN NULL WHEN home_goals > away_goals THEN 'H'
                       WHEN home_goals = away_goals THEN 'D' ELSE 'A' END AS outcome_raw FROM ft) l
  JOIN ft f ON f.match_id = l.match_id AND f.first_rn = 1 WHERE l.last_rn = 1
),""" + _WEATHER_ROWS.strip() + """
SELECT m.match_id, m.fixture_date, lg.league_name, m.season, m.round, h.team_name AS home_team, a.team_name AS away_team,
  m.home_goals, m.away_goals, m.outcome, w.temperature, w.weather_condition, w.precipitation
FROM m LEFT JOIN leagues lg ON lg.league_id = m.league_id
LEFT JOIN teams h ON h.team_id = m.home_team_id LEFT JOIN teams a ON a.team_id = m.away_team_id
LEFT JOIN weather w ON w.match_id = m.match_id""")

VALIDATE_MATCH_CONSTRAINTS_SQL = with_fixture_ctes(""",
ft AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS last_rn,
         row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, fetch_id, pos) AS first_rn
  FROM fixture_objects WHERE match_status = 'FT'
),
m AS (
  SELECT l.match_id, f.fixture_date, CAST(f.fixture_date AS DATE) AS d, l.league_id, f.home_team_id, f.away_team_id,
         l.home_goals, l.away_goals
  FROM ft l JOIN ft f ON f.match_id = l.match_id AND f.first_rn = 1 WHERE l.last_rn = 1
),
sides AS (SELECT match_id, d, home_team_id AS t FROM m UNION ALL SELECT match_id, d, away_team_id FROM m),
r AS (
  SELECT 'null_fixture_date' AS rule, count(*) FILTER (WHERE fixture_date IS NULL) AS v FROM m UNION ALL
  SELECT 'null_home_team', count(*) FILTER (WHERE home_team_id IS NULL) FROM m UNION ALL
  SELECT 'null_away_team', count(*) FILTER (WHERE away_team_id IS NULL) FROM m UNION ALL
  SELECT 'unknown_league', count(*) FILTER (WHERE league_id IS NOT NULL AND league_id NOT IN (SELECT league_id FROM leagues)) FROM m UNION ALL
  SELECT 'unknown_home_team', count(*) FILTER (WHERE home_team_id IS NOT NULL AND home_team_id NOT IN (SELECT team_id FROM teams)) FROM m UNION ALL
  SELECT 'unknown_away_team', count(*) FILTER (WHERE away_team_id IS NOT NULL AND away_team_id NOT IN (SELECT team_id FROM teams)) FROM m UNION ALL
  SELECT 'same_teams', count(*) FILTER (WHERE home_team_id = away_team_id) FROM m UNION ALL
  SELECT 'negative_goals', count(*) FILTER (WHERE home_goals < 0 OR away_goals < 0) FROM m UNION ALL
  SELECT 'team_twice_on_date', (SELECT count(*) FROM (SELECT t, d FROM sides WHERE t IS NOT NULL AND d IS NOT NULL
                                                        GROUP BY t, d HAVING count(DISTINCT match_id) > 1)) UNION ALL
  SELECT 'duplicate_in_body', (SELECT count(DISTINCT match_id) FROM (SELECT fetch_id, match_id FROM fixture_objects
                                                                      GROUP BY fetch_id, match_id HAVING count(*) > 1))
)
SELECT rule, CAST(v AS BIGINT) AS violations FROM r""")

_INJURY_JSON = ('{"response":[{"player":{"id":"BIGINT","name":"VARCHAR","type":"VARCHAR","reason":"VARCHAR"}}]}')

ACTIVE_INJURIES_SQL = with_fixture_ctes(f""",
inj AS (
  SELECT team_id, CAST(fetched_at AS DATE) AS injury_date, r.player.id AS player_id, r.player.name AS player_name,
         r.player.type AS injury_type, r.player.reason AS injury_reason
  FROM (SELECT team_id, fetched_at, unnest(from_json(body, '{_INJURY_JSON}').response) AS r FROM injury_feed)
),
sides AS (SELECT DISTINCT match_id, match_date, home_team_id AS team_id FROM stored
          UNION SELECT DISTINCT match_id, match_date, away_team_id FROM stored),
j AS (SELECT s.match_id, s.team_id, i.* EXCLUDE (team_id) FROM sides s JOIN inj i ON i.team_id = s.team_id AND i.injury_date <= s.match_date),
agg AS (
  SELECT match_id, team_id, player_id, max(injury_date) AS latest_report, count(*) AS reports FROM j
  GROUP BY match_id, team_id, player_id
),
pick AS (
  SELECT a.match_id, a.team_id, a.player_id, a.latest_report, a.reports,
         min((j.injury_type, j.injury_reason)) AS tr, arg_min(j.player_name, (j.injury_type, j.injury_reason)) AS player_name
  FROM agg a JOIN j ON j.match_id = a.match_id AND j.team_id = a.team_id AND j.player_id = a.player_id
                  AND j.injury_date = a.latest_report
  GROUP BY ALL
)
SELECT match_id, team_id, player_id, player_name, tr[1] AS injury_type, tr[2] AS injury_reason, latest_report,
       CAST(reports AS BIGINT) AS reports
FROM pick""")


def odds_snapshot_moves(spark: SparkSession, root: str) -> DataFrame:
    """Per odds event, bookmaker and side: the first and latest snapshot price, the move between
    them and the number of snapshots quoting it."""
    p = feeds.odds_prices(read_table(spark, root, "odds_feed"))
    agg = p.groupBy("event_id", "bookmaker", "side").agg(
        F.min_by("price", F.struct("fetched_at", "price")).alias("first_price"),
        F.max_by("price", F.struct("fetched_at", "price")).alias("latest_price"),
        F.count(F.lit(1)).alias("snapshots"))
    return agg.withColumn("move", F.col("latest_price") - F.col("first_price"))


ODDS_SNAPSHOT_MOVES_SQL = "WITH " + _ODDS_PRICES.strip() + """
SELECT event_id, bookmaker, side, arg_min(price, (fetched_at, price)) AS first_price,
  arg_max(price, (fetched_at, price)) AS latest_price, count(*) AS snapshots,
  arg_max(price, (fetched_at, price)) - arg_min(price, (fetched_at, price)) AS move
FROM prices WHERE side IS NOT NULL GROUP BY event_id, bookmaker, side"""
