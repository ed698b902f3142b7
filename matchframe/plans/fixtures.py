"""Inputs of the goal-market models for fixtures still to be played."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators.indexing import shared
from matchframe.plans.feed_sql import with_fixture_ctes
from matchframe.plans.ratings import TEAM_SNAPSHOT_SQL, current_form
from matchframe.sources.bucket_store import BucketedTable
from matchframe.sources.fixture_feed import feed_as_of, fixture_objects, played_matches, unplayed_fixtures
from matchframe.sources.tables import read_table

PRICES = ("home", "draw", "away")
PRICE_FEATURES = ("home_odds", "draw_odds", "away_odds", "home_prob", "draw_prob", "away_prob", "combined_attacking", "odds_diff")


def all_fixtures(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The fetches of played rounds and of rounds to come, read as one feed."""
    columns = ["fetch_id", "league_id", "season", "fetched_at", "body"]
    feed = read_table(spark, root, "fixture_feed").select(*columns).unionByName(read_table(spark, root, "upcoming_feed").select(*columns))
    return feed_as_of(feed, as_of)


def latest_prices(quotes: DataFrame, as_of=None) -> DataFrame:
    """Mean price of each side over the latest quote of every bookmaker, as known at ``as_of``: match_id, home_odds, draw_odds, away_odds."""
    if as_of is not None:
        quotes = quotes.filter(F.col("quoted_at") <= F.lit(as_of).cast("timestamp_ntz"))
    latest = quotes.groupBy("match_id", "bookmaker").agg(
        F.max_by(F.struct(*[f"{side}_price" for side in PRICES]), F.struct("quoted_at", "quote_id")).alias("q"))
    return latest.groupBy("match_id").agg(*[F.avg(F.when(F.col(f"q.{side}_price") > 0, F.col(f"q.{side}_price"))).alias(f"{side}_odds") for side in PRICES])


def price_features(df: DataFrame) -> DataFrame:
    """Eight price inputs from three mean prices; all are 0 when one is missing."""
    home, draw, away = (F.col(f"{side}_odds") for side in PRICES)
    margin = 1 / home + 1 / draw + 1 / away
    values = {**{f"{side}_odds": F.col(f"{side}_odds") for side in PRICES}, **{f"{side}_prob": 1 / F.col(f"{side}_odds") / margin for side in PRICES},
              "combined_attacking": 1 / home + 1 / away, "odds_diff": home - away}
    known = home.isNotNull() & draw.isNotNull() & away.isNotNull()
    return df.withColumns({name: F.when(known, value).otherwise(F.lit(0.0)) for name, value in values.items()})


def market_features(fixtures: DataFrame, form: DataFrame, prices: DataFrame) -> DataFrame:
    """The 27 inputs of each fixture (match_id, home_team_id, away_team_id) whose teams both have a form."""
    def side(name):
        return form.select(F.col("team_id").alias(f"{name}_team_id"), *[F.col(f"{g}_l{n}").alias(f"{name}_{g}_l{n}") for n in (5, 10) for g in ("gf", "ga")])

    j = fixtures.join(side("home"), "home_team_id").join(side("away"), "away_team_id").join(prices, "match_id", "left")
    j = price_features(j)
    floor = F.lit(0.5)
    rows = []
    for name in ("home", "away"):  # no shorter horizon is kept in the form table, so three matches are read off the five
        rows += [F.col(f"{name}_{g}_l{5 if n == 3 else n}").alias(f"{name}_{g}_l{n}") for n in (3, 5, 10) for g in ("gf", "ga")]
    venue = [F.col(f"{name}_{g}_l5").alias(f"{name}_{name}_{g}") for name in ("home", "away") for g in ("gf", "ga")]
    return j.select("match_id", *rows, *venue, *PRICE_FEATURES, (F.col("home_gf_l5") + F.col("away_gf_l5")).alias("expected_goals"),
                    (F.col("home_gf_l5") / F.greatest("away_ga_l5", floor)).alias("home_attack_vs_away_defense"),
                    (F.col("away_gf_l5") / F.greatest("home_ga_l5", floor)).alias("away_attack_vs_home_defense"))


def fixture_market_features(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Inputs of the goal-market models for every unplayed fixture: both teams' current form and the quoted prices.

    ``as_of`` replays what was known at an earlier time.  Fixtures with a team that has not played are left out; ``unknown_team_fixtures`` lists them.
    """
    feed = all_fixtures(spark, root, as_of)
    fixtures = unplayed_fixtures(feed).select("match_id", "home_team_id", "away_team_id")
    return market_features(fixtures, current_form(played_matches(feed)), latest_prices(read_table(spark, root, "upcoming_prices"), as_of))


def unknown_team_fixtures(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Unplayed fixtures that can't be scored, with the teams that have no played match."""
    feed = all_fixtures(spark, root, as_of)
    known = shared(played_matches(feed).select(F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).distinct())
    fixtures = unplayed_fixtures(feed).select("match_id", "fixture_date", "league_id", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    return (fixtures.join(known, "team_id", "left_anti").groupBy("match_id", "fixture_date", "league_id")
            .agg(F.array_sort(F.collect_set("team_id")).alias("unknown_teams")))


STATE = ("status", "kickoff", "home_goals", "away_goals")


def fixture_states(feed: DataFrame) -> DataFrame:
    """What each fetch said of each fixture: one row per match_id, fetched_at and fetch_id, the last listing of a body counting."""
    seen = fixture_objects(feed).groupBy("match_id", "fetched_at", "fetch_id").agg(
        F.max_by(F.struct(F.col("match_status").alias("status"), *STATE[1:]), "pos").alias("s"))
    return seen.select("match_id", "fetched_at", "fetch_id", "s.*")


def history_of(states: DataFrame) -> DataFrame:
    """Versions of every fixture: runs of successive fetches with the same state, and the time in which each was the latest known."""
    line = Window.partitionBy("match_id").orderBy("fetched_at", "fetch_id")
    state = F.struct(*STATE)
    first = states.withColumn("before", F.lag(state).over(line)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(state))
    return first.select("match_id", F.row_number().over(line).alias("version"), *STATE, F.col("fetched_at").alias("known_from"),
                        F.lead("fetched_at").over(line).alias("known_to"))


def fixture_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state that a fixture has passed through, with the period in which it was the latest known."""
    return history_of(fixture_states(all_fixtures(spark, root)))


def update_history(spark: SparkSession, feed: DataFrame, store_dir: str) -> DataFrame:
    """Add fetches to the stored states below ``store_dir`` and return the history as it now is.

    Fetches may come late or again: a late one takes its place in the time line, a repeated one changes nothing.
    """
    states = BucketedTable(spark, f"{store_dir}/fixture_states", ["match_id", "fetched_at", "fetch_id"])
    states.upsert(fixture_states(feed))
    return history_of(states.read())


# Both feeds read as one by the same statements.
BOTH_FEEDS = "FROM (SELECT fetch_id, fetched_at, body FROM fixture_feed UNION ALL SELECT fetch_id, fetched_at, body FROM upcoming_feed)"

# Inputs of every unplayed fixture, stated in DuckDB SQL over the landed tables.
FIXTURE_MARKET_FEATURES_SQL = with_fixture_ctes(f""",
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn FROM fixture_objects)
  WHERE rn = 1 AND match_status = 'NS'
),
snapshot AS ({TEAM_SNAPSHOT_SQL}),
quotes AS (SELECT *, row_number() OVER (PARTITION BY match_id, bookmaker ORDER BY quoted_at DESC, quote_id DESC) AS rn FROM upcoming_prices),
means AS (
  SELECT match_id, avg(home_price) FILTER (WHERE home_price > 0) AS h, avg(draw_price) FILTER (WHERE draw_price > 0) AS d,
         avg(away_price) FILTER (WHERE away_price > 0) AS a FROM quotes WHERE rn = 1 GROUP BY match_id
),
whole AS (SELECT *, 1 / h + 1 / d + 1 / a AS margin FROM means WHERE h IS NOT NULL AND d IS NOT NULL AND a IS NOT NULL)
SELECT l.match_id, x.gf_l5 AS home_gf_l3, x.ga_l5 AS home_ga_l3, x.gf_l5 AS home_gf_l5, x.ga_l5 AS home_ga_l5, x.gf_l10 AS home_gf_l10, x.ga_l10 AS home_ga_l10,
  y.gf_l5 AS away_gf_l3, y.ga_l5 AS away_ga_l3, y.gf_l5 AS away_gf_l5, y.ga_l5 AS away_ga_l5, y.gf_l10 AS away_gf_l10, y.ga_l10 AS away_ga_l10,
  x.gf_l5 AS home_home_gf, x.ga_l5 AS home_home_ga, y.gf_l5 AS away_away_gf, y.ga_l5 AS away_away_ga,
  coalesce(w.h, 0) AS home_odds, coalesce(w.d, 0) AS draw_odds, coalesce(w.a, 0) AS away_odds,
  coalesce(1 / w.h / margin, 0) AS home_prob, coalesce(1 / w.d / margin, 0) AS draw_prob, coalesce(1 / w.a / margin, 0) AS away_prob,
  coalesce(1 / w.h + 1 / w.a, 0) AS combined_attacking, coalesce(w.h - w.a, 0) AS odds_diff, x.gf_l5 + y.gf_l5 AS expected_goals,
  x.gf_l5 / greatest(y.ga_l5, 0.5) AS home_attack_vs_away_defense, y.gf_l5 / greatest(x.ga_l5, 0.5) AS away_attack_vs_home_defense
FROM latest l JOIN snapshot x ON x.team_id = l.home_team_id JOIN snapshot y ON y.team_id = l.away_team_id LEFT JOIN whole w ON w.match_id = l.match_id""").replace(
    "FROM fixture_feed", BOTH_FEEDS, 1)

# Versions of every fixture, stated in DuckDB SQL over the landed tables.
FIXTURE_HISTORY_SQL = with_fixture_ctes(""",
seen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id, fetched_at, fetch_id ORDER BY pos DESC) AS rn FROM fixture_objects) WHERE rn = 1
),
marked AS (
  SELECT *, row(match_status, kickoff, home_goals, away_goals) IS DISTINCT FROM lag(row(match_status, kickoff, home_goals, away_goals)) OVER w AS starts,
    row_number() OVER w AS place FROM seen WINDOW w AS (PARTITION BY match_id ORDER BY fetched_at, fetch_id)
)
SELECT match_id, CAST(row_number() OVER w AS INTEGER) AS version, match_status AS status, kickoff, home_goals, away_goals, fetched_at AS known_from,
  lead(fetched_at) OVER w AS known_to
FROM marked WHERE starts OR place = 1 WINDOW w AS (PARTITION BY match_id ORDER BY fetched_at, fetch_id)""").replace("FROM fixture_feed", BOTH_FEEDS, 1)
