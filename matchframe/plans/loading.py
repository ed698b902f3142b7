"""Load the landed feeds into the match store, parents before children.

A row that names a league, team, player or match which is not stored is kept aside with the missing parent named, and
so is everything that hangs on it: the lineups of a rejected match are rejected too.  Loading the feeds again retries them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators.indexing import shared
from matchframe.plans.feed_sql import with_fixture_ctes
from matchframe.sources import feeds
from matchframe.sources.bucket_store import BucketedTable
from matchframe.sources.fixture_feed import fixture_teams, ingest_fixture_feed
from matchframe.sources.tables import read_table
from matchframe.streaming.sink import new_run_dir


@dataclass(frozen=True)
class StoreTable:
    """Key, columns that later loads overwrite, and the parents that a row may name: column -> table."""
    keys: tuple
    mutable: tuple
    parents: tuple = ()


_LEAGUE, _TEAM, _PLAYER, _MATCH = (("league_id", "leagues"), ("team_id", "teams"), ("player_id", "players"), ("match_id", "matches"))
STORE_TABLES = {
    "leagues": StoreTable(("league_id",), ("league_name", "country", "logo_url")),
    "teams": StoreTable(("team_id",), ("team_name", "stadium_name", "stadium_lat", "stadium_lon")),
    "players": StoreTable(("player_id",), ("age", "position")),
    "matches": StoreTable(("match_id",), ("home_goals", "away_goals", "match_status", "outcome", "outcome_numeric"),
                          (_LEAGUE, ("home_team_id", "teams"), ("away_team_id", "teams"))),
    "match_lineups": StoreTable(("match_id", "player_id"), (), (_MATCH, _PLAYER, _TEAM)),
    # injuries have no key of their own: a listing is told apart by its fetch, its content and its number among equal ones
    "injuries": StoreTable(("injury_key",), (), (_PLAYER, _TEAM, ("related_match_id", "matches"))),
    "player_season_stats": StoreTable(("player_id", "team_id", "league_id", "season"),
                                      ("appearances", "minutes", "goals", "assists", "rating"), (_PLAYER, _TEAM, _LEAGUE)),
    "match_weather": StoreTable(("match_id",), ("temperature", "weather_condition", "precipitation"), (_MATCH,)),
}


def injury_listings(injury_feed: DataFrame) -> DataFrame:
    """Injury rows under a key that is the same whenever the same fetches are loaded."""
    rows = feeds.injury_rows(injury_feed, keep=("fetched_at",)).drop("injury_id")
    content = F.sha2(F.to_json(F.struct(*sorted(rows.columns))), 256)
    number = F.row_number().over(Window.partitionBy("injury_key").orderBy(F.lit(1)))
    return rows.withColumn("injury_key", content).withColumn("injury_key", F.concat_ws("-", "injury_key", number))


def offered_rows(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """What the landed feeds offer to each store table."""
    read = {name: read_table(spark, root, name) for name in
            ("leagues", "teams", "fixture_feed", "lineup_feed", "player_feed", "injury_feed", "weather_feed")}
    matches = shared(ingest_fixture_feed(read["fixture_feed"]))
    lineups, injuries = shared(feeds.stored_lineups(read["lineup_feed"])), shared(injury_listings(read["injury_feed"]))
    known, played = read["teams"], matches.select(F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).distinct()
    named = fixture_teams(read["fixture_feed"]).join(played, "team_id", "left_semi")
    one_each = known.where("team_id is not null").groupBy("team_id").agg(F.max(F.struct(*[c for c in known.columns if c != "team_id"])).alias("t")).select("team_id", "t.*")
    teams = one_each.unionByName(named.join(known, "team_id", "left_anti"), allowMissingColumns=True)
    listed = (feeds.players_dimension(read["player_feed"]).select("player_id", "player_name", "age", "position", F.lit(0).alias("source"))
              .unionByName(lineups.select("player_id", "player_name", F.lit(1).alias("source")), allowMissingColumns=True)
              .unionByName(injuries.select("player_id", "player_name", F.lit(2).alias("source")), allowMissingColumns=True))
    players = (listed.where("player_id is not null").groupBy("player_id")
               .agg(F.min(F.struct("source", "player_name", "age", "position")).alias("p")).select("player_id", "p.player_name", "p.age", "p.position"))
    return {"leagues": read["leagues"], "teams": teams, "players": players, "matches": matches, "match_lineups": lineups, "injuries": injuries,
            "player_season_stats": feeds.player_season_stats(read["player_feed"]), "match_weather": feeds.weather_records(read["weather_feed"])}


def missing_parents(rows: DataFrame, parents, tables: dict[str, BucketedTable]) -> DataFrame:
    """``rows`` with ``missing``: the parents they name that are not stored, as 'matches 17'.  A null names nothing."""
    lacks = []
    for n, (column, parent) in enumerate(parents):
        stored = tables[parent].read()
        if stored is None:
            found = F.lit(False)
        else:
            ids = stored.select(F.col(tables[parent].keys[0]).alias(f"_id{n}"), F.lit(True).alias(f"_found{n}"))
            rows = rows.join(ids, F.col(column) == F.col(f"_id{n}"), "left").drop(f"_id{n}")
            found = F.coalesce(F.col(f"_found{n}"), F.lit(False))
        lacks.append(F.when(F.col(column).isNotNull() & ~found, F.concat(F.lit(f"{parent} "), F.col(column).cast("string"))))
    missing = F.array_distinct(F.array_compact(F.array(*lacks))) if lacks else F.array().cast("array<string>")
    return rows.withColumn("missing", missing).drop(*[f"_found{n}" for n in range(len(lacks))])


def open_store(spark: SparkSession, store_dir: str) -> dict[str, BucketedTable]:
    """The tables of the store below ``store_dir``, and ``rejected``: the rows kept aside."""
    tables = {name: BucketedTable(spark, f"{store_dir}/{name}", t.keys) for name, t in STORE_TABLES.items()}
    tables["rejected"] = BucketedTable(spark, f"{store_dir}/rejected", ("store_table", "row"))
    return tables


def load_feeds(spark: SparkSession, offered: dict[str, DataFrame], store_dir: str) -> DataFrame:
    """Upsert the offered rows into the store and report rows offered, stored and rejected per table.

    Rows that repeat a key are counted each and stored once.
    """
    tables, report = open_store(spark, store_dir), []
    for name, table in STORE_TABLES.items():
        rows = shared(missing_parents(offered[name], table.parents, tables))
        fits = F.size("missing") == 0
        total, stored = rows.agg(F.count(F.lit(1)), F.count_if(fits)).first()
        report.append((name, total, stored, total - stored))
        good, rest = rows.where(fits).drop("missing"), [c for c in offered[name].columns if c not in table.keys]
        if name == "leagues":  # the only table that is taken as landed
            good = good.groupBy(*table.keys).agg(F.max(F.struct(*rest)).alias("r")).select(*table.keys, "r.*")
        tables[name].upsert(good, table.mutable)
        if stored < total:
            aside = rows.where(~fits).select(F.lit(name).alias("store_table"), F.to_json(F.struct(*offered[name].columns)).alias("row"), "missing")
            tables["rejected"].upsert(aside.dropDuplicates(["store_table", "row"]), ("missing",))
    return spark.createDataFrame(report, "store_table string, offered long, stored long, rejected long")


def load_store(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Load every landed feed below ``root``; ``store_dir`` defaults to a new folder in the session's shared one."""
    return load_feeds(spark, offered_rows(spark, root), store_dir or new_run_dir(spark, "match_store"))


def _load_store_sql() -> str:
    from matchframe.plans import store

    def body(sql):  # the ingest queries as subqueries
        return f"({sql})"

    injuries = """SELECT r.player.id AS player_id, team_id, r.fixture.id AS related_match_id FROM (SELECT team_id,
      unnest(from_json(body, '{"response":[{"player":{"id":"BIGINT"},"fixture":{"id":"BIGINT"}}]}').response) AS r FROM injury_feed)"""
    ids = """SELECT unnest(from_json(body, '{"response":[{"player":{"id":"BIGINT"}}]}').response).player.id AS player_id FROM player_feed"""
    return f"""
WITH m AS MATERIALIZED {body(store.INGEST_FIXTURE_FEED_SQL)}, l AS MATERIALIZED {body(store.INGEST_LINEUP_FEED_SQL)}, i AS MATERIALIZED ({injuries}),
s AS MATERIALIZED {body(store.INGEST_PLAYER_FEED_SQL)}, w AS MATERIALIZED {body(store.INGEST_WEATHER_FEED_SQL)},
t AS (SELECT team_id FROM teams UNION SELECT home_team_id FROM m UNION SELECT away_team_id FROM m),
p AS (SELECT player_id FROM ({ids}) UNION SELECT player_id FROM l UNION SELECT player_id FROM i),
good AS MATERIALIZED (SELECT match_id FROM m WHERE league_id IS NULL OR league_id IN (SELECT league_id FROM leagues)),
checks AS (
  SELECT 'leagues' AS store_table, TRUE AS ok FROM leagues
  UNION ALL SELECT 'teams', TRUE FROM t WHERE team_id IS NOT NULL
  UNION ALL SELECT 'players', TRUE FROM p WHERE player_id IS NOT NULL
  UNION ALL SELECT 'matches', match_id IN (SELECT match_id FROM good) FROM m
  UNION ALL SELECT 'match_lineups', (match_id IS NULL OR match_id IN (SELECT match_id FROM good)) AND (team_id IS NULL OR team_id IN (SELECT team_id FROM t WHERE team_id IS NOT NULL)) FROM l
  UNION ALL SELECT 'injuries', (related_match_id IS NULL OR related_match_id IN (SELECT match_id FROM good))
    AND (team_id IS NULL OR team_id IN (SELECT team_id FROM t WHERE team_id IS NOT NULL)) FROM i
  UNION ALL SELECT 'player_season_stats', (league_id IS NULL OR league_id IN (SELECT league_id FROM leagues))
    AND (team_id IS NULL OR team_id IN (SELECT team_id FROM t WHERE team_id IS NOT NULL)) FROM s
  UNION ALL SELECT 'match_weather', match_id IS NULL OR match_id IN (SELECT match_id FROM good) FROM w
)
SELECT n.store_table, count(c.ok) AS offered, count(c.ok) FILTER (WHERE c.ok) AS stored, count(c.ok) FILTER (WHERE NOT c.ok) AS rejected
FROM (SELECT unnest([{', '.join(repr(n) for n in STORE_TABLES)}]) AS store_table) n LEFT JOIN checks c ON c.store_table = n.store_table GROUP BY 1"""


# Rows that each store table takes in and rejects, stated in DuckDB SQL over the landed tables.
LOAD_STORE_SQL = _load_store_sql()
