"""Lineup, player, injury, weather and odds feeds: declared payload schemas and flatteners.

Each feed row carries one fetched JSON body.  Bodies are parsed with a
declared nested schema (``from_json``), lists are exploded with their
position so "first in the body" rules stay exact, and the store semantics of
each feed (insert-if-absent, upsert, append) are plain aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)


def _s(*fields):
    return StructType([StructField(n, t) for n, t in fields])


_LINEUP_PLAYER = _s(("player", _s(("id", LongType()), ("name", StringType()), ("number", IntegerType()),
                                  ("pos", StringType()), ("grid", StringType()))))
LINEUP_BODY_SCHEMA = _s(("response", ArrayType(_s(
    ("team", _s(("id", LongType()), ("name", StringType()))),
    ("formation", StringType()),
    ("startXI", ArrayType(_LINEUP_PLAYER)),
    ("substitutes", ArrayType(_LINEUP_PLAYER)),
))))

PLAYER_BODY_SCHEMA = _s(("response", ArrayType(_s(
    ("player", _s(("id", LongType()), ("name", StringType()), ("age", IntegerType()))),
    ("statistics", ArrayType(_s(
        ("team", _s(("id", LongType()), ("name", StringType()))),
        ("league", _s(("id", LongType()), ("season", IntegerType()))),
        ("games", _s(("position", StringType()), ("rating", StringType()), ("appearences", IntegerType()),
                     ("minutes", IntegerType()))),
        ("goals", _s(("total", IntegerType()), ("assists", IntegerType()))),
        ("shots", _s(("total", IntegerType()), ("on", IntegerType()))),
        ("passes", _s(("total", IntegerType()), ("accuracy", IntegerType()))),
        ("tackles", _s(("total", IntegerType()))),
        ("duels", _s(("won", IntegerType()))),
        ("cards", _s(("yellow", IntegerType()), ("red", IntegerType()))),
    ))),
))))

INJURY_BODY_SCHEMA = _s(("results", LongType()), ("response", ArrayType(_s(
    ("player", _s(("id", LongType()), ("name", StringType()), ("photo", StringType()), ("type", StringType()),
                  ("reason", StringType()))),
    ("team", _s(("id", LongType()), ("name", StringType()))),
    ("fixture", _s(("id", LongType()))),
    ("league", _s(("name", StringType()), ("season", IntegerType()))),
))))

WEATHER_BODY_SCHEMA = _s(
    ("main", _s(("temp", DoubleType()), ("feels_like", DoubleType()), ("humidity", IntegerType()))),
    ("weather", ArrayType(_s(("main", StringType()), ("description", StringType())))),
    ("wind", _s(("speed", DoubleType()))),
    ("clouds", _s(("all", IntegerType()))),
    ("rain", _s(("1h", DoubleType()))),
)

ODDS_BODY_SCHEMA = _s(
    ("id", StringType()), ("sport_key", StringType()), ("commence_time", StringType()),
    ("home_team", StringType()), ("away_team", StringType()),
    ("bookmakers", ArrayType(_s(
        ("key", StringType()), ("title", StringType()),
        ("markets", ArrayType(_s(
            ("key", StringType()), ("last_update", StringType()),
            ("outcomes", ArrayType(_s(("name", StringType()), ("price", DoubleType()), ("point", DoubleType())))),
        ))),
    ))),
)


# --- lineups ------------------------------------------------------------------------------

def lineup_entries(lineup_feed: DataFrame) -> DataFrame:
    """One row per listed player of every lineup body: starters (grid kept) and substitutes
    (grid null), with team, formation and the player's order within the body."""
    teams = lineup_feed.select(
        "match_id", "fetched_at",
        F.posexplode(F.from_json("body", LINEUP_BODY_SCHEMA).getField("response")).alias("tpos", "t"))
    lists = F.array(
        F.struct(F.lit(0).alias("lpos"), F.lit(True).alias("is_starter"), F.col("t.startXI").alias("players")),
        F.struct(F.lit(1).alias("lpos"), F.lit(False).alias("is_starter"), F.col("t.substitutes").alias("players")),
    )
    per_list = teams.select("match_id", "fetched_at", "tpos", F.col("t.team.id").alias("team_id"),
                            F.col("t.formation").alias("formation"), F.inline(lists))
    players = per_list.select("match_id", "fetched_at", "tpos", "team_id", "formation", "lpos", "is_starter",
                              F.posexplode("players").alias("ppos", "p"))
    return players.select(
        "match_id", "fetched_at", "tpos", "lpos", "ppos", "team_id",
        F.col("p.player.id").alias("player_id"), F.col("p.player.name").alias("player_name"),
        F.col("p.player.number").alias("shirt_number"), F.col("p.player.pos").alias("position"),
        F.when(F.col("is_starter"), F.col("p.player.grid")).alias("grid"),
        "formation", "is_starter",
    )


LINEUP_COLUMNS = ("match_id", "team_id", "player_id", "player_name", "shirt_number", "position", "grid",
                  "formation", "is_starter")


def stored_lineups(lineup_feed: DataFrame) -> DataFrame:
    """The lineup table: starters only, the earliest fetch winning per (match, player)."""
    starters = lineup_entries(lineup_feed).filter(F.col("is_starter"))
    order = F.struct("fetched_at", "tpos", "lpos", "ppos")
    first = starters.groupBy("match_id", "player_id").agg(
        F.min_by(F.struct(*[c for c in LINEUP_COLUMNS if c not in ("match_id", "player_id")]), order).alias("r"))
    return first.select("match_id", "r.team_id", "player_id", *[f"r.{c}" for c in LINEUP_COLUMNS[3:]])


# --- players ------------------------------------------------------------------------------

COUNTERS = {
    "appearances": ("games", "appearences"), "minutes": ("games", "minutes"), "goals": ("goals", "total"),
    "assists": ("goals", "assists"), "shots": ("shots", "total"), "shots_on_target": ("shots", "on"),
    "passes": ("passes", "total"), "pass_accuracy": ("passes", "accuracy"), "tackles": ("tackles", "total"),
    "duels_won": ("duels", "won"), "yellow_cards": ("cards", "yellow"), "red_cards": ("cards", "red"),
}


def player_entries(player_feed: DataFrame) -> DataFrame:
    """One row per player response: the player and the first statistics entry only."""
    resp = player_feed.select("fetched_at", "body",
                              F.explode(F.from_json("body", PLAYER_BODY_SCHEMA).getField("response")).alias("r"))
    st = F.get(F.col("r.statistics"), 0)
    return resp.select(
        "fetched_at", "body",
        F.col("r.player.id").alias("player_id"), F.col("r.player.name").alias("player_name"),
        F.col("r.player.age").alias("age"),
        st["team"]["id"].alias("team_id"), st["league"]["id"].alias("league_id"),
        st["league"]["season"].alias("season"),
        st["games"]["position"].alias("position"),
        st["games"]["rating"].try_cast("double").alias("rating"),
        *[F.coalesce(st[a][b], F.lit(0)).alias(name) for name, (a, b) in COUNTERS.items()],
    )


PLAYER_STAT_COLUMNS = ("player_id", "team_id", "league_id", "season", "player_name", "age", "position", "rating",
                       *COUNTERS)


def player_season_stats(player_feed: DataFrame) -> DataFrame:
    """Season statistics per (player, team, league, season), the latest fetch winning."""
    e = player_entries(player_feed)
    keys = ["player_id", "team_id", "league_id", "season"]
    rest = [c for c in PLAYER_STAT_COLUMNS if c not in keys]
    latest = e.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "body")).alias("r"))
    return latest.select(*keys, *[f"r.{c}" for c in rest])


def players_dimension(player_feed: DataFrame) -> DataFrame:
    """The players table (id, name, age, position), the latest fetch winning."""
    e = player_entries(player_feed)
    return (e.groupBy("player_id")
            .agg(F.max_by(F.struct("player_name", "age", "position"), F.struct("fetched_at", "body")).alias("r"))
            .select("player_id", "r.*"))


# --- injuries -----------------------------------------------------------------------------

def injury_rows(injury_feed: DataFrame, first_id: int = 1, keep=()) -> DataFrame:
    """One appended row per listed injury per fetch, dated by the collection date.

    Ids are ``first_id`` plus a partition-local increasing id: unique and
    greater than any id below ``first_id`` without a single-task row count.
    ``keep`` names columns of the feed to carry along.
    """
    resp = injury_feed.select("team_id", "fetched_at",
                              F.explode(F.from_json("body", INJURY_BODY_SCHEMA).getField("response")).alias("r"))
    return resp.select(
        (F.lit(first_id) + F.monotonically_increasing_id()).alias("injury_id"),
        F.col("r.player.id").alias("player_id"), F.col("r.player.name").alias("player_name"),
        "team_id", F.col("r.player.type").alias("injury_type"), F.col("r.player.reason").alias("injury_reason"),
        F.to_date("fetched_at").alias("injury_date"), F.lit(None).cast("date").alias("expected_return_date"),
        F.col("r.fixture.id").alias("related_match_id"), *keep,
    )


# --- weather ------------------------------------------------------------------------------

WEATHER_COLUMNS = ("match_id", "temperature", "feels_like", "humidity", "weather_condition", "weather_description",
                   "wind_speed", "cloud_cover", "precipitation")


def weather_records(weather_feed: DataFrame) -> DataFrame:
    """The weather table: one record per match; temperature, condition and precipitation from the
    latest fetch, the other fields from the earliest (equal times: later row in table order wins)."""
    w = F.from_json("body", WEATHER_BODY_SCHEMA)
    first = F.get(w["weather"], 0)
    rows = weather_feed.select(
        "match_id", "fetched_at",
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
        w["main"]["temp"].alias("temperature"), w["main"]["feels_like"].alias("feels_like"),
        w["main"]["humidity"].alias("humidity"), first["main"].alias("weather_condition"),
        first["description"].alias("weather_description"), w["wind"]["speed"].alias("wind_speed"),
        w["clouds"]["all"].alias("cloud_cover"),
        F.coalesce(w["rain"]["1h"], F.lit(0.0)).alias("precipitation"),
    )
    order = F.struct("fetched_at", "_file", "_row")
    merged = rows.groupBy("match_id").agg(
        F.max_by(F.struct("temperature", "weather_condition", "precipitation"), order).alias("late"),
        F.min_by(F.struct("feels_like", "humidity", "weather_description", "wind_speed", "cloud_cover"),
                 F.struct(F.col("fetched_at"), F.struct(F.col("_file"), -F.col("_row")))).alias("early"),
    )
    return merged.select(
        "match_id", "late.temperature", "early.feels_like", "early.humidity", "late.weather_condition",
        "early.weather_description", "early.wind_speed", "early.cloud_cover", "late.precipitation")


# --- odds ---------------------------------------------------------------------------------

def odds_prices(odds_feed: DataFrame) -> DataFrame:
    """Every head-to-head price of every snapshot, with its side (home, away, draw)."""
    b = F.from_json("body", ODDS_BODY_SCHEMA)
    snaps = odds_feed.select("event_id", "fetched_at", b.alias("b"))
    books = snaps.select("event_id", "fetched_at", F.col("b.commence_time").alias("commence_time"),
                         F.col("b.home_team").alias("home_team"), F.col("b.away_team").alias("away_team"),
                         F.explode("b.bookmakers").alias("bk"))
    markets = books.select("event_id", "fetched_at", "commence_time", "home_team", "away_team",
                           F.col("bk.key").alias("bookmaker"), F.explode("bk.markets").alias("m"))
    h2h = markets.filter(F.col("m.key") == "h2h")
    outs = h2h.select("event_id", "fetched_at", "commence_time", "home_team", "away_team", "bookmaker",
                      F.explode("m.outcomes").alias("o"))
    side = (F.when(F.col("o.name") == F.col("home_team"), "home")
            .when(F.col("o.name") == F.col("away_team"), "away")
            .when(F.col("o.name") == "Draw", "draw"))
    return outs.select("event_id", "fetched_at", "commence_time", "home_team", "away_team", "bookmaker",
                       side.alias("side"), F.col("o.price").alias("price")).filter(F.col("side").isNotNull())


def event_consensus(odds_feed: DataFrame) -> DataFrame:
    """Per odds event, mean home, draw and away prices over bookmakers in its latest snapshot."""
    latest = (odds_feed.groupBy("event_id").agg(F.max("fetched_at").alias("fetched_at")))
    snap = odds_feed.join(latest, ["event_id", "fetched_at"], "left_semi")
    prices = odds_prices(snap)
    agg = prices.groupBy("event_id").agg(
        F.first("commence_time").alias("commence_time"), F.first("home_team").alias("home_team"),
        F.first("away_team").alias("away_team"),
        F.avg(F.when(F.col("side") == "home", F.col("price"))).alias("home_odds"),
        F.avg(F.when(F.col("side") == "draw", F.col("price"))).alias("draw_odds"),
        F.avg(F.when(F.col("side") == "away", F.col("price"))).alias("away_odds"),
        F.countDistinct("bookmaker").cast("int").alias("n_bookmakers"),
    )
    return agg.filter(F.col("home_odds").isNotNull() & F.col("away_odds").isNotNull()).select(
        "event_id", F.substring("commence_time", 1, 10).try_cast("date").alias("match_date"),
        "home_team", "away_team", "home_odds", "draw_odds", "away_odds", "n_bookmakers")
