"""Fixture feed: fetched fixtures responses flattened into match states.

A round is fetched before kick-off and after, sometimes again weeks later, so
one fixture appears in several fetches.  The flattened objects keep the fetch
order (``fetched_at``, ``fetch_id``, position in the body) so every consumer can
pick the state it needs: the latest finished state, the earliest finished
state, or the latest state of any status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, MapType, StringType,
                               StructField, StructType)

from matchframe.functions.football import outcome_letter, outcome_numeric


def _struct(*fields):
    return StructType([StructField(n, t) for n, t in fields])


_TEAM = _struct(("id", LongType()), ("name", StringType()), ("logo", StringType()))
_SIDES_INT = _struct(("home", IntegerType()), ("away", IntegerType()))

# Declared schema of one fetched fixtures response.  from_json prunes the
# fields a query does not use, so declaring the whole payload costs nothing.
FIXTURE_BODY_SCHEMA = _struct(
    ("get", StringType()),
    ("parameters", MapType(StringType(), StringType())),
    ("results", LongType()),
    ("response", ArrayType(_struct(
        ("fixture", _struct(
            ("id", LongType()),
            ("date", StringType()),
            ("venue", _struct(("name", StringType()), ("city", StringType()))),
            ("status", _struct(("short", StringType()))),
        )),
        ("league", _struct(("id", LongType()), ("season", IntegerType()), ("round", StringType()))),
        ("teams", _struct(("home", _TEAM), ("away", _TEAM))),
        ("goals", _SIDES_INT),
        ("score", _struct(("halftime", _SIDES_INT))),
    ))),
)

# Order of fetches: later fetched_at wins, then the larger fetch_id, then the
# later position inside the body (a fixture listed twice in one body counts once).
FETCH_ORDER = ("fetched_at", "fetch_id", "pos")


def feed_as_of(feed: DataFrame, as_of=None) -> DataFrame:
    """The feed as it was known at ``as_of`` (fetches up to that instant); all of it when None.

    Replaying an earlier state lets fixture-scoring jobs be backtested: rounds
    fetched before kick-off and not yet re-fetched are unplayed as of then.
    """
    if as_of is None:
        return feed
    return feed.filter(F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz"))


def fixture_objects(feed: DataFrame) -> DataFrame:
    """One row per fixture object per fetched body, with typed match fields.

    ``kickoff`` is the instant of ``fixture.date`` (its offset applied);
    ``fixture_date`` is the local date-time written there (offset ignored) and
    ``match_date`` its local date.
    """
    parsed = feed.select(
        "fetch_id", "fetched_at",
        F.posexplode(F.from_json("body", FIXTURE_BODY_SCHEMA).getField("response")).alias("pos", "o"),
    )
    o = F.col("o")
    date_text = o["fixture"]["date"]
    return parsed.select(
        "fetch_id", "fetched_at", "pos",
        o["fixture"]["id"].alias("match_id"),
        date_text.try_cast("timestamp").alias("kickoff"),
        F.substring(date_text, 1, 19).try_cast("timestamp_ntz").alias("fixture_date"),
        F.substring(date_text, 1, 10).try_cast("date").alias("match_date"),
        o["fixture"]["venue"]["name"].alias("venue_name"),
        o["fixture"]["venue"]["city"].alias("venue_city"),
        o["fixture"]["status"]["short"].alias("match_status"),
        o["league"]["id"].alias("league_id"),
        o["league"]["season"].alias("season"),
        o["league"]["round"].alias("round"),
        o["teams"]["home"]["id"].alias("home_team_id"),
        o["teams"]["home"]["name"].alias("home_team_name"),
        o["teams"]["home"]["logo"].alias("home_team_logo"),
        o["teams"]["away"]["id"].alias("away_team_id"),
        o["teams"]["away"]["name"].alias("away_team_name"),
        o["teams"]["away"]["logo"].alias("away_team_logo"),
        o["goals"]["home"].alias("home_goals"),
        o["goals"]["away"].alias("away_goals"),
        o["score"]["halftime"]["home"].alias("home_halftime_goals"),
        o["score"]["halftime"]["away"].alias("away_halftime_goals"),
    )


MATCH_FIELDS = (
    "kickoff", "fixture_date", "match_date", "venue_name", "venue_city", "match_status",
    "league_id", "season", "round", "home_team_id", "away_team_id", "home_goals",
    "away_goals", "home_halftime_goals", "away_halftime_goals",
)


def _pick(objects: DataFrame, fields, latest: bool) -> DataFrame:
    """Per match_id, the fields of its latest (or earliest) object in fetch order.

    A grouped max_by/min_by: partial aggregation runs before the shuffle, and
    each fixture contributes a handful of rows, so no group grows large.
    """
    order = F.struct(*FETCH_ORDER)
    payload = F.struct(*fields)
    agg = F.max_by(payload, order) if latest else F.min_by(payload, order)
    return objects.groupBy("match_id").agg(agg.alias("s")).select("match_id", "s.*")


def latest_finished(objects: DataFrame, fields=MATCH_FIELDS) -> DataFrame:
    """Stored matches: one row per fixture id that is ever FT, from its latest FT object."""
    return _pick(objects.filter(F.col("match_status") == "FT"), fields, latest=True)


# Fields the history jobs read; a narrower max_by payload keeps the shuffle small.
HISTORY_FIELDS = ("kickoff", "match_date", "fixture_date", "league_id", "season", "home_team_id",
                  "away_team_id", "home_goals", "away_goals")


def stored_matches(feed: DataFrame, fields=MATCH_FIELDS) -> DataFrame:
    """Latest finished state of every fixture that was ever FT, with its outcome."""
    m = latest_finished(fixture_objects(feed), fields)
    return m.withColumn("outcome", outcome_letter("home_goals", "away_goals"))


def finished_objects(feed: DataFrame) -> DataFrame:
    """What stored and played matches are made from; keep it when a job needs both, so that bodies are parsed once."""
    return fixture_objects(feed).filter(F.col("match_status") == "FT").select(*FETCH_ORDER, "match_id", *MATCH_FIELDS)


def played_matches(feed: DataFrame, fields=HISTORY_FIELDS) -> DataFrame:
    """Stored matches whose latest finished state has both goals: the history of every feature."""
    return (stored_matches(feed, fields)
            .filter(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()))


def played_from(objects: DataFrame, fields=HISTORY_FIELDS) -> DataFrame:
    """``played_matches`` of finished fixture objects."""
    m = latest_finished(objects, fields).withColumn("outcome", outcome_letter("home_goals", "away_goals"))
    return m.filter(F.col("outcome").isNotNull())


def latest_states(feed: DataFrame, fields=MATCH_FIELDS) -> DataFrame:
    """Every fixture as its latest fetch has it, whatever its status."""
    return _pick(fixture_objects(feed), fields, latest=True)


def unplayed_fixtures(feed: DataFrame) -> DataFrame:
    """Fixtures whose latest object of any status is NS (not started)."""
    return latest_states(feed).filter(F.col("match_status") == "NS")


def ingest_fixture_feed(feed: DataFrame) -> DataFrame:
    """Match store rows from the fixture feed, applying late results as upserts.

    Results (goals, half-time goals, status, outcome) come from each fixture's
    latest finished fetch; date, round, venue and teams from its earliest one.
    Rerunning over the same fetches yields the same rows.
    """
    return stored_from(finished_objects(feed))


def stored_from(ft: DataFrame) -> DataFrame:
    """``ingest_fixture_feed`` of finished fixture objects."""
    order = F.struct(*FETCH_ORDER)
    result = F.struct("league_id", "season", "home_goals", "away_goals", "home_halftime_goals",
                      "away_halftime_goals", "match_status")
    first = F.struct("fixture_date", "round", "venue_name", "venue_city", "home_team_id", "away_team_id")
    merged = (ft.groupBy("match_id")
              .agg(F.max_by(result, order).alias("r"), F.min_by(first, order).alias("f"))
              .select("match_id", "f.*", "r.*"))
    outcome = outcome_letter("home_goals", "away_goals")
    return merged.select(
        "match_id", "fixture_date", "league_id", "season", "round", "venue_name", "venue_city",
        "home_team_id", "away_team_id", "home_goals", "away_goals", "home_halftime_goals",
        "away_halftime_goals", "match_status", outcome.alias("outcome"),
        outcome_numeric(outcome).alias("outcome_numeric"),
    )


def fixture_teams(feed: DataFrame) -> DataFrame:
    """Team dimension rows (id, name, logo) from both sides of every fixture, latest fetch winning."""
    objs = fixture_objects(feed)
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team_name").alias("team_name"),
                 F.col("home_team_logo").alias("logo_url")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team_name").alias("team_name"),
                 F.col("away_team_logo").alias("logo_url")),
    )
    rows = objs.select(*FETCH_ORDER, F.inline(sides)).filter(F.col("team_id").isNotNull())
    return (rows.groupBy("team_id")
            .agg(F.max_by(F.struct("team_name", "logo_url"), F.struct(*FETCH_ORDER)).alias("t"))
            .select("team_id", "t.*"))
