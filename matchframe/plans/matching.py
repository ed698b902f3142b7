"""Jobs that reconcile outside data with the match store: team names, odds, training sets,
match documents and fixture rating inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators.elo import elo_ratings
from matchframe.operators.head_to_head import head_to_head_features
from matchframe.operators.history import team_rows
from matchframe.operators.indexing import shared
from matchframe.operators.names import resolve_names
from matchframe.operators.odds import consensus_prices, odds_features
from matchframe.plans import store
from matchframe.plans.features import features_goals
from matchframe.plans.form import totals_before
from matchframe.plans.players import IMPACT_COLUMNS, impact_of
from matchframe.sources import feeds
from matchframe.sources import season_files as sf
from matchframe.sources.feeds import ODDS_BODY_SCHEMA
from matchframe.sources.fixture_feed import feed_as_of, finished_objects, played_from, played_matches, stored_from, unplayed_fixtures
from matchframe.sources.tables import read_table


def odds_source_names(odds_feed: DataFrame) -> DataFrame:
    b = odds_feed.select(F.from_json("body", ODDS_BODY_SCHEMA).alias("b"))
    return b.select(F.explode(F.array("b.home_team", "b.away_team")).alias("source_name")).filter(
        F.col("source_name").isNotNull())


def resolve_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Every odds-provider team name mapped onto a canonical team: exact ignoring case, else the best
    gestalt ratio (fuzzy at 0.6 or above, else unmatched with its best score)."""
    return resolve_names(odds_source_names(read_table(spark, root, "odds_feed")), read_table(spark, root, "teams"))


def unmatched_names(resolved: DataFrame) -> DataFrame:
    """The report of names that found no canonical team."""
    return resolved.filter(F.col("method") == "unmatched")


def season_odds_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Season-file consensus odds keyed by date and canonical team ids (names resolved as above)."""
    kept = shared(sf.kept_rows(read_table(spark, root, "season_rows")))
    odds = consensus_prices(kept)
    names = kept.select(F.explode(F.array("home_team", "away_team")).alias("source_name"))
    ids = resolve_names(names, read_table(spark, root, "teams")).filter(F.col("team_id").isNotNull())
    home = ids.select(F.col("source_name").alias("home_team"), F.col("team_id").alias("home_team_id"))
    away = ids.select(F.col("source_name").alias("away_team"), F.col("team_id").alias("away_team_id"))
    mapped = odds.join(home, "home_team").join(away, "away_team")
    # one price set per (date, home id, away id)
    return (mapped.groupBy("match_date", "home_team_id", "away_team_id")
            .agg(F.max_by(F.struct(F.col("home_odds_avg").alias("home_odds"), F.col("draw_odds_avg").alias("draw_odds"),
                                   F.col("away_odds_avg").alias("away_odds")),
                          F.struct("home_team", "away_team")).alias("o"))
            .select("match_date", "home_team_id", "away_team_id", "o.*"))


def reconcile_results(spark: SparkSession, root: str) -> DataFrame:
    """Every match of the season files beside the feed match it meets, and every feed match that none of them meets, with how they compare."""
    files = shared(sf.season_matches(read_table(spark, root, "season_rows")).select("match_date", "home_team", "away_team", "home_goals", "away_goals"))
    return beside_feed(spark, root, files, store.ingest_fixture_feed_job(spark, root))


def beside_feed(spark: SparkSession, root: str, files: DataFrame, matches: DataFrame) -> DataFrame:
    """``reconcile_results`` of given file matches and stored ``matches``."""
    names = files.select(F.explode(F.array("home_team", "away_team")).alias("source_name"))
    teams = shared(resolve_names(names, read_table(spark, root, "teams")).where("team_id is not null").select("source_name", "team_id"))
    feed = matches.select(
        "match_id", F.to_date("fixture_date").alias("match_date"), "home_team_id", "away_team_id", "home_goals", "away_goals")
    return compare_results(files, teams, shared(feed))


def compare_results(files: DataFrame, teams: DataFrame, feed: DataFrame) -> DataFrame:
    """``reconcile_results`` of file matches, their names' teams (source_name, team_id) and feed matches."""
    def team(side):
        return teams.select(F.col("source_name").alias(f"{side}_team"), F.col("team_id").alias(f"{side}_team_id"))

    keys = ["match_date", "home_team_id", "away_team_id"]
    goals = [F.col(f"{side}_goals").alias(f"feed_{side}_goals") for side in ("home", "away")]
    first = feed.groupBy(*keys).agg(F.min_by(F.struct("match_id", *goals), "match_id").alias("m")).select(*keys, "m.*")
    met = shared(files.select("match_date", "home_team", "away_team", *[F.col(f"{side}_goals").alias(f"file_{side}_goals") for side in ("home", "away")])
                 .join(team("home"), "home_team", "left").join(team("away"), "away_team", "left").join(first, keys, "left"))
    equal = (F.col("file_home_goals") == F.col("feed_home_goals")) & (F.col("file_away_goals") == F.col("feed_away_goals"))
    status = (F.when(F.col("home_team_id").isNull() | F.col("away_team_id").isNull(), "unmapped").when(F.col("match_id").isNull(), "missing_in_feed")
              .when(equal, "agree").otherwise("differ"))
    columns = ["match_date", "home_team", "away_team", "match_id", "file_home_goals", "file_away_goals", "feed_home_goals", "feed_away_goals", "status"]
    alone = feed.select("match_date", "match_id", *goals, F.lit("missing_in_files").alias("status")).join(met.select("match_id"), "match_id", "left_anti")
    return met.withColumn("status", status).select(*columns).unionByName(alone, allowMissingColumns=True)


def features_with_odds(spark: SparkSession, root: str) -> DataFrame:
    """The goal-feature table with mapped consensus odds and five derived odds features attached;
    ``has_odds`` marks the with-odds subset, ``odds_match_rate`` reports the share."""
    goals = features_goals(spark, root)
    odds = season_odds_by_team(spark, root)
    j = goals.join(odds, ["match_date", "home_team_id", "away_team_id"], "left")
    return odds_features(j).withColumn("has_odds", F.col("home_odds").isNotNull())


def odds_match_rate(with_odds: DataFrame) -> DataFrame:
    return with_odds.agg(F.count(F.lit(1)).alias("matches"), F.count_if("has_odds").alias("with_odds"),
                         (F.count_if("has_odds") / F.count(F.lit(1))).alias("match_rate"))


def training_dataset(spark: SparkSession, root: str, start_date=None, end_date=None, leagues=None) -> DataFrame:
    """Finished matches with an outcome, left-joined to both sides' stored form, the head-to-head
    record, weather and player impact; optional inclusive dates and league list."""
    objects = shared(finished_objects(read_table(spark, root, "fixture_feed")))
    played = shared(played_from(objects))
    m = stored_from(objects).filter(F.col("outcome").isNotNull())
    d = F.to_date("fixture_date")
    if start_date:
        m = m.filter(d >= F.lit(start_date).cast("date"))
    if end_date:
        m = m.filter(d <= F.lit(end_date).cast("date"))
    if leagues:
        m = m.filter(F.col("league_id").isin(list(leagues)))
    weather = store.ingest_weather_feed(spark, root).select("match_id", "temperature", "humidity", "wind_speed",
                                                            "precipitation", "weather_condition")
    out = m.join(totals_before(played), "match_id", "left").join(head_to_head_features(played), "match_id", "left").join(weather, "match_id", "left")
    impact = shared(impact_of(spark, root, objects))
    for side in ("home", "away"):
        mine = impact.select("match_id", F.col("team_id").alias(f"{side}_team_id"), *[F.col(c).alias(f"{side}_{c}") for c in IMPACT_COLUMNS])
        out = out.join(mine, ["match_id", f"{side}_team_id"], "left")
    return out.select(*m.columns, *[c for c in out.columns if c not in m.columns])


def match_documents(spark: SparkSession, root: str, starters_with_stats: int = 3) -> DataFrame:
    """One nested JSON document per stored match: facts, both lineups, each side's injuries,
    weather and the season statistics of each side's first three listed starters.

    Child tables are grouped per (match, team) - lineup- and injury-sized groups -
    and attached with left joins, then serialised with ``to_json``.
    """
    matches = store.ingest_fixture_feed_job(spark, root)
    entries = feeds.lineup_entries(read_table(spark, root, "lineup_feed")).filter(F.col("is_starter"))
    order = F.struct("fetched_at", "tpos", "lpos", "ppos")
    starters = (entries.groupBy("match_id", "player_id")
                .agg(F.min_by(F.struct("team_id", "player_name", "shirt_number", "position", "grid", "formation",
                                       "tpos", "ppos", "fetched_at"), order).alias("s"))
                .select("match_id", "player_id", "s.*"))
    lineups = starters.groupBy("match_id", "team_id").agg(
        F.first("formation").alias("formation"),
        F.array_sort(F.collect_list(F.struct("ppos", "player_id", "player_name", "shirt_number", "position", "grid")))
        .alias("players"))
    stats = feeds.player_season_stats(read_table(spark, root, "player_feed"))
    w = Window.partitionBy("match_id", "team_id").orderBy("ppos")
    first3 = (starters.withColumn("k", F.row_number().over(w)).filter(F.col("k") <= starters_with_stats)
              .join(matches.select("match_id", "season"), "match_id")
              .join(stats.drop("player_name"), ["player_id", "team_id", "season"], "left"))
    key_stats = first3.groupBy("match_id", "team_id").agg(
        F.array_sort(F.collect_list(F.struct("k", "player_id", "player_name", "appearances", "minutes", "goals",
                                             "assists", "rating"))).alias("key_players"))
    injuries = store.active_injuries(spark, root).groupBy("match_id", "team_id").agg(
        F.collect_list(F.struct("player_id", "player_name", "injury_type", "injury_reason", "latest_report"))
        .alias("injuries"))
    weather = store.ingest_weather_feed(spark, root)
    side_info = lineups.join(key_stats, ["match_id", "team_id"], "full").join(injuries, ["match_id", "team_id"], "full")

    def side(prefix, id_col):
        return side_info.select("match_id", F.col("team_id").alias(id_col),
                                F.struct("formation", "players", "key_players", "injuries").alias(prefix))

    doc = (matches.join(side("home", "home_team_id"), ["match_id", "home_team_id"], "left")
           .join(side("away", "away_team_id"), ["match_id", "away_team_id"], "left")
           .join(weather, "match_id", "left"))
    body = F.struct(
        F.struct("match_id", "fixture_date", "league_id", "season", "round", "venue_name", "venue_city",
                 "home_team_id", "away_team_id", "home_goals", "away_goals", "match_status", "outcome").alias("match"),
        F.col("home").alias("home"), F.col("away").alias("away"),
        F.struct(*[c for c in feeds.WEATHER_COLUMNS if c != "match_id"]).alias("weather"))
    return doc.select("match_id", F.to_json(body).alias("document"))


def fixture_rating_features(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """For every unplayed fixture, twelve rating and form inputs from each side's latest state:
    Elo going into its latest match, last-five goal means, form and match count, with the Elo gap
    and expectation.  Fixtures with a team lacking any played match are left out (see rejects)."""
    feed = feed_as_of(read_table(spark, root, "fixture_feed"), as_of)
    played = shared(played_matches(feed))
    state = _team_state(played)
    fx = unplayed_fixtures(feed).select("match_id", "fixture_date", "league_id", "home_team_id", "away_team_id")

    def side(prefix, id_col):
        return state.select(F.col("team_id").alias(id_col), *[F.col(c).alias(f"{prefix}_{c}") for c in
                                                              ("elo", "gf5", "ga5", "form", "matches")])

    j = fx.join(side("home", "home_team_id"), "home_team_id").join(side("away", "away_team_id"), "away_team_id")
    e = 1 / (1 + F.pow(F.lit(10.0), (F.col("away_elo") - F.col("home_elo") - 100) / 400))
    return j.select("match_id", "fixture_date", "league_id", "home_team_id", "away_team_id", "home_elo", "away_elo",
                    (F.col("home_elo") - F.col("away_elo")).alias("elo_diff"), e.alias("home_win_prob"),
                    "home_gf5", "home_ga5", "away_gf5", "away_ga5", "home_form", "away_form", "home_matches",
                    "away_matches")


def _team_state(played: DataFrame) -> DataFrame:
    rated = elo_ratings(played)
    sides = F.array(F.struct(F.col("home_team_id").alias("team_id"), F.col("home_elo_before").alias("elo")),
                    F.struct(F.col("away_team_id").alias("team_id"), F.col("away_elo_before").alias("elo")))
    elo = (rated.select("match_id", "kickoff", F.inline(sides)).groupBy("team_id")
           .agg(F.max_by("elo", F.struct("kickoff", "match_id")).alias("elo")))
    rows = team_rows(played)
    w = Window.partitionBy("team_id").orderBy(F.desc("kickoff"), F.desc("match_id"))
    recent = rows.withColumn("rn", F.row_number().over(w)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("team_id")))
    form = recent.filter("rn <= 5").groupBy("team_id").agg(
        F.avg("gf").alias("gf5"), F.avg("ga").alias("ga5"), F.max("n").cast("int").alias("matches"))
    form = form.withColumn("form", F.greatest(F.lit(0.0), F.col("gf5") - F.col("ga5")))
    return form.join(elo, "team_id")


def fixture_rejects(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Unplayed fixtures refused for scoring because a team has no played match."""
    feed = feed_as_of(read_table(spark, root, "fixture_feed"), as_of)
    known = played_matches(feed).select(F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).distinct()
    fx = unplayed_fixtures(feed).select("match_id", "home_team_id", "away_team_id")
    ok = (fx.join(known.withColumnRenamed("team_id", "home_team_id"), "home_team_id", "left_semi")
          .join(known.withColumnRenamed("team_id", "away_team_id"), "away_team_id", "left_semi"))
    return fx.join(ok.select("match_id"), "match_id", "left_anti")


def unmatched_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Odds-provider names that found no canonical team, with their best score."""
    return unmatched_names(resolve_team_names(spark, root))


def odds_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many goal-feature rows found season-file odds: matches, with odds, match rate."""
    return odds_match_rate(features_with_odds(spark, root))


def _training_dataset_sql() -> str:
    from matchframe.plans.form import FORM_TOTALS_SQL, HEAD_TO_HEAD_SQL
    from matchframe.plans.players import PLAYER_IMPACT_FEATURES_SQL
    from matchframe.plans.store import INGEST_FIXTURE_FEED_SQL, INGEST_WEATHER_FEED_SQL
    impact = ",\n  ".join(f"{side[0]}i.{c} AS {side}_{c}" for side in ("home", "away") for c in IMPACT_COLUMNS)
    return f"""
WITH impact AS MATERIALIZED ({PLAYER_IMPACT_FEATURES_SQL})
SELECT m.*, f.* EXCLUDE (match_id), h.* EXCLUDE (match_id), w.temperature, w.humidity, w.wind_speed, w.precipitation,
  w.weather_condition, {impact}
FROM ({INGEST_FIXTURE_FEED_SQL}) m
LEFT JOIN ({FORM_TOTALS_SQL}) f ON f.match_id = m.match_id
LEFT JOIN ({HEAD_TO_HEAD_SQL}) h ON h.match_id = m.match_id
LEFT JOIN ({INGEST_WEATHER_FEED_SQL}) w ON w.match_id = m.match_id
LEFT JOIN impact hi ON hi.match_id = m.match_id AND hi.team_id = m.home_team_id
LEFT JOIN impact ai ON ai.match_id = m.match_id AND ai.team_id = m.away_team_id
WHERE m.outcome IS NOT NULL"""


# The whole training set (no date or league filter), stated in DuckDB SQL over the landed tables.
TRAINING_DATASET_SQL = _training_dataset_sql()
