"""What a side misses and fields in a match: key players, positions and ratings, known before kick-off."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.indexing import shared
from matchframe.plans.store import injured_on_match_day
from matchframe.sources import feeds
from matchframe.sources.fixture_feed import finished_objects, latest_finished, stored_from
from matchframe.sources.store import write_table
from matchframe.sources.tables import read_table

POSITIONS = {"defenders": "Defender", "midfielders": "Midfielder", "forwards": "Attacker"}
IMPACT_COLUMNS = ("missing_key_players", *[f"missing_{p}" for p in POSITIONS], "avg_rating_of_missing", "avg_rating_of_lineup")


def key_players_before(starts: DataFrame, dates: DataFrame, top: int = 3) -> DataFrame:
    """For every (team_id, match_date) of ``dates``: the ``top`` players with most starts on earlier dates, ties to the smaller id.

    ``starts`` has one row per start (team_id, match_date, player_id).  Each team's dates pass by in order and only its counts so far are kept.
    A player enters the leading group only by starting, so a date costs as much as its starters.
    """
    days = (dates.select("team_id", "match_date", F.lit(None).cast("long").alias("player_id")).unionByName(starts.select("team_id", "match_date", "player_id"))
            .where("team_id is not null and match_date is not null").groupBy("team_id", "match_date").agg(F.collect_list("player_id").alias("players")))

    def fold(batches):
        team, counts, leaders = None, {}, []
        for batch in batches:
            out = []
            for team_id, players in zip(batch["team_id"], batch["players"]):
                if team_id != team:
                    team, counts, leaders = team_id, {}, []
                out.append(leaders)
                for p in players:
                    counts[p] = counts.get(p, 0) + 1
                if len(players):
                    leaders = heapq.nsmallest(top, {*leaders, *players}, key=lambda p: (-counts[p], p))
            yield pd.DataFrame({"team_id": batch["team_id"], "match_date": batch["match_date"], "key_players": out})

    return (days.repartition("team_id").sortWithinPartitions("team_id", "match_date")
            .mapInPandas(fold, "team_id long, match_date date, key_players array<long>"))


def player_impact(matches: DataFrame, starters: DataFrame, injured: DataFrame, stats: DataFrame) -> DataFrame:
    """Player-impact row of each side of ``matches`` (match_id, match_date, season, home_team_id, away_team_id).

    ``starters`` and ``injured`` name players by match and team; ``stats`` are season statistics, used from the next season on.
    """
    sides = matches.select("match_id", "match_date", "season", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    sides = shared(sides.where("team_id is not null").distinct())
    starters = starters.select("match_id", "team_id", "player_id")
    starts = starters.join(matches.select("match_id", "match_date"), "match_id")
    leaders = key_players_before(starts, sides)
    missing = injured.select("match_id", "team_id", "player_id").join(starters.select("match_id", "player_id"), ["match_id", "player_id"], "left_anti")
    people = missing.withColumn("starts", F.lit(False)).unionByName(starters.withColumn("starts", F.lit(True))).join(sides, ["match_id", "team_id"])
    seasons = stats.groupBy("player_id", F.col("season").alias("stat_season")).agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("ratings"), *[F.max(F.coalesce(F.col("position") == p, F.lit(False))).alias(name) for name, p in POSITIONS.items()])
    known = (people.join(seasons, "player_id").where("stat_season < season").groupBy("match_id", "team_id", "player_id", "starts")
             .agg((F.sum("rating_sum") / F.nullif(F.sum("ratings"), F.lit(0))).alias("rating"), *[F.max(p).alias(p) for p in POSITIONS]))
    people = (people.join(known, ["match_id", "team_id", "player_id", "starts"], "left")
              .join(leaders, ["team_id", "match_date"], "left").withColumn("key", F.array_contains("key_players", F.col("player_id"))))
    away = ~F.col("starts")
    found = people.groupBy("match_id", "team_id").agg(
        F.count_if(away & F.col("key")).alias("missing_key_players"), *[F.count_if(away & F.col(p)).alias(f"missing_{p}") for p in POSITIONS],
        F.avg(F.when(away, F.col("rating"))).alias("avg_rating_of_missing"), F.avg(F.when(F.col("starts"), F.col("rating"))).alias("avg_rating_of_lineup"))
    counts = [F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in IMPACT_COLUMNS[:4]]
    return sides.join(found, ["match_id", "team_id"], "left").select("match_id", "team_id", *counts, *IMPACT_COLUMNS[4:])


def player_impact_features(spark: SparkSession, root: str) -> DataFrame:
    """Per match and side: missing key players, defenders, midfielders and forwards, and mean ratings of those missing and those starting."""
    return impact_of(spark, root, shared(finished_objects(read_table(spark, root, "fixture_feed"))))


def impact_of(spark: SparkSession, root: str, objects: DataFrame) -> DataFrame:
    """``player_impact_features`` of parsed finished fixtures."""
    matches = shared(stored_from(objects).select("match_id", F.to_date("fixture_date").alias("match_date"), "season", "home_team_id", "away_team_id"))
    starters = shared(feeds.stored_lineups(read_table(spark, root, "lineup_feed")).select("match_id", "team_id", "player_id"))
    injured = injured_on_match_day(latest_finished(objects, ("match_date", "home_team_id", "away_team_id")), read_table(spark, root, "injury_feed"))
    return player_impact(matches, starters, injured, feeds.player_season_stats(read_table(spark, root, "player_feed")))


def write_player_impact(spark: SparkSession, root: str, path: str) -> None:
    """Write the player-impact table that the training set joins."""
    write_table(player_impact_features(spark, root), path)


def _player_impact_sql() -> str:
    from matchframe.plans import store
    flags = ",\n    ".join(f"bool_or(position = '{p}') AS {name}" for name, p in POSITIONS.items())
    return f"""
WITH m AS MATERIALIZED (SELECT *, CAST(fixture_date AS DATE) AS day FROM ({store.INGEST_FIXTURE_FEED_SQL})),
l AS MATERIALIZED ({store.INGEST_LINEUP_FEED_SQL}), inj AS MATERIALIZED ({store.ACTIVE_INJURIES_SQL}), st AS MATERIALIZED ({store.INGEST_PLAYER_FEED_SQL}),
sides AS (SELECT match_id, day, season, home_team_id AS team_id FROM m WHERE home_team_id IS NOT NULL
          UNION SELECT match_id, day, season, away_team_id FROM m WHERE away_team_id IS NOT NULL),
missing AS (SELECT match_id, team_id, player_id FROM inj WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.match_id = inj.match_id AND l.player_id = inj.player_id)),
people AS (SELECT s.*, p.player_id, p.starts FROM sides s JOIN (SELECT *, FALSE AS starts FROM missing UNION ALL SELECT match_id, team_id, player_id, TRUE FROM l) p
           ON p.match_id = s.match_id AND p.team_id = s.team_id),
starts AS (SELECT l.team_id, l.player_id, m.day FROM l JOIN m ON m.match_id = l.match_id),
ranked AS (
  SELECT s.match_id, s.team_id, t.player_id, row_number() OVER (PARTITION BY s.match_id, s.team_id ORDER BY count(*) DESC, t.player_id) AS place
  FROM sides s JOIN starts t ON t.team_id = s.team_id AND t.day < s.day GROUP BY s.match_id, s.team_id, t.player_id
),
past AS (
  SELECT p.match_id, p.team_id, p.player_id, p.starts, avg(st.rating) AS rating,
    {flags}
  FROM people p JOIN st ON st.player_id = p.player_id AND st.season < p.season GROUP BY ALL
),
one AS (
  SELECT p.match_id, p.team_id, p.starts, k.place <= 3 AS is_key, past.rating, {', '.join('past.' + n for n in POSITIONS)}
  FROM people p LEFT JOIN past ON past.match_id = p.match_id AND past.team_id = p.team_id AND past.player_id = p.player_id AND past.starts = p.starts
  LEFT JOIN ranked k ON k.match_id = p.match_id AND k.team_id = p.team_id AND k.player_id = p.player_id
)
SELECT s.match_id, s.team_id, CAST(count(*) FILTER (WHERE NOT o.starts AND o.is_key) AS INTEGER) AS missing_key_players,
  {', '.join(f'CAST(count(*) FILTER (WHERE NOT o.starts AND o.{n}) AS INTEGER) AS missing_{n}' for n in POSITIONS)},
  avg(o.rating) FILTER (WHERE NOT o.starts) AS avg_rating_of_missing, avg(o.rating) FILTER (WHERE o.starts) AS avg_rating_of_lineup
FROM sides s LEFT JOIN one o ON o.match_id = s.match_id AND o.team_id = s.team_id GROUP BY s.match_id, s.team_id"""


# Player-impact rows of every match, stated in DuckDB SQL over the landed tables.
PLAYER_IMPACT_FEATURES_SQL = _player_impact_sql()
