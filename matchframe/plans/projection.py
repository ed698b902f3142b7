"""Projected final tables: points so far, and chances of the title over the fixtures still to play.

Only teams that can still reach their league's present leader matter for the title, so only their fixtures are drawn.  A league's draws are
dealt out in many independent tasks and come back as one share per team, which are added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.football import points
from matchframe.operators.indexing import shared
from matchframe.plans.fixtures import all_fixtures
from matchframe.plans.scoring import fixture_features, score_outcomes
from matchframe.sources.fixture_feed import played_matches, unplayed_fixtures

DRAWS, TASK_DRAWS = 40_000, 2_000   # a chance of 1/2 is then off by 0.0025 on average
BLOCK = 100                         # draws handled at a time
CHANCES = ("prob_home", "prob_draw", "prob_away")


def _sides(matches: DataFrame, *columns) -> DataFrame:
    return matches.select("league_id", "season", *columns, F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("is_home")), F.struct(F.col("away_team_id").alias("team_id"), F.lit(False).alias("is_home")))))


def project_table(played: DataFrame, unplayed: DataFrame) -> DataFrame:
    """Projected table of every league's latest season with an unplayed fixture.

    ``played`` and ``unplayed`` name league_id, season, home_team_id and away_team_id; the former has goals, the latter the three CHANCES (nulls: a third each).
    """
    season = unplayed.groupBy("league_id").agg(F.max("season").alias("season"))
    games = shared(unplayed.join(season, ["league_id", "season"]).withColumns({c: F.coalesce(F.col(c), F.lit(1 / 3)) for c in CHANCES}))
    goals = [F.when(F.col("is_home"), F.col(f"{a}_goals")).otherwise(F.col(f"{b}_goals")) for a, b in (("home", "away"), ("away", "home"))]
    so_far = (_sides(played.join(season, ["league_id", "season"]), "home_goals", "away_goals").where("team_id is not null").groupBy("league_id", "season", "team_id")
              .agg(F.count(F.lit(1)).alias("played"), F.sum(points(*goals)).alias("points")))
    win = F.when(F.col("is_home"), F.col("prob_home")).otherwise(F.col("prob_away"))
    to_come = (_sides(games, *CHANCES).where("team_id is not null").groupBy("league_id", "season", "team_id")
               .agg(F.count(F.lit(1)).alias("remaining"), F.sum(3 * win + F.col("prob_draw")).alias("gain")))
    whole = so_far.join(to_come, ["league_id", "season", "team_id"], "full").na.fill(0)
    table = shared(whole.select("league_id", "season", "team_id", *[F.col(c).cast("int").alias(c) for c in ("played", "points", "remaining")],
                                (F.col("points") + F.col("gain")).alias("expected_points")))
    chances = title_chances(table, games)
    return table.join(chances, ["league_id", "team_id"], "left").withColumn("title_chance", F.coalesce("title_chance", F.lit(0.0))).select(
        "league_id", "season", "team_id", "played", "points", "remaining", "expected_points", "title_chance")


def title_chances(table: DataFrame, games: DataFrame, draws: int = DRAWS) -> DataFrame:
    """league_id, team_id and title_chance of the teams that can still come first; teams level at the top share a title."""
    lead = table.groupBy("league_id").agg(F.max("points").alias("lead"))
    rivals = shared(table.join(lead, "league_id").where("points + 3 * remaining >= lead").select("league_id", "team_id", "points"))
    ids = rivals.select("league_id", "team_id")
    open_games = (games.select("league_id", "home_team_id", "away_team_id", "prob_home", "prob_draw")
                  .join(ids.select("league_id", F.col("team_id").alias("home_team_id"), F.lit(True).alias("h")), ["league_id", "home_team_id"], "left")
                  .join(ids.select("league_id", F.col("team_id").alias("away_team_id"), F.lit(True).alias("a")), ["league_id", "away_team_id"], "left").where("h or a"))
    teams = rivals.groupBy("league_id").agg(F.array_sort(F.collect_list(F.struct("team_id", "points"))).alias("teams"))
    fixtures = open_games.groupBy("league_id").agg(F.array_sort(F.collect_list(F.struct("home_team_id", "away_team_id", "prob_home", "prob_draw"))).alias("games"))
    tasks = -(-draws // TASK_DRAWS)
    work = teams.join(fixtures, "league_id", "left").withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))).repartition("league_id", "task")

    def draw(batches):
        for batch in batches:
            for row in batch.to_pylist():
                share = titles(row["teams"], row["games"] or [], TASK_DRAWS, [row["league_id"] & (2**63 - 1), row["task"]])
                yield pa.RecordBatch.from_arrays([pa.array([row["league_id"]] * len(share)), pa.array([t["team_id"] for t in row["teams"]]), pa.array(share)],
                                                 ["league_id", "team_id", "share"])

    return (work.mapInArrow(draw, "league_id long, team_id long, share double").groupBy("league_id", "team_id")
            .agg((F.sum("share") / (tasks * TASK_DRAWS)).alias("title_chance")))


def titles(teams: list, games: list, draws: int, seed) -> np.ndarray:
    """Titles that each team wins in ``draws`` random endings of the season."""
    rng = np.random.default_rng(seed)
    place = {t["team_id"]: n for n, t in enumerate(teams)}
    start = np.array([t["points"] for t in teams], np.int64)
    # games against teams out of the running count for one side only; the others go to a spare column
    home, away = (np.array([place.get(g[f"{side}_team_id"], len(teams)) for g in games], np.int64) for side in ("home", "away"))
    win, draw = (np.array([g[f"prob_{k}"] for g in games]) for k in ("home", "draw"))
    won = np.zeros(len(teams))
    for _ in range(0, draws, BLOCK):
        total = np.zeros((BLOCK, len(teams) + 1), np.int64)
        chance = rng.random((BLOCK, len(games)))
        first, level = chance < win, (chance >= win) & (chance < win + draw)
        rows = np.arange(BLOCK)[:, None]
        np.add.at(total, (rows, home[None]), 3 * first + level)
        np.add.at(total, (rows, away[None]), 3 * (~first & ~level) + level)
        final = total[:, :-1] + start
        top = final == final.max(axis=1, keepdims=True)
        won += (top / top.sum(axis=1, keepdims=True)).sum(axis=0)
    return won


def project_final_table(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each league's projected final table from its current points and the saved outcome models' chances for the fixtures still to play."""
    feed = all_fixtures(spark, root, as_of)
    chances = score_outcomes(spark, root, fixture_features(feed), as_of).select("match_id", *CHANCES)
    return project_table(played_matches(feed), unplayed_fixtures(feed).join(chances, "match_id", "left"))
