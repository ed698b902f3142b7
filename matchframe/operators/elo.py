"""Elo ratings: one rating pool per league, updated match by match in kick-off order.

Ratings start at 1500 with K = 20 and a home advantage of 100 points:
``E = 1 / (1 + 10^((R_away - R_home - 100) / 400))``; the home side gains
``K * M * (S - E)`` and the away side loses the same, where S is 1, 0.5 or 0
for a home win, draw or loss, and the goal-margin multiplier M is 1 for a
margin up to 1, 1.5 for 2, else (11 + margin) / 8.

The update is a sequential fold within a pool, but a match only touches its
two teams, so a pool splits exactly into independent pieces:

* phases: the pool's seasons, in time order, when no two seasons overlap in
  kick-off time (else the pool is one phase); ratings carry from one phase to
  the next;
* components: within a phase, teams linked by a match (connected components of
  the schedule, found by label propagation).  A championship played in many
  groups becomes one component per group.

Each phase is one job: components are hash-partitioned, sorted by kick-off
with an external sort, and streamed through ``mapInPandas`` in Arrow batches,
each team starting from its rating at the start of the phase.  The only state
is the dictionary of current ratings (one entry per team), so no task holds a
whole league and memory does not grow with the matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.indexing import ensure_checkpoint_dir

START, K_FACTOR, HOME_ADVANTAGE = 1500.0, 20.0, 100.0

ELO_SCHEMA = ("match_id long, league_id long, home_team_id long, away_team_id long, kickoff timestamp, "
              "home_elo_before double, away_elo_before double, home_elo_after double, "
              "away_elo_after double, elo_diff double, home_win_prob double")


def margin_multiplier(margin: int) -> float:
    if margin <= 1:
        return 1.0
    if margin == 2:
        return 1.5
    return (11.0 + margin) / 8.0


def _fold(batches: Iterator[pd.DataFrame], start: float, k: float, home_adv: float) -> Iterator[pd.DataFrame]:
    ratings: dict = {}
    for pdf in batches:
        home_start = pdf["home_start"].to_numpy() if "home_start" in pdf else None
        away_start = pdf["away_start"].to_numpy() if "away_start" in pdf else None
        n = len(pdf)
        hb, ab, ha, aa, exp = (np.empty(n) for _ in range(5))
        leagues = pdf["league_id"].to_numpy()
        homes = pdf["home_team_id"].to_numpy()
        aways = pdf["away_team_id"].to_numpy()
        hg = pdf["home_goals"].to_numpy()
        ag = pdf["away_goals"].to_numpy()
        for i in range(n):
            hk, ak = (leagues[i], homes[i]), (leagues[i], aways[i])
            rh = ratings.get(hk, start if home_start is None or np.isnan(home_start[i]) else home_start[i])
            ra = ratings.get(ak, start if away_start is None or np.isnan(away_start[i]) else away_start[i])
            e = 1.0 / (1.0 + 10.0 ** ((ra - rh - home_adv) / 400.0))
            s = 1.0 if hg[i] > ag[i] else (0.5 if hg[i] == ag[i] else 0.0)
            delta = k * margin_multiplier(abs(int(hg[i]) - int(ag[i]))) * (s - e)
            ratings[hk] = rh + delta
            ratings[ak] = ra - delta
            hb[i], ab[i], ha[i], aa[i], exp[i] = rh, ra, rh + delta, ra - delta, e
        yield pd.DataFrame({
            "match_id": pdf["match_id"], "league_id": pdf["league_id"],
            "home_team_id": pdf["home_team_id"], "away_team_id": pdf["away_team_id"],
            "kickoff": pdf["kickoff"],
            "home_elo_before": hb, "away_elo_before": ab, "home_elo_after": ha, "away_elo_after": aa,
            "elo_diff": hb - ab, "home_win_prob": exp,
        })


def schedule_components(matches: DataFrame, keys=("league_id", "phase")) -> DataFrame:
    """Connected components of each (pool, phase) schedule: (keys..., team_id, component), where the
    component is the smallest team id linked to the team by matches.  Label propagation: every round
    each team takes the smallest label among itself and its opponents, until nothing changes (the
    number of rounds follows the schedule's diameter, a few for round-robin groups)."""
    keys = list(keys)
    edges = matches.select(*keys, F.col("home_team_id").alias("src"), F.col("away_team_id").alias("dst"))
    edges = edges.unionByName(edges.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    edges = edges.checkpoint(eager=True)
    labels = edges.select(*keys, F.col("src").alias("team_id")).distinct().withColumn("component", F.col("team_id"))
    labels = labels.checkpoint(eager=True)
    while True:
        seen = (edges.join(labels.withColumnRenamed("team_id", "dst"), [*keys, "dst"])
                .select(*keys, F.col("src").alias("team_id"), "component"))
        new = seen.unionByName(labels).groupBy(*keys, "team_id").agg(F.min("component").alias("component"))
        new = new.checkpoint(eager=True)
        changed = (new.join(labels.withColumnRenamed("component", "old"), [*keys, "team_id"])
                   .filter(F.col("component") < F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels


def season_phases(matches: DataFrame) -> DataFrame:
    """Phase of each (pool, season): the season itself when the pool's seasons do not overlap in
    kick-off time, else one phase for the whole pool (a table of pools x seasons)."""
    spans = matches.groupBy("league_id", "season").agg(F.min("kickoff").alias("lo"), F.max("kickoff").alias("hi"))
    w = Window.partitionBy("league_id").orderBy("season")
    overlap = spans.withColumn("prev_hi", F.lag("hi").over(w)).groupBy("league_id").agg(
        F.max((F.col("prev_hi") >= F.col("lo")).cast("int")).alias("overlap"))
    return (spans.join(overlap, "league_id")
            .select("league_id", "season", F.when(F.col("overlap") == 1, F.lit(-1)).otherwise(F.col("season"))
                    .alias("phase")))


# Pools up to this many matches fold in one streamed task; larger ones are split into phases and
# schedule components.
SPLIT_ABOVE = 1_000_000
NO_POOL = -2**63


def elo_ratings(matches: DataFrame, start: float = START, k: float = K_FACTOR,
                home_advantage: float = HOME_ADVANTAGE, pool: str = "league_id",
                split_above: int = SPLIT_ABOVE) -> DataFrame:
    """Pre- and post-match ratings of both sides for every played match, one pool per ``pool`` value.

    Pools of at most ``split_above`` matches fold in one streamed pass each.  Larger pools run phase
    by phase (a driver loop over a handful of seasons); within a phase every schedule component
    folds in parallel from its teams' ratings at the start of the phase.
    """
    spark = matches.sparkSession
    ensure_checkpoint_dir(spark)
    # matches without a pool value share a pool of their own, under an id that joins can match
    cols = matches.select(
        "match_id", F.coalesce(F.col(pool), F.lit(NO_POOL)).alias("league_id"), F.coalesce(F.col("season"), F.lit(0)).alias("season"),
        "home_team_id", "away_team_id", "kickoff", "home_goals", "away_goals",
    ).checkpoint(eager=True)
    largest = cols.groupBy("league_id").count().agg(F.max("count")).first()[0] or 0
    if largest <= split_above:
        ordered = cols.repartition("league_id").sortWithinPartitions("league_id", "kickoff", "match_id")
        return _without_pool_id(ordered.mapInPandas(lambda it: _fold(it, start, k, home_advantage), ELO_SCHEMA))
    cols = cols.join(season_phases(cols), ["league_id", "season"]).checkpoint(eager=True)
    comps = schedule_components(cols)
    # a match without a home team belongs to its away team's component
    known = cols.withColumn("team_id", F.coalesce("home_team_id", "away_team_id"))
    with_comp = known.join(comps, ["league_id", "phase", "team_id"], "left").drop("team_id")
    phases = [r[0] for r in with_comp.select("phase").distinct().orderBy("phase").collect()]
    ratings = spark.createDataFrame([], "league_id long, team_id long, rating double")
    parts = []
    for ph in phases:
        m = with_comp.filter(F.col("phase") == ph)
        hs = ratings.select("league_id", F.col("team_id").alias("home_team_id"), F.col("rating").alias("home_start"))
        aw = ratings.select("league_id", F.col("team_id").alias("away_team_id"), F.col("rating").alias("away_start"))
        m = m.join(hs, ["league_id", "home_team_id"], "left").join(aw, ["league_id", "away_team_id"], "left")
        ordered = (m.select("match_id", "league_id", "component", "home_team_id", "away_team_id", "kickoff",
                            "home_goals", "away_goals", "home_start", "away_start")
                   .repartition("league_id", "component")
                   .sortWithinPartitions("league_id", "component", "kickoff", "match_id"))
        rated = ordered.mapInPandas(lambda it: _fold(it, start, k, home_advantage), ELO_SCHEMA).checkpoint(eager=True)
        parts.append(rated)
        ends = (_team_after(rated).groupBy("league_id", "team_id")
                .agg(F.max_by("after", F.struct("kickoff", "match_id")).alias("rating")))
        ratings = (ratings.join(ends.select("league_id", "team_id"), ["league_id", "team_id"], "left_anti")
                   .unionByName(ends)).checkpoint(eager=True)
    out = parts[0] if parts else spark.createDataFrame([], ELO_SCHEMA)
    for p in parts[1:]:
        out = out.unionByName(p)
    return _without_pool_id(out)


def _without_pool_id(rated: DataFrame) -> DataFrame:
    return rated.withColumn("league_id", F.nullif("league_id", F.lit(NO_POOL)))


def _team_after(rated: DataFrame) -> DataFrame:
    sides = F.array(F.struct(F.col("home_team_id").alias("team_id"), F.col("home_elo_after").alias("after")),
                    F.struct(F.col("away_team_id").alias("team_id"), F.col("away_elo_after").alias("after")))
    return rated.select("match_id", "league_id", "kickoff", F.inline(sides))
