"""League tables as of every match date, and team strength relative to the league so far.

A table counts a league's played matches on strictly earlier dates, never
reset across seasons.  The plan never groups a whole league into one task:

1. per (league, team, date) totals, then running totals per (league, team)
   ordered by date - small groups partitioned by team;
2. each running total is valid from the day after its date up to the team's
   next match date (or the league's last date); the span is expanded into
   days and inner-joined on (league, date) with the league's match dates,
   which spreads the table across (league, date) keys;
3. positions are ranked per (league, date), a group the size of the league's
   team count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.history import team_rows

TOTALS = ("played", "wins", "draws", "losses", "goals_for", "goals_against", "points")


def daily_team_totals(matches: DataFrame) -> DataFrame:
    """Per (league, team, date): matches played and their W/D/L, goals and points."""
    rows = team_rows(matches)
    return rows.groupBy("league_id", "team_id", "match_date").agg(
        F.count(F.lit(1)).alias("played"), F.sum("win").alias("wins"), F.sum("draw").alias("draws"),
        F.sum("loss").alias("losses"), F.sum("gf").alias("goals_for"), F.sum("ga").alias("goals_against"),
        F.sum("pts").alias("points"),
    )


def standings_as_of(matches: DataFrame) -> DataFrame:
    """One row per (league_id, as_of, team) for teams with a match on an earlier date."""
    daily = daily_team_totals(matches)
    w = Window.partitionBy("league_id", "team_id").orderBy("match_date")
    running = daily.select(
        "league_id", "team_id", F.col("match_date").alias("from_date"),
        *[F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in TOTALS],
        F.lead("match_date").over(w).alias("next_date"),
    )
    league_dates = matches.select("league_id", F.col("match_date").alias("as_of")).distinct()
    league_last = league_dates.groupBy("league_id").agg(F.max("as_of").alias("last_date"))
    spans = (running.join(league_last, "league_id")
             .withColumn("to_date", F.coalesce("next_date", "last_date"))
             .filter(F.col("from_date") < F.col("to_date"))
             .withColumn("as_of", F.explode(F.sequence(F.date_add("from_date", 1), F.col("to_date")))))
    table = spans.join(league_dates, ["league_id", "as_of"])
    rank_w = Window.partitionBy("league_id", "as_of").orderBy(
        F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.asc("team_id"))
    table = table.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    return table.select(
        "league_id", "as_of", "team_id",
        *[F.col(c).cast("int").alias(c) for c in ("played", "wins", "draws", "losses", "goals_for",
                                                   "goals_against", "goal_diff", "points")],
        (F.col("points") / F.col("played")).alias("ppg"),
        F.row_number().over(rank_w).alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy("league_id", "as_of")).alias("teams_in_table"),
    )


def table_context(matches: DataFrame) -> DataFrame:
    """Each side's standing going into each match, with gaps and top/bottom-six flags."""
    table = standings_as_of(matches).select(
        "league_id", F.col("as_of").alias("match_date"), "team_id", "position", "points", "ppg",
        F.col("goal_diff").alias("gd"), "teams_in_table")
    m = matches.select("match_id", "league_id", "match_date", "home_team_id", "away_team_id")

    def side(prefix, id_col):
        t = table.select("league_id", "match_date", F.col("team_id").alias(id_col),
                         *[F.col(c).alias(f"{prefix}_{c}") for c in ("position", "points", "ppg", "gd",
                                                                      "teams_in_table")])
        return t

    j = (m.join(side("home", "home_team_id"), ["league_id", "match_date", "home_team_id"])
         .join(side("away", "away_team_id"), ["league_id", "match_date", "away_team_id"]))
    n = F.col("home_teams_in_table")
    return j.select(
        "match_id", "home_position", "away_position", "home_points", "away_points", "home_ppg", "away_ppg",
        "home_gd", "away_gd",
        (F.col("away_position") - F.col("home_position")).cast("int").alias("position_diff"),
        (F.col("home_gd") - F.col("away_gd")).cast("int").alias("gd_diff"),
        (F.col("home_position") <= 6).cast("int").alias("home_top_6"),
        (F.col("away_position") <= 6).cast("int").alias("away_top_6"),
        (F.col("home_position") >= n - 5).cast("int").alias("home_bottom_6"),
        (F.col("away_position") >= n - 5).cast("int").alias("away_bottom_6"),
        F.abs(F.col("home_ppg") - F.col("away_ppg")).alias("quality_gap"),
    )


def team_strength(matches: DataFrame) -> DataFrame:
    """Attack and defence strength of both sides against the league's mean total goals so far.

    The league mean is built from per (league, date) totals - a table bounded by
    leagues x days - with running sums, so no task holds a whole league's matches.
    """
    daily = daily_team_totals(matches)
    w = Window.partitionBy("league_id", "team_id").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    before = daily.select("league_id", "team_id", "match_date",
                          F.sum("played").over(w).alias("p"), F.sum("goals_for").over(w).alias("gf"),
                          F.sum("goals_against").over(w).alias("ga"))
    league_daily = matches.groupBy("league_id", "match_date").agg(
        F.sum(F.col("home_goals") + F.col("away_goals")).alias("goals"), F.count(F.lit(1)).alias("n"))
    lw = Window.partitionBy("league_id").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    league_mu = league_daily.select("league_id", "match_date",
                                    F.try_divide(F.sum("goals").over(lw), F.sum("n").over(lw)).alias("mu"))
    m = matches.select("match_id", "league_id", "match_date", "home_team_id", "away_team_id")

    def side(prefix, id_col):
        return before.select("league_id", "match_date", F.col("team_id").alias(id_col),
                             F.col("p").alias(f"{prefix}_p"), F.col("gf").alias(f"{prefix}_gf"),
                             F.col("ga").alias(f"{prefix}_ga"))

    j = (m.join(side("home", "home_team_id"), ["league_id", "match_date", "home_team_id"])
         .join(side("away", "away_team_id"), ["league_id", "match_date", "away_team_id"])
         .join(league_mu, ["league_id", "match_date"], "left")
         .filter((F.col("home_p") >= 1) & (F.col("away_p") >= 1)))
    mu = F.col("mu")

    def attack(prefix):
        return F.when(mu != 0, F.col(f"{prefix}_gf") / F.col(f"{prefix}_p") / mu)

    def defense(prefix):
        return F.when((mu != 0) & (F.col(f"{prefix}_ga") != 0), mu / (F.col(f"{prefix}_ga") / F.col(f"{prefix}_p")))

    home_rate = F.col("home_gf") / F.col("home_p")
    return j.select(
        "match_id",
        attack("home").alias("home_attack_strength"), defense("home").alias("home_defense_strength"),
        attack("away").alias("away_attack_strength"), defense("away").alias("away_defense_strength"),
        (home_rate + F.col("away_gf") / F.col("away_p")).alias("expected_goals"),
        (home_rate / F.greatest(F.col("away_ga") / F.col("away_p"), F.lit(0.5))).alias("home_attack_vs_away_defense"),
    )
