"""Head-to-head record of two teams before each match, seen from today's home side.

Meetings are windowed over the unordered pair (least, greatest of the two ids),
so both grounds fall in one frame.  Each earlier meeting is scored for the
lower id; the result is swapped when today's home side is the higher id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ("pair_lo", "pair_hi", "alone")


def head_to_head(matches: DataFrame, n: int = 5) -> DataFrame:
    """Per played match: meetings, wins of each of today's sides, draws and mean goals over the
    n latest strictly earlier meetings; raw counts (no defaults applied)."""
    # a match against an unknown opponent is a pair of its own, so it never counts as a meeting
    known = F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
    lo, hi = F.least("home_team_id", "away_team_id"), F.greatest("home_team_id", "away_team_id")
    lo_home = F.col("home_team_id") == F.col("pair_lo")
    m = matches.select("match_id", "kickoff", "home_team_id", "away_team_id", "home_goals", "away_goals",
                       lo.alias("pair_lo"), hi.alias("pair_hi"), F.when(~known, F.col("match_id")).alias("alone"))
    lo_goals = F.when(lo_home, F.col("home_goals")).otherwise(F.col("away_goals"))
    hi_goals = F.when(lo_home, F.col("away_goals")).otherwise(F.col("home_goals"))
    m = m.withColumns({"lo_goals": lo_goals, "hi_goals": hi_goals})
    w = Window.partitionBy(*PAIR).orderBy("kickoff", "match_id").rowsBetween(-n, -1)

    def s(c):
        return F.coalesce(F.sum(c).over(w), F.lit(0)).cast("int")

    m = m.withColumns({
        "h2h_matches": F.count(F.lit(1)).over(w).cast("int"),
        "lo_wins": s((F.col("lo_goals") > F.col("hi_goals")).cast("int")),
        "hi_wins": s((F.col("lo_goals") < F.col("hi_goals")).cast("int")),
        "h2h_draws": s((F.col("lo_goals") == F.col("hi_goals")).cast("int")),
        "lo_goal_sum": s("lo_goals"),
        "hi_goal_sum": s("hi_goals"),
    })
    # Same-kick-off meetings of one pair must not see each other: take the first peer's values.
    peer = Window.partitionBy(*PAIR, "kickoff").orderBy("match_id")
    vals = ["h2h_matches", "lo_wins", "hi_wins", "h2h_draws", "lo_goal_sum", "hi_goal_sum"]
    m = m.select(*[F.first(c).over(peer).alias(c) if c in vals else F.col(c) for c in m.columns])
    home_is_lo = F.col("home_team_id") == F.col("pair_lo")
    return m.select(
        "match_id", "h2h_matches",
        F.when(home_is_lo, F.col("lo_wins")).otherwise(F.col("hi_wins")).alias("h2h_home_wins"),
        "h2h_draws",
        F.when(home_is_lo, F.col("hi_wins")).otherwise(F.col("lo_wins")).alias("h2h_away_wins"),
        F.when(home_is_lo, F.col("lo_goal_sum")).otherwise(F.col("hi_goal_sum")).alias("h2h_home_goals"),
        F.when(home_is_lo, F.col("hi_goal_sum")).otherwise(F.col("lo_goal_sum")).alias("h2h_away_goals"),
    )


def head_to_head_features(matches: DataFrame, n: int = 5) -> DataFrame:
    """Head-to-head with the feature defaults: means and counts 0 with no meeting, win share 0.5."""
    h = head_to_head(matches, n)
    cnt = F.col("h2h_matches")
    return h.select(
        "match_id", "h2h_matches", "h2h_home_wins", "h2h_draws", "h2h_away_wins",
        F.when(cnt > 0, F.col("h2h_home_goals") / cnt).otherwise(F.lit(0.0)).alias("h2h_home_goals_avg"),
        F.when(cnt > 0, F.col("h2h_away_goals") / cnt).otherwise(F.lit(0.0)).alias("h2h_away_goals_avg"),
        F.when(cnt > 0, F.col("h2h_home_wins") / cnt).otherwise(F.lit(0.5)).alias("h2h_home_win_share"),
    )
