"""The pre-match feature frame shared by model training and diagnostics.

One row per played match: each side's rolling form, rest and points so far,
the head-to-head record and the pre-match Elo ratings, joined on match id.
Every value is computed from strictly earlier matches, so no column comes
from the match itself.  The frame is built once from one parse of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.football import outcome_letter
from matchframe.operators.elo import elo_ratings
from matchframe.operators.head_to_head import head_to_head_features
from matchframe.operators.history import team_history, to_match_rows
from matchframe.operators.indexing import shared, with_ordered_index
from matchframe.sources.fixture_feed import feed_as_of, played_matches
from matchframe.sources.tables import read_table

FORM_FEATURES = tuple(f"{s}_{c}" for s in ("home", "away")
                      for c in ("avg_scored", "avg_conceded", "form_points", "win_rate"))
REST_FEATURES = ("home_rest_days", "away_rest_days", "home_rest_days_raw", "away_rest_days_raw", "rest_diff",
                 "home_points_so_far", "away_points_so_far", "points_diff")
H2H_FEATURES = ("h2h_matches", "h2h_home_wins", "h2h_draws", "h2h_away_wins", "h2h_home_goals_avg",
                "h2h_away_goals_avg", "h2h_home_win_share")
ELO_FEATURES = ("home_elo_before", "away_elo_before", "elo_diff", "home_win_prob")
FEATURES = FORM_FEATURES + REST_FEATURES + H2H_FEATURES + ELO_FEATURES


def prematch_frame(played: DataFrame) -> DataFrame:
    """Features, labels and time order of every played match (feature nulls as 0)."""
    hist = team_history(played)
    per_team = hist.select("match_id", "is_home", "avg_scored", "avg_conceded", "form_points", "win_rate",
                           "rest_days", "rest_days_raw", "points_so_far")
    sides = to_match_rows(per_team, ["avg_scored", "avg_conceded", "form_points", "win_rate", "rest_days",
                                     "rest_days_raw", "points_so_far"])
    sides = sides.withColumns({
        "rest_diff": F.col("home_rest_days") - F.col("away_rest_days"),
        "points_diff": F.col("home_points_so_far") - F.col("away_points_so_far"),
    })
    h2h = head_to_head_features(played)
    elo = elo_ratings(played).select("match_id", *ELO_FEATURES)
    base = played.select("match_id", "league_id", "season", "kickoff", "match_date", "home_team_id",
                         "away_team_id", "home_goals", "away_goals",
                         outcome_letter("home_goals", "away_goals").alias("outcome"))
    frame = base.join(sides, "match_id").join(h2h, "match_id").join(elo, "match_id")
    return frame.select(*base.columns, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def load_prematch(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The frame of the landed fixture feed, as known at ``as_of``."""
    return prematch_frame(shared(played_matches(feed_as_of(read_table(spark, root, "fixture_feed"), as_of))))


def time_split(df: DataFrame, train_share: float = 0.8, order=("kickoff", "match_id")) -> DataFrame:
    """Tag rows ``train`` or ``test``: the first floor(share * n) rows in time order train.

    The row position comes from a distributed ordered index, so no task sees the whole frame.
    """
    idx = with_ordered_index(df, list(order), start=0, name="_pos")
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    return (idx.crossJoin(F.broadcast(n))
            .withColumn("part", F.when(F.col("_pos") < F.floor(F.col("_n") * F.lit(train_share)), "train")
                        .otherwise("test"))
            .drop("_n"))
