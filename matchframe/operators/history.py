"""Point-in-time team history over played matches.

A match is restated from each side (two team rows per match), each team's rows
are ordered by kick-off instant then match id, and every feature is a window
frame that ends just before the current row.  All frames share one hash
partitioning on ``team_id``: one shuffle, bounded groups (a team plays a few
dozen matches a season), and no group holds a whole league.

Two matches of one team at the same kick-off instant must not see each other,
so after the frames are computed every row of such a peer group takes the
values of its first peer, whose frame holds only strictly earlier matches.
That extra window reuses the existing partitioning and sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.football import points

TEAM_ORDER = ("kickoff", "match_id")


def team_rows(matches: DataFrame, extra=()) -> DataFrame:
    """Two rows per match, one per side: team, opponent, venue, goals for and against, points."""
    keep = ["match_id", "league_id", "season", "kickoff", "match_date", *extra]
    sides = F.array(
        F.struct(F.lit(True).alias("is_home"), F.col("home_team_id").alias("team_id"),
                 F.col("away_team_id").alias("opponent_id"), F.col("home_goals").alias("gf"),
                 F.col("away_goals").alias("ga")),
        F.struct(F.lit(False).alias("is_home"), F.col("away_team_id").alias("team_id"),
                 F.col("home_team_id").alias("opponent_id"), F.col("away_goals").alias("gf"),
                 F.col("home_goals").alias("ga")),
    )
    rows = matches.select(*keep, F.inline(sides))
    # window key: the team, or for a side without a team id a key of its own (so it has no history);
    # numeric ids keep a numeric key (negative sentinels), name keys a text one
    if dict(rows.dtypes)["team_id"] in ("bigint", "int", "smallint"):
        own = -(F.xxhash64("match_id", "is_home").bitwiseAND(F.lit(0x3FFFFFFFFFFFFFFF))) - 1
        team_key = F.coalesce(F.col("team_id").cast("bigint"), own)
    else:
        team_key = F.coalesce(F.col("team_id").cast("string"),
                              F.concat(F.lit("none:"), F.col("match_id").cast("string"), F.col("is_home").cast("string")))
    return rows.withColumns({
        "team_key": team_key,
        "pts": points("gf", "ga"),
        "win": (F.col("gf") > F.col("ga")).cast("int"),
        "draw": (F.col("gf") == F.col("ga")).cast("int"),
        "loss": (F.col("gf") < F.col("ga")).cast("int"),
    })


def team_window(*extra) -> Window:
    return Window.partitionBy("team_key", *extra).orderBy(*TEAM_ORDER)


def last_n(n: int, *extra) -> Window:
    """The n latest earlier rows of the team (fewer when fewer exist)."""
    return team_window(*extra).rowsBetween(-n, -1)


def all_before(*extra) -> Window:
    return team_window(*extra).rowsBetween(Window.unboundedPreceding, -1)


def settle_peers(df: DataFrame, cols, *extra) -> DataFrame:
    """Give each row of a same-kick-off peer group the values of its first peer."""
    w = Window.partitionBy("team_key", *extra, "kickoff").orderBy("match_id")
    cols = set(cols)
    return df.select(*[F.first(c).over(w).alias(c) if c in cols else F.col(c) for c in df.columns])


def _mean(total: Column, count: Column) -> Column:
    """Mean of a frame, 0 when the frame is empty."""
    return F.when(count > 0, total / count).otherwise(F.lit(0.0))


def _sum0(c, w) -> Column:
    return F.coalesce(F.sum(c).over(w), F.lit(0)).cast("int")


def team_history(matches: DataFrame) -> DataFrame:
    """Every per-team history measure at every played match, from strictly earlier matches.

    Jobs select the columns they need; Catalyst drops the window expressions
    no one reads, so one definition serves all of them.
    """
    rows = team_rows(matches)
    l3, l5, l10, alls = last_n(3), last_n(5), last_n(10), all_before()
    rn = F.row_number().over(team_window())
    rows = rows.withColumns({"rn": rn, "total": F.col("gf") + F.col("ga")})
    n5 = F.count(F.lit(1)).over(l5)
    feats = {
        # counts of earlier matches per horizon
        "n3": F.count(F.lit(1)).over(l3).cast("int"),
        "n5": n5.cast("int"),
        "n10": F.count(F.lit(1)).over(l10).cast("int"),
        "n_all": F.count(F.lit(1)).over(alls).cast("int"),
        # sums over the last 3 / 5 / 10
        "gf3": _sum0("gf", l3), "ga3": _sum0("ga", l3),
        "gf5": _sum0("gf", l5), "ga5": _sum0("ga", l5),
        "gf10": _sum0("gf", l10), "ga10": _sum0("ga", l10),
        "tot5": _sum0("total", l5), "tot10": _sum0("total", l10),
        "pts5": _sum0("pts", l5), "win5": _sum0("win", l5),
        "draw5": _sum0("draw", l5), "loss5": _sum0("loss", l5),
        "clean3": _sum0((F.col("ga") == 0).cast("int"), l3),
        "scored_in5": _sum0((F.col("gf") > 0).cast("int"), l5),
        "conceded_in5": _sum0((F.col("ga") > 0).cast("int"), l5),
        "high10": _sum0((F.col("total") >= 3).cast("int"), l10),
        # weighted form pieces: sum(rn * pts) and min(rn) over the last 5
        "rnpts5": _sum0(F.col("rn") * F.col("pts"), l5),
        "minrn5": F.min("rn").over(l5),
        # last earlier non-win, for the winning run
        "last_nonwin_rn": F.max(F.when(F.col("win") == 0, F.col("rn"))).over(alls),
        "prev_date": F.lag("match_date").over(team_window()),
        "points_so_far": _sum0("pts", alls),
    }
    hist = rows.withColumns(feats)
    hist = settle_peers(hist, list(feats) + ["rn"])
    k = F.col("n5")
    weighted = (F.when(k == 0, F.lit(0.0))
                .when(k == 1, F.col("pts5").cast("double"))
                .otherwise((0.5 * F.col("pts5")
                            + (F.col("rnpts5") - F.col("minrn5") * F.col("pts5")) / (k - 1)) / k))
    raw_rest = F.datediff("match_date", "prev_date")
    return hist.withColumns({
        "avg_scored": _mean(F.col("gf5"), k), "avg_conceded": _mean(F.col("ga5"), k),
        "form_points": _mean(F.col("pts5"), k), "win_rate": _mean(F.col("win5"), k),
        "ppg": _mean(F.col("pts5"), k),
        "scored_l3": _mean(F.col("gf3"), F.col("n3")), "conceded_l3": _mean(F.col("ga3"), F.col("n3")),
        "scored_l5": _mean(F.col("gf5"), k), "conceded_l5": _mean(F.col("ga5"), k),
        "scored_l10": _mean(F.col("gf10"), F.col("n10")),
        "conceded_l10": _mean(F.col("ga10"), F.col("n10")),
        "total_l5": _mean(F.col("tot5"), k), "total_l10": _mean(F.col("tot10"), F.col("n10")),
        "high_scoring_rate": _mean(F.col("high10"), F.col("n10")),
        "win_streak": F.least(F.lit(3), F.col("rn") - 1 - F.coalesce(F.col("last_nonwin_rn"), F.lit(0))).cast("int"),
        "weighted_form": weighted,
        "rest_days_raw": raw_rest.cast("int"),
        "rest_days": F.least(F.coalesce(raw_rest, F.lit(7)), F.lit(30)).cast("int"),
    })


def venue_history(matches: DataFrame) -> DataFrame:
    """Per team row: history at the same venue (home rows see earlier home matches) and the
    pooled last-5-home plus last-5-away form.

    Same-venue frames partition by (team, venue); the pooled form carries each
    venue's inclusive last-5 sums forward to the next row of the team.  Both
    reuse the hash partitioning on ``team_id``.
    """
    rows = team_rows(matches)
    v5 = last_n(5, "is_home")
    vincl = team_window("is_home").rowsBetween(-4, 0)
    rows = rows.withColumns({
        "v_n5": F.count(F.lit(1)).over(v5).cast("int"),
        "v_gf5": _sum0("gf", v5), "v_ga5": _sum0("ga", v5), "v_pts5": _sum0("pts", v5),
        "vi_n": F.count(F.lit(1)).over(vincl), "vi_gf": F.sum("gf").over(vincl),
        "vi_ga": F.sum("ga").over(vincl), "vi_pts": F.sum("pts").over(vincl),
        "vi_win": F.sum("win").over(vincl),
    })
    rows = settle_peers(rows, ["v_n5", "v_gf5", "v_ga5", "v_pts5"], "is_home")
    alls = all_before()
    carried = {}
    for side, flag in (("h", True), ("a", False)):
        for m in ("n", "gf", "ga", "pts", "win"):
            carried[f"{side}_{m}"] = F.last(F.when(F.col("is_home") == flag, F.col(f"vi_{m}")),
                                            ignorenulls=True).over(alls)
    rows = rows.withColumns(carried)
    rows = settle_peers(rows, list(carried))
    pool = {m: F.coalesce(F.col(f"h_{m}"), F.lit(0)) + F.coalesce(F.col(f"a_{m}"), F.lit(0))
            for m in ("n", "gf", "ga", "pts", "win")}
    return rows.withColumns({
        "pool_goals_scored_avg": _mean(pool["gf"], pool["n"]),
        "pool_goals_conceded_avg": _mean(pool["ga"], pool["n"]),
        "pool_win_rate": _mean(pool["win"], pool["n"]),
        "pool_form_points": _mean(pool["pts"], pool["n"]),
        "venue_avg_scored": F.when(F.col("v_n5") >= 3, F.col("v_gf5") / F.col("v_n5")).otherwise(F.lit(0.0)),
        "venue_avg_conceded": F.when(F.col("v_n5") >= 3, F.col("v_ga5") / F.col("v_n5")).otherwise(F.lit(0.0)),
        "venue_points_last_5": F.col("v_pts5"),
    })


def to_match_rows(team_df: DataFrame, cols, prefixes=("home_", "away_")) -> DataFrame:
    """Back to one row per match: each team-row column becomes home_<col> and away_<col>.

    A hash aggregate on ``match_id``; each group has exactly two rows.
    """
    hp, ap = prefixes
    aggs = []
    for c in cols:
        aggs.append(F.max(F.when(F.col("is_home"), F.col(c))).alias(f"{hp}{c}"))
    for c in cols:
        aggs.append(F.max(F.when(~F.col("is_home"), F.col(c))).alias(f"{ap}{c}"))
    return team_df.groupBy("match_id").agg(*aggs)
