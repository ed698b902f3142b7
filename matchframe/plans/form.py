"""Pre-match form jobs over the fixture feed's played matches.

Each job reads ``fixture_feed`` below ``root``, keeps every fixture's latest
finished state with both goals, and reports per-side history measures built
from strictly earlier kick-offs (see ``matchframe.operators.history``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators.head_to_head import head_to_head, head_to_head_features
from matchframe.operators.history import team_history, to_match_rows, venue_history
from matchframe.operators.indexing import shared
from matchframe.plans.feed_sql import with_fixture_ctes
from matchframe.sources.fixture_feed import played_matches
from matchframe.sources.tables import read_table


def load_played(spark: SparkSession, root: str) -> DataFrame:
    return played_matches(read_table(spark, root, "fixture_feed"))


def _sides(hist: DataFrame, cols: dict) -> DataFrame:
    """Select renamed per-team columns and fold the two sides back into one match row."""
    team = hist.select("match_id", "is_home", *[F.col(src).alias(dst) for dst, src in cols.items()])
    return to_match_rows(team, list(cols))


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    """Each side's mean goals for and against, mean points and win rate over its last five matches."""
    hist = team_history(load_played(spark, root))
    out = _sides(hist, {"avg_scored": "avg_scored", "avg_conceded": "avg_conceded",
                        "form_points": "form_points", "win_rate": "win_rate"})
    return out.select("match_id", *[f"{s}_{c}" for s in ("home", "away")
                                     for c in ("avg_scored", "avg_conceded", "form_points", "win_rate")])


def form_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each side's played, points, W/D/L, goal sums and means, win rate and points per game over its last five."""
    return totals_before(load_played(spark, root))


def totals_before(played: DataFrame) -> DataFrame:
    """``form_totals`` of the given played matches."""
    hist = team_history(played)
    cols = {"played": "n5", "points": "pts5", "wins": "win5", "draws": "draw5", "losses": "loss5",
            "goals_scored": "gf5", "goals_conceded": "ga5", "avg_scored": "avg_scored",
            "avg_conceded": "avg_conceded", "win_rate": "win_rate", "ppg": "ppg"}
    out = _sides(hist, cols)
    return out.select("match_id", *[f"{s}_{c}" for s in ("home", "away") for c in cols])


def momentum(spark: SparkSession, root: str) -> DataFrame:
    """Each side's goals, goals against and clean sheets over its last three, and its winning run (max 3)."""
    hist = team_history(load_played(spark, root))
    cols = {"recent_goals": "gf3", "recent_conceded": "ga3", "clean_sheets": "clean3", "win_streak": "win_streak"}
    out = _sides(hist, cols)
    return out.select("match_id", *[f"{s}_{c}" for s in ("home", "away") for c in cols])


MULTI_HORIZON_COLS = ("scored_l3", "conceded_l3", "scored_l5", "conceded_l5", "scored_l10",
                      "conceded_l10", "total_l5", "total_l10")


def multi_horizon_goals(spark: SparkSession, root: str, min_history: int = 3) -> DataFrame:
    """Mean goals for and against over the last 3, 5 and 10 and mean match totals over 5 and 10,
    for matches where both sides have at least ``min_history`` earlier matches."""
    hist = team_history(load_played(spark, root))
    cols = {c: c for c in MULTI_HORIZON_COLS}
    cols["n_all"] = "n_all"
    out = _sides(hist, cols)
    out = out.filter((F.col("home_n_all") >= min_history) & (F.col("away_n_all") >= min_history))
    return out.select("match_id", *[f"{s}_{c}" for s in ("home", "away") for c in MULTI_HORIZON_COLS])


def scoring_consistency(spark: SparkSession, root: str) -> DataFrame:
    """How often each side scored and conceded in its last five, and its high-scoring share of the last ten."""
    hist = team_history(load_played(spark, root))
    cols = {"scored_in_last_5": "scored_in5", "conceded_in_last_5": "conceded_in5",
            "high_scoring_rate": "high_scoring_rate"}
    out = _sides(hist, cols)
    return out.select("match_id", *[f"{s}_{c}" for s in ("home", "away") for c in cols])


def weighted_form(spark: SparkSession, root: str) -> DataFrame:
    """Recency-weighted mean points over the last five (weights 0.5 oldest to 1.5 latest)."""
    hist = team_history(load_played(spark, root))
    out = _sides(hist, {"weighted_form": "weighted_form"})
    return out.select("match_id", "home_weighted_form", "away_weighted_form",
                      (F.col("home_weighted_form") - F.col("away_weighted_form")).alias("form_diff"))


def rest_and_points(spark: SparkSession, root: str) -> DataFrame:
    """Days of rest (7 with no earlier match, capped at 30; raw uncapped) and points so far, both sides."""
    hist = team_history(load_played(spark, root))
    out = _sides(hist, {"rest_days": "rest_days", "rest_days_raw": "rest_days_raw",
                        "points_so_far": "points_so_far"})
    return out.select(
        "match_id", "home_rest_days", "away_rest_days", "home_rest_days_raw", "away_rest_days_raw",
        (F.col("home_rest_days") - F.col("away_rest_days")).alias("rest_diff"),
        "home_points_so_far", "away_points_so_far",
        (F.col("home_points_so_far") - F.col("away_points_so_far")).alias("points_diff"),
    )


def venue_balanced_form(spark: SparkSession, root: str) -> DataFrame:
    """Form pooled over each side's last five home and last five away matches."""
    vh = venue_history(load_played(spark, root))
    cols = {"goals_scored_avg": "pool_goals_scored_avg", "goals_conceded_avg": "pool_goals_conceded_avg",
            "win_rate": "pool_win_rate", "form_points": "pool_form_points"}
    out = _sides(vh, cols)
    return out.select("match_id", *[f"{s}_{c}" for s in ("home", "away") for c in cols])


def venue_form(spark: SparkSession, root: str) -> DataFrame:
    """Home side's record in its recent home matches, away side's in its recent away matches."""
    vh = venue_history(load_played(spark, root))
    cols = {"avg_scored": "venue_avg_scored", "avg_conceded": "venue_avg_conceded",
            "points_last_5": "venue_points_last_5"}
    out = _sides(vh, cols)
    return out.select(
        "match_id",
        F.col("home_avg_scored").alias("home_home_avg_scored"),
        F.col("home_avg_conceded").alias("home_home_avg_conceded"),
        F.col("home_points_last_5").alias("home_home_points_last_5"),
        F.col("away_avg_scored").alias("away_away_avg_scored"),
        F.col("away_avg_conceded").alias("away_away_avg_conceded"),
        F.col("away_points_last_5").alias("away_away_points_last_5"),
    )


def head_to_head_report(spark: SparkSession, root: str) -> DataFrame:
    """The last five meetings of the two teams before each match, from today's home side."""
    return head_to_head_features(load_played(spark, root))


def features_cleaner(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning job's eleven features: last-five points sum, goal means and win rate per side,
    head-to-head counts (null with no meeting); matches where both sides have an earlier match."""
    played = shared(load_played(spark, root))
    hist = team_history(played)
    out = _sides(hist, {"form_points": "pts5", "goals_scored_avg": "avg_scored",
                        "goals_conceded_avg": "avg_conceded", "win_rate": "win_rate", "n": "n_all"})
    out = out.filter((F.col("home_n") >= 1) & (F.col("away_n") >= 1))
    h2h = head_to_head(played)
    met = F.col("h2h_matches") > 0
    out = out.join(h2h, "match_id", "left")
    return out.select(
        "match_id",
        F.col("home_form_points").alias("home_team_form_points"),
        F.col("away_form_points").alias("away_team_form_points"),
        F.col("home_goals_scored_avg").alias("home_team_goals_scored_avg"),
        F.col("away_goals_scored_avg").alias("away_team_goals_scored_avg"),
        F.col("home_goals_conceded_avg").alias("home_team_goals_conceded_avg"),
        F.col("away_goals_conceded_avg").alias("away_team_goals_conceded_avg"),
        F.col("home_win_rate").alias("home_team_win_rate"),
        F.col("away_win_rate").alias("away_team_win_rate"),
        F.when(met, F.col("h2h_home_wins")).alias("h2h_home_wins"),
        F.when(met, F.col("h2h_draws")).alias("h2h_draws"),
        F.when(met, F.col("h2h_away_wins")).alias("h2h_away_wins"),
    )


def last_n_matches(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """For every team at each of its played matches, its n latest strictly earlier matches,
    overall, at home and away, latest first.

    Built as windowed arrays of the n previous rows per scope (no self-join),
    then exploded with their rank.
    """
    from matchframe.operators.history import team_rows, team_window, settle_peers

    rows = team_rows(played_matches(read_table(spark, root, "fixture_feed")))
    item = F.struct("match_id", "kickoff", F.col("is_home").alias("was_home"), "gf", "ga")
    prev_all = F.collect_list(item).over(team_window().rowsBetween(-n, -1))
    rows = rows.withColumn("prev_all", prev_all)
    rows = settle_peers(rows, ["prev_all"])
    # venue scopes: the previous n rows of the same venue, and the other venue carried forward
    vwin = team_window("is_home")
    rows = rows.withColumn("prev_same", F.collect_list(item).over(vwin.rowsBetween(-n, -1)))
    rows = settle_peers(rows, ["prev_same"], "is_home")
    incl = F.collect_list(item).over(vwin.rowsBetween(-(n - 1), 0))
    rows = rows.withColumn("incl_same", incl)
    carried = F.last(F.when(~F.col("is_home"), F.col("incl_same")), ignorenulls=True).over(
        team_window().rowsBetween(Window.unboundedPreceding, -1))
    carried_home = F.last(F.when(F.col("is_home"), F.col("incl_same")), ignorenulls=True).over(
        team_window().rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumns({"carry_away": carried, "carry_home": carried_home})
    rows = settle_peers(rows, ["carry_away", "carry_home"])
    home_list = F.when(F.col("is_home"), F.col("prev_same")).otherwise(F.col("carry_home"))
    away_list = F.when(~F.col("is_home"), F.col("prev_same")).otherwise(F.col("carry_away"))
    scopes = F.array(
        F.struct(F.lit("all").alias("scope"), F.col("prev_all").alias("items")),
        F.struct(F.lit("home").alias("scope"), home_list.alias("items")),
        F.struct(F.lit("away").alias("scope"), away_list.alias("items")),
    )
    exploded = (rows.select(F.col("match_id").alias("anchor_match_id"), "team_id", F.inline(scopes))
                .filter(F.col("items").isNotNull())
                .select("anchor_match_id", "team_id", "scope", F.posexplode(F.reverse("items")).alias("p", "it")))
    return exploded.select(
        "anchor_match_id", "team_id", "scope", (F.col("p") + 1).cast("int").alias("rank"),
        F.col("it.match_id").alias("match_id"), F.col("it.kickoff").alias("kickoff"),
        F.col("it.was_home").alias("was_home"), F.col("it.gf").alias("gf"), F.col("it.ga").alias("ga"),
    )


# --- Reference SQL (DuckDB over the landed tables) -------------------------------------------

# hist: for every team row, its strictly earlier matches ranked latest first (brute force self-join).
HISTORY_CTE = """,
hist AS (
  SELECT a.match_id, a.is_home, b.match_id AS prev_id, b.kickoff AS prev_kickoff, b.is_home AS prev_home,
         b.gf, b.ga, b.pts, b.match_date AS prev_date,
         row_number() OVER (PARTITION BY a.match_id, a.is_home ORDER BY b.kickoff DESC, b.match_id DESC) AS k
  FROM team_pts a JOIN team_pts b ON a.team_id = b.team_id AND b.kickoff < a.kickoff
)"""

_PAIR = """
FROM played p
JOIN side hs ON hs.match_id = p.match_id AND hs.is_home
JOIN side aw ON aw.match_id = p.match_id AND NOT aw.is_home"""

ROLLING_FORM_SQL = with_fixture_ctes(HISTORY_CTE + """,
side AS (
  SELECT t.match_id, t.is_home,
         coalesce(avg(h.gf), 0) AS avg_scored, coalesce(avg(h.ga), 0) AS avg_conceded,
         coalesce(avg(h.pts), 0) AS form_points,
         coalesce(avg(CASE WHEN h.gf > h.ga THEN 1.0 ELSE 0.0 END), 0) AS win_rate
  FROM team_pts t LEFT JOIN hist h ON h.match_id = t.match_id AND h.is_home = t.is_home AND h.k <= 5
  GROUP BY t.match_id, t.is_home
)
SELECT p.match_id,
       hs.avg_scored AS home_avg_scored, hs.avg_conceded AS home_avg_conceded,
       hs.form_points AS home_form_points, hs.win_rate AS home_win_rate,
       aw.avg_scored AS away_avg_scored, aw.avg_conceded AS away_avg_conceded,
       aw.form_points AS away_form_points, aw.win_rate AS away_win_rate""" + _PAIR)

FORM_TOTALS_SQL = with_fixture_ctes(HISTORY_CTE + """,
side AS (
  SELECT t.match_id, t.is_home, count(h.k) AS played, coalesce(sum(h.pts), 0) AS points,
         count(*) FILTER (WHERE h.gf > h.ga) AS wins, count(*) FILTER (WHERE h.gf = h.ga) AS draws,
         count(*) FILTER (WHERE h.gf < h.ga) AS losses,
         coalesce(sum(h.gf), 0) AS goals_scored, coalesce(sum(h.ga), 0) AS goals_conceded
  FROM team_pts t LEFT JOIN hist h ON h.match_id = t.match_id AND h.is_home = t.is_home AND h.k <= 5
  GROUP BY t.match_id, t.is_home
)
SELECT p.match_id,
  CAST(hs.played AS INTEGER) AS home_played, CAST(hs.points AS INTEGER) AS home_points,
  CAST(hs.wins AS INTEGER) AS home_wins, CAST(hs.draws AS INTEGER) AS home_draws,
  CAST(hs.losses AS INTEGER) AS home_losses, CAST(hs.goals_scored AS INTEGER) AS home_goals_scored,
  CAST(hs.goals_conceded AS INTEGER) AS home_goals_conceded,
  CASE WHEN hs.played > 0 THEN hs.goals_scored / hs.played ELSE 0 END AS home_avg_scored,
  CASE WHEN hs.played > 0 THEN hs.goals_conceded / hs.played ELSE 0 END AS home_avg_conceded,
  CASE WHEN hs.played > 0 THEN hs.wins / hs.played ELSE 0 END AS home_win_rate,
  CASE WHEN hs.played > 0 THEN hs.points / hs.played ELSE 0 END AS home_ppg,
  CAST(aw.played AS INTEGER) AS away_played, CAST(aw.points AS INTEGER) AS away_points,
  CAST(aw.wins AS INTEGER) AS away_wins, CAST(aw.draws AS INTEGER) AS away_draws,
  CAST(aw.losses AS INTEGER) AS away_losses, CAST(aw.goals_scored AS INTEGER) AS away_goals_scored,
  CAST(aw.goals_conceded AS INTEGER) AS away_goals_conceded,
  CASE WHEN aw.played > 0 THEN aw.goals_scored / aw.played ELSE 0 END AS away_avg_scored,
  CASE WHEN aw.played > 0 THEN aw.goals_conceded / aw.played ELSE 0 END AS away_avg_conceded,
  CASE WHEN aw.played > 0 THEN aw.wins / aw.played ELSE 0 END AS away_win_rate,
  CASE WHEN aw.played > 0 THEN aw.points / aw.played ELSE 0 END AS away_ppg""" + _PAIR)

MOMENTUM_SQL = with_fixture_ctes(HISTORY_CTE + """,
streak AS (
  SELECT match_id, is_home, coalesce(min(k) FILTER (WHERE gf <= ga), count(*) + 1) - 1 AS run
  FROM hist GROUP BY match_id, is_home
),
side AS (
  SELECT t.match_id, t.is_home,
         CAST(coalesce(sum(h.gf), 0) AS INTEGER) AS recent_goals,
         CAST(coalesce(sum(h.ga), 0) AS INTEGER) AS recent_conceded,
         CAST(count(*) FILTER (WHERE h.ga = 0) AS INTEGER) AS clean_sheets,
         CAST(least(coalesce(max(s.run), 0), 3) AS INTEGER) AS win_streak
  FROM team_pts t LEFT JOIN hist h ON h.match_id = t.match_id AND h.is_home = t.is_home AND h.k <= 3
  LEFT JOIN streak s ON s.match_id = t.match_id AND s.is_home = t.is_home
  GROUP BY t.match_id, t.is_home
)
SELECT p.match_id, hs.recent_goals AS home_recent_goals, hs.recent_conceded AS home_recent_conceded,
  hs.clean_sheets AS home_clean_sheets, hs.win_streak AS home_win_streak,
  aw.recent_goals AS away_recent_goals, aw.recent_conceded AS away_recent_conceded,
  aw.clean_sheets AS away_clean_sheets, aw.win_streak AS away_win_streak""" + _PAIR)

MULTI_HORIZON_GOALS_SQL = with_fixture_ctes(HISTORY_CTE + """,
side AS (
  SELECT t.match_id, t.is_home, count(h.k) AS n_all,
    coalesce(avg(h.gf) FILTER (WHERE h.k <= 3), 0) AS scored_l3,
    coalesce(avg(h.ga) FILTER (WHERE h.k <= 3), 0) AS conceded_l3,
    coalesce(avg(h.gf) FILTER (WHERE h.k <= 5), 0) AS scored_l5,
    coalesce(avg(h.ga) FILTER (WHERE h.k <= 5), 0) AS conceded_l5,
    coalesce(avg(h.gf) FILTER (WHERE h.k <= 10), 0) AS scored_l10,
    coalesce(avg(h.ga) FILTER (WHERE h.k <= 10), 0) AS conceded_l10,
    coalesce(avg(h.gf + h.ga) FILTER (WHERE h.k <= 5), 0) AS total_l5,
    coalesce(avg(h.gf + h.ga) FILTER (WHERE h.k <= 10), 0) AS total_l10
  FROM team_pts t LEFT JOIN hist h ON h.match_id = t.match_id AND h.is_home = t.is_home
  GROUP BY t.match_id, t.is_home
)
SELECT p.match_id,
  hs.scored_l3 AS home_scored_l3, hs.conceded_l3 AS home_conceded_l3, hs.scored_l5 AS home_scored_l5,
  hs.conceded_l5 AS home_conceded_l5, hs.scored_l10 AS home_scored_l10, hs.conceded_l10 AS home_conceded_l10,
  hs.total_l5 AS home_total_l5, hs.total_l10 AS home_total_l10,
  aw.scored_l3 AS away_scored_l3, aw.conceded_l3 AS away_conceded_l3, aw.scored_l5 AS away_scored_l5,
  aw.conceded_l5 AS away_conceded_l5, aw.scored_l10 AS away_scored_l10, aw.conceded_l10 AS away_conceded_l10,
  aw.total_l5 AS away_total_l5, aw.total_l10 AS away_total_l10""" + _PAIR + """
WHERE hs.n_all >= 3 AND aw.n_all >= 3""")

SCORING_CONSISTENCY_SQL = with_fixture_ctes(HISTORY_CTE + """,
side AS (
  SELECT t.match_id, t.is_home,
    CAST(count(*) FILTER (WHERE h.k <= 5 AND h.gf > 0) AS INTEGER) AS scored_in_last_5,
    CAST(count(*) FILTER (WHERE h.k <= 5 AND h.ga > 0) AS INTEGER) AS conceded_in_last_5,
    coalesce(avg(CASE WHEN h.gf + h.ga >= 3 THEN 1.0 ELSE 0.0 END) FILTER (WHERE h.k <= 10), 0) AS high_scoring_rate
  FROM team_pts t LEFT JOIN hist h ON h.match_id = t.match_id AND h.is_home = t.is_home
  GROUP BY t.match_id, t.is_home
)
SELECT p.match_id, hs.scored_in_last_5 AS home_scored_in_last_5, hs.conceded_in_last_5 AS home_conceded_in_last_5,
  hs.high_scoring_rate AS home_high_scoring_rate, aw.scored_in_last_5 AS away_scored_in_last_5,
  aw.conceded_in_last_5 AS away_conceded_in_last_5, aw.high_scoring_rate AS away_high_scoring_rate""" + _PAIR)

WEIGHTED_FORM_SQL = with_fixture_ctes(HISTORY_CTE + """,
h5 AS (SELECT *, count(*) OVER (PARTITION BY match_id, is_home) AS kk FROM hist WHERE k <= 5),
side AS (
  SELECT t.match_id, t.is_home,
    CASE WHEN max(h.kk) IS NULL THEN 0.0
         WHEN max(h.kk) = 1 THEN max(h.pts) * 1.0
         ELSE sum((0.5 + (h.kk - h.k) / (h.kk - 1.0)) * h.pts) / sum(0.5 + (h.kk - h.k) / (h.kk - 1.0)) END AS wf
  FROM team_pts t LEFT JOIN h5 h ON h.match_id = t.match_id AND h.is_home = t.is_home
  GROUP BY t.match_id, t.is_home
)
SELECT p.match_id, hs.wf AS home_weighted_form, aw.wf AS away_weighted_form, hs.wf - aw.wf AS form_diff""" + _PAIR)

REST_AND_POINTS_SQL = with_fixture_ctes(HISTORY_CTE + """,
side AS (
  SELECT t.match_id, t.is_home,
    CAST(date_diff('day', max(h.prev_date) FILTER (WHERE h.k = 1), t.match_date) AS INTEGER) AS raw,
    CAST(coalesce(sum(h.pts), 0) AS INTEGER) AS pts
  FROM team_pts t LEFT JOIN hist h ON h.match_id = t.match_id AND h.is_home = t.is_home
  GROUP BY t.match_id, t.is_home, t.match_date
)
SELECT p.match_id,
  CAST(least(coalesce(hs.raw, 7), 30) AS INTEGER) AS home_rest_days,
  CAST(least(coalesce(aw.raw, 7), 30) AS INTEGER) AS away_rest_days,
  hs.raw AS home_rest_days_raw, aw.raw AS away_rest_days_raw,
  CAST(least(coalesce(hs.raw, 7), 30) - least(coalesce(aw.raw, 7), 30) AS INTEGER) AS rest_diff,
  hs.pts AS home_points_so_far, aw.pts AS away_points_so_far,
  CAST(hs.pts - aw.pts AS INTEGER) AS points_diff""" + _PAIR)

VENUE_FORM_SQL = with_fixture_ctes(HISTORY_CTE + """,
vh AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, is_home ORDER BY k) AS vk
  FROM hist WHERE prev_home = is_home
),
side AS (
  SELECT t.match_id, t.is_home, count(h.vk) AS n,
    avg(h.gf) AS sc, avg(h.ga) AS co, CAST(coalesce(sum(h.pts), 0) AS INTEGER) AS pts
  FROM team_pts t LEFT JOIN vh h ON h.match_id = t.match_id AND h.is_home = t.is_home AND h.vk <= 5
  GROUP BY t.match_id, t.is_home
)
SELECT p.match_id,
  CASE WHEN hs.n >= 3 THEN hs.sc ELSE 0 END AS home_home_avg_scored,
  CASE WHEN hs.n >= 3 THEN hs.co ELSE 0 END AS home_home_avg_conceded,
  hs.pts AS home_home_points_last_5,
  CASE WHEN aw.n >= 3 THEN aw.sc ELSE 0 END AS away_away_avg_scored,
  CASE WHEN aw.n >= 3 THEN aw.co ELSE 0 END AS away_away_avg_conceded,
  aw.pts AS away_away_points_last_5""" + _PAIR)

VENUE_BALANCED_FORM_SQL = with_fixture_ctes(HISTORY_CTE + """,
vh AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, is_home, prev_home ORDER BY k) AS vk FROM hist
),
side AS (
  SELECT t.match_id, t.is_home,
    coalesce(avg(h.gf), 0) AS sc, coalesce(avg(h.ga), 0) AS co,
    coalesce(avg(CASE WHEN h.gf > h.ga THEN 1.0 ELSE 0.0 END), 0) AS wr, coalesce(avg(h.pts), 0) AS fp
  FROM team_pts t LEFT JOIN vh h ON h.match_id = t.match_id AND h.is_home = t.is_home AND h.vk <= 5
  GROUP BY t.match_id, t.is_home
)
SELECT p.match_id, hs.sc AS home_goals_scored_avg, hs.co AS home_goals_conceded_avg,
  hs.wr AS home_win_rate, hs.fp AS home_form_points,
  aw.sc AS away_goals_scored_avg, aw.co AS away_goals_conceded_avg,
  aw.wr AS away_win_rate, aw.fp AS away_form_points""" + _PAIR)

# meetings: strictly earlier played matches of the same unordered pair, latest first.
_MEETINGS = """,
meet AS (
  SELECT p.match_id, p.home_team_id AS today_home, q.home_team_id, q.away_team_id, q.home_goals, q.away_goals,
         row_number() OVER (PARTITION BY p.match_id ORDER BY q.kickoff DESC, q.match_id DESC) AS k
  FROM played p JOIN played q
    ON least(p.home_team_id, p.away_team_id) = least(q.home_team_id, q.away_team_id)
   AND greatest(p.home_team_id, p.away_team_id) = greatest(q.home_team_id, q.away_team_id)
   AND q.kickoff < p.kickoff
),
m5 AS (
  SELECT match_id,
    CASE WHEN home_team_id = today_home THEN home_goals ELSE away_goals END AS tg,
    CASE WHEN home_team_id = today_home THEN away_goals ELSE home_goals END AS og
  FROM meet WHERE k <= 5
),
agg AS (
  SELECT p.match_id, count(m.match_id) AS n,
    count(*) FILTER (WHERE m.tg > m.og) AS hw, count(*) FILTER (WHERE m.tg = m.og) AS d,
    count(*) FILTER (WHERE m.tg < m.og) AS aw, sum(m.tg) AS hg, sum(m.og) AS ag
  FROM played p LEFT JOIN m5 m ON m.match_id = p.match_id GROUP BY p.match_id
)"""

HEAD_TO_HEAD_SQL = with_fixture_ctes(_MEETINGS + """
SELECT match_id, CAST(n AS INTEGER) AS h2h_matches, CAST(hw AS INTEGER) AS h2h_home_wins,
  CAST(d AS INTEGER) AS h2h_draws, CAST(aw AS INTEGER) AS h2h_away_wins,
  CASE WHEN n > 0 THEN hg / n ELSE 0 END AS h2h_home_goals_avg,
  CASE WHEN n > 0 THEN ag / n ELSE 0 END AS h2h_away_goals_avg,
  CASE WHEN n > 0 THEN hw / n ELSE 0.5 END AS h2h_home_win_share
FROM agg""")

FEATURES_CLEANER_SQL = with_fixture_ctes(HISTORY_CTE + _MEETINGS + """,
side AS (
  SELECT t.match_id, t.is_home, count(h.k) AS n,
    CAST(coalesce(sum(h.pts), 0) AS INTEGER) AS fp, coalesce(avg(h.gf), 0) AS sc, coalesce(avg(h.ga), 0) AS co,
    coalesce(avg(CASE WHEN h.gf > h.ga THEN 1.0 ELSE 0.0 END), 0) AS wr
  FROM team_pts t LEFT JOIN hist h ON h.match_id = t.match_id AND h.is_home = t.is_home AND h.k <= 5
  GROUP BY t.match_id, t.is_home
)
SELECT p.match_id, hs.fp AS home_team_form_points, aw.fp AS away_team_form_points,
  hs.sc AS home_team_goals_scored_avg, aw.sc AS away_team_goals_scored_avg,
  hs.co AS home_team_goals_conceded_avg, aw.co AS away_team_goals_conceded_avg,
  hs.wr AS home_team_win_rate, aw.wr AS away_team_win_rate,
  CASE WHEN g.n > 0 THEN CAST(g.hw AS INTEGER) END AS h2h_home_wins,
  CASE WHEN g.n > 0 THEN CAST(g.d AS INTEGER) END AS h2h_draws,
  CASE WHEN g.n > 0 THEN CAST(g.aw AS INTEGER) END AS h2h_away_wins""" + _PAIR + """
JOIN agg g ON g.match_id = p.match_id
WHERE hs.n >= 1 AND aw.n >= 1""")

LAST_N_MATCHES_SQL = with_fixture_ctes(HISTORY_CTE + """,
scoped AS (
  SELECT t.match_id AS anchor_match_id, t.team_id, s.scope, h.prev_id, h.prev_kickoff, h.prev_home, h.gf, h.ga,
         row_number() OVER (PARTITION BY t.match_id, t.is_home, s.scope ORDER BY h.k) AS rnk
  FROM team_pts t JOIN hist h ON h.match_id = t.match_id AND h.is_home = t.is_home
  JOIN (VALUES ('all'), ('home'), ('away')) s(scope)
    ON s.scope = 'all' OR (s.scope = 'home' AND h.prev_home) OR (s.scope = 'away' AND NOT h.prev_home)
)
SELECT anchor_match_id, team_id, scope, CAST(rnk AS INTEGER) AS rank, prev_id AS match_id,
       prev_kickoff AS kickoff, prev_home AS was_home, gf, ga
FROM scoped WHERE rnk <= 5""")
