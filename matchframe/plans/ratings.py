"""Elo rating jobs and the per-team snapshot kept for scoring future fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators.elo import elo_ratings
from matchframe.operators.history import team_rows
from matchframe.operators.indexing import shared
from matchframe.operators.quantiles import exact_quantiles
from matchframe.plans.feed_sql import with_fixture_ctes
from matchframe.sources.fixture_feed import played_matches
from matchframe.sources.tables import read_table

ELO_COLUMNS = ("match_id", "league_id", "home_elo_before", "away_elo_before", "home_elo_after",
               "away_elo_after", "elo_diff", "home_win_prob")


def rated_matches(spark: SparkSession, root: str) -> DataFrame:
    return elo_ratings(played_matches(read_table(spark, root, "fixture_feed")))


def elo_ratings_report(spark: SparkSession, root: str) -> DataFrame:
    """Pre- and post-match Elo ratings of both sides for every played match, one pool per league."""
    return rated_matches(spark, root).select(*ELO_COLUMNS)


def write_rated_matches(rated: DataFrame, path: str) -> None:
    """Write the rated match file, one folder per league."""
    rated.select(*ELO_COLUMNS).write.mode("overwrite").partitionBy("league_id").parquet(path)


def _elo_team_rows(rated: DataFrame) -> DataFrame:
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_elo_before").alias("before"),
                 F.col("home_elo_after").alias("after")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_elo_before").alias("before"),
                 F.col("away_elo_after").alias("after")),
    )
    return rated.select("match_id", "league_id", "kickoff", F.inline(sides))


def latest_elo(spark: SparkSession, root: str) -> DataFrame:
    """Each team's rating going into its latest played match (1500 when it has none)."""
    rows = _elo_team_rows(rated_matches(spark, root))
    order = F.struct("kickoff", "match_id")
    last = rows.groupBy("team_id").agg(F.max_by(F.struct("before", "match_id"), order).alias("l"))
    teams = read_table(spark, root, "teams").select("team_id")
    return (teams.join(last, "team_id", "left")
            .select("team_id", F.coalesce(F.col("l.before"), F.lit(1500.0)).alias("elo"),
                    F.col("l.match_id").alias("last_match_id")))


def elo_leaderboard(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten highest final ratings per league (ties to the smaller team id)."""
    rows = _elo_team_rows(rated_matches(spark, root))
    final = rows.groupBy("league_id", "team_id").agg(
        F.max_by("after", F.struct("kickoff", "match_id")).alias("final_elo"),
        F.count(F.lit(1)).cast("int").alias("matches"))
    w = Window.partitionBy("league_id").orderBy(F.desc("final_elo"), F.asc("team_id"))
    ranked = final.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("league_id", F.col("rank").cast("int"), "team_id", "final_elo", "matches")


def elo_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum, mean and median of pre-match home ratings per league."""
    rated = shared(rated_matches(spark, root).select("league_id", "home_elo_before"))
    basic = rated.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("matches"), F.min("home_elo_before").alias("min_elo"),
        F.max("home_elo_before").alias("max_elo"), F.avg("home_elo_before").alias("mean_elo"))
    median = exact_quantiles(rated, ["league_id"], "home_elo_before", [0.5]).withColumnRenamed("q0", "median_elo")
    return basic.join(median, "league_id").select("league_id", "matches", "min_elo", "max_elo", "mean_elo",
                                                 "median_elo")


def team_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each team's current scoring form including its latest match: last-5 means (0 with fewer
    than 5 played), last-10 means (all when fewer), goal balance, match count, last kick-off."""
    return current_form(played_matches(read_table(spark, root, "fixture_feed")))


def current_form(played: DataFrame) -> DataFrame:
    """``team_snapshot`` of the given played matches."""
    rows = team_rows(played)
    w = Window.partitionBy("team_id").orderBy(F.desc("kickoff"), F.desc("match_id"))
    ranked = rows.select("team_id", "kickoff", "gf", "ga", F.row_number().over(w).alias("rn"),
                         F.count(F.lit(1)).over(Window.partitionBy("team_id")).alias("n"))
    recent = ranked.filter(F.col("rn") <= 10)
    agg = recent.groupBy("team_id").agg(
        F.max("n").cast("int").alias("matches"), F.max("kickoff").alias("last_kickoff"),
        F.avg(F.when(F.col("rn") <= 5, F.col("gf"))).alias("gf5"),
        F.avg(F.when(F.col("rn") <= 5, F.col("ga"))).alias("ga5"),
        F.avg("gf").alias("gf_l10"), F.avg("ga").alias("ga_l10"))
    five = F.col("matches") >= 5
    return agg.select(
        "team_id", "matches", "last_kickoff",
        F.when(five, F.col("gf5")).otherwise(F.lit(0.0)).alias("gf_l5"),
        F.when(five, F.col("ga5")).otherwise(F.lit(0.0)).alias("ga_l5"),
        "gf_l10", "ga_l10", (F.col("gf_l10") - F.col("ga_l10")).alias("goal_balance"))


def write_team_snapshot(snapshot: DataFrame, model_dir: str) -> None:
    """Store the snapshot table beside a saved model, for scoring fixtures later."""
    snapshot.write.mode("overwrite").parquet(f"{model_dir.rstrip('/')}/team_snapshot")


# --- Reference SQL (DuckDB) ---------------------------------------------------------------

# A recursive fold: each step applies a league's next match to a map of current ratings.
ELO_FOLD_CTES = """,
ordered AS (
  SELECT match_id, league_id, kickoff, home_team_id AS h, away_team_id AS a, home_goals AS hg, away_goals AS ag,
         row_number() OVER (PARTITION BY league_id ORDER BY kickoff, match_id) AS seq
  FROM played
),
steps AS (
  WITH RECURSIVE fold(league_id, seq, match_id, hb, ab, e, d, ratings) AS (
    SELECT league_id, 0::BIGINT, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
           MAP {}::MAP(BIGINT, DOUBLE)
    FROM (SELECT DISTINCT league_id FROM ordered)
    UNION ALL
    SELECT league_id, seq, match_id, hb, ab, e, d,
           CASE WHEN h = a THEN map_concat(ratings, MAP([a], [ab - d]))
                ELSE map_concat(ratings, MAP([h, a], [hb + d, ab - d])) END
    FROM (
      SELECT *, 20.0 * m * (sc - e) AS d FROM (
        SELECT *, 1.0 / (1.0 + pow(10.0, (ab - hb - 100.0) / 400.0)) AS e FROM (
          SELECT f.league_id, o.seq, o.match_id, o.h, o.a, f.ratings,
                 coalesce(f.ratings[o.h], 1500.0) AS hb, coalesce(f.ratings[o.a], 1500.0) AS ab,
                 CASE WHEN o.hg > o.ag THEN 1.0 WHEN o.hg = o.ag THEN 0.5 ELSE 0.0 END AS sc,
                 CASE WHEN abs(o.hg - o.ag) <= 1 THEN 1.0 WHEN abs(o.hg - o.ag) = 2 THEN 1.5
                      ELSE (11.0 + abs(o.hg - o.ag)) / 8.0 END AS m
          FROM fold f JOIN ordered o ON o.league_id = f.league_id AND o.seq = f.seq + 1)))
  )
  SELECT s.match_id, s.league_id, o.kickoff, o.h, o.a, s.hb AS home_elo_before, s.ab AS away_elo_before,
         s.hb + s.d AS home_elo_after, s.ab - s.d AS away_elo_after, s.hb - s.ab AS elo_diff,
         s.e AS home_win_prob
  FROM fold s JOIN ordered o ON o.match_id = s.match_id AND o.league_id = s.league_id
  WHERE s.seq > 0
),
elo_team AS (
  SELECT match_id, league_id, kickoff, h AS team_id, home_elo_before AS before, home_elo_after AS after FROM steps
  UNION ALL
  SELECT match_id, league_id, kickoff, a, away_elo_before, away_elo_after FROM steps
)"""

ELO_RATINGS_SQL = with_fixture_ctes(ELO_FOLD_CTES + """
SELECT match_id, league_id, home_elo_before, away_elo_before, home_elo_after, away_elo_after,
       elo_diff, home_win_prob FROM steps""")

LATEST_ELO_SQL = with_fixture_ctes(ELO_FOLD_CTES + """,
last AS (
  SELECT team_id, before, match_id FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY kickoff DESC, match_id DESC) AS rn FROM elo_team)
  WHERE rn = 1
)
SELECT t.team_id, coalesce(l.before, 1500.0) AS elo, l.match_id AS last_match_id
FROM teams t LEFT JOIN last l ON l.team_id = t.team_id""")

ELO_LEADERBOARD_SQL = with_fixture_ctes(ELO_FOLD_CTES + """,
final AS (
  SELECT league_id, team_id, arg_max(after, (kickoff, match_id)) AS final_elo, CAST(count(*) AS INTEGER) AS matches
  FROM elo_team GROUP BY league_id, team_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY final_elo DESC, team_id) AS rnk FROM final
)
SELECT league_id, CAST(rnk AS INTEGER) AS rank, team_id, final_elo, matches FROM ranked WHERE rnk <= 10""")

ELO_DISTRIBUTION_SQL = with_fixture_ctes(ELO_FOLD_CTES + """
SELECT league_id, count(*) AS matches, min(home_elo_before) AS min_elo, max(home_elo_before) AS max_elo,
       avg(home_elo_before) AS mean_elo, median(home_elo_before) AS median_elo
FROM steps GROUP BY league_id""")

TEAM_SNAPSHOT_SQL = with_fixture_ctes(""",
ranked AS (
  SELECT team_id, kickoff, gf, ga,
         row_number() OVER (PARTITION BY team_id ORDER BY kickoff DESC, match_id DESC) AS rn,
         count(*) OVER (PARTITION BY team_id) AS n
  FROM team_pts
)
SELECT team_id, CAST(max(n) AS INTEGER) AS matches, max(kickoff) AS last_kickoff,
  CASE WHEN max(n) >= 5 THEN avg(gf) FILTER (WHERE rn <= 5) ELSE 0 END AS gf_l5,
  CASE WHEN max(n) >= 5 THEN avg(ga) FILTER (WHERE rn <= 5) ELSE 0 END AS ga_l5,
  avg(gf) FILTER (WHERE rn <= 10) AS gf_l10, avg(ga) FILTER (WHERE rn <= 10) AS ga_l10,
  avg(gf) FILTER (WHERE rn <= 10) - avg(ga) FILTER (WHERE rn <= 10) AS goal_balance
FROM ranked GROUP BY team_id""")


def elo_components(spark: SparkSession, root: str) -> DataFrame:
    """Per league and season phase, the groups its schedule splits into: teams and matches of each
    connected component, as the split Elo fold processes them."""
    from matchframe.operators.elo import schedule_components, season_phases
    from matchframe.operators.indexing import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    played = played_matches(read_table(spark, root, "fixture_feed")).select(
        "match_id", "league_id", F.coalesce("season", F.lit(0)).alias("season"), "home_team_id", "away_team_id",
        "kickoff")
    phased = shared(played.join(season_phases(played), ["league_id", "season"]))
    comps = schedule_components(phased)
    teams = comps.groupBy("league_id", "phase", "component").agg(F.count(F.lit(1)).alias("teams"))
    matches = (phased.join(comps.withColumnRenamed("team_id", "home_team_id"), ["league_id", "phase", "home_team_id"])
               .groupBy("league_id", "phase", "component").agg(F.count(F.lit(1)).alias("matches")))
    return teams.join(matches, ["league_id", "phase", "component"])
