"""Live league tables from a stream of fixture fetches.

Fixture states come from the same order-independent streaming aggregate as the
match store; a correction replaces a fixture's earlier result.  After each
micro-batch the tables of the leagues it touched are recomputed from the
current match store and replace those leagues' rows, so the work per batch is
bounded by the touched leagues, never the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators.history import team_rows
from matchframe.streaming.fixture_results import RESULT_COLUMNS, match_states
from matchframe.streaming.sink import VersionedTable, new_run_dir, read_table_stream, run_available


def league_tables(matches: DataFrame) -> DataFrame:
    """Current table of every league in ``matches``: totals over played matches and positions."""
    played = matches.filter(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    rows = team_rows(played.withColumn("kickoff", F.lit(None).cast("timestamp"))
                     .withColumn("match_date", F.lit(None).cast("date")))
    t = rows.groupBy("league_id", "team_id").agg(
        F.count(F.lit(1)).cast("int").alias("played"), F.sum("win").cast("int").alias("wins"),
        F.sum("draw").cast("int").alias("draws"), F.sum("loss").cast("int").alias("losses"),
        F.sum("gf").cast("int").alias("goals_for"), F.sum("ga").cast("int").alias("goals_against"),
        F.sum("pts").cast("int").alias("points"))
    t = t.withColumn("goal_diff", (F.col("goals_for") - F.col("goals_against")).cast("int"))
    w = Window.partitionBy("league_id").orderBy(F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"),
                                               F.asc("team_id"))
    return t.select("league_id", "team_id", "played", "wins", "draws", "losses", "goals_for", "goals_against",
                    "goal_diff", "points", F.row_number().over(w).cast("int").alias("position"))


def start_live_standings(spark: SparkSession, root: str, run_dir: str, max_files_per_trigger=None):
    matches = VersionedTable(spark, f"{run_dir}/matches", ["match_id"])
    tables = VersionedTable(spark, f"{run_dir}/standings", ["league_id", "team_id"], bucket_by=["league_id"])
    states = match_states(read_table_stream(spark, root, "fixture_feed", max_files_per_trigger))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*RESULT_COLUMNS)
        matches.replace_keys(batch, batch_id)
        touched = batch.select("league_id").distinct()
        current = matches.latest().join(touched, "league_id", "left_semi")
        tables.replace_where(league_tables(current), "league_id", batch_id)

    run_available(states.writeStream.outputMode("update").foreachBatch(apply), f"{run_dir}/checkpoint")
    return tables


def stream_live_standings(spark: SparkSession, root: str) -> DataFrame:
    """Each league's current table after streaming the whole fixture feed."""
    run_dir = new_run_dir(spark, "live_standings")
    return start_live_standings(spark, root, run_dir).latest()


def _reference_sql() -> str:
    from matchframe.plans.feed_sql import with_fixture_ctes
    return with_fixture_ctes(""",
t AS (
  SELECT league_id, team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS wins,
    count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
    sum(gf) AS goals_for, sum(ga) AS goals_against, sum(pts) AS points
  FROM team_pts GROUP BY league_id, team_id
)
SELECT league_id, team_id, CAST(played AS INTEGER) AS played, CAST(wins AS INTEGER) AS wins,
  CAST(draws AS INTEGER) AS draws, CAST(losses AS INTEGER) AS losses, CAST(goals_for AS INTEGER) AS goals_for,
  CAST(goals_against AS INTEGER) AS goals_against, CAST(goals_for - goals_against AS INTEGER) AS goal_diff,
  CAST(points AS INTEGER) AS points,
  CAST(row_number() OVER (PARTITION BY league_id ORDER BY points DESC, goals_for - goals_against DESC,
                                                     goals_for DESC, team_id) AS INTEGER) AS position
FROM t""")


# Final tables of the stream, stated in DuckDB SQL over the whole fixture feed.
STREAM_LIVE_STANDINGS_SQL = _reference_sql()
