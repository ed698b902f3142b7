"""Keep the match store current from a stream of fixture fetches.

The state of a fixture is a streaming aggregate keyed by fixture id: the result
fields of its latest finished fetch (``max_by`` over fetched_at, fetch_id,
position) and the schedule fields of its earliest one (``min_by``).  Both are
order-independent, so late or out-of-order fetches give the same final state,
and the aggregation state is checkpointed, so a restart resumes where it
stopped without double application.  Each micro-batch's updated fixtures
replace their rows in the versioned match store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.football import outcome_letter
from matchframe.sources.fixture_feed import FETCH_ORDER, fixture_objects
from matchframe.streaming.sink import VersionedTable, new_run_dir, read_table_stream, run_available

RESULT_COLUMNS = ("match_id", "fixture_date", "league_id", "season", "home_team_id", "away_team_id", "home_goals",
                  "away_goals", "match_status", "outcome")


def match_states(feed_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: one current row per fixture that was ever FT."""
    ft = fixture_objects(feed_stream).filter(F.col("match_status") == "FT")
    order = F.struct(*FETCH_ORDER)
    agg = ft.groupBy("match_id").agg(
        F.max_by(F.struct("league_id", "season", "home_goals", "away_goals", "match_status"), order).alias("r"),
        F.min_by(F.struct("fixture_date", "home_team_id", "away_team_id"), order).alias("f"),
        F.max(order).alias("last_fetch"))
    return agg.select(
        "match_id", "f.fixture_date", "r.league_id", "r.season", "f.home_team_id", "f.away_team_id",
        "r.home_goals", "r.away_goals", "r.match_status",
        outcome_letter(F.col("r.home_goals"), F.col("r.away_goals")).alias("outcome"))


def start_fixture_results(spark: SparkSession, root: str, run_dir: str, max_files_per_trigger=None):
    """Run the match-store stream over the fetches available now; the store lives in ``run_dir``."""
    store = VersionedTable(spark, f"{run_dir}/matches", ["match_id"])
    states = match_states(read_table_stream(spark, root, "fixture_feed", max_files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.replace_keys(batch.select(*RESULT_COLUMNS), batch_id)

    run_available(states.writeStream.outputMode("update").foreachBatch(upsert), f"{run_dir}/checkpoint")
    return store


def stream_fixture_results(spark: SparkSession, root: str) -> DataFrame:
    """Final match store after streaming the whole fixture feed."""
    run_dir = new_run_dir(spark, "fixture_results")
    store = start_fixture_results(spark, root, run_dir)
    return store.latest()


def _reference_sql() -> str:
    from matchframe.plans.store import INGEST_FIXTURE_FEED_SQL
    return (f"SELECT {', '.join(RESULT_COLUMNS)} FROM ({INGEST_FIXTURE_FEED_SQL})")


# Final state of the stream, stated in DuckDB SQL over the whole fixture feed.
STREAM_FIXTURE_RESULTS_SQL = _reference_sql()
