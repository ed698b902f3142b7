"""Store steps: appends, upserted writes, settled ledgers, validation output and snapshots."""

import os

from pyspark.sql import functions as F

from matchframe.plans import ledger, ratings, season, store
from matchframe.plans.reports import union_leagues
from matchframe.sources import feeds
from matchframe.sources.tables import read_table


def test_lineups_append_only_absent_keys(spark, root, scratch_dir):
    path = os.path.join(scratch_dir, "lineups")
    feed = read_table(spark, root, "lineup_feed")
    first = store.append_lineups(spark, feed, path).count()
    again = store.append_lineups(spark, feed, path).count()
    stored = spark.read.parquet(path)
    assert first > 0 and again == 0
    assert stored.count() == stored.select("match_id", "player_id").distinct().count() == first


def test_injury_appends_get_new_unique_ids(spark, root, scratch_dir):
    path = os.path.join(scratch_dir, "injuries")
    feed = read_table(spark, root, "injury_feed")
    a = store.append_injuries(spark, feed, path).count()
    store.append_injuries(spark, feed, path)
    stored = spark.read.parquet(path)
    assert stored.count() == 2 * a and stored.select("injury_id").distinct().count() == 2 * a


def test_settled_ledger_written_and_settled_again(spark, root, scratch_dir):
    path = os.path.join(scratch_dir, "ledger")
    ledger.write_settled_ledger(spark, root, path)
    written = spark.read.parquet(path)
    assert written.count() == read_table(spark, root, "predictions").count()
    assert written.filter(F.col("actual_home_goals").isNotNull()).count() > 0


def test_appended_predictions_keep_earlier_rows(spark, root, scratch_dir):
    path = os.path.join(scratch_dir, "ledger_append")
    led = read_table(spark, root, "predictions").select(*ledger.LEDGER_COLUMNS)
    led.write.parquet(path)
    batch = read_table(spark, root, "predictions").filter(F.col("match_id").isNull()).drop("prediction_id")
    full = ledger.append_predictions(led, batch)
    top = led.agg(F.max("prediction_id")).first()[0]
    ledger.write_appended(full.filter(F.col("prediction_id") > top), path)
    stored = spark.read.parquet(path)
    assert stored.count() == led.count() + batch.count()
    assert led.exceptAll(stored).count() == 0


def test_validation_report_and_rows(spark, root, scratch_dir):
    out = os.path.join(scratch_dir, "validation")
    store.write_validation(spark, root, out)
    report = {r["rule"]: r["violations"] for r in spark.read.parquet(f"{out}/report").collect()}
    rows = spark.read.parquet(f"{out}/violations").groupBy("rule").count().collect()
    assert set(report) == set(store.RULES)
    for r in rows:
        assert report[r["rule"]] == r["count"]


def test_writers_partition_by_league(spark, root, scratch_dir):
    season_path = os.path.join(scratch_dir, "season_matches")
    from matchframe.sources.season_files import season_matches, write_season_matches
    m = season_matches(read_table(spark, root, "season_rows"))
    write_season_matches(m, season_path)
    assert spark.read.parquet(season_path).count() == m.count()
    odds_path = os.path.join(scratch_dir, "odds")
    season.write_consensus_odds(spark, root, odds_path)
    assert any(n.startswith("league_code=") for n in os.listdir(odds_path))
    rated_path = os.path.join(scratch_dir, "rated")
    rated = ratings.rated_matches(spark, root)
    ratings.write_rated_matches(rated, rated_path)
    assert spark.read.parquet(rated_path).count() == rated.count()
    model_dir = os.path.join(scratch_dir, "model")
    snap = ratings.team_snapshot(spark, root)
    ratings.write_team_snapshot(snap, model_dir)
    assert spark.read.parquet(f"{model_dir}/team_snapshot").count() == snap.count()


def test_players_dimension_one_row_per_player(spark, root):
    p = feeds.players_dimension(read_table(spark, root, "player_feed"))
    assert p.count() == p.select("player_id").distinct().count() > 0


def test_union_leagues_fills_gaps_in_time_order(spark):
    # two made-up league frames with different columns
    a = spark.createDataFrame([("2024-01-02", 1)], "match_date string, x int")
    b = spark.createDataFrame([("2024-01-01", 2.5)], "match_date string, y double")
    rows = union_leagues({"A": a, "B": b}).collect()
    assert [r["league"] for r in rows] == ["B", "A"] and rows[0]["x"] is None and rows[1]["y"] is None
