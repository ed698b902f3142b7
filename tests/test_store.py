"""Ingest jobs and store views against reference SQL, plus store semantics."""

import pytest
from pyspark.sql import functions as F

from matchframe.plans import store
from tests.compare import assert_same

CASES = [
    (store.ingest_fixture_feed_job, store.INGEST_FIXTURE_FEED_SQL),
    (store.ingest_lineup_feed, store.INGEST_LINEUP_FEED_SQL),
    (store.ingest_player_feed, store.INGEST_PLAYER_FEED_SQL),
    (store.ingest_weather_feed, store.INGEST_WEATHER_FEED_SQL),
    (store.ingest_odds_feed, store.INGEST_ODDS_FEED_SQL),
    (store.key_players, store.KEY_PLAYERS_SQL),
    (store.complete_matches, store.COMPLETE_MATCHES_SQL),
    (store.validate_match_constraints, store.VALIDATE_MATCH_CONSTRAINTS_SQL),
    (store.active_injuries, store.ACTIVE_INJURIES_SQL),
    (store.odds_snapshot_moves, store.ODDS_SNAPSHOT_MOVES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, duck, job, sql):
    assert assert_same(job(spark, root), duck, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_on_odd_rows(spark, odd_root, odd_duck, job, sql):
    assert_same(job(spark, odd_root), odd_duck, sql)


def test_injury_rows_one_per_listing_with_unique_ids(spark, root, duck):
    rows = store.ingest_injury_feed(spark, root)
    n = duck.sql("SELECT count(*) FROM (SELECT unnest(from_json(body, '{\"response\":[{\"player\":{\"id\":\"BIGINT\"}}]}').response) FROM injury_feed)").fetchall()[0][0]
    assert rows.count() == n
    assert rows.select("injury_id").distinct().count() == n


def test_price_quantiles_within_rank_error(spark, root):
    got = store.approx_price_quantiles(spark, root).collect()
    from matchframe.sources.feeds import odds_prices
    from matchframe.sources.tables import read_table
    prices = odds_prices(read_table(spark, root, "odds_feed")).groupBy("bookmaker", "side").agg(
        F.sort_array(F.collect_list("price")).alias("p")).collect()
    exact = {(r["bookmaker"], r["side"]): r["p"] for r in prices}
    assert got
    import math
    for r in got:
        vals = exact[(r["bookmaker"], r["side"])]
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_players_within_five_percent(spark, root):
    from matchframe.sources.feeds import lineup_entries
    from matchframe.sources.fixture_feed import fixture_objects
    from matchframe.sources.tables import read_table
    got = {r["league_id"]: r["approx_players"] for r in store.approx_distinct_players(spark, root).collect()}
    e = lineup_entries(read_table(spark, root, "lineup_feed"))
    lg = fixture_objects(read_table(spark, root, "fixture_feed")).select("match_id", "league_id").distinct()
    exact = {r["league_id"]: r["n"] for r in e.join(lg, "match_id").groupBy("league_id")
             .agg(F.countDistinct("player_id").alias("n")).collect()}
    assert got.keys() == exact.keys() and exact
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_upsert_is_idempotent(spark, root, scratch_dir):
    from matchframe.sources.tables import read_table
    feed = read_table(spark, root, "fixture_feed")
    store.load_fixture_feed(spark, feed, scratch_dir)
    matches = store.fixture_tables(spark, scratch_dir)[1]
    first = matches.read().orderBy("match_id").collect()
    store.load_fixture_feed(spark, feed, scratch_dir)
    second = matches.read().orderBy("match_id").collect()
    assert first == second and len(first) > 0


def test_upsert_overwrites_only_mutable_columns(spark):
    from matchframe.sources.store import upsert
    old = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, fixed string, score int")
    new = spark.createDataFrame([(2, "changed", None), (3, "c", 30)], "k int, fixed string, score int")
    got = sorted(upsert(old, new, ["k"], ["score"]).collect())
    assert [tuple(r) for r in got] == [(1, "a", 10), (2, "b", None), (3, "c", 30)]
