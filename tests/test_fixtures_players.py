"""Inputs of unplayed fixtures, player impact and probability figures.  Rows not read from the landed tables are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchframe.plans import fixtures, ledger, players
from tests.compare import assert_same


@pytest.mark.parametrize("job, sql", [
    (fixtures.fixture_market_features, fixtures.FIXTURE_MARKET_FEATURES_SQL), (players.player_impact_features, players.PLAYER_IMPACT_FEATURES_SQL),
    (ledger.probability_quality, ledger.PROBABILITY_QUALITY_SQL), (fixtures.fixture_history, fixtures.FIXTURE_HISTORY_SQL)])
def test_job_equals_reference(spark, root, duck, odd_root, odd_duck, job, sql):
    assert assert_same(job(spark, root), duck, sql) > 0
    assert_same(job(spark, odd_root), odd_duck, sql)


def test_a_missing_draw_price_makes_all_price_inputs_zero(spark):
    form = spark.createDataFrame([(1, 2.0, 1.0, 1.5, 1.2), (2, 1.0, 0.2, 1.0, 1.0)], "team_id long, gf_l5 double, ga_l5 double, gf_l10 double, ga_l10 double")
    games = spark.createDataFrame([(10, 1, 2), (11, 2, 1), (12, 1, 3)], "match_id long, home_team_id long, away_team_id long")
    day = dt.datetime(2025, 5, 1)
    quotes = spark.createDataFrame(
        [(1, 10, "x", day, 2.0, 3.0, 4.0), (2, 10, "x", day + dt.timedelta(1), 2.5, None, 4.0), (3, 10, "y", day, 2.1, 0.0, 3.9),
         (4, 11, "x", day, 2.0, 4.0, 4.0), (5, 11, "x", day, 4.0, 4.0, 2.0)],
        "quote_id long, match_id long, bookmaker string, quoted_at timestamp_ntz, home_price double, draw_price double, away_price double")
    rows = {r["match_id"]: r.asDict() for r in fixtures.market_features(games, form, fixtures.latest_prices(quotes)).collect()}
    assert set(rows) == {10, 11} and all(len(r) == 28 for r in rows.values())
    assert all(rows[10][c] == 0 for c in fixtures.PRICE_FEATURES) and rows[10]["home_attack_vs_away_defense"] == 4.0
    assert (rows[11]["home_odds"], rows[11]["away_prob"], rows[11]["odds_diff"]) == (4.0, 0.5, 2.0)
    # a day earlier the first quote counted, which had all prices
    early = fixtures.market_features(games, form, fixtures.latest_prices(quotes, as_of="2025-05-01 12:00:00")).where("match_id = 10").first()
    assert early["draw_odds"] == 3.0


def test_unplayed_fixtures_are_scored_or_listed(spark, root):
    scored = fixtures.fixture_market_features(spark, root).count()
    assert scored > 0 and scored + fixtures.unknown_team_fixtures(spark, root).count() == fixtures.unplayed_fixtures(fixtures.all_fixtures(spark, root)).count()


def test_key_players_equal_a_plain_count(spark):
    starts = [(t, dt.date(2024, 1, 1) + dt.timedelta(days=d), (d * 7 + t * k) % 9) for t in (1, 2) for d in range(0, 40, 3) for k in range(1, 4)]
    dates = [(t, dt.date(2024, 1, 1) + dt.timedelta(days=d)) for t in (1, 2, 3) for d in range(40)]
    got = players.key_players_before(spark.createDataFrame(starts, "team_id long, match_date date, player_id long"),
                                     spark.createDataFrame(dates, "team_id long, match_date date"))
    for r in got.collect():
        counts = {}
        for t, d, p in starts:
            if t == r["team_id"] and d < r["match_date"]:
                counts[p] = counts.get(p, 0) + 1
        assert r["key_players"] == sorted(counts, key=lambda p: (-counts[p], p))[:3]
    assert got.count() == len(dates)


def test_results_do_not_change_player_impact(spark):
    matches = spark.createDataFrame([(1, dt.date(2024, 1, 1), 2023, 10, 11), (2, dt.date(2024, 2, 1), 2024, 10, None)],
                                    "match_id long, match_date date, season int, home_team_id long, away_team_id long")
    lineups = spark.createDataFrame([(1, 10, 100), (1, 10, 101), (2, 10, 101)], "match_id long, team_id long, player_id long")
    injured = spark.createDataFrame([(2, 10, 100), (2, 10, 101), (2, 10, 102)], "match_id long, team_id long, player_id long")
    stats = spark.createDataFrame([(100, 2023, "Defender", 7.0), (100, 2022, "Attacker", None), (100, 2024, "Midfielder", 1.0), (101, 2023, None, 6.0)],
                                  "player_id long, season int, position string, rating double")
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in players.player_impact(matches, lineups, injured, stats).collect()}
    # player 101 starts although reported injured, player 102 is unknown, the season's own statistics don't count
    assert rows == {(1, 10): (0, 0, 0, 0, None, None), (1, 11): (0, 0, 0, 0, None, None), (2, 10): (1, 1, 0, 1, 7.0, 6.0)}


def test_auc_counts_all_pairs_with_ties(spark):
    rows = spark.range(3000).select(F.lit("v").alias("model_version"), F.when(F.col("id") % 3 == 0, "H").otherwise("A").alias("actual_outcome"), F.lit("H").alias("outcome"),
                                    ((F.col("id") * 7919 % 100 + F.when(F.col("id") % 3 == 0, 20).otherwise(0)) / 120).alias("p"))
    plain = [(r["p"], r["actual_outcome"] == "H") for r in rows.collect()]
    good, bad = [p for p, y in plain if y], [p for p, y in plain if not y]
    want = sum((a > b) + 0.5 * (a == b) for a in good for b in bad) / len(good) / len(bad)
    assert abs(ledger.probability_scores(rows).first()["auc"] - want) < 1e-12


def test_history_is_the_same_whatever_order_fetches_arrive_in(spark, root, scratch_dir):
    feed = fixtures.all_fixtures(spark, root)
    late, early = feed.where("fetch_id % 3 = 0"), feed.where("fetch_id % 3 <> 0")
    fixtures.update_history(spark, early, scratch_dir)
    fixtures.update_history(spark, late, scratch_dir)
    got = fixtures.update_history(spark, late, scratch_dir)
    whole = fixtures.fixture_history(spark, root)
    assert got.exceptAll(whole).count() == whole.exceptAll(got).count() == 0
    # at any time the open versions are what the latest fetches said
    then = "2024-03-01 00:00:00"
    known = whole.where(f"known_from <= timestamp_ntz'{then}' and (known_to is null or known_to > timestamp_ntz'{then}')")
    last = fixtures.fixture_states(fixtures.all_fixtures(spark, root, then)).groupBy("match_id").agg(
        F.max_by(F.struct(*fixtures.STATE), F.struct("fetched_at", "fetch_id")).alias("s")).select("match_id", "s.*")
    assert last.count() > 0 and last.exceptAll(known.select("match_id", *fixtures.STATE)).count() == 0 == known.count() - last.count()
