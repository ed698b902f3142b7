"""The outcome model beside the bookmakers.  Small predictions and prices are made up for the tests."""

import math

from matchframe.operators.indexing import shared
from matchframe.plans import market, matching, season, store


def test_comparison_equals_plain_sums(spark):
    # match, actual, predicted, the model's chances, prices, the market's chances
    rows = [(1, "H", "H", (0.5, 0.3, 0.2), (2.0, 3.5, 4.0), (0.48, 0.28, 0.24)), (2, "D", "H", (0.4, 0.3, 0.3), (3.0, 3.0, 3.0), (1 / 3, 1 / 3, 1 / 3)),
            (3, "A", "A", (0.1, 0.2, 0.7), (6.0, 4.0, 1.5), (0.15, 0.25, 0.6)), (4, "A", "D", (0.3, 0.7, 0.0), (2.5, 2.5, 5.0), (0.4, 0.4, 0.2))]
    predictions = spark.createDataFrame([(i, a, p, *m) for i, a, p, m, _, _ in rows] + [(5, "H", "H", 1.0, 0.0, 0.0)],
                                        "match_id long, actual string, predicted string, prob_home double, prob_draw double, prob_away double")
    prices = spark.createDataFrame([(i, *o, *b) for i, _, _, _, o, b in rows] + [(6, 2.0, 2.0, 2.0, 0.3, 0.3, 0.4)],
                                   "match_id long, " + ", ".join(f"{c} double" for c in (*market.PRICES, *market.MARKET_CHANCES)))
    seasons = {1: 2023, 2: 2023, 3: 2023, 4: 2024, 5: 2024, 6: 2024}
    got = {(r["season"], r["predictor"]): r for r in market.compare_with_market(
        predictions, prices, spark.createDataFrame(list(seasons.items()), "match_id long, season int")).collect()}
    assert len(got) == 4
    for (year, predictor), r in got.items():
        mine = [(a, p, m, o) if predictor == "model" else (a, "HDA"[b.index(max(b))], b, o) for i, a, p, m, o, b in rows if seasons[i] == year]
        right = [a == p for a, p, _, _ in mine]
        assert (r["matches"], r["correct"]) == (len(mine), sum(right)) and r["accuracy"] == sum(right) / len(mine)
        brier = sum((c - (o == a)) ** 2 for a, _, chances, _ in mine for o, c in zip("HDA", chances)) / len(mine)
        loss = sum(-math.log(max(chances["HDA".index(a)], 1e-15)) for a, _, chances, _ in mine) / len(mine)
        back = sum(o["HDA".index(p)] for (_, p, _, o), ok in zip(mine, right) if ok) / len(mine) - 1
        assert all(abs(r[c] - v) < 1e-9 for c, v in (("brier", brier), ("log_loss", loss), ("return_rate", back)))


def test_each_match_has_the_prices_of_the_first_file_match_that_meets_it(spark, odd_root):
    priced = {(r["match_date"], r["home_team"], r["away_team"]): r for r in season.consensus_odds(spark, odd_root).collect() if r["home_prob_norm"] is not None}
    want = {}
    for r in matching.reconcile_results(spark, odd_root).where("match_id is not null and home_team is not null").collect():
        key = (r["match_date"], r["home_team"], r["away_team"])
        if key in priced and (r["match_id"] not in want or key < want[r["match_id"]]):
            want[r["match_id"]] = key
    found = market.market_chances(spark, odd_root, shared(store.ingest_fixture_feed_job(spark, odd_root))).collect()
    assert len(found) == len(want) > 0
    assert all(abs(r[c] - priced[want[r["match_id"]]][c]) < 1e-9 for r in found for c in (*market.PRICES, *market.MARKET_CHANCES))
