"""Name resolution, odds attachment, training set, documents and fixture inputs."""

import difflib
import json

from pyspark.sql import functions as F

from matchframe.operators.names import best_match, by_length, resolve_names
from matchframe.plans import matching
from matchframe.sources.tables import read_table


def test_best_match_equals_brute_force():
    # made-up names covering ties, near misses and unrelated strings
    cands = sorted([(3, "Manchester City"), (1, "Man United"), (2, "Manchester United"), (4, "Everton"),
                    (5, "Evertown"), (6, "Zzz")])
    for name in ["Man City", "Manchester Utd", "Everto", "Qwerty", "Evertonn", ""]:
        scores = [(difflib.SequenceMatcher(None, name, c, autojunk=False).ratio(), -i, i, c) for i, c in cands]
        r, _, i, c = max(scores)
        got = best_match(name, by_length(cands))
        assert abs(got[2] - r) < 1e-12 and got[0] == i, (name, got, (i, c, r))


def test_resolve_methods(spark):
    # made-up team dimension and source names for the test
    teams = spark.createDataFrame([(10, "Alpha United "), (11, "ALPHA UNITED"), (12, "Beta Rovers")],
                                  "team_id long, team_name string")
    src = spark.createDataFrame([("alpha united",), ("Beta Rover",), ("Nothing Alike",)], "source_name string")
    got = {r["source_name"]: r for r in resolve_names(src, teams).collect()}
    assert got["alpha united"]["method"] == "exact" and got["alpha united"]["team_id"] == 10
    assert got["Beta Rover"]["method"] == "fuzzy" and got["Beta Rover"]["team_id"] == 12
    assert got["Nothing Alike"]["method"] == "unmatched" and got["Nothing Alike"]["team_id"] is None
    assert 0 <= got["Nothing Alike"]["score"] < 0.6


def test_resolve_team_names_covers_every_source_name(spark, root):
    res = matching.resolve_team_names(spark, root)
    src = matching.odds_source_names(read_table(spark, root, "odds_feed")).distinct()
    assert res.count() == src.count() > 0
    assert res.filter(F.col("method") != "unmatched").count() > 0


def test_features_with_odds_keeps_all_goal_rows(spark, root):
    from matchframe.plans.features import features_goals
    df = matching.features_with_odds(spark, root)
    assert df.count() == features_goals(spark, root).count()
    rate = matching.odds_match_rate(df).first()
    assert rate["with_odds"] > 0


def test_match_documents_one_per_match(spark, root):
    from matchframe.plans.store import ingest_fixture_feed_job
    docs = matching.match_documents(spark, root)
    assert docs.count() == ingest_fixture_feed_job(spark, root).count()
    one = json.loads(docs.filter(F.col("document").contains("players")).first()["document"])
    assert {"match", "home", "away", "weather"} <= set(one)


def test_training_dataset_filters(spark, root):
    all_rows = matching.training_dataset(spark, root)
    some = matching.training_dataset(spark, root, start_date="2023-01-01", end_date="2023-12-31", leagues=[7])
    assert 0 < some.count() < all_rows.count()


def test_fixture_rating_features_on_replayed_feed(spark, root):
    fx = matching.fixture_rating_features(spark, root, as_of="2025-02-01 00:00:00")
    rej = matching.fixture_rejects(spark, root, as_of="2025-02-01 00:00:00")
    assert fx.count() > 0
    assert fx.join(rej, "match_id").count() == 0
    assert fx.filter((F.col("home_win_prob") < 0) | (F.col("home_win_prob") > 1)).count() == 0


def test_training_dataset_matches_reference(spark, root, duck):
    from tests.compare import assert_same
    assert assert_same(matching.training_dataset(spark, root), duck, matching.TRAINING_DATASET_SQL) > 0


def test_features_form_matches_reference(spark, root, duck):
    from matchframe.plans import features
    from tests.compare import assert_same
    assert assert_same(features.features_form(spark, root), duck, features.FEATURES_FORM_SQL) > 0


def test_features_goals_matches_reference(spark, root, duck):
    from matchframe.plans import features
    from tests.compare import assert_same
    assert assert_same(features.features_goals(spark, root), duck, features.FEATURES_GOALS_SQL) > 0


def test_names_are_matched_among_any_number_of_teams(spark):
    teams = spark.range(500_001).select(F.col("id").alias("team_id"), F.concat(F.lit("club "), F.hex("id")).alias("team_name"))
    src = spark.createDataFrame([("Club 7A120",), ("club 7A12x",), ("&",)], "source_name string")
    got = {r["source_name"]: r for r in resolve_names(src, teams).collect()}
    assert (got["Club 7A120"]["team_id"], got["Club 7A120"]["method"]) == (0x7A120, "exact")
    assert (got["club 7A12x"]["team_id"], got["club 7A12x"]["method"]) == (0x7A12, "fuzzy")
    assert (got["&"]["team_id"], got["&"]["method"], got["&"]["score"]) == (None, "unmatched", 0.0)


def test_results_of_both_sources_are_compared(spark):
    """Made-up matches with every way in which two sources can differ."""
    files = spark.createDataFrame([("2024-01-01", "A", "B", 1, 0), ("2024-01-02", "B", "A", 2, 2), ("2024-01-03", "A", "X", 0, 0), ("2024-01-04", "A", "B", 3, 3)],
                                  "match_date string, home_team string, away_team string, home_goals int, away_goals int").withColumn("match_date", F.to_date("match_date"))
    teams = spark.createDataFrame([("A", 1), ("B", 2)], "source_name string, team_id long")
    feed = spark.createDataFrame([(10, "2024-01-01", 1, 2, 1, 0), (11, "2024-01-01", 1, 2, 5, 5), (12, "2024-01-02", 2, 1, 2, 1), (13, "2024-01-09", 2, None, 0, 0)],
                                 "match_id long, match_date string, home_team_id long, away_team_id long, home_goals int, away_goals int").withColumn("match_date", F.to_date("match_date"))
    rows = matching.compare_results(files, teams, feed).collect()
    assert sorted((r["status"], str(r["match_id"]), str(r["home_team"]), str(r["feed_home_goals"])) for r in rows) == [
        ("agree", "10", "A", "1"), ("differ", "12", "B", "2"), ("missing_in_feed", "None", "A", "None"), ("missing_in_files", "11", "None", "5"),
        ("missing_in_files", "13", "None", "0"), ("unmapped", "None", "A", "None")]


def test_every_match_of_both_sources_appears(spark, root):
    from matchframe.plans import season, store
    rows = matching.reconcile_results(spark, root)
    assert rows.where("home_team is not null").count() == season.ingest_season_files(spark, root).count()
    assert rows.where("match_id is not null").select("match_id").distinct().count() == store.ingest_fixture_feed_job(spark, root).count()
    assert rows.where("status = 'agree'").count() > 0
