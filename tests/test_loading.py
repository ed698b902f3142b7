"""Loading feeds into the bucketed store.  All rows are made up for the tests unless they come from the landed tables."""

from matchframe.plans import loading
from matchframe.sources.bucket_store import BucketedTable
from tests.compare import assert_same


def test_load_equals_reference_and_repeats_without_writing(spark, root, duck, scratch_dir):
    first = loading.load_store(spark, root, scratch_dir)
    assert assert_same(first, duck, loading.LOAD_STORE_SQL) == 8
    tables = loading.open_store(spark, scratch_dir)
    before = {name: t.manifest() for name, t in tables.items()}
    assert all(t.read() is not None for name, t in tables.items() if name != "rejected")
    again = loading.load_store(spark, root, scratch_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    assert {name: t.manifest() for name, t in tables.items()} == before


def test_load_of_odd_rows_equals_reference(spark, odd_root, odd_duck, scratch_dir):
    assert assert_same(loading.load_store(spark, odd_root, scratch_dir), odd_duck, loading.LOAD_STORE_SQL) == 8


def test_children_of_a_rejected_match_are_rejected_and_retried(spark, scratch_dir):
    offered = {
        "leagues": spark.createDataFrame([(1, "One", "X", None)], "league_id long, league_name string, country string, logo_url string"),
        "teams": spark.createDataFrame([(10, "A"), (11, "B")], "team_id long, team_name string")
        .selectExpr("*", "null as stadium_name", "null as stadium_lat", "null as stadium_lon"),
        "players": spark.createDataFrame([(5, "P", 20, "D")], "player_id long, player_name string, age int, position string"),
        "matches": spark.createDataFrame([(100, 1, 10, 11, 2), (101, 9, 10, 11, 0), (102, None, 10, None, 1)],
                                         "match_id long, league_id long, home_team_id long, away_team_id long, home_goals int")
        .selectExpr("*", "1 as away_goals", "'FT' as match_status", "'H' as outcome", "1 as outcome_numeric"),
        "match_lineups": spark.createDataFrame([(100, 5, 10), (101, 5, 10), (102, 6, 10)], "match_id long, player_id long, team_id long"),
        "injuries": spark.createDataFrame([("a", 5, 10, 101), ("b", 5, 12, None)], "injury_key string, player_id long, team_id long, related_match_id long"),
        "player_season_stats": spark.createDataFrame([(5, 10, 9, 2023)], "player_id long, team_id long, league_id long, season int")
        .selectExpr("*", "1 as appearances", "1 as minutes", "1 as goals", "1 as assists", "6.5d as rating"),
        "match_weather": spark.createDataFrame([(100,), (101,), (555,)], "match_id long")
        .selectExpr("*", "1d as temperature", "'Rain' as weather_condition", "0d as precipitation"),
    }
    report = {r["store_table"]: tuple(r)[1:] for r in loading.load_feeds(spark, offered, scratch_dir).collect()}
    assert report["matches"] == (3, 2, 1) and report["match_lineups"] == (3, 1, 2) and report["match_weather"] == (3, 1, 2)
    assert report["injuries"] == (2, 0, 2) and report["player_season_stats"] == (1, 0, 1)
    aside = {(r["store_table"], tuple(r["missing"])) for r in loading.open_store(spark, scratch_dir)["rejected"].read().collect()}
    assert aside == {("matches", ("leagues 9",)), ("match_lineups", ("matches 101",)), ("match_lineups", ("players 6",)), ("injuries", ("matches 101",)),
                     ("injuries", ("teams 12",)), ("player_season_stats", ("leagues 9",)), ("match_weather", ("matches 101",)), ("match_weather", ("matches 555",))}
    offered["leagues"] = offered["leagues"].unionByName(offered["leagues"].selectExpr("9L as league_id", "league_name", "country", "logo_url"))
    report = {r["store_table"]: tuple(r)[1:] for r in loading.load_feeds(spark, offered, scratch_dir).collect()}
    assert report["matches"] == (3, 3, 0) and report["match_lineups"] == (3, 2, 1)


def test_full_buckets_split_and_untouched_ones_stay(spark, scratch_dir):
    table = BucketedTable(spark, scratch_dir, ["id"], bucket_rows=100)
    rows = spark.range(1000).selectExpr("id", "id % 7 as a", "'first' as b")
    assert table.upsert(rows, ["a"]) == 1000
    _, buckets = table.manifest()
    assert len(buckets) == 16 and sum(n for _, n in buckets.values()) == 1000
    # one changed row rewrites one bucket; its other columns stay
    change = spark.createDataFrame([(17, 99, "second"), (18, 18 % 7, "second")], "id long, a long, b string")
    assert table.upsert(change, ["a"]) == 1
    _, after = table.manifest()
    assert sum(after[k] != buckets[k] for k in buckets) == 1
    assert table.read().where("id in (17, 18)").orderBy("id").collect() == [(17, 99, "first"), (18, 4, "first")]
    # growth splits only full buckets, so depths differ; every key is still found once
    table.upsert(spark.range(1000, 1500).selectExpr("id", "0L as a", "'x' as b"), ["a"])
    assert table.upsert(spark.range(1500).selectExpr("id", "-1L as a", "'y' as b"), ["a"]) == 1500
    assert table.read().selectExpr("count(*)", "count(distinct id)", "max(a)").first() == (1500, 1500, -1)
    assert len({depth for depth, _ in table.manifest()[1]}) > 1


def test_unknown_keys_are_kept_once(spark, scratch_dir):
    table = BucketedTable(spark, scratch_dir, ["id"])
    rows = spark.createDataFrame([(None, 1), (2, None)], "id long, a int")
    assert table.upsert(rows, ["a"]) == 2 and table.upsert(rows, ["a"]) == 0 and table.read().count() == 2
