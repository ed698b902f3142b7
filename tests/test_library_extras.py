"""Archive reading, column standardisation, aliases, feature selection and a model round trip."""

import os

from pyspark.sql import functions as F

from matchframe.operators.ml import select_features
from matchframe.operators.elo import elo_ratings
from matchframe.operators.head_to_head import head_to_head
from matchframe.operators.names import apply_aliases
from matchframe.sources import season_files as sf


def test_read_season_archive_with_changing_headers(spark, scratch_dir):
    # made-up landed files: two seasons whose headers differ (a bookmaker and statistics come and go)
    os.makedirs(os.path.join(scratch_dir, "2122"))
    os.makedirs(os.path.join(scratch_dir, "2223"))
    with open(os.path.join(scratch_dir, "2122", "XY1.csv"), "w", encoding="latin1") as f:
        f.write("Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,B365H,B365D,B365A\n")
        f.write("XY1,07/08/21,Alpha ,Beta,2,1,H,1.9,3.4,4.1\nXY1,08/08/21,Gamma,Delta,0,0,D,2.5,3.1,2.9\n")
    with open(os.path.join(scratch_dir, "2223", "XY1.csv"), "w", encoding="latin1") as f:
        f.write("Div,Date,Time,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HS,AS,PSH,PSD,PSA\n")
        f.write("XY1,06/08/2022,15:00,Beta,Alpha,1,3,A,10,12,2.0,3.5,3.6\n")
    rows = sf.read_season_archive(spark, scratch_dir)
    got = {(r["source_file"], r["line_no"]): r for r in rows.collect()}
    assert set(got) == {("2122/XY1.csv", 1), ("2122/XY1.csv", 2), ("2223/XY1.csv", 1)}
    assert got[("2122/XY1.csv", 1)]["b365_home"] == "1.9" and got[("2122/XY1.csv", 1)]["ps_home"] is None
    assert got[("2223/XY1.csv", 1)]["home_shots"] == "10" and got[("2223/XY1.csv", 1)]["time_text"] == "15:00"
    matches = sf.season_matches(rows).collect()
    assert len(matches) == 3 and {m["season"] for m in matches} == {2021, 2022}
    codes = rows.select(sf.season_code("source_file").alias("s")).distinct().collect()
    assert sorted(r["s"] for r in codes) == [2021, 2022]


def test_apply_aliases_replaces_whole_names(spark):
    # made-up names and alias table for the test
    df = spark.createDataFrame([("Man Utd",), ("Arsenal",), ("Man Utd FC",)], "name string")
    aliases = spark.createDataFrame([("Man Utd", "Manchester United")], "alias string, name string")
    got = sorted(r[0] for r in apply_aliases(df, "name", aliases).collect())
    assert got == ["Arsenal", "Man Utd FC", "Manchester United"]


def test_select_features_drops_results_and_post_match(spark):
    # one made-up match row with result, history and post-match columns
    df = spark.createDataFrame([(1, 2, 0, 5.0, None, 3, "x")],
                               "match_id long, home_goals int, away_goals int, home_avg_scored double, "
                               "elo_diff double, home_shots int, name string")
    out, feats = select_features(df)
    assert feats == ("elo_diff", "home_avg_scored")
    assert out.select("elo_diff").first()[0] == 0


def test_split_elo_keeps_matches_without_a_home_team(spark):
    """Seven made-up matches, one without a home team and two without a league, rate alike with and without the split."""
    rows = [(1, 1, 2, 2, 0), (2, None, 2, 1, 1), (3, 3, 4, 0, 1), (4, 2, 1, 3, 1), (5, 4, 3, 2, 2), (6, 1, 2, 0, 0), (7, 2, 1, 1, 0)]
    matches = spark.createDataFrame(rows, "match_id long, home_team_id long, away_team_id long, home_goals int, away_goals int")
    matches = matches.selectExpr("*", "if(match_id > 5, null, 7L) AS league_id", "2024 AS season",
                                 "timestamp'2024-01-01 15:00:00' + make_interval(0, 0, 0, cast(match_id as int)) AS kickoff")
    rated = [sorted((r["match_id"], round(r["home_elo_after"], 6), round(r["away_elo_after"], 6))
                    for r in elo_ratings(matches, split_above=bound).collect()) for bound in (100, 1)]
    assert len(rated[0]) == 7 and rated[0] == rated[1]


def test_head_to_head_takes_text_keys(spark):
    """Made-up matches of teams known by name; one opponent is unknown."""
    rows = [(1, "B", "A", 2, 0), (2, "A", "B", 1, 1), (3, "A", None, 3, 0), (4, None, "A", 0, 1), (5, "A", "B", 0, 1)]
    matches = spark.createDataFrame(rows, "match_id long, home_team_id string, away_team_id string, home_goals int, away_goals int")
    matches = matches.withColumn("kickoff", F.expr("timestamp'2024-01-01' + make_interval(0, 0, 0, cast(match_id as int))"))
    got = {r["match_id"]: tuple(r)[1:5] for r in head_to_head(matches).collect()}
    assert got == {1: (0, 0, 0, 0), 2: (1, 0, 0, 1), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0), 5: (2, 0, 1, 1)}
