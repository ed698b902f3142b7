"""Season-file jobs against reference SQL on the sf0.01 and odd tables."""

import pytest

from matchframe.plans import season
from matchframe.sources import season_files as sf
from matchframe.sources.tables import read_table
from tests.compare import assert_same

CASES = [
    (season.ingest_season_files, season.INGEST_SEASON_FILES_SQL),
    (season.conform_season_matches, season.CONFORM_SEASON_MATCHES_SQL),
    (season.consensus_odds, season.CONSENSUS_ODDS_SQL),
    (season.league_summary, season.LEAGUE_SUMMARY_SQL),
    (season.team_universe, season.TEAM_UNIVERSE_SQL),
    (season.null_profile, season.NULL_PROFILE_SQL),
    (season.infer_numeric_columns, season.INFER_NUMERIC_COLUMNS_SQL),
    (season.referee_profiles, season.REFEREE_PROFILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, duck, job, sql):
    assert assert_same(job(spark, root), duck, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_on_odd_rows(spark, odd_root, odd_duck, job, sql):
    assert_same(job(spark, odd_root), odd_duck, sql)


def test_ingest_report_adds_up(spark, root):
    rows = read_table(spark, root, "season_rows")
    rep = {r["metric"]: r["value"] for r in sf.ingest_report(rows).collect()}
    assert rep["rows_read"] == rows.count()
    assert rep["rows_read"] == rep["rows_rejected"] + rep["duplicates_removed"] + rep["matches_kept"]
    assert rep["matches_kept"] == sf.season_matches(rows).count()
    assert sf.rejected_rows(rows).count() == rep["rows_rejected"]


def test_parsing_rules(spark):
    # made-up landed rows covering each parsing rule
    data = [
        ("f.csv", 1, "31/08/2023", " Alpha ", "Beta", "2.0", "1"),
        ("f.csv", 2, "01/09/21", "Gamma", "Delta", "x", "1"),
        ("f.csv", 3, "2023-09-01", "Gamma", "Delta", "1", "1"),
        ("f.csv", 4, "31/02/2023", "Gamma", "Delta", "1", "1"),
        ("f.csv", 5, "01/09/21", "  ", "Delta", "1", "1"),
        ("f.csv", 6, "01/09/21", "Eps", "Zeta", "-1", "0"),
    ]
    df = spark.createDataFrame(data, "source_file string, line_no int, date_text string, home_team string, "
                                     "away_team string, ft_home_goals string, ft_away_goals string")
    from pyspark.sql import functions as F
    for c in sf.TEXT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("landed_at", F.current_timestamp().cast("timestamp_ntz")).withColumn("division", F.lit("X1"))
    reasons = {r["line_no"]: r["reject_reason"] for r in sf.rejected_rows(df).collect()}
    assert reasons == {2: "invalid_score", 3: "invalid_date", 4: "invalid_date", 5: "missing_team", 6: "invalid_score"}
    kept = sf.season_matches(df).collect()
    assert len(kept) == 1 and kept[0]["home_team"] == "Alpha" and kept[0]["home_goals"] == 2
    assert kept[0]["season"] == 2023
