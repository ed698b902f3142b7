"""Jobs over the landed season files: match table, stored matches, consensus odds and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.football import outcome_letter, outcome_numeric
from matchframe.operators.indexing import shared, with_ordered_index
from matchframe.operators.odds import consensus_prices
from matchframe.sources import season_files as sf
from matchframe.sources.tables import read_table


def _rows(spark, root):
    return read_table(spark, root, "season_rows")


def ingest_season_files(spark: SparkSession, root: str) -> DataFrame:
    """One typed, deduplicated row per match of the season files, with statistics."""
    return sf.season_matches(_rows(spark, root))


def team_dimension(kept: DataFrame) -> DataFrame:
    """Number every distinct trimmed team name, home or away, in code-point order from 1000."""
    names = kept.select(F.explode(F.array("home_team", "away_team")).alias("team_name")).distinct()
    return with_ordered_index(names, ["team_name"], start=1000, name="team_id").withColumn(
        "team_id", F.col("team_id").cast("int"))


def conformed_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Kept season rows shaped as store records (before collisions are merged), and the team dimension."""
    kept = shared(sf.kept_rows(_rows(spark, root)))
    teams = team_dimension(kept)
    leagues = read_table(spark, root, "leagues").select("league_id", "league_code")
    home = teams.select(F.col("team_name").alias("home_team"), F.col("team_id").alias("home_team_id"))
    away = teams.select(F.col("team_name").alias("away_team"), F.col("team_id").alias("away_team_id"))
    j = kept.join(leagues, "league_code").join(home, "home_team").join(away, "away_team")
    match_id = F.concat(F.col("league_id").cast("string"), F.date_format("match_date", "yyyyMMdd"),
                        (F.col("home_team_id") % 100).cast("string")).try_cast("bigint")
    outcome = outcome_letter("home_goals", "away_goals")
    rec = j.select(
        match_id.alias("match_id"), "league_id", sf.season_of_date("match_date").alias("season"),
        F.col("match_date").alias("fixture_date"), "home_team_id", "away_team_id", "home_goals", "away_goals",
        F.lit("FT").alias("match_status"), outcome.alias("outcome"), outcome_numeric(outcome).alias("outcome_numeric"),
        "landed_at", "line_no")
    return rec, teams


STORE_COLUMNS = ("match_id", "league_id", "season", "fixture_date", "home_team_id", "away_team_id", "home_goals",
                 "away_goals", "match_status", "outcome", "outcome_numeric")


def conform_season_matches(spark: SparkSession, root: str) -> DataFrame:
    """Season rows as stored match records keyed by the composite match id.

    Where two rows share a match id, goals, status and outcome come from the
    later row in landing order and the rest from the earlier one.
    """
    rec, _ = conformed_rows(spark, root)
    order = F.struct("landed_at", "line_no")
    merged = rec.groupBy("match_id").agg(
        F.max_by(F.struct("home_goals", "away_goals", "match_status", "outcome", "outcome_numeric"), order).alias("m"),
        F.min_by(F.struct("league_id", "season", "fixture_date", "home_team_id", "away_team_id"), order).alias("r"))
    return merged.select("match_id", "r.league_id", "r.season", "r.fixture_date", "r.home_team_id",
                         "r.away_team_id", "m.home_goals", "m.away_goals", "m.match_status", "m.outcome",
                         "m.outcome_numeric")


def match_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Match ids shared by more than one season row, with the rows involved."""
    rec, _ = conformed_rows(spark, root)
    return (rec.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"),
                                        F.collect_list(F.struct("fixture_date", "home_team_id", "away_team_id")).alias("matches"))
            .filter(F.col("rows") > 1))


def consensus_odds(spark: SparkSession, root: str) -> DataFrame:
    """Consensus prices, margin-free probabilities and the favourite per season-file match."""
    kept = sf.kept_rows(_rows(spark, root))
    return consensus_prices(kept).select(
        "match_date", "home_team", "away_team", "home_odds_avg", "draw_odds_avg", "away_odds_avg", "home_prob",
        "draw_prob", "away_prob", "home_prob_norm", "draw_prob_norm", "away_prob_norm", "odds_home_advantage",
        "odds_favorite")


def write_consensus_odds(spark: SparkSession, root: str, path: str) -> None:
    """Write the odds file, one folder per league code."""
    kept = sf.kept_rows(_rows(spark, root))
    consensus_prices(kept).write.mode("overwrite").partitionBy("league_code").parquet(path)


def league_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per league code: matches, seasons, first and last season."""
    m = sf.season_matches(_rows(spark, root))
    return m.groupBy("league_code").agg(
        F.count(F.lit(1)).alias("matches"), F.countDistinct("season").alias("seasons"),
        F.min("season").alias("first_season"), F.max("season").alias("last_season"))


def team_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct trimmed team name of the season files with the date it first appears."""
    kept = sf.kept_rows(_rows(spark, root))
    names = kept.select("match_date", F.explode(F.array("home_team", "away_team")).alias("team_name"))
    return names.groupBy("team_name").agg(F.min("match_date").alias("first_seen")).orderBy("team_name")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the landed season rows (one aggregate pass, then unpivot)."""
    rows = _rows(spark, root)
    cols = rows.columns
    agg = rows.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("nulls"))
                      for i, c in enumerate(cols)])
    return agg.select("_rows", F.inline(pairs)).select(
        "column_name", "nulls", F.col("_rows").alias("rows"),
        F.try_divide(F.col("nulls"), F.col("_rows")).alias("null_share"))


NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Text columns where more than half of all rows parse as numbers."""
    rows = _rows(spark, root)
    text_cols = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]
    agg = rows.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(sf.trim_ws(c).rlike(NUMBER_PATTERN)).alias(f"n_{i}") for i, c in enumerate(text_cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("n"))
                      for i, c in enumerate(text_cols)])
    out = agg.select("_rows", F.inline(pairs))
    share = F.try_divide(F.col("n"), F.col("_rows"))
    return out.select("column_name", share.alias("numeric_share"), (share > 0.5).alias("is_numeric"))


# --- Reference SQL (DuckDB) ---------------------------------------------------------------

_WS = r"'^\s+|\s+$'"
_ROW_TEXT = "concat_ws('|', " + ", ".join(f"coalesce({c}, '')" for c in sf.TEXT_COLUMNS) + ")"
_FILLED = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in ("ht_home_goals", "ht_away_goals", *sf.STAT_COLUMNS,
                                                                   *sf.PRICE_COLUMNS))
_KEPT = f"""
parsed AS (
  SELECT *, division AS league_code,
    CASE WHEN regexp_full_match(date_text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE)
         WHEN regexp_full_match(date_text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}')
           THEN CAST(try_strptime(substr(date_text, 1, 6) || '20' || substr(date_text, 7, 2), '%d/%m/%Y') AS DATE) END AS match_date,
    regexp_replace(home_team, {_WS}, '', 'g') AS home_t, regexp_replace(away_team, {_WS}, '', 'g') AS away_t,
    CASE WHEN regexp_full_match(ft_home_goals, '[0-9]+(\\.0)?') THEN TRY_CAST(regexp_extract(ft_home_goals, '^([0-9]+)', 1) AS INTEGER) END AS hg,
    CASE WHEN regexp_full_match(ft_away_goals, '[0-9]+(\\.0)?') THEN TRY_CAST(regexp_extract(ft_away_goals, '^([0-9]+)', 1) AS INTEGER) END AS ag
  FROM season_rows
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_date, home_t, away_t ORDER BY landed_at DESC, line_no DESC, source_file DESC,
                                       {_FILLED} DESC, {_ROW_TEXT} DESC) AS rn
    FROM parsed WHERE match_date IS NOT NULL AND home_t IS NOT NULL AND home_t <> '' AND away_t IS NOT NULL AND away_t <> ''
      AND hg IS NOT NULL AND ag IS NOT NULL)
  WHERE rn = 1
)"""


def _num_expr(c):
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]+(\\.0)?') "
            f"THEN TRY_CAST(regexp_extract({c}, '^([0-9]+)', 1) AS INTEGER) END")


def _num(c):
    return f"{_num_expr(c)} AS {c}"


INGEST_SEASON_FILES_SQL = "WITH " + _KEPT.strip() + f"""
SELECT league_code, CAST(CASE WHEN month(match_date) >= 8 THEN year(match_date) ELSE year(match_date) - 1 END AS INTEGER) AS season,
  match_date, home_t AS home_team, away_t AS away_team, hg AS home_goals, ag AS away_goals,
  CASE WHEN hg > ag THEN 'H' WHEN hg = ag THEN 'D' ELSE 'A' END AS result,
  {_num('ht_home_goals')}, {_num('ht_away_goals')},
  {', '.join(_num(c) for c in sf.STAT_COLUMNS)}
FROM kept"""

LEAGUE_SUMMARY_SQL = "WITH " + _KEPT.strip() + """,
m AS (SELECT league_code, CASE WHEN month(match_date) >= 8 THEN year(match_date) ELSE year(match_date) - 1 END AS season FROM kept)
SELECT league_code, count(*) AS matches, count(DISTINCT season) AS seasons, CAST(min(season) AS INTEGER) AS first_season,
       CAST(max(season) AS INTEGER) AS last_season
FROM m GROUP BY league_code"""

TEAM_UNIVERSE_SQL = "WITH " + _KEPT.strip() + """
SELECT team_name, min(match_date) AS first_seen FROM (
  SELECT home_t AS team_name, match_date FROM kept UNION ALL SELECT away_t, match_date FROM kept)
GROUP BY team_name ORDER BY team_name"""

CONFORM_SEASON_MATCHES_SQL = "WITH " + _KEPT.strip() + """,
names AS (SELECT DISTINCT n FROM (SELECT home_t AS n FROM kept UNION ALL SELECT away_t FROM kept)),
ids AS (SELECT n, CAST(999 + row_number() OVER (ORDER BY n) AS INTEGER) AS team_id FROM names),
rec AS (
  SELECT CAST(CAST(l.league_id AS VARCHAR) || strftime(k.match_date, '%Y%m%d') || CAST(h.team_id % 100 AS VARCHAR) AS BIGINT) AS match_id,
    l.league_id, CAST(CASE WHEN month(k.match_date) >= 8 THEN year(k.match_date) ELSE year(k.match_date) - 1 END AS INTEGER) AS season,
    k.match_date AS fixture_date, h.team_id AS home_team_id, a.team_id AS away_team_id, k.hg AS home_goals, k.ag AS away_goals,
    'FT' AS match_status, CASE WHEN k.hg > k.ag THEN 'H' WHEN k.hg = k.ag THEN 'D' ELSE 'A' END AS outcome,
    CASE WHEN k.hg > k.ag THEN 1 WHEN k.hg = k.ag THEN 0 ELSE 2 END AS outcome_numeric, k.landed_at, k.line_no
  FROM kept k JOIN leagues l ON l.league_code = k.league_code JOIN ids h ON h.n = k.home_t JOIN ids a ON a.n = k.away_t
),
late AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY landed_at DESC, line_no DESC) AS rn FROM rec),
early AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY landed_at, line_no) AS rn FROM rec)
SELECT l.match_id, e.league_id, e.season, e.fixture_date, e.home_team_id, e.away_team_id, l.home_goals, l.away_goals,
  l.match_status, l.outcome, l.outcome_numeric
FROM late l JOIN early e ON e.match_id = l.match_id AND e.rn = 1 WHERE l.rn = 1"""


def _price(b, o):
    return f"CASE WHEN TRY_CAST({b}_{o} AS DOUBLE) > 0 THEN TRY_CAST({b}_{o} AS DOUBLE) END"


def _consensus(o):
    parts = ", ".join(_price(b, o) for b in sf.BOOKMAKERS)
    return f"list_avg(list_filter([{parts}], lambda x: x IS NOT NULL))"


CONSENSUS_ODDS_SQL = "WITH " + _KEPT.strip() + f""",
c AS (
  SELECT match_date, home_t AS home_team, away_t AS away_team,
    {_consensus('home')} AS h, {_consensus('draw')} AS d, {_consensus('away')} AS a
  FROM kept
)
SELECT match_date, home_team, away_team, h AS home_odds_avg, d AS draw_odds_avg, a AS away_odds_avg,
  1 / h AS home_prob, 1 / d AS draw_prob, 1 / a AS away_prob,
  (1 / h) / (1 / h + 1 / d + 1 / a) AS home_prob_norm, (1 / d) / (1 / h + 1 / d + 1 / a) AS draw_prob_norm,
  (1 / a) / (1 / h + 1 / d + 1 / a) AS away_prob_norm, h - a AS odds_home_advantage,
  CASE WHEN h IS NOT NULL AND (d IS NULL OR h <= d) AND (a IS NULL OR h <= a) THEN 'home_odds_avg'
       WHEN d IS NOT NULL AND (a IS NULL OR d <= a) THEN 'draw_odds_avg'
       WHEN a IS NOT NULL THEN 'away_odds_avg' END AS odds_favorite
FROM c"""

NULL_PROFILE_SQL = "SELECT column_name, nulls, rows, nulls / rows AS null_share FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, count(*) AS rows FROM season_rows"
    for c in sf.SEASON_ROWS_SCHEMA.fieldNames()) + ")"

INFER_NUMERIC_COLUMNS_SQL = "SELECT column_name, share AS numeric_share, share > 0.5 AS is_numeric FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE regexp_full_match(regexp_replace(\"{c}\", {_WS}, '', 'g'), "
    f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) / count(*) AS share FROM season_rows"
    for c in ("source_file", *sf.TEXT_COLUMNS)) + ")"


def season_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, rejected and removed as duplicates by the season-file ingestion."""
    return sf.ingest_report(_rows(spark, root))


def season_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined season rows with the reason each was rejected."""
    return sf.rejected_rows(_rows(spark, root))


def referee_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per referee of the season files: matches, mean cards and fouls per match, home win share."""
    k = sf.kept_rows(_rows(spark, root)).filter(F.col("referee").isNotNull())
    cards = (F.col("home_yellow_cards") + F.col("away_yellow_cards") + F.col("home_red_cards")
             + F.col("away_red_cards"))
    return k.groupBy("referee").agg(
        F.count(F.lit(1)).alias("matches"), F.avg(cards).alias("cards_per_match"),
        F.avg(F.col("home_fouls") + F.col("away_fouls")).alias("fouls_per_match"),
        F.avg((F.col("home_goals") > F.col("away_goals")).cast("double")).alias("home_win_share"))


REFEREE_PROFILES_SQL = "WITH " + _KEPT.strip().replace(
    "regexp_replace(home_team, {_WS}, '', 'g') AS home_t".format(_WS=_WS),
    "regexp_replace(home_team, {_WS}, '', 'g') AS home_t, nullif(regexp_replace(referee, {_WS}, '', 'g'), '') AS ref".format(_WS=_WS)) + f"""
SELECT ref AS referee, count(*) AS matches,
  avg({' + '.join(f"({_num_expr(c)})" for c in ('home_yellow_cards', 'away_yellow_cards', 'home_red_cards', 'away_red_cards'))}) AS cards_per_match,
  avg({' + '.join(f"({_num_expr(c)})" for c in ('home_fouls', 'away_fouls'))}) AS fouls_per_match,
  avg(CASE WHEN hg > ag THEN 1.0 ELSE 0.0 END) AS home_win_share
FROM kept WHERE ref IS NOT NULL GROUP BY ref"""
