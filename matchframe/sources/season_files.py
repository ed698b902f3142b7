"""Landed season CSV rows: typed, validated and deduplicated match rows.

Season files land as text (every source column kept as a string); a file can
land again weeks later, repeating rows or correcting a score.  Parsing is
lenient and explicit: day-first dates (two-digit years mean 20yy), trimmed
team names, whole-number scores written as digits with an optional '.0'.
Rows that fail are quarantined with a reason; among valid rows with the same
(date, home, away) the latest landing wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from matchframe.functions.football import day_first_date, outcome_letter, season_of_date, whole_number

STAT_COLUMNS = tuple(f"{side}_{stat}" for stat in ("shots", "shots_on_target", "fouls", "corners",
                                                   "yellow_cards", "red_cards") for side in ("home", "away"))
BOOKMAKERS = ("b365", "bw", "iw", "ps", "wh", "vc")
PRICE_COLUMNS = tuple(f"{b}_{o}" for b in BOOKMAKERS for o in ("home", "draw", "away"))
TEXT_COLUMNS = ("division", "date_text", "time_text", "home_team", "away_team", "ft_home_goals", "ft_away_goals",
                "ft_result", "ht_home_goals", "ht_away_goals", "ht_result", "referee", *STAT_COLUMNS,
                *PRICE_COLUMNS, "b365_over_2_5", "b365_under_2_5")

SEASON_ROWS_SCHEMA = StructType([StructField("source_file", StringType()), StructField("line_no", IntegerType()),
                                 StructField("landed_at", TimestampNTZType()),
                                 *[StructField(c, StringType()) for c in TEXT_COLUMNS]])

LANDING_ORDER = ("landed_at", "line_no", "source_file")
FILLED_COLUMNS = ("ht_home_goals", "ht_away_goals", *STAT_COLUMNS, *PRICE_COLUMNS)


def trim_ws(c) -> F.Column:
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")


def reject_reason() -> F.Column:
    """Why a raw season row cannot be kept, or null when it is valid."""
    home, away = trim_ws("home_team"), trim_ws("away_team")
    return (F.when(day_first_date("date_text").isNull(), "invalid_date")
            .when(home.isNull() | (home == "") | away.isNull() | (away == ""), "missing_team")
            .when(whole_number("ft_home_goals").isNull() | whole_number("ft_away_goals").isNull(), "invalid_score"))


def parse_season_rows(rows: DataFrame) -> DataFrame:
    """Typed columns plus a rejection reason (null for valid rows)."""
    home, away = trim_ws("home_team"), trim_ws("away_team")
    parsed = rows.select(
        *LANDING_ORDER, F.col("division").alias("league_code"),
        day_first_date("date_text").alias("match_date"),
        home.alias("home_team"), away.alias("away_team"),
        F.nullif(trim_ws("referee"), F.lit("")).alias("referee"),
        whole_number("ft_home_goals").alias("home_goals"), whole_number("ft_away_goals").alias("away_goals"),
        whole_number("ht_home_goals").alias("ht_home_goals"), whole_number("ht_away_goals").alias("ht_away_goals"),
        *[whole_number(c).alias(c) for c in STAT_COLUMNS],
        *[F.col(c) for c in PRICE_COLUMNS],
        reject_reason().alias("reject_reason"),
        sum(F.col(c).isNotNull().cast("int") for c in FILLED_COLUMNS).alias("filled"),
        F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in TEXT_COLUMNS]).alias("row_text"),
    )
    return parsed


def kept_rows(rows: DataFrame) -> DataFrame:
    """Valid rows, one per (match_date, home_team, away_team): the latest landing wins."""
    valid = parse_season_rows(rows).filter(F.col("reject_reason").isNull()).drop("reject_reason")
    keys = ["match_date", "home_team", "away_team"]
    rest = [c for c in valid.columns if c not in keys]
    # A row landed twice under the same file and line is resolved by completeness: the copy with
    # more filled source fields wins, then the larger row text, so the choice never depends on scan order.
    order = F.struct(*LANDING_ORDER, "filled", "row_text")
    latest = valid.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("r"))
    return latest.select(*keys, "r.*").drop("filled", "row_text")


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Quarantine: the source rows that cannot be parsed, with the reason."""
    return rows.withColumn("reject_reason", reject_reason()).filter(F.col("reject_reason").isNotNull())


MATCH_COLUMNS = ("league_code", "season", "match_date", "home_team", "away_team", "home_goals", "away_goals",
                 "result", "ht_home_goals", "ht_away_goals", *STAT_COLUMNS)


def season_matches(rows: DataFrame) -> DataFrame:
    """The typed, deduplicated match table of the season files, with statistics."""
    k = kept_rows(rows)
    return k.select(
        "league_code", season_of_date("match_date").alias("season"), "match_date", "home_team", "away_team",
        "home_goals", "away_goals", outcome_letter("home_goals", "away_goals").alias("result"),
        "ht_home_goals", "ht_away_goals", *STAT_COLUMNS)


def ingest_report(rows: DataFrame) -> DataFrame:
    """Rows read, rejected and removed as duplicates."""
    parsed = parse_season_rows(rows)
    counts = parsed.agg(
        F.count(F.lit(1)).alias("read"), F.count("reject_reason").alias("rejected"),
        F.countDistinct(F.when(F.col("reject_reason").isNull(),
                               F.struct("match_date", "home_team", "away_team"))).alias("kept"))
    return counts.select(
        F.inline(F.array(
            F.struct(F.lit("rows_read").alias("metric"), F.col("read").alias("value")),
            F.struct(F.lit("rows_rejected").alias("metric"), F.col("rejected").alias("value")),
            F.struct(F.lit("duplicates_removed").alias("metric"),
                     (F.col("read") - F.col("rejected") - F.col("kept")).alias("value")),
            F.struct(F.lit("matches_kept").alias("metric"), F.col("kept").alias("value")),
        )))


def write_season_matches(matches: DataFrame, path: str) -> None:
    """Write the match table, one folder per league code."""
    matches.write.mode("overwrite").partitionBy("league_code").parquet(path)


# Header codes of the public football-data season CSVs and the landed column names they map to.
SOURCE_CODES = {
    "Div": "division", "Date": "date_text", "Time": "time_text", "HomeTeam": "home_team", "AwayTeam": "away_team",
    "FTHG": "ft_home_goals", "FTAG": "ft_away_goals", "FTR": "ft_result", "HTHG": "ht_home_goals",
    "HTAG": "ht_away_goals", "HTR": "ht_result", "Referee": "referee", "HS": "home_shots", "AS": "away_shots",
    "HST": "home_shots_on_target", "AST": "away_shots_on_target", "HF": "home_fouls", "AF": "away_fouls",
    "HC": "home_corners", "AC": "away_corners", "HY": "home_yellow_cards", "AY": "away_yellow_cards",
    "HR": "home_red_cards", "AR": "away_red_cards",
    "B365H": "b365_home", "B365D": "b365_draw", "B365A": "b365_away", "BWH": "bw_home", "BWD": "bw_draw",
    "BWA": "bw_away", "IWH": "iw_home", "IWD": "iw_draw", "IWA": "iw_away", "PSH": "ps_home", "PSD": "ps_draw",
    "PSA": "ps_away", "WHH": "wh_home", "WHD": "wh_draw", "WHA": "wh_away", "VCH": "vc_home", "VCD": "vc_draw",
    "VCA": "vc_away", "B365>2.5": "b365_over_2_5", "B365<2.5": "b365_under_2_5",
}


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename whichever source codes are present to the landed names; add absent columns as null text."""
    renamed = df.withColumnsRenamed({c: SOURCE_CODES[c] for c in df.columns if c in SOURCE_CODES})
    missing = {c: F.lit(None).cast("string") for c in TEXT_COLUMNS if c not in renamed.columns}
    return renamed.withColumns(missing) if missing else renamed


def read_season_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Landed ``{season}/{code}.csv`` files as season rows: every column text, codes standardised,
    ``source_file`` as season/code, ``landed_at`` the file's modification time.

    Files are grouped by header line (bookmakers and statistics come and go), each group is read
    once with its own header, and the groups are stacked by column name.
    """
    pattern = f"{folder.rstrip('/')}/*/*.csv"
    lines = spark.read.text(pattern).select("value", F.col("_metadata.file_path").alias("path"),
                                            F.col("_metadata.file_block_start").alias("block"),
                                            F.monotonically_increasing_id().alias("pos"))
    headers = (lines.filter(F.col("block") == 0).groupBy("path")
               .agg(F.min_by("value", "pos").alias("header")))
    groups = headers.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    out = None
    for g in groups:
        part = (spark.read.option("header", True).option("encoding", "iso-8859-1").option("inferSchema", False)
                .csv(g["paths"]))
        part = part.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in part.columns],
                           F.col("_metadata.file_path").alias("_path"),
                           F.col("_metadata.file_modification_time").alias("_mtime"))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    std = standardize_columns(out)
    source = F.regexp_extract("_path", r"([^/]+/[^/]+\.csv)$", 1)
    w = Window.partitionBy("_path").orderBy(F.monotonically_increasing_id())
    return std.select(source.alias("source_file"), F.row_number().over(w).cast("int").alias("line_no"),
                      F.col("_mtime").cast("timestamp_ntz").alias("landed_at"), *TEXT_COLUMNS)


def season_code(source_file) -> F.Column:
    """Season start year of a landed file from its four-digit folder code (``2324`` is 2023)."""
    code = F.regexp_extract(F.col(source_file) if isinstance(source_file, str) else source_file, r"(\d{2})(\d{2})/", 1)
    return (F.lit(2000) + code.cast("int")).cast("int")
