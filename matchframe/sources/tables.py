"""Access to the landed tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "leagues", "teams", "season_rows", "fixture_feed", "lineup_feed", "player_feed",
    "injury_feed", "weather_feed", "odds_feed", "news_pages", "predictions",
    "upcoming_feed", "upcoming_prices",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table below ``root``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))
