"""Bookmaker prices: consensus over bookmakers, implied probabilities, the market favourite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.sources.season_files import BOOKMAKERS

SIDES = ("home", "draw", "away")


def _positive_price(c: str) -> F.Column:
    p = F.col(c).try_cast("double")
    return F.when(p > 0, p)


def consensus_prices(rows: DataFrame, bookmakers=BOOKMAKERS) -> DataFrame:
    """Add per-side consensus prices (mean of the bookmakers' positive prices, nulls skipped),
    implied probabilities, margin-free probabilities, home-minus-away price and the favourite."""
    present = set(rows.columns)
    cols = {}
    for side in SIDES:
        prices = [_positive_price(f"{b}_{side}") for b in bookmakers if f"{b}_{side}" in present]
        arr = F.array_compact(F.array(*prices)) if prices else F.array().cast("array<double>")
        total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
        cols[f"{side}_odds_avg"] = F.when(F.size(arr) > 0, total / F.size(arr))
    out = rows.withColumns(cols)
    probs = {f"{s}_prob": F.try_divide(F.lit(1.0), F.col(f"{s}_odds_avg")) for s in SIDES}
    out = out.withColumns(probs)
    book = F.col("home_prob") + F.col("draw_prob") + F.col("away_prob")
    out = out.withColumns({f"{s}_prob_norm": F.try_divide(F.col(f"{s}_prob"), book) for s in SIDES})
    h, d, a = F.col("home_odds_avg"), F.col("draw_odds_avg"), F.col("away_odds_avg")
    favourite = (F.when(h.isNotNull() & (d.isNull() | (h <= d)) & (a.isNull() | (h <= a)), "home_odds_avg")
                 .when(d.isNotNull() & (a.isNull() | (d <= a)), "draw_odds_avg")
                 .when(a.isNotNull(), "away_odds_avg"))
    return out.withColumns({"odds_home_advantage": h - a, "odds_favorite": favourite})


def odds_features(df: DataFrame) -> DataFrame:
    """Derived odds features; null where the match has no odds: favourite confidence (lowest price),
    each side's strength 1/price, competitiveness |home - away| and the strength total."""
    h, d, a = F.col("home_odds"), F.col("draw_odds"), F.col("away_odds")
    has = h.isNotNull() & a.isNotNull()
    return df.withColumns({
        "favorite_confidence": F.when(has, F.least(h, a, d)),
        "home_strength": F.when(has, 1 / h),
        "away_strength": F.when(has, 1 / a),
        "odds_competitiveness": F.when(has, F.abs(h - a)),
        "total_strength": F.when(has, 1 / h + 1 / a),
    })
