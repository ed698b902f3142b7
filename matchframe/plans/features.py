"""Feature tables: model inputs for outcome and goal models, composed from the history operators.

Each table is one select over a wide frame holding both sides' history
measures (form, momentum, multi-horizon goals, venue form, rest, running
points, head-to-head) for every match, plus, where a table needs them, league
standings, team strength, Elo and bookmaker odds.  Season-file tables take
their history per league (a team key is league code plus name); fixture-feed
tables use the feed's team ids and kick-off instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.football import outcome_letter
from matchframe.operators.head_to_head import head_to_head_features
from matchframe.operators.history import team_history, to_match_rows, venue_history
from matchframe.operators.indexing import shared
from matchframe.operators.odds import consensus_prices
from matchframe.operators.standings import table_context, team_strength
from matchframe.sources import season_files as sf
from matchframe.sources.fixture_feed import played_matches
from matchframe.sources.tables import read_table

HISTORY_COLS = ("n_all", "n3", "n5", "n10", "gf3", "ga3", "gf5", "ga5", "pts5", "win5", "draw5", "loss5",
                "avg_scored", "avg_conceded", "form_points", "win_rate", "ppg", "scored_l3", "conceded_l3",
                "scored_l5", "conceded_l5", "scored_l10", "conceded_l10", "total_l5", "total_l10", "clean3",
                "win_streak", "scored_in5", "conceded_in5", "high_scoring_rate", "weighted_form", "rest_days",
                "rest_days_raw", "points_so_far", "gf10", "ga10")
VENUE_COLS = ("pool_goals_scored_avg", "pool_goals_conceded_avg", "pool_win_rate", "pool_form_points",
              "venue_avg_scored", "venue_avg_conceded", "venue_points_last_5", "v_n5", "v_gf5", "v_ga5")


def wide_history(matches: DataFrame) -> DataFrame:
    """Both sides' history measures and the head-to-head record, one row per match."""
    th = to_match_rows(team_history(matches).select("match_id", "is_home", *HISTORY_COLS), HISTORY_COLS)
    vh = to_match_rows(venue_history(matches).select("match_id", "is_home", *VENUE_COLS), VENUE_COLS)
    h2h = head_to_head_features(matches)
    return matches.join(th, "match_id").join(vh, "match_id").join(h2h, "match_id")


def season_history_input(rows: DataFrame) -> DataFrame:
    """Season-file matches shaped for the history operators: history kept per league."""
    m = sf.season_matches(rows)
    key = F.xxhash64("league_code", "match_date", "home_team", "away_team")
    return m.select(
        key.alias("match_id"), F.col("league_code").alias("league_id"), "league_code", "season",
        F.col("match_date").cast("timestamp").alias("kickoff"), "match_date", "home_team", "away_team",
        F.concat_ws("|", "league_code", "home_team").alias("home_team_id"),
        F.concat_ws("|", "league_code", "away_team").alias("away_team_id"),
        "home_goals", "away_goals", "result", *sf.STAT_COLUMNS)


def _season_odds(rows: DataFrame) -> DataFrame:
    kept = sf.kept_rows(rows)
    odds = consensus_prices(kept)
    return odds.select("match_date", "home_team", "away_team", F.col("home_odds_avg").alias("home_odds"),
                       F.col("draw_odds_avg").alias("draw_odds"), F.col("away_odds_avg").alias("away_odds"),
                       "home_prob_norm", "draw_prob_norm", "away_prob_norm")


def _mean(a, b):
    return (F.col(a) + F.col(b)) / 2


def shot_ratios():
    """Same-match statistics ratios (known only after the match): shot accuracy and discipline."""
    out = {}
    for s in ("home", "away"):
        out[f"{s}_shot_accuracy"] = F.col(f"{s}_shots_on_target") / (F.col(f"{s}_shots") + 1)
        out[f"{s}_discipline"] = F.col(f"{s}_yellow_cards") + 3 * F.col(f"{s}_red_cards")
    return out


def features_basic(spark: SparkSession, root: str) -> DataFrame:
    """Per-league file of 13 features: venue-balanced form, home advantage, shot and discipline ratios.

    Kept where the home side has form points."""
    w = wide_history(shared(season_history_input(read_table(spark, root, "season_rows"))))
    form = [f"{s}_{c}" for s in ("home", "away") for c in ("goals_scored_avg", "goals_conceded_avg", "win_rate",
                                                          "form_points")]
    w = w.withColumns({f"{s}_{c}": F.col(f"{s}_pool_{c}") for s in ("home", "away")
                       for c in ("goals_scored_avg", "goals_conceded_avg", "win_rate", "form_points")})
    w = w.withColumns(shot_ratios()).withColumn("home_advantage", F.lit(1))
    return w.filter(F.col("home_form_points") > 0).select(
        "league_code", "match_date", "home_team", "away_team", *form, "home_advantage", "home_shot_accuracy",
        "away_shot_accuracy", "home_discipline", "away_discipline", "result")


def features_advanced(spark: SparkSession, root: str) -> DataFrame:
    """Per-league 52-feature file: match statistics and ratios, form, momentum and streaks,
    head-to-head, rest, running points and home-minus-away differences; gated on recent goals."""
    w = wide_history(shared(season_history_input(read_table(spark, root, "season_rows")))).withColumns(shot_ratios())
    side = lambda c: [f"home_{c}", f"away_{c}"]
    d = {
        "form_diff": F.col("home_form_points") - F.col("away_form_points"),
        "scoring_diff": F.col("home_avg_scored") - F.col("away_avg_scored"),
        "recent_goals_diff": F.col("home_gf3") - F.col("away_gf3"),
        "h2h_wins_diff": F.col("h2h_home_wins") - F.col("h2h_away_wins"),
        "rest_diff": F.col("home_rest_days") - F.col("away_rest_days"),
        "points_diff": F.col("home_points_so_far") - F.col("away_points_so_far"),
        "defense_diff": F.col("away_avg_conceded") - F.col("home_avg_conceded"),
        "home_attack_power": F.col("home_avg_scored") * F.col("home_shot_accuracy"),
        "away_attack_power": F.col("away_avg_scored") * F.col("away_shot_accuracy"),
        "home_solidity": 1 / (F.col("home_avg_conceded") + 1),
        "away_solidity": 1 / (F.col("away_avg_conceded") + 1),
    }
    w = w.withColumns(d).withColumns({
        "home_recent_goals": F.col("home_gf3"), "away_recent_goals": F.col("away_gf3"),
        "home_recent_conceded": F.col("home_ga3"), "away_recent_conceded": F.col("away_ga3"),
        "home_clean_sheets": F.col("home_clean3"), "away_clean_sheets": F.col("away_clean3")})
    cols = [*sf.STAT_COLUMNS, "home_shot_accuracy", "away_shot_accuracy", "home_discipline", "away_discipline",
            *side("avg_scored"), *side("avg_conceded"), *side("form_points"), *side("win_rate"),
            *side("recent_goals"), *side("recent_conceded"), *side("clean_sheets"), *side("win_streak"),
            "h2h_matches", "h2h_home_wins", "h2h_draws", "h2h_away_wins", "h2h_home_win_share",
            *side("rest_days"), *side("points_so_far"), *d]
    return w.filter(F.col("home_recent_goals") > 0).select(
        "league_code", "match_date", "home_team", "away_team", *cols, "result")


def _feed_wide(spark, root):
    return wide_history(shared(played_matches(read_table(spark, root, "fixture_feed"))))


def features_form(spark: SparkSession, root: str) -> DataFrame:
    """The 32-feature pre-match form table: last-five totals, venue points, head-to-head, differences."""
    w = _feed_wide(spark, root)
    per = {"played": "n5", "points": "pts5", "wins": "win5", "draws": "draw5", "losses": "loss5",
           "goals_scored": "gf5", "goals_conceded": "ga5", "avg_scored": "avg_scored",
           "avg_conceded": "avg_conceded", "ppg": "ppg"}
    sel = [F.col(f"{s}_{src}").alias(f"{s}_{dst}") for s in ("home", "away") for dst, src in per.items()]
    return w.select(
        "match_id", *sel,
        F.col("home_venue_points_last_5").alias("home_home_points_last_5"),
        F.col("away_venue_points_last_5").alias("away_away_points_last_5"),
        "h2h_matches", "h2h_home_wins", "h2h_draws", "h2h_away_wins", "h2h_home_goals_avg", "h2h_away_goals_avg",
        (F.col("home_pts5") - F.col("away_pts5")).alias("points_diff"),
        (F.col("home_ppg") - F.col("away_ppg")).alias("ppg_diff"),
        (F.col("home_avg_scored") - F.col("away_avg_scored")).alias("scored_diff"),
        (F.col("away_avg_conceded") - F.col("home_avg_conceded")).alias("conceded_diff"),
        outcome_letter("home_goals", "away_goals").alias("outcome"))


GOAL_SIDE = ("scored_l3", "conceded_l3", "scored_l5", "conceded_l5", "scored_l10", "conceded_l10", "total_l5",
             "total_l10", "scored_in5", "conceded_in5", "high_scoring_rate", "venue_avg_scored", "venue_avg_conceded")


def goal_features(w: DataFrame) -> DataFrame:
    """Per-side goal measures plus pooled matchup goals (sums and counts pooled, then divided).

    Venue means need one earlier match at the venue; ``scoring_trend`` is the share of both sides' last five
    matches, ten in all, in which the side scored."""
    pooled_n = F.col("home_n10") + F.col("away_n10")
    return w.withColumns({
        **{f"{s}_venue_avg_{name}": F.when(F.col(f"{s}_v_n5") > 0, F.col(f"{s}_v_{goals}5") / F.col(f"{s}_v_n5")).otherwise(0.0)
           for s in ("home", "away") for name, goals in (("scored", "gf"), ("conceded", "ga"))},
        "pooled_scored_l10": F.when(pooled_n > 0, (F.col("home_gf10") + F.col("away_gf10")) / pooled_n).otherwise(0.0),
        "pooled_conceded_l10": F.when(pooled_n > 0, (F.col("home_ga10") + F.col("away_ga10")) / pooled_n).otherwise(0.0),
        "home_expected": F.col("home_scored_l5") + F.col("away_conceded_l5"),
        "away_expected": F.col("away_scored_l5") + F.col("home_conceded_l5"),
        "expected_total": (F.col("home_scored_l5") + F.col("away_scored_l5") + F.col("home_conceded_l5")
                           + F.col("away_conceded_l5")) / 2,
        "scoring_trend": (F.col("home_scored_in5") + F.col("away_scored_in5")) / 10,
    })


def features_goals(spark: SparkSession, root: str, min_history: int = 3) -> DataFrame:
    """The 32-feature goal table for matches where both sides have three earlier games."""
    w = goal_features(_feed_wide(spark, root))
    cols = [f"{s}_{c}" for s in ("home", "away") for c in GOAL_SIDE]
    extra = ("pooled_scored_l10", "pooled_conceded_l10", "home_expected", "away_expected", "expected_total",
             "scoring_trend")
    tot = F.col("home_goals") + F.col("away_goals")
    return w.filter((F.col("home_n_all") >= min_history) & (F.col("away_n_all") >= min_history)).select(
        "match_id", "match_date", "league_id", "home_team_id", "away_team_id", *cols, *extra,
        tot.alias("total_goals"), (tot > 2.5).cast("int").alias("over_2_5"))


def odds_block(df: DataFrame) -> DataFrame:
    """Prices, margin-free probabilities and combined attacking odds (the sum of both sides' 1/price), all 0 where
    the match has no odds, and an availability flag."""
    has = F.col("home_odds").isNotNull() & F.col("away_odds").isNotNull()
    out = {"odds_available": has.cast("int")}
    for c in ("home_odds", "draw_odds", "away_odds", "home_prob_norm", "draw_prob_norm", "away_prob_norm"):
        out[c] = F.when(has, F.coalesce(F.col(c), F.lit(0.0))).otherwise(0.0)
    out["odds_diff"] = F.when(has, F.col("home_odds") - F.col("away_odds")).otherwise(0.0)
    out["combined_attacking"] = F.when(has, 1 / F.col("home_odds") + 1 / F.col("away_odds")).otherwise(0.0)
    return df.withColumns(out)


def _season_wide_with_odds(spark, root):
    rows = read_table(spark, root, "season_rows")
    w = wide_history(shared(season_history_input(rows)))
    return w.join(_season_odds(rows), ["match_date", "home_team", "away_team"], "left")


def features_odds(spark: SparkSession, root: str, min_history: int = 3) -> DataFrame:
    """Seventeen features: recent goal means, consensus prices and probabilities, expected goals,
    combined attacking odds and market competitiveness; both sides with three earlier games."""
    w = odds_block(_season_wide_with_odds(spark, root))
    means = [f"{s}_{c}" for s in ("home", "away") for c in ("scored_l5", "conceded_l5", "scored_l10", "conceded_l10")]
    return w.filter((F.col("home_n_all") >= min_history) & (F.col("away_n_all") >= min_history)).select(
        "league_code", "match_date", "home_team", "away_team", *means, "home_odds", "draw_odds", "away_odds",
        "home_prob_norm", "draw_prob_norm", "away_prob_norm",
        (F.col("home_scored_l5") + F.col("away_scored_l5")).alias("expected_goals"),
        "combined_attacking",
        F.when(F.col("odds_available") == 1, F.abs(F.col("home_odds") - F.col("away_odds"))).alias("odds_competitiveness"),
        "result")


def features_production(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-seven production features: multi-horizon goals, venue means, a zero-filled odds block,
    expected goals and attack-over-defence ratios; both sides with three earlier games (the
    shortest horizon)."""
    w = odds_block(_season_wide_with_odds(spark, root))
    horizons = [f"{s}_{c}" for s in ("home", "away") for c in ("scored_l3", "conceded_l3", "scored_l5",
                                                              "conceded_l5", "scored_l10", "conceded_l10")]
    venue = ["home_venue_avg_scored", "home_venue_avg_conceded", "away_venue_avg_scored", "away_venue_avg_conceded"]
    return w.filter((F.col("home_n_all") >= 3) & (F.col("away_n_all") >= 3)).select(
        "league_code", "match_date", "home_team", "away_team", *horizons, *venue, "home_odds", "draw_odds",
        "away_odds", "home_prob_norm", "draw_prob_norm", "away_prob_norm", "combined_attacking", "odds_diff",
        (F.col("home_scored_l5") + F.col("away_scored_l5")).alias("expected_goals"),
        (F.col("home_scored_l5") / F.greatest(F.col("away_conceded_l5"), F.lit(0.5))).alias("home_attack_vs_away_defense"),
        (F.col("away_scored_l5") / F.greatest(F.col("home_conceded_l5"), F.lit(0.5))).alias("away_attack_vs_home_defense"),
        "home_goals", "away_goals")


def features_rich(spark: SparkSession, root: str, min_history: int = 5) -> DataFrame:
    """Forty-four odds-independent features: table context, team strength, goal means, weighted form,
    venue means, rest and head-to-head share; both sides with five earlier games.  The fixture feed has no
    prices, so the optional odds columns say that none are available."""
    played = shared(played_matches(read_table(spark, root, "fixture_feed")))
    tc = table_context(played).withColumnsRenamed({"home_ppg": "home_table_ppg", "away_ppg": "away_table_ppg"})
    w = wide_history(played).join(tc, "match_id", "left").join(team_strength(played), "match_id", "left")
    w = odds_block(w.withColumns({c: F.lit(None).cast("double") for c in (
        "home_odds", "draw_odds", "away_odds", "home_prob_norm", "draw_prob_norm", "away_prob_norm")}))
    table_cols = ("home_position", "away_position", "home_points", "away_points", "home_table_ppg", "away_table_ppg",
                  "home_gd",
                  "away_gd", "position_diff", "gd_diff", "home_top_6", "away_top_6", "home_bottom_6", "away_bottom_6",
                  "quality_gap")
    strength = ("home_attack_strength", "home_defense_strength", "away_attack_strength", "away_defense_strength",
                "expected_goals", "home_attack_vs_away_defense")
    means = [f"{s}_{c}" for s in ("home", "away") for c in ("scored_l5", "conceded_l5", "scored_l10", "conceded_l10")]
    venue = ["home_venue_avg_scored", "home_venue_avg_conceded", "away_venue_avg_scored", "away_venue_avg_conceded"]
    return w.filter((F.col("home_n_all") >= min_history) & (F.col("away_n_all") >= min_history)).select(
        "match_id", *table_cols, *strength, *means, "home_weighted_form", "away_weighted_form",
        (F.col("home_weighted_form") - F.col("away_weighted_form")).alias("weighted_form_diff"), *venue,
        "home_rest_days_raw", "away_rest_days_raw",
        (F.col("home_rest_days_raw") - F.col("away_rest_days_raw")).alias("rest_diff"),
        "h2h_matches", "h2h_home_win_share", "odds_available", "home_odds",
        F.col("combined_attacking").alias("combined_attacking_odds"),
        outcome_letter("home_goals", "away_goals").alias("outcome"))


def features_compact(spark: SparkSession, root: str, skip_first: int = 50, min_history: int = 5) -> DataFrame:
    """Ten compact features per match, skipping each league's first fifty matches.

    The cut-off is each league's fiftieth match, found with a per-league top-k
    (limited before the shuffle), so no task holds a whole league.
    """
    w = odds_block(_season_wide_with_odds(spark, root))
    order = Window.partitionBy("league_code").orderBy("match_date", "home_team", "away_team")
    first = (w.select("league_code", "match_date", "home_team", "away_team")
             .withColumn("rn", F.row_number().over(order)).filter(F.col("rn") <= skip_first))
    cutoff = first.groupBy("league_code").agg(
        F.max(F.struct("match_date", "home_team", "away_team")).alias("cut"), F.count(F.lit(1)).alias("n"))
    key = F.struct("match_date", "home_team", "away_team")
    j = w.join(F.broadcast(cutoff), "league_code").filter((F.col("n") >= skip_first) & (key > F.col("cut")))
    means = [f"{s}_{c}" for s in ("home", "away") for c in ("scored_l5", "conceded_l5", "scored_l10", "conceded_l10")]
    expected = F.col("home_scored_l5") + F.col("away_scored_l5")
    return j.filter((F.col("home_n_all") >= min_history) & (F.col("away_n_all") >= min_history)).select(
        "league_code", "match_date", "home_team", "away_team", *means, expected.alias("expected_goals"),
        F.col("combined_attacking").alias("combined_attacking_odds"), "home_goals", "away_goals")


def _features_form_sql() -> str:
    from matchframe.plans.feed_sql import with_fixture_ctes
    from matchframe.plans.form import FORM_TOTALS_SQL, HEAD_TO_HEAD_SQL, VENUE_FORM_SQL
    per = ("played", "points", "wins", "draws", "losses", "goals_scored", "goals_conceded", "avg_scored",
           "avg_conceded", "ppg")
    cols = ", ".join(f"f.{s}_{c}" for s in ("home", "away") for c in per)
    played = with_fixture_ctes("SELECT match_id, outcome FROM played")
    return f"""
SELECT f.match_id, {cols}, v.home_home_points_last_5, v.away_away_points_last_5,
  h.h2h_matches, h.h2h_home_wins, h.h2h_draws, h.h2h_away_wins, h.h2h_home_goals_avg, h.h2h_away_goals_avg,
  f.home_points - f.away_points AS points_diff, f.home_ppg - f.away_ppg AS ppg_diff,
  f.home_avg_scored - f.away_avg_scored AS scored_diff, f.away_avg_conceded - f.home_avg_conceded AS conceded_diff,
  p.outcome
FROM ({FORM_TOTALS_SQL}) f JOIN ({VENUE_FORM_SQL}) v ON v.match_id = f.match_id
JOIN ({HEAD_TO_HEAD_SQL}) h ON h.match_id = f.match_id JOIN ({played}) p ON p.match_id = f.match_id"""


# The pre-match form table, stated in DuckDB SQL from the form, venue and head-to-head queries.
FEATURES_FORM_SQL = _features_form_sql()


def _features_goals_sql() -> str:
    from matchframe.plans.feed_sql import with_fixture_ctes
    from matchframe.plans.form import HISTORY_CTE
    side_cols = ("scored_l3", "conceded_l3", "scored_l5", "conceded_l5", "scored_l10", "conceded_l10", "total_l5",
                 "total_l10", "scored_in5", "conceded_in5", "high_scoring_rate", "venue_avg_scored",
                 "venue_avg_conceded")
    sel = ", ".join(f"{s[0]}.{c} AS {s}_{c}" for s in ("home", "away") for c in side_cols)
    return with_fixture_ctes(HISTORY_CTE + f""",
vh AS (SELECT *, row_number() OVER (PARTITION BY match_id, is_home ORDER BY k) AS vk FROM hist WHERE prev_home = is_home),
ven AS (
  SELECT t.match_id, t.is_home, count(v.vk) AS vn, avg(v.gf) AS vsc, avg(v.ga) AS vco
  FROM team_pts t LEFT JOIN vh v ON v.match_id = t.match_id AND v.is_home = t.is_home AND v.vk <= 5
  GROUP BY t.match_id, t.is_home
),
side AS (
  SELECT t.match_id, t.is_home, count(h.k) AS n_all,
    coalesce(avg(h.gf) FILTER (WHERE h.k <= 3), 0) AS scored_l3, coalesce(avg(h.ga) FILTER (WHERE h.k <= 3), 0) AS conceded_l3,
    coalesce(avg(h.gf) FILTER (WHERE h.k <= 5), 0) AS scored_l5, coalesce(avg(h.ga) FILTER (WHERE h.k <= 5), 0) AS conceded_l5,
    coalesce(avg(h.gf) FILTER (WHERE h.k <= 10), 0) AS scored_l10, coalesce(avg(h.ga) FILTER (WHERE h.k <= 10), 0) AS conceded_l10,
    coalesce(avg(h.gf + h.ga) FILTER (WHERE h.k <= 5), 0) AS total_l5, coalesce(avg(h.gf + h.ga) FILTER (WHERE h.k <= 10), 0) AS total_l10,
    CAST(count(*) FILTER (WHERE h.k <= 5 AND h.gf > 0) AS INTEGER) AS scored_in5,
    CAST(count(*) FILTER (WHERE h.k <= 5 AND h.ga > 0) AS INTEGER) AS conceded_in5,
    coalesce(avg(CASE WHEN h.gf + h.ga >= 3 THEN 1.0 ELSE 0.0 END) FILTER (WHERE h.k <= 10), 0) AS high_scoring_rate,
    count(*) FILTER (WHERE h.k <= 10) AS n10, coalesce(sum(h.gf) FILTER (WHERE h.k <= 10), 0) AS gf10,
    coalesce(sum(h.ga) FILTER (WHERE h.k <= 10), 0) AS ga10
  FROM team_pts t LEFT JOIN hist h ON h.match_id = t.match_id AND h.is_home = t.is_home
  GROUP BY t.match_id, t.is_home
),
s2 AS (
  SELECT s.*, CASE WHEN v.vn >= 1 THEN v.vsc ELSE 0 END AS venue_avg_scored,
         CASE WHEN v.vn >= 1 THEN v.vco ELSE 0 END AS venue_avg_conceded
  FROM side s JOIN ven v ON v.match_id = s.match_id AND v.is_home = s.is_home
)
SELECT p.match_id, p.match_date, p.league_id, p.home_team_id, p.away_team_id, {sel},
  CASE WHEN h.n10 + a.n10 > 0 THEN (h.gf10 + a.gf10) / (h.n10 + a.n10) ELSE 0 END AS pooled_scored_l10,
  CASE WHEN h.n10 + a.n10 > 0 THEN (h.ga10 + a.ga10) / (h.n10 + a.n10) ELSE 0 END AS pooled_conceded_l10,
  h.scored_l5 + a.conceded_l5 AS home_expected, a.scored_l5 + h.conceded_l5 AS away_expected,
  (h.scored_l5 + a.scored_l5 + h.conceded_l5 + a.conceded_l5) / 2 AS expected_total,
  (h.scored_in5 + a.scored_in5) / 10 AS scoring_trend,
  p.home_goals + p.away_goals AS total_goals, CASE WHEN p.home_goals + p.away_goals > 2.5 THEN 1 ELSE 0 END AS over_2_5
FROM played p JOIN s2 h ON h.match_id = p.match_id AND h.is_home JOIN s2 a ON a.match_id = p.match_id AND NOT a.is_home
WHERE h.n_all >= 3 AND a.n_all >= 3""")


# The goal feature table, stated in DuckDB SQL over the brute-force history of each side.
FEATURES_GOALS_SQL = _features_goals_sql()
