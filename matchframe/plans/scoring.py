"""Scoring unplayed fixtures with trained models, using the training feature definitions.

A fixture's features are what its match row would hold in the pre-match
frame: each side's state after its latest played match with an earlier
kick-off.  Post-match states are inclusive window frames over played rows;
fixture rows are unioned into the same team partitions and take
``last(state, ignorenulls)`` over strictly earlier rows - an as-of join that
needs no extra shuffle and never lets one fixture see another.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.football import points
from matchframe.operators import ml
from matchframe.operators.elo import elo_ratings
from matchframe.operators.group_logistic import group_probabilities
from matchframe.operators.indexing import shared
from matchframe.operators.ledger import scoreline_columns
from matchframe.plans import models
from matchframe.plans.model_runs import runs_for
from matchframe.plans.prematch import FEATURES
from matchframe.sources.fixture_feed import feed_as_of, played_matches, unplayed_fixtures
from matchframe.sources.tables import read_table

def _side_rows(matches: DataFrame, played: bool) -> DataFrame:
    sides = F.array(
        F.struct(F.lit(True).alias("is_home"), F.col("home_team_id").alias("team_id"),
                 F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga"),
                 F.col("home_elo_after").alias("elo_after")),
        F.struct(F.lit(False).alias("is_home"), F.col("away_team_id").alias("team_id"),
                 F.col("away_goals").alias("gf"), F.col("home_goals").alias("ga"),
                 F.col("away_elo_after").alias("elo_after")))
    return matches.select("match_id", "league_id", "kickoff", "match_date", F.inline(sides)).withColumn(
        "played", F.lit(played))

def fixture_features(feed: DataFrame) -> DataFrame:
    """Pre-match features (training order and definitions) of every unplayed fixture whose two
    teams have played; one row per fixture."""
    played = shared(played_matches(feed))
    rated = elo_ratings(played).select("match_id", "home_elo_after", "away_elo_after")
    p = played.join(rated, "match_id")
    fx = unplayed_fixtures(feed).select("match_id", "kickoff", "match_date", "fixture_date", "league_id",
                                        "home_team_id", "away_team_id")
    fx_rows = _side_rows(fx.withColumns({"home_goals": F.lit(None).cast("int"), "away_goals": F.lit(None).cast("int"),
                                         "home_elo_after": F.lit(None).cast("double"),
                                         "away_elo_after": F.lit(None).cast("double")}), False)
    rows = _side_rows(p, True).withColumns({"pts": points("gf", "ga"), "win": (F.col("gf") > F.col("ga")).cast("int")})
    incl = Window.partitionBy("team_id").orderBy("kickoff", "match_id").rowsBetween(-4, 0)
    upto = Window.partitionBy("team_id").orderBy("kickoff", "match_id").rowsBetween(Window.unboundedPreceding, 0)
    # Elo is kept per league pool: its as-of state is taken within (team, league)
    elo_prior = F.last(F.col("elo_after"), ignorenulls=True).over(
        Window.partitionBy("team_id", "league_id").orderBy("kickoff", "match_id").rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.select("match_id", "league_id", "kickoff", "match_date", "is_home", "team_id", "played", "elo_after",
                       F.struct(F.count(F.lit(1)).over(incl).alias("s_n5"), F.sum("gf").over(incl).alias("s_gf5"),
                                F.sum("ga").over(incl).alias("s_ga5"), F.sum("pts").over(incl).alias("s_pts5"),
                                F.sum("win").over(incl).alias("s_win5"), F.col("match_date").alias("s_date"),
                                F.sum("pts").over(upto).alias("s_points")).alias("state"))
    both = rows.unionByName(fx_rows.select("match_id", "league_id", "kickoff", "match_date", "is_home", "team_id",
                                           "played", "elo_after",
                                           F.lit(None).cast(rows.schema["state"].dataType).alias("state")))
    both = both.withColumn("s_elo", F.coalesce(elo_prior, F.lit(1500.0)))
    before = Window.partitionBy("team_id").orderBy("kickoff", "match_id").rowsBetween(Window.unboundedPreceding, -1)
    peer = Window.partitionBy("team_id", "kickoff").orderBy("match_id")
    asof = both.withColumn("prior", F.last("state", ignorenulls=True).over(before))
    asof = asof.withColumn("prior", F.first("prior").over(peer)).filter(~F.col("played"))
    s = asof.select("match_id", "is_home", "match_date", "prior.*", "s_elo")
    n = F.col("s_n5")
    side = s.select(
        "match_id", "is_home", (F.col("s_n5").isNotNull()).alias("known"),
        (F.col("s_gf5") / n).alias("avg_scored"), (F.col("s_ga5") / n).alias("avg_conceded"),
        (F.col("s_pts5") / n).alias("form_points"), (F.col("s_win5") / n).alias("win_rate"),
        F.least(F.datediff("match_date", "s_date"), F.lit(30)).alias("rest_days"),
        F.datediff("match_date", "s_date").alias("rest_days_raw"), F.col("s_points").alias("points_so_far"),
        F.col("s_elo").alias("elo"))
    cols = ["known", "avg_scored", "avg_conceded", "form_points", "win_rate", "rest_days", "rest_days_raw",
            "points_so_far", "elo"]
    wide = side.groupBy("match_id").agg(
        *[F.max(F.when(F.col("is_home"), F.col(c))).alias(f"home_{c}") for c in cols],
        *[F.max(F.when(~F.col("is_home"), F.col(c))).alias(f"away_{c}") for c in cols])
    wide = wide.filter(F.col("home_known") & F.col("away_known"))
    h2h = _fixture_h2h(played, fx)
    e = 1 / (1 + F.pow(F.lit(10.0), (F.col("away_elo") - F.col("home_elo") - 100) / 400))
    out = fx.join(wide, "match_id").join(h2h, "match_id", "left").withColumns({
        "h2h_home_win_share": F.coalesce("h2h_home_win_share", F.lit(0.5)),
        "rest_diff": F.col("home_rest_days") - F.col("away_rest_days"),
        "points_diff": F.col("home_points_so_far") - F.col("away_points_so_far"),
        "home_elo_before": F.col("home_elo"), "away_elo_before": F.col("away_elo"),
        "elo_diff": F.col("home_elo") - F.col("away_elo"), "home_win_prob": e})
    return out.select("match_id", "fixture_date", "league_id", "home_team_id", "away_team_id",
                      *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])

def _fixture_h2h(played: DataFrame, fx: DataFrame, n: int = 5) -> DataFrame:
    """Head-to-head of each fixture's pair over its n latest earlier meetings."""
    lo, hi = F.least("home_team_id", "away_team_id"), F.greatest("home_team_id", "away_team_id")
    past = played.select("kickoff", "match_id", "home_team_id", "home_goals", "away_goals", lo.alias("lo"), hi.alias("hi"))
    f = fx.select(F.col("match_id").alias("fixture_id"), F.col("kickoff").alias("fk"), F.col("home_team_id").alias("today_home"),
                  lo.alias("lo"), hi.alias("hi"))
    j = f.join(past, ["lo", "hi"]).filter(F.col("kickoff") < F.col("fk"))
    w = Window.partitionBy("fixture_id").orderBy(F.desc("kickoff"), F.desc("match_id"))
    j = j.withColumn("k", F.row_number().over(w)).filter(F.col("k") <= n)
    tg = F.when(F.col("home_team_id") == F.col("today_home"), F.col("home_goals")).otherwise(F.col("away_goals"))
    og = F.when(F.col("home_team_id") == F.col("today_home"), F.col("away_goals")).otherwise(F.col("home_goals"))
    agg = j.groupBy("fixture_id").agg(
        F.count(F.lit(1)).alias("h2h_matches"), F.sum((tg > og).cast("int")).alias("h2h_home_wins"),
        F.sum((tg == og).cast("int")).alias("h2h_draws"), F.sum((tg < og).cast("int")).alias("h2h_away_wins"),
        F.avg(tg).alias("h2h_home_goals_avg"), F.avg(og).alias("h2h_away_goals_avg"))
    return agg.select(F.col("fixture_id").alias("match_id"), "h2h_matches", "h2h_home_wins", "h2h_draws",
                      "h2h_away_wins", "h2h_home_goals_avg", "h2h_away_goals_avg",
                      (F.col("h2h_home_wins") / F.col("h2h_matches")).alias("h2h_home_win_share"))

def _fixtures(spark, root, as_of):
    return fixture_features(feed_as_of(read_table(spark, root, "fixture_feed"), as_of))


def saved_models(spark: SparkSession, root: str, first: str, train, as_of=None) -> dict:
    """Log rows by model name, as they stood at ``as_of``.  Scoring never fits: where no run of model ``first`` is in the log yet, the
    training job ``train`` runs once on what was known then, and later calls load what it saved."""
    runs = {r["model_name"]: r for r in runs_for(spark, root).as_of(as_of).collect()}
    if first not in runs:
        train(spark, root, as_of)
        runs = {r["model_name"]: r for r in runs_for(spark, root).as_of(as_of).collect()}
    return runs


def outcome_prediction(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Home, draw and away probabilities for unplayed fixtures from the saved outcome models: the fixture's league model when there is one,
    else the universal model."""
    return score_outcomes(spark, root, _fixtures(spark, root, as_of), as_of)


def score_outcomes(spark: SparkSession, root: str, fixtures: DataFrame, as_of=None) -> DataFrame:
    """``outcome_prediction`` of the given fixture features."""
    out = spark.createDataFrame([], "match_id long, model_used string, prob_home double, prob_draw double, prob_away double, predicted string, confidence double")
    fixtures = shared(fixtures)
    if fixtures.isEmpty():
        return out
    runs = saved_models(spark, root, "outcome_universal", models.save_league_models, as_of)
    own = {int(name.rsplit("_", 1)[1]): r for name, r in runs.items() if name.startswith("outcome_league_") and r["cutoff"] is not None
           and r["logged_at"] >= runs["outcome_universal"]["logged_at"]}  # league models of the same training job
    playing = {r[0] for r in fixtures.select("league_id").distinct().collect()}
    wanted = [lid for lid in own if lid in playing]
    plain = {lid: settings for lid in wanted if "weights" in (settings := json.loads(own[lid]["settings"]))}  # scored together, by a join
    wanted = [lid for lid in wanted if lid not in plain]
    loaded = ml.fit_all([lambda r=r: runs_for(spark, root).load(r) for r in [*(own[lid] for lid in wanted), runs["outcome_universal"]]])
    flags = models.league_flags([int(f.rsplit("_", 1)[1]) for f in loaded[-1].features if f.startswith("league_")])
    rest = fixtures.filter(~F.coalesce(F.col("league_id").isin([*wanted, *plain]), F.lit(False)))
    parts = [(t, fixtures.filter(F.col("league_id") == lid), "league") for lid, t in zip(wanted, loaded)]
    for t, rows, used in [*parts, (loaded[-1], rest.withColumns(flags), "universal")]:
        scored = models.outcome_probabilities(t.models, t.ready(rows))
        out = out.unionByName(scored.select("match_id", F.lit(used).alias("model_used"), *models.PROBABILITIES, "predicted",
                                            F.greatest(*models.PROBABILITIES).alias("confidence")))
    if plain:
        table = spark.createDataFrame([(lid, s["weights"], s["intercepts"]) for lid, s in plain.items()], models.GROUP_MODEL)
        scored = group_probabilities(fixtures, table, "league_id", FEATURES, models.PROBABILITIES)
        out = out.unionByName(scored.select("match_id", F.lit("league").alias("model_used"), *models.PROBABILITIES, models.likeliest(models.PROBABILITIES).alias("predicted"),
                                            F.greatest(*models.PROBABILITIES).alias("confidence")))
    return out


def market_prediction(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """For unplayed fixtures, each binary goal market's label, yes percentage and confidence, from the saved market classifiers."""
    fx = _fixtures(spark, root, as_of)
    out = spark.createDataFrame([], "match_id long, target string, label int, yes_pct double, confidence double")
    if fx.isEmpty():
        return out
    t = runs_for(spark, root).load(saved_models(spark, root, "goal_markets", models.save_markets, as_of)["goal_markets"])
    ready = t.ready(fx)
    for target in ("over_1_5", "over_2_5", "btts"):
        s = ml.probabilities(t.models[target].transform(ready))
        yes = F.col("p")[1]
        out = out.unionByName(s.select("match_id", F.lit(target).alias("target"), (yes >= 0.5).cast("int").alias("label"),
                                       (100 * yes).alias("yes_pct"), (100 * F.greatest(yes, 1 - yes)).alias("confidence")))
    return out


def predict_fixtures(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Unplayed fixtures scored by the saved goal ensemble (mean of its members), with scorelines."""
    fx = _fixtures(spark, root, as_of)
    if fx.isEmpty():
        return spark.createDataFrame([], "match_id long, home_team string, away_team string, match_date timestamp_ntz, home_goals_raw double, "
                                         "away_goals_raw double, home_goals int, away_goals int, outcome string, confidence double")
    t = runs_for(spark, root).load(saved_models(spark, root, "goal_ensemble", models.save_ensemble, as_of)["goal_ensemble"])
    s = t.ready(fx)
    for m in t.models.values():
        s = m.transform(s)
    teams = read_table(spark, root, "teams").select("team_id", "team_name")
    s = (s.withColumns({f"{side}_goals_raw": models.ensemble_mean(side, t.settings["members"]) for side in ("home", "away")})
         .join(teams.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team")), "home_team_id", "left")
         .join(teams.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team")), "away_team_id", "left"))
    s = scoreline_columns(s)
    return s.select("match_id", "home_team", "away_team", F.col("fixture_date").alias("match_date"), "home_goals_raw",
                    "away_goals_raw", "home_goals", "away_goals", "outcome", "confidence")


def explain_predictions(spark: SparkSession, root: str, as_of=None, top: int = 10) -> DataFrame:
    """For each scored fixture, the ten features with the largest importance x |value|; importances are those of the saved goal ensemble."""
    fx = _fixtures(spark, root, as_of)
    if fx.isEmpty():
        return spark.createDataFrame([], "match_id long, rank int, feature string, value double, importance double, impact double")
    weights = saved_models(spark, root, "goal_ensemble", models.save_ensemble, as_of)["goal_ensemble"]["importances"]
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), F.lit(w).alias("importance")) for f, w in weights.items()])
    long = fx.select("match_id", F.inline(pairs)).withColumn("impact", F.col("importance") * F.abs("value"))
    w = Window.partitionBy("match_id").orderBy(F.desc("impact"), F.asc("feature"))
    return (long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("match_id", F.col("rank").cast("int"), "feature", "value", "importance", "impact"))
