"""Prediction-ledger jobs: scorelines, settlement, benchmarks, evaluation reports and insights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.football import clip_round_goals, outcome_letter
from matchframe.operators import ledger as L
from matchframe.operators.elo import elo_ratings
from matchframe.operators.history import team_rows
from matchframe.operators.indexing import shared, with_ordered_index
from matchframe.plans.feed_sql import with_fixture_ctes
from matchframe.plans.ratings import ELO_FOLD_CTES
from matchframe.sources.fixture_feed import feed_as_of, played_matches, unplayed_fixtures
from matchframe.sources.tables import read_table


def _ledger(spark, root):
    return read_table(spark, root, "predictions")


def results_with_names(spark: SparkSession, root: str) -> DataFrame:
    """Played stored matches with both team names, for settling predictions."""
    m = played_matches(read_table(spark, root, "fixture_feed"))
    teams = read_table(spark, root, "teams").select("team_id", "team_name")
    return (m.join(teams.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_name")),
                   "home_team_id")
            .join(teams.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_name")),
                  "away_team_id")
            .select("match_id", "league_id", "match_date", "home_name", "away_name", "home_goals", "away_goals"))


def settled_ledger(spark: SparkSession, root: str) -> DataFrame:
    return L.settle(_ledger(spark, root), results_with_names(spark, root))


def scoreline_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger entry's raw goal outputs turned into a scoreline, outcome, winner and markets."""
    s = L.scoreline_columns(_ledger(spark, root))
    return s.select("prediction_id", "home_goals", "away_goals", "predicted_score", "outcome", "winner",
                    "total_goals", "over_2_5", "both_score", "confidence")


def settle_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Actual results filled into the ledger, each prediction marked right or wrong."""
    return settled_ledger(spark, root).select("prediction_id", "actual_home_goals", "actual_away_goals",
                                              "actual_score", "correct_outcome", "goal_error")


def unpredicted_results(spark: SparkSession, root: str) -> DataFrame:
    """Played results that no ledger row settles against (reported beside the settled ledger)."""
    settled = settled_ledger(spark, root).filter("is_settled").select(F.col("settled_match_id").alias("match_id"))
    return results_with_names(spark, root).join(settled, "match_id", "left_anti")


def write_settled_ledger(spark: SparkSession, root: str, path: str) -> None:
    """Rewrite the ledger with actuals filled; settling an already settled ledger changes nothing."""
    settled_ledger(spark, root).drop("is_settled").write.mode("overwrite").parquet(path)


PERIODS = (("all", None), ("last_30_days", 30), ("last_week", 7))


def prediction_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and goal error of settled predictions over all time, the last 30 and the last 7 days."""
    s = settled_ledger(spark, root)
    as_of = _ledger(spark, root).agg(F.max("prediction_date").alias("as_of"))
    s = s.filter("is_settled").crossJoin(F.broadcast(as_of))
    tags = F.array(*[F.when(F.lit(days is None) if days is None else
                            F.col("prediction_date") >= F.col("as_of") - F.expr(f"INTERVAL {days} DAYS"), F.lit(name))
                     for name, days in PERIODS])
    tagged = s.withColumn("period", F.explode(F.array_compact(tags)))

    def acc(letter):
        return F.avg(F.when(F.col("predicted") == letter, F.col("correct_outcome").cast("double")))

    agg = tagged.groupBy("period").agg(
        F.count(F.lit(1)).alias("total"), F.sum(F.col("correct_outcome").cast("long")).alias("correct"),
        F.avg("goal_error").alias("avg_goal_error"), acc("H").alias("home_win_accuracy"),
        acc("D").alias("draw_accuracy"), acc("A").alias("away_win_accuracy"))
    periods = spark.createDataFrame([(p,) for p, _ in PERIODS], "period string")
    out = periods.join(agg, "period", "left")
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    correct = F.coalesce("correct", F.lit(0)).cast("bigint")
    return out.select("period", total.alias("total"), correct.alias("correct"),
                      F.coalesce(F.try_divide(correct.cast("double"), total), F.lit(0.0)).alias("accuracy"),
                      "avg_goal_error", "home_win_accuracy", "draw_accuracy", "away_win_accuracy")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per outcome, with macro, weighted and accuracy rows."""
    return L.classification_report(settled_ledger(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual against predicted outcome counts for settled predictions (A, D, H)."""
    return L.confusion_matrix(settled_ledger(spark, root))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Raw predicted goals against actual goals: MAE, RMSE, R squared, error spread, near misses."""
    return L.regression_metrics(settled_ledger(spark, root))


def scoreline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rounded-scoreline error per model version: MAE per side and overall, pooled RMSE, outcome accuracy."""
    s = settled_ledger(spark, root).filter("is_settled")
    eh = (F.col("home_goals") - F.col("actual_home_goals")).cast("double")
    ea = (F.col("away_goals") - F.col("actual_away_goals")).cast("double")
    agg = s.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(eh)).alias("home_mae"), F.avg(F.abs(ea)).alias("away_mae"),
        F.avg(eh * eh + ea * ea).alias("sq"), F.avg(F.col("correct_outcome").cast("double")).alias("outcome_accuracy"))
    return agg.select("model_version", "n", "home_mae", "away_mae",
                      ((F.col("home_mae") + F.col("away_mae")) / 2).alias("overall_mae"),
                      F.sqrt(F.col("sq") / 2).alias("rmse"), "outcome_accuracy")


def accuracy_by_league(spark: SparkSession, root: str) -> DataFrame:
    """Outcome accuracy and settled count per league of the predicted match."""
    s = settled_ledger(spark, root).filter("is_settled")
    agg = s.groupBy(F.col("settled_league_id").alias("league_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("correct_outcome").cast("long")).alias("correct"))
    return agg.select("league_id", "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy"))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Model versions ranked by outcome accuracy on settled predictions; the best is marked."""
    s = settled_ledger(spark, root).filter("is_settled")
    agg = s.groupBy("model_version").agg(F.count(F.lit(1)).alias("n"),
                                         F.avg(F.col("correct_outcome").cast("double")).alias("accuracy"))
    w = Window.orderBy(F.desc("accuracy"), F.asc("model_version"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("best", F.col("rank") == 1)


def model_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per model version: predictions settled by match id, correct, accuracy % and mean confidence."""
    m = played_matches(read_table(spark, root, "fixture_feed"), ("home_goals", "away_goals")).select(
        "match_id", outcome_letter("home_goals", "away_goals").alias("actual"))
    p = _ledger(spark, root).join(m, "match_id")
    pred = outcome_letter(clip_round_goals("home_goals_raw"), clip_round_goals("away_goals_raw"))
    agg = p.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("total"), F.sum((pred == F.col("actual")).cast("long")).alias("correct"),
        F.avg("confidence").alias("avg_confidence"))
    return agg.select("model_version", "total", "correct", (100.0 * F.col("correct") / F.col("total")).alias("accuracy_pct"),
                      "avg_confidence")


def prediction_history(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n most recent ledger entries, newest first (a top-k report)."""
    order = [F.desc("prediction_date"), F.desc("prediction_id")]
    top = _ledger(spark, root).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "prediction_id",
                      "prediction_date", "model_version", "home_team", "away_team", "home_goals_raw", "away_goals_raw")


LEDGER_COLUMNS = ("prediction_id", "model_version", "home_team", "away_team", "prediction_date", "home_goals_raw",
                  "away_goals_raw")


def append_predictions(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """The ledger after appending ``batch`` under new ids above every existing one; earlier rows unchanged."""
    top = ledger.agg(F.coalesce(F.max("prediction_id"), F.lit(0)).alias("_top"))
    new = (batch.crossJoin(F.broadcast(top))
           .withColumn("prediction_id", F.col("_top") + 1 + F.monotonically_increasing_id()).drop("_top"))
    return ledger.select(*LEDGER_COLUMNS).unionByName(new.select(*LEDGER_COLUMNS))


def record_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Append the ledger's dashboard entries (no match id) to it as a new batch of predictions."""
    led = _ledger(spark, root)
    batch = led.filter(F.col("match_id").isNull()).drop("prediction_id")
    return append_predictions(led, batch)


def write_appended(batch_rows: DataFrame, ledger_path: str) -> None:
    """Append new ledger rows without rewriting earlier ones."""
    batch_rows.write.mode("append").parquet(ledger_path)


def matchup_insight(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Categorise every unplayed fixture by Elo gap and recent form (a one-word matchup insight).

    ``as_of`` replays the feed as known at that instant (see ``feed_as_of``).
    """
    feed = feed_as_of(read_table(spark, root, "fixture_feed"), as_of)
    played = shared(played_matches(feed))
    rated = elo_ratings(played)
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_elo_before").alias("elo")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_elo_before").alias("elo")))
    elo = (rated.select("match_id", "kickoff", F.inline(sides)).groupBy("team_id")
           .agg(F.max_by("elo", F.struct("kickoff", "match_id")).alias("elo")))
    rows = team_rows(played)
    w = Window.partitionBy("team_id").orderBy(F.desc("kickoff"), F.desc("match_id"))
    form = (rows.withColumn("rn", F.row_number().over(w)).filter("rn <= 5").groupBy("team_id")
            .agg(F.greatest(F.lit(0.0), F.avg("gf") - F.avg("ga")).alias("form")))
    state = elo.join(form, "team_id", "full")
    fx = unplayed_fixtures(feed).select("match_id", "home_team_id", "away_team_id")

    def side(prefix, id_col):
        return state.select(F.col("team_id").alias(id_col), F.col("elo").alias(f"{prefix}_elo"),
                            F.col("form").alias(f"{prefix}_form"))

    j = fx.join(side("home", "home_team_id"), "home_team_id", "left").join(side("away", "away_team_id"),
                                                                          "away_team_id", "left")
    he, ae = F.coalesce("home_elo", F.lit(1500.0)), F.coalesce("away_elo", F.lit(1500.0))
    hf, af = F.coalesce("home_form", F.lit(0.0)), F.coalesce("away_form", F.lit(0.0))
    insight = (F.when(ae > he + 50, F.when(af > hf, "away_likely").otherwise("close"))
               .when(he > ae + 50, F.when(hf > af, "home_likely").otherwise("competitive"))
               .when(F.abs(hf - af) > 0.5, F.when(hf > af, "home_edge").otherwise("away_edge"))
               .otherwise("tight"))
    return j.select("match_id", he.alias("home_elo"), ae.alias("away_elo"), hf.alias("home_form"),
                    af.alias("away_form"), insight.alias("insight"))


def probability_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per model version and outcome: how well its probability separates (ROC AUC) and fits (Brier score, log loss) what happened."""
    s = settled_ledger(spark, root).filter("is_settled and prob_home is not null and prob_draw is not null and prob_away is not null")
    return probability_scores(s.select("model_version", "actual_outcome", F.inline(F.array(
        *[F.struct(F.lit(o).alias("outcome"), F.col(c).cast("double").alias("p")) for o, c in (("H", "prob_home"), ("D", "prob_draw"), ("A", "prob_away"))]))))


def probability_scores(rows: DataFrame) -> DataFrame:
    """The figures of ``probability_quality`` for rows (model_version, actual_outcome, outcome, p).

    AUC comes from rank sums.  Rows are numbered in one distributed order, so a model version with most of all rows
    is no task of its own; equal probabilities share their mean number.
    """
    hit = F.col("actual_outcome") == F.col("outcome")
    rows = rows.select("model_version", "outcome", "p", hit.cast("int").alias("y"))
    ranked = with_ordered_index(rows, ["model_version", "outcome", "p"], name="place")
    q = F.greatest(F.when(F.col("y") == 1, F.col("p")).otherwise(1 - F.col("p")), F.lit(1e-15))
    values = ranked.groupBy("model_version", "outcome", "p").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("positives"), F.min("place").alias("first"),
        F.sum(F.pow(F.col("p") - F.col("y"), 2)).alias("square"), F.sum(-F.log(q)).alias("loss"))
    # twice the mean place of a value, times its positives: whole numbers until the last division
    twice = F.col("positives") * (2 * F.col("first") + F.col("n") - 1)
    total = values.groupBy("model_version", "outcome").agg(
        F.sum("n").alias("n"), F.sum("positives").alias("positives"), F.min("first").alias("start"),
        F.sum(twice.cast("decimal(38,0)")).alias("places"), F.sum("square").alias("square"), F.sum("loss").alias("loss"))
    good, bad = F.col("positives"), F.col("n") - F.col("positives")
    above = F.col("places").cast("double") / 2 - good * F.col("start") - good * (good - 1) / 2
    return total.select("model_version", "outcome", "n", "positives", F.when((good > 0) & (bad > 0), above / (good.cast("double") * bad)).alias("auc"),
                        (F.col("square") / F.col("n")).alias("brier"), (F.col("loss") / F.col("n")).alias("log_loss"))


# --- Reference SQL (DuckDB) ---------------------------------------------------------------

_SETTLED = """,
results AS (
  SELECT p.match_id, p.league_id, p.match_date, p.home_goals, p.away_goals,
    lower(regexp_replace(h.team_name, '^\\s+|\\s+$', '', 'g')) AS hk, lower(regexp_replace(a.team_name, '^\\s+|\\s+$', '', 'g')) AS ak
  FROM played p JOIN teams h ON h.team_id = p.home_team_id JOIN teams a ON a.team_id = p.away_team_id
),
res1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hk, ak, match_date ORDER BY match_id) AS rn FROM results) WHERE rn = 1),
pred AS (
  SELECT *, CAST(round_even(greatest(home_goals_raw, 0), 0) AS INTEGER) AS ph,
            CAST(round_even(greatest(away_goals_raw, 0), 0) AS INTEGER) AS pa
  FROM predictions
),
settled AS (
  SELECT pr.*, r.match_id AS sm, r.league_id AS sl, r.home_goals AS ah, r.away_goals AS aa,
    CASE WHEN pr.ph > pr.pa THEN 'H' WHEN pr.ph = pr.pa THEN 'D' ELSE 'A' END AS predicted,
    CASE WHEN r.home_goals > r.away_goals THEN 'H' WHEN r.home_goals = r.away_goals THEN 'D' ELSE 'A' END AS actual
  FROM pred pr LEFT JOIN res1 r
    ON r.hk = lower(regexp_replace(pr.home_team, '^\\s+|\\s+$', '', 'g'))
   AND r.ak = lower(regexp_replace(pr.away_team, '^\\s+|\\s+$', '', 'g'))
   AND r.match_date = CAST(pr.match_date AS DATE)
),
s AS (SELECT *, predicted = actual AS ok FROM settled WHERE sm IS NOT NULL)"""

SETTLE_PREDICTIONS_SQL = with_fixture_ctes(_SETTLED + """
SELECT prediction_id, ah AS actual_home_goals, aa AS actual_away_goals,
  CASE WHEN sm IS NOT NULL THEN CAST(ah AS VARCHAR) || '-' || CAST(aa AS VARCHAR) END AS actual_score,
  CASE WHEN sm IS NOT NULL THEN predicted = actual END AS correct_outcome,
  CASE WHEN sm IS NOT NULL THEN CAST(abs(ph - ah) + abs(pa - aa) AS INTEGER) END AS goal_error
FROM settled""")

SCORELINE_PREDICTION_SQL = """
WITH p AS (
  SELECT *, CAST(round_even(greatest(home_goals_raw, 0), 0) AS INTEGER) AS h,
            CAST(round_even(greatest(away_goals_raw, 0), 0) AS INTEGER) AS a FROM predictions
)
SELECT prediction_id, h AS home_goals, a AS away_goals, CAST(h AS VARCHAR) || '-' || CAST(a AS VARCHAR) AS predicted_score,
  CASE WHEN h > a THEN 'Home Win' WHEN h = a THEN 'Draw' ELSE 'Away Win' END AS outcome,
  CASE WHEN h > a THEN home_team WHEN h = a THEN 'Draw' ELSE away_team END AS winner,
  CAST(h + a AS INTEGER) AS total_goals, h + a > 2.5 AS over_2_5, h > 0 AND a > 0 AS both_score,
  least(0.5 + 0.15 * abs(h - a), 0.95) AS confidence
FROM p"""

PREDICTION_BENCHMARKS_SQL = with_fixture_ctes(_SETTLED + """,
as_of_t AS (SELECT max(prediction_date) AS t FROM predictions),
periods AS (SELECT * FROM (VALUES ('all', NULL), ('last_30_days', 30), ('last_week', 7)) v(period, days)),
tagged AS (
  SELECT pe.period, s.* FROM periods pe JOIN s ON pe.days IS NULL
    OR s.prediction_date >= (SELECT t FROM as_of_t) - to_days(pe.days)
)
SELECT pe.period, count(t.prediction_id) AS total, count(t.prediction_id) FILTER (WHERE t.ok) AS correct,
  CASE WHEN count(t.prediction_id) > 0 THEN count(t.prediction_id) FILTER (WHERE t.ok) / count(t.prediction_id) ELSE 0.0 END AS accuracy,
  avg(abs(t.ph - t.ah) + abs(t.pa - t.aa)) AS avg_goal_error,
  avg(CASE WHEN t.ok THEN 1.0 ELSE 0.0 END) FILTER (WHERE t.predicted = 'H') AS home_win_accuracy,
  avg(CASE WHEN t.ok THEN 1.0 ELSE 0.0 END) FILTER (WHERE t.predicted = 'D') AS draw_accuracy,
  avg(CASE WHEN t.ok THEN 1.0 ELSE 0.0 END) FILTER (WHERE t.predicted = 'A') AS away_win_accuracy
FROM periods pe LEFT JOIN tagged t ON t.period = pe.period GROUP BY pe.period""")

CONFUSION_MATRIX_SQL = with_fixture_ctes(_SETTLED + """
SELECT l.actual, count(s.prediction_id) FILTER (WHERE s.predicted = 'A') AS pred_a,
  count(s.prediction_id) FILTER (WHERE s.predicted = 'D') AS pred_d, count(s.prediction_id) FILTER (WHERE s.predicted = 'H') AS pred_h
FROM (VALUES ('A'), ('D'), ('H')) l(actual) LEFT JOIN s ON s.actual = l.actual GROUP BY l.actual""")

CLASSIFICATION_REPORT_SQL = with_fixture_ctes(_SETTLED + """,
per AS (
  SELECT l.label,
    count(*) FILTER (WHERE s.actual = l.label AND s.predicted = l.label) AS tp,
    count(*) FILTER (WHERE s.predicted = l.label) AS pp, count(*) FILTER (WHERE s.actual = l.label) AS ap
  FROM (VALUES ('A'), ('D'), ('H')) l(label) LEFT JOIN s ON TRUE GROUP BY l.label
),
m AS (
  SELECT label, CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS p, CASE WHEN ap > 0 THEN tp / ap ELSE 0.0 END AS r, ap FROM per
),
f AS (SELECT label, p, r, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1, ap FROM m),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE ok) AS c FROM s)
SELECT label, p AS precision, r AS recall, f1, CAST(ap AS BIGINT) AS support FROM f
UNION ALL SELECT 'macro', avg(p), avg(r), avg(f1), (SELECT n FROM tot) FROM f
UNION ALL SELECT 'weighted', CASE WHEN sum(ap) > 0 THEN sum(p * ap) / sum(ap) ELSE 0.0 END,
  CASE WHEN sum(ap) > 0 THEN sum(r * ap) / sum(ap) ELSE 0.0 END, CASE WHEN sum(ap) > 0 THEN sum(f1 * ap) / sum(ap) ELSE 0.0 END,
  (SELECT n FROM tot) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN c / n ELSE 0.0 END, n FROM tot""")

REGRESSION_METRICS_SQL = with_fixture_ctes(_SETTLED + """,
e AS (
  SELECT 'home' AS target, home_goals_raw AS p, CAST(ah AS DOUBLE) AS y FROM s UNION ALL
  SELECT 'away', away_goals_raw, CAST(aa AS DOUBLE) FROM s UNION ALL
  SELECT 'total', home_goals_raw + away_goals_raw, CAST(ah + aa AS DOUBLE) FROM s
),
m AS (SELECT target, avg(y) AS my FROM e GROUP BY target)
SELECT e.target, count(*) AS n, avg(abs(p - y)) AS mae, sqrt(avg((p - y) * (p - y))) AS rmse,
  CASE WHEN sum((y - my) * (y - my)) <> 0 THEN 1 - sum((p - y) * (p - y)) / sum((y - my) * (y - my)) END AS r2,
  avg(p - y) AS error_mean, stddev_samp(p - y) AS error_sd,
  avg(CASE WHEN abs(p - y) <= 0.5 THEN 1.0 ELSE 0.0 END) AS within_half,
  avg(CASE WHEN abs(p - y) <= 1 THEN 1.0 ELSE 0.0 END) AS within_one
FROM e JOIN m ON m.target = e.target GROUP BY e.target""")

SCORELINE_METRICS_SQL = with_fixture_ctes(_SETTLED + """
SELECT model_version, count(*) AS n, avg(abs(ph - ah)) AS home_mae, avg(abs(pa - aa)) AS away_mae,
  (avg(abs(ph - ah)) + avg(abs(pa - aa))) / 2 AS overall_mae,
  sqrt(avg((ph - ah) * (ph - ah) + (pa - aa) * (pa - aa)) / 2) AS rmse,
  avg(CASE WHEN ok THEN 1.0 ELSE 0.0 END) AS outcome_accuracy
FROM s GROUP BY model_version""")

ACCURACY_BY_LEAGUE_SQL = with_fixture_ctes(_SETTLED + """
SELECT sl AS league_id, count(*) AS n, count(*) FILTER (WHERE ok) AS correct, count(*) FILTER (WHERE ok) / count(*) AS accuracy
FROM s GROUP BY sl""")

MODEL_LEADERBOARD_SQL = with_fixture_ctes(_SETTLED + """,
a AS (SELECT model_version, count(*) AS n, avg(CASE WHEN ok THEN 1.0 ELSE 0.0 END) AS accuracy FROM s GROUP BY model_version)
SELECT model_version, n, accuracy, CAST(row_number() OVER (ORDER BY accuracy DESC, model_version) AS INTEGER) AS rank,
  row_number() OVER (ORDER BY accuracy DESC, model_version) = 1 AS best
FROM a""")

MODEL_PERFORMANCE_SQL = with_fixture_ctes("""
SELECT p.model_version, count(*) AS total,
  count(*) FILTER (WHERE (CASE WHEN round_even(greatest(p.home_goals_raw, 0), 0) > round_even(greatest(p.away_goals_raw, 0), 0) THEN 'H'
                               WHEN round_even(greatest(p.home_goals_raw, 0), 0) = round_even(greatest(p.away_goals_raw, 0), 0) THEN 'D'
                               ELSE 'A' END) = m.outcome) AS correct,
  100.0 * count(*) FILTER (WHERE (CASE WHEN round_even(greatest(p.home_goals_raw, 0), 0) > round_even(greatest(p.away_goals_raw, 0), 0) THEN 'H'
                               WHEN round_even(greatest(p.home_goals_raw, 0), 0) = round_even(greatest(p.away_goals_raw, 0), 0) THEN 'D'
                               ELSE 'A' END) = m.outcome) / count(*) AS accuracy_pct,
  avg(p.confidence) AS avg_confidence
FROM predictions p JOIN played m ON m.match_id = p.match_id GROUP BY p.model_version""")

PREDICTION_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY prediction_date DESC, prediction_id DESC) AS INTEGER) AS rank, prediction_id,
  prediction_date, model_version, home_team, away_team, home_goals_raw, away_goals_raw
FROM predictions ORDER BY prediction_date DESC, prediction_id DESC LIMIT 5"""

MATCHUP_INSIGHT_SQL = with_fixture_ctes(ELO_FOLD_CTES + """,
latest_any AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
                 FROM fixture_objects) WHERE rn = 1 AND match_status = 'NS'
),
elo_now AS (SELECT team_id, arg_max(before, (kickoff, match_id)) AS elo FROM elo_team GROUP BY team_id),
form_rows AS (SELECT team_id, gf, ga, row_number() OVER (PARTITION BY team_id ORDER BY kickoff DESC, match_id DESC) AS rn FROM team_pts),
form AS (SELECT team_id, greatest(0.0, avg(gf) - avg(ga)) AS form FROM form_rows WHERE rn <= 5 GROUP BY team_id),
x AS (
  SELECT f.match_id, coalesce(he.elo, 1500.0) AS home_elo, coalesce(ae.elo, 1500.0) AS away_elo,
    coalesce(hf.form, 0.0) AS home_form, coalesce(af.form, 0.0) AS away_form
  FROM latest_any f LEFT JOIN elo_now he ON he.team_id = f.home_team_id LEFT JOIN elo_now ae ON ae.team_id = f.away_team_id
  LEFT JOIN form hf ON hf.team_id = f.home_team_id LEFT JOIN form af ON af.team_id = f.away_team_id
)
SELECT *, CASE WHEN away_elo > home_elo + 50 THEN CASE WHEN away_form > home_form THEN 'away_likely' ELSE 'close' END
               WHEN home_elo > away_elo + 50 THEN CASE WHEN home_form > away_form THEN 'home_likely' ELSE 'competitive' END
               WHEN abs(home_form - away_form) > 0.5 THEN CASE WHEN home_form > away_form THEN 'home_edge' ELSE 'away_edge' END
               ELSE 'tight' END AS insight
FROM x""")

PROBABILITY_QUALITY_SQL = with_fixture_ctes(_SETTLED + """,
rows_ AS (
  SELECT s.model_version, o.outcome, CAST(CASE o.outcome WHEN 'H' THEN r.prob_home WHEN 'D' THEN r.prob_draw ELSE r.prob_away END AS DOUBLE) AS p,
         CASE WHEN s.actual = o.outcome THEN 1 ELSE 0 END AS y
  FROM s JOIN predictions r ON r.prediction_id = s.prediction_id CROSS JOIN (VALUES ('H'), ('D'), ('A')) o(outcome)
  WHERE r.prob_home IS NOT NULL AND r.prob_draw IS NOT NULL AND r.prob_away IS NOT NULL
),
pairs AS (
  SELECT a.model_version, a.outcome, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
  FROM rows_ a JOIN rows_ b ON b.model_version = a.model_version AND b.outcome = a.outcome AND a.y = 1 AND b.y = 0 GROUP BY ALL
)
SELECT r.model_version, r.outcome, count(*) AS n, CAST(sum(y) AS BIGINT) AS positives, any_value(auc) AS auc, avg((p - y) ** 2) AS brier,
  avg(-ln(greatest(CASE WHEN y = 1 THEN p ELSE 1 - p END, 1e-15))) AS log_loss
FROM rows_ r LEFT JOIN pairs USING (model_version, outcome) GROUP BY r.model_version, r.outcome""")
