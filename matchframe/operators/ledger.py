"""Prediction ledger: scorelines from raw goal outputs, settlement against results, and metrics.

Every metric first reduces the settled ledger to a tiny aggregate (at most
nine confusion cells, or one row per target), so evaluation cost is one pass
over the ledger whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.football import clip_round_goals, outcome_letter

LABELS = ("A", "D", "H")


def scoreline_columns(df: DataFrame) -> DataFrame:
    """Add the scoreline derived from raw goal outputs: rounded goals, score text, outcome, winner,
    totals, goal markets and the confidence figure min(0.5 + 0.15 * |diff|, 0.95)."""
    h, a = clip_round_goals("home_goals_raw"), clip_round_goals("away_goals_raw")
    out = df.withColumns({"home_goals": h, "away_goals": a})
    hg, ag = F.col("home_goals"), F.col("away_goals")
    return out.withColumns({
        "predicted_score": F.concat_ws("-", hg.cast("string"), ag.cast("string")),
        "outcome": F.when(hg > ag, "Home Win").when(hg == ag, "Draw").otherwise("Away Win"),
        "winner": F.when(hg > ag, F.col("home_team")).when(hg == ag, F.lit("Draw")).otherwise(F.col("away_team")),
        "total_goals": (hg + ag).cast("int"),
        "over_2_5": (hg + ag) > 2.5,
        "both_score": (hg > 0) & (ag > 0),
        "confidence": F.least(F.lit(0.5) + 0.15 * F.abs(hg - ag), F.lit(0.95)),
        "predicted": outcome_letter(hg, ag),
    })


def name_key(c) -> F.Column:
    """Team-name join key: surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", ""))


def settle(ledger: DataFrame, results: DataFrame) -> DataFrame:
    """Attach the result each prediction settles against (same names ignoring case and surrounding
    space, same local date); unsettled rows keep null actuals.

    ``results`` has match_id, league_id, match_date, home_name, away_name, home_goals, away_goals.
    The join is an equi-join on (home key, away key, date); a fixture predicted twice settles twice.
    """
    r = results.select(
        name_key("home_name").alias("_hk"), name_key("away_name").alias("_ak"), F.col("match_date").alias("_d"),
        F.col("match_id").alias("settled_match_id"), F.col("league_id").alias("settled_league_id"),
        F.col("home_goals").alias("actual_home_goals"), F.col("away_goals").alias("actual_away_goals"))
    # one result per key: the smallest match id if a fixture is listed twice
    r = (r.groupBy("_hk", "_ak", "_d")
         .agg(F.min_by(F.struct("settled_match_id", "settled_league_id", "actual_home_goals", "actual_away_goals"),
                       "settled_match_id").alias("s"))
         .select("_hk", "_ak", "_d", "s.*"))
    led = ledger.withColumns({"_hk": name_key("home_team"), "_ak": name_key("away_team"),
                              "_d": F.to_date("match_date")})
    j = led.join(r, ["_hk", "_ak", "_d"], "left").drop("_hk", "_ak", "_d")
    j = scoreline_columns(j)
    ah, aa = F.col("actual_home_goals"), F.col("actual_away_goals")
    settled = ah.isNotNull()
    return j.withColumns({
        "actual_outcome": outcome_letter(ah, aa),
        "actual_score": F.when(settled, F.concat_ws("-", ah.cast("string"), aa.cast("string"))),
        "correct_outcome": F.when(settled, F.col("predicted") == outcome_letter(ah, aa)),
        "goal_error": F.when(settled, (F.abs(F.col("home_goals") - ah) + F.abs(F.col("away_goals") - aa)).cast("int")),
        "is_settled": settled,
    })


def confusion_counts(settled: DataFrame) -> DataFrame:
    """(actual, predicted, n) over settled rows: at most nine rows."""
    return (settled.filter("is_settled").groupBy(F.col("actual_outcome").alias("actual"), "predicted")
            .agg(F.count(F.lit(1)).alias("n")))


def confusion_matrix(settled: DataFrame) -> DataFrame:
    """Actual x predicted counts in label order A, D, H, always all three actual rows."""
    c = confusion_counts(settled)
    spark = settled.sparkSession
    labels = spark.createDataFrame([(x,) for x in LABELS], "actual string")
    piv = c.groupBy("actual").pivot("predicted", list(LABELS)).agg(F.sum("n"))
    out = labels.join(piv, "actual", "left")
    return out.select("actual", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(f"pred_{x.lower()}")
                                  for x in LABELS])


def classification_report(settled: DataFrame) -> DataFrame:
    """Per-label precision, recall, F1 and support, plus macro, weighted and accuracy rows (0/0 is 0)."""
    c = confusion_counts(settled)
    per = c.groupBy().agg(
        *[F.sum(F.when((F.col("actual") == x) & (F.col("predicted") == x), F.col("n"))).alias(f"tp_{x}") for x in LABELS],
        *[F.sum(F.when(F.col("predicted") == x, F.col("n"))).alias(f"pp_{x}") for x in LABELS],
        *[F.sum(F.when(F.col("actual") == x, F.col("n"))).alias(f"ap_{x}") for x in LABELS],
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).alias("correct"),
    ).fillna(0)

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))

    rows = []
    for x in LABELS:
        p = ratio(F.col(f"tp_{x}"), F.col(f"pp_{x}"))
        r = ratio(F.col(f"tp_{x}"), F.col(f"ap_{x}"))
        rows.append(F.struct(F.lit(x).alias("label"), p.alias("precision"), r.alias("recall"),
                             ratio(2 * p * r, p + r).alias("f1"), F.col(f"ap_{x}").cast("bigint").alias("support")))
    out = per.select(F.inline(F.array(*rows)), "total", "correct")
    tot = F.col("total")
    summary = out.groupBy().agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        ratio(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        ratio(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
        F.max("total").alias("total"), F.max("correct").alias("correct"))
    extra = summary.select(F.inline(F.array(
        F.struct(F.lit("macro").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), tot.cast("bigint").alias("support")),
        F.struct(F.lit("weighted").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), tot.cast("bigint").alias("support")),
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), ratio(F.col("correct"), tot).alias("f1"),
                 tot.cast("bigint").alias("support")),
    )))
    return out.select("label", "precision", "recall", "f1", "support").unionByName(extra)


def regression_metrics(settled: DataFrame) -> DataFrame:
    """MAE, RMSE, R squared, error mean and sample deviation, near-miss shares for home, away, total."""
    s = settled.filter("is_settled")
    pairs = F.array(
        F.struct(F.lit("home").alias("target"), F.col("home_goals_raw").alias("p"),
                 F.col("actual_home_goals").cast("double").alias("y")),
        F.struct(F.lit("away").alias("target"), F.col("away_goals_raw").alias("p"),
                 F.col("actual_away_goals").cast("double").alias("y")),
        F.struct(F.lit("total").alias("target"), (F.col("home_goals_raw") + F.col("away_goals_raw")).alias("p"),
                 (F.col("actual_home_goals") + F.col("actual_away_goals")).cast("double").alias("y")),
    )
    e = s.select(F.inline(pairs)).withColumn("err", F.col("p") - F.col("y"))
    agg = e.groupBy("target").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("err")).alias("mae"), F.sqrt(F.avg(F.col("err") ** 2)).alias("rmse"),
        F.sum(F.col("err") ** 2).alias("sse"), F.var_pop("y").alias("vy"),
        F.avg("err").alias("error_mean"), F.stddev_samp("err").alias("error_sd"),
        F.avg((F.abs("err") <= 0.5).cast("double")).alias("within_half"),
        F.avg((F.abs("err") <= 1.0).cast("double")).alias("within_one"))
    sst = F.col("vy") * F.col("n")
    return agg.select("target", "n", "mae", "rmse",
                      F.when(sst != 0, 1 - F.col("sse") / sst).alias("r2"),
                      "error_mean", "error_sd", "within_half", "within_one")
