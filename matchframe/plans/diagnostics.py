"""Statistical checks on the form features: correlations, profiles, drift, baselines, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.football import outcome_letter
from matchframe.plans.feed_sql import with_fixture_ctes
from matchframe.plans.form import FORM_TOTALS_SQL, ROLLING_FORM_SQL, form_totals, rolling_form
from matchframe.operators.indexing import shared
from matchframe.operators.quantiles import exact_quantiles
from matchframe.plans.prematch import FORM_FEATURES, time_split
from matchframe.sources.fixture_feed import played_matches
from matchframe.sources.tables import read_table


def _form_with_outcome(spark, root) -> DataFrame:
    played = played_matches(read_table(spark, root, "fixture_feed")).select(
        "match_id", "kickoff", "home_goals", "away_goals", outcome_letter("home_goals", "away_goals").alias("outcome"))
    return rolling_form(spark, root).join(played, "match_id")


def _long(df: DataFrame, features, extra=()) -> DataFrame:
    """One row per (row, feature): the unpivoted feature values."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in features])
    return df.select(*extra, F.inline(pairs))


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of each form feature with the ordinal outcome (A=0, D=1, H=2); |r| > 0.5 flags leakage."""
    df = _form_with_outcome(spark, root).withColumn(
        "y", F.when(F.col("outcome") == "A", 0.0).when(F.col("outcome") == "D", 1.0).otherwise(2.0))
    long = _long(df, FORM_FEATURES, ["y"]).filter(F.col("v").isNotNull())
    agg = long.groupBy("feature").agg(F.covar_samp("v", "y").alias("cov"), F.stddev_samp("v").alias("sx"),
                                      F.stddev_samp("y").alias("sy"))
    r = F.when((F.col("sx") != 0) & (F.col("sy") != 0), F.col("cov") / (F.col("sx") * F.col("sy")))
    out = agg.select("feature", r.alias("r"))
    w = Window.orderBy(F.desc_nulls_last("r"), F.asc("feature"))
    return out.select("feature", "r", F.row_number().over(w).cast("int").alias("rank"),
                      (F.abs("r") > 0.5).alias("leakage_flag"))


def feature_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, quartiles, extremes and variance of each form feature."""
    long = shared(_long(rolling_form(spark, root), FORM_FEATURES).filter(F.col("v").isNotNull()))
    agg = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.var_samp("v").alias("variance"))
    q = exact_quantiles(long, ["feature"], "v", [0.25, 0.5, 0.75])
    return agg.join(q, "feature").select(
        "feature", "count", "mean", "std", "min", F.col("q0").alias("q25"), F.col("q1").alias("median"),
        F.col("q2").alias("q75"), "max", "variance", (F.col("variance") < 0.01).alias("low_variance"))


def split_drift(spark: SparkSession, root: str) -> DataFrame:
    """Train against test of a time-ordered 80/20 split: sizes, dates, goal level, feature-mean gaps."""
    df = _form_with_outcome(spark, root).withColumns({
        "total_goals": (F.col("home_goals") + F.col("away_goals")).cast("double"),
        "over_2_5": ((F.col("home_goals") + F.col("away_goals")) > 2.5).cast("double")})
    split = time_split(df)
    measures = (*FORM_FEATURES, "total_goals", "over_2_5")
    long = _long(split, measures, ["part"])
    means = long.groupBy("feature").agg(
        F.avg(F.when(F.col("part") == "train", F.col("v"))).alias("train_mean"),
        F.avg(F.when(F.col("part") == "test", F.col("v"))).alias("test_mean"))
    sizes = split.agg(
        F.count_if(F.col("part") == "train").alias("train_rows"), F.count_if(F.col("part") == "test").alias("test_rows"),
        F.max(F.when(F.col("part") == "train", F.col("kickoff"))).alias("train_last_kickoff"),
        F.min(F.when(F.col("part") == "test", F.col("kickoff"))).alias("test_first_kickoff"))
    return means.crossJoin(F.broadcast(sizes)).select(
        F.col("feature").alias("measure"), "train_mean", "test_mean",
        F.abs(F.col("train_mean") - F.col("test_mean")).alias("abs_gap"), "train_rows", "test_rows",
        "train_last_kickoff", "test_first_kickoff")


def naive_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy of the training majority outcome, and of a uniform guess (1/3)."""
    played = played_matches(read_table(spark, root, "fixture_feed")).select(
        "match_id", "kickoff", outcome_letter("home_goals", "away_goals").alias("outcome"))
    split = time_split(played)
    tie = F.when(F.col("outcome") == "H", 0).when(F.col("outcome") == "D", 1).otherwise(2)
    counts = split.filter(F.col("part") == "train").groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    majority = counts.agg(F.min_by("outcome", F.struct(-F.col("n"), tie)).alias("predicted"))
    test = split.filter(F.col("part") == "test")
    acc = test.crossJoin(F.broadcast(majority)).agg(
        F.first("predicted").alias("predicted"), F.avg((F.col("outcome") == F.col("predicted")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("test_rows"))
    maj = acc.select(F.lit("majority").alias("baseline"), "predicted", "accuracy", "test_rows")
    uni = acc.select(F.lit("uniform").alias("baseline"), F.lit(None).cast("string").alias("predicted"),
                     F.lit(1.0 / 3.0).alias("accuracy"), "test_rows")
    return maj.unionByName(uni)


def class_histograms(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width bins of each form feature within each outcome class, over that class's own range."""
    long = _long(_form_with_outcome(spark, root), FORM_FEATURES, ["outcome"]).filter(F.col("v").isNotNull())
    rng = long.groupBy("feature", "outcome").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    j = long.join(F.broadcast(rng), ["feature", "outcome"])
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor(bins * (F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1, F.lit(bins)))
    return (j.groupBy("feature", "outcome", b.cast("int").alias("bin"), "lo", "hi").agg(F.count(F.lit(1)).alias("count"))
            .select("feature", "outcome", "bin", "count", "lo", "hi"))


FORM_TOTAL_FEATURES = tuple(f"{s}_{c}" for s in ("home", "away") for c in (
    "played", "points", "wins", "draws", "losses", "goals_scored", "goals_conceded", "avg_scored", "avg_conceded",
    "win_rate", "ppg"))


def sparse_row_filter(spark: SparkSession, root: str, max_zeros: int = 5) -> DataFrame:
    """Zero-valued form-total features per match, banded, keeping matches with at most five zeros."""
    ft = form_totals(spark, root)
    zeros = sum((F.col(c) == 0).cast("int") for c in FORM_TOTAL_FEATURES)
    return ft.select("match_id", zeros.cast("int").alias("zero_count")).select(
        "match_id", "zero_count",
        F.when(F.col("zero_count") <= 5, "0-5").when(F.col("zero_count") <= 10, "6-10").otherwise("11+").alias("band"),
        (F.col("zero_count") <= max_zeros).alias("kept"))


# --- Reference SQL (DuckDB) ---------------------------------------------------------------

def _rf_long(select_extra=""):
    feats = " UNION ALL ".join(f"SELECT match_id{select_extra}, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM rf"
                               for c in FORM_FEATURES)
    return feats


_RF = f"rf AS ({ROLLING_FORM_SQL})"
_PLAYED_ONLY = with_fixture_ctes("SELECT match_id, kickoff, home_goals, away_goals, outcome FROM played")

FEATURE_CORRELATIONS_SQL = f"""
WITH {_RF}, pm AS ({_PLAYED_ONLY}),
j AS (SELECT rf.*, CASE pm.outcome WHEN 'A' THEN 0.0 WHEN 'D' THEN 1.0 ELSE 2.0 END AS y FROM rf JOIN pm USING (match_id)),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS v, y FROM j" for c in FORM_FEATURES)}),
a AS (
  SELECT feature, CASE WHEN stddev_samp(v) <> 0 AND stddev_samp(y) <> 0 THEN covar_samp(v, y) / (stddev_samp(v) * stddev_samp(y)) END AS r
  FROM l WHERE v IS NOT NULL GROUP BY feature
)
SELECT feature, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS rank, abs(r) > 0.5 AS leakage_flag FROM a"""

FEATURE_PROFILE_SQL = f"""
WITH {_RF}, l AS ({_rf_long()})
SELECT feature, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max,
  var_samp(v) AS variance, var_samp(v) < 0.01 AS low_variance
FROM l WHERE v IS NOT NULL GROUP BY feature"""

SPLIT_DRIFT_SQL = f"""
WITH {_RF}, pm AS ({_PLAYED_ONLY}),
j AS (
  SELECT rf.*, pm.kickoff, CAST(pm.home_goals + pm.away_goals AS DOUBLE) AS total_goals,
    CASE WHEN pm.home_goals + pm.away_goals > 2.5 THEN 1.0 ELSE 0.0 END AS over_2_5,
    row_number() OVER (ORDER BY pm.kickoff, pm.match_id) - 1 AS pos, count(*) OVER () AS n
  FROM rf JOIN pm USING (match_id)
),
s AS (SELECT *, CASE WHEN pos < floor(n * 0.8) THEN 'train' ELSE 'test' END AS part FROM j),
l AS ({" UNION ALL ".join(f"SELECT part, '{c}' AS measure, CAST({c} AS DOUBLE) AS v FROM s" for c in (*FORM_FEATURES, "total_goals", "over_2_5"))}),
m AS (SELECT measure, avg(v) FILTER (WHERE part = 'train') AS train_mean, avg(v) FILTER (WHERE part = 'test') AS test_mean FROM l GROUP BY measure),
z AS (SELECT count(*) FILTER (WHERE part = 'train') AS train_rows, count(*) FILTER (WHERE part = 'test') AS test_rows,
             max(kickoff) FILTER (WHERE part = 'train') AS train_last_kickoff, min(kickoff) FILTER (WHERE part = 'test') AS test_first_kickoff FROM s)
SELECT measure, train_mean, test_mean, abs(train_mean - test_mean) AS abs_gap, train_rows, test_rows, train_last_kickoff, test_first_kickoff
FROM m, z"""

NAIVE_BASELINES_SQL = with_fixture_ctes(""",
o AS (SELECT match_id, outcome, row_number() OVER (ORDER BY kickoff, match_id) - 1 AS pos, count(*) OVER () AS n FROM played),
s AS (SELECT *, CASE WHEN pos < floor(n * 0.8) THEN 'train' ELSE 'test' END AS part FROM o),
c AS (SELECT outcome, count(*) AS k FROM s WHERE part = 'train' GROUP BY outcome),
maj AS (SELECT outcome FROM c ORDER BY k DESC, CASE outcome WHEN 'H' THEN 0 WHEN 'D' THEN 1 ELSE 2 END LIMIT 1)
SELECT 'majority' AS baseline, (SELECT outcome FROM maj) AS predicted,
  avg(CASE WHEN outcome = (SELECT outcome FROM maj) THEN 1.0 ELSE 0.0 END) AS accuracy, count(*) AS test_rows
FROM s WHERE part = 'test'
UNION ALL
SELECT 'uniform', NULL, 1.0 / 3.0, count(*) FROM s WHERE part = 'test'""")

CLASS_HISTOGRAMS_SQL = f"""
WITH {_RF}, pm AS ({_PLAYED_ONLY}),
j AS (SELECT rf.*, pm.outcome FROM rf JOIN pm USING (match_id)),
l AS ({" UNION ALL ".join(f"SELECT outcome, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM j" for c in FORM_FEATURES)}),
r AS (SELECT feature, outcome, min(v) AS lo, max(v) AS hi FROM l WHERE v IS NOT NULL GROUP BY feature, outcome),
b AS (
  SELECT l.feature, l.outcome, r.lo, r.hi,
    CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor(20 * (l.v - r.lo) / (r.hi - r.lo)) AS INTEGER) + 1, 20) END AS bin
  FROM l JOIN r USING (feature, outcome) WHERE l.v IS NOT NULL
)
SELECT feature, outcome, CAST(bin AS INTEGER) AS bin, count(*) AS count, lo, hi FROM b GROUP BY feature, outcome, bin, lo, hi"""

SPARSE_ROW_FILTER_SQL = f"""
WITH ft AS ({FORM_TOTALS_SQL}),
z AS (SELECT match_id, CAST({" + ".join(f"CASE WHEN {c} = 0 THEN 1 ELSE 0 END" for c in FORM_TOTAL_FEATURES)} AS INTEGER) AS zero_count FROM ft)
SELECT match_id, zero_count, CASE WHEN zero_count <= 5 THEN '0-5' WHEN zero_count <= 10 THEN '6-10' ELSE '11+' END AS band,
  zero_count <= 5 AS kept
FROM z"""
