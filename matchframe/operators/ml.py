"""Model training helpers on Spark MLlib: scaling, assembling, learners, splits and parallel fits.

Fitting is distributed MLlib; independent fits (one per target, fold, league
or grid setting) are submitted concurrently from a thread pool so their small
jobs share the cluster, as CrossValidator's ``parallelism`` does.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.boosting import Boosted, fit_boosted
from matchframe.operators.forest import Forest
from matchframe.operators.indexing import shared, with_ordered_index

SEED = 42
OUTCOME_LABELS = ("H", "D", "A")  # class index 0, 1, 2 of outcome models


LAYOUT_ROWS, FEW = 100_000, 25_000  # training rows in a partition; small tables have less in one, to use several cores


def laid_out(df: DataFrame, key: str = "match_id") -> DataFrame:
    """Rows for training, kept for the fits that follow: placed and sorted by ``key`` in partitions whose number follows from the row count alone.

    Learners draw rows partition by partition, so a fixed layout gives the same model whatever the session's shuffle
    settings, and a small table is one task instead of many tiny ones at every step.
    """
    rows = shared(df)
    size = rows.count()
    parts = 1 + min(size // FEW, 8 + size // LAYOUT_ROWS)
    return rows.repartition(parts, key).sortWithinPartitions(key).persist()


def scaler_stats(train: DataFrame, features) -> dict:
    """Training means and population deviations of each feature (2 x features numbers)."""
    row = train.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
                    *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(features)]).first()
    return {c: (row[f"m_{i}"] or 0.0, row[f"s_{i}"] or 0.0) for i, c in enumerate(features)}


def standardise(df: DataFrame, stats: dict) -> DataFrame:
    """Z-scores with the given statistics; a constant feature (deviation 0) is only centred."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s if s > 0 else 1.0) for c, (m, s) in stats.items()})


def assemble(df: DataFrame, features, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def outcome_index(col="outcome"):
    c = F.col(col)
    return F.when(c == "H", 0.0).when(c == "D", 1.0).when(c == "A", 2.0)


def classifier(kind: str, label: str = "label", **params):
    """A classifier: 'logistic' (multinomial), 'random_forest' or 'boosted' (binary trees)."""
    if kind == "logistic":
        return LogisticRegression(family="multinomial", labelCol=label, maxIter=params.get("max_iter", 1000),
                                  regParam=params.get("reg", 0.0), standardization=False)
    if kind == "random_forest":
        return Forest(label, params.get("trees", 200), params.get("depth", 15), params.get("leaf", 5), classify=True, seed=SEED)
    if kind == "boosted":
        return Boosted(label, params.get("rounds", 100), params.get("depth", 5), params.get("step", 0.1), classify=True, seed=SEED)
    raise ValueError(f"unknown classifier {kind}")


def forest_regressor(label: str, trees=200, depth=15, leaf=5, prediction="prediction"):
    return Forest(label, trees, depth, leaf, prediction=prediction, seed=SEED)


def boosted_regressor(label: str, rounds=300, depth=6, step=0.1, subsample=0.8, feature_share=None,
                      prediction="prediction"):
    return Boosted(label, rounds, depth, step, subsample, feature_share or 1.0, prediction=prediction, seed=SEED)


def fit_all(fits, parallelism: int = 8):
    """Run independent fit callables concurrently; results in input order."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(fits)))) as pool:
        return list(pool.map(lambda f: f(), fits))


def fit_learners(learners: list, train: DataFrame) -> list:
    """Models of all learners on the same rows, in input order; boosted trees grow side by side."""
    boosted = [k for k, learner in enumerate(learners) if isinstance(learner, Boosted)]
    groups = [[k] for k in range(len(learners)) if k not in boosted] + ([boosted] if boosted else [])
    fits = [lambda g=g: fit_boosted([learners[k] for k in g], train) if g == boosted else [learners[g[0]].fit(train)] for g in groups]
    found = {k: model for g, models in zip(groups, fit_all(fits)) for k, model in zip(g, models)}
    return [found[k] for k in range(len(learners))]


def probabilities(df: DataFrame, col: str = "probability", out: str = "p") -> DataFrame:
    return df.withColumn(out, vector_to_array(F.col(col)))


def stratified_folds(df: DataFrame, label: str, k: int, seed: int = SEED, name: str = "fold") -> DataFrame:
    """Assign each row a fold 1..k, stratified by ``label``: rows are shuffled by a seeded hash
    within their class and dealt round-robin, using a distributed ordered index (no hot window)."""
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col("match_id")))
    idx = with_ordered_index(keyed, [label, "_h", "match_id"], name="_pos")
    starts = idx.groupBy(label).agg(F.min("_pos").alias("_start"))
    return (idx.join(F.broadcast(starts), label)
            .withColumn(name, ((F.col("_pos") - F.col("_start")) % k + 1).cast("int"))
            .drop("_h", "_pos", "_start"))


def stratified_split(df: DataFrame, label: str, train_share: float = 0.8, seed: int = SEED) -> DataFrame:
    """Seeded random split stratified by ``label``: in each class the first floor(share * count)
    rows of a seeded hash order train, the rest test."""
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col("match_id")))
    idx = with_ordered_index(keyed, [label, "_h", "match_id"], name="_pos")
    sizes = idx.groupBy(label).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    return (idx.join(F.broadcast(sizes), label)
            .withColumn("part", F.when(F.col("_pos") - F.col("_start") < F.floor(F.col("_n") * train_share), "train")
                        .otherwise("test"))
            .drop("_h", "_pos", "_start", "_n"))


# Columns never used as model inputs: results, half-time scores, identifiers and bookkeeping.
DENY_COLUMNS = ("match_id", "home_goals", "away_goals", "total_goals", "goal_diff", "outcome", "result",
                "ht_home_goals", "ht_away_goals", "home_halftime_goals", "away_halftime_goals", "part", "label",
                "league_id", "season", "home_team_id", "away_team_id", "kickoff", "match_date", "fixture_date")


def select_features(df: DataFrame, deny=DENY_COLUMNS, allow_post_match=False) -> tuple:
    """Numeric columns not deny-listed, nulls filled with 0, in a fixed (sorted) order.

    Same-match statistics (shots, fouls, corners, cards and ratios of them) are known only after the
    match; they are left out unless ``allow_post_match`` asks for them.
    """
    post = ("shots", "fouls", "corners", "cards", "shot_accuracy", "discipline", "attack_power")
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "decimal")]
    keep = sorted(c for c in numeric if c not in deny and (allow_post_match or not any(p in c for p in post)))
    return df.fillna(0, subset=keep), tuple(keep)
