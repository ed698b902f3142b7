"""Model training jobs on the pre-match feature frame (Spark MLlib).

All jobs share one time-ordered frame: features from strictly earlier matches
(form, rest and points, head-to-head, pre-match Elo), the outcome and goals of
the match, and an exact 80/20 time split.  Each job returns its test
predictions or evaluation rows and saves its models in the run log.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.football import goal_range
from matchframe.operators import ml
from matchframe.operators.forest import Forest
from matchframe.operators.group_logistic import fit_groups, group_probabilities
from matchframe.operators.indexing import shared
from matchframe.plans.model_runs import Trained, runs_for
from matchframe.plans.prematch import ELO_FEATURES, FEATURES, load_prematch, time_split
from matchframe.sources.tables import read_table


def split_frame(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The pre-match frame with the time split, laid out for the fits that follow."""
    return ml.laid_out(time_split(load_prematch(spark, root, as_of)))


def _prepared(split: DataFrame, features, stats=None):
    train = split.filter(F.col("part") == "train")
    stats = stats or ml.scaler_stats(train, features)
    ready = ml.assemble(ml.standardise(split, stats), features)
    return ready, stats


def likeliest(chances):
    """The outcome with the largest of three probability columns, ties to H, then D."""
    h, d, a = map(F.col, chances)
    return F.when((h >= d) & (h >= a), "H").when(d >= a, "D").otherwise("A")


# --- outcome model -------------------------------------------------------------------------

OUTCOME_PRESETS = {"logistic": {}, "random_forest": {"trees": 200, "depth": 15, "leaf": 5},
                   "boosted": {"rounds": 100, "depth": 5, "step": 0.1}}


PROBABILITIES = ("prob_home", "prob_draw", "prob_away")


def fit_outcome(split: DataFrame, features=FEATURES, learner: str = "logistic", **settings) -> Trained:
    """Three-class H/D/A model on standardised features, trained on the split's training part; ``settings`` go before the learner's presets."""
    features = tuple(features)
    ready, stats = _prepared(split, features)
    ready = ready.withColumn("label", ml.outcome_index())
    train, test = ready.filter(F.col("part") == "train"), ready.filter(F.col("part") == "test")
    params = {**OUTCOME_PRESETS[learner], **settings}
    if learner == "boosted":
        # boosted trees know two classes: one model per outcome, probabilities renormalised
        flagged = train.withColumns({f"is_{k}": (F.col("label") == k).cast("double") for k in range(3)})
        models = dict(zip(ml.OUTCOME_LABELS, ml.fit_learners([ml.classifier("boosted", label=f"is_{k}", **params) for k in range(3)], flagged)))
    else:
        if learner == "logistic" and "reg" not in params:
            params["reg"] = choose_penalty(train)
        model = ml.classifier(learner, **params).fit(train)
        models = {"outcome": model}
    preds = outcome_probabilities(models, test).select("match_id", F.col("outcome").alias("actual"), "predicted", *PROBABILITIES)
    return Trained(models, features, stats, preds, settings={"learner": learner, **params})


def outcome_probabilities(models: dict, ready: DataFrame) -> DataFrame:
    """Assembled rows with the probability of each outcome and the likeliest one (ties to H, then D)."""
    if "outcome" in models:
        scored = ml.probabilities(models["outcome"].transform(ready))
    else:  # one model per outcome
        scored = ready
        for i, lab in enumerate(ml.OUTCOME_LABELS):
            out = models[lab].transform(scored).withColumn(f"_p{i}", ml.vector_to_array("probability")[1])
            scored = out.drop("rawPrediction", "probability", "prediction")
        total = F.col("_p0") + F.col("_p1") + F.col("_p2")
        scored = scored.withColumn("p", F.array(*[F.col(f"_p{i}") / total for i in range(3)]))
    # a model that has seen fewer outcomes gives the others no chance
    chances = [F.coalesce(F.get("p", F.lit(i)), F.lit(0.0)).alias(c) for i, c in enumerate(PROBABILITIES)]
    return scored.select("*", *chances).withColumn("predicted", likeliest(PROBABILITIES))


PENALTIES = (1e-3, 1e-2, 3e-2, 1e-1, 3e-1, 1.0)


def choose_penalty(train: DataFrame, penalties=PENALTIES, validate_share: float = 0.1) -> float:
    """L2 strength of the logistic outcome model chosen on the latest tenth of the training rows
    (time order), the rest fitting; ties go to the stronger penalty."""
    inner = ml.laid_out(time_split(train.drop("part", "_pos"), 1.0 - validate_share))
    fit_rows, val_rows = inner.filter(F.col("part") == "train"), inner.filter(F.col("part") == "test")

    def score(reg):
        model = ml.classifier("logistic", reg=reg).fit(fit_rows)
        s = model.transform(val_rows)
        return s.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] or 0.0

    scores = ml.fit_all([lambda r=r: score(r) for r in penalties])
    return max(zip(scores, penalties))[1]


def train_outcome_classifier(spark: SparkSession, root: str, learner: str = "logistic") -> DataFrame:
    """Test predictions of the three-class outcome model (time-ordered 80/20 split)."""
    split = split_frame(spark, root)
    t = fit_outcome(split, learner=learner)
    t.metrics = outcome_metrics(t.predictions)
    runs_for(spark, root).save({"outcome": t}, split)
    return t.predictions


def outcome_metrics(preds: DataFrame) -> dict:
    """Accuracy, macro precision, recall and F1 and each outcome's F1 of test predictions; an undefined ratio is 0."""
    return metrics_of({(r[0], r[1]): r[2] for r in preds.groupBy("actual", "predicted").count().collect()})


def metrics_of(n: dict) -> dict:
    """``outcome_metrics`` from the number of rows per actual and predicted outcome."""
    def ratio(a, b):
        return a / b if b else 0.0

    hits = {o: n.get((o, o), 0) for o in ml.OUTCOME_LABELS}
    precision = {o: ratio(hits[o], sum(c for (_, p), c in n.items() if p == o)) for o in hits}
    recall = {o: ratio(hits[o], sum(c for (a, _), c in n.items() if a == o)) for o in hits}
    f1 = {o: ratio(2 * precision[o] * recall[o], precision[o] + recall[o]) for o in hits}
    return {"accuracy": ratio(sum(hits.values()), sum(n.values())), "precision_macro": sum(precision.values()) / 3, "recall_macro": sum(recall.values()) / 3,
            "f1_score_macro": sum(f1.values()) / 3, "home_win_f1": f1["H"], "draw_f1": f1["D"], "away_win_f1": f1["A"]}


# --- goal markets -------------------------------------------------------------------------

MARKET_TARGETS = ("over_1_5", "over_2_5", "btts", "goal_range")
GOAL_RANGES = ("0-1", "2-3", "4+")


def _with_targets(df: DataFrame) -> DataFrame:
    tot = F.col("home_goals") + F.col("away_goals")
    gr = goal_range(tot)
    return df.withColumns({
        "over_1_5": (tot > 1.5).cast("double"), "over_2_5": (tot > 2.5).cast("double"),
        "btts": ((F.col("home_goals") > 0) & (F.col("away_goals") > 0)).cast("double"),
        "goal_range": F.when(gr == "0-1", 0.0).when(gr == "2-3", 1.0).otherwise(2.0),
    })


def fit_markets(split: DataFrame, features=FEATURES, trees=200, depth=15, leaf=5) -> Trained:
    """One random-forest classifier per goal market on the same cached rows."""
    ready, stats = _prepared(_with_targets(split), features)
    train, test = ready.filter(F.col("part") == "train"), ready.filter(F.col("part") == "test")
    fits = [lambda t=t: ml.classifier("random_forest", label=t, trees=trees, depth=depth, leaf=leaf).fit(train)
            for t in MARKET_TARGETS]
    models = dict(zip(MARKET_TARGETS, ml.fit_all(fits)))
    parts = []
    for t, model in models.items():
        s = ml.probabilities(model.transform(test))
        names = F.array(*[F.lit(x) for x in GOAL_RANGES]) if t == "goal_range" else None
        idx = F.col("prediction").cast("int")
        actual = (names[F.col(t).cast("int")] if names is not None else F.col(t).cast("int").cast("string"))
        pred = (names[idx] if names is not None else idx.cast("string"))
        parts.append(s.select("match_id", F.lit(t).alias("target"), actual.alias("actual"), pred.alias("predicted"),
                              F.get(F.col("p"), idx).alias("p_predicted")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return Trained(models, tuple(features), stats, out, settings={"trees": trees, "depth": depth, "leaf": leaf})


def train_market_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """Per goal market and test match: actual, predicted class and its probability."""
    return save_markets(spark, root).predictions


def save_markets(spark: SparkSession, root: str, as_of=None, **sizes) -> Trained:
    """Train the market classifiers on the feed as known at ``as_of`` and save them."""
    split = split_frame(spark, root, as_of)
    t = fit_markets(split, **sizes)
    right = t.predictions.groupBy("target").agg(F.avg((F.col("actual") == F.col("predicted")).cast("double"))).collect()
    t.metrics = {f"accuracy_{target}": share for target, share in right}
    runs_for(spark, root).save({"goal_markets": t}, split)
    return t


# --- goal regressors ----------------------------------------------------------------------

GOAL_LABELS = {"home": "home_goals", "away": "away_goals", "total": "total_goals"}


def _goal_frame(split: DataFrame) -> DataFrame:
    return split.withColumns({"home_goals_d": F.col("home_goals").cast("double"),
                              "away_goals_d": F.col("away_goals").cast("double"),
                              "total_goals_d": (F.col("home_goals") + F.col("away_goals")).cast("double")})


def fit_goal_forest(split: DataFrame, features=FEATURES, trees=200, depth=15, leaf=5) -> Trained:
    """Separate random-forest regressors for home, away and total goals."""
    ready, stats = _prepared(_goal_frame(split), features)
    train = ready.filter(F.col("part") == "train")
    fits = [lambda k=k, lab=lab: ml.forest_regressor(f"{lab}_d", trees, depth, leaf, prediction=f"pred_{k}").fit(train)
            for k, lab in GOAL_LABELS.items()]
    models = dict(zip(GOAL_LABELS, ml.fit_all(fits)))
    return Trained(models, tuple(features), stats, ready, settings={"trees": trees, "depth": depth, "leaf": leaf})


def apply_goal_models(t: Trained, ready: DataFrame) -> DataFrame:
    out = ready
    for k, model in t.models.items():
        out = model.transform(out)
    return out


def train_goal_forest(spark: SparkSession, root: str) -> DataFrame:
    """Test-set actual and predicted home, away and total goals of the goal forests."""
    split = split_frame(spark, root)
    t = fit_goal_forest(split)
    runs_for(spark, root).save({"goal_forest": t}, split)
    scored = apply_goal_models(t, t.predictions.filter(F.col("part") == "test"))
    return scored.select("match_id", F.col("home_goals").cast("int").alias("actual_home"),
                         F.col("away_goals").cast("int").alias("actual_away"),
                         (F.col("home_goals") + F.col("away_goals")).cast("int").alias("actual_total"),
                         "pred_home", "pred_away", "pred_total")


FEATURE_SETS = {"with_elo": FEATURES, "without_elo": tuple(c for c in FEATURES if c not in ELO_FEATURES)}


def train_goal_boosted(spark: SparkSession, root: str, rounds=300, depth=6, step=0.1, subsample=0.8) -> DataFrame:
    """Boosted home and away goal regressors with and without Elo inputs; test predictions."""
    base = split_frame(spark, root)
    split = _goal_frame(base)
    prepared = {name: _prepared(split, feats) for name, feats in FEATURE_SETS.items()}
    learners = {side: ml.boosted_regressor(f"{side}_goals_d", rounds, depth, step, subsample, prediction=f"pred_{side}") for side in ("home", "away")}
    fits = [lambda ready=ready: ml.fit_learners([*learners.values()], ready.filter(F.col("part") == "train")) for ready, _ in prepared.values()]
    models = {(name, side): model for name, pair in zip(prepared, ml.fit_all(fits)) for side, model in zip(learners, pair)}
    parts = []
    for name, (ready, _) in prepared.items():
        s = ready.filter(F.col("part") == "test")
        for side in ("home", "away"):
            s = models[(name, side)].transform(s)
        parts.append(s.select("match_id", F.lit(name).alias("feature_set"),
                              F.col("home_goals").cast("int").alias("actual_home"),
                              F.col("away_goals").cast("int").alias("actual_away"), "pred_home", "pred_away"))
    preds = parts[0].unionByName(parts[1])
    errors = {r["feature_set"]: r for r in boosted_mae(preds).collect()}
    settings = {"rounds": rounds, "depth": depth, "step": step, "subsample": subsample}
    runs_for(spark, root).save({f"goals_boosted_{name}": Trained(
        {side: models[name, side] for side in ("home", "away")}, FEATURE_SETS[name], stats, settings=settings,
        metrics={f"{side}_mae": errors[name][f"{side}_mae"] for side in ("home", "away", "overall")}) for name, (_, stats) in prepared.items()}, base)
    return preds


def boosted_mae(preds: DataFrame) -> DataFrame:
    """Test rows and MAE per feature set, on predicted goals clipped at 0 and rounded half to even."""
    errors = [F.avg(F.abs(F.bround(F.greatest(f"pred_{side}", F.lit(0.0)), 0) - F.col(f"actual_{side}"))).alias(f"{side}_mae") for side in ("home", "away")]
    return preds.groupBy("feature_set").agg(F.count(F.lit(1)).alias("test_rows"), *errors).withColumn(
        "overall_mae", (F.col("home_mae") + F.col("away_mae")) / 2)


def boosted_goal_mae(spark: SparkSession, root: str) -> DataFrame:
    """Test error of the boosted goal regressors with and without Elo inputs, side by side."""
    return boosted_mae(train_goal_boosted(spark, root))


# --- ensemble -----------------------------------------------------------------------------

ENSEMBLE_MEMBERS = {
    "forest": lambda label, pred: ml.forest_regressor(label, 200, 15, 5, prediction=pred),
    "boosted_200_d5": lambda label, pred: ml.boosted_regressor(label, 200, 5, 0.1, 0.8, prediction=pred),
    "boosted_300_d6_sampled": lambda label, pred: ml.boosted_regressor(label, 300, 6, 0.1, 0.8, 0.8, prediction=pred),
    "boosted_300_d6": lambda label, pred: ml.boosted_regressor(label, 300, 6, 0.1, 1.0, prediction=pred),
}


def ensemble_split(df: DataFrame) -> DataFrame:
    """72 / 8 / 20: the time split's training part is cut again, its last tenth validating."""
    s = time_split(df, 0.8)
    inner = time_split(s.filter(F.col("part") == "train").drop("part", "_pos"), 0.9).withColumn(
        "part", F.when(F.col("part") == "train", "train").otherwise("validate"))
    return inner.drop("_pos").unionByName(s.filter(F.col("part") == "test").drop("_pos"))


def fit_ensemble(spark: SparkSession, root: str, as_of=None, members=None) -> tuple[Trained, DataFrame]:
    """Fit every member for both sides; the models and the laid-out rows."""
    members = members or ENSEMBLE_MEMBERS
    split = ml.laid_out(ensemble_split(load_prematch(spark, root, as_of)))
    ready, stats = _prepared(_goal_frame(split), FEATURES)
    train = ready.filter(F.col("part") == "train")
    keys = [(side, m) for side in ("home", "away") for m in members]
    fitted = ml.fit_learners([members[m](f"{s}_goals_d", f"pred_{s}_{m}") for s, m in keys], train)
    return Trained({f"{s}_{m}": v for (s, m), v in zip(keys, fitted)}, FEATURES, stats, ready, settings={"members": list(members)}), split


def save_ensemble(spark: SparkSession, root: str, as_of=None, members=None) -> Trained:
    """Train the goal ensemble on the feed as known at ``as_of`` and save it with its errors on validation and test rows."""
    t, split = fit_ensemble(spark, root, as_of, members)
    for part, rounded in (("validate", False), ("test", True)):
        for r in ensemble_metrics(ensemble_rows(t, part), rounded).collect():
            t.metrics[f"{part}_mae_{r['side']}_{r['member']}"] = r["mae"]
    runs_for(spark, root).save({"goal_ensemble": t}, split)
    return t


def ensemble_rows(t: Trained, part: str) -> DataFrame:
    """Per match of a part, side and member (plus their mean): actual and raw predicted goals."""
    members = t.settings["members"]
    s = t.predictions.filter(F.col("part") == part)
    for model in t.models.values():
        s = model.transform(s)
    rows = []
    for side in ("home", "away"):
        each = [F.struct(F.lit(m).alias("member"), F.col(f"pred_{side}_{m}").alias("predicted")) for m in members]
        each.append(F.struct(F.lit("ensemble").alias("member"), ensemble_mean(side, members).alias("predicted")))
        rows.append(s.select("match_id", F.lit(side).alias("side"), F.col(f"{side}_goals").cast("int").alias("actual"), F.inline(F.array(*each))))
    return rows[0].unionByName(rows[1])


def ensemble_mean(side: str, members):
    return sum(F.col(f"pred_{side}_{m}") for m in members) / len(members)


def train_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Per test match, side and member (plus their mean): actual and raw predicted goals."""
    return ensemble_rows(save_ensemble(spark, root), "test")


def ensemble_metrics(rows: DataFrame, rounded: bool) -> DataFrame:
    """MAE per side and member: raw outputs for validation, rounded ones for test metrics."""
    p = F.bround(F.greatest(F.col("predicted"), F.lit(0.0)), 0) if rounded else F.col("predicted")
    return rows.groupBy("side", "member").agg(F.avg(F.abs(p - F.col("actual"))).alias("mae"))


# --- per-league and universal models ------------------------------------------------------

def league_frame(spark: SparkSession, root: str, as_of=None) -> tuple[DataFrame, list]:
    """Pre-match rows with a stratified split and one 0/1 flag per league, and the leagues' ids."""
    base = ml.stratified_split(load_prematch(spark, root, as_of), "outcome")
    leagues = [r[0] for r in read_table(spark, root, "leagues").select("league_id").where("league_id is not null").distinct().orderBy("league_id").collect()]
    return ml.laid_out(base.withColumns(league_flags(leagues))), leagues


def league_flags(leagues) -> dict:
    """One column per league; an unseen league has 0 in all of them."""
    return {f"league_{lid}": F.coalesce((F.col("league_id") == lid).cast("double"), F.lit(0.0)) for lid in leagues}


LEAGUE_ROWS = 100_000  # training rows of a league that one task fits
GROUP_MODEL = "league_id long, weights array<array<double>>, intercepts array<double>"


def fit_leagues(frame: DataFrame, leagues) -> tuple[dict[str, Trained], DataFrame]:
    """Logistic outcome models of many leagues in one job, and their test predictions."""
    rows = frame.filter(F.col("league_id").isin(leagues)).withColumn("label", ml.outcome_index())
    found = fit_groups(rows.filter(F.col("part") == "train"), "league_id", FEATURES, PENALTIES).collect()
    trained = {f"outcome_league_{r['grp']}": Trained({}, FEATURES, dict(zip(FEATURES, zip(r["mean"], r["deviation"]))), settings={
        "learner": "logistic", "reg": r["reg"], "weights": r["weights"], "intercepts": r["intercepts"]}) for r in found}
    table = frame.sparkSession.createDataFrame([(r["grp"], r["weights"], r["intercepts"]) for r in found], GROUP_MODEL)
    scored = group_probabilities(rows.filter(F.col("part") == "test"), table, "league_id", FEATURES, PROBABILITIES)
    preds = shared(scored.select("match_id", "league_id", F.col("outcome").alias("actual"), likeliest(PROBABILITIES).alias("predicted")))
    pairs = {}
    for r in preds.groupBy("league_id", "actual", "predicted").count().collect():
        pairs.setdefault(r[0], {})[r[1], r[2]] = r[3]
    for r in found:
        trained[f"outcome_league_{r['grp']}"].metrics = metrics_of(pairs.get(r["grp"], {}))
    return trained, preds


def save_league_models(spark: SparkSession, root: str, as_of=None, leagues=None, min_train_rows: int = 50, learner: str = "logistic") -> DataFrame:
    """Fit one outcome model per league with enough training rows and a universal one; save them with their test accuracy.

    Returns every model's test predictions: league_id, model ('league' or 'universal'), actual and predicted.
    """
    frame, known = league_frame(spark, root, as_of)
    counts = {r[0]: r[1] for r in frame.filter(F.col("part") == "train").groupBy("league_id").count().collect()}
    wanted = [lid for lid in (leagues or known) if counts.get(lid, 0) >= min_train_rows]
    together = [lid for lid in wanted if learner == "logistic" and counts[lid] <= LEAGUE_ROWS]
    alone = [lid for lid in wanted if lid not in set(together)]
    fits = [lambda lid=lid: fit_outcome(frame.filter(F.col("league_id") == lid), learner=learner) for lid in alone]
    fits.append(lambda: fit_outcome(frame, features=FEATURES + tuple(league_flags(known)), learner=learner))
    trained = dict(zip([*(f"outcome_league_{lid}" for lid in alone), "outcome_universal"], ml.fit_all(fits)))
    for t, found in zip(trained.values(), ml.fit_all([lambda t=t: outcome_metrics(t.predictions) for t in trained.values()])):
        t.metrics = found
    ids = frame.select("match_id", "league_id")
    parts = [t.predictions.join(ids, "match_id").select("league_id", F.lit("universal" if name == "outcome_universal" else "league").alias("model"), "actual", "predicted")
             for name, t in trained.items()]
    if together:
        more, preds = fit_leagues(frame, together)
        trained = more | trained
        parts.append(preds.select("league_id", F.lit("league").alias("model"), "actual", "predicted"))
    runs_for(spark, root).save(trained, frame)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def train_league_models(spark: SparkSession, root: str, leagues=None, min_train_rows: int = 50, learner: str = "logistic") -> DataFrame:
    """Accuracy per league of its own outcome model and of the universal one, on the same test rows."""
    out = save_league_models(spark, root, None, leagues, min_train_rows, learner)
    agg = out.groupBy("league_id", "model").agg(F.count(F.lit(1)).alias("rows"), F.sum((F.col("predicted") == F.col("actual")).cast("long")).alias("correct"))
    return agg.select("league_id", "model", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"))


def compare_outcome_models(spark: SparkSession, root: str) -> DataFrame:
    """Three kinds of outcome model on all leagues together, each saved and logged, ranked by test accuracy."""
    frame, leagues = league_frame(spark, root)
    kinds = {"logistic_regression": "logistic", "random_forest": "random_forest", "gradient_boosting": "boosted"}
    features = FEATURES + tuple(league_flags(leagues))
    trained = dict(zip(kinds, ml.fit_all([lambda k=k: fit_outcome(frame, features, k) for k in kinds.values()])))
    for t, found in zip(trained.values(), ml.fit_all([lambda t=t: outcome_metrics(t.predictions) for t in trained.values()])):
        t.metrics = found
    runs_for(spark, root).save(trained, frame)
    total, train = frame.agg(F.count(F.lit(1)), F.count_if(F.col("part") == "train")).first()
    metrics = ("accuracy", "precision_macro", "recall_macro", "f1_score_macro", "home_win_f1", "draw_f1", "away_win_f1")
    ranked = sorted(trained, key=lambda name: (-trained[name].metrics["accuracy"], name))
    rows = [(name, total, train, total - train, *[float(trained[name].metrics[m]) for m in metrics], k, k == 1) for k, name in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "model_name string, total_samples long, train_samples long, test_samples long, "
                                 + ", ".join(f"{m} double" for m in metrics) + ", rank int, best boolean")


# --- walking forward ----------------------------------------------------------------------

def walk_forward_backtest(spark: SparkSession, root: str, least_rows: int = 50, trees: int = 100, depth: int = 8, leaf: int = 5) -> DataFrame:
    """Every match predicted by a forest trained on all matches of earlier months, for months with ``least_rows`` earlier matches."""
    frame = ml.laid_out(load_prematch(spark, root).withColumn("month", F.trunc(F.to_date("kickoff"), "month")))
    sizes = sorted((r["month"], r["count"]) for r in frame.where("month is not null").groupBy("month").count().collect())
    months, before = [], 0
    for month, n in sizes:
        if before >= least_rows:
            months.append((month, before))
        before += n
    params = {"trees": trees, "depth": depth, "leaf": leaf}

    def judge(month, rows):
        part = F.when(F.col("month") < F.lit(month), "train").when(F.col("month") == F.lit(month), "test")
        preds = fit_outcome(frame.withColumn("part", part).where("part is not null"), learner="random_forest", **params).predictions
        return preds.select("match_id", F.lit(month).alias("month"), F.lit(rows).cast("long").alias("train_rows"), "actual", "predicted", *PROBABILITIES)

    parts = ml.fit_all([lambda m=m, n=n: judge(m, n) for m, n in months])
    out = spark.createDataFrame([], "match_id long, month date, train_rows long, actual string, predicted string, prob_home double, prob_draw double, prob_away double")
    for part in parts:
        out = out.unionByName(part)
    return out


def backtest_accuracy(predictions: DataFrame) -> DataFrame:
    """Matches predicted, right ones and accuracy per month, and overall in the row without a month."""
    right = (F.col("actual") == F.col("predicted")).cast("long")
    return (predictions.rollup("month").agg(F.count(F.lit(1)).alias("matches"), F.sum(right).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("matches")))


# --- stacking -----------------------------------------------------------------------------

def train_stacked_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Goal-forest predictions (in-sample on training rows) feeding an outcome forest."""
    t = fit_goal_forest(split_frame(spark, root))
    stage1 = apply_goal_models(t, t.predictions).withColumn("pred_diff", F.col("pred_home") - F.col("pred_away"))
    inputs = ("pred_home", "pred_away", "pred_total", "pred_diff")
    s2 = ml.assemble(stage1.drop("features"), inputs, "stack").withColumn("label", ml.outcome_index())
    model = Forest("label", 100, 12, 1, classify=True, seed=ml.SEED, inputs="stack").fit(s2.filter(F.col("part") == "train"))
    scored = model.transform(s2.filter(F.col("part") == "test"))
    labels = F.array(*[F.lit(x) for x in ml.OUTCOME_LABELS])
    return scored.select("match_id", F.col("outcome").alias("actual"), labels[F.col("prediction").cast("int")].alias("predicted"),
                         *inputs)


# --- tuning and validation ----------------------------------------------------------------

GRID = {"trees": (100, 200, 300), "depth": (10, 15, 20, 25), "leaf": (1, 2, 4)}


def fold_accuracies(ready: DataFrame, fold: int, leaf: int) -> dict:
    """Accuracy on ``fold`` of the forests of GRID with ``leaf``, by trees and depth.  The largest one holds all others, so it alone is grown."""
    model = ml.classifier("random_forest", trees=max(GRID["trees"]), depth=max(GRID["depth"]), leaf=leaf).fit(ready.filter(F.col("fold") != fold))
    scored = model.nested(ready.filter(F.col("fold") == fold), GRID["trees"], GRID["depth"])
    pairs = list(itertools.product(GRID["trees"], GRID["depth"]))
    return dict(zip(pairs, scored.agg(*[F.avg((F.col("nested")[i] == F.col("label")).cast("double")) for i in range(len(pairs))]).first()))


def grid_search(spark: SparkSession, root: str, folds: int = 3) -> DataFrame:
    """Cross-validated accuracy of every forest setting on the training part; the best is chosen."""
    split = split_frame(spark, root)
    train = split.filter(F.col("part") == "train")
    folded = ml.stratified_folds(train, "outcome", folds)
    ready, _ = _prepared(ml.laid_out(folded).withColumn("part", F.lit("train")), FEATURES)
    ready = ready.withColumn("label", ml.outcome_index())
    # one forest at a time: each fills the cluster, and the largest ones are big
    found = {leaf: [fold_accuracies(ready, fold, leaf) for fold in range(1, folds + 1)] for leaf in GRID["leaf"]}
    rows = [(trees, depth, leaf, sum(f[trees, depth] or 0.0 for f in found[leaf]) / folds) for trees, depth, leaf in itertools.product(*GRID.values())]
    best = max(rows, key=lambda r: (r[3], -r[0], -r[1], -r[2]))
    t = fit_outcome(split, learner="random_forest", **dict(zip(GRID, best)))
    t.metrics = {**outcome_metrics(t.predictions), "mean_fold_accuracy": best[3]}
    runs_for(spark, root).save({"outcome_tuned": t}, split)
    out = [(a, b, c, m, (a, b, c) == best[:3]) for a, b, c, m in rows]
    return spark.createDataFrame(out, "num_trees int, max_depth int, min_rows_per_leaf int, mean_accuracy double, chosen boolean")


def cross_validate(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Stratified five-fold accuracy of a forest (100 trees, depth 10), with mean +/- two deviations."""
    base = ml.laid_out(ml.stratified_folds(load_prematch(spark, root), "outcome", folds))
    ready = ml.assemble(base, FEATURES).withColumn("label", ml.outcome_index())

    def one(k):
        model = ml.classifier("random_forest", trees=100, depth=10, leaf=1).fit(ready.filter(F.col("fold") != k))
        s = model.transform(ready.filter(F.col("fold") == k))
        r = s.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
        return (k, int(r["n"]), float(r["a"]))

    res = ml.fit_all([lambda k=k: one(k) for k in range(1, folds + 1)])
    accs = [a for _, _, a in res]
    mean = sum(accs) / len(accs)
    sd = (sum((a - mean) ** 2 for a in accs) / len(accs)) ** 0.5
    rows = [(k, n, a, None, None) for k, n, a in res] + [(0, sum(n for _, n, _ in res), mean, mean - 2 * sd, mean + 2 * sd)]
    return spark.createDataFrame(rows, "fold int, rows bigint, accuracy double, low double, high double")


def _importance_rows(model, features) -> list:
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    return [(f, float(v) / total) for f, v in zip(features, imp)]


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The outcome forest's feature importances ranked, with Elo and odds features marked."""
    t = fit_outcome(split_frame(spark, root), learner="random_forest")
    rows = _importance_rows(t.models["outcome"], t.features)
    df = spark.createDataFrame(rows, "feature string, importance double")
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"),
                     F.col("feature").contains("elo").alias("is_elo"),
                     (F.col("feature").contains("odds") | F.col("feature").contains("prob_norm")).alias("is_odds"))


def odds_reliance(importance: DataFrame) -> bool:
    """True when more than 3 of the 10 most important features are odds features."""
    return importance.filter((F.col("rank") <= 10) & F.col("is_odds")).count() > 3


def retrain_top_features(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Test accuracy of the outcome forest on all features and refitted on its ten most important."""
    split = split_frame(spark, root)
    full = fit_outcome(split, learner="random_forest")
    ranked = sorted(_importance_rows(full.models["outcome"], full.features), key=lambda r: (-r[1], r[0]))
    top_features = tuple(f for f, _ in ranked[:top])
    reduced = fit_outcome(split, features=top_features, learner="random_forest")
    rows = []
    for name, t in (("all", full), ("top10", reduced)):
        r = t.predictions.agg(F.count(F.lit(1)).alias("n"),
                              F.sum((F.col("actual") == F.col("predicted")).cast("long")).alias("c")).first()
        rows.append((name, len(t.features), int(r["n"]), int(r["c"]), r["c"] / r["n"] if r["n"] else 0.0))
    return spark.createDataFrame(rows, "model string, features int, test_rows bigint, correct bigint, accuracy double")
