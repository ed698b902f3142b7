"""Logistic outcome models of many groups at once: each is fitted in the task that holds its group's rows.

A group's model is a row of weights for plain, unscaled features, so all groups are scored by one join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = 3
NEVER = -1e9  # intercept of an outcome that a group has not seen


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_logistic(x: np.ndarray, label: np.ndarray, reg: float, steps: int = 100) -> np.ndarray:
    """Weights (a row per class, intercept last) with the least mean log loss plus reg / 2 times the squared weights, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    seen = np.unique(label)
    y, size = (label[:, None] == seen).astype(float), x.shape[1]
    ridge = np.r_[np.full(size - 1, reg), 0.0]
    w = np.zeros((len(seen), size))

    def loss(w):
        z = x @ w.T
        top = z.max(axis=1)
        return (np.log(np.exp(z - top[:, None]).sum(axis=1)) + top - (z * y).sum(axis=1)).mean() + (ridge * w**2).sum() / 2

    now = loss(w)
    for _ in range(steps):
        p = softmax(x @ w.T)
        slope = (p - y).T @ x / len(x) + ridge * w
        curve = np.block([[(x * (p[:, k] * ((k == j) - p[:, j]))[:, None]).T @ x / len(x) + (k == j) * np.diag(ridge) for j in range(len(seen))] for k in range(len(seen))])
        # all intercepts may move together; the small term holds them
        step, share = np.linalg.solve(curve + 1e-9 * np.eye(len(curve)), slope.ravel()).reshape(w.shape), 1.0
        while loss(w - share * step) > now and share > 1e-6:
            share /= 2
        w, before, now = w - share * step, now, min(now, loss(w - share * step))
        if before - now < 1e-12:
            break
    out = np.zeros((CLASSES, size))
    out[:, -1] = NEVER
    out[seen.astype(int)] = w
    return out


def fit_groups(rows: DataFrame, group: str, features, penalties, validate_share: float = 0.1) -> DataFrame:
    """One row per group of training rows (``label``, kickoff, match_id and features): scaling, weights, intercepts and penalty.

    The penalty is the one with the best accuracy on the group's latest tenth, the rest fitting; ties go to the stronger.
    """
    def fit(key, table):
        table = table.sort_by([("kickoff", "ascending"), ("match_id", "ascending")])
        x = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
        label = table.column("label").to_numpy()
        mean, deviation = x.mean(axis=0), x.std(axis=0)
        scale = np.where(deviation > 0, deviation, 1.0)
        z, cut = (x - mean) / scale, int(np.floor(len(x) * (1.0 - validate_share)))

        def accuracy(reg):
            w = fit_logistic(z[:cut], label[:cut], reg)
            return (softmax(z[cut:] @ w[:, :-1].T + w[:, -1]).argmax(axis=1) == label[cut:]).mean() if cut < len(z) else 0.0

        reg = max((accuracy(r), r) for r in penalties)[1]
        w = fit_logistic(z, label, reg)
        plain = w[:, :-1] / scale
        return pa.table({"grp": pa.array([key[0].as_py()], pa.int64()), "mean": [mean.tolist()], "deviation": [deviation.tolist()],
                         "weights": [plain.tolist()], "intercepts": [(w[:, -1] - plain @ mean).tolist()], "reg": [float(reg)]})

    x = rows.select(F.col(group).cast("long").alias("grp"), "kickoff", "match_id", "label", F.array(*features).alias("x"))
    return x.groupBy("grp").applyInArrow(fit, "grp long, mean array<double>, deviation array<double>, weights array<array<double>>, intercepts array<double>, reg double")


def group_probabilities(rows: DataFrame, models: DataFrame, group: str, features, names) -> DataFrame:
    """Rows of the groups in ``models`` (group, weights, intercepts) with the probability of each class under ``names``."""
    x = F.array(*[F.col(f).cast("double") for f in features])
    dot = F.transform("weights", lambda w, k: F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.get("intercepts", k), lambda a, b: a + b))
    out = rows.join(F.broadcast(models), group).withColumn("_z", dot).withColumn("_e", F.transform("_z", lambda z: F.exp(z - F.array_max("_z"))))
    total = F.aggregate("_e", F.lit(0.0), lambda a, b: a + b)
    return out.withColumns({name: F.col("_e")[k] / total for k, name in enumerate(names)}).drop("_z", "_e", "weights", "intercepts")
