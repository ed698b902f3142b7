"""Boosted trees grown by Spark, several models side by side.

Every tree corrects the ones before it, so trees cannot be grown at once.  Instead, all models on the same rows take each
level of their trees in one pass: tasks add up histograms of their rows, and only these sums meet to pick the splits.  Few
rows (up to ``TASK_ROWS``) need no passes at all: each model then grows in one task.

Losses and steps are MLlib's.  Sums are whole numbers, so a model does not depend on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from matchframe.operators.forest import BINS, best_splits, binned, choices, cutoffs, matrix, mixed
from matchframe.operators.indexing import ensure_checkpoint_dir

TASK_ROWS = 100_000     # a block of rows, and the most that one task boosts alone
KEPT_ROUNDS = 25        # rounds between checkpoints of the rows' state
COUNT, UNITS = 1 << 36, 1 << 17  # a row adds COUNT plus its slope in units: both sums of a block fit one exact double


@dataclass
class Boosted:
    """Settings of boosted trees; ``fit`` and the model's ``transform`` work as MLlib's do.  With ``classify`` labels are 0 and 1."""
    label: str
    rounds: int = 100
    depth: int = 5
    step: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    classify: bool = False
    prediction: str = "prediction"
    seed: int = 42
    inputs: str = "features"
    key: str = "match_id"

    def fit(self, train: DataFrame) -> "BoostedModel":
        return fit_boosted([self], train)[0]


class Growing:
    """A tree under way.  Nodes lie as in a heap; where a node is not split, all of its rows go left."""

    def __init__(self, settings: Boosted, width: int, round: int):
        self.settings, self.width, self.round, self.level = settings, width, round, 0
        self.feature, self.split = np.zeros(2**settings.depth - 1, np.int16), np.full(2**settings.depth - 1, 255, np.uint8)
        self.slot, self.counted, self.whole, self.total, self.gain = np.zeros(1, np.int64), None, None, None, np.zeros(width)

    def view(self):
        """What tasks need to add up the next level; None when the tree is grown."""
        return None if self.level == self.settings.depth else (self.feature, self.split, self.level, self.slot)

    def advance(self, sums: np.ndarray) -> None:
        """Split the nodes of a level; ``sums`` by counted node, feature, (rows, slopes) and bin."""
        s = self.settings
        if self.level:  # only the smaller child is counted, the other one is the rest of their parent
            hist, nodes = np.concatenate([sums, self.whole - sums]), np.concatenate([self.counted, self.counted ^ 1])
        else:
            hist, nodes = sums, np.zeros(1, np.int64)
            self.total = hist[:, 0].sum(axis=2)
        place = np.arange(len(nodes))
        columns = choices(self.width, int(np.ceil(s.feature_share * self.width)), len(nodes), s.seed, self.round, self.level)
        column, last, gain = best_splits(hist if columns.shape[1] == self.width else hist[place[:, None], columns], 1)
        won = np.flatnonzero(gain > 0)
        feature, last, nodes, hist = columns[won, column[won]], last[won], nodes[won], hist[won]
        np.add.at(self.gain, feature, gain[won])
        first = 2**self.level - 1
        self.feature[first + nodes], self.split[first + nodes] = feature, last
        left = np.cumsum(hist[place[:len(won)], feature], axis=2)[place[:len(won)], :, last]
        below = np.zeros((2 * len(self.total), 2))
        below[::2] = self.total
        below[2 * nodes], below[2 * nodes + 1] = left, self.total[nodes] - left
        self.counted = 2 * nodes + (2 * left[:, 0] > self.total[nodes, 0])
        self.whole, self.total, self.level = hist, below, self.level + 1
        self.slot = np.full(len(below), -1)
        self.slot[self.counted] = np.arange(len(nodes))
        if not len(nodes):
            while self.level < s.depth:
                self.total, self.level = np.stack([self.total, np.zeros_like(self.total)], axis=1).reshape(-1, 2), self.level + 1

    def tree(self, unit: float) -> dict:
        weight = unit * (self.settings.step if self.round else 1.0)
        return {"feature": self.feature, "split": self.split, "value": weight * self.total[:, 1] / np.maximum(self.total[:, 0], 1)}


def reached(feature: np.ndarray, split: np.ndarray, levels: int, x: np.ndarray) -> np.ndarray:
    """Place within its level of the node that each column of ``x`` reaches after ``levels`` steps."""
    at, flat, place = np.zeros(x.shape[1], np.int64), x.reshape(-1), np.arange(x.shape[1])
    for level in range(levels):
        node = at + (2**level - 1)
        at = 2 * at + ((x[feature[0]] if not level else flat[feature[node] * np.int64(x.shape[1]) + place]) > split[node])
    return at


def slopes(s: Boosted, round: int, y: np.ndarray, f: np.ndarray) -> np.ndarray:
    """What the next tree fits: the labels at first, then the loss's descent at the present predictions."""
    if not round:
        return y
    return 4 * y / (1 + np.exp(2 * y * f)) if s.classify else 2 * (y - f)


def moved(settings: list, trees: list, block: tuple) -> tuple:
    """A block of rows with the last round's trees added to its predictions."""
    x, y, keys, f = block
    f = f.copy()
    for i, tree in enumerate(trees):
        if tree:
            f[i] += tree["value"][reached(tree["feature"], tree["split"], settings[i].depth, x)]
    return x, y, keys, f


def added(settings: list, units: list, round: int, views: list, blocks) -> list:
    """Per model: sums by counted node, feature, (rows, slopes) and bin over ``blocks``."""
    out = [None] * len(settings)
    for x, y, keys, f in blocks:
        for i, (s, view) in enumerate(zip(settings, views)):
            if view is None:
                continue
            feature, split, level, slot = view
            node = slot[reached(feature, split, level, x)]
            used = node >= 0
            if s.row_share < 1:
                used &= mixed(keys, round, s.seed) >> np.uint64(48) < s.row_share * (1 << 16)
            used = np.flatnonzero(used)
            packed = COUNT + np.clip(np.rint(slopes(s, round, y[i][used], f[i][used]) / units[i]), -UNITS, UNITS)
            start, nodes = node[used] * BINS, int(slot.max()) + 1
            sums = np.stack([np.bincount(start + values[used], packed, nodes * BINS).reshape(nodes, BINS) for values in x], axis=1)
            rows = np.rint(sums / COUNT)
            sums = np.stack([rows, sums - rows * COUNT], axis=2)
            out[i] = sums if out[i] is None else out[i] + sums
    return out


def boost(settings: list, width: int, units: list, sums) -> list:
    """Trees and gains of each model; ``sums(round, trees, views)`` first adds the last round's ``trees``, if any, to the rows' predictions."""
    models, last = [([], np.zeros(width)) for _ in settings], None
    for round in range(max(s.rounds for s in settings)):
        growing = [Growing(s, width, round) if round < s.rounds else None for s in settings]
        while any(views := [g and g.view() for g in growing]):
            for g, view, found in zip(growing, views, sums(round, last, views)):
                if view:
                    g.advance(found)
            last = None
        last = [g and g.tree(unit) for g, unit in zip(growing, units)]
        for (trees, gain), g, tree in zip(models, growing, last):
            if tree:
                trees.append(tree)
                gain += g.gain
    return models


def boost_in_task(settings: list, width: int, units: list, rows) -> list:
    """One model per key of ``rows`` (model, block), grown where its rows are."""
    found = {}
    for i, block in rows:
        found.setdefault(i, []).append(block)
    for i, blocks in found.items():
        x, y, keys, f = (np.concatenate(part, axis=-1) for part in zip(*blocks))
        state = [(x, y[i:i + 1], keys, f[i:i + 1])]

        def sums(round, trees, views):
            if trees:
                state[0] = moved(settings[i:i + 1], trees, state[0])
            return added(settings[i:i + 1], units[i:i + 1], round, views, state)

        yield i, boost(settings[i:i + 1], width, units[i:i + 1], sums)[0]


def boost_in_passes(settings: list, width: int, units: list, blocks) -> list:
    """All models together, with one pass over the rows per level."""
    state = [blocks]

    def sums(round, trees, views):
        if trees:
            before, state[0] = state[0], state[0].map(partial(moved, settings, trees)).persist(StorageLevel.MEMORY_AND_DISK)
            if round % KEPT_ROUNDS == 0:
                state[0].checkpoint()
        parts = state[0].mapPartitions(lambda rows: [added(settings, units, round, views, rows)]).collect()
        if trees:
            before.unpersist()
        return [sum(p for p in part if p is not None) if view else None for view, part in zip(views, zip(*parts))]

    models = boost(settings, width, units, sums)
    state[0].unpersist()
    return models


def packer(edges: list):
    """mapInArrow function: rows (x, y, k) as blocks of bins, labels and keys."""
    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                block = [binned(matrix(batch.column("x")), edges), matrix(batch.column("y")), batch.column("k").to_numpy(zero_copy_only=False)]
                yield pa.RecordBatch.from_arrays([pa.array([b.tobytes()]) for b in block], ["x", "y", "k"])
    return pack


def unpacked(width: int, models: int, rows):
    """Blocks of up to TASK_ROWS rows: bins, labels, keys and predictions so far."""
    def block(parts):
        x, y, keys = (np.concatenate(part, axis=-1) for part in zip(*parts))
        return x, y, keys, np.zeros(y.shape)

    parts, size = [], 0
    for r in rows:
        keys = np.frombuffer(r["k"], np.uint64)
        if parts and size + len(keys) > TASK_ROWS:
            yield block(parts)
            parts, size = [], 0
        parts.append((np.frombuffer(r["x"], np.uint8).reshape(width, -1), np.frombuffer(r["y"]).reshape(models, -1), keys))
        size += len(keys)
    if parts:
        yield block(parts)


def fit_boosted(settings: list, train: DataFrame) -> list:
    """The models of several settings (alike in inputs and key) on the same rows."""
    first, n = settings[0], len(settings)
    labels = [2 * F.col(s.label).cast("double") - 1 if s.classify else F.col(s.label).cast("double") for s in settings]
    rows = train.select(vector_to_array(first.inputs).alias("x"), F.array(*labels).alias("y"), F.xxhash64(first.key).alias("k"))
    size, width, *most = rows.agg(F.count(F.lit(1)), F.max(F.size("x")), *[F.max(F.abs(F.col("y")[i])) for i in range(n)]).first()
    if not size:
        raise ValueError("no rows to train on")
    edges, units = cutoffs(rows, width), [4 * (1.0 if s.classify else m or 1.0) / UNITS for s, m in zip(settings, most)]
    sc = train.sparkSession.sparkContext
    packed = rows.mapInArrow(packer(edges), "x binary, y binary, k binary")
    if size <= TASK_ROWS:
        blocks = packed.rdd.mapPartitions(partial(unpacked, width, n)).flatMap(lambda block: [(i, block) for i in range(n)])
        found = dict(blocks.partitionBy(n, int).mapPartitions(partial(boost_in_task, settings, width, units)).collect())
    else:
        ensure_checkpoint_dir(train.sparkSession)
        blocks = packed.repartition(sc.defaultParallelism).rdd.mapPartitions(partial(unpacked, width, n)).persist(StorageLevel.MEMORY_AND_DISK)
        found = dict(enumerate(boost_in_passes(settings, width, units, blocks)))
    return [BoostedModel(s, edges, *found[i]) for i, s in enumerate(settings)]


class BoostedModel:
    """Grown boosted trees."""

    def __init__(self, settings: Boosted, edges: list, trees: list, gain: np.ndarray):
        self.settings, self.edges, self.trees, self.gain = settings, edges, trees, gain

    @property
    def featureImportances(self):
        """Share of each feature in the gains of all trees, as in MLlib."""
        return Vectors.dense(self.gain / (self.gain.sum() or 1.0))

    def transform(self, df: DataFrame) -> DataFrame:
        """Rows with the trees' sum as prediction; for classes, with ``probability`` and the likelier class."""
        s = self.settings
        plan = df.sparkSession.sparkContext.broadcast((self.edges, self.trees))

        @F.pandas_udf("double")
        def total(rows: pd.Series) -> pd.Series:
            edges, trees = plan.value
            if not len(rows):
                return pd.Series([], dtype=float)
            x = binned(np.stack(rows.to_numpy()).T, edges)
            return pd.Series(sum(t["value"][reached(t["feature"], t["split"], s.depth, x)] for t in trees))

        out = df.withColumn(s.prediction, total(vector_to_array(s.inputs)))
        if not s.classify:
            return out
        chance = 1 / (1 + F.exp(-2 * F.col(s.prediction)))
        return out.withColumns({"probability": array_to_vector(F.array(1 - chance, chance)), s.prediction: (F.col(s.prediction) > 0).cast("double")})

    def save(self, path: str) -> None:
        """Write the trees, the settings and the cutoffs as Parquet below ``path``."""
        from pyspark.sql import SparkSession
        spark, s = SparkSession.active(), self.settings
        spark.createDataFrame([(n, *(t[name].tolist() for name in ("feature", "split", "value"))) for n, t in enumerate(self.trees)],
                              "tree int, feature array<int>, split array<int>, value array<double>").coalesce(1).write.parquet(f"{path}/trees")
        spark.createDataFrame([(*vars(s).values(), self.gain.tolist(), [e.tolist() for e in self.edges])],
                              "label string, rounds int, depth int, step double, row_share double, feature_share double, classify boolean, prediction string, seed int, "
                              "inputs string, key string, gain array<double>, edges array<array<double>>").coalesce(1).write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, path: str) -> "BoostedModel":
        from pyspark.sql import SparkSession
        spark = SparkSession.active()
        s = spark.read.parquet(f"{path}/settings").first().asDict()
        edges, gain = [np.array(e, np.float64) for e in s.pop("edges")], np.array(s.pop("gain"))
        kinds = {"feature": np.int16, "split": np.uint8, "value": np.float64}
        trees = [{name: np.array(r[name], kind) for name, kind in kinds.items()} for r in spark.read.parquet(f"{path}/trees").orderBy("tree").collect()]
        return cls(Boosted(**s), edges, trees, gain)
