"""Random forests grown by Spark, for many deep trees.

Feature values become one of 32 bins, with cutoffs taken from all training rows.  While a node holds many rows, it is
split by histograms: every task adds up its own rows, and the sums of a node meet in one task that picks the split.
Once a node is small, its rows are brought together and the rest of its subtree grows there.  So a deep level costs no
pass over the table, and no task sees more than ``GROUP_ROWS`` (weighted) rows of a tree.  Shallow trees over many rows
are split by histograms to the end, which moves far less than their rows.

Which rows a tree draws follows from the rows' keys alone, so a forest does not depend on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.indexing import shared

BINS = 32
GROUP_ROWS = 100_000
BLOCK_ROWS = 10_000  # rows packed into one record
NODES = 64           # nodes handled at a time: their histograms fit the processor's cache
PACK = float(1 << 26)
FEW = 20             # nodes of up to so many rows are split by sorting them: most of their bins would be empty
SHALLOW, MANY_ROWS = 8, 250_000  # forests this shallow over more rows than that never bring rows together
# how often a tree draws a row: Poisson with mean 1, looked up by 16 random bits
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
TREE = "tree int, node int, feature binary, split binary, child binary, value binary, gain binary"


def mixed(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """64 random bits for each row of ``tree``."""
    z = keys ^ np.uint64(((seed << 32) + tree + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z


def drawn(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often ``tree`` draws each row."""
    return DRAWS[mixed(keys, tree, seed) >> np.uint64(48)]


def choices(features: int, wanted: int, nodes: int, *seed) -> np.ndarray:
    """The features that each of ``nodes`` nodes may split on."""
    if wanted == features:
        return np.broadcast_to(np.arange(features), (nodes, features))
    return np.argpartition(np.random.default_rng(seed).random((nodes, features), np.float32), wanted, axis=1)[:, :wanted]


def counts(node: np.ndarray, nodes: int, y: np.ndarray, weight: np.ndarray, classes: int) -> np.ndarray:
    """What is added up, by statistic and node: rows, and their labels or the rows of each class."""
    if not classes:
        return np.stack([np.bincount(node, weight, nodes), np.bincount(node, weight * y, nodes)])
    found = np.bincount(node * classes + y, weight, nodes * classes).reshape(nodes, classes).T
    return np.concatenate([found.sum(axis=0, keepdims=True), found])


def histograms(x: np.ndarray, node: np.ndarray, columns: np.ndarray, y: np.ndarray, weight: np.ndarray, classes: int, rows=None) -> np.ndarray:
    """Sums by node, allowed feature, statistic (as in ``counts``) and bin; ``x`` has a row per feature, and ``rows`` are the columns of it that count (all)."""
    nodes, wanted = columns.shape
    out = np.empty((nodes, wanted, 1 + (classes or 1), BINS))
    start, flat, place = (node * classes + y if classes else node) * BINS, x.reshape(-1), np.arange(x.shape[1]) if rows is None else rows
    # small whole labels and the rows fit one exact sum
    packed = not classes and len(y) and y.min() >= 0 and weight.sum() * max(1.0, y.max()) < PACK and (y == np.rint(y)).all()
    added = weight * (PACK + y) if packed else weight
    for j in range(wanted):
        key = start + ((x[j] if rows is None else x[j][rows]) if wanted == len(x) else flat[columns[node, j] * x.shape[1] + place])
        found = np.bincount(key, added, nodes * (classes or 1) * BINS).reshape(nodes, -1, BINS)
        if classes:
            out[:, j, 1:] = found
        elif packed:
            out[:, j, 0] = np.floor(found[:, 0] / PACK)
            out[:, j, 1] = found[:, 0] - out[:, j, 0] * PACK
        else:
            out[:, j, 0], out[:, j, 1] = found[:, 0], np.bincount(key, weight * y, nodes * BINS).reshape(nodes, BINS)
    if classes:
        out[:, :, 0] = out[:, :, 1:].sum(axis=2)
    return out


def best_splits(hist: np.ndarray, leaf: int) -> tuple:
    """Per node: place of the best feature, last bin that goes left, and by how much the split lowers the squared error (Gini for classes)."""
    def score(part):
        return np.einsum("nfsb,nfsb->nfb", part[:, :, 1:], part[:, :, 1:]) / np.maximum(part[:, :, 0], 1)

    left = hist.cumsum(axis=3)
    whole = left[..., -1:]
    left = left[..., :-1]
    right = whole - left
    gain = score(left)
    gain += score(right)
    gain -= score(whole)
    gain[(left[:, :, 0] < leaf) | (right[:, :, 0] < leaf)] = 0
    gain = gain.reshape(len(hist), -1)
    at = gain.argmax(axis=1)
    best = gain[np.arange(len(hist)), at]
    return at // (BINS - 1), at % (BINS - 1), np.where(best > 1e-9 * np.maximum(1, whole[:, 0, 0, 0]), best, 0)


def few_splits(x: np.ndarray, start: np.ndarray, size: np.ndarray, columns: np.ndarray, added: np.ndarray, leaf: int, classes: int) -> tuple:
    """``best_splits`` of nodes with up to FEW rows, which lie in ``x`` from ``start`` on; ``added`` has what each row adds, as from ``small_sums``."""
    def score(sums):
        if not classes:
            return np.square((sums >> 8).astype(np.float64)) / np.maximum(rows(sums), 1)
        parts = [(sums >> 8 * k & 255).astype(np.int32) for k in range(classes)]
        return sum(p * p for p in parts) / np.maximum(sum(parts), 1)

    def rows(sums):
        return sum(sums >> 8 * k & 255 for k in range(classes or 1))

    place = start[:, None] + np.arange(size.max())
    beyond = place >= (start + size)[:, None]
    place[beyond] = 0
    rest = np.where(beyond, np.uint32(255 << 24), added[place])
    key = (x.reshape(-1)[columns[:, :, None] * x.shape[1] + place[:, None]].astype(np.uint32) << 24) * ~beyond[:, None] + rest[:, None]
    key.sort(axis=2)
    column = key >> 24
    left = (key & 0xFFFFFF).cumsum(axis=2, dtype=np.uint32)
    whole = left[..., -1:]
    left = left[..., :-1]
    right = whole - left
    gain = score(left)
    gain += score(right)
    gain -= score(whole)
    gain[(column[..., :-1] == column[..., 1:]) | (rows(left) < leaf) | (rows(right) < leaf)] = 0
    gain = gain.reshape(len(start), -1)
    at, node = gain.argmax(axis=1), np.arange(len(start))
    best, wide = gain[node, at], left.shape[2]
    return at // wide, column[node, at // wide, at % wide], np.where(best > 1e-9 * np.maximum(1, rows(whole[:, 0, 0])), best, 0)


def small_sums(y: np.ndarray, weight: np.ndarray, classes: int):
    """What each row adds to its node, packed: 8 bits for the rows of each class, or for the rows and 16 for their labels.  None where that cannot be."""
    if classes > 3 or not len(y) or not classes and (y.min() < 0 or y.max() >= 256 or (y != np.rint(y)).any()):
        return None
    return weight.astype(np.uint32) << (8 * y).astype(np.uint32) if classes else (weight * (1 + 256 * y)).astype(np.uint32)


def grow(x: np.ndarray, y: np.ndarray, weight: np.ndarray, classes: int, depth: int, leaf: int, wanted: int, seed: tuple) -> dict:
    """Grow a subtree level by level.  A leaf is its own child, so walking on from it stays there."""
    y, weight = y.astype(np.int64) if classes else y, weight.astype(np.float64)
    node, rows = np.zeros(x.shape[1], np.int64), np.arange(x.shape[1])  # the rows still under way, as columns of x
    nodes, first, levels, gains, added = 1, 0, [], np.zeros(len(x)), small_sums(y, weight, classes)
    for level in range(depth + 1):
        total = counts(node, nodes, y[rows], weight[rows], classes)
        value = (total[1:] / np.maximum(total[0], 1)).T.astype(np.float32)
        feature, split, child = np.zeros(nodes, np.int16), np.full(nodes, 255, np.uint8), first + np.arange(nodes, dtype=np.int32)
        levels.append((feature, split, child, value))
        spread = np.square(total[1:]).sum(axis=0) < (np.square(total[0]) if classes else np.inf)  # nodes of one class are done
        tried = np.flatnonzero((total[0] >= 2 * leaf) & spread) if level < depth else []
        if not len(tried):
            break
        held = np.bincount(node, minlength=nodes)[tried]
        few = (held <= FEW) & (total[0, tried] < 256) & (added is not None)
        turn, many = np.argsort(np.where(few, held, 0), kind="stable"), np.count_nonzero(~few)  # nodes of few rows come last, by their number
        place = np.full(nodes, -1, np.int16 if nodes < 1 << 15 else np.int64)  # short numbers sort faster
        place[tried[turn]] = np.arange(len(tried))
        node = place[node]
        order = np.argsort(node, kind="stable")[np.count_nonzero(node < 0):]
        rows, node = rows[order], node[order].astype(np.int64)
        x, y, weight, rows, added = x.take(rows, axis=1), y[rows], weight[rows], np.arange(len(rows)), None if added is None else added[rows]
        columns = choices(len(x), wanted, len(tried), *seed, level)
        column, last, gain = np.zeros(len(tried), np.int64), np.zeros(len(tried), np.int64), np.zeros(len(tried))
        start = np.searchsorted(node, np.arange(len(tried) + 1))
        for a in range(0, many, NODES):
            b = min(a + NODES, many)
            part, at = slice(start[a], start[b]), turn[a:b]
            column[at], last[at], gain[at] = best_splits(histograms(x[:, part], node[part] - a, columns[at], y[part], weight[part], classes), leaf)
        for a in range(many, len(tried), 8 * NODES):
            at = turn[a:a + 8 * NODES]
            column[at], last[at], gain[at] = few_splits(x, start[a:a + len(at)], held[at], columns[at], added, leaf, classes)
        node = turn[node]
        won = gain > 0
        if not won.any():
            break
        chosen = columns[np.arange(len(tried)), column]
        np.add.at(gains, chosen[won], gain[won])
        first += nodes
        nodes = 2 * int(won.sum())
        below = 2 * (np.cumsum(won) - 1)
        feature[tried[won]], split[tried[won]], child[tried[won]] = chosen[won], last[won], first + below[won]
        rows = np.flatnonzero(won[node])
        node = node[rows]
        node = below[node] + (x[chosen[node], rows] > last[node])
    feature, split, child, value = (np.concatenate(part) for part in zip(*levels))
    return {"feature": feature, "split": split, "child": child, "value": value, "gain": gains}


def walk(tree: dict, x: np.ndarray, depth: int, at=None, rows=None) -> np.ndarray:
    """Node that each column of ``x``, or each of ``rows`` among them, reaches after at most ``depth`` steps from ``at``, or from the root."""
    place, flat = np.arange(x.shape[1]) if rows is None else rows, x.reshape(-1)
    at = np.zeros(len(place), np.int32) if at is None else at
    for _ in range(depth):
        to = tree["child"][at] + (flat[tree["feature"][at] * np.int64(x.shape[1]) + place] > tree["split"][at])
        if (to == at).all():
            break
        at = to
    return at


def binned(values: np.ndarray, edges: list) -> np.ndarray:
    """Bins of a matrix with a row per feature."""
    return np.stack([np.searchsorted(e, v).astype(np.uint8) for e, v in zip(edges, values)])


def matrix(column) -> np.ndarray:
    """An Arrow list column as a matrix with a row per feature."""
    return np.ascontiguousarray(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).T)


def cutoffs(rows: DataFrame, features: int) -> list:
    """Up to 31 cutoffs per feature that deal all rows into bins of like size; values alike to three digits stay together."""
    def count(batches):
        for batch in batches:
            if batch.num_rows:
                values = matrix(batch.column("x")).astype(np.float32) + np.float32(0)
                cells = (values.view(np.int32) >> 13 << 13).view(np.float32)
                for f, cell in enumerate(cells):
                    found, n = np.unique(cell, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), f, np.int32)), pa.array(found), pa.array(n)], ["f", "cell", "n"])

    found = rows.select("x").mapInArrow(count, "f int, cell float, n long").groupBy("f", "cell").agg(F.sum("n").alias("n")).toPandas().sort_values(["f", "cell"])
    edges = [np.zeros(0)] * features
    for f, part in found.groupby("f"):
        cell, n = part["cell"].to_numpy(np.float64), part["n"].to_numpy(np.int64)
        middle = (cell[1:] + cell[:-1]) / 2
        if len(middle) >= BINS:
            share = np.cumsum(n)[:-1] * BINS // n.sum()
            middle = middle[np.flatnonzero(np.diff(share, prepend=0))][:BINS - 1]
        edges[f] = middle
    return edges


@dataclass
class Forest:
    """Settings of a forest; ``fit`` and the model's ``transform`` work as MLlib's do.  Without ``classify`` it predicts numbers."""
    label: str
    trees: int = 200
    depth: int = 15
    leaf: int = 5
    classify: bool = False
    prediction: str = "prediction"
    seed: int = 42
    inputs: str = "features"
    key: str = "match_id"

    def fit(self, train: DataFrame) -> "ForestModel":
        rows = train.select(vector_to_array(self.inputs).alias("x"), F.col(self.label).cast("double").alias("y"), F.xxhash64(self.key).alias("k"))
        size, most, width = rows.agg(F.count(F.lit(1)), F.max("y"), F.max(F.size("x"))).first()
        if not size:
            raise ValueError("no rows to train on")
        classes = max(2, int(most) + 1) if self.classify else 0
        edges = cutoffs(rows, width)
        wanted = int(np.ceil(np.sqrt(width))) if self.classify else width
        cores = train.sparkSession.sparkContext.defaultParallelism
        blocks = shared(rows.mapInArrow(packer(edges), "x binary, y binary, k binary").repartition(max(1, min(-(-size // BLOCK_ROWS), 4 * cores))))
        tops = self._tops(blocks, size, width, classes, wanted)
        grow_all = self._whole_trees if size <= GROUP_ROWS else self._subtrees
        grown = grow_all(blocks, tops, width, classes, wanted, min(4 * cores, max(1, self.trees)))
        return ForestModel(self, edges, classes, joined(tops, grown, width))

    def _tops(self, blocks: DataFrame, size: int, width: int, classes: int, wanted: int) -> list:
        """Upper parts of all trees, split by histograms until every open node (child -1) is small."""
        k = classes or 1
        tops = [{"feature": np.zeros(1, np.int16), "split": np.full(1, 255, np.uint8), "child": np.zeros(1, np.int32), "value": np.zeros((1, k), np.float32),
                 "gain": np.zeros(width), "rows": np.array([float(size)]), "open": np.array([True])} for _ in range(self.trees)]
        leaf, seed = self.leaf, self.seed
        least = 0 if self.depth <= SHALLOW and size > MANY_ROWS else GROUP_ROWS
        for level in range(self.depth):
            large = {t: np.flatnonzero(top["open"] & (top["rows"] > max(least, 2 * leaf - 1))) for t, top in enumerate(tops)}
            large = {t: nodes for t, nodes in large.items() if len(nodes)}
            if not large:
                break
            plan = blocks.sparkSession.sparkContext.broadcast((large, {t: tops[t] for t in large}))

            def add(batches):
                large, tops = plan.value
                places, columns, total = {}, {}, {}
                for t, nodes in large.items():
                    places[t] = np.full(len(tops[t]["child"]), -1)
                    places[t][nodes] = np.arange(len(nodes))
                    columns[t] = choices(width, wanted, len(nodes), seed, t, level)
                for x, y, keys in unpacked(batches, width):
                    y = y.astype(np.int64) if classes else y
                    for t in large:
                        weight = drawn(keys, t, seed)
                        rows = np.flatnonzero(weight)
                        node = places[t][walk(tops[t], x, level, rows=rows)]
                        rows, node = rows[node >= 0], node[node >= 0]
                        found = histograms(x, node, columns[t], y[rows], weight[rows].astype(np.float64), classes, rows)
                        total[t] = total[t] + found if t in total else found
                for t, found in total.items():
                    found = found[:, :, 1:].astype(np.uint32) if classes else found  # the classes add up to the rows
                    parts = [found[a:a + NODES].tobytes() for a in range(0, len(found), NODES)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(parts), t, np.int32)), pa.array(np.arange(len(parts), dtype=np.int32)), pa.array(parts)],
                                                     ["tree", "part", "sums"])

            def choose(key, table):
                hist = sum(np.frombuffer(h.as_py(), np.uint32 if classes else np.float64).astype(np.float64) for h in table.column("sums")).reshape(-1, wanted, classes or 2, BINS)
                if classes:
                    hist = np.concatenate([hist.sum(axis=2, keepdims=True), hist], axis=2)
                column, last, gain = best_splits(hist, leaf)
                left = [h[c, :, :b + 1].sum(axis=1).tolist() for h, c, b in zip(hist, column, last)]
                n = len(hist)
                return pa.table({"tree": pa.array([key[0].as_py()] * n, pa.int32()), "place": (key[1].as_py() * NODES + np.arange(n)).astype(np.int32),
                                 "column": column.astype(np.int32), "last": last.astype(np.int32), "gain": gain, "left": left, "whole": hist[:, 0].sum(axis=2).tolist()})

            splits = (blocks.mapInArrow(add, "tree int, part int, sums binary").groupBy("tree", "part")
                      .applyInArrow(choose, "tree int, place int, column int, last int, gain double, left array<double>, whole array<double>").collect())
            found = {(r["tree"], r["place"]): r for r in splits}
            for t, nodes in large.items():
                top, columns = tops[t], choices(width, wanted, len(nodes), seed, t, level)
                new = []
                for place, (n, allowed) in enumerate(zip(nodes, columns)):
                    r = found[t, place]
                    top["open"][n] = False
                    whole, left = np.array(r["whole"]), np.array(r["left"])
                    top["value"][n] = whole[1:] / max(whole[0], 1)
                    if r["gain"] > 0:
                        top["feature"][n], top["split"][n], top["child"][n] = allowed[r["column"]], r["last"], len(top["child"]) + len(new)
                        top["gain"][allowed[r["column"]]] += r["gain"]
                        new += [left, whole - left]
                if new:
                    new, first = np.array(new), len(top["child"])
                    for name, more in (("feature", np.zeros(len(new), np.int16)), ("split", np.full(len(new), 255, np.uint8)), ("rows", new[:, 0]),
                                       ("child", first + np.arange(len(new), dtype=np.int32)), ("open", np.full(len(new), True)),
                                       ("value", (new[:, 1:] / np.maximum(new[:, :1], 1)).astype(np.float32))):
                        top[name] = np.concatenate([top[name], more])
                    top.setdefault("level", np.zeros(1, np.int64))
                    top["level"] = np.concatenate([top["level"], np.full(len(new), level + 1)])
            plan.unpersist()
        for top in tops:  # nodes at full depth, and small ones left by the histograms, are leaves
            top["open"] &= (top.get("level", np.zeros(1, np.int64)) < self.depth) & (least > 0)
        return tops

    def _whole_trees(self, blocks: DataFrame, tops: list, width: int, classes: int, wanted: int, tasks: int) -> list:
        """All trees over up to GROUP_ROWS rows: each task gets the rows once and grows its share of the trees."""
        trees, depth, leaf, seed = len(tops), self.depth, self.leaf, self.seed

        def finish(key, table):
            x, y, keys = (np.concatenate(part, axis=-1) for part in zip(*unpacked([table], width)))
            mine, grown = range(key[0].as_py(), trees, tasks), []
            for t in mine:
                weight = drawn(keys, t, seed)
                rows = np.flatnonzero(weight)
                grown.append(grow(x.take(rows, axis=1), y[rows], weight[rows], classes, depth, leaf, wanted, (seed, t, 0, 1)))
            return pa.table({"tree": pa.array(mine, pa.int32()), "node": pa.array([0] * len(mine), pa.int32()),
                             **{name: [tree[name].tobytes() for tree in grown] for name in TREE.replace(" binary", "").split(", ")[2:]}})

        share = F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))
        return blocks.withColumn("share", share).repartitionByRange(tasks, "share").groupBy("share").applyInArrow(finish, TREE).collect()

    def _subtrees(self, blocks: DataFrame, tops: list, width: int, classes: int, wanted: int, tasks: int) -> list:
        """The trees below the open nodes, each grown where its rows meet."""
        if not any(top["open"].any() for top in tops):
            return []
        plan = blocks.sparkSession.sparkContext.broadcast(tops)
        depth, leaf, seed = self.depth, self.leaf, self.seed
        levels = [top.get("level", np.zeros(1, np.int64)) for top in tops]

        def deal(batches):
            for x, y, keys in unpacked(batches, width):
                for t, top in enumerate(plan.value):
                    weight = drawn(keys, t, seed)
                    rows = np.flatnonzero(weight)
                    node = walk(top, x, depth, rows=rows)
                    rows, node = rows[top["open"][node]], node[top["open"][node]]
                    order = np.argsort(node, kind="stable")
                    rows = rows[order]
                    nodes, starts = np.unique(node[order], return_index=True)
                    parts = np.split(rows, starts[1:]) if len(nodes) else []
                    if parts:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(nodes), t, np.int32)), pa.array(nodes.astype(np.int32)), pa.array([x[:, p].tobytes() for p in parts]),
                             pa.array([y[p].tobytes() for p in parts]), pa.array([weight[p].tobytes() for p in parts])], ["tree", "node", "x", "y", "w"])

        def finish(key, table):
            t, n = (k.as_py() for k in key)
            x = np.concatenate([np.frombuffer(v.as_py(), np.uint8).reshape(width, -1) for v in table.column("x")], axis=1)
            y, w = (np.concatenate([np.frombuffer(v.as_py(), kind) for v in table.column(name)]) for name, kind in (("y", np.float64), ("w", np.uint8)))
            tree = grow(x, y, w, classes, depth - int(levels[t][n]), leaf, wanted, (seed, t, n, 1))
            return pa.table({"tree": pa.array([t], pa.int32()), "node": pa.array([n], pa.int32()), **{name: [part.tobytes()] for name, part in tree.items()}})

        grown = (blocks.mapInArrow(deal, "tree int, node int, x binary, y binary, w binary").repartition(tasks, "tree", "node")
                 .groupBy("tree", "node").applyInArrow(finish, TREE).collect())
        plan.unpersist()
        return grown


def packer(edges: list):
    """mapInArrow function: rows (x, y, k) as blocks of bins, labels and keys."""
    def pack(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                block = [binned(matrix(part.column("x")), edges), part.column("y").to_numpy(zero_copy_only=False), part.column("k").to_numpy(zero_copy_only=False)]
                yield pa.RecordBatch.from_arrays([pa.array([b.tobytes()]) for b in block], ["x", "y", "k"])
    return pack


def unpacked(batches, width: int):
    for batch in batches:
        for x, y, k in zip(*(batch.column(name) for name in ("x", "y", "k"))):
            yield np.frombuffer(x.as_py(), np.uint8).reshape(width, -1), np.frombuffer(y.as_py()), np.frombuffer(k.as_py(), np.uint64)


def joined(tops: list, grown: list, width: int) -> list:
    """Whole trees: each subtree's root takes the place of its open node, its other nodes follow behind."""
    below = {}
    for r in sorted(grown, key=lambda r: (r["tree"], r["node"])):
        below.setdefault(r["tree"], []).append(r)
    trees = []
    for t, top in enumerate(tops):
        parts, size = {name: [top[name].copy()] for name in ("feature", "split", "child", "value")}, len(top["child"])
        gain = top["gain"].copy()
        for r in below.get(t, ()):
            sub = {name: np.frombuffer(r[name], top[name].dtype) for name in parts}
            sub["value"] = sub["value"].reshape(len(sub["child"]), -1)
            gain += np.frombuffer(r["gain"])
            child = sub["child"] + np.int32(size - 1)  # the subtree's second node lands at ``size``
            if sub["child"][0] == 0:
                child[0] = r["node"]
            for name in parts:
                values = child if name == "child" else sub[name]
                parts[name][0][r["node"]] = values[0]
                parts[name].append(values[1:])
            size += len(child) - 1
        trees.append({name: np.concatenate(p) for name, p in parts.items()} | {"gain": gain})
    return trees


class ForestModel:
    """A grown forest."""

    def __init__(self, settings: Forest, edges: list, classes: int, trees: list):
        self.settings, self.edges, self.classes, self.trees = settings, edges, classes, trees

    @property
    def featureImportances(self):
        """Mean share of each feature in the trees' gains, as in MLlib."""
        total = sum(t["gain"] / (t["gain"].sum() or 1.0) for t in self.trees)
        return Vectors.dense(total / (total.sum() or 1.0))

    def transform(self, df: DataFrame) -> DataFrame:
        """Rows with the mean of the trees' predictions; for classes, with ``probability`` and the likeliest class."""
        s, classes = self.settings, self.classes
        plan = df.sparkSession.sparkContext.broadcast((self.edges, [{k: v for k, v in t.items() if k != "gain"} for t in self.trees]))

        @F.pandas_udf("array<double>")
        def mean(rows: pd.Series) -> pd.Series:
            edges, trees = plan.value
            if not len(rows):
                return pd.Series([], dtype=object)
            x = binned(np.stack(rows.to_numpy()).T, edges)
            return pd.Series(list(sum(t["value"][walk(t, x, s.depth)].astype(np.float64) for t in trees) / len(trees)))

        out = df.withColumn("_mean", mean(vector_to_array(s.inputs)))
        if not classes:
            return out.withColumn(s.prediction, F.col("_mean")[0]).drop("_mean")
        total = F.aggregate("_mean", F.lit(0.0), lambda a, b: a + b)
        out = out.withColumn("_mean", F.transform("_mean", lambda p: p / total))
        return out.withColumns({"probability": array_to_vector("_mean"), s.prediction: (F.array_position("_mean", F.array_max("_mean")) - 1).cast("double")}).drop("_mean")

    def nested(self, df: DataFrame, trees, depths) -> DataFrame:
        """Rows with ``nested``: the likeliest class by the first ``trees`` trees cut at each of ``depths``, for every pair in that order.

        A tree's draws and choices follow from its number and its nodes alone, so these are the answers of forests grown with those settings.
        """
        plan = df.sparkSession.sparkContext.broadcast((self.edges, [{k: v for k, v in t.items() if k != "gain"} for t in self.trees]))

        @F.pandas_udf("array<double>")
        def likeliest(rows: pd.Series) -> pd.Series:
            edges, grown = plan.value
            if not len(rows):
                return pd.Series([], dtype=object)
            x, total, found = binned(np.stack(rows.to_numpy()).T, edges), [0.0] * len(depths), {}
            for n, t in enumerate(grown, 1):
                at = None
                for d, depth in enumerate(depths):  # ascending, so each walk goes on where the last one ended
                    at = walk(t, x, depth - (depths[d - 1] if d else 0), at)
                    total[d] = total[d] + t["value"][at].astype(np.float64)
                    if n in trees:
                        found[n, d] = total[d].argmax(axis=1).astype(np.float64)
            return pd.Series(list(np.stack([found[n, d] for n in trees for d in range(len(depths))], axis=1)))

        return df.withColumn("nested", likeliest(vector_to_array(self.settings.inputs)))

    def save(self, path: str) -> None:
        """Write the trees and the cutoffs as Parquet below ``path``."""
        from pyspark.sql import SparkSession
        spark, s = SparkSession.active(), self.settings
        rows = [(n, *(bytearray(t[name].tobytes()) for name in ("feature", "split", "child", "value", "gain"))) for n, t in enumerate(self.trees)]
        spark.createDataFrame(rows, TREE.replace("node int, ", "")).write.parquet(f"{path}/trees")
        spark.createDataFrame([(s.label, s.trees, s.depth, s.leaf, s.classify, s.prediction, s.seed, s.inputs, s.key, self.classes, [e.tolist() for e in self.edges])],
                              "label string, trees int, depth int, leaf int, classify boolean, prediction string, seed int, inputs string, key string, classes int, "
                              "edges array<array<double>>").write.parquet(f"{path}/settings")

    @classmethod
    def load(cls, path: str) -> "ForestModel":
        from pyspark.sql import SparkSession
        spark = SparkSession.active()
        s = spark.read.parquet(f"{path}/settings").first().asDict()
        edges, classes = [np.array(e, np.float64) for e in s.pop("edges")], s.pop("classes")
        kinds = {"feature": np.int16, "split": np.uint8, "child": np.int32, "value": np.float32, "gain": np.float64}
        trees = [{name: np.frombuffer(r[name], kind) for name, kind in kinds.items()} for r in spark.read.parquet(f"{path}/trees").orderBy("tree").collect()]
        for t in trees:
            t["value"] = t["value"].reshape(len(t["child"]), -1)
        return cls(Forest(**s), edges, classes, trees)
