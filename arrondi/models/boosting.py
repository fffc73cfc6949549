"""Gradient-boosted regression trees from histograms of gradients.

Features are cut into at most ``BINS`` bins once. Every level of a tree then needs only the
sum of gradients and the number of rows per node, feature and bin, which tasks add up over
their rows and exchange; no task sees the rows of another. All tasks of a fit run at the
same time in one barrier stage, so a thousand rounds need one job instead of thousands,
and losing an executor starts the stage anew from the written rows. The number of tasks
follows the number of rows.

A leaf's value is -G / (n + l2) with the sum of gradients G of its n rows, times the
learning rate. A split needs a positive gain; equal gains go to the earlier feature and the
smaller threshold. Nodes are numbered in heap order from the root, 1.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrondi.session import cut_lineage

BINS = 64
# Rows that one task holds; a fit needs as many free cores as it has tasks.
TASK_ROWS = 200_000
TREE_SCHEMA = ("fit int, tree int, node int, depth int, n_samples long, value double, is_leaf boolean, feature int, "
               "threshold double, loss double")


@dataclass(frozen=True)
class BoostParams:
    """Settings of one fit. Without stopping rows all ``rounds`` are run."""

    rounds: int = 1000
    rate: float = 0.1
    depth: int = 6
    l2: float = 3.0
    patience: int = 50


def stopping_round(losses: Sequence[float], patience: int) -> tuple[int, bool]:
    """The best round (from 1) before the first ``patience`` rounds without a lower loss, and whether they ran."""
    best = 0
    for k, loss in enumerate(losses):
        if loss < losses[best]:
            best = k
        elif k - best >= patience:
            return best + 1, True
    return best + 1, False


class _Fit:
    """The rows of one fit in one task, by bin, and what the tasks know together."""

    def __init__(self, x: np.ndarray, y: np.ndarray, learns: np.ndarray, cuts: list[np.ndarray], params: BoostParams, total) -> None:
        self.params, self.total, self.cuts = params, total, cuts
        bins = [np.searchsorted(c, x[:, k]) for k, c in enumerate(cuts)]
        self.bins = np.stack(bins, axis=1) if len(y) else np.zeros((0, len(cuts)), np.int64)
        self.y, self.learns = y, learns
        sums = total(np.array([y[learns].sum(), learns.sum(), (~learns).sum()]))
        self.base, self.stopping = float(sums[0] / max(sums[1], 1)), sums[2]
        self.predicted = np.full(len(y), self.base)

    def _histograms(self, slot: np.ndarray, gradient: np.ndarray, nodes: int) -> np.ndarray:
        used = np.flatnonzero(self.learns & (slot >= 0))
        width = len(self.cuts)
        cell = (slot[used, None] * width + np.arange(width)) * BINS + self.bins[used]
        size = nodes * width * BINS
        sums = np.bincount(cell.ravel(), np.repeat(gradient[used], width), size)
        return self.total(np.stack([sums, np.bincount(cell.ravel(), minlength=size)])).reshape(2, nodes, width, BINS)

    def grow(self) -> list[list]:
        """Grow the next tree and add it to the predictions."""
        p, gradient = self.params, self.predicted - self.y
        node, slot = np.ones(len(self.y), np.int64), np.zeros(len(self.y), np.int64)
        open_nodes, out = [1], {}
        for depth in range(p.depth + 1):
            sums, count = self._histograms(slot, gradient, len(open_nodes))
            all_sums, all_count = sums[:, 0].sum(axis=1), count[:, 0].sum(axis=1)
            left, n_left = np.cumsum(sums, axis=2)[:, :, :-1], np.cumsum(count, axis=2)[:, :, :-1]
            right, n_right = all_sums[:, None, None] - left, all_count[:, None, None] - n_left
            gain = left**2 / (n_left + p.l2) + right**2 / (n_right + p.l2) - (all_sums**2 / (all_count + p.l2))[:, None, None]
            gain[(n_left == 0) | (n_right == 0)] = -1
            best = gain.reshape(len(open_nodes), -1).argmax(axis=1)
            following, next_slot = [], np.full(len(self.y), -1)
            for k, name in enumerate(open_nodes):
                value = -p.rate * all_sums[k] / (all_count[k] + p.l2)
                feature, cut = divmod(int(best[k]), BINS - 1)
                row = [name, depth, int(all_count[k]), value, True, -1, math.nan]
                out[name] = row
                if depth < p.depth and gain[k, feature, cut] > 1e-9 * max(all_sums[k] ** 2, 1e-9):
                    row[4:] = [False, feature, float(self.cuts[feature][cut])]
                    here = np.flatnonzero(slot == k)
                    goes_right = self.bins[here, feature] > cut
                    node[here] = 2 * name + goes_right
                    next_slot[here] = len(following) + goes_right
                    following += [2 * name, 2 * name + 1]
            slot, open_nodes = next_slot, following
            if not following:
                break
        values = np.zeros(2 << p.depth)
        values[[r[0] for r in out.values() if r[4]]] = [r[3] for r in out.values() if r[4]]
        self.predicted += values[node]
        # An inner node gets the mean value of the rows below it, which tells what its split changes.
        for name in sorted(out, reverse=True):
            if not out[name][4]:
                a, b = out[2 * name], out[2 * name + 1]
                out[name][3] = (a[3] * a[2] + b[3] * b[2]) / (a[2] + b[2])
        return list(out.values())

    def run(self) -> Iterator[tuple[int, list, float]]:
        """Yield every round's number, nodes and loss on the stopping rows, until they stop improving."""
        losses = []
        for k in range(self.params.rounds):
            nodes = self.grow()
            error = (self.predicted - self.y)[~self.learns]
            losses.append(math.sqrt(self.total(np.array([(error**2).sum()]))[0] / self.stopping) if self.stopping else math.nan)
            yield k, nodes, losses[-1]
            if self.stopping and stopping_round(losses, self.params.patience)[1]:
                return


def _boost(cuts: dict[int, list[np.ndarray]], params: dict[int, BoostParams]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = BarrierTaskContext.get()
        tasks = len(context.getTaskInfos())

        def total(part: np.ndarray) -> np.ndarray:
            if tasks == 1:
                return part
            sent = context.allGather(base64.b64encode(part.astype("<f8").tobytes()).decode())
            return sum(np.frombuffer(base64.b64decode(x), "<f8").reshape(part.shape) for x in sent)

        held = pa.Table.from_batches(batches, pa.schema([("fit", pa.int32()), ("learns", pa.bool_()), ("y", pa.float64()), ("x", pa.list_(pa.float64()))]))
        fits, learns, y = (held[c].to_numpy() for c in ("fit", "learns", "y"))
        x = held["x"].combine_chunks().flatten().to_numpy().reshape(len(y), -1) if len(y) else np.zeros((0, len(next(iter(cuts.values())))))
        for fit in sorted(cuts):
            of = fits == fit
            rounds = _Fit(x[of], y[of], learns[of], cuts[fit], params[fit], total)
            rows = [[fit, -1, 1, 0, 0, rounds.base, True, -1, math.nan, math.nan]]
            for k, nodes, loss in rounds.run():
                rows.extend([fit, k, *node, loss] for node in nodes)
            if context.partitionId() == 0:
                names = [c.split()[0] for c in TREE_SCHEMA.split(", ")]
                types = [pa.int32()] * 4 + [pa.int64(), pa.float64(), pa.bool_(), pa.int32(), pa.float64(), pa.float64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return run


def fit_boosted_trees(rows: DataFrame, width: int, params: dict[int, BoostParams]) -> DataFrame:
    """Boost trees for all fits of ``rows`` in one job; return their nodes.

    ``rows``: ``fit`` (a key of ``params``), ``row`` (tells a fit's rows apart), ``learns``
    (false for rows that only decide when to stop), ``y`` and ``x``, ``width`` numbers without
    nulls. Tree -1 of a fit is a single leaf with the mean target, to which its other trees
    add. ``loss`` is the root mean squared error of the stopping rows after the tree's round.
    """
    ready = cut_lineage(rows.select(F.col("fit").cast("int"), "row", "learns", F.col("y").cast("double"), "x"), "boosting_rows")
    shares = F.array(*[F.lit(k / BINS) for k in range(1, BINS)])
    found = ready.where("learns").groupBy("fit").agg(*[F.percentile_approx(F.col("x")[k], shares, 10_000).alias(str(k)) for k in range(width)])
    cuts = {}
    for r in found.collect():
        # Cuts fill up with infinity, so that every feature has as many.
        cuts[r["fit"]] = [np.append(c := np.unique(r[str(k)]), np.full(BINS - 1 - len(c), np.inf)) for k in range(width)]
    tasks = min(max(1, math.ceil(ready.count() / TASK_ROWS)), rows.sparkSession.sparkContext.defaultParallelism)
    dealt = ready.repartitionByRange(tasks, "row", "fit").sortWithinPartitions("fit", "row").select("fit", "learns", "y", "x")
    return cut_lineage(dealt.mapInArrow(_boost(cuts, {f: params[f] for f in cuts}), TREE_SCHEMA, barrier=True), "boosted_trees")


def loss_curve(trees: DataFrame) -> DataFrame:
    """The loss of every round, from 1, and whether it is the lowest of its fit, the earliest on a tie."""
    curve = trees.where("tree >= 0 AND node = 1").select("fit", (F.col("tree") + 1).alias("round"), F.col("loss").alias("validation_loss"))
    best = curve.groupBy("fit").agg(F.min_by("round", F.struct("validation_loss", "round")).alias("best"))
    return curve.join(best, "fit").select("fit", "round", "validation_loss", (F.col("round") == F.col("best")).alias("is_best"))


def best_trees(trees: DataFrame) -> DataFrame:
    """The trees of every fit up to its best round."""
    best = loss_curve(trees).where("is_best").select("fit", F.col("round").alias("best"))
    return trees.join(best, "fit").where("tree < best").drop("best")


def score_boosted(rows: DataFrame, trees: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` and the prediction ``predicted`` of rows with ``fit`` and numbers ``x``.

    The trees go to every task: their size is bounded by rounds and depth, not by rows.
    """
    models = {}
    for fit, part in trees.toPandas().groupby("fit"):
        deepest, base = int(part["depth"].max()), float(part.loc[part["tree"] < 0, "value"].iloc[0])
        part = part[part["tree"] >= 0]
        shape = (int(part["tree"].max()) + 1 if len(part) else 0, 2 << deepest)
        feature, threshold, value = np.full(shape, -1, np.int32), np.zeros(shape), np.zeros(shape)
        at = (part["tree"].to_numpy(), part["node"].to_numpy())
        feature[at], threshold[at], value[at] = part["feature"], part["threshold"], part["value"]
        models[int(fit)] = (deepest, base, feature, threshold, value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 500) for b in batches for k in range(0, len(b), 500)):
            fits = batch.column("fit").to_numpy()
            x = batch.column("x").flatten().to_numpy().reshape(len(batch), -1)
            out = np.full(len(batch), np.nan)
            for fit in np.unique(fits).tolist():
                deepest, base, feature, threshold, value = models[fit]
                of = np.flatnonzero(fits == fit)
                tree, node = np.arange(len(feature))[None, :], np.ones((len(of), len(feature)), np.int64)
                for _ in range(deepest):
                    tested = feature[tree, node]
                    right = x[of[:, None], np.maximum(tested, 0)] > threshold[tree, node]
                    node = np.where(tested >= 0, 2 * node + right, node)
                out[of] = base + value[tree, node].sum(axis=1)
            kept = batch.select(list(keys))
            yield pa.record_batch([*kept.columns, pa.array(out)], names=[*keys, "predicted"])

    ready = rows.select(*dict.fromkeys([*keys, "fit", "x"]))
    return ready.mapInArrow(run, rows.select(*keys).schema.add("predicted", "double"))


def boosted_importance(trees: DataFrame, features: Sequence[str]) -> DataFrame:
    """Every feature's share, in percent, of what all splits change in the rows' predictions.

    A split changes its rows' mean value to those of its two sides; the squares of the
    changes are added up over rows. Features without a split get 0.
    """
    nodes = trees.where("tree >= 0").select("fit", "tree", "node", "feature", "n_samples", "value")
    sides = nodes.where("node > 1").select("fit", "tree", F.floor(F.col("node") / 2).cast("int").alias("node"), F.col("n_samples").alias("n"), F.col("value").alias("side"))
    change = F.sum(F.col("n") * (F.col("side") - F.col("value")) ** 2)
    changes = nodes.where("feature >= 0").join(sides, ["fit", "tree", "node"]).groupBy("feature").agg(change.alias("change"))
    names = trees.sparkSession.createDataFrame(list(enumerate(features)), "feature int, name string")
    full = names.join(changes, "feature", "left").select("name", F.coalesce("change", F.lit(0.0)).alias("change"))
    total = full.agg(F.sum("change").alias("total"))
    share = F.when(F.col("total") > 0, 100 * F.col("change") / F.col("total")).otherwise(100 / len(features))
    return full.crossJoin(total).select(F.col("name").alias("feature"), share.alias("importance"))
