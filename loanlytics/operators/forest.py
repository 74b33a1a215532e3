"""A bootstrap forest that is grown from counts, one pass over the rows per level of all trees.

A level needs, for each node and each feature it tries, how many rows of either
label lie in each of the feature's bins. Tasks count these over their rows, one
tree after the other; the counts are added up by tree, and each tree's best
splits are found where its counts come together. The driver holds the trees
alone, whose size has a bound, and never a row.

Rows are kept as one byte per feature, and a row's part in each bootstrap sample
follows from its id, so that equal rows and seed give equal trees however the
rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSeed
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32
QUANTILES = 2000
ROWS_AT_A_TIME = 50_000
CELLS_AT_A_TIME = 100_000

#: How often a sample holds a row, by 16 random bits: Poisson(1).
TIMES_DRAWN = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(8)]), (np.arange(1 << 16) + 0.5) / (1 << 16))


class Forest(Estimator, HasFeaturesCol, HasLabelCol, HasSeed):
    """Gini trees on bootstrap samples of the full size, drawn by the rows' ``id``.

    Each split tries the square root of the feature count, rounded up, with 32
    bins a feature. A row whose features are all finite numbers is expected.
    """

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "most splits from the root to a leaf", TypeConverters.toInt)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode", "least sampled rows of a node", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", seed=0, numTrees=100, maxDepth=10, minInstancesPerNode=1):
        super().__init__()
        self._set(**self._input_kwargs)

    def setNumTrees(self, value: int) -> Forest:
        return self._set(numTrees=value)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        rows = dataset.select(
            F.xxhash64(F.lit(self.getSeed()), "id").alias("draw"),
            vector_to_array(F.col(self.getFeaturesCol())).alias("x"), F.col(self.getLabelCol()).cast("int").alias("y"))
        cuts = cut_points(rows)
        packed = rows.mapInArrow(_packer(cuts), "draws binary, x binary, y binary").persist()
        try:
            feature, cut, share = _grow(packed, len(cuts), self.getOrDefault("numTrees"), self.getOrDefault("maxDepth"),
                                        self.getOrDefault("minInstancesPerNode"), self.getSeed())
        finally:
            packed.unpersist()
        values = np.full((len(cuts), BINS), np.inf)  # a node past the last cut is a leaf: all rows go left
        for i, found in enumerate(cuts):
            values[i, :len(found)] = found
        return ForestModel(feature, values[feature, cut], share)._set(featuresCol=self.getFeaturesCol())


class ForestModel(Model, HasFeaturesCol, MLWritable, MLReadable):
    """Complete binary trees, level by level; a leaf above the last level sends all rows to the left."""

    def __init__(self, feature: np.ndarray, threshold: np.ndarray, share: np.ndarray):
        super().__init__()
        self.feature, self.threshold, self.share = feature, threshold, share

    def _transform(self, dataset: DataFrame) -> DataFrame:
        @F.pandas_udf("double")
        def share_of_good(x: pd.Series) -> pd.Series:
            return pd.Series(np.concatenate([
                np.take_along_axis(self.share, leaf.T, axis=1).mean(axis=0) for leaf in self._leaves(x)] or [[]]))

        scored = dataset.withColumn("_good", share_of_good(vector_to_array(F.col(self.getFeaturesCol()))))
        return scored.withColumn("probability", array_to_vector(F.array(1 - F.col("_good"), "_good"))).withColumn(
            "prediction", (F.col("_good") > 0.5).cast("double")).drop("_good")

    def leaves(self, features: str) -> F.Column:
        """For each tree, the number of the leaf that a row's feature vector reaches."""
        @F.pandas_udf("array<int>")
        def reached(x: pd.Series) -> pd.Series:
            return pd.Series([leaf for part in self._leaves(x) for leaf in part.astype(np.int32)], dtype=object)

        return reached(vector_to_array(F.col(features)))

    def _leaves(self, x: pd.Series) -> Iterator[np.ndarray]:
        """Leaves by row and tree, for some rows at a time."""
        trees, splits = self.feature.shape
        first, step = np.arange(trees) * splits, max(1, CELLS_AT_A_TIME // trees)
        for start in range(0, len(x), step):
            values = np.stack(x.iloc[start:start + step].to_list())
            row = np.arange(len(values))[:, None] * values.shape[1]
            node = np.zeros((len(values), trees), np.intp)
            for level in range((splits + 1).bit_length() - 1):
                at = node + (first + (1 << level) - 1)
                node = 2 * node + (values.take(row + self.feature.take(at)) > self.threshold.take(at))
            yield node

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        trees = [(i, *[part[i].tolist() for part in (self.model.feature, self.model.threshold, self.model.share)])
                 for i in range(len(self.model.share))]
        self.sparkSession.createDataFrame(
            trees, "tree int, feature array<int>, threshold array<double>, share array<double>").coalesce(1).write.parquet(f"{path}/trees")


class _ModelReader(MLReader):
    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        trees = self.sparkSession.read.parquet(f"{path}/trees").orderBy("tree").collect()
        model = ForestModel(*[np.array([tree[part] for tree in trees]) for part in ("feature", "threshold", "share")])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def cut_points(rows: DataFrame) -> list[np.ndarray]:
    """For each feature in ``x``, up to 31 values between observed ones that deal the rows to bins of like size."""
    first = rows.first()
    if first is None:
        raise ValueError("a forest needs at least one row to learn from")
    names = [f"x{i}" for i in range(len(first["x"]))]
    columns = rows.select(*[F.col("x")[i].alias(name) for i, name in enumerate(names)])
    found = []
    for quantiles in columns.approxQuantile(names, [i / QUANTILES for i in range(QUANTILES + 1)], 0.5 / QUANTILES):
        values = np.unique(quantiles)
        below = values if len(values) <= BINS else np.unique([quantiles[i * QUANTILES // BINS] for i in range(1, BINS)])
        below = below[below < values[-1]]
        above = values[np.searchsorted(values, below, side="right")]
        middle = below + (above - below) / 2
        found.append(np.where(middle < above, middle, below))
    return found


def _packer(cuts: list[np.ndarray]):
    """Function that turns rows into one packed row per batch, with each feature as the number of its bin."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
                bins = np.stack([np.searchsorted(found, x[:, i]) for i, found in enumerate(cuts)], axis=1).astype(np.uint8)
                parts = batch["draw"].to_numpy(), bins, batch["y"].to_numpy().astype(np.uint8)
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["draws", "x", "y"])

    return pack


def _grow(packed: DataFrame, n_features: int, n_trees: int, depth: int, least: int,
          seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each split's feature and the number of its cut, by tree and node, and the share of label 1 in each leaf."""
    random = np.random.default_rng(seed)
    factors = random.integers(0, 1 << 63, n_trees, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    feature = np.zeros((n_trees, (1 << depth) - 1), np.int64)
    cut = np.full(feature.shape, BINS - 1)
    share = np.full((n_trees, 1 << depth), 0.5)
    tree, node = np.arange(n_trees), np.zeros(n_trees, np.int64)
    for level in range(max(depth, 1)):
        tried = np.argsort(random.random((len(node), n_features)), axis=1)[:, :ceil(n_features ** 0.5)]
        splits = _best_splits(packed, factors, feature, cut, level, tree, node, tried, least)
        if level == 0:
            share[:, 0] = np.where(splits["n"] > 0, splits["good"] / splits["n"].clip(lower=1), 0.5)
        taken = (splits["place"] >= 0).to_numpy() & (level < depth)
        tree, node, tried, splits = tree[taken], node[taken], tried[taken], splits[taken]
        if not len(node):
            break
        at = node + (1 << level) - 1
        which, place = np.divmod(splits["place"].to_numpy(), BINS)
        feature[tree, at], cut[tree, at] = tried[np.arange(len(node)), which], place
        n = np.stack([splits["n_left"], splits["n"] - splits["n_left"]], axis=1)
        good = np.stack([splits["good_left"], splits["good"] - splits["good_left"]], axis=1)
        tree, node = np.repeat(tree, 2), (2 * node[:, None] + [0, 1]).ravel()
        # should a child be a leaf, its rows end in the leftmost place below it
        share[tree, node << (depth - level - 1)] = (good / n).ravel()
        mixed = ((good > 0) & (good < n) & (n >= 2 * least)).ravel()
        tree, node = tree[mixed], node[mixed]
        if not len(node):
            break
    return feature, cut, share


def _best_splits(packed: DataFrame, factors, feature, cut, level: int, tree, node, tried, least: int) -> pd.DataFrame:
    """One row for each of the given nodes, in order; ``place`` is the feature tried * BINS + the cut, or -1 without a split."""
    starts = np.searchsorted(tree, np.arange(len(factors) + 1))
    upper = (1 << level) - 1
    feature, cut = feature[:, :upper].astype(np.uint16), cut[:, :upper].astype(np.uint8)
    n_tried = tried.shape[1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [row for batch in batches for row in batch.to_pylist()]
        if not kept:
            return
        draws, x, y = (np.frombuffer(b"".join([row[name] for row in kept]), kind)
                       for name, kind in (("draws", np.uint64), ("x", np.uint8), ("y", np.uint8)))
        width = len(x) // len(y)
        for t in np.flatnonzero(np.diff(starts)):
            mine = slice(starts[t], starts[t + 1])
            number = np.full(1 << level, -1)
            number[node[mine]] = np.arange(starts[t + 1] - starts[t])
            own_feature, own_cut, own_tried = feature[t].astype(np.intp), cut[t], tried[mine].astype(np.intp)
            size = len(own_tried) * BINS * 2
            total = np.zeros((n_tried, size))
            for start in range(0, len(y), ROWS_AT_A_TIME):
                times = TIMES_DRAWN.take((draws[start:start + ROWS_AT_A_TIME] * factors[t] >> np.uint64(48)).astype(np.intp))
                row = np.flatnonzero(times)
                first, at = (row + start) * width, np.zeros(len(row), np.intp)
                for above in range(level):
                    i = at + ((1 << above) - 1)
                    at = 2 * at + (x.take(first + own_feature.take(i)) > own_cut.take(i))
                at = number.take(at)
                inside = np.flatnonzero(at >= 0)
                at, first, row = at[inside], first[inside], row[inside]
                weight, label = times.take(row).astype(float), y.take(row + start)
                cell = at * (2 * BINS) + label
                for k in range(n_tried):
                    value = x.take(first + own_tried[:, k].take(at)).astype(np.intp)
                    total[k] += np.bincount(cell + 2 * value, weight, size)
            yield pa.RecordBatch.from_arrays(
                [pa.array([t], pa.int32()), pa.array([total.astype(np.int32).tobytes()], pa.binary())], ["tree", "counts"])

    def split(key: tuple, parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_buffer(), np.int32).astype(np.int64) for part in parts["counts"])
        counts = total.reshape(n_tried, -1, BINS, 2).transpose(1, 0, 2, 3).astype(float)
        left = counts.cumsum(axis=2)
        whole = left[:, :1, -1:]
        right = whole - left
        n_left, n_right, n = left.sum(axis=3), right.sum(axis=3), whole.sum(axis=3)
        purity = (left**2).sum(axis=3) / np.maximum(n_left, 1) + (right**2).sum(axis=3) / np.maximum(n_right, 1)
        purity[(n_left < least) | (n_right < least)] = -1
        purity = purity.reshape(len(purity), -1)
        place, rows = purity.argmax(axis=1), np.arange(len(purity))
        better = purity[rows, place] > ((whole**2).sum(axis=3) / np.maximum(n, 1)).ravel() * (1 + 1e-12)
        chosen = left.reshape(len(left), -1, 2)[rows, place]
        return pa.table({
            "tree": pa.array(np.full(len(rows), key[0].as_py()), pa.int32()), "number": pa.array(rows, pa.int32()),
            "place": pa.array(np.where(better, place, -1), pa.int32()), "n": n.ravel(), "good": whole[:, 0, 0, 1],
            "n_left": chosen.sum(axis=1), "good_left": chosen[:, 1]})

    counted = packed.mapInArrow(count, "tree int, counts binary")
    return counted.groupBy("tree").applyInArrow(
        split, "tree int, number int, place int, n double, good double, n_left double, good_left double").toPandas().sort_values(
        ["tree", "number"], ignore_index=True)
