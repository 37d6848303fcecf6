"""Random-forest regression whose trees grow side by side.

Each flight draws how often it is in each tree's bootstrap sample, by a hash of its key. The sampled flights of a tree are
gathered in one task, which grows the whole tree. Where they are too many for one task, Spark first splits the
tree's upper nodes from sums over all tasks, until every node's flights fit. A feature is compared at the borders of its bins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.models.stats import _stack
from loadcurve.sources.staging import stored

BINS = 32
# Sampled flights of a node that one task holds at most.
PARTITION_ROWS = 50_000
NODE_COLUMNS = "tree int, node long, feature binary, threshold binary, below binary"


def bin_borders(train: DataFrame) -> list[np.ndarray]:
    """Up to ``BINS - 1`` borders for every feature: between all its values if they are few, else between equal shares of flights."""

    def borders(values: pd.DataFrame) -> pd.DataFrame:
        values = values.sort_values("value")
        value, seen = values["value"].to_numpy(), values["count"].to_numpy().cumsum()
        last = np.arange(len(value) - 1)
        if len(value) > BINS:
            wanted = seen[-1] * np.arange(1, BINS) / BINS
            after = np.clip(np.searchsorted(seen, wanted), 1, len(value) - 2)
            last = np.unique(after - (wanted - seen[after - 1] < seen[after] - wanted))
        return pd.DataFrame({"position": values["position"].iloc[:1], "borders": [((value[last] + value[last + 1]) / 2).tolist()]})

    values = train.select(F.posexplode("features").alias("position", "value")).groupBy("position", "value").count()
    found = values.groupBy("position").applyInPandas(borders, "position int, borders array<double>").collect()
    return [np.asarray(r["borders"], dtype=float) for r in sorted(found)]


def bootstrap(train: DataFrame, borders: list[np.ndarray], trees: int, seed: int) -> DataFrame:
    """One row per tree and flight in its sample: ``weight`` times drawn, ``label`` and the ``bins`` of its features."""

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                x = _stack(rows["features"])
                bins = np.stack([np.searchsorted(b, x[:, i]) for i, b in enumerate(borders)], axis=1).astype(np.int8)
                drawn = [np.random.default_rng(k).poisson(1.0, trees).astype(np.int8) for k in rows["key"].to_numpy().view(np.uint64)]
                yield pd.DataFrame({"key": rows["key"], "label": rows["label"], "bins": list(bins), "drawn": drawn})

    keyed = train.select(F.xxhash64(F.lit(seed), "opg_flt_no", "local_dep_dt").alias("key"), F.col("label").cast("double"), "features")
    flights = stored(keyed.mapInPandas(draw, "key long, label double, bins array<tinyint>, drawn array<tinyint>"), "forest-flights")
    return flights.select("key", "label", "bins", F.posexplode("drawn").alias("tree", "weight"), F.lit(1).cast("long").alias("node")).where("weight > 0")


def bin_sums(bins: np.ndarray, node: np.ndarray, nodes: int, weight: np.ndarray, label: np.ndarray) -> Iterator[np.ndarray]:
    """For each feature the flights and the sum of their labels, by node and bin."""
    for column in bins.T:
        place = node * BINS + column
        sums = [np.bincount(place, w, nodes * BINS).reshape(nodes, BINS) for w in (weight, weight * label)]
        yield np.stack(sums)


def best_splits(sums: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Feature and bin after which to split each node for the least squared error; feature -1 where no split lowers it."""
    most = None
    for i, (count, total) in enumerate(sums):
        count, total = count.cumsum(axis=1), total.cumsum(axis=1)
        n, s = count[:, -1:], total[:, -1:]
        if most is None:
            # A gain within rounding error is none.
            most = (s * s / n)[:, 0] * (1 + 1e-12)
            feature, after = np.full(len(n), -1), np.zeros(len(n), int)
        low, high = count[:, :-1], n - count[:, :-1]
        gain = np.where((low > 0) & (high > 0), total[:, :-1] ** 2 / np.maximum(low, 1) + (s - total[:, :-1]) ** 2 / np.maximum(high, 1), 0)
        at = gain.argmax(axis=1)
        gain = gain[np.arange(len(n)), at]
        better = gain > most
        most[better], feature[better], after[better] = gain[better], i, at[better]
    return feature, after


def grow(bins: np.ndarray, weight: np.ndarray, label: np.ndarray, borders: list[np.ndarray], depth: int) -> tuple[np.ndarray, ...]:
    """A tree as arrays over its nodes, level by level: feature (-1 for a leaf), threshold or a leaf's value, and first child."""
    node, nodes, size = np.zeros(len(label), int), 1, 1
    levels = []
    for level in range(depth + 1):
        value = np.bincount(node, weight * label, nodes) / np.bincount(node, weight, nodes)
        feature, after = np.full(nodes, -1), np.zeros(nodes, int)
        if level < depth:
            feature, after = best_splits(bin_sums(bins, node, nodes, weight, label))
        split = np.flatnonzero(feature >= 0)
        value[split] = [borders[f][b] for f, b in zip(feature[split], after[split], strict=True)]
        below = np.zeros(nodes, int)
        below[split] = size + 2 * np.arange(len(split))
        levels.append((feature.astype(np.int16), value, below.astype(np.int32)))
        if not len(split):
            break
        left = feature[node] >= 0
        bins, weight, label, node = bins[left], weight[left], label[left], node[left]
        over = bins[np.arange(len(node)), feature[node]] > after[node]
        node = below[node] - size + over
        nodes, size = 2 * len(split), size + 2 * len(split)
    return tuple(np.concatenate(part) for part in zip(*levels, strict=True))


def _piece(rows: pd.DataFrame, feature: np.ndarray, threshold: np.ndarray, below: np.ndarray) -> pd.DataFrame:
    arrays = {"feature": [feature.tobytes()], "threshold": [threshold.tobytes()], "below": [below.tobytes()]}
    return pd.DataFrame({"tree": [rows["tree"].iloc[0]], "node": [rows["node"].iloc[0]]} | arrays)


def split_large_nodes(sampled: DataFrame, borders: list[np.ndarray], max_depth: int) -> tuple[DataFrame, list[DataFrame]]:
    """Split nodes of more than ``PARTITION_ROWS`` flights; returns the flights under their new nodes, and the nodes split.

    The children of node ``n`` are ``2n`` and ``2n + 1``. Flights of a large node that can't be split any more are left out.
    """
    limit, width, done = PARTITION_ROWS, len(borders), []

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", kind="stable")
        sums = bin_sums(np.stack(rows["bins"]), np.zeros(len(rows), int), 1, rows["weight"].to_numpy(float), rows["label"].to_numpy())
        return rows[["tree", "node", "part"]].iloc[:1].assign(sums=[np.stack(list(sums)).tobytes()])

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(s).reshape(width, 2, 1, BINS) for s in parts.sort_values("part")["sums"])
        feature, after = best_splits(sums) if parts["node"].iloc[0] < 1 << max_depth else (np.array([-1]), None)
        count, total = sums[0].sum(axis=(1, 2))
        value = borders[feature[0]][after[0]] if feature[0] >= 0 else total / count
        return _piece(parts, feature.astype(np.int16), np.array([value]), np.zeros(1, np.int32)).assign(
            at=int(feature[0]), after=0 if after is None else int(after[0])
        )

    while True:
        sizes = sampled.groupBy("tree", "node").count().where(F.col("count") > limit)
        large = stored(sizes, "forest-large-nodes")
        most = large.agg(F.max("count")).first()[0]
        if most is None:
            return sampled, done
        part = F.pmod("key", F.lit(-(-most // limit))).alias("part")
        rows = sampled.join(F.broadcast(large.drop("count")), ["tree", "node"], "left_semi").select("*", part)
        sums = rows.groupBy("tree", "node", "part").applyInPandas(add_up, "tree int, node long, part long, sums binary")
        chosen = stored(sums.groupBy("tree", "node").applyInPandas(choose, NODE_COLUMNS + ", at int, after int"), "forest-split-nodes")
        done.append(chosen.drop("at", "after"))
        child = 2 * F.col("node") + (F.col("bins")[F.col("at")] > F.col("after")).cast("long")
        sampled = sampled.join(F.broadcast(chosen.select("tree", "node", "at", "after")), ["tree", "node"], "left")
        sampled = sampled.where("at IS NULL OR at >= 0").withColumn("node", F.when(F.col("at").isNull(), F.col("node")).otherwise(child)).drop("at", "after")


@dataclass
class ForestModel:
    """``nodes`` holds each tree in one row, or in several where its upper nodes were split by Spark."""

    nodes: DataFrame
    params: dict = field(default_factory=dict)
    kind: str = "forest"

    def transform(self, df: DataFrame) -> DataFrame:
        """Predictions are the trees' mean. All trees together, about 20 bytes for each sampled flight, go to every executor."""
        trees = _joined(self.nodes)

        @F.pandas_udf("double")
        def predict(features: pd.Series) -> pd.Series:
            x, total = _stack(features), np.zeros(len(features))
            rows = np.arange(len(x))
            for feature, threshold, children in trees:
                at = np.zeros(len(x), int)
                while (inner := feature[at] >= 0).any():
                    over = x[rows, feature[at]] > threshold[at]
                    at = np.where(inner, children[at, over.astype(int)], at)
                total += threshold[at]
            return pd.Series(total / len(trees))

        return df.withColumn("prediction", predict("features"))


def _joined(nodes: DataFrame) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each tree as one set of arrays: feature, threshold or value, and both children of every node."""
    trees: dict[int, dict[int, tuple]] = {}
    for r in nodes.collect():
        arrays = (np.frombuffer(r["feature"], np.int16), np.frombuffer(r["threshold"]), np.frombuffer(r["below"], np.int32))
        trees.setdefault(r["tree"], {})[r["node"]] = arrays
    out = []
    for _, pieces in sorted(trees.items()):
        numbers = sorted(pieces)
        start = dict(zip(numbers, np.cumsum([0] + [len(pieces[n][0]) for n in numbers]), strict=False))
        children = [
            # A split node alone in its row has its children in other rows.
            np.array([[start[2 * n], start[2 * n + 1]]]) if len(below) == 1 and feature[0] >= 0 else start[n] + np.stack([below, below + 1], axis=1)
            for n, (feature, _, below) in ((n, pieces[n]) for n in numbers)
        ]
        feature, threshold = (np.concatenate([pieces[n][i] for n in numbers]) for i in (0, 1))
        out.append((feature, threshold, np.concatenate(children).astype(np.int32)))
    return out


def fit_random_forest(train: DataFrame, trees: int = 100, seed: int = 0, max_depth: int = 30) -> ForestModel:
    """100 bootstrap trees, every feature considered at each split, squared-error splits, deep trees.

    Features are compared at the borders of ``BINS`` bins, where an exact single-machine forest would try every
    threshold. A fit follows from the rows and the seed alone, not from the input's order or the session's settings.
    """
    borders = bin_borders(train)
    sampled, pieces = split_large_nodes(bootstrap(train, borders, trees, seed), borders, max_depth)

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "label"], kind="stable")
        depth = max_depth - int(rows["node"].iloc[0]).bit_length() + 1
        return _piece(rows, *grow(np.stack(rows["bins"]), rows["weight"].to_numpy(float), rows["label"].to_numpy(), borders, depth))

    # A number of partitions of its own, since small ones would be merged into few tasks though each tree takes long.
    grown = sampled.repartition(trees, "tree", "node").groupBy("tree", "node").applyInPandas(finish, NODE_COLUMNS)
    for piece in pieces:
        grown = grown.unionByName(piece)
    return ForestModel(stored(grown, "forest"), {"trees": trees, "seed": seed, "max_depth": max_depth})
