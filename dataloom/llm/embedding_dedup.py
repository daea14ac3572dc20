"""Near-duplicate embeddings by an inverted multi-index."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dataloom.operators.graphs import connected_components
from dataloom.session import written

# Rows per cell that the size of the codebooks aims at, and rows that are compared at once.
CELL_ROWS, BLOCK_ROWS = 256, 1024


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances to all centres."""
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1), 0)


def _slices(points: np.ndarray) -> Iterator[np.ndarray]:
    """A few rows at a time, which bounds the memory for their distances."""
    for start in range(0, max(len(points), 1), BLOCK_ROWS):
        yield points[start:start + BLOCK_ROWS]


def _home(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each point."""
    return np.concatenate([_nearest(part, centres).argmin(1) for part in _slices(points)])


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    if not points.shape[1]:  # the first half of vectors with one component
        return points[:1]
    centres = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        at = _home(points, centres)
        counts = np.bincount(at, minlength=len(centres))
        sums = np.stack([np.bincount(at, column, len(centres)) for column in points.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


class MultiIndex:
    """A product grid of cells from one codebook for each half of a vector."""

    def __init__(self, sample: np.ndarray, size: int, min_cosine: float, recall: float):
        """Fit the codebooks on ``sample`` (unit vectors) and find how many cells a search must visit.

        The sample's vectors are moved in random directions to the farthest distance that still links. The
        number of cells is the smallest that finds the share ``recall`` of them from where they were.
        """
        rng = np.random.default_rng(0)
        self.half = sample.shape[1] // 2
        self.books = [_codebook(part, size, rng) for part in (sample[:, :self.half], sample[:, self.half:])]
        noise = rng.normal(size=sample.shape)
        noise -= (noise * sample).sum(1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        moved = min_cosine * sample + math.sqrt(max(0.0, 1 - min_cosine ** 2)) * noise
        self.cells = len(self.books[0]) * len(self.books[1])
        rank = np.concatenate([self._cells_before(*pair) for pair in zip(_slices(sample), _slices(moved))])
        self.visits = min(int(np.quantile(rank, recall, method="higher")) + 1, self.cells)

    def _halves(self, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        return list(zip((vectors[:, :self.half], vectors[:, self.half:]), self.books))

    def _cells_before(self, vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many cells are nearer to each vector than the own cell of its counterpart in ``others``."""
        first, second = (_nearest(part, book) for part, book in self._halves(vectors))
        home = [_home(part, book) for part, book in self._halves(others)]
        each = np.arange(len(vectors))
        limit = first[each, home[0]] + second[each, home[1]]
        return np.array([np.searchsorted(np.sort(b), top - a).sum() for a, b, top in zip(first, second, limit)])

    def visit(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest cells of each vector in order of distance, its own first.

        This is the multi-sequence traversal for all vectors at once. With the centres of each half in order of
        distance, the cell of the i-th and j-th centre has i * j - 1 cells before it, so only pairs with
        i * j up to the number of visits can be among the nearest.
        """
        i = np.arange(min(self.visits, len(self.books[0])))
        width = np.minimum(self.visits // (i + 1), len(self.books[1]))
        i = np.repeat(i, width)
        j = np.arange(len(i)) - np.repeat(width.cumsum() - width, width)
        found = []
        for part in _slices(vectors):
            near = [_nearest(half, book) for half, book in self._halves(part)]
            order = [d.argsort(1, kind="stable") for d in near]
            first, second = order[0][:, i], order[1][:, j]
            total = np.take_along_axis(near[0], first, 1) + np.take_along_axis(near[1], second, 1)
            nearest = total.argsort(1, kind="stable")[:, :self.visits]
            found.append(np.take_along_axis(first * len(self.books[1]) + second, nearest, 1))
        return np.concatenate(found)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of very large and small values in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links between the searching and the stored vectors of a block, as ``a, b, n``.

    A row ``a, a, n`` counts ``n`` links of ``a``; other rows join ``a`` to the first vector of its group in the block.
    """
    search, stored = rows[~rows["stored"]], rows[rows["stored"]]
    if search.empty or stored.empty:
        return pd.DataFrame({"a": [], "b": [], "n": []}, dtype=np.int64)
    a, b = search["vec"].to_numpy(), stored["vec"].to_numpy()
    near = (_unit(search["vector"]) @ _unit(stored["vector"]).T >= min_cosine) & (a[:, None] != b)
    # a stored vector that visits the cell of the searching one counts the link there
    home = np.array([c[0] for c in search["cells"]])
    visits = np.stack([np.isin(home, c) for c in stored["cells"]], axis=1)
    counts = [(a, near @ stored["copies"].to_numpy()), (b, (near & ~visits).T @ search["copies"].to_numpy())]
    # the smallest position reachable, first for both sides from their neighbours, until nothing changes
    top_a, top_b = np.arange(len(a)), np.full(len(b), len(a))
    while True:
        new_b = np.where(near, top_a[:, None], len(a)).min(0)
        new_a = np.minimum(top_a, np.where(near, new_b, len(a)).min(1))
        if (new_a == top_a).all() and (new_b == top_b).all():
            break
        top_a, top_b = new_a, new_b
    met_a, met_b = near.any(1), near.any(0)
    links = [(a[met_a], a[top_a[met_a]]), (b[met_b], a[top_b[met_b]])]
    found = [np.stack([x[n > 0], x[n > 0], n[n > 0]]) for x, n in counts]
    found += [np.stack([x, y, np.zeros_like(x)])[:, x != y] for x, y in links]
    return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["a", "b", "n"])


def _blocks(indexes: dict[int, tuple[int, MultiIndex | None]], vectors: DataFrame) -> DataFrame:
    """Stored and searching rows by label, cell and block; large cells are split, so that every block is bounded.

    ``indexes`` has the number of the first cell and the index for each length of vectors; without an index
    they share one cell.
    """
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                first, index = indexes[length]
                cells = index.visit(_unit(part["vector"])) if index else np.zeros((len(part), 1), np.int64)
                yield part.assign(cells=list((first + cells).astype(np.int32)))

    placed = vectors.select("vec", "label", "vector", "copies")
    placed = written(placed.mapInPandas(convert, T.StructType([*placed.schema, T.StructField("cells", T.ArrayType(T.IntegerType()))])), "cells")
    stored = placed.select("*", F.col("cells")[0].alias("cell"), F.lit(True).alias("stored"))
    search = placed.select("*", F.explode("cells").alias("cell"), F.lit(False).alias("stored"))

    def parts(stored: bool) -> Column:
        return F.ceil(F.count_if(F.col("stored") == stored) / BLOCK_ROWS).cast("int")

    sizes = (stored.select("label", "cell", "stored").union(search.select("label", "cell", "stored")).groupBy("label", "cell")
             .agg(parts(True).alias("across"), parts(False).alias("down")).where("across > 0"))
    rows = stored.union(search).join(written(sizes, "cell_sizes"), ["label", "cell"], "inner")
    own = F.pmod(F.xxhash64("vec"), F.when(F.col("stored"), F.col("across")).otherwise(F.col("down"))).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.when(F.col("stored"), F.col("down")).otherwise(F.col("across")) - 1))
    rows = rows.withColumn("own", own).select("*", others.alias("other"))
    return rows.withColumns({"i": F.when(F.col("stored"), F.col("own")).otherwise(F.col("other")),
                             "j": F.when(F.col("stored"), F.col("other")).otherwise(F.col("own"))})


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98, recall: float = 0.999, sample: int = 10_000,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links among vectors of the same label: ``id, n_links, component_id`` for every row of ``vectors``.

    Vectors link when their cosine, in double precision, is at least ``min_cosine``. ``n_links`` counts the other
    rows linked directly, and ``component_id`` is the smallest id reachable by links, the row's own included.

    Equal vectors are compared once. Every distinct vector is stored in its nearest cell and searches as many of
    the nearest cells as ``recall`` needs; what it meets there is verified. Only the codebooks and that number
    come from a sample of up to ``sample`` vectors, so a codebook has at most that many centres. Vectors of different lengths never link, and each length has
    an index of its own. Large cells are compared in blocks, and a block returns
    counts and one link per vector, never all pairs.

    Rows with a null label, and null, empty or zero vectors or ones with a null or non-finite component, link
    with nothing. Rows that repeat an id each get a row; an empty table gives none. Other columns are not read,
    whatever their names.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
              & F.col(label_col).isNotNull())
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.when(usable, vector).alias("vector"))
    distinct = (rows.where(F.col("vector").isNotNull()).groupBy("label", "vector")
                .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")).withColumn("vec", F.monotonically_increasing_id()))
    distinct = written(distinct, "distinct_vectors")
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().orderBy("length").collect()
    if not lengths:
        return rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    indexes, cells = {}, 0
    for length, count in lengths:
        index = None
        if count > CELL_ROWS:
            chosen = distinct.where(F.size("vector") == length).select("vector").orderBy(F.xxhash64("vector")).limit(sample).toPandas()["vector"]
            index = MultiIndex(_unit(chosen), math.ceil(math.sqrt(count / CELL_ROWS)), min_cosine, recall)
        indexes[length] = cells, index
        cells += index.cells if index else 1

    found = _blocks(indexes, distinct).groupBy("label", "cell", "i", "j").applyInPandas(
        lambda block: _compare(block, min_cosine), "a bigint, b bigint, n bigint")
    found = written(found, "vector_links")
    counts = found.where("a = b").groupBy("a").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("a <> b").select("a", "b"))
    members = (distinct.join(groups, distinct["vec"] == groups["node"], "left").join(counts, F.col("vec") == F.col("a"), "left")
               .select("label", "vector", "first_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "vec").alias("component")))
    members = written(members, "vector_groups")
    smallest = members.groupBy(F.col("component").alias("c")).agg(F.min("first_id").alias("component_id"))
    members = written(members.join(smallest.hint("rebalance"), F.col("component") == F.col("c"), "inner")
                      .select(F.col("label").alias("l"), F.col("vector").alias("v"), "n_links", "component_id"), "vector_groups")
    return rows.join(members, (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v")), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
