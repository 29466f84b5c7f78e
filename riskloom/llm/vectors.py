"""Near-duplicate embeddings with an inverted multi-index.

Vectors are normalised and cut in two halves, each with its own codebook.  The
pairs of codewords form a grid of cells, and every vector is posted in one
cell.  Vectors of one cell ask together: they visit cells in the order of their
distance (the multi-sequence algorithm) as long as a link of the wanted
similarity can lie there.  All candidates are then verified by exact cosine.

No link is lost: the distance to a cell never exceeds that to a vector in it,
and two unit vectors of cosine c are the square root of 2 - 2c apart.

The vectors of a label are dealt to tiles of bounded size, and each pair of
tiles meets once, in a task that keeps the index of the two.  A vector is thus
sent as often as its label has tiles, not once per cell that it visits.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import stored
from riskloom.llm.local_components import LocalComponents
from riskloom.operators.components import connected_components


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, with at least two components so that they have halves."""
    if vectors.shape[1] == 1:
        vectors = np.pad(vectors, ((0, 0), (0, 1)))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _codebook(points: np.ndarray, words: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means."""
    centres = points[rng.choice(len(points), min(words, len(points)), replace=False)]
    for _ in range(rounds):
        own = _distances(points, centres).argmin(1)
        sums, sizes = np.zeros_like(centres), np.bincount(own, minlength=len(centres))
        np.add.at(sums, own, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


@dataclass
class MultiIndex:
    """Two codebooks and how far a query has to look."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The grid cell of each vector."""
        first, second = (_distances(h, b).argmin(1) for h, b in zip(self._halves(vectors), self.books))
        return first * len(self.books[1]) + second

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = vectors.shape[1] // 2
        return vectors[:, :middle], vectors[:, middle:]

    def gaps(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Per half, the squared distance from each vector to the region of each codeword."""
        out = []
        for points, centres in zip(self._halves(vectors), self.books):
            far = _distances(points, centres)
            apart = 2 * np.sqrt(_distances(centres, centres)) + np.eye(len(centres))
            # to leave the region of its nearest codeword a point has to cross the plane between the two
            near = far.argmin(1)
            out.append((np.maximum(far - far.min(1, keepdims=True), 0) / apart[near]) ** 2)
        return out

    def visits(self, vectors: np.ndarray) -> list[int]:
        """The cells where any of these vectors may have a link, nearest first."""
        a, b = (g.min(0) for g in self.gaps(vectors))
        first, second = a.argsort(), b.argsort()
        a, b, width = a[first].tolist(), b[second].tolist(), len(b)
        heap, cells = [(a[0] + b[0], 0, 0)], []
        while heap and heap[0][0] <= self.reach:
            _, i, j = heapq.heappop(heap)
            cells.append(int(first[i]) * width + int(second[j]))
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return cells


def fit_index(sample: np.ndarray, similarity: float, codewords: int) -> MultiIndex:
    """Codebooks from a sample of vectors, and the reach that no link exceeds."""
    rng, sample = np.random.default_rng(0), _unit(sample)
    middle = sample.shape[1] // 2
    books = _codebook(sample[:, :middle], codewords, rng), _codebook(sample[:, middle:], codewords, rng)
    return MultiIndex(books, 2 - 2 * similarity + 1e-9)  # the rest is for rounding


def _verify(indexes: dict[int, MultiIndex], similarity: float, asking: int = 128) -> Callable[[pa.Table], pa.Table]:
    """Find the links between two tiles, or within one."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        flat = group["vector"].combine_chunks().flatten().to_numpy()
        vectors = flat.reshape(len(group), -1).astype(np.float64)
        index, vectors = indexes[vectors.shape[1]], _unit(vectors)
        node, copies, second = (group[name].to_numpy() for name in ("node", "copies", "second"))
        cell = index.cells(vectors)
        within = group["a"][0] == group["b"][0]
        order = np.argsort(cell, kind="stable")
        asks, posted = (order, order) if within else (order[~second[order]], order[second[order]])
        starts = np.searchsorted(cell[posted], np.arange(len(index.books[0]) * len(index.books[1]) + 1))
        links, found = np.zeros(len(group), np.int64), LocalComponents(len(group))
        for lo in range(0, len(asks), asking):
            part = asks[lo:lo + asking]
            near = np.concatenate([posted[:0], *[posted[starts[c]:starts[c + 1]] for c in index.visits(vectors[part])]])
            i, j = np.nonzero(vectors[part] @ vectors[near].T >= similarity)
            i, j = part[i], near[j]
            np.add.at(links, i, copies[j])
            if not within:
                np.add.at(links, j, copies[i])
            found.add(i, j)
        child, root = found.edges()
        linked = np.flatnonzero(links)
        return pa.table({"node": np.concatenate((node[linked], node[child])),
                         "links": np.concatenate((links[linked], np.zeros(len(child), np.int64))),
                         "other": np.concatenate((node[linked], node[root]))})

    return run


def pairs_of_tiles(vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Deal the vectors of each ``space`` to tiles of about ``tile_rows``, and send each to all pairs ``a, b`` with its tile."""
    crowded = vectors.groupBy("space").count().where(F.col("count") > tile_rows)  # few, as each fills a tile
    own, other = F.col("own"), F.col("other")
    return (vectors.join(F.broadcast(crowded), "space", "left")
            .withColumn("tiles", F.coalesce(F.ceil(F.col("count") / tile_rows), F.lit(1)))
            .withColumn("own", F.pmod(F.xxhash64("vector"), F.col("tiles")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
            .select("space", F.least(own, other).alias("a"), F.greatest(own, other).alias("b"), (own > other).alias("second"),
                    "node", "copies", "vector"))


def near_duplicates(embeddings: DataFrame, similarity: float = 0.93, cell_rows: int = 800, sample_rows: int = 20_000,
                    tile_rows: int = 16_384) -> DataFrame:
    """Link vectors of one label by cosine: ``vec_id, n_links, component_id, kept``, one row per input row.

    ``n_links`` counts the other vectors with a cosine of at least
    ``similarity``; ``component_id`` is the smallest vec_id within reach of
    links, and ``kept`` marks that vector.  Vectors without label or vec_id,
    null, empty or zero ones and ones with null or non-finite components link
    with nothing.  Different vectors under one vec_id count as that many
    vectors, and their links add up.  Vectors of each length have an index of
    their own, with codebooks fitted on at most ``sample_rows`` of them; every
    vector is indexed and asked.  The grid grows with the table, to about
    ``cell_rows`` vectors per cell.
    """
    spark = embeddings.sparkSession
    single = dict(embeddings.dtypes)["embedding"] == "array<float>"  # sent as they are, at half the size of doubles
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<float>" if single else "array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    # equal vectors are one node with a number of copies
    nodes = stored(valid.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    indexes = {}
    for size, n in nodes.groupBy(F.size("vector")).agg(F.sum("copies")).collect():  # a row per length
        sample = nodes.where(F.size("vector") == size).orderBy(F.xxhash64("node")).limit(sample_rows).select("vector").toPandas()
        indexes[size] = fit_index(np.stack(sample["vector"].to_numpy()).astype(np.float64), similarity, max(8, math.isqrt(n // cell_rows)))

    # only vectors of one label and length can link
    spaces = nodes.select(F.concat_ws(":", "label", F.size("vector")).alias("space"), "node", "copies", "vector")
    compared = pairs_of_tiles(spaces, tile_rows).groupBy("space", "a", "b").applyInArrow(
        _verify(indexes, similarity), "node long, links long, other long")
    found = stored(compared, "vector_links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("node != other").select(F.col("node").alias("src"), F.col("other").alias("dst")))
    named = (nodes.join(links.join(groups.withColumnRenamed("user_id", "node"), "node", "left"), "node")
             .select("label", "vector", (F.col("links") - 1).alias("links"), F.coalesce("component", "node").alias("component")))
    return (rows.join(named, ["label", "vector"], "left")
            .select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
