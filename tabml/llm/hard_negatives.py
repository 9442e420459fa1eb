"""Hard negatives: rows of another label that score almost as high as a positive.

Vectors are held in a tree.  Each node has some split points; its rows go to the
child of the nearest one, so hyperplanes between the points part the children.
For each child the node knows the least and the greatest distance of its rows to
*every* split point and to the origin.  A search for scores between two bounds
asks for rows in a ring around the anchor; a child is left out as soon as its
distances to one split point miss the distances that the ring can have.  Leaves
that remain are compared in full, so the answers are exact.

The split points come from a bounded sample; all rows are in the tree.  Leaves and
searches are cut into groups of bounded size, so a leaf that holds most rows, such
as copies of one vector, spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.session import new_folder

SCALE = 256
#: Split points of a node, levels of nodes, and the rows that these are chosen from.
FAN, LEVELS, SAMPLE = 16, 2, 8_192
#: Rows and searches that one group compares.
ROWS, SEARCHES = 4_096, 2_048
PLACED = "id long, label long, vector array<double>, leaf int, salt long"
SEARCH = "anchor long, search int, label long, same boolean, low double, high double, vector array<double>"


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def _spread(rows: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows that lie far apart, each the farthest from those before it."""
    chosen, nearest = [0], _distances(rows, rows[:1])[:, 0]
    while len(chosen) < n:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(rows, rows[chosen[-1:]])[:, 0])
    return rows[chosen]


@dataclass
class Level:
    """Nodes of one level: ``points[node]``, the origin last, and the distances
    of the rows of each child to them, ``least`` and ``greatest[node, child]``."""

    points: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    def children(self, nodes: np.ndarray, rows: np.ndarray, learn: bool = False) -> np.ndarray:
        """The child that each row belongs to, numbered through the level."""
        out, fan = np.zeros_like(nodes), self.points.shape[1] - 1
        for node in np.unique(nodes):
            own = np.flatnonzero(nodes == node)
            distances = _distances(rows[own], self.points[node])
            child = distances[:, :-1].argmin(1)
            out[own] = node * fan + child
            if learn:
                np.minimum.at(self.least[node], child, distances)
                np.maximum.at(self.greatest[node], child, distances)
        return out

    def reached(self, node: int, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which children can hold rows that score ``low`` to ``high`` with each anchor."""
        least, greatest = self.least[node], self.greatest[node]
        filled = greatest[:, -1] >= 0
        distances = _distances(anchors, self.points[node])
        length = distances[:, -1:] ** 2
        outer = np.sqrt(np.maximum(length + np.where(filled, greatest[:, -1], 0) ** 2 - 2 * low[:, None], 0))
        inner = np.sqrt(np.maximum(length + np.where(filled, least[:, -1], 0) ** 2 - 2 * high[:, None], 0))
        distances, outer, inner = distances[:, None, :], outer[:, :, None], inner[:, :, None]
        slack = 1e-6 * (1 + distances)
        meets = ((least <= distances + outer + slack)
                 & (greatest >= np.maximum(distances - outer, inner - distances) - slack))
        return filled & meets.all(2)


def _split(sample: np.ndarray) -> list[Level]:
    levels, nodes = [], np.zeros(len(sample), dtype=np.int64)
    for depth in range(LEVELS):
        points = np.zeros((FAN ** depth, FAN + 1, sample.shape[1]))
        for node in np.unique(nodes):
            points[node, :-1] = _spread(sample[nodes == node], FAN)
        shape = (FAN ** depth, FAN, FAN + 1)
        levels.append(Level(points, np.full(shape, np.inf), np.full(shape, -np.inf)))
        nodes = levels[-1].children(nodes, sample)
    return levels


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _whole(vectors: pa.Array, width: int) -> np.ndarray:
    """Scaled whole components, zeros behind shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(vectors)), lengths)
    out = np.zeros((len(vectors), width))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(
        SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1],
                                    pa.array(matrix.ravel(), pa.float64()))


def _place(levels: list[Level], width: int) -> Callable:
    """id, label, vector -> PLACED"""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = TaskContext.get().partitionId() * 7919
        for batch in batches:
            rows = _whole(batch.column(2), width)
            leaves = np.zeros(len(rows), dtype=np.int64)
            for level in levels:
                leaves = level.children(leaves, rows)
            yield pa.record_batch([batch.column(0), batch.column(1), _lists(rows), pa.array(leaves, pa.int32()),
                                   pa.array(np.arange(seen, seen + len(rows)))],
                                  names=["id", "label", "vector", "leaf", "salt"])
            seen += len(rows)
    return place


def _measure(levels: list[Level]) -> Callable:
    """vector -> the distances that one task's rows have to the split points"""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(0))
            nodes = np.zeros(len(rows), dtype=np.int64)
            for level in levels:
                nodes = level.children(nodes, rows, learn=True)
        for depth, level in enumerate(levels):
            at = np.flatnonzero(level.greatest.ravel() >= 0)
            yield pa.record_batch([pa.array(np.full(len(at), depth, np.int32)), pa.array(at),
                                   pa.array(level.least.ravel()[at]), pa.array(level.greatest.ravel()[at])],
                                  names=["depth", "at", "least", "greatest"])
    return measure


def _matching(scores: np.ndarray, asked: pa.Table, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The scores that answer each search, minus infinity for all others."""
    anchor, label, same, low, high = (asked[c].to_numpy()[:, None] for c in ("anchor", "label", "same", "low", "high"))
    answers = ((labels == label) == same) & (ids != anchor) & (scores >= low) & (scores <= high)
    return np.where(answers, scores, -np.inf)


def _route(levels: list[Level], sample: tuple[np.ndarray, np.ndarray, np.ndarray], k: int) -> Callable:
    """SEARCH -> the same with each leaf that can hold one of the k best answers"""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 512) for b in batches for at in range(0, len(b), 512)):
            asked = pa.table(batch)
            anchors = _matrix(batch.column("vector"))
            low, high = (asked[c].to_numpy().copy() for c in ("low", "high"))
            ids, labels, vectors = sample
            if len(ids) >= k:
                # The k-th best answer of the sample is a lower bound for that of all rows.
                known = _matching(anchors @ vectors.T, asked, ids, labels)
                low = np.maximum(low, np.partition(known, len(ids) - k, axis=1)[:, len(ids) - k])
            at, nodes = np.arange(len(anchors)), np.zeros(len(anchors), dtype=np.int64)
            for level in levels:
                found = []
                for node in np.unique(nodes):
                    own = at[nodes == node]
                    search, child = np.nonzero(level.reached(node, anchors[own], low[own], high[own]))
                    found.append((own[search], node * level.least.shape[1] + child))
                at, nodes = (np.concatenate(x) for x in zip(*found)) if found else (at[:0], nodes[:0])
            asked = asked.set_column(asked.column_names.index("low"), "low", pa.array(low)).take(pa.array(at))
            yield from asked.append_column("leaf", pa.array(nodes, pa.int32())).combine_chunks().to_batches()
    return route


def _compare(k: int) -> Callable:
    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        """The k best answers to each search among some rows, ties to smaller ids."""
        if rows.num_rows and asked.num_rows:
            rows = rows.sort_by("id")
            ids = rows["id"].to_numpy()
            scores = _matching(_matrix(asked["vector"].combine_chunks()) @ _matrix(rows["vector"].combine_chunks()).T,
                               asked, ids, rows["label"].to_numpy())
            last = np.partition(scores, max(len(ids) - k, 0), axis=1)[:, max(len(ids) - k, 0), None]
            ties = scores == last
            search, row = np.nonzero(np.isfinite(scores) & ((scores > last) | ties & (np.cumsum(ties, axis=1) <= k)))
        else:
            ids, scores, search, row = np.zeros(0, np.int64), np.zeros((0, 0)), *np.zeros((2, 0), np.int64)
        return pa.table({"anchor": asked["anchor"].take(search), "search": asked["search"].take(search),
                         "id": pa.array(ids[row]), "score": pa.array(scores[search, row].astype(np.int64))})
    return compare


class VectorTree:
    """All usable rows of a table of labelled vectors, ready for searches."""

    def __init__(self, rows: DataFrame):
        """``rows`` has id, label (long) and vector (array)."""
        spark = rows.sparkSession
        n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
        width = max(width, 1)
        draw = F.shiftrightunsigned(F.xxhash64("id"), 1) / F.lit(2.0 ** 63)
        drawn = rows.where(draw <= 2 * SAMPLE / max(n, 1)).limit(SAMPLE).toArrow().combine_chunks()
        vectors = _whole(drawn["vector"].combine_chunks(), width) if len(drawn) else np.zeros((0, width))
        levels = _split(vectors if len(vectors) else np.zeros((1, width)))
        folder = new_folder(spark, "vector-tree")
        rows.mapInArrow(_place(levels, width), PLACED).write.parquet(folder)
        self.rows = spark.read.schema(PLACED).parquet(folder)
        ranges = (self.rows.select("vector").mapInArrow(_measure(levels), "depth int, at long, least double, greatest double")
                  .groupBy("depth", "at").agg(F.min("least"), F.max("greatest")).toArrow())
        depth, at, least, greatest = (c.to_numpy() for c in ranges.columns)
        for number, level in enumerate(levels):
            own = depth == number
            level.least.ravel()[at[own]] = least[own]
            level.greatest.ravel()[at[own]] = greatest[own]
        self.levels, self.sample = levels, (drawn["id"].to_numpy(), drawn["label"].to_numpy(), vectors)

    def search(self, searches: DataFrame, k: int) -> DataFrame:
        """``anchor, search, rank, id, score``: the k best answers to each search."""
        spark, folder = searches.sparkSession, new_folder(searches.sparkSession, "searches")
        schema = SEARCH + ", leaf int"
        searches.mapInArrow(_route(self.levels, self.sample, k), schema).write.parquet(folder)
        routed = spark.read.schema(schema).parquet(folder)
        # One row per leaf: into how many groups its rows and its searches are cut.
        parts = F.broadcast(self.rows.groupBy("leaf").agg(F.ceil(F.count("*") / ROWS).alias("row_parts")).join(
            routed.groupBy("leaf").agg(F.ceil(F.count("*") / SEARCHES).alias("search_parts")), "leaf"))
        each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        rows = self.rows.join(parts, "leaf").withColumns({
            "row_part": F.col("salt") % F.col("row_parts"), "search_part": each("search_parts")})
        asked = routed.join(parts, "leaf").withColumns({
            "search_part": F.pmod(F.xxhash64("anchor", "search"), "search_parts"), "row_part": each("row_parts")})
        group = ["leaf", "row_part", "search_part"]
        found = (rows.select(*group, "id", "label", "vector").groupBy(*group)
                 .cogroup(asked.select(*group, "anchor", "search", "label", "same", "low", "high", "vector").groupBy(*group))
                 .applyInArrow(_compare(k), "anchor long, search int, id long, score long"))
        best = Window.partitionBy("anchor", "search").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, id: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of the components floor(256 * x), exact up to 2^53.
    An anchor's positives are the rows of its label that score highest.  For each of
    them come the best rows of other labels that score no more than the positive and
    at least ``least_percent`` of it.  Ties go to smaller ids.  A pair without such
    rows is not returned.

    Rows without id or label and vectors that are null or hold nulls, NaN or
    infinities take no part; zeros follow shorter vectors.  Rows with the
    anchor's own id are neither its positives nor its negatives.  Of anchors that
    repeat an id one is taken; other rows that repeat an id each count."""
    spark = vectors.sparkSession
    usable = (vectors.withColumn("_asks", is_anchor)
              .select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                      F.col(vector).alias("vector"), "_asks")
              .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                     & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))))
    tree = VectorTree(usable.drop("_asks"))
    chosen = usable.where("_asks").select("id").distinct()
    anchors = (tree.rows.join(chosen, "id", "left_semi").groupBy("id").agg(F.min(F.struct("vector", "label")).alias("own"))
               .select(F.col("id").alias("anchor"), "own.label", "own.vector"))
    first = anchors.select("anchor", F.lit(0).alias("search"), "label", F.lit(True).alias("same"),
                           F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), "vector")
    folder = new_folder(spark, "positives")
    tree.search(first, positives).write.parquet(folder)
    pairs = spark.read.schema("anchor long, id long, score long, rank int").parquet(folder).select(
        "anchor", F.col("rank").alias("search"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    score = F.col("positive_score")
    second = pairs.join(anchors, "anchor").select(
        "anchor", "search", "label", F.lit(False).alias("same"),
        F.ceil(score * F.lit(least_percent) / 100).cast("double").alias("low"), score.cast("double").alias("high"), "vector")
    return tree.search(second, negatives).join(pairs, ["anchor", "search"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
