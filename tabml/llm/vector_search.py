"""Exact nearest vectors by inner product, in tiles.

Queries are taken in blocks of a fixed size.  A block goes to every task, which
multiplies it with its own vectors tile by tile, selects the best few of each
tile and folds them into one short list per query.  The lists of all tasks are
then merged in two steps, so no task ever sees more than short lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.session import new_folder
from tabml.sources.tables import read_table

SCALE = 1024
QUERY_BLOCK, TILE, FAN_IN = 16_384, 2_048, 64
#: Whole numbers up to here are exact as doubles.
EXACT = 2 ** 53


def _matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scaled vectors for each length, by ascending id."""
    ids, lengths = ids.to_numpy(), vectors.value_lengths().to_numpy()
    offsets = vectors.offsets.to_numpy()
    values = np.floor(vectors.values.to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        yield ids[rows], values[offsets[rows][:, None] + np.arange(length)]


def _best_of_tile(q_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query position, id and score of the k best rows of a tile for each query."""
    n = len(ids)
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if (bound + 1) * n < EXACT:
        scores = queries @ vectors.T
        order = scores * n + np.arange(n)[::-1]
        order[q_ids[:, None] == ids] = -np.inf
        best = np.argpartition(order, n - k, axis=1)[:, n - k:] if n > k else np.tile(np.arange(n), (len(q_ids), 1))
    else:
        scores = queries.astype(np.int64) @ vectors.astype(np.int64).T
        own = q_ids[:, None] == ids
        best = np.lexsort((-scores, own), axis=1)[:, :k]
    at = np.repeat(np.arange(len(q_ids)), best.shape[1])
    best = best.ravel()
    other = q_ids[at] != ids[best]
    at, best = at[other], best[other]
    return at, ids[best], scores[at, best].astype(np.int64)


def _short_lists(queries: Broadcast, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple] = {}
        for batch in batches:
            for ids, vectors in _matrices(batch.column(0), batch.column(1)):
                for part, (q_ids, matrix) in enumerate(queries.value):
                    if matrix.shape[1] != vectors.shape[1]:
                        continue
                    for start in range(0, len(ids), TILE):
                        tile = slice(start, start + TILE)
                        found = _best_of_tile(q_ids, matrix, ids[tile], vectors[tile], k)
                        if part in best:
                            found = tuple(map(np.concatenate, zip(best[part], found)))
                        at, near, score = found
                        order = np.lexsort((near, -score, at))
                        at = at[order]
                        rank = np.arange(len(at)) - np.searchsorted(at, at)
                        best[part] = tuple(x[order][rank < k] for x in found)
        for part, (at, near, score) in best.items():
            yield pa.record_batch([pa.array(queries.value[part][0][at]), pa.array(near), pa.array(score)],
                                  names=["query_id", "id", "score"])
    return search


def _merged(lists: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: the k rows with the largest inner product
    for every row that ``is_query`` selects, ties to the smaller id.

    Components x count as floor(1024 x), so scores are whole numbers and exact
    while they fit a long.  Rows with the query's own id are left out, as are
    null ids and vectors that are null or hold nulls, NaN or infinities.  Only
    vectors of equal length meet.  Of queries that repeat an id one is taken;
    candidates that repeat an id each count.  With fewer than k candidates a
    query gets them all."""
    spark = vectors.sparkSession
    usable = (vectors.withColumn("_asks", is_query)
              .select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), "_asks")
              .where(F.col("id").isNotNull() & F.col("vector").isNotNull()
                     & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))))
    folder = new_folder(spark, "nearest")
    asked = usable.where("_asks").groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
     .write.partitionBy("block").parquet(f"{folder}/queries"))
    for block in range(blocks):
        rows = (spark.read.schema("id long, vector array<double>, block long").parquet(f"{folder}/queries")
                .where(F.col("block") == block).select("id", "vector").toArrow().combine_chunks())
        parts = []
        for ids, matrix in (_matrices(rows["id"].combine_chunks(), rows["vector"].combine_chunks())
                            if len(rows) else ()):
            parts += [(ids[i:i + TILE], matrix[i:i + TILE]) for i in range(0, len(ids), TILE)]
        sent = spark.sparkContext.broadcast(parts)
        (usable.select("id", "vector")
         .mapInArrow(_short_lists(sent, k), "query_id long, id long, score long")
         .withColumn("piece", F.spark_partition_id() % FAN_IN)
         .write.parquet(f"{folder}/lists/block={block}"))
        sent.destroy()
    lists = spark.read.schema("query_id long, id long, score long, piece int").parquet(f"{folder}/lists/*")
    merged = _merged(_merged(lists, k, "query_id", "piece").drop("rank"), k, "query_id")
    return merged.select("query_id", "rank", F.col("id").alias(id), "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
