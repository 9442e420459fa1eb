"""Near-duplicate documents by an LSH forest over MinHash signatures.

Texts with equal shingle sets form one class and are represented by their
smallest id.  Each representative enters several orders of the forest: an order
sorts all signatures by its own permutation of their values, so the neighbours
in it share the longest prefixes.  Neighbours that agree in at least
``LEAST_PREFIX`` values are candidates; in crowded regions they agree in more,
as the order sorts by depth.  A representative thus has a fixed number of
neighbours per order, whatever the size of its group.

Candidates are confirmed on their full shingle sets, in two rounds: first each
representative with its most similar candidate, then those candidates that the
first round's links have not already connected.

Where more representatives share a prefix than stand near each other, some links
may still be missing, such as those of one text to many copies that are not
similar to each other.  If such a crowd is not all in one component by then, its
members' shingle sets are compared with each other, tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.blocks import blocks, mixed, shingles
from tabml.llm.components import components
from tabml.session import new_folder, shuffle_partitions
from tabml.sources.tables import read_table

SIMILAR = 75
VALUES = 128
ORDERS = 32
LEAST_PREFIX = 4
NEIGHBOURS = 4
#: A pair is confirmed on its texts if its signatures agree in this share of
#: values or more; at similarity 0.75 it was in all of 39 million simulated pairs.
PLAUSIBLE = 0.50

#: Shingles in one tile of a crowd, and what a text counts besides its own.
TILE = 1 << 18
TEXT_WEIGHT = 100
#: Texts of a tile that are compared at once with all of the other.
STRIP = 128

_SEEDS = mixed(np.arange(VALUES, dtype=np.uint64), 7) | np.uint64(1)
#: Each order starts with values of its own.
_ORDERS = np.stack([np.roll(np.arange(VALUES), -k * LEAST_PREFIX)[:2 * LEAST_PREFIX] for k in range(ORDERS)])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, text -> id, number of shingles, two sums over the set, signature."""
    for batch in batches:
        for at, to, block in blocks(batch.column(1)):
            found, first = shingles(block)
            n = to - at
            text = np.repeat(np.arange(n), np.diff(first))
            order = np.lexsort((found, text))
            found, text = found[order], text[order]
            new = np.ones(len(found), dtype=bool)
            new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
            found, text = found[new], text[new]
            sizes = np.bincount(text, minlength=n)
            filled = np.flatnonzero(sizes)
            starts = np.concatenate([[0], np.cumsum(sizes[filled])])[:-1]
            values = np.zeros((n, VALUES), dtype=np.uint16)
            sums = np.zeros((2, n), dtype=np.int64)
            if len(filled):
                sums[0, filled] = np.add.reduceat(found, starts).view(np.int64)
                sums[1, filled] = np.add.reduceat(mixed(found, 3), starts).view(np.int64)
                for k, seed in enumerate(_SEEDS):
                    least = np.minimum.reduceat(found * seed, starts)
                    values[filled, k] = mixed(least) >> np.uint64(48)
            yield pa.record_batch([
                batch.column(0).slice(at, n), pa.array(sizes, pa.int64()), pa.array(sums[0]), pa.array(sums[1]),
                pa.array([row.tobytes() for row in values], pa.binary())],
                names=["id", "n_shingles", "sum_a", "sum_b", "signature"])


def _as_values(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint16).reshape(-1, VALUES)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, signature -> one row per order: its first values as one hash, and the
    next ones as a number that sorts like them."""
    for batch in batches:
        values = _as_values(batch.column(1)).astype(np.uint64)
        ids = batch.column(0)
        for k, order in enumerate(_ORDERS):
            head = np.full(len(ids), k, dtype=np.uint64)
            tail = np.zeros(len(ids), dtype=np.uint64)
            for at in order[:LEAST_PREFIX]:
                head = mixed(head ^ values[:, at], 11)
            for at in order[LEAST_PREFIX:]:
                tail = (tail << np.uint64(16)) | values[:, at]
            yield pa.record_batch([pa.array(head.view(np.int64)), pa.array(tail.view(np.int64)), ids],
                                  names=["head", "tail", "id"])


def _near(a: np.ndarray, b: np.ndarray, crowd: bool) -> pa.RecordBatch:
    return pa.record_batch([pa.array(a), pa.array(b), pa.array(np.full(len(a), crowd))], names=["a", "b", "crowd"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted places -> pairs of ids that stand near each other with equal heads,
    and head and id of each place whose head has more places than that covers.

    The first and the last head may go on in other partitions and always count
    as crowds."""
    heads, ids, told = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)
    first, keep = None, NEIGHBOURS + 1
    for batch in batches:
        if not batch.num_rows:
            continue
        old = len(heads[-keep:])
        heads = np.concatenate([heads[-keep:], batch.column(0).to_numpy()])
        ids = np.concatenate([ids[-keep:], batch.column(2).to_numpy()])
        told = np.concatenate([told[-keep:], np.zeros(batch.num_rows, dtype=bool)])
        first = heads[0] if first is None else first
        for gap in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
            near = np.flatnonzero(heads[gap:] == heads[:-gap])
            near = near[near + gap >= old]
            a, b = ids[near], ids[near + gap]
            yield _near(np.minimum(a, b), np.maximum(a, b), False)
        crowd = heads == first
        far = np.flatnonzero(heads[keep:] == heads[:-keep])
        for gap in range(keep + 1):
            crowd[far + gap] = True
        yield _near(heads[crowd & ~told], ids[crowd & ~told], True)
        told |= crowd
    if first is not None:
        last = (heads == heads[-1]) & ~told
        yield _near(heads[last], ids[last], True)


def _agreements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """a, b and both signatures -> the share of equal values."""
    for batch in batches:
        share = (_as_values(batch.column(2)) == _as_values(batch.column(3))).mean(axis=1)
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(share)], names=["a", "b", "share"])


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for at, to, block in blocks(texts):
        found, first = shingles(block)
        for k in range(to - at):
            yield np.unique(found[first[k]:first[k + 1]])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """a, b and both texts -> the pairs whose sets are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(_sets(batch.column(2)), _sets(batch.column(3))):
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= SIMILAR * (len(x) + len(y) - shared))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    needed = texts.join(ids, "id", "left_semi")
    a, b = (needed.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return (pairs.select("a", "b").join(a, "a").join(b, "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(_confirmed, "a long, b long"))


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, text -> id and its shingle set as bytes."""
    for batch in batches:
        for at, found in enumerate(_sets(batch.column(1))):
            yield pa.record_batch([batch.column(0).slice(at, 1), pa.array([found.tobytes()], pa.binary())],
                                  names=["id", "shingles"])


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` with the smallest label of all that the links a-b lead to."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low < high
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        to = np.arange(label.max() + 1)
        np.minimum.at(to, high[apart], low[apart])
        while (to[to] != to).any():
            to = to[to]
        label = to[label]


def _linked(tiles: pa.Table) -> pa.Table:
    """Two tiles, or one with itself -> each id with the smallest id that links
    between the tiles lead to."""
    ids = tiles["id"].to_numpy()
    sets = [np.frombuffer(x, dtype=np.uint64) for x in tiles["shingles"].to_pylist()]
    second = tiles["second"].to_numpy(zero_copy_only=False).astype(bool)
    x = np.flatnonzero(~second)
    y = np.flatnonzero(second) if second.any() else x
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = times > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared, width = np.zeros((len(x), len(y)), dtype=np.float32), 512
    for left in range(0, int(common.sum()), width):
        at, to = np.searchsorted(column, [left, left + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[row[at:to], column[at:to] - left] = 1
        other = has[y].T
        for strip in range(0, len(x), STRIP):
            shared[strip:strip + STRIP] += has[x[strip:strip + STRIP]] @ other
    known, label = np.unique(ids, return_inverse=True)
    for strip in range(0, len(x), STRIP):
        rows, both = x[strip:strip + STRIP], shared[strip:strip + STRIP].astype(np.int64)
        a, b = np.nonzero(100 * both >= SIMILAR * (sizes[rows][:, None] + sizes[y] - both))
        label = _merged(label, rows[a], y[b])
    least = known[label]
    return pa.table({"a": least, "b": ids}).filter(pa.array(least != ids))


def _crowd_links(crowds: DataFrame, classes: DataFrame, joined: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components, from all pairs that share a crowded prefix.

    A component that fills a tile by itself gets tiles of its own, which are not
    compared with each other."""
    known = (classes.join(joined, "id", "left")
             .select("id", F.coalesce("component", "id").alias("component"),
                     (F.col("n_shingles") + TEXT_WEIGHT).alias("weight")))
    known = crowds.join(known, "id")
    mixed_crowds = (known.groupBy("head").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low < high"))
    members = known.join(mixed_crowds, "head", "left_semi").checkpoint()

    parts = members.groupBy("head", "component").agg(F.sum("weight").alias("weight"))
    parts = parts.withColumn("own", F.when(F.col("weight") >= TILE, F.col("component")))
    counts = (parts.groupBy("head", "own").agg(F.ceil(F.sum("weight") / TILE).alias("n_tiles"))
              .withColumnsRenamed({"head": "_head", "own": "_own"}))
    parts = (parts.join(counts, (F.col("head") == F.col("_head")) & F.col("own").eqNullSafe(F.col("_own")))
             .select("head", "component", "own", "n_tiles"))
    tiled = (members.join(parts, ["head", "component"])
             .withColumn("tile", F.xxhash64("own", F.pmod(F.xxhash64("id"), "n_tiles")))
             .select("head", "own", "tile", "id").checkpoint())

    tiles = tiled.groupBy("head", "own", "tile").agg(F.count(F.lit(1)).alias("n")).drop("n")
    others = tiles.select("head", F.col("own").alias("other_own"), F.col("tile").alias("other"))
    sides = F.array(F.struct(F.col("tile").alias("side"), F.lit(False).alias("second")),
                    F.struct(F.col("other").alias("side"), F.lit(True).alias("second")))
    meetings = (tiles.join(others, "head").where("tile <= other and not coalesce(own = other_own, false)")
                .select("head", "tile", "other", F.explode(sides).alias("s")).select("head", "tile", "other", "s.*")
                .where("not second or tile < other"))
    sets = (texts.join(tiled.select("id").distinct(), "id", "left_semi").select("id", "text")
            .mapInArrow(_packed_sets, "id long, shingles binary"))
    return (tiled.select("head", F.col("tile").alias("side"), "id").join(meetings, ["head", "side"]).join(sets, "id")
            .select("head", "tile", "other", "second", "id", "shingles")
            .groupBy("head", "tile", "other").applyInArrow(_linked, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id column, ``n_shingles``,
    ``component_id`` and ``kept``.

    Two texts are linked if their sets of five-word shingles have a Jaccard
    similarity of 0.75 or more; a component holds all that links lead to, and
    only its row with the smallest id is kept.  Texts without words are linked
    with nothing.  Rows without id have no component and are kept.  Rows that
    repeat an id count as one document.  Other columns are ignored.

    A pair at similarity 0.75 shares no prefix in any order once in 200,000
    cases.  All pairs that share one are compared, unless other links already
    connect them."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    folder = new_folder(spark, "near-duplicates")
    rows.mapInArrow(_signatures, "id long, n_shingles long, sum_a long, sum_b long, signature binary") \
        .write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    same = ["n_shingles", "sum_a", "sum_b"]
    filled = signed.where("n_shingles > 0 and id is not null")
    (filled.groupBy(*same).agg(F.min_by("signature", "id").alias("signature"), F.min("id").alias("id"))
     .write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    places = classes.select("id", "signature").mapInArrow(_places, "head long, tail long, id long")
    (places.repartitionByRange(shuffle_partitions(spark), "head", "tail", "id")
     .sortWithinPartitions("head", "tail", "id")
     .mapInArrow(_neighbours, "a long, b long, crowd boolean").write.parquet(f"{folder}/near"))
    near = spark.read.parquet(f"{folder}/near")
    pairs = near.where("not crowd and a <> b").select("a", "b").distinct()
    crowds = near.where("crowd").select(F.col("a").alias("head"), F.col("b").alias("id"))
    a, b = (classes.select(F.col("id").alias(x), F.col("signature").alias(f"signature_{x}")) for x in "ab")
    likely = (pairs.join(a, "a").join(b, "b").select("a", "b", "signature_a", "signature_b")
              .mapInArrow(_agreements, "a long, b long, share double").where(F.col("share") >= PLAUSIBLE)
              .checkpoint())

    best = likely.groupBy("b").agg(F.max_by("a", F.struct("share", -F.col("a"))).alias("a"))
    texts = rows.where("id is not null")
    links = _confirm(best, texts).checkpoint()
    joined = components(links)
    a, b = (joined.select(F.col("id").alias(x), F.col("component").alias(f"in_{x}")) for x in "ab")
    apart = (likely.join(best, ["a", "b"], "left_anti").join(a, "a", "left").join(b, "b", "left")
             .where(~F.coalesce("in_a", "a").eqNullSafe(F.coalesce("in_b", "b"))))
    joined = components(links.union(_confirm(apart, texts)))
    more = _crowd_links(crowds, classes, joined, texts).checkpoint()
    if not more.isEmpty():
        joined = components(joined.select(F.col("component").alias("a"), F.col("id").alias("b")).union(more))

    members = (classes.join(joined, "id", "left")
               .select(*[F.col(c).alias(f"_{c}") for c in same],
                       F.coalesce("component", "id").alias("component")))
    alike = [F.col(c) == F.col(f"_{c}") for c in same]
    return (signed.join(members, alike, "left")
            .select(F.col("id").alias(id), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(True))))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and the one it keeps."""
    return near_duplicates(read_table(spark, folder, "documents"))
