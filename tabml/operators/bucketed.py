"""Keyed tables kept as hash buckets and merged bucket by bucket.

Used for state that changes a little at a time - the current-state census
table, streaming scores, histograms and rankings - so that a merge reads
and rewrites only the buckets its keys fall into, and a stop at any point
leaves every bucket at a complete version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.sources.tables import read_written

MANIFEST = "bucket int, path string, seq int, epoch bigint"


class BucketedTable:
    """A keyed table kept as hash buckets, merged bucket by bucket.

    Rows are spread over ``buckets`` by a hash of ``key``; a merge reads and
    rewrites only the buckets its rows touch, large ones with several tasks.
    Layout under ``root``:

    * ``layout/`` - the bucket count, fixed at creation;
    * ``snapshots/<id>/bucket=<b>/`` - merged versions of touched buckets;
    * ``manifest/`` - append-only (bucket, path, seq, epoch); the current
      version of a bucket is its entry with the greatest seq;
    * ``applied/`` - append-only (batch_id, seq) when rows carry a batch_id.

    A merge writes its bucket files first, then the manifest entries, then
    the applied batches, so a stop at any point leaves every bucket at a
    complete version.  Rows merged again after a stop must change nothing:
    either the merge function is idempotent, or the caller numbers its merges
    with a rising ``epoch``, and one that the manifest has already is skipped.
    """

    def __init__(self, spark: SparkSession, root: str, key: str | list[str], schema: str,
                 buckets: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)
        self.schema = schema
        self.log_path = f"{self.root}/applied"
        self.manifest_path = f"{self.root}/manifest"
        self.buckets = self._layout(buckets)

    def _layout(self, buckets: int | None) -> int:
        """The table's bucket count, fixed when the table is first opened
        (default: the session's shuffle partitions) and stored with it, so
        the hash of a key always names the same bucket."""
        path = f"{self.root}/layout"
        row = read_written(self.spark, path, "buckets int").first()
        if row is not None:
            return row["buckets"]
        n = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark.createDataFrame([(n,)], "buckets int").write.mode("append").parquet(path)
        return n

    def _manifest(self) -> dict[int, tuple[str, int]]:
        """bucket -> (path, seq) of its current version (bucket-count rows);
        a bucket that a merge left without rows has no path."""
        df = read_written(self.spark, self.manifest_path, MANIFEST)
        latest = df.groupBy("bucket").agg(F.max_by("path", "seq").alias("path"),
                                          F.max("seq").alias("seq"))
        return {r["bucket"]: (r["path"], r["seq"]) for r in latest.collect()}

    def applied_batches(self) -> DataFrame:
        return read_written(self.spark, self.log_path, "batch_id bigint, seq int")

    def _has_epoch(self, epoch: int) -> bool:
        done = read_written(self.spark, self.manifest_path, MANIFEST)
        return not done.where(F.col("epoch") >= epoch).isEmpty()

    def current(self) -> DataFrame:
        paths = [p for p, _ in self._manifest().values() if p]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, keys: DataFrame) -> DataFrame:
        """Current rows of all buckets that the given keys fall into."""
        manifest = self._manifest()
        wanted = [r["b"] for r in keys.select(self.bucket_of().alias("b")).distinct().collect()]
        paths = [manifest[b][0] for b in sorted(wanted) if b in manifest and manifest[b][0]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Current rows of the given keys, reading only their buckets."""
        return self.buckets_of(keys).join(keys.select(*self.key).distinct(), self.key, "left_semi")

    def merge(self, rows: DataFrame, combine, touched_keys: DataFrame | None = None,
              epoch: int | None = None) -> None:
        """Replace the touched buckets by ``combine(old_rows, rows)``.

        ``touched_keys`` (the ``key`` columns) names the keys the merge may
        change; by default the keys of ``rows``.  With ``epoch``, a merge that
        was completed before a stop is not applied again."""
        if epoch is not None and self._has_epoch(epoch):
            return
        keys = touched_keys if touched_keys is not None else rows.select(*self.key)
        manifest = self._manifest()
        seq = max((q for _, q in manifest.values()), default=0) + 1
        touched = sorted(r["b"] for r in keys.select(self.bucket_of().alias("b")).distinct()
                         .collect())
        if not touched:
            return
        old_paths = [manifest[b][0] for b in touched if b in manifest and manifest[b][0]]
        old = (self.spark.read.schema(self.schema).parquet(*old_paths) if old_paths
               else self.spark.createDataFrame([], self.schema))
        merged = combine(old, rows).withColumn("bucket", self.bucket_of())
        target = f"{self.root}/snapshots/{uuid.uuid4().hex}"
        # Spark writes a small bucket with one task and splits a large one.
        (merged.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(target))
        filled = {r["bucket"] for r in self.spark.read.schema("bucket int").parquet(target)
                  .distinct().collect()}
        entries = [(b, f"{target}/bucket={b}" if b in filled else None, seq, epoch) for b in touched]
        # One file, so that all entries of a merge appear at once.
        (self.spark.createDataFrame(entries, MANIFEST).coalesce(1)
         .write.mode("append").parquet(self.manifest_path))
        if "batch_id" in rows.columns:
            (rows.select("batch_id").distinct().withColumn("seq", F.lit(seq))
             .write.mode("append").parquet(self.log_path))
