"""Census ingest and data-quality jobs, and the modelling input.

``census_records`` holds every landed version of every person.  The jobs
here keep the current-state person table (latest load wins), derive the
validated modelling rows and their reproducible split, and profile the raw
feed (quality, late rows, repeats).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.bucketed import BucketedTable
from tabml.operators.sampling import split_counts as split_counts_frame
from tabml.operators.sampling import with_split
from tabml.session import new_folder
from tabml.sources.census import (NUMERIC_SURVEY_COLUMNS, RECORD_COLUMNS, TEXT_SURVEY_COLUMNS,
                                  current_rows, model_rows)
from tabml.sources.tables import CENSUS_RECORDS, SCORED_ROWS, read_table


def _latest_versions(old: DataFrame, rows: DataFrame) -> DataFrame:
    return current_rows(rows.select(*RECORD_COLUMNS).unionByName(old.select(*RECORD_COLUMNS)))


class CurrentStateTable(BucketedTable):
    """The current-state census table: one row per person_id, the latest
    version winning (see ``current_rows``), kept in hash buckets of
    person_id so a merge rewrites only the buckets its batches touch."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        super().__init__(spark, root, "person_id", read_schema(RECORD_COLUMNS), buckets)

    def merge(self, rows: DataFrame, combine=None, touched_keys=None) -> None:
        super().merge(rows, combine or _latest_versions, touched_keys)

    def apply(self, records: DataFrame, steps: int = 1) -> DataFrame:
        """Merge every batch not yet applied, in ``steps`` groups of batches."""
        for step in range(steps):
            applied = self.applied_batches().select("batch_id")
            pending = records.join(applied, "batch_id", "left_anti")
            if steps > 1:
                pending = pending.where(F.pmod(F.xxhash64("batch_id"), F.lit(steps)) == step)
            if not pending.isEmpty():
                self.merge(pending)
        return self.current()


def read_schema(columns):
    types = {"person_id": "bigint", "batch_id": "bigint", "loaded_at": "timestamp"}
    types.update({c: "double" for c in NUMERIC_SURVEY_COLUMNS})
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in columns)


def census_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CENSUS_RECORDS)


def modelling_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows of the current census with their split and fold."""
    return with_split(model_rows(current_rows(census_rows(spark, folder))))


def quality_report_frame(records: DataFrame) -> DataFrame:
    """Per survey column: null, unknown ('?'), padded, variant and negative
    values, and the number of distinct exact values, over raw rows."""
    text = records.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"))
        for c in TEXT_SURVEY_COLUMNS])).alias("t")).select("t.*")
    nums = records.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("num"))
        for c in NUMERIC_SURVEY_COLUMNS])).alias("t")).select("t.*")
    # Exact values with their counts: the table every measure is read from.
    tvals = text.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("n"))
    form = F.upper(F.trim("text"))
    # Most frequent exact value per trimmed, upper-cased form; ties go to
    # the smallest text.
    ranked = (tvals.where(F.col("text").isNotNull()).withColumn("form", form)
              .groupBy("column_name", "form")
              .agg(F.min_by("text", F.struct(F.negative("n"), F.col("text"))).alias("mode")))
    tv = tvals.withColumn("form", form).join(ranked, ["column_name", "form"], "left")
    t_report = tv.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("text").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.trim("text") == F.lit("?"), F.col("n")).otherwise(0)).alias("unknown_rows"),
        F.sum(F.when(F.col("text") != F.trim(F.col("text")), F.col("n")).otherwise(0))
        .alias("padded_rows"),
        F.sum(F.when(F.col("text").isNotNull() & (F.col("text") != F.col("mode")), F.col("n"))
              .otherwise(0)).alias("variant_rows"),
        F.lit(0).cast("long").alias("negative_rows"),
        F.count("text").alias("distinct_values"))
    nvals = nums.groupBy("column_name", "num").agg(F.count(F.lit(1)).alias("n"))
    n_report = nvals.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("num").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
        F.lit(0).cast("long").alias("unknown_rows"), F.lit(0).cast("long").alias("padded_rows"),
        F.lit(0).cast("long").alias("variant_rows"),
        F.sum(F.when(F.col("num") < 0, F.col("n")).otherwise(0)).alias("negative_rows"),
        F.count("num").alias("distinct_values"))
    cols = ["column_name", "rows", "null_rows", "unknown_rows", "padded_rows", "variant_rows",
            "negative_rows", "distinct_values"]
    out = t_report.select(*cols).unionByName(n_report.select(*cols))
    return out.select("column_name", *[F.col(c).cast("long").alias(c) for c in cols[1:]])


def late_arrivals_frame(records: DataFrame, late_days: int = 7) -> DataFrame:
    """Per batch: rows, rows loaded more than ``late_days`` after the
    batch's first load, first and last load, and the spread in whole days.

    The first load per batch is one small aggregate joined back; a window
    per batch would put the bulk batch into one task."""
    firsts = records.groupBy("batch_id").agg(F.min("loaded_at").alias("first_load"))
    late = F.col("loaded_at") > F.col("first_load") + F.make_dt_interval(F.lit(late_days))
    agg = (records.select("batch_id", "loaded_at").join(firsts, "batch_id")
           .groupBy("batch_id")
           .agg(F.count(F.lit(1)).alias("rows"), F.sum(late.cast("long")).alias("late_rows"),
                F.min("first_load").alias("first_load"), F.max("loaded_at").alias("last_load")))
    spread = F.floor((F.unix_micros("last_load") - F.unix_micros("first_load"))
                     / F.lit(86_400_000_000)).cast("int")
    return agg.select("batch_id", "rows", "late_rows", "first_load", "last_load",
                      spread.alias("max_delay_days"))


def duplicate_report_frame(records: DataFrame, scored: DataFrame) -> DataFrame:
    """Rows, distinct rows, entity keys and keys with several versions."""
    def one(name, df, keys):
        # Exact copies collapse to one row carrying their count; the per-key
        # and global figures are then read from those distinct rows.
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = copies.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"),
                                            F.sum("_copies").alias("rows"))
        return per_key.agg(
            F.lit(name).alias("table_name"), F.sum("rows").cast("long").alias("rows"),
            F.sum("versions").cast("long").alias("distinct_rows"),
            F.count(F.lit(1)).alias("keys"),
            F.sum((F.col("versions") > 1).cast("long")).alias("multi_version_keys"))
    return one("census_records", records, ["person_id"]).unionByName(
        one("scored_rows", scored, ["run_uuid", "person_id"]))


# Jobs over a folder of tables -------------------------------------------------

def census_incremental_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge all census batches into a fresh current-state table and read it."""
    table = CurrentStateTable(spark, root or new_folder(spark, "census_state"))
    return table.apply(census_rows(spark, folder))


def census_model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Label and the eleven used features of every valid current person."""
    return model_rows(current_rows(census_rows(spark, folder)))


def split_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 70/30 split of model rows and 3 folds of the training rows."""
    return modelling_rows(spark, folder).select("person_id", "split", "fold")


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and positives per split and per training fold."""
    return split_counts_frame(modelling_rows(spark, folder))


def census_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data quality of every survey column of the raw census feed."""
    return quality_report_frame(census_rows(spark, folder))


def census_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Late census rows per landing batch."""
    return late_arrivals_frame(census_rows(spark, folder))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats and multiple versions in the census and prediction feeds."""
    return duplicate_report_frame(census_rows(spark, folder),
                                  read_table(spark, folder, SCORED_ROWS))

