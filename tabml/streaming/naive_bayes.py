"""A Naive Bayes income model that is exact after every batch of census rows.

The model needs only counts and sums of the training rows.  They are kept for each
bucket of the current-state census table.  A batch first updates the persons'
current rows, then replaces the sums of the buckets it touched, computed from these
rows.  So a superseded row stops counting at once, late and repeated rows change
nothing, and a batch that is run again after a stop gives the same sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.bucketed import BucketedTable
from tabml.operators.deliveries import Deliveries
from tabml.operators.encoding import (INCOME_SPEC, FeatureSpec, index_from_counts, slot_layout_from_index,
                                      stack_categories)
from tabml.operators.sampling import TRAIN, with_split
from tabml.plans.census import CurrentStateTable
from tabml.session import new_folder
from tabml.sources.census import RECORD_COLUMNS, model_rows
from tabml.sources.tables import CENSUS_RECORDS
from tabml.streaming.jobs import _run, table_stream

SUMS_SCHEMA = "part int, label double, feature string, category string, rows bigint, total double"
MODEL_SCHEMA = "model long, label double, slot int, slot_name string, log_prob double"
#: The feature name under which the rows of a class are counted.
ALL = ""


def training_sums(rows: DataFrame, spec: FeatureSpec = INCOME_SPEC) -> DataFrame:
    """SUMS_SCHEMA of training rows with a ``part``: per class the rows of each
    category, the sum of each number, and all rows."""
    keep = ("part", spec.label)
    pairs = ", ".join(f"'{c}', `{c}`" for c in spec.numeric)
    numbers = rows.select(*keep, F.expr(f"stack({len(spec.numeric)}, {pairs}) as (feature, total)"))
    none = F.lit(None).cast("string").alias("category")
    long = (stack_categories(rows, spec, keep).select(*keep, "feature", "category", F.lit(1.0).alias("total"))
            .unionByName(numbers.select(*keep, "feature", none, "total"))
            .unionByName(rows.select(*keep, F.lit(ALL).alias("feature"), none, F.lit(1.0).alias("total"))))
    return (long.groupBy("part", F.col(spec.label).alias("label"), "feature", "category")
            .agg(F.count("*").alias("rows"), F.sum("total").alias("total")))


def naive_bayes_from_sums(sums: DataFrame, spec: FeatureSpec = INCOME_SPEC, smoothing: float = 1.0) -> DataFrame:
    """label, slot, slot_name, log_prob of multinomial Naive Bayes; slot -1 is the prior."""
    totals = sums.groupBy("label", "feature", "category").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    index = index_from_counts(totals.where(F.col("category").isNotNull()).groupBy("feature", "category")
                              .agg(F.sum("rows").alias("rows")))
    slots = slot_layout_from_index(index, spec).withColumn("label", F.explode(F.array(F.lit(0.0), F.lit(1.0))))
    seen = totals.select("label", "feature", F.col("category").alias("_category"), "total")
    cells = (slots.join(seen.withColumnRenamed("label", "_label").withColumnRenamed("feature", "_feature"),
                        (F.col("label") == F.col("_label")) & (F.col("feature") == F.col("_feature"))
                        & F.col("category").eqNullSafe(F.col("_category")), "left")
             .select("label", "slot", "feature", "category", F.coalesce("total", F.lit(0.0)).alias("total")))
    sizes = cells.groupBy("label").agg(F.sum("total").alias("all"), F.count("*").alias("slots"))
    name = F.when(F.col("category").isNull(), F.col("feature")).otherwise(F.concat_ws("=", "feature", "category"))
    likelihoods = cells.join(sizes, "label").select(
        "label", "slot", name.alias("slot_name"),
        (F.log(F.col("total") + smoothing) - F.log(F.col("all") + smoothing * F.col("slots"))).alias("log_prob"))
    of_class = lambda label: F.coalesce(F.sum(F.when(F.col("label") == label, F.col("rows"))), F.lit(0))
    priors = (totals.where(F.col("feature") == ALL).agg(F.array(of_class(0.0), of_class(1.0)).alias("n"))
              .select("n", F.posexplode("n").alias("label", "own"))
              .select(F.col("label").cast("double"), F.lit(-1).alias("slot"), F.lit("prior").alias("slot_name"),
                      (F.log(F.col("own") + smoothing) - F.log(F.col("n")[0] + F.col("n")[1] + 2 * smoothing))
                      .alias("log_prob")))
    return likelihoods.unionByName(priors)


def naive_bayes_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Keep the model of all census rows that have arrived; a complete model is
    published under ``root`` after every batch."""
    state = CurrentStateTable(spark, f"{root}/state")
    sums = BucketedTable(spark, f"{root}/sums", "part", SUMS_SCHEMA)
    published = Deliveries(spark, f"{root}/model", "model", MODEL_SCHEMA)

    def handle(batch: DataFrame, epoch: int) -> None:
        state.merge(batch.select(*RECORD_COLUMNS))
        touched = batch.select(state.bucket_of().alias("part")).distinct()
        training = with_split(model_rows(state.buckets_of(batch))).where(F.col("split") == TRAIN)

        def replace(old: DataFrame, new: DataFrame) -> DataFrame:
            return old.join(touched, "part", "left_anti").unionByName(new)
        sums.merge(training_sums(training.withColumn("part", state.bucket_of())), replace, touched_keys=touched)
        model = naive_bayes_from_sums(sums.current()).withColumn("model", F.lit(0).cast("long"))
        published.replace(spark.range(1).select(F.col("id").alias("model")), model)

    _run(stream, handle, f"{root}/checkpoint")
    return published.read().select("label", "slot", "slot_name", "log_prob")


def streaming_naive_bayes(spark: SparkSession, folder: str, root: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """The Naive Bayes income model, kept current from a stream of census rows."""
    return naive_bayes_stream(spark, table_stream(spark, folder, CENSUS_RECORDS, max_files),
                              root or new_folder(spark, "stream_naive_bayes"))
