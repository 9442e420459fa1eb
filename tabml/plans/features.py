"""Feature-encoding jobs: vocabularies, vector layout and encoded rows.

All encoders are fitted on the training split of the model rows only; the
fitted layout is then applied to any table.  Rows with a category unseen in
training cannot be encoded and are left out wherever the encoders apply.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.columns import normalised_income
from tabml.operators.encoding import (INCOME_SPEC, FeatureSpec, category_index, fit_encoders,
                                      slot_layout_from_index, stack_categories)
from tabml.operators.sampling import TEST, TRAIN, with_split
from tabml.plans.census import census_rows, modelling_rows
from tabml.session import new_folder
from tabml.sources.census import current_rows, model_rows


def train_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == F.lit(TRAIN))


def one_hot_positions_frame(rows: DataFrame, spec: FeatureSpec = INCOME_SPEC) -> DataFrame:
    """Per row and categorical feature: category, training index, slot set."""
    index = category_index(train_rows(rows), spec)
    layout = slot_layout_from_index(index, spec).where(F.col("category").isNotNull())
    vocab = (index.join(layout, ["feature", "category"], "left")
             .select("feature", "category", "index", "slot"))
    stacked = stack_categories(rows, spec, keep=(spec.key,))
    return (stacked.join(vocab, ["feature", "category"], "left")
            .select(spec.key, "feature", "category", "index", "slot"))


def assembled_frame(rows: DataFrame, spec: FeatureSpec = INCOME_SPEC) -> DataFrame:
    """Encoded feature vector (as an array) of every encodable model row."""
    encoders = fit_encoders(train_rows(rows), spec)
    encoded = encoders.transform(rows)
    return encoded.select(spec.key, "split", spec.label,
                          vector_to_array("features").alias("features"))


def label_index_frame(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Frequency index of the two label texts against the fixed label."""
    texts = (train_rows(rows).join(current.select("person_id", "income"), "person_id")
             .select(normalised_income("income").alias("label_text"), "label"))
    counts = texts.groupBy("label_text").agg(F.count(F.lit(1)).alias("rows"),
                                            F.max("label").alias("label"))
    # Two rows at most, so the ordering window is trivially small.
    w = Window.orderBy(F.col("rows").desc(), F.col("label_text").asc())
    out = counts.withColumn("frequency_index", (F.row_number().over(w) - 1).cast("double"))
    return out.select("label_text", "rows", "frequency_index", "label",
                      (F.col("frequency_index") == F.col("label")).alias("agrees"))


def numeric_profile_frame(rows: DataFrame, spec: FeatureSpec = INCOME_SPEC) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in spec.numeric)
    long = train_rows(rows).select(
        spec.label, F.expr(f"stack({len(spec.numeric)}, {pairs}) as (feature, value)"))
    return (long.groupBy("feature", spec.label)
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
                 F.max("value").alias("max")))


def approx_quantiles_frame(rows: DataFrame, spec: FeatureSpec = INCOME_SPEC,
                           accuracy: int = 10_000) -> DataFrame:
    """Deciles of each numeric feature with rank error at most n / accuracy
    (Greenwald-Khanna sketches merged across partitions)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    pairs = ", ".join(f"'{c}', `{c}`" for c in spec.numeric)
    long = train_rows(rows).select(F.expr(f"stack({len(spec.numeric)}, {pairs}) as (feature, value)"))
    agg = long.groupBy("feature").agg(
        F.percentile_approx("value", qs, accuracy).alias("values"))
    return agg.select("feature", F.posexplode("values").alias("i", "value")).select(
        "feature", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        "value")


def label_prevalence_frame(rows: DataFrame, spec: FeatureSpec = INCOME_SPEC) -> DataFrame:
    train = train_rows(rows)
    index = category_index(train, spec)
    pos = (stack_categories(train, spec, keep=(spec.label,))
           .groupBy("feature", "category")
           .agg(F.sum((F.col(spec.label) == 1.0).cast("long")).alias("positives")))
    return (index.join(pos, ["feature", "category"])
            .select("feature", "category", "rows", "positives",
                    (F.col("positives") / F.col("rows")).alias("positive_rate"),
                    F.col("index").alias("rank")))


def unseen_categories_frame(rows: DataFrame, spec: FeatureSpec = INCOME_SPEC) -> DataFrame:
    """Categories of test rows never seen in training, with the number of
    test rows holding each (rows the encoders must skip).

    A row with a null category gives each feature's total, 0 included."""
    vocab = category_index(train_rows(rows), spec).select("feature", "category")
    test = stack_categories(rows.where(F.col("split") == F.lit(TEST)), spec, keep=(spec.key,))
    unseen = test.join(vocab, ["feature", "category"], "left_anti")
    found = unseen.groupBy("feature", "category").agg(F.count(F.lit(1)).alias("test_rows"))
    features = rows.sparkSession.createDataFrame([(c,) for c in spec.categorical], "feature string")
    totals = (features.join(found, "feature", "left").groupBy("feature")
              .agg(F.coalesce(F.sum("test_rows"), F.lit(0)).alias("test_rows")))
    return found.unionByName(totals.select("feature", F.lit(None).cast("string").alias("category"),
                                           "test_rows"))


# Jobs over a folder of tables -------------------------------------------------

def category_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of every category of every categorical feature."""
    return category_index(train_rows(modelling_rows(spark, folder)))


def feature_encoding_train_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Slot layout of the feature vector fitted on the training rows.

    The fitted encoders are saved (under a fresh work folder) so the same
    layout can be applied to any table with ``PipelineModel.load``."""
    rows = modelling_rows(spark, folder)
    fit_encoders(train_rows(rows)).write().save(new_folder(spark, "encoders"))
    return slot_layout_from_index(category_index(train_rows(rows)))


def one_hot_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Which one-hot slot each model row sets for each categorical feature."""
    return one_hot_positions_frame(modelling_rows(spark, folder))


def assembled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Full numeric feature vector of every encodable model row."""
    return assembled_frame(modelling_rows(spark, folder))


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of the label texts, checked against the fixed label."""
    current = current_rows(census_rows(spark, folder))
    return label_index_frame(with_split(model_rows(current)), current)


def census_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, min and max of each numeric by label."""
    return numeric_profile_frame(modelling_rows(spark, folder))


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of each numeric feature over training rows."""
    return approx_quantiles_frame(modelling_rows(spark, folder))


def label_prevalence_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and positive share of every category in the training rows."""
    return label_prevalence_frame(modelling_rows(spark, folder))


def unseen_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Test categories the training encoders cannot encode."""
    return unseen_categories_frame(modelling_rows(spark, folder))
