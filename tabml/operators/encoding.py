"""Feature encoding: category indexes, one-hot blocks and the assembled vector.

The encoders are stock MLlib stages fitted on training rows only:

* one multi-column ``StringIndexer`` (frequency order, ties by code point;
  rows with a null or unseen category are skipped, since they cannot be
  encoded),
* a ``OneHotEncoder`` that drops the last index (n categories -> n - 1 slots),
* a ``VectorAssembler`` putting the one-hot blocks first, then the numerics
  unscaled.

The same layout is also available as DataFrames (category index, slot
layout, one-hot positions) for inspection and SQL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.operators.prefix import rank_within


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles of a modelling table."""

    key: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    extra: tuple[str, ...] = field(default=())

    def index_col(self, c: str) -> str:
        return f"{c}_index"

    def vector_col(self, c: str) -> str:
        return f"{c}_vec"


# Roles of the census income table: six numerics, five categoricals.
INCOME_SPEC = FeatureSpec(
    key="person_id", label="label",
    numeric=("age", "fnlwgt", "education_num", "capital_gain", "capital_loss",
             "hours_per_week"),
    categorical=("workclass", "education", "relationship", "race", "sex"),
)


def encoder_pipeline(spec: FeatureSpec = INCOME_SPEC, handle_invalid: str = "skip") -> Pipeline:
    """Unfitted encoder stages: indexer, one-hot encoder, assembler.

    ``handle_invalid`` decides what happens to a null or unseen category:
    ``skip`` drops the row (the default: such rows cannot be encoded),
    ``error`` fails the job, ``keep`` gives it an extra index whose one-hot
    block is all zeros."""
    cats = list(spec.categorical)
    indexer = StringIndexer(inputCols=cats, outputCols=[spec.index_col(c) for c in cats],
                            handleInvalid=handle_invalid, stringOrderType="frequencyDesc")
    onehot = OneHotEncoder(inputCols=[spec.index_col(c) for c in cats],
                           outputCols=[spec.vector_col(c) for c in cats], dropLast=True)
    assembler = VectorAssembler(inputCols=[spec.vector_col(c) for c in cats] + list(spec.numeric),
                                outputCol="features", handleInvalid="error")
    return Pipeline(stages=[indexer, onehot, assembler])


def fit_encoders(train: DataFrame, spec: FeatureSpec = INCOME_SPEC,
                 handle_invalid: str = "skip") -> PipelineModel:
    """Fit the encoders on training rows (one pass for all categoricals)."""
    return encoder_pipeline(spec, handle_invalid).fit(train)


def label_indexer(label_text: str, positive: str, negative: str,
                  output: str = "label") -> StringIndexerModel:
    """Map a two-valued text label to 0.0 / 1.0 with a fixed positive class.

    A frequency-ordered indexer makes the rarer value 1.0, which can flip
    between samples; fixing the order keeps the positive class stable.
    Other values (and nulls) are rejected."""
    return StringIndexerModel.from_labels([negative, positive], inputCol=label_text,
                                          outputCol=output, handleInvalid="error")


def rarer_is_positive(rows: DataFrame, text: str, counted: Column, output: str = "label") -> tuple[DataFrame, str]:
    """Add a 0.0 / 1.0 label for a text column; also return the positive text.

    The text that is rarer among ``counted`` rows is 1.0, on equal counts the one
    that comes later by code point.  Raises ValueError unless the column holds
    exactly two texts, nulls included."""
    texts = rows.groupBy(text).agg(F.count_if(counted).alias("n")).limit(3).collect()
    if len(texts) != 2 or any(r[0] is None for r in texts):
        raise ValueError(f"{text} must hold exactly two texts, found {'three or more' if len(texts) > 2 else [r[0] for r in texts]}")
    texts.sort(key=lambda r: r[0], reverse=True)
    positive = min(texts, key=lambda r: r["n"])[0]
    return rows.withColumn(output, (F.col(text) == F.lit(positive)).cast("double")), positive


def stack_categories(df: DataFrame, spec: FeatureSpec = INCOME_SPEC,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row and categorical feature: feature, category."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in spec.categorical)
    stacked = F.expr(f"stack({len(spec.categorical)}, {pairs}) as (feature, category)")
    return df.select(*keep, stacked)


def category_index(train: DataFrame, spec: FeatureSpec = INCOME_SPEC) -> DataFrame:
    """feature, category, rows, index: 0 for the most frequent category of a
    feature, ties by code-point order of the text (as the indexer orders)."""
    return index_from_counts(stack_categories(train, spec).where(F.col("category").isNotNull())
                             .groupBy("feature", "category").agg(F.count(F.lit(1)).alias("rows")))


def index_from_counts(counts: DataFrame) -> DataFrame:
    """``category_index`` of counted categories: feature, category, rows."""
    # A vocabulary of dirty text can grow with the data, so the ranking uses
    # the size-checked scan rather than one window task per feature.
    ranked = rank_within(counts, ["feature"], [("rows", False), ("category", True)], "index")
    return ranked.withColumn("index", (F.col("index") - 1).cast("int"))


def slot_layout_from_index(index: DataFrame, spec: FeatureSpec = INCOME_SPEC) -> DataFrame:
    """slot, feature, category for every vector position.

    A feature with n categories owns slots for indexes 0..n-2; the numerics
    follow.  ``index`` is small (one row per category), so its per-feature
    sizes are aggregated and the offsets computed over at most a handful of
    rows.
    """
    order = F.create_map(*[x for i, c in enumerate(spec.categorical)
                           for x in (F.lit(c), F.lit(i))])
    sizes = index.groupBy("feature").agg((F.count(F.lit(1)) - 1).alias("width"))
    sizes = sizes.withColumn("_pos", order[F.col("feature")])
    w = Window.orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("width").over(w), F.lit(0)))
    one_hot = (index.join(offsets, "feature")
               .where(F.col("index") < F.col("width"))
               .select((F.col("offset") + F.col("index")).cast("int").alias("slot"),
                       "feature", "category"))
    n_onehot = offsets.agg(F.sum("width").alias("n"))
    numerics = F.expr(
        "inline(array(" + ", ".join(f"named_struct('i', {i}, 'feature', '{c}')"
                                    for i, c in enumerate(spec.numeric)) + "))")
    num = (n_onehot.select(F.col("n"), numerics)
           .select((F.coalesce(F.col("n"), F.lit(0)) + F.col("i")).cast("int").alias("slot"),
                   "feature", F.lit(None).cast("string").alias("category")))
    return one_hot.unionByName(num)


def slot_layout_from_model(encoders: PipelineModel, spec: FeatureSpec = INCOME_SPEC) -> list:
    """(slot, feature, category) tuples read from fitted encoders.

    The vocabularies live in the fitted model (one list per feature), so this
    is model-sized, not data-sized.
    """
    indexer = encoders.stages[0]
    # With "keep" the extra index for unseen values is the dropped last one,
    # so every training category has a slot.
    keep = indexer.getOrDefault("handleInvalid") == "keep"
    out, slot = [], 0
    for feature, labels in zip(spec.categorical, indexer.labelsArray):
        for category in (labels if keep else labels[:-1]):
            out.append((slot, feature, category))
            slot += 1
    for feature in spec.numeric:
        out.append((slot, feature, None))
        slot += 1
    return out


def slot_names(encoders: PipelineModel, spec: FeatureSpec = INCOME_SPEC) -> list[str]:
    """'feature=category' for one-hot slots, the feature name for numerics."""
    return [f if c is None else f"{f}={c}" for _, f, c in slot_layout_from_model(encoders, spec)]
