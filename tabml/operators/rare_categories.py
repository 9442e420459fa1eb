"""Text features with any number of values: rare and unseen ones share a slot.

A category is common if it holds at least a given share of the training rows, so a
feature has no more than 1 / share common categories, however many values it has.
They are counted on the cluster, and only the common ones reach the driver and the
saved model.  No row is refused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.operators.encoding import FeatureSpec, stack_categories

#: Texts are indexed with this mark before them, as a slot's name must not be empty.
MARK = "="
#: No row's marked text, so that a feature without common categories has a first slot too.
NONE = "none"


def common_categories(train: DataFrame, spec: FeatureSpec, share: float) -> list[list[str]]:
    """For each text feature, the categories of at least ``share`` of the rows, the
    most frequent first, ties by code point.  Null counts as empty text."""
    counts = (stack_categories(train, spec).groupBy("feature", F.coalesce("category", F.lit("")).alias("category"))
              .count())
    common = counts.where(F.col("count") >= share * train.count()).collect()
    return [[r["category"] for r in sorted((r for r in common if r["feature"] == feature),
                                           key=lambda r: (-r["count"], r["category"]))]
            for feature in spec.categorical]


def sharing_encoders(common: Sequence[Sequence[str]], spec: FeatureSpec) -> Pipeline:
    """Encoder stages: for each text feature one slot per common category and one
    for all others; then the numbers."""
    texts = list(spec.categorical)
    marked = ", ".join(f"concat('{MARK}', coalesce(`{c}`, '')) AS `{c}_marked`" for c in texts)
    # One indexer each: a shared one would pad shorter vocabularies with nulls.
    indexers = [StringIndexerModel.from_labels([MARK + text for text in own] or [NONE], inputCol=f"{c}_marked",
                                               outputCol=spec.index_col(c), handleInvalid="keep")
                for c, own in zip(texts, common)]
    onehot = OneHotEncoder(inputCols=[spec.index_col(c) for c in texts],
                           outputCols=[spec.vector_col(c) for c in texts], dropLast=False)
    assembler = VectorAssembler(inputCols=[*[spec.vector_col(c) for c in texts], *spec.numeric], outputCol="features")
    return Pipeline(stages=[SQLTransformer(statement=f"SELECT *, {marked} FROM __THIS__"), *indexers, onehot, assembler])


def rare_features(common: Sequence[Sequence[str]], spec: FeatureSpec) -> Column:
    """How many indexed text features of a row hold a category that is not common."""
    return sum((F.col(spec.index_col(c)) == (len(own) or 1)).cast("int") for c, own in zip(spec.categorical, common))
