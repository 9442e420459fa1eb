"""A bounded draw of labelled texts, for models that are fitted on a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draw_labels(labels: DataFrame, most: int) -> DataFrame:
    """``id, label`` of at most ``most`` labelled ids, the same ones in each run.

    Ids and labels that are null are left out, and so are ids whose labels
    disagree; an id that repeats its label counts once.  The result may be
    broadcast: ids are chosen by hash before anything is sent to one place."""
    known = (labels.where("id is not null and label in (0, 1)").groupBy("id")
             .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("_other"))
             .where("label = _other").select("id", "label"))
    n = known.count()
    draw = F.shiftrightunsigned(F.xxhash64("id"), 1) / F.lit(2.0 ** 63)
    # Twice as many as needed, so that only a bounded number is put in order.
    return known.where(draw <= 2 * most / max(n, 1)).orderBy(draw, "id").limit(most)


def join_labels(texts: DataFrame, drawn: DataFrame) -> DataFrame:
    """``id, text, label`` of drawn ids; texts stay where they are."""
    return texts.join(F.broadcast(drawn), "id").select("id", "text", "label")
