"""Exact ROC curves and AUC per group, computed on the cluster.

Rows are first reduced to a histogram of (group, score) -> positives,
negatives with map-side partial aggregation, so ties and hot groups shrink
before any shuffle.  The histogram is then scanned in falling score order
with :func:`tabml.operators.prefix.segmented_scan`; every distinct score
becomes one curve point with the counts at or above it.

AUC is the share of (positive, negative) pairs ranked correctly, ties
counting one half.  Over the histogram that is
``sum(neg_s * (tp_s - pos_s / 2)) / (P * N)``, equal to the trapezoid area
under the curve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.operators.prefix import segmented_scan

POINT_COLUMNS = ["threshold", "tp", "fp", "tpr", "fpr"]


def score_histogram(df: DataFrame, keys: Sequence[str], score: str = "score",
                    label: str = "label") -> DataFrame:
    """(keys, score) -> pos, neg.  Label 1.0 is positive, 0.0 negative."""
    return (df.groupBy(*keys, F.col(score).alias("score"))
            .agg(F.sum((F.col(label) == 1.0).cast("long")).alias("pos"),
                 F.sum((F.col(label) == 0.0).cast("long")).alias("neg")))


def curve_scan(hist: DataFrame, keys: Sequence[str],
               n_blocks: int | None = None) -> DataFrame:
    """Histogram rows with cumulative counts in falling score order.

    Columns: keys, score, pos, neg, tp, fp (counts with score >= this one),
    P, N (group totals), next_pos, next_neg (counts of the next lower score,
    null for the lowest), position (1 for the highest score), points.
    """
    scan = segmented_scan(hist, keys, [("score", False)], sums=["pos", "neg"],
                          leads=["pos", "neg"], n_blocks=n_blocks)
    return scan.select(
        *keys, "score", "pos", "neg",
        F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
        F.col("total_pos").alias("P"), F.col("total_neg").alias("N"),
        "next_pos", "next_neg", "position", F.col("group_rows").alias("points"))


def auc_from_histogram(hist: DataFrame, keys: Sequence[str],
                       n_blocks: int | None = None) -> DataFrame:
    """keys -> positives, negatives, auc (null when a class is empty)."""
    scan = curve_scan(hist, keys, n_blocks)
    pairs = F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)
    agg = (scan.groupBy(*keys)
           .agg(F.max("P").alias("positives"), F.max("N").alias("negatives"),
                F.sum(pairs).alias("_pairs")))
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*keys, "positives", "negatives",
                      F.try_divide(F.col("_pairs"), denom).alias("auc"))


def auc(df: DataFrame, keys: Sequence[str], score: str = "score",
        label: str = "label", n_blocks: int | None = None) -> DataFrame:
    """Exact AUC of ``score`` against ``label`` for every group of ``keys``."""
    return auc_from_histogram(score_histogram(df, keys, score, label), keys, n_blocks)


def _rates(tp, fp) -> list:
    return [F.try_divide(tp.cast("double"), F.col("P").cast("double")).alias("tpr"),
            F.try_divide(fp.cast("double"), F.col("N").cast("double")).alias("fpr")]


def _start_points(scan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The (+Infinity, 0, 0) point that opens each group's curve."""
    first = scan.where(F.col("position") == 1)
    return first.select(*keys, F.lit(float("inf")).alias("threshold"),
                        F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"),
                        *_rates(F.lit(0), F.lit(0)))


def roc_points(hist: DataFrame, keys: Sequence[str],
               n_blocks: int | None = None) -> DataFrame:
    """Full exact curve: one point per distinct score plus the start point."""
    scan = curve_scan(hist, keys, n_blocks)
    pts = scan.select(*keys, F.col("score").alias("threshold"), "tp", "fp",
                      *_rates(F.col("tp"), F.col("fp")))
    return _start_points(scan, keys).unionByName(pts)


def roc_points_drop_intermediate(hist: DataFrame, keys: Sequence[str],
                                 n_blocks: int | None = None) -> DataFrame:
    """The curve without interior points whose step from the previous point
    equals the step to the next point (collinear, evenly spaced points)."""
    scan = curve_scan(hist, keys, n_blocks)
    interior = (F.col("position") > 1) & F.col("next_pos").isNotNull()
    same_step = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    kept = scan.where(~(interior & same_step))
    pts = kept.select(*keys, F.col("score").alias("threshold"), "tp", "fp",
                      *_rates(F.col("tp"), F.col("fp")))
    return _start_points(scan, keys).unionByName(pts)


def roc_plot_points(hist: DataFrame, keys: Sequence[str], max_points: int = 1000,
                    n_blocks: int | None = None) -> DataFrame:
    """A bounded set of exact curve points for plotting.

    The cumulative row count ``tp + fp`` is cut into ``max_points`` equal bands.
    The first and the last point of every band are kept, with the start point, so
    at most ``2 * max_points + 2`` points remain.  Each is a point of the exact
    curve, and between two of them that are not neighbours there the count grows
    by less than one band.  Short curves stay whole.
    """
    scan = curve_scan(hist, keys, n_blocks)

    def band(count):
        return F.floor(count * F.lit(max_points) / (F.col("P") + F.col("N")))
    count = F.col("tp") + F.col("fp")
    first = band(count) != band(count - F.col("pos") - F.col("neg"))
    last = F.col("next_pos").isNull() | (band(count) != band(count + F.col("next_pos") + F.col("next_neg")))
    pts = scan.where((F.col("points") <= max_points + 1) | first | last).select(
        *keys, F.col("score").alias("threshold"), "tp", "fp", *_rates(F.col("tp"), F.col("fp")))
    return _start_points(scan, keys).unionByName(pts)


def auc_with_error(hist: DataFrame, keys: Sequence[str], n_blocks: int | None = None) -> DataFrame:
    """keys -> auc, std_error.

    The placement of a positive is the share of negatives that score lower, that
    of a negative the share of positives that score higher, ties counting one
    half.  Both have the AUC as their mean; the standard error adds their sample
    variances, each divided by the number of its rows.  It is null when a class
    has fewer than two rows.  Only the order of scores matters."""
    scan = curve_scan(hist, keys, n_blocks)
    lower = F.try_divide(F.col("N") - F.col("fp") + F.col("neg") / 2, F.col("N"))
    higher = F.try_divide(F.col("tp") - F.col("pos") / 2, F.col("P"))
    sums = {"_v": F.col("pos") * lower, "_vv": F.col("pos") * lower * lower,
            "_w": F.col("neg") * higher, "_ww": F.col("neg") * higher * higher}
    agg = scan.groupBy(*keys).agg(F.max("P").alias("P"), F.max("N").alias("N"),
                                  *[F.sum(c).alias(name) for name, c in sums.items()])

    def spread(total, squares, n):
        variance = F.try_divide(F.col(squares) - F.try_divide(F.col(total) * F.col(total), F.col(n)), F.col(n) - 1)
        return F.greatest(variance, F.lit(0.0)) / F.col(n)
    error = F.sqrt(spread("_v", "_vv", "P") + spread("_w", "_ww", "N"))
    return agg.select(*keys, F.try_divide(F.col("_v"), F.when(F.col("N") > 0, F.col("P"))).alias("auc"),
                      F.when((F.col("P") > 1) & (F.col("N") > 1), error).alias("std_error"))


def binned_auc(hist: DataFrame, keys: Sequence[str], bins: int = 1000,
               n_blocks: int | None = None) -> DataFrame:
    """AUC from a curve reduced to about ``bins`` points.

    Consecutive distinct scores are grouped into chunks of
    ``max(1, points // bins)`` scores; each chunk keeps only its last point
    (the cumulative counts at its lowest score), which is a point of the
    exact curve.  The trapezoid area under the reduced curve, from (0, 0) to
    the last point, is the result.  Each group keeps at most about ``bins``
    points, so the final per-group window is bounded.
    """
    scan = curve_scan(hist, keys, n_blocks)
    chunk = F.greatest(F.floor(F.col("points") / F.lit(bins)), F.lit(1))
    last_in_chunk = ((F.col("position") % chunk) == 0) | F.col("next_pos").isNull()
    reduced = scan.where(last_in_chunk).select(*keys, "score", "tp", "fp", "P", "N")
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc())
    prev_tp = F.coalesce(F.lag("tp").over(w), F.lit(0))
    prev_fp = F.coalesce(F.lag("fp").over(w), F.lit(0))
    area = ((F.col("fp") - prev_fp).cast("double")
            * (F.col("tp") + prev_tp).cast("double") / 2.0)
    agg = (reduced.withColumn("_area", area).groupBy(*keys)
           .agg(F.max("P").alias("positives"), F.max("N").alias("negatives"),
                F.sum("_area").alias("_area")))
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*keys, "positives", "negatives",
                      F.try_divide(F.col("_area"), denom).alias("auc"))
