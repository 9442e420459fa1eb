"""Toxic passages as maximum-scoring segments of word log-odds.

Each word scores how much likelier it is in toxic than in other labelled texts,
under a Dirichlet prior that expects no difference.  A word counts once per text,
so one text that repeats it proves little.  A passage is a run
of words whose scores sum to a maximum; one scan finds all of them.  In texts
that are not toxic the best sum follows an extreme-value law, which turns sums
into evidence that texts of any length share, and held-back labels turn this
evidence, on a scale that flattens for the many passages of very long texts, into
a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.blocks import LETTERS, Block, blocks
from tabml.llm.labelled import draw_labels, join_labels
from tabml.sources.tables import read_table

#: The model is fitted on at most this many labelled texts.
FITTED_TEXTS = 50_000
#: Texts that the prior adds to each word, spread over the labels as all
#: words are; standard errors that a score gives up; and what each word costs,
#: so that sums fall outside toxic passages.
PRIOR, CAUTION, COST = 2.0, 3.0, 0.02
PASSAGE = "array<struct<first:int,last:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Words (hashes, ascending) that tell toxic texts from others, their scores,
    the decay rate of chance sums, and the calibration."""

    words: np.ndarray
    scores: np.ndarray
    decay: float
    slope: float = 1.0
    intercept: float = -3.0

    def score(self, words: np.ndarray) -> np.ndarray:
        """The score of each word; words that the model does not know only cost."""
        if not len(self.words):
            return np.full(len(words), -COST)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.scores[at], -COST)


def _words(block: Block) -> np.ndarray:
    return block.hashes(block.starts, block.ends).view(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """text, label -> for each word of a block, how many texts of either label have it"""
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for at, to, block in blocks(batch.column(0), LETTERS):
            words, text = _words(block), np.repeat(np.arange(at, to), np.diff(block.first))
            order = np.lexsort((text, words))
            words, text = words[order], text[order]
            first = np.ones(len(words), dtype=bool)
            first[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
            words, own = np.unique(words[first], return_inverse=True)
            toxic = np.bincount(own, labels[text[first]], len(words)).astype(np.int64)
            yield pa.record_batch([pa.array(words), pa.array(np.bincount(own, minlength=len(words)) - toxic),
                                   pa.array(toxic)], names=["word", "clean", "toxic"])


def _telling_words(counts: DataFrame) -> ToxicityModel:
    """The words whose share among toxic texts differs from that among others by
    more than ``CAUTION`` standard errors, and the decay rate: the positive number
    at which the mean of exp(rate * score) over words of clean texts is 1."""
    n, n_clean, n_toxic = (x or 0 for x in counts.agg(F.count("*"), F.sum("clean"), F.sum("toxic")).first())
    part = (n_clean + 1) / (n_clean + n_toxic + 2)
    clean, toxic = F.col("clean") + PRIOR * part, F.col("toxic") + PRIOR * (1 - part)
    all_clean, all_toxic = n_clean + PRIOR * part * n + 1e-9, n_toxic + PRIOR * (1 - part) * n + 1e-9
    change = F.log(toxic / all_toxic) - F.log(clean / all_clean)
    beyond = F.abs(change) - CAUTION * F.sqrt(1 / clean + 1 / toxic)
    told = (counts.where(beyond > 0).select("word", (F.signum(change) * beyond - COST).alias("score"),
                                            (clean / all_clean).alias("share")).toArrow().sort_by("word"))
    words, scores, share = (c.to_numpy() for c in told.columns)
    low, high = 0.0, 8.0
    for _ in range(50):
        middle = (low + high) / 2
        mean = share @ np.exp(middle * scores) + (1 - share.sum()) * np.exp(-middle * COST)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return ToxicityModel(words, scores, max(low, 0.05))


def segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """All maximal runs with a positive sum, (first, last, sum), in one pass.

    A run remembers the total before it, the total at its end, and the nearest
    run before it that starts from a lower total.  A new run joins that one if
    the total has risen above its end."""
    runs: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for at, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first = at
        while True:
            back = len(runs) - 1
            while back >= 0 and runs[back][2] >= before:
                back = runs[back][4]
            if back < 0 or runs[back][3] >= total:
                break
            first, before = runs[back][0], runs[back][2]
            del runs[back:]
        runs.append((first, at, before, total, back))
    return [(first, last, end - start) for first, last, start, end, _ in runs]


def _find(model: ToxicityModel) -> Callable:
    """id, text -> the significant passages and the text's evidence."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, block in blocks(batch.column(1), LETTERS):
                scores = model.score(_words(block))
                passages, evidence = [], []
                for start, end in zip(block.first[:-1], block.first[1:]):
                    own = scores[start:end]
                    chance = np.log(len(own) + 1)
                    sums = np.concatenate([[0.0], np.cumsum(own)])
                    best = model.decay * (sums - np.minimum.accumulate(sums)).max() - chance
                    found = []
                    if best > 0:
                        found = [(a, b, s) for a, b, s in segments(own.tolist()) if model.decay * s > chance]
                    passages.append([{"first": a, "last": b, "score": s} for a, b, s in found])
                    evidence.append(sum(model.decay * s - chance for _, _, s in found) if found else best)
                kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))
                yield pa.record_batch([batch.column(0).slice(at, to - at), pa.array(passages, kind),
                                       pa.array(evidence, pa.float64())], names=["id", "passages", "evidence"])
    return find


def _evidence(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    return texts.mapInArrow(_find(model), f"id long, passages {PASSAGE}, evidence double")


def _flat(evidence: str) -> Column:
    """The scale on which evidence is turned into a probability."""
    return F.asinh(evidence)


def fit_toxicity(texts: DataFrame, labels: DataFrame, calibrate: Column) -> ToxicityModel:
    """Learn from labelled texts: ``texts`` (id, text), ``labels`` (id, toxic).

    At most 50,000 labelled ids are used, chosen by hash; texts are never shuffled.
    Ids for which ``calibrate`` (on id) holds set the probability, the others the
    word scores.  Null and contradicting labels are left out, repeated ones count
    once.  Without labels of both kinds the model keeps its default calibration."""
    drawn = draw_labels(labels.select("id", F.col("toxic").alias("label")), FITTED_TEXTS).checkpoint()
    counts = (join_labels(texts, drawn.where(~calibrate)).select("text", "label")
              .mapInArrow(_count, "word long, clean long, toxic long")
              .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint())
    model = _telling_words(counts)
    judged = (_evidence(join_labels(texts, drawn.where(calibrate)).select("id", "text"), model)
              .join(F.broadcast(drawn), "id")
              .select(array_to_vector(F.array(_flat("evidence"))).alias("features"), F.col("label").cast("double"))
              .checkpoint())
    if judged.select("label").distinct().count() < 2:
        return model
    fitted = LogisticRegression(regParam=0.001, maxIter=50).fit(judged)
    return replace(model, slope=float(fitted.coefficients[0]), intercept=float(fitted.intercept))


def score_toxicity(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``id, passages, evidence, score`` for every row of ``texts`` (id, text).

    Passages are word positions, last included.  Null and blank texts have none
    and get the score of a text without toxic passages."""
    score = 1 / (1 + F.exp(-(F.lit(model.slope) * _flat("evidence") + F.lit(model.intercept))))
    return _evidence(texts.select("id", "text"), model).withColumn("score", score)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that never saw a fifth of the labels.

    ``held_out`` marks that fifth; it is null for documents without id."""
    fifth = F.crc32(F.col("id").cast("string").cast("binary")) % 5
    texts = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), "toxic")
    model = fit_toxicity(texts.where(fifth != 0), labels.where(fifth != 0), calibrate=fifth == 1)
    return score_toxicity(texts, model).select(
        F.col("id").alias("doc_id"), (fifth == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
