"""Text quality by a small convolutional network that reads bytes.

A text is cut into chunks that overlap by the width of a filter, so every filter
sees every place of the whole text.  In each chunk the strongest answer of each
filter counts (max pooling); the answers of all chunks are averaged and a
hidden layer turns them into one probability.  The network is trained here, on a
bounded number of labelled texts, and applied to all texts in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.labelled import draw_labels, join_labels
from tabml.sources.tables import read_table

#: Bytes in a chunk and under a filter, and from one place of a filter to the next.
CHUNK, WIDTH, STRIDE = 512, 8, 2
#: Numbers that describe a byte, filters, and hidden units.
DEPTH, FILTERS, HIDDEN = 8, 48, 16
#: Stands behind the end of a text, so that the network can tell short ones.
BEYOND = 256
#: The network is fitted on at most this many texts of at most this many bytes.
FITTED_TEXTS, FITTED_BYTES = 4_096, 16_384
EPOCHS, BATCH, RATE = 12, 32, 3e-3
#: Chunks that are held in memory at a time.
TOGETHER = 128

STEP, PLACES = CHUNK - WIDTH, (CHUNK - WIDTH) // STRIDE + 1


def _chunk_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each chunk starts, and the text it belongs to; each text has one at least."""
    counts = np.maximum(1, -(-(np.diff(offsets) - WIDTH) // STEP))
    text = np.repeat(np.arange(len(counts)), counts)
    return offsets[text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)), text


def _chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    at = starts[:, None] + np.arange(CHUNK)
    inside = at < ends[:, None]
    out = np.full(at.shape, BEYOND, dtype=np.int16)
    out[inside] = data[at[inside]]
    return out


class ByteNetwork:
    """``weights``: byte vectors, filters and their offsets, hidden layer and its
    offsets, output layer and its offset."""

    def __init__(self, seed: int = 1, kind: type = np.float32):
        draw = np.random.default_rng(seed)
        shapes = [(BEYOND + 1, DEPTH), (WIDTH * DEPTH, FILTERS), (FILTERS,), (FILTERS, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
        scales = [1, (WIDTH * DEPTH) ** -0.5, 0, FILTERS ** -0.5, 0, HIDDEN ** -0.5, 0]
        self.weights = [(scale * draw.normal(size=shape)).astype(kind) for shape, scale in zip(shapes, scales)]

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """The byte vectors under a filter at each of its places, as a view."""
        vectors = self.weights[0][chunks]
        a, b, c = vectors.strides
        return np.lib.stride_tricks.as_strided(vectors, (len(chunks), PLACES, WIDTH * DEPTH), (a, STRIDE * b, c))

    def pool(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each chunk, and its place."""
        answers = (windows.reshape(-1, WIDTH * DEPTH) @ self.weights[1]).reshape(len(windows), PLACES, FILTERS)
        place = answers.argmax(1)
        best = np.take_along_axis(answers, place[:, None], 1)[:, 0]
        return np.maximum(best + self.weights[2], 0), place

    def combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden units and log-odds of texts with these mean answers."""
        hidden = np.maximum(pooled @ self.weights[3] + self.weights[4], 0)
        return hidden, hidden @ self.weights[5] + self.weights[6]

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each text that lies between two offsets of ``data``."""
        starts, text = _chunk_starts(offsets)
        total = np.zeros((len(offsets) - 1, FILTERS))
        for at in range(0, len(starts), TOGETHER):
            own = text[at:at + TOGETHER]
            np.add.at(total, own, self.pool(self._windows(_chunks(data, starts[at:at + TOGETHER], offsets[own + 1])))[0])
        odds = self.combine(total / np.bincount(text, minlength=len(total))[:, None])[1]
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))

    def gradient(self, texts: Sequence[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """How the mean log loss changes with each weight."""
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        starts, text = _chunk_starts(offsets)
        chunks = _chunks(np.frombuffer(b"".join(texts), dtype=np.uint8), starts, offsets[text + 1])
        windows, counts = self._windows(chunks), np.bincount(text)[:, None]
        answers, place = self.pool(windows)
        pooled = (np.add.reduceat(answers, np.searchsorted(text, np.arange(len(texts)))) / counts).astype(answers.dtype)
        hidden, odds = self.combine(pooled)
        error = ((1 / (1 + np.exp(-odds)) - labels) / len(texts)).astype(answers.dtype)
        to_hidden = error[:, None] * self.weights[5] * (hidden > 0)
        to_answers = ((to_hidden @ self.weights[3].T) / counts)[text].astype(answers.dtype) * (answers > 0)
        # Only the place of the strongest answer takes part, so only its bytes change.
        chunk = np.arange(len(chunks))[:, None]
        filters = np.einsum("cf,cfk->kf", to_answers, windows[chunk, place], optimize=True)
        to_bytes = (to_answers[:, :, None] * self.weights[1].T).reshape(-1, DEPTH)
        seen = chunks[chunk[:, :, None], place[:, :, None] * STRIDE + np.arange(WIDTH)].ravel()
        vectors = np.stack([np.bincount(seen, to_bytes[:, d], BEYOND + 1) for d in range(DEPTH)], 1)
        return [vectors, filters, to_answers.sum(0), pooled.T @ to_hidden, to_hidden.sum(0), hidden.T @ error, error.sum(keepdims=True)]


def train(texts: Sequence[bytes], labels: np.ndarray, seed: int = 1) -> ByteNetwork:
    """Fit a network by Adam.  With labels of one kind, or none, it gives every
    text the same probability."""
    network = ByteNetwork(seed)
    if len(np.unique(labels)) < 2:
        network.weights[5][:] = 0
        network.weights[6][:] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        return network
    draw, step = np.random.default_rng(seed), 0
    mean, square = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    steps = EPOCHS * -(-len(texts) // BATCH)
    for _ in range(EPOCHS):
        order = draw.permutation(len(texts))
        for own in (order[i:i + BATCH] for i in range(0, len(order), BATCH)):
            rate, step = RATE * (1 - step / steps), step + 1
            for w, g, m, s in zip(network.weights, network.gradient([texts[i] for i in own], labels[own]), mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-7)
    return network


def fit_quality(texts: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Learn from ``texts`` (id, text) and ``labels`` (id, label 0 or 1).

    At most 4,096 labelled texts of at most 16 KB are used, chosen by the hash of
    their ids; those alone go to the driver."""
    short = texts.where(F.octet_length("text") <= FITTED_BYTES)
    rows = join_labels(short, draw_labels(labels, FITTED_TEXTS)).toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    return train([t.encode() for t in rows["text"].to_pylist()], rows["label"].to_numpy().astype(np.float32))


def _score(network: ByteNetwork) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
            yield pa.record_batch([batch.column(0), pa.array(network.scores(data, offsets))], names=["id", "score"])
    return score


def score_quality(texts: DataFrame, network: ByteNetwork) -> DataFrame:
    """``id, score`` for every row of ``texts`` (id, text): the probability that
    its quality is good.  Null texts count as empty; these get a score too."""
    return texts.select("id", "text").mapInArrow(_score(network), "id long, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a network that never saw a quarter of the labels."""
    quarter = F.crc32(F.col("id").cast("string").cast("binary")) % 4
    texts = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    network = fit_quality(texts, labels.where(quarter != 2))
    return score_quality(texts, network).select(
        F.col("id").alias("doc_id"), (quarter == 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
