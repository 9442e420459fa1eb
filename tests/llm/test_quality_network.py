import random

import numpy as np

from tabml.llm.labelled import draw_labels
from tabml.llm.quality_network import CHUNK, STEP, ByteNetwork


def loss(network, texts, labels):
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    p = network.scores(data, np.concatenate([[0], np.cumsum([len(t) for t in texts])]))
    return -np.mean(np.log(np.where(labels == 1, p, 1 - p)))


def test_every_place_of_a_long_text_counts():
    network = ByteNetwork()
    text = b"plain words " * 400
    scores = set()
    for at in (0, CHUNK - 4, STEP + 3, 2500, len(text) - 6):
        changed = text[:at] + b"#$%&!?" + text[at + 6:]
        scores.add(float(network.scores(np.frombuffer(text + changed, np.uint8), np.array([0, len(text), 2 * len(text)]))[1]))
    plain = float(network.scores(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0])
    assert plain not in scores


def test_drawn_labels(spark):
    rows = [(i, i % 2) for i in range(500)] * 2 + [(7, 0), (8, None)]
    labels = spark.createDataFrame(rows, "id long, label int")
    drawn = sorted(map(tuple, draw_labels(labels, 100).collect()))
    assert len(drawn) == 100 == len(dict(drawn)) and all(label == i % 2 for i, label in drawn)
    assert drawn == sorted(map(tuple, draw_labels(labels.repartition(5), 100).collect()))
    assert 7 not in dict(map(tuple, draw_labels(labels, 1000).collect()))
