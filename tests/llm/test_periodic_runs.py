import random
import re

from tabml.llm.periodic_runs import periodic_runs


def brute_force(text):
    """Every run by its definition, and the words that are left."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, runs, dropped = len(words), set(), set()
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period) and not any((start, end) == r[:2] for r in runs):
                runs.add((start, end, period))
                dropped.update(range(start + period, end))
            start = max(start + 1, end - period + 1)
    kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
    return sorted((a, b - a, p) for a, b, p in runs), kept


def looping_texts(n):
    """Made-up texts of few words, in which stretches of words repeat."""
    draw, texts = random.Random(8), []
    for i in range(n):
        words = []
        while len(words) < draw.choice([5, 30, 150]):
            block = draw.choices(["a", "b", "A", "c\x1cd", "é"][:1 + i % 5], k=draw.randrange(1, 12))
            words += block * draw.choice([1, 1, 3, 4, 6]) + block[:draw.randrange(12)]
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    return texts


def test_long_texts_take_little_time(spark):
    common = random.Random(2).choices(["the", "of", "and"], k=300_000)
    texts = ["word " * 500_000, " ".join(common), "one two three " * 100_000 + "end"]
    found = {r.doc_id: r for r in periodic_runs(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [tuple(r) for r in found[0].runs] == [(0, 500_000, 1)] and found[0].collapsed == "word"
    assert len(found[1].runs) > 1000
    assert [tuple(r) for r in found[2].runs] == [(0, 300_000, 3)] and found[2].collapsed == "one two three end"


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
