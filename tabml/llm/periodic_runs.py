"""Runs of words that repeat with a period, such as looping generated text.

A text is compared with itself at every distance (lag) at once.  A word that
already stood ``lag`` words earlier opens the diagonal of that lag; every further
word that matches adds to the diagonal's length; a diagonal that ends with enough
matches gives a run at once.

Common words stand at many earlier places, so opening a diagonal for each would
take quadratic time.  A run of period p matches over at least 3p words, which
hold some p / 2 words in a row that start at a multiple of their number.  So lags
up to 2 are opened by single words, lags up to 4 by two words in a row, and so on,
looked up only at such multiples.  This finds every run in O(n log n) steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.blocks import Block, blocks

#: A run holds its period at least this often, and at least this many words.
REPEATS, SHORTEST = 4, 6
RUNS = "array<struct<start:long,length:long,period:long>>"


def _opened(stretches: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(at, lag) with size < lag <= 2 * size for which the ``size`` words from ``at``,
    a multiple of size, also stand ``lag`` words earlier."""
    later = np.repeat(stretches[2 * size::size], size)
    shared = min(len(later), len(stretches))
    earlier = np.flatnonzero(stretches[:shared] == later[:shared])
    at = (earlier // size + 2) * size
    return at, at - earlier


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(first, end, lag) of the matching words of every run.

    ``words`` are hashes of the words of some texts, of which the longest has
    ``longest`` words.  A value that occurs once must stand before, between and
    after the texts, so that no diagonal crosses them.  The run itself starts
    ``lag`` words before its first match."""
    found, values = [], words.tolist()
    known = np.zeros(len(words), dtype=np.int64)  # how far the run at a word goes on

    def follow(places: np.ndarray, lags: np.ndarray) -> None:
        ends: dict[int, int] = {}  # where the last diagonal of each lag ended
        for at, lag in zip(places.tolist(), lags.tolist()):
            if ends.get(lag, 0) > at:
                continue
            first = end = at
            while values[first - 1] == values[first - 1 - lag]:
                first -= 1
            while values[end] == values[end - lag]:
                end += 1
            ends[lag] = end
            if end - first >= max((REPEATS - 1) * lag, SHORTEST - lag):
                found.append((first, end, lag))
                known[first - lag:end] = np.maximum(known[first - lag:end], end)

    at = np.flatnonzero(words[1:] == words[:-1]) + 1
    follow(at, np.ones_like(at))
    size, stretches = 1, words
    while REPEATS * (size + 1) <= longest:
        at, lag = _opened(stretches, size)
        # Inside a run of a shorter period, this lag is only a multiple of that period.
        new = known[at - lag] < at + size
        follow(at[new], lag[new])
        stretches = stretches[:-size] * np.uint64(0x9E3779B97F4A7C15) + stretches[size:]
        stretches ^= stretches >> np.uint64(29)
        size *= 2
    return found


def _without(block: Block, dropped: np.ndarray) -> pa.Array:
    """The texts of a block without some words, the others joined by one space."""
    starts, ends = block.starts[~dropped], block.ends[~dropped]
    text = np.searchsorted(block.offsets, starts, side="right")
    spaces = ends[:-1][text[1:] == text[:-1]]
    data = block.bytes.copy()
    data[spaces] = 32
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    kept = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    kept[spaces] = True
    offsets = np.concatenate([[0], np.cumsum(kept)])[block.offsets]
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[kept])).cast(pa.string())


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, text -> id, runs, collapsed"""
    for batch in batches:
        for at, to, block in blocks(batch.column(1), lower=False):
            counts = np.diff(block.first)
            text = np.repeat(np.arange(to - at), counts)
            words = np.arange(len(text) + to - at + 1, dtype=np.uint64)
            words[np.arange(len(text)) + text + 1] = block.hashes(block.starts, block.ends)
            runs = np.array(find_runs(words, counts.max(initial=0)), dtype=np.int64).reshape(-1, 3)
            before = block.first[:-1] + np.arange(to - at) + 1
            owner = np.searchsorted(before, runs[:, 0], side="right") - 1
            runs[:, :2] -= owner[:, None] + 1
            change = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(change, runs[:, 0], 1)
            np.add.at(change, runs[:, 1], -1)
            first, end, period = runs.T
            start = first - period - block.first[owner]
            order = np.lexsort((period, start, owner))
            spans = pa.StructArray.from_arrays([x[order] for x in (start, end - first + period, period)],
                                               names=["start", "length", "period"])
            offsets = np.searchsorted(owner[order], np.arange(to - at + 1)).astype(np.int32)
            yield pa.record_batch([batch.column(0).slice(at, to - at), pa.ListArray.from_arrays(offsets, spans),
                                   _without(block, np.cumsum(change[:-1]) > 0)], names=["id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, runs, collapsed`` for every row of ``docs``.

    A run is a stretch of words in which words ``period`` apart are equal, with no
    shorter period, that no neighbouring word continues; it has at least 6 words
    and 4 periods.  Runs may overlap and come by start (a word number from 0), then
    period.  ``collapsed`` is the text with only the first period of each run, its
    words joined by one space.  Words are separated by ASCII white space and
    compared with their case.

    Null, empty and blank texts have no runs and collapse to an empty text.
    Repeated rows and null ids each give a row; other columns are ignored."""
    return (docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
            .mapInArrow(_scan, f"id long, runs {RUNS}, collapsed string").withColumnRenamed("id", id))
