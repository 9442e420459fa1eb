import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from tabml.llm.near_duplicates import _linked, near_duplicates


def shingle_set(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def found(docs):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}


def test_full_tiles_of_copies_are_linked_in_little_memory():
    n = 2600
    tiles = pa.table({"id": pa.array(range(2 * n, 0, -1)), "second": pa.array([i >= n for i in range(2 * n)]),
                      "shingles": pa.array([np.arange(10, dtype=np.uint64).tobytes()] * (2 * n), pa.binary())})
    tracemalloc.start()
    links = _linked(tiles)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links["a"].unique().to_pylist() == [1] and links.num_rows == 2 * n - 1
    assert peak < 100e6
