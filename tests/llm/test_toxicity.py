"""The insults in these texts are made up for the tests."""

import random

from hypothesis import given
from hypothesis import strategies as st

from tabml.llm.toxicity import  segments


def repeated_best(scores, first=0):
    """All maximal segments by their definition: the best one, then both sides."""
    sums = [(sum(scores[a:b]), -(b - a), -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not sums or max(sums)[0] <= 0:
        return []
    total, length, start = max(sums)
    a, b = -start, -start - length
    return [*repeated_best(scores[:a], first), (first + a, first + b - 1, total),
            *repeated_best(scores[b:], first + b)]


@given(st.lists(st.integers(-50, 50).map(lambda x: x * 101 + 1), max_size=14, unique=True))
def test_one_scan_finds_all_maximal_segments(scores):
    found = segments(scores)
    assert sum(s for _, _, s in found) == sum(s for _, _, s in repeated_best(scores))
    assert all(sum(scores[a:b + 1]) == s > 0 for a, b, s in found)
