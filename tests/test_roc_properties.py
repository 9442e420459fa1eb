"""Property tests: the scan-based AUC equals brute force on any input."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabml.operators import roc

scores = st.one_of(st.sampled_from([0.0, 0.5, 1.0, float("nan"), float("inf"), -float("inf")]),
                   st.floats(min_value=-5, max_value=5, allow_nan=False))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), scores,
                          st.sampled_from([0.0, 1.0])), min_size=1, max_size=60)


def key(x: float):
    """Spark's order of doubles: NaN above +Infinity above every number."""
    return (1, 0.0) if math.isnan(x) else (0, x)


def brute(group):
    pos = [s for s, l in group if l == 1.0]
    neg = [s for s, l in group if l == 0.0]
    if not pos or not neg:
        return None
    wins = sum((key(p) > key(n)) + 0.5 * (key(p) == key(n)) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows, blocks=st.integers(min_value=1, max_value=6))
def test_scan_auc_equals_brute_force(spark, data, blocks):
    df = spark.createDataFrame(data, "g string, score double, label double")
    got = {r["g"]: r["auc"] for r in roc.auc(df, ["g"], n_blocks=blocks).collect()}
    assert set(got) == {g for g, _, _ in data}
    for g in got:
        exp = brute([(s, l) for gg, s, l in data if gg == g])
        assert (got[g] is None) == (exp is None)
        if exp is not None:
            assert abs(got[g] - exp) < 1e-12
