"""Census person rows: the current-state table and the modelling rows.

``census_records`` receives every landed version of a person.  The current
row of a person is the one with the greatest ``loaded_at``; among different
rows loaded at the same instant the greatest ``hours_per_week`` and then
``income`` win, nulls lowest.  The choice is a ``max`` over a struct, so it
is one hash aggregation with map-side partial aggregation: commutative,
idempotent and independent of batch order or repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import income_label

SURVEY_COLUMNS = [
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
    "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
    "hours_per_week", "native_country", "income",
]
NUMERIC_SURVEY_COLUMNS = ["age", "fnlwgt", "education_num", "capital_gain",
                          "capital_loss", "hours_per_week"]
TEXT_SURVEY_COLUMNS = [c for c in SURVEY_COLUMNS if c not in NUMERIC_SURVEY_COLUMNS]
RECORD_COLUMNS = ["person_id", "batch_id", "loaded_at", *SURVEY_COLUMNS]

# Version order among rows of one person: latest load first, then the
# tie-breaks; the remaining columns only make the choice total.
VERSION_ORDER = ["loaded_at", "hours_per_week", "income", "batch_id", *[
    c for c in SURVEY_COLUMNS if c not in ("hours_per_week", "income")]]


def current_rows(records: DataFrame, *also: str) -> DataFrame:
    """One row per person_id (and columns ``also``): its current version, all
    columns unchanged."""
    latest = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("_v")
    picked = records.groupBy("person_id", *also).agg(latest)
    return picked.select("person_id", *also, *[F.col("_v")[c].alias(c) for c in VERSION_ORDER]
                         ).select(*RECORD_COLUMNS, *also)


def model_rows(current: DataFrame, spec=None, keep: Sequence[str] = ()) -> DataFrame:
    """Validated modelling input: label plus the eleven used features.

    The label comes from the income text (see ``income_label``); rows with
    another label, a null feature or a negative numeric are dropped.
    Feature values are copied verbatim, and so are the columns ``keep``.
    """
    from tabml.operators.encoding import INCOME_SPEC
    spec = spec or INCOME_SPEC
    label = income_label("income")
    feats = [*spec.numeric, *spec.categorical]
    ok = label.isNotNull()
    for c in feats:
        ok = ok & F.col(c).isNotNull()
    for c in spec.numeric:
        ok = ok & (F.col(c) >= 0)
    return current.where(ok).select("person_id", label.alias("label"), *feats, *keep)
