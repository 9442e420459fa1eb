"""Column-level helpers: finiteness, label text, portable hashing, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Java's notion of white space at the ends of a string (code points <= U+0020).
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    x = col_of(c)
    return (x.isNotNull() & ~F.isnan(x)
            & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))))


def element(c: str | Column, index0: int) -> Column:
    """0-based element of an array column; null when the array is shorter."""
    return F.try_element_at(col_of(c), F.lit(index0 + 1))


def strip_blanks(c: str | Column) -> Column:
    """Remove ASCII control characters and spaces at both ends."""
    return F.regexp_replace(col_of(c), _EDGE_BLANKS, "")


def is_blank(c: str | Column) -> Column:
    return strip_blanks(c) == F.lit("")


def normalised_income(c: str | Column = "income") -> Column:
    """Trim, upper-case and drop one trailing '.' from the income text."""
    return F.regexp_replace(F.upper(F.trim(col_of(c))), r"\.$", "")


def income_label(c: str | Column = "income") -> Column:
    """1.0 for '>50K', 0.0 for '<=50K', null for anything else."""
    t = normalised_income(c)
    return (F.when(t == F.lit(">50K"), F.lit(1.0))
            .when(t == F.lit("<=50K"), F.lit(0.0)))


def decimal_or_null(c: str | Column) -> Column:
    """The trimmed text read as a decimal number, null when it is not one."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def portable_hash(purpose: str, seed: int, key: str | Column) -> Column:
    """First 32 bits of md5('<purpose>:<seed>:<key>') as a non-negative long.

    The same value is easy to compute in any SQL engine, so splits and folds
    can be reproduced outside Spark.
    """
    text = F.concat(F.lit(f"{purpose}:{seed}:"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def ms_to_timestamp(c: str | Column) -> Column:
    return F.timestamp_millis(col_of(c))
