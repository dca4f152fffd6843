"""Column expressions shared by the jobs. All are built-in Spark expressions (JVM side, code-generated)."""

from fieldbook.functions.numbers import (
    PLAIN_DECIMAL,
    PLAIN_INTEGER,
    PLAIN_NUMBER,
    nan_to_null,
    strip_space,
)
from fieldbook.functions.hashing import keyed_fold, keyed_normal, keyed_uniform
from fieldbook.functions.geo import haversine_miles

__all__ = [
    "PLAIN_DECIMAL",
    "PLAIN_INTEGER",
    "PLAIN_NUMBER",
    "nan_to_null",
    "strip_space",
    "keyed_fold",
    "keyed_normal",
    "keyed_uniform",
    "haversine_miles",
]
