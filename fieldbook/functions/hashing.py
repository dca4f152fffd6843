"""Reproducible pseudo-random draws keyed by (seed, row key).

``rand(seed)`` depends on how rows are partitioned, so reruns on a different cluster shape would draw
differently. A draw computed from a hash of the seed and the row's own key depends on nothing else.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def _key(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def keyed_uniform(key: Column | str, seed: int, stream: str = "") -> Column:
    """A uniform draw in [0, 1) from the first 8 hex digits of md5('seed[:stream]:key')."""
    prefix = f"{seed}:{stream}:" if stream else f"{seed}:"
    h = F.conv(F.substring(F.md5(F.concat(F.lit(prefix), _key(key).cast("string"))), 1, 8), 16, 10)
    return h.cast("double") / F.lit(_TWO_32)


def keyed_fold(key: Column | str, k: int, seed: int, stream: str = "") -> Column:
    """Fold number in 0..k-1, a function of (seed, key) only."""
    return F.floor(keyed_uniform(key, seed, stream) * F.lit(k)).cast("int")


def keyed_normal(key: Column | str, seed: int, stream: str = "") -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = F.lit(1.0) - keyed_uniform(key, seed, stream + "a")  # in (0, 1]
    u2 = keyed_uniform(key, seed, stream + "b")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
