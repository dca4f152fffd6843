"""Number parsing and missing-value helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional point and fraction, or a point and digits.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A plain decimal followed by an optional exponent (e or E, optional sign, digits).
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"

# Leading or trailing white space, Unicode-aware (spaces, tabs, no-break and other separators).
_EDGE_SPACE = r"(?U)^[\s\p{Z}\x1c-\x1f]+|[\s\p{Z}\x1c-\x1f]+$"


def strip_space(col: Column | str) -> Column:
    """Remove white space of any kind around a string (``trim`` only removes ASCII spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so that means, counts and comparisons skip it as pandas and R would."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_plain_decimal(col: Column | str, pattern: str = PLAIN_DECIMAL) -> Column:
    """The number written as a plain decimal (after stripping white space), else NULL."""
    s = strip_space(col)
    return F.when(s.rlike(pattern), s.try_cast("double"))


def round_abs_like_python(x: Column, decimals: int) -> Column:
    """|x| rounded to ``decimals`` places the way Python's fixed-point formatting rounds: half to even on
    the exact binary value of the double (so 19.15, stored just below 19.15, rounds down).

    ``bround`` rounds the shortest decimal text instead. The exact remainder of |x| * 10^decimals comes
    from Dekker's error-free product (Veltkamp split), and only decides the case where the rounded
    product lands exactly on a half.
    """
    scale = float(10**decimals)
    ax = F.abs(x)
    p = ax * F.lit(scale)
    c = F.lit(134217729.0) * ax
    hi = c - (c - ax)
    lo = ax - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    f = F.floor(p).cast("double")
    frac = p - f
    up = (
        F.when(frac > 0.5, 1.0).when(frac < 0.5, 0.0)
        .when(err > 0, 1.0).when(err < 0, 0.0)
        .when(f % 2 == 1, 1.0).otherwise(0.0)
    )
    return (f + up) / F.lit(scale)


def python_fixed(x: Column, decimals: int, thousands: bool = False) -> Column:
    """Text of ``x`` as Python's ``format(x, '.{decimals}f')`` (or ``',.{decimals}f'``) writes it."""
    r = round_abs_like_python(x, decimals)
    body = F.format_number(r, decimals) if thousands else F.format_string(f"%.{decimals}f", r)
    return F.when(x < 0, F.concat(F.lit("-"), body)).otherwise(body)
