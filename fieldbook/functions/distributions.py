"""Distribution functions Spark SQL lacks: the normal quantile and Student t / F tail probabilities.

The normal quantile is a Column expression (Wichura's AS 241 rational approximation, accurate to about
1e-16), so it stays inside generated code. Tail probabilities need the regularized incomplete beta
function, a continued fraction; it runs as an Arrow-batched pandas UDF and is only ever applied to a few
aggregated rows (one per fitted model or term), never to a fact table.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# AS 241 (PPND16) coefficients, Wichura (1988), Applied Statistics 37(3): central region |q| <= 0.425.
_A = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125,
      45921.953931549871457, 67265.770927008700853, 33430.575583588128105, 2509.0809287301226727]
_B = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
      21213.794301586595867, 39307.89580009271061, 28729.085735721942674, 5226.495278852545925]
# Intermediate region: r = sqrt(-ln(min(p, 1 - p))) <= 5.
_C = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055, 3.64784832476320460504,
      1.27045825245236838258, 0.24178072517745061177, 0.0227238449892691845833, 7.7454501427834140764e-4]
_D = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
      0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4, 1.05075007164441684324e-9]
# Tail region: r > 5.
_E = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358, 0.29656057182850489123,
      0.026532189526576123093, 0.0012426609473880784386, 2.71155556874348757815e-5, 2.01033439929228813265e-7]
_G = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
      7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7, 2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    """Horner evaluation of sum(coefs[i] * x**i)."""
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF of ``p``; NULL outside (0, 1)."""
    q = p - F.lit(0.5)
    central_r = F.lit(0.180625) - q * q
    central = q * _poly(_A, central_r) / _poly(_B, central_r)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    mid = _poly(_C, r - F.lit(1.6)) / _poly(_D, r - F.lit(1.6))
    tail = _poly(_E, r - F.lit(5.0)) / _poly(_G, r - F.lit(5.0))
    outer = F.when(r <= 5.0, mid).otherwise(tail)
    signed = F.when(q < 0, -outer).otherwise(outer)
    inside = (p > 0) & (p < 1)
    return F.when(inside & (F.abs(q) <= 0.425), central).when(inside, signed)


# Standard normal quartile, Phi^-1(0.75).
NORMAL_Q75 = 0.6744897501960817


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc_regularized(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x is None or a is None or b is None or any(math.isnan(v) for v in (a, b, x)) or a <= 0 or b <= 0:
        return float("nan")
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc_regularized(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if any(v is None or math.isnan(v) for v in (f, d1, d2)) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc_regularized(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


@pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [t_two_sided_p(float(a), float(b)) if pd.notna(a) and pd.notna(b) else np.nan for a, b in zip(t, df)]
    return pd.Series(out, dtype="float64")


@pandas_udf(DoubleType())
def _f_p_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    out = [
        f_upper_p(float(a), float(b), float(c)) if pd.notna(a) and pd.notna(b) and pd.notna(c) else np.nan
        for a, b, c in zip(f, d1, d2)
    ]
    return pd.Series(out, dtype="float64")


def t_p_value(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value; NULL where undefined. For aggregated rows only."""
    return F.nanvl(_t_p_udf(t.cast("double"), df.cast("double")), F.lit(None).cast("double"))


def f_p_value(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail F p-value; NULL where undefined. For aggregated rows only."""
    return F.nanvl(_f_p_udf(f.cast("double"), d1.cast("double"), d2.cast("double")), F.lit(None).cast("double"))
