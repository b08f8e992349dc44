"""Chi-square tail probability, for per-test result rows (one row per test, never per input row).

The module is pure Python and is shipped with the UDF that uses it, so Python
workers need only pandas, not this package.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _gamma_q(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x), by series below a+1 and continued fraction above."""
    if x <= 0.0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        n = a
        for _ in range(10_000):
            n += 1.0
            term *= x / n
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        else:
            raise ArithmeticError(f"the series for Q({a}, {x}) does not converge")
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) <= 2.3e-16:
            break
    else:
        raise ArithmeticError(f"the continued fraction for Q({a}, {x}) does not converge")
    return math.exp(log_front) * h


def chi2_sf_value(statistic: float, dof: int) -> float | None:
    """P(X > statistic) for X chi-square with ``dof`` degrees of freedom; None when dof < 1."""
    if statistic is None or dof is None or dof < 1 or math.isnan(statistic):
        return None
    return _gamma_q(dof / 2.0, max(statistic, 0.0) / 2.0)


@F.pandas_udf(T.DoubleType())
def chi2_sf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised column form of :func:`chi2_sf_value`."""
    return pd.Series(
        [chi2_sf_value(float(s), int(d)) if pd.notna(s) and pd.notna(d) else None for s, d in zip(statistic, dof)],
        dtype="float64",
    )
