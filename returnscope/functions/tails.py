"""Tail probabilities of the chi-square and Student's t distributions.

Spark SQL has no incomplete gamma or beta function. These functions run once per tested
feature, after all aggregation. The series and continued fractions follow chapter 8
of the NIST Digital Library of Mathematical Functions.
"""

import math
from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-300
_PRECISION = 1e-15
_NEAR_ZERO = 1e-300
# Above this, the beta continued fraction loses precision while a normal approximation is accurate.
_NORMAL_APPROX_DOF = 1e7


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail chi-square p-value, or 0 if it is below ``MIN_P_VALUE``."""
    return _p_value_column(chi_square_tail, statistic, dof)


def student_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided Student's t p-value, or 0 if it is below ``MIN_P_VALUE``."""
    return _p_value_column(student_tail, statistic, dof)


def chi_square_tail(statistic: float, dof: float) -> float:
    """Return the probability that a chi-square variable exceeds ``statistic``."""
    shape, x = dof / 2, statistic / 2
    if shape == 0 or x <= 0:
        return 1.0
    scale = math.exp(shape * math.log(x) - x - math.lgamma(shape))
    if x > shape + 1:
        coefficients = ((n * (shape - n), x - shape + 2 * n + 1) for n in count(1))
        return scale / _continued_fraction(x - shape + 1, coefficients)
    total = term = 1 / shape
    while term > total * _PRECISION:
        shape += 1
        term *= x / shape
        total += term
    return 1 - scale * total


def student_tail(statistic: float, dof: float) -> float:
    """Return the two-sided tail probability ``P(|T| > |statistic|)`` for Student's t."""
    half_dof = dof / 2
    ratio = statistic * statistic / dof
    if ratio == 0:
        return 1.0
    if dof > _NORMAL_APPROX_DOF:
        return math.erfc(math.sqrt((half_dof - 0.25) * math.log1p(ratio)))
    x, y = 1 / (1 + ratio), 1 / (1 + 1 / ratio)
    scale = math.exp(
        _log_gamma_ratio(half_dof) - half_dof * math.log1p(ratio)
    ) * math.sqrt(y / math.pi)
    if statistic * statistic > 3:
        return scale * _beta_fraction(half_dof, 0.5, x)
    return 1 - scale * _beta_fraction(0.5, half_dof, y)


def _p_value_column(
    tail_fn: Callable[[float, float], float], statistic: Column, dof: Column
) -> Column:
    @F.udf("double", useArrow=True)
    def p_value(stat_value, dof_value):
        if (
            stat_value is None
            or dof_value is None
            or not math.isfinite(stat_value + dof_value)
        ):
            return None
        probability = tail_fn(stat_value, dof_value)
        return probability if probability >= MIN_P_VALUE else 0.0

    return p_value(statistic, dof)


def _log_gamma_ratio(a: float) -> float:
    """Compute ``log(gamma(a + 1/2) / gamma(a))``, avoiding cancellation for large ``a``."""
    if a < 1e4:
        return math.lgamma(a + 0.5) - math.lgamma(a)
    return math.log(a) / 2 - 1 / (8 * a)


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Compute the incomplete beta function divided by ``x**a * (1 - x)**b``."""

    def numerator(n: int) -> float:
        m = n // 2
        product = -(a + m) * (a + b + m) if n % 2 else m * (b - m)
        return product * x / ((a + n - 1) * (a + n))

    return 1 / (a * _continued_fraction(1.0, ((numerator(n), 1.0) for n in count(1))))


def _continued_fraction(
    b0: float, coefficients: Iterable[tuple[float, float]]
) -> float:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` from ``(a, b)`` pairs by Lentz's method."""
    value, c, d, converged_steps = b0, b0, 0.0, 0
    for a, b in coefficients:
        c = (b + a / c) or _NEAR_ZERO
        d = 1 / ((b + a * d) or _NEAR_ZERO)
        value *= c * d
        # Odd and even steps can differ greatly in magnitude, so both must converge.
        converged_steps = converged_steps + 1 if abs(c * d - 1) < _PRECISION else 0
        if converged_steps == 2:
            break
    return value
