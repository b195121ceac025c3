"""Tail probability of Student's t-distribution as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIMPSON_INTERVALS = 4000


def two_sided_p_value(t: Column, degrees: Column) -> Column:
    """Compute P(|T| >= |t|) to about nine decimal places. Requires at least one degree of freedom.

    With T = sqrt(degrees) * tan(angle), the angle's density is proportional to cos(angle)^(degrees - 1),
    so the probability is a ratio of two integrals and needs no gamma function.
    """
    return _tail_area(F.atan(F.abs(t) / F.sqrt(degrees)), degrees) / _tail_area(
        F.lit(0.0), degrees
    )


def _tail_area(start: Column, degrees: Column) -> Column:
    """Integrate the density from ``start`` until it is negligible, using Simpson's rule up to a constant factor."""
    width = F.least(math.pi / 2 - start, 12 / F.sqrt(degrees))

    def add_simpson_term(acc: Column, index: Column) -> Column:
        # Sample more densely near the upper limit, where the density is not smooth at low degrees of freedom.
        fraction = index / _SIMPSON_INTERVALS
        angle = start + width * (1 - fraction**4)
        density = F.exp((1 - degrees) / 2 * F.log1p(F.tan(angle) ** 2))
        weight = F.when(index == _SIMPSON_INTERVALS, 1).otherwise(2 + 2 * (index % 2))
        return acc + weight * fraction**3 * density

    return width * F.aggregate(
        F.sequence(F.lit(1), F.lit(_SIMPSON_INTERVALS)), F.lit(0.0), add_simpson_term
    )
