"""Correctly rounded means, in SQL and NumPy.

Membership is discontinuous where a value equals a class mean, so the mean must not depend on
summation order. Each value is split into three 18-bit parts, which are summed separately. This
leaves each sum 35 bits of headroom, so it is exact as long as the number of values times the ratio
of their magnitudes stays below ``2 ** 35``; beyond that it rounds like a naive sum. The quotient is
then corrected using the remainder of the division.
"""

from __future__ import annotations

import numpy as np

SUM_PARTS = ("upper", "middle", "lower")
# Veltkamp splitting constant for extracting the leading 53 - 35 bits of a double.
_SPLITTER = 2.0**35 + 1


def split_parts_sql(column: str) -> list[str]:
    """Return SQL expressions that split a double column into ``<column>_upper`` and so on."""

    def high_bits(value: str) -> str:
        scaled = f"{_SPLITTER}D * {value}"
        return f"nanvl({scaled} - ({scaled} - {value}), {value})"

    upper, middle, lower = (f"{column}_{part}" for part in SUM_PARTS)
    return [
        f"{high_bits(column)} AS {upper}",
        f"{high_bits(f'({column} - {upper})')} AS {middle}",
        f"{column} - {upper} - {middle} AS {lower}",
    ]


def sum_parts_sql(column: str) -> list[str]:
    """Return SQL sums of the :func:`split_parts_sql` columns, aliased as in ``SUM_PARTS``."""
    return [f"sum({column}_{part}) AS {part}" for part in SUM_PARTS]


def mean_sql(count: str) -> list[str]:
    """Return SQL that computes helper columns and then ``mean`` from the part sums and a count."""

    def two_sum_error(a: str, b: str, total: str) -> str:
        return f"(({a} - ({total} - ({total} - {a}))) + ({b} - ({total} - {a})))"

    error = f"{two_sum_error('upper', 'middle', 'most')} + {two_sum_error('most', 'lower', 'total')}"
    remainder = " - ".join(
        ["total", *(f"rough_{part} * {count}" for part in SUM_PARTS)]
    )
    return [
        "upper + middle AS most",
        "most + lower AS total",
        f"total / {count} AS rough",
        *split_parts_sql("rough"),
        f"nanvl(rough + ({remainder} + ({error})) / {count}, rough) AS mean",
    ]


def split_into_parts(values: np.ndarray) -> np.ndarray:
    """Split each value into three parts, stacked along a new first axis."""

    def high_bits(x: np.ndarray) -> np.ndarray:
        part = _SPLITTER * x - (_SPLITTER * x - x)
        return np.where(np.isnan(part), x, part)

    with np.errstate(invalid="ignore", over="ignore"):
        upper = high_bits(values)
        middle = high_bits(values - upper)
        return np.stack([upper, middle, values - upper - middle])


def mean_from_part_sums(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute means from sums of :func:`split_into_parts` output; NaN where the count is 0."""

    def two_sum_error(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = a + b
        return (a - (total - (total - a))) + (b - (total - a))

    upper, middle, lower = sums
    with np.errstate(invalid="ignore", over="ignore"):
        error = two_sum_error(upper, middle) + two_sum_error(upper + middle, lower)
        remainder = upper + middle + lower
        approx_mean = remainder / counts
        for part in split_into_parts(approx_mean):
            remainder -= part * counts
        mean = approx_mean + (remainder + error) / counts
    return np.where(np.isnan(mean), approx_mean, mean)
