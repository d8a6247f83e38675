"""Sums of doubles without any error, whatever the order of the rows.

A double is a whole number times a power of two. Values are put into bins by
their exponent, and within a bin they are whole multiples of one small unit;
whole numbers add up exactly, also when some are taken away again. Only the
final total is rounded, once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Powers of two in a bin, and binary digits kept below the bin's own unit.
BIN_BITS, FRACTION_BITS = 32, 60
LOWEST_BIN = -34  # holds the smallest double there is
#: Bins for what is no finite number.
MISSING, NOT_A_NUMBER, INFINITE, MINUS_INFINITE = 100, 101, 102, 103


def exponent_bin(value: Column) -> Column:
    """The bin of a double; zero is in the lowest."""
    power = F.floor(F.log2(F.abs(value)) / BIN_BITS).cast("int")
    return (F.when(value.isNull(), MISSING).when(F.isnan(value), NOT_A_NUMBER)
            .when(value == float("inf"), INFINITE).when(value == float("-inf"), MINUS_INFINITE)
            .when(value == 0, LOWEST_BIN).otherwise(F.greatest(power, F.lit(LOWEST_BIN))))


def whole_parts(value: Column, exponents: Column) -> tuple[Column, Column]:
    """The value in units of its bin: the whole units, and the rest in 2**-60 units.

    Each step is a product with a power of two or a difference that a double holds exactly.
    """
    half = F.pow(F.lit(2.0), exponents * (-BIN_BITS // 2))  # all of it may be too large a factor
    units = F.abs(value) * half * half
    whole = F.floor(units)
    rest = ((units - whole) * float(1 << FRACTION_BITS)).cast("long")
    finite, sign = exponents < MISSING, F.when(value < 0, -1).otherwise(1)
    return (F.when(finite, sign * whole).otherwise(0).cast("long"),
            F.when(finite, sign * rest).otherwise(0).cast("long"))


def rounded(bins, mean: bool) -> float | None:
    """The total, or the mean, of bins (exponents, lines, units, rest), rounded to a double once.

    No values give None. Infinite and missing numbers act as in ordinary addition.
    """
    lines = {b["exponents"]: int(b["lines"]) for b in bins if b["lines"]}
    count = sum(n for place, n in lines.items() if place != MISSING)
    if not count:
        return None
    if NOT_A_NUMBER in lines or {INFINITE, MINUS_INFINITE} <= lines.keys():
        return math.nan
    if INFINITE in lines or MINUS_INFINITE in lines:
        return math.inf if INFINITE in lines else -math.inf
    total = sum(((int(b["units"]) << FRACTION_BITS) + int(b["rest"]))
                << BIN_BITS * (b["exponents"] - LOWEST_BIN) for b in bins if b["exponents"] < MISSING)
    unit = 1 << FRACTION_BITS - BIN_BITS * LOWEST_BIN
    try:
        return total / (unit * (count if mean else 1))  # whole numbers divide with one rounding
    except OverflowError:
        return math.inf if total > 0 else -math.inf
