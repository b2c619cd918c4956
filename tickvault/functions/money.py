"""Exact fixed-point money.

The provider sends numbers as ``{units, nano}``: a whole part and billionths,
both carrying the sign. Values are rebuilt as decimals, never through floats.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NANO = Decimal("0.000000001")
_NANO_LIMIT = 999_999_999


def money_to_decimal(value: Column, precision: int = 20, scale: int = 9,
                     null_as_zero: bool = True) -> Column:
    """``units + nano / 10^9`` as ``decimal(precision, scale)``, exactly.

    A NULL struct gives 0 (or NULL when ``null_as_zero`` is false). The
    result is NULL when nano lies outside -999,999,999..999,999,999, when
    units and nano have opposite signs, or when the value does not fit.
    """
    units = F.coalesce(value["units"], F.lit(0)).cast(T.LongType())
    nano = F.coalesce(value["nano"], F.lit(0)).cast(T.LongType())
    whole = units.cast(T.DecimalType(19, 0))
    frac = nano.cast(T.DecimalType(10, 0)) * F.lit(_NANO)         # decimal(20,9), exact
    exact = (whole + frac).try_cast(T.DecimalType(precision, scale))
    valid = (
        nano.between(-_NANO_LIMIT, _NANO_LIMIT)
        & ~((units > 0) & (nano < 0))
        & ~((units < 0) & (nano > 0))
    )
    zero = F.lit(Decimal(0)).cast(T.DecimalType(precision, scale))
    missing = zero if null_as_zero else F.lit(None).cast(T.DecimalType(precision, scale))
    return F.when(value.isNull(), missing).when(valid, exact)


def rounded_yield(value: Column) -> Column:
    """A quotation rounded half away from zero to 2 decimals, as decimal(5,2).

    NULL when the struct is NULL or the rounded value does not fit.
    """
    exact = money_to_decimal(value, 38, 9, null_as_zero=False)
    return F.round(exact, 2).try_cast(T.DecimalType(5, 2))
