"""Rounding of floating-point prices to cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(38,2)"
PRICE_LIMIT = 1e16

_HALF_MANTISSA = float(2**26)


def round_price(price: Column) -> Column:
    """Round a double's exact binary value half-even to cents, or return null if out of range.

    ``bround`` and casts round the shortest decimal representation instead, so 2.675 (stored as
    2.67499...) becomes 2.68. This splits the fraction into high and low parts that can each be
    multiplied by 100 without rounding error, making the comparison with the half cent exact.
    """
    magnitude = F.abs(price)
    integer_part = F.floor(magnitude)
    fraction = magnitude - integer_part
    high = F.floor(fraction * _HALF_MANTISSA) / _HALF_MANTISSA
    cents = F.floor(fraction * 100)
    midpoint_diff = (high * 100 - (cents + 0.5)) + (fraction - high) * 100
    round_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & (cents % 2 == 1))
    signed_cents = (integer_part * 100 + cents + round_up.cast("int")) * F.signum(
        price
    ).cast("int")
    rounded = signed_cents.cast("decimal(18,0)") * F.expr("0.01")
    return F.when(magnitude < PRICE_LIMIT, rounded.cast(PRICE_TYPE))


def total_value(units: Column | str, price: Column | str) -> Column:
    """Return the exact product of units and price, or 0 if either is null."""
    units, price = (F.col(c) if isinstance(c, str) else c for c in (units, price))
    return F.coalesce(units.cast("decimal(19,0)") * price, F.lit(0)).cast(MONEY_TYPE)
