"""Decimal types and the rounding rules of the books.

All rounding is half away from zero (Spark's ``round`` on decimals, never
``bround``). Every helper casts back to the column type the books use, so
sums and products never drift to floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

QTY = DecimalType(14, 3)
MONEY = DecimalType(14, 2)
UNIT_COST = DecimalType(14, 4)
TAX = DecimalType(8, 5)
RATIO = DecimalType(8, 4)
WIDE_MONEY = DecimalType(16, 2)

# Short names used in signatures and schemas.
Q, M, P, T, R = QTY, MONEY, UNIT_COST, TAX, RATIO


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c) -> Column:
    """Round to cents, half away from zero, as money."""
    return F.round(_col(c), 2).cast(MONEY)


def r3(c) -> Column:
    """Round to a thousandth, half away from zero, as a quantity."""
    return F.round(_col(c), 3).cast(QTY)


def r4(c) -> Column:
    """Round to four places, half away from zero, as a unit cost."""
    return F.round(_col(c), 4).cast(UNIT_COST)


def div(a, b) -> Column:
    """Exact decimal division that yields null instead of failing on a zero divisor."""
    b = _col(b)
    return F.when(b != 0, _col(a) / b)


def value(qty, price) -> Column:
    """r2(qty x price): the cost value of one movement row."""
    return r2(_col(qty) * _col(price))


def net(amount, tax) -> Column:
    """r2(amount / tax factor): the amount without tax."""
    return r2(div(amount, tax))


def zero(dtype=MONEY) -> Column:
    return F.lit(0).cast(dtype)
