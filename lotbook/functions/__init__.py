"""Column helpers shared by the operators: money rounding, codes, flags."""

from lotbook.functions.money import (M, P, Q, R, T, div, net, r2, r3, r4, value,
                                     MONEY, QTY, UNIT_COST, TAX, RATIO)
from lotbook.functions.codes import bit_set, code, trim_codes

__all__ = ["M", "P", "Q", "R", "T", "MONEY", "QTY", "UNIT_COST", "TAX", "RATIO",
           "div", "net", "r2", "r3", "r4", "value", "bit_set", "code", "trim_codes"]
