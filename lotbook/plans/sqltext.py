"""Pieces of DuckDB SQL for exact decimal rounding.

DuckDB divides decimals in floating point, so a quotient rounded to cents can
miss by one. These helpers divide in 128-bit integers and round half away
from zero, the rule the books use.
"""

from __future__ import annotations


def div_round(num: str, num_scale: int, den: str, den_scale: int, out_scale: int) -> str:
    """round(num / den, out_scale) exactly; ``*_scale`` are the operands' decimal places."""
    n = (f"(CAST(round(CAST(({num}) AS DECIMAL(38,{num_scale})) * {10 ** num_scale}) AS HUGEINT)"
         f" * {10 ** (den_scale + out_scale)})")
    d = (f"(CAST(round(CAST(({den}) AS DECIMAL(38,{den_scale})) * {10 ** den_scale}) AS HUGEINT)"
         f" * {10 ** num_scale})")
    units = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    unit = "1" if out_scale == 0 else f"CAST(0.{'0' * (out_scale - 1)}1 AS DECIMAL(18,{out_scale}))"
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({units} AS DECIMAL(18,0)) * {unit} END)"


def net(amount: str, tax: str = "tax") -> str:
    """r2(amount / tax) for an amount in cents and a tax factor of five places."""
    return div_round(amount, 2, tax, 5, 2)


def val(qty: str, price: str = "price") -> str:
    """r2(qty x price): exact in DuckDB, as decimal products are."""
    return f"round(({qty}) * ({price}), 2)"


def commission(amount: str, pct: str) -> str:
    """r2(amount x (1 - pct / 100)) without a decimal division."""
    return f"round(({amount}) * (100 - ({pct})) * 0.01, 2)"


def m2(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(14,2))"


def q3(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(14,3))"


def sum0(expr: str, kind: str = "m") -> str:
    inner = f"coalesce(sum({expr}), 0)"
    return m2(inner) if kind == "m" else q3(inner)
