"""Code columns and bit flags.

Codes (store, contract, bin and POS numbers) are strings whose leading zeros
matter; the tills and back office sometimes send them with trailing blanks,
which the books treat as equal to the code without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code(c) -> Column:
    """A code with trailing blanks removed (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.rtrim(c)


def trim_codes(df: DataFrame, *cols: str) -> DataFrame:
    """Replace the named code columns by their trimmed values."""
    return df.withColumns({c: code(c) for c in cols if c in df.columns})


def bit_set(c, bit: int) -> Column:
    """True when the integer flag column has the given bit."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.bitwiseAND(F.lit(bit)) != 0)


# Goods flags.
GOODS_DELETED = 1
GOODS_SPLIT_PARENT = 512
GOODS_SPLIT_CHILD = 2048
GOODS_DUAL_MEASURE = 128  # on the property column
# Receipt, store and rebate flags.
RECEIPT_GROUP_PURCHASE = 2
STORE_CLOSED = 1
REBATE_POSTED = 16

DC_STORE_TYPE = 3
BACK_OFFICE_POS = "999"
UNKNOWN_VENDOR = 999999
UNKNOWN_CONTRACT = "999901"

# Texts the back office stores verbatim and matches on.
BUNDLE_MARKER_MEMO = "组合商品已拆分"     # "bundle already split" on bundle marker lines
CLEARABLE_RECORD = "可清除"               # "clearable" in a lot's record number
ROUTE_DC_DELIVERY = "6"
ROUTE_RETURN_TO_DC = "2"
ROUTE_SPLIT_PARENT = "母商品负"           # split parent, negative side
ROUTE_SPLIT_CHILD = "子商品正"            # split child, positive side
ROUTE_RETURN_REPRICING = "退货差价"        # return price difference
ROUTE_DC_TRANSFER = "配送调拨"             # distribution transfer
SALES_RETURN_DOC = "销售退配单"            # sales-return transfer document type
