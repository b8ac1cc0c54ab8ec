"""Tables that the back office keeps as parts of shared ones.

Settlements, adjustment and transfer documents, wholesale order lines, the lot
log, cut orders and the log of closes are kinds of ``office_papers``; last
costs and the prices of the day being closed are columns of ``stock_accounts``.
Each part is a filter and a choice of columns, which reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CLOSE_SUCCEEDED = "执行成功！"      # what a successful close writes as its memo

# Name of the part -> (table that holds it, its rows, its columns).
PARTS: dict[str, tuple[str, str, list[str]]] = {
    "settlements": ("office_papers", "kind = 'settlement'", [
        "paper_date AS biz_date", "store_no", "contract_no", "vendor_id", "goods_id", "tax", "mode", "qty", "amount",
        "amount AS cost"]),
    "adjustment_docs": ("office_papers", "kind = 'adjustment'", [
        "store_no", "paper_no", "try_cast(trim(code) AS int) AS adjust_type"]),
    "transfer_docs": ("office_papers", "kind = 'transfer'", [
        "store_no AS to_store_no", "paper_no", "from_store_no", "order_no", "rtrim(code) AS doc_type"]),
    "wholesale_lines": ("office_papers", "kind = 'order_line'", [
        "store_no", "order_no", "goods_id", "qty", "price AS deal_price"]),
    "lot_log": ("office_papers", "kind = 'lot_log'", [
        "store_no", "lot_id", "serial", "goods_id", "code AS move_type", "qty", "paper_date AS log_date"]),
    "cut_orders": ("office_papers", "kind = 'cut_order'", [
        "paper_id", "paper_date", "store_no", "goods_id", "qty", "paper_no"]),
    "run_log": ("office_papers", f"kind = 'close' AND memo = '{CLOSE_SUCCEEDED}'", [
        "paper_date AS run_date", "rtrim(code) AS step", "memo AS message"]),
    "last_costs": ("stock_accounts", "last_cost IS NOT NULL", [
        "store_no", "goods_id", "last_cost AS price", "last_tax AS tax", "last_vendor_id AS vendor_id",
        "last_contract_no AS contract_no", "last_mode AS mode", "parent_id"]),
    "day_prices": ("stock_accounts", "day_price IS NOT NULL OR promo_type IS NOT NULL", [
        "store_no", "goods_id", "day_price AS sale_price", "promo_type"]),
}


def part(table: DataFrame, name: str) -> DataFrame:
    """The rows and columns of a part, from the table that holds it."""
    _, rows, columns = PARTS[name]
    return table.filter(rows).selectExpr(*columns)
