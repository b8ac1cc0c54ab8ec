"""Declared schemas of the back-office tables.

Reading with a declared schema keeps a bad file from silently changing a
column's type; tables a folder lacks load as empty frames of this shape.
"""

from __future__ import annotations

_Q, _M, _P, _T, _R = ("decimal(14,3)", "decimal(14,2)", "decimal(14,4)",
                      "decimal(8,5)", "decimal(8,4)")


def _ddl(*cols: str) -> str:
    return ", ".join(cols)


# Table name -> schema in DDL form (usable before any session exists).
SCHEMAS: dict[str, str] = {
    "stores": _ddl("store_no string", "store_name string", "store_type int",
                   "business_type string", "tag int", "opened_date date"),
    "goods": _ddl("goods_id bigint", "goods_no string", "description string",
                  "goods_type string", "category_no string", f"sale_price {_M}",
                  f"sale_tax_pct {_R}", "tag int", "property int", "updated_at timestamp"),
    "contracts": _ddl("contract_no string", "vendor_id bigint", "mode string",
                      f"buy_tax_pct {_R}", "business_type string", "tag int",
                      "begin_date date", "end_date date"),
    "store_goods": _ddl("store_no string", "goods_id bigint", "main_vendor_id bigint",
                        "mode string", f"sale_price {_M}", f"sale_tax {_T}", "org_no string",
                        f"avg_stock_price {_P}", f"last_buy_price {_P}", "last_vendor_id bigint"),
    "vendor_terms": _ddl("store_no string", "goods_id bigint", "vendor_id bigint",
                         "contract_no string", "mode string", f"buy_price {_P}", f"tax {_T}",
                         f"nominal_pct {_R}", f"real_pct {_R}", "updated_at timestamp"),
    "goods_parts": _ddl("goods_id bigint", "part_id bigint", "part_kind string",
                        f"ratio {_R}", f"part_qty {_Q}", "tag int"),
    "receipts": _ddl("receipt_id bigint", "trade_date date", "store_no string",
                     "pos_no string", "serial int", f"amount {_M}", "trade_type int",
                     "trade_status int", "card_no string", "tag int", "processed_date date",
                     "processed_stamp string", "sent_at timestamp"),
    "receipt_lines": _ddl("receipt_id bigint", "item int", "goods_id bigint", f"qty {_Q}",
                          f"amount {_M}", f"discount {_M}", f"sale_price {_P}",
                          f"weight {_Q}", f"original_qty {_Q}", "clerk_no string",
                          "processed_date date", "sent_at timestamp"),
    "lots": _ddl("lot_id bigint", "store_no string", "goods_id bigint", "vendor_id bigint",
                 "contract_no string", "mode string", "move_type string", f"lot_qty {_Q}",
                 f"available {_Q}", f"locked {_Q}", f"pending {_Q}", f"price {_P}",
                 f"price2 {_P}", f"pending_price {_P}", f"amount {_M}", f"tax {_T}",
                 f"ratio {_R}", "lot_date date", "produce_date date", "bin_no string",
                 "record_no string"),
    "demand": _ddl("demand_id bigint", "biz_date date", "trade_date date", "store_no string",
                   "goods_id bigint", "move_type string", f"qty {_Q}", f"open_qty {_Q}",
                   f"amount {_M}", f"open_amount {_M}", "paper_no string", "bin_no string",
                   "memo string", "lot_id bigint", "vendor_id bigint", "contract_no string",
                   f"price {_P}", f"price2 {_P}", "queued_at timestamp"),
    "movements": _ddl("movement_id bigint", "biz_date date", "demand_id bigint", "kind int",
                      "move_type string", "store_no string", "goods_id bigint",
                      "lot_id bigint", "vendor_id bigint", "contract_no string",
                      "mode string", f"tax {_T}", f"qty {_Q}", f"amount {_M}",
                      f"price {_P}", f"price2 {_P}", "prov_vendor_id bigint",
                      "prov_contract_no string", f"prov_price {_P}", f"prov_price2 {_P}",
                      "route string", "bin_no string", "prov_bin_no string",
                      "created_at timestamp"),
    "cost_lines": _ddl("receipt_id bigint", "item int", "sort int", "biz_date date",
                       "goods_id bigint", f"qty {_Q}", f"sale_price {_M}", f"amount {_M}",
                       f"discount {_M}", f"cost {_M}", f"cost2 {_M}", "vendor_id bigint",
                       "contract_no string", "mode string", f"ratio {_R}", f"tax {_T}",
                       "clerk_no string", "category_no string", "card_no string",
                       "memo string"),
    # Tables the back office keeps that a folder may not carry.
    "lot_log": _ddl("store_no string", "lot_id bigint", "serial int", "goods_id bigint",
                    "vendor_id bigint", "move_type string", f"qty {_Q}", f"price {_P}",
                    "log_date date", "direction int", "record_no string", f"tax {_T}",
                    "bin_no string"),
    "last_costs": _ddl("store_no string", "goods_id bigint", f"price {_P}", f"tax {_T}",
                       "vendor_id bigint", "contract_no string", "mode string",
                       "parent_id bigint"),
    "stock_accounts": _ddl("store_no string", "goods_id bigint", f"qty {_Q}", f"amount {_M}",
                           f"avg_cost {_P}", "updated_at timestamp", f"day_price {_M}", "promo_type string",
                           f"last_cost {_P}", "last_vendor_id bigint", "last_contract_no string",
                           "last_mode string", f"last_tax {_T}", "parent_id bigint", "last_cost_at timestamp"),
    "office_papers": _ddl("paper_id bigint", "kind string", "paper_date date", "code string", "store_no string",
                          "paper_no string", "order_no string", "from_store_no string", "goods_id bigint",
                          "vendor_id bigint", "contract_no string", "mode string", f"tax {_T}", "lot_id bigint",
                          "serial int", f"qty {_Q}", f"price {_P}", f"amount {_M}", "memo string"),
    "settlements": _ddl("biz_date date", "store_no string", "contract_no string",
                        "vendor_id bigint", "goods_id bigint", f"tax {_T}", "mode string",
                        f"qty {_Q}", f"amount {_M}", f"cost {_M}"),
    "rebate_log": "biz_date date, rebate_id bigint",
    "rebates": _ddl("rebate_id bigint", "paper_no string", "store_no string", "goods_id bigint",
                    "vendor_id bigint", "contract_no string", f"qty {_Q}", f"fee {_M}",
                    "tag int", "updated_at timestamp"),
    "discounts": _ddl("paper_no string", "goods_id bigint", "dis_type string", "stores array<string>",
                      "begin_date date", "end_date date", "confirmed_date date", "tag int",
                      "updated_at timestamp", "group_no int", f"price {_M}", f"qty {_Q}", f"amount {_M}"),
    "day_prices": _ddl("store_no string", "goods_id bigint", f"sale_price {_M}",
                       "promo_type string"),
    "adjustment_docs": _ddl("store_no string", "paper_no string", "adjust_type int"),
    "transfer_docs": _ddl("to_store_no string", "paper_no string", "from_store_no string",
                          "order_no string", "doc_type string"),
    "wholesale_lines": _ddl("store_no string", "order_no string", "goods_id bigint",
                            f"qty {_Q}", f"deal_price {_P}"),
    "cut_orders": _ddl("paper_id bigint", "paper_date date", "store_no string", "goods_id bigint",
                       f"qty {_Q}", "paper_no string"),
    "run_log": _ddl("run_date date", "step string", "message string"),
    "codes": _ddl("code_group string", "code string", "language string",
                  "description string", "number int"),
    "ledger": _ddl("biz_date date", "store_no string", "contract_no string",
                   "goods_id bigint", "vendor_id bigint", f"tax {_T}", "entry_type string",
                   "category_no string", "mode string", f"sale_price {_M}",
                   "promo_type string", f"qty1 {_Q}", f"amount1 {_M}", f"net1 {_M}",
                   f"fin_amount1 {_M}", f"fin_net1 {_M}", f"qty2 {_Q}", f"amount2 {_M}",
                   f"net2 {_M}", f"fin_amount2 {_M}", f"fin_net2 {_M}"),
    "dc_ledger": _ddl("biz_date date", "store_no string", "contract_no string",
                      "goods_id bigint", "vendor_id bigint", f"tax {_T}", "bin_no string",
                      "entry_type string", "category_no string", "mode string",
                      f"sale_price {_M}", f"qty1 {_Q}", f"amount1 {_M}", f"net1 {_M}",
                      f"qty2 {_Q}", f"amount2 {_M}", f"net2 {_M}"),
}
