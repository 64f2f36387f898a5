-- Lines sold below their as-of cost after discount.
WITH recon AS ({reconciled_lines})
SELECT branch, sales_no, cart_no, date_key, source_commodity_no AS commodity_no, quantity, net_revenue, line_cost, line_profit
FROM recon WHERE line_profit < 0
