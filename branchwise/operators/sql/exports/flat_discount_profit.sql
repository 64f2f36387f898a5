-- Kept parity lines with the documented flat-discount profit.
, supply AS (
    SELECT p.branch, p.commodity_no, count(*) AS n
    FROM cur_purchases p JOIN cur_dealers d ON d.branch = p.branch AND d.dealer_no = p.dealer_no
    GROUP BY ALL)
SELECT l.branch, l.sales_no, l.cart_date, l.sales_price, l.discount,
       CAST(CAST(k.cost_micro AS DECIMAL(18, 0)) * 0.000001 AS DECIMAL(14, 6)) AS cost,
       CAST(l.sales_price - l.discount - CAST(CAST(k.cost_micro AS DECIMAL(18, 0)) * 0.000001 AS DECIMAL(14, 6)) AS DECIMAL(18, 6)) AS flat_profit
FROM lines_in_range l
JOIN line_costs_micro k ON k.branch = l.branch AND k.sales_no = l.sales_no
JOIN supply s ON s.branch = l.branch AND s.commodity_no = l.commodity_no
JOIN cur_commodities cm ON cm.branch = l.branch AND cm.commodity_no = l.commodity_no
WHERE k.dated_purchases > 0
