-- Units sold in the last 28 days beyond the stock, priced by the cheapest dealer's latest purchase.
{stock_moves}
, needs AS (
    SELECT branch, commodity_no, arg_max(closing_stock, day) AS stock,
           coalesce(sum(sold) FILTER (day BETWEEN DATE '2025-12-05' AND DATE '2026-01-01'), 0) AS demand
    FROM stocked WHERE day <= DATE '2026-01-01' GROUP BY branch, commodity_no),
prices AS (
    SELECT p.branch, p.commodity_no, p.dealer_no, p.unit_price
    FROM cur_purchases p JOIN cur_dealers d ON d.branch = p.branch AND d.dealer_no = p.dealer_no
    WHERE p.unit_price IS NOT NULL AND p.purchase_date <= DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY p.branch, p.commodity_no, p.dealer_no
                               ORDER BY p.purchase_date DESC, p.transaction_no DESC) = 1),
cheapest AS (
    SELECT * FROM prices
    QUALIFY row_number() OVER (PARTITION BY branch, commodity_no ORDER BY unit_price, dealer_no) = 1)
SELECT n.branch, n.commodity_no, n.stock, n.demand, n.demand - greatest(n.stock, 0) AS order_units,
       c.dealer_no, c.unit_price, (n.demand - greatest(n.stock, 0)) * c.unit_price AS order_value
FROM needs n LEFT JOIN cheapest c ON c.branch = n.branch AND c.commodity_no = n.commodity_no
WHERE n.demand > greatest(n.stock, 0)
