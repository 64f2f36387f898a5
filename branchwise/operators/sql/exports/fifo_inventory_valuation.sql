-- Month-end stock by counting down: each lot is used up to the units consumed by the end of the month.
, lots AS (
    SELECT branch, commodity_no, purchase_date, transaction_no, quantity, unit_price
    FROM cur_purchases
    WHERE commodity_no IS NOT NULL AND purchase_date IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0),
sold AS (
    SELECT l.branch, l.commodity_no, c.cart_date, l.cart_no, l.sales_no, l.quantity
    FROM cur_lines l JOIN cur_carts c ON c.branch = l.branch AND c.cart_no = l.cart_no
    WHERE l.commodity_no IS NOT NULL AND l.quantity > 0 AND c.cart_date IS NOT NULL),
ordered AS (
    SELECT s.*,
           sum(quantity) OVER w AS demand,
           (SELECT coalesce(sum(p.quantity), 0) FROM lots p
            WHERE p.branch = s.branch AND p.commodity_no = s.commodity_no AND p.purchase_date <= s.cart_date) AS bought
    FROM sold s
    WINDOW w AS (PARTITION BY branch, commodity_no ORDER BY cart_date, cart_no, sales_no ROWS UNBOUNDED PRECEDING)),
used AS (
    SELECT *, demand + least(0, min(bought - demand) OVER (PARTITION BY branch, commodity_no
                                                          ORDER BY cart_date, cart_no, sales_no ROWS UNBOUNDED PRECEDING)) AS consumed
    FROM ordered),
months AS (SELECT CAST(unnest(generate_series(DATE '2024-10-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS DATE) AS month),
month_lots AS (
    SELECT l.*, m.month,
           sum(quantity) OVER (PARTITION BY branch, commodity_no, month ORDER BY purchase_date, transaction_no ROWS UNBOUNDED PRECEDING)
               - quantity AS units_before,
           (SELECT coalesce(max(u.consumed), 0) FROM used u
            WHERE u.branch = l.branch AND u.commodity_no = l.commodity_no AND u.cart_date <= last_day(m.month)) AS consumed
    FROM lots l JOIN months m ON l.purchase_date <= last_day(m.month)),
drawn AS (SELECT *, greatest(0, least(quantity, consumed - units_before)) AS taken FROM month_lots)
SELECT branch, commodity_no, month, CAST(sum(quantity) AS BIGINT) AS bought_units,
       CAST(sum(quantity * unit_price) AS DECIMAL(28, 2)) AS bought_value,
       CAST(sum(taken * unit_price) AS DECIMAL(28, 2)) AS used_value,
       CAST(sum(quantity - taken) AS BIGINT) AS stock_units,
       CAST(sum((quantity - taken) * unit_price) AS DECIMAL(28, 2)) AS stock_value
FROM drawn
GROUP BY branch, commodity_no, month
