-- Carts, units and net revenue per cart by branch and ISO weekday.
WITH recon AS ({reconciled_lines}),
per_day AS (
    SELECT branch, CAST(isodow(cart_date) AS INTEGER) AS weekday, count(DISTINCT cart_no) AS carts,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue
    FROM recon GROUP BY ALL)
SELECT *, CAST(units AS DOUBLE) / carts AS units_per_cart, CAST(net_revenue AS DOUBLE) / carts AS revenue_per_cart
FROM per_day
