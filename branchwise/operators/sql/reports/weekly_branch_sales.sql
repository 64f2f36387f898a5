-- Carts and net revenue per branch and ISO week.
WITH recon AS ({reconciled_lines})
SELECT branch, CAST(cart_date - (isodow(cart_date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start,
       CAST(isoyear(cart_date) AS INTEGER) AS iso_year, CAST(weekofyear(cart_date) AS INTEGER) AS iso_week,
       CAST(count(DISTINCT cart_date) AS INTEGER) AS days, count(DISTINCT cart_no) AS carts,
       CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue
FROM recon GROUP BY ALL
