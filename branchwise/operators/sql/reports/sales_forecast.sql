-- Least-squares line through each branch's monthly net revenue (months with lines only).
WITH recon AS ({reconciled_lines}),
points AS (
    SELECT branch, CAST((year(cart_date) - 2024) * 12 + month(cart_date) - 10 AS DOUBLE) AS x,
           CAST(CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS DOUBLE) AS y
    FROM recon GROUP BY branch, year(cart_date), month(cart_date))
SELECT branch, CAST(count(*) AS INTEGER) AS months,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) + 16 * regr_slope(y, x) END AS forecast
FROM points GROUP BY branch
