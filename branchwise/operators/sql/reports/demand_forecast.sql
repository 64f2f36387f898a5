-- Least-squares trend of monthly units over fifteen months (zeros included) per branch and commodity.
WITH recon AS ({reconciled_lines}),
monthly AS (
    SELECT branch, source_commodity_no AS commodity_no,
           (year(cart_date) - 2024) * 12 + month(cart_date) - 10 AS x, coalesce(sum(quantity), 0) AS y
    FROM recon WHERE source_commodity_no IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT branch, commodity_no FROM monthly WHERE x BETWEEN 0 AND 14 GROUP BY ALL HAVING sum(y) > 0),
dense AS (
    SELECT p.branch, p.commodity_no, CAST(g.x AS DOUBLE) AS x, CAST(coalesce(m.y, 0) AS DOUBLE) AS y
    FROM pairs p JOIN range(15) g(x) ON TRUE
    LEFT JOIN monthly m ON m.branch = p.branch AND m.commodity_no = p.commodity_no AND m.x = g.x)
SELECT branch, commodity_no, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_intercept(y, x) + 15 * regr_slope(y, x) AS forecast
FROM dense GROUP BY ALL
