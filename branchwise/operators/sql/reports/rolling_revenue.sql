-- Daily net revenue with trailing 7- and 28-day totals for every day of the range.
WITH recon AS ({reconciled_lines}),
daily AS (SELECT branch, cart_date AS day, sum(net_revenue) AS net FROM recon GROUP BY ALL),
grid AS (
    SELECT b.branch, CAST(t.d AS DATE) AS day
    FROM (SELECT DISTINCT branch FROM recon) b
    JOIN generate_series(DATE '2024-10-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d) ON TRUE),
dense AS (
    SELECT g.branch, g.day, CAST(coalesce(d.net, 0) AS DECIMAL(28, 2)) AS net_revenue
    FROM grid g LEFT JOIN daily d ON d.branch = g.branch AND d.day = g.day)
SELECT branch, day, net_revenue,
       CAST(sum(net_revenue) OVER (PARTITION BY branch ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(28, 2)) AS trailing_7d,
       CAST(sum(net_revenue) OVER (PARTITION BY branch ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS DECIMAL(28, 2)) AS trailing_28d
FROM dense
