-- Forecasts of each month from October 2024's seventh to its fifteenth month, from the months before it.
WITH RECURSIVE recon AS ({reconciled_lines}),
totals AS (
    SELECT branch, (year(cart_date) - 2024) * 12 + month(cart_date) - 10 AS x, CAST(coalesce(sum(net_revenue), 0) AS DOUBLE) AS y
    FROM recon GROUP BY ALL),
monthly AS (
    SELECT b.branch, g.x, coalesce(t.y, 0.0) AS y, t.y IS NOT NULL AS seen
    FROM (SELECT DISTINCT branch FROM recon) b JOIN range(15) g(x) ON TRUE
    LEFT JOIN totals t ON t.branch = b.branch AND t.x = g.x),
smooth(branch, t, level, trend) AS (
    SELECT a.branch, 1, a.y, b.y - a.y
    FROM monthly a JOIN monthly b ON b.branch = a.branch AND a.x = 0 AND b.x = 1
    UNION ALL
    SELECT s.branch, s.t + 1,
           0.5 * m.y + 0.5 * (s.level + s.trend),
           0.3 * ((0.5 * m.y + 0.5 * (s.level + s.trend)) - s.level) + 0.7 * s.trend
    FROM smooth s JOIN monthly m ON m.branch = s.branch AND m.x = s.t
    WHERE s.t < 15),
forecasts AS (
    SELECT m.branch, 'trend' AS method, m.y,
           CASE WHEN count(*) FILTER (e.seen) >= 2 THEN
               regr_intercept(e.y, e.x) FILTER (e.seen) + m.x * regr_slope(e.y, e.x) FILTER (e.seen) END AS forecast
    FROM monthly m JOIN monthly e ON e.branch = m.branch AND e.x < m.x
    WHERE m.x >= 6 GROUP BY m.branch, m.x, m.y
    UNION ALL
    SELECT m.branch, 'smoothing', m.y, s.level + s.trend
    FROM monthly m JOIN smooth s ON s.branch = m.branch AND s.t = m.x WHERE m.x >= 6
    UNION ALL
    SELECT m.branch, 'last_month', m.y, e.y
    FROM monthly m JOIN monthly e ON e.branch = m.branch AND e.x = m.x - 1 WHERE m.x >= 6)
SELECT branch, method, count(forecast) AS months, avg(abs(forecast - y)) AS mean_abs_error,
       avg(abs(forecast - y) / abs(y)) FILTER (y <> 0) AS mean_pct_error
FROM forecasts GROUP BY branch, method
