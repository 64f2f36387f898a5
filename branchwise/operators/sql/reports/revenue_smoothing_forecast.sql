-- Holt smoothing (alpha 0.5, beta 0.3) of fifteen monthly net revenue totals per branch.
WITH RECURSIVE recon AS ({reconciled_lines}),
totals AS (
    SELECT branch, (year(cart_date) - 2024) * 12 + month(cart_date) - 10 AS x, CAST(sum(net_revenue) AS DOUBLE) AS y
    FROM recon GROUP BY ALL),
monthly AS (
    SELECT b.branch, g.x, coalesce(t.y, 0.0) AS y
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
    WHERE s.t < 15)
SELECT branch, level, trend, level + trend AS forecast FROM smooth WHERE t = 15
