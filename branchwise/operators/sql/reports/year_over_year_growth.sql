-- Monthly net revenue against the same month a year earlier.
WITH recon AS ({reconciled_lines}),
monthly AS (
    SELECT branch, CAST(date_trunc('month', cart_date) AS DATE) AS month, CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue
    FROM recon GROUP BY ALL)
SELECT a.branch, a.month, a.net_revenue, b.net_revenue AS prior_net_revenue,
       CAST(a.net_revenue - b.net_revenue AS DOUBLE) / NULLIF(CAST(b.net_revenue AS DOUBLE), 0) AS growth
FROM monthly a JOIN monthly b ON b.branch = a.branch AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
