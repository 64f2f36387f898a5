-- Net revenue, profit, share of the year and rank per branch and calendar year.
WITH recon AS ({reconciled_lines}),
yearly AS (
    SELECT branch, CAST(year(cart_date) AS INTEGER) AS year, CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue,
           CAST(sum(line_profit) AS DECIMAL(28, 2)) AS profit
    FROM recon GROUP BY ALL)
SELECT branch, year, net_revenue, profit,
       CAST(net_revenue AS DOUBLE) / NULLIF(CAST(sum(net_revenue) OVER (PARTITION BY year) AS DOUBLE), 0) AS share,
       CAST(1 + (SELECT count(*) FROM yearly o WHERE o.year = y.year AND o.net_revenue > y.net_revenue) AS INTEGER) AS rank
FROM yearly y
