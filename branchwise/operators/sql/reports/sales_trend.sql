-- Units, net revenue and profit by year, quarter and month with subtotals.
WITH recon AS ({reconciled_lines}),
dated AS (SELECT CAST(year(cart_date) AS INTEGER) AS y, CAST(quarter(cart_date) AS INTEGER) AS q,
                 CAST(month(cart_date) AS INTEGER) AS m, quantity, net_revenue, line_profit FROM recon)
SELECT 0 AS level, y AS year, q AS quarter, m AS month, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue, CAST(sum(line_profit) AS DECIMAL(28, 2)) AS profit
FROM dated GROUP BY y, q, m
UNION ALL
SELECT 1, y, q, NULL, CAST(coalesce(sum(quantity), 0) AS BIGINT), CAST(sum(net_revenue) AS DECIMAL(28, 2)),
       CAST(sum(line_profit) AS DECIMAL(28, 2))
FROM dated GROUP BY y, q
UNION ALL
SELECT 2, y, NULL, NULL, CAST(coalesce(sum(quantity), 0) AS BIGINT), CAST(sum(net_revenue) AS DECIMAL(28, 2)),
       CAST(sum(line_profit) AS DECIMAL(28, 2))
FROM dated GROUP BY y
UNION ALL
SELECT 3, NULL, NULL, NULL, CAST(coalesce(sum(quantity), 0) AS BIGINT), CAST(sum(net_revenue) AS DECIMAL(28, 2)),
       CAST(sum(line_profit) AS DECIMAL(28, 2))
FROM dated
