-- Monthly units, net revenue, profit and margin per branch and commodity.
WITH recon AS ({reconciled_lines})
SELECT branch, source_commodity_no AS commodity_no, CAST(date_trunc('month', cart_date) AS DATE) AS month,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue,
       CAST(sum(line_profit) AS DECIMAL(28, 2)) AS profit,
       CAST(sum(line_profit) AS DOUBLE)
           / NULLIF(CAST(sum(CASE WHEN line_profit IS NOT NULL THEN net_revenue END) AS DOUBLE), 0) AS margin
FROM recon WHERE source_commodity_no IS NOT NULL GROUP BY ALL
