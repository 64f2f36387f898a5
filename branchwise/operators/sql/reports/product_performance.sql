-- Each branch's ten most profitable commodities over costed lines.
WITH recon AS ({reconciled_lines}),
totals AS (
    SELECT branch, source_commodity_no AS commodity_no, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
           CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue, CAST(sum(line_profit) AS DECIMAL(28, 2)) AS profit,
           CAST(sum(line_profit) AS DOUBLE)
               / NULLIF(CAST(sum(CASE WHEN line_profit IS NOT NULL THEN net_revenue END) AS DOUBLE), 0) AS margin
    FROM recon WHERE source_commodity_no IS NOT NULL GROUP BY ALL
    HAVING count(line_profit) > 0)
SELECT branch, CAST(row_number() OVER (PARTITION BY branch ORDER BY profit DESC, commodity_no) AS INTEGER) AS rank,
       commodity_no, units, net_revenue, profit, margin
FROM totals
QUALIFY rank <= 10
