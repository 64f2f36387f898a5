-- Pareto classes of commodities by net revenue per branch.
WITH recon AS ({reconciled_lines}),
totals AS (
    SELECT branch, source_commodity_no AS commodity_no, CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue
    FROM recon WHERE source_commodity_no IS NOT NULL GROUP BY ALL),
ordered AS (
    SELECT *,
           coalesce(sum(net_revenue) OVER (PARTITION BY branch ORDER BY net_revenue DESC NULLS LAST, commodity_no
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_total,
           sum(net_revenue) OVER (PARTITION BY branch) AS total
    FROM totals)
SELECT branch, commodity_no, net_revenue,
       CASE WHEN total > 0 THEN CAST(before_total AS DOUBLE) / CAST(total AS DOUBLE)
                                + CAST(net_revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS cum_share,
       CASE WHEN total > 0 THEN
           CASE WHEN CAST(before_total AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
                WHEN CAST(before_total AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END END AS class
FROM ordered
