-- Carts, revenue, discount and margin by cart discount band.
WITH recon AS ({reconciled_lines})
SELECT CASE WHEN discount IS NULL OR discount <= 0 THEN 'none' WHEN discount <= 10 THEN 'up_to_10'
            WHEN discount <= 25 THEN 'up_to_25' ELSE 'above_25' END AS band,
       count(DISTINCT branch || '|' || cart_no) AS carts,
       CAST(sum(gross_revenue) AS DECIMAL(28, 2)) AS gross_revenue,
       CAST(sum(line_discount) AS DECIMAL(28, 2)) AS line_discount,
       CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue,
       CAST(sum(line_profit) AS DECIMAL(28, 2)) AS profit,
       CAST(sum(line_profit) AS DOUBLE)
           / NULLIF(CAST(sum(CASE WHEN line_profit IS NOT NULL THEN net_revenue END) AS DOUBLE), 0) AS margin
FROM recon GROUP BY 1
