-- Net revenue, profit and margin by normalised place of production.
WITH recon AS ({reconciled_lines}),
cur_commodities AS (
    SELECT * FROM commodities
    QUALIFY row_number() OVER (PARTITION BY branch, commodity_no ORDER BY exported_at DESC) = 1)
SELECT rtrim(lower(strip_accents(c.place_of_production)), ' ') AS origin, count(*) AS lines,
       CAST(sum(r.net_revenue) AS DECIMAL(28, 2)) AS net_revenue, CAST(sum(r.line_profit) AS DECIMAL(28, 2)) AS profit,
       CAST(sum(r.line_profit) AS DOUBLE)
           / NULLIF(CAST(sum(CASE WHEN r.line_profit IS NOT NULL THEN r.net_revenue END) AS DOUBLE), 0) AS margin
FROM recon r LEFT JOIN cur_commodities c ON c.branch = r.branch AND c.commodity_no = r.source_commodity_no
GROUP BY 1
