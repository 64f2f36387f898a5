{stock_moves}
, monthly AS (
    SELECT branch, commodity_no, CAST(date_trunc('month', day) AS DATE) AS month,
           CAST(sum(sold) AS BIGINT) AS units_sold, sum(line_count) AS lines,
           CAST(arg_max(closing_stock, day) AS BIGINT) AS closing_stock
    FROM stocked GROUP BY ALL)
SELECT branch, commodity_no, month, units_sold, closing_stock,
       CASE WHEN closing_stock > 0 THEN CAST(units_sold AS DOUBLE) / closing_stock END AS turnover
FROM monthly
WHERE month BETWEEN DATE '2024-10-01' AND DATE '2026-01-01' AND (units_sold <> 0 OR lines > 0)
