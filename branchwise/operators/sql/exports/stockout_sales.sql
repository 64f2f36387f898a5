{stock_moves}
SELECT branch, commodity_no, count(*) AS stockout_days, CAST(sum(line_count) AS BIGINT) AS lines,
       CAST(sum(sold) AS BIGINT) AS units
FROM stocked
WHERE day BETWEEN DATE '2024-10-01' AND DATE '2026-01-01' AND line_count > 0 AND opening_stock <= 0
GROUP BY ALL
