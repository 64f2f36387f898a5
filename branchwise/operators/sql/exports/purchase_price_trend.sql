-- Monthly plain and quantity-weighted purchase prices per commodity.
SELECT branch, commodity_no, CAST(date_trunc('month', purchase_date) AS DATE) AS month,
       count(*) AS purchases, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       avg(CAST(unit_price AS DOUBLE)) AS avg_price,
       CAST(sum(CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL THEN quantity * unit_price END) AS DOUBLE)
           / NULLIF(CAST(sum(CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL THEN quantity END) AS DOUBLE), 0)
           AS weighted_price,
       min(unit_price) AS min_price, max(unit_price) AS max_price
FROM cur_purchases
WHERE commodity_no IS NOT NULL AND purchase_date IS NOT NULL
GROUP BY ALL
