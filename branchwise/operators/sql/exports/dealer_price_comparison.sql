-- Each dealer's mean price for a commodity against the branch's mean price for it.
, priced AS (SELECT * FROM cur_purchases WHERE commodity_no IS NOT NULL AND unit_price IS NOT NULL),
per_commodity AS (SELECT branch, commodity_no, avg(CAST(unit_price AS DOUBLE)) AS commodity_avg FROM priced GROUP BY ALL)
SELECT p.branch, p.commodity_no, p.dealer_no, count(*) AS purchases, avg(CAST(p.unit_price AS DOUBLE)) AS avg_price,
       any_value(c.commodity_avg) AS commodity_avg,
       avg(CAST(p.unit_price AS DOUBLE)) / NULLIF(any_value(c.commodity_avg), 0) AS price_index
FROM priced p JOIN per_commodity c ON c.branch = p.branch AND c.commodity_no = p.commodity_no
WHERE p.dealer_no IS NOT NULL
GROUP BY p.branch, p.commodity_no, p.dealer_no
