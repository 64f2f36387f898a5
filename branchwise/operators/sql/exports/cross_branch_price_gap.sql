-- Spread of average selling price across branches for items sold under one name.
, per_branch AS (
    SELECT rtrim(lower(strip_accents(c.commodity_name)), ' ') AS name_key, l.branch, avg(CAST(l.sales_price AS DOUBLE)) AS avg_price
    FROM lines_in_range l
    JOIN cur_commodities c ON c.branch = l.branch AND c.commodity_no = l.commodity_no
    WHERE l.sales_price IS NOT NULL AND c.commodity_name IS NOT NULL
    GROUP BY ALL)
SELECT name_key, count(*) AS branches, min(avg_price) AS min_avg_price, max(avg_price) AS max_avg_price,
       CASE WHEN min(avg_price) <> 0 THEN max(avg_price) / min(avg_price) - 1 END AS gap
FROM per_branch GROUP BY name_key HAVING count(*) >= 2
