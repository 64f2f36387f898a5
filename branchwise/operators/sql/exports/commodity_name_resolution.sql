{name_keys}
, keyed AS (
    SELECT rtrim(lower(strip_accents(commodity_name)), ' ') AS k, count(*) AS matches, min(commodity_id) AS only_id
    FROM dim_commodity WHERE commodity_name IS NOT NULL GROUP BY 1)
SELECT c.branch, c.commodity_no, c.commodity_name,
       CASE WHEN coalesce(k.matches, 0) = 1 THEN k.only_id END AS commodity_id,
       CAST(coalesce(k.matches, 0) AS BIGINT) AS matches,
       CASE coalesce(k.matches, 0) WHEN 1 THEN 'resolved' WHEN 0 THEN 'missing' ELSE 'ambiguous' END AS status
FROM cur_commodities c
LEFT JOIN keyed k ON k.k = rtrim(lower(strip_accents(c.commodity_name)), ' ')
