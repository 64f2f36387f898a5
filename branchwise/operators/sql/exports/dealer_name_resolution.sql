{name_keys}
, keyed AS (
    SELECT rtrim(lower(strip_accents(first_name)), ' ') AS f, rtrim(lower(strip_accents(last_name)), ' ') AS l,
           count(*) AS matches, min(dealer_id) AS only_id
    FROM dim_dealer WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY 1, 2)
SELECT d.branch, d.dealer_no, d.first_name, d.last_name,
       CASE WHEN coalesce(k.matches, 0) = 1 THEN k.only_id END AS dealer_id,
       CAST(coalesce(k.matches, 0) AS BIGINT) AS matches,
       CASE coalesce(k.matches, 0) WHEN 1 THEN 'resolved' WHEN 0 THEN 'missing' ELSE 'ambiguous' END AS status
FROM cur_dealers d
LEFT JOIN keyed k ON k.f = rtrim(lower(strip_accents(d.first_name)), ' ')
                 AND k.l = rtrim(lower(strip_accents(d.last_name)), ' ')
