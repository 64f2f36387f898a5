-- Commodity numbers whose names differ between branches, and the branch the dimension keeps.
, keyed AS (
    SELECT *, rtrim(lower(strip_accents(commodity_name)), ' ') AS k,
           CASE branch WHEN 'Harbor' THEN 1 WHEN 'Hillside' THEN 2 WHEN 'Riverside' THEN 3
                       WHEN 'Oasis' THEN 4 WHEN 'Northgate' THEN 5 WHEN 'Eastfield' THEN 6 ELSE 7 END AS r
    FROM cur_commodities),
per_number AS (
    SELECT commodity_no, count(DISTINCT k) AS distinct_names, arg_min(branch, (r, branch)) AS kept_branch
    FROM keyed GROUP BY commodity_no)
SELECT c.commodity_no, c.branch, c.commodity_name, p.distinct_names, c.branch = p.kept_branch AS kept
FROM keyed c JOIN per_number p ON p.commodity_no = c.commodity_no
WHERE p.distinct_names >= 2
