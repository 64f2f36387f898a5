-- Dealer numbers standing for different people in different branches.
, keyed AS (
    SELECT *, (rtrim(lower(strip_accents(first_name)), ' '), rtrim(lower(strip_accents(last_name)), ' ')) AS k,
           CASE branch WHEN 'Harbor' THEN 1 WHEN 'Hillside' THEN 2 WHEN 'Riverside' THEN 3
                       WHEN 'Oasis' THEN 4 WHEN 'Northgate' THEN 5 WHEN 'Eastfield' THEN 6 ELSE 7 END AS r
    FROM cur_dealers),
per_number AS (
    SELECT dealer_no, count(DISTINCT k) AS distinct_names, arg_min(branch, (r, branch)) AS kept_branch
    FROM keyed GROUP BY dealer_no)
SELECT d.dealer_no, d.branch, d.first_name, d.last_name, p.distinct_names, d.branch = p.kept_branch AS kept
FROM keyed d JOIN per_number p ON p.dealer_no = d.dealer_no
WHERE p.distinct_names >= 2
