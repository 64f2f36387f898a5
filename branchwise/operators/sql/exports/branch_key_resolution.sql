-- Each configured source branch resolved to the lowest matching branch id.
, sources AS (SELECT * FROM (VALUES ('Harbor'), ('Hillside'), ('Riverside'), ('Oasis'), ('Northgate'), ('Eastfield')) s(branch))
SELECT s.branch, CAST(min(b.branch_id) AS INTEGER) AS branch_id, count(b.branch_id) AS matches
FROM sources s
LEFT JOIN branches b ON rtrim(lower(strip_accents(b.branch_name)), ' ') = rtrim(lower(strip_accents(s.branch)), ' ')
GROUP BY s.branch
