-- Versions of each catalogue row: a new one whenever name or place of production change.
, exports AS (SELECT DISTINCT branch, commodity_no, exported_at, commodity_name, place_of_production FROM commodities),
marked AS (
    SELECT *, lag((commodity_name, place_of_production)) OVER (PARTITION BY branch, commodity_no ORDER BY exported_at) AS prev,
              row_number() OVER (PARTITION BY branch, commodity_no ORDER BY exported_at) AS n
    FROM exports),
starts AS (SELECT * FROM marked WHERE n = 1 OR prev IS DISTINCT FROM (commodity_name, place_of_production))
SELECT branch, commodity_no, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY branch, commodity_no ORDER BY exported_at) AS valid_to,
       commodity_name, place_of_production,
       lead(exported_at) OVER (PARTITION BY branch, commodity_no ORDER BY exported_at) IS NULL AS is_current
FROM starts
