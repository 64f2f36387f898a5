-- Versions of each dealer: a new one whenever names or phone change between exports.
, exports AS (SELECT DISTINCT branch, dealer_no, exported_at, first_name, last_name, phone FROM dealers),
marked AS (
    SELECT *, lag((first_name, last_name, phone)) OVER (PARTITION BY branch, dealer_no ORDER BY exported_at) AS prev,
              row_number() OVER (PARTITION BY branch, dealer_no ORDER BY exported_at) AS n
    FROM exports),
starts AS (SELECT * FROM marked WHERE n = 1 OR prev IS DISTINCT FROM (first_name, last_name, phone))
SELECT branch, dealer_no, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY branch, dealer_no ORDER BY exported_at) AS valid_to,
       first_name, last_name, phone,
       lead(exported_at) OVER (PARTITION BY branch, dealer_no ORDER BY exported_at) IS NULL AS is_current
FROM starts
