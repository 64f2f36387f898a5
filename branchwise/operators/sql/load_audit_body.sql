-- Status of every day of the range and configured source: loaded, empty or rejected.
, name_key_commodities AS (
    SELECT branch, commodity_no, rtrim(lower(strip_accents(commodity_name)), ' ') AS k FROM cur_commodities),
dim_commodity_keys AS (
    SELECT rtrim(lower(strip_accents(commodity_name)), ' ') AS k, count(*) AS matches
    FROM dim_commodity WHERE commodity_name IS NOT NULL GROUP BY 1),
dim_dealer_keys AS (
    SELECT rtrim(lower(strip_accents(first_name)), ' ') AS f, rtrim(lower(strip_accents(last_name)), ' ') AS l, count(*) AS matches
    FROM dim_dealer WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY 1, 2),
parity AS ({parity_select}),
flagged AS (
    SELECT x.branch, x.cart_date,
           coalesce(ck.matches, 0) >= 2
           OR coalesce(dk.matches, 0) >= 2
           OR (x.purchase_price IS NOT NULL AND abs(x.purchase_price) >= 99999999.995)
           OR (x.profit IS NOT NULL AND abs(x.profit) >= 99999999.995)
           OR (x.profit IS NOT NULL AND x.quantity IS NOT NULL AND abs(x.profit * x.quantity) >= 99999999.995)
           OR (x.purchase_price IS NOT NULL AND x.quantity IS NOT NULL AND abs(x.purchase_price * x.quantity) >= 99999999.995)
           AS bad
    FROM parity x
    LEFT JOIN name_key_commodities nk ON nk.branch = x.branch AND nk.commodity_no = x.commodity_no
    LEFT JOIN dim_commodity_keys ck ON ck.k = nk.k
    LEFT JOIN dim_dealer_keys dk ON dk.f = rtrim(lower(strip_accents(x.first_name)), ' ')
                                 AND dk.l = rtrim(lower(strip_accents(x.last_name)), ' ')),
days AS (SELECT cart_date, bool_or(bad) AS rejected FROM flagged GROUP BY 1),
counts AS (SELECT cart_date, branch, count(*) AS n FROM flagged GROUP BY ALL),
grid AS (
    SELECT CAST(t.d AS DATE) AS load_date, s.branch
    FROM generate_series(DATE '2024-10-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
    JOIN (VALUES ('Harbor'), ('Hillside'), ('Riverside'), ('Oasis'), ('Northgate'), ('Eastfield')) s(branch) ON TRUE)
SELECT g.load_date, g.branch,
       CASE WHEN coalesce(d.rejected, false) THEN 'rejected' WHEN coalesce(c.n, 0) > 0 THEN 'loaded' ELSE 'empty' END AS status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS extract_rows,
       CAST(CASE WHEN NOT coalesce(d.rejected, false) THEN coalesce(c.n, 0) ELSE 0 END AS BIGINT) AS loaded_rows,
       CASE WHEN coalesce(d.rejected, false)
            THEN 'a name matched several dimension ids or a money value overflowed on this day' END AS reason
FROM grid g
LEFT JOIN days d ON d.cart_date = g.load_date
LEFT JOIN counts c ON c.cart_date = g.load_date AND c.branch = g.branch
