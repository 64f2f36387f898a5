-- Per table and branch: export rows, late rows and the longest delay in whole days.
, judged AS (
    SELECT 'carts' AS table_name, branch, exported_at, cart_date AS day FROM carts
    UNION ALL
    SELECT 'cart_lines', l.branch, l.exported_at, c.cart_date
    FROM cart_lines l LEFT JOIN cur_carts c ON c.branch = l.branch AND c.cart_no = l.cart_no
    UNION ALL
    SELECT 'purchases', branch, exported_at, purchase_date FROM purchases),
delays AS (
    SELECT table_name, branch,
           epoch(exported_at) - epoch(CAST(day + INTERVAL 1 DAY AS TIMESTAMP)) AS delay
    FROM judged)
SELECT table_name, branch, count(*) AS rows, count(*) FILTER (WHERE delay > 48 * 3600) AS late_rows,
       CAST(max(CASE WHEN delay > 48 * 3600 THEN floor(delay / 86400) END) AS BIGINT) AS max_delay_days
FROM delays GROUP BY ALL
