-- Branch-days in range whose carts or lines were exported late.
, judged AS (
    SELECT branch, cart_date, exported_at, 1 AS is_cart FROM carts
    UNION ALL
    SELECT l.branch, c.cart_date, l.exported_at, 0
    FROM cart_lines l LEFT JOIN cur_carts c ON c.branch = l.branch AND c.cart_no = l.cart_no),
late AS (
    SELECT * FROM judged
    WHERE cart_date BETWEEN DATE '2024-10-01' AND DATE '2026-01-01'
      AND epoch(exported_at) - epoch(CAST(cart_date + INTERVAL 1 DAY AS TIMESTAMP)) > 48 * 3600)
SELECT branch, cart_date, CAST(sum(is_cart) AS BIGINT) AS late_cart_rows, CAST(sum(1 - is_cart) AS BIGINT) AS late_line_rows,
       max(exported_at) AS last_export
FROM late GROUP BY ALL
