-- Line deliveries exported more than 48 hours after their cart's business day.
, deliveries AS (SELECT DISTINCT ON (branch, sales_no, exported_at) * FROM cart_lines),
delays AS (
    SELECT d.branch, d.sales_no, d.exported_at, c.cart_date,
           epoch(d.exported_at) - epoch(CAST(c.cart_date + INTERVAL 1 DAY AS TIMESTAMP)) AS delay
    FROM deliveries d JOIN cur_carts c ON c.branch = d.branch AND c.cart_no = d.cart_no
    WHERE c.cart_date IS NOT NULL)
SELECT branch, sales_no, exported_at, cart_date, CAST(floor(delay / 3600) AS BIGINT) AS delay_hours
FROM delays WHERE delay > 48 * 3600
