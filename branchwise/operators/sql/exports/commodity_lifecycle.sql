-- First and last purchase and sale of each commodity per branch.
, bought AS (
    SELECT branch, commodity_no, min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
    FROM cur_purchases WHERE commodity_no IS NOT NULL AND purchase_date IS NOT NULL GROUP BY ALL),
sold AS (
    SELECT l.branch, l.commodity_no, min(c.cart_date) AS first_sale, max(c.cart_date) AS last_sale,
           count(DISTINCT c.cart_date) AS sale_days, sum(l.quantity) AS units
    FROM cur_lines l JOIN cur_carts c ON c.branch = l.branch AND c.cart_no = l.cart_no
    WHERE l.commodity_no IS NOT NULL AND c.cart_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(b.branch, s.branch) AS branch, coalesce(b.commodity_no, s.commodity_no) AS commodity_no,
       b.first_purchase, b.last_purchase, s.first_sale, s.last_sale,
       CAST(coalesce(s.sale_days, 0) AS BIGINT) AS sale_days, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold
FROM bought b FULL JOIN sold s ON s.branch = b.branch AND s.commodity_no = b.commodity_no
