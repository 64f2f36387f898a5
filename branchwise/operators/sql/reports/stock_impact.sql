-- Reconciled lines split by whether their commodity opened the day with stock on the books.
WITH recon AS ({reconciled_lines}),
cur_carts AS (
    SELECT * FROM carts
    QUALIFY row_number() OVER (PARTITION BY branch, cart_no ORDER BY exported_at DESC) = 1),
cur_lines AS (
    SELECT * FROM cart_lines
    QUALIFY row_number() OVER (PARTITION BY branch, sales_no ORDER BY exported_at DESC) = 1),
cur_purchases AS (
    SELECT * FROM purchases
    QUALIFY row_number() OVER (PARTITION BY branch, transaction_no ORDER BY exported_at DESC) = 1),
bought AS (
    SELECT r.branch, r.sales_no, coalesce(sum(p.quantity), 0) AS units
    FROM recon r LEFT JOIN cur_purchases p
      ON p.branch = r.branch AND p.commodity_no = r.source_commodity_no AND p.purchase_date < r.cart_date
    WHERE r.source_commodity_no IS NOT NULL GROUP BY ALL),
sold AS (
    SELECT r.branch, r.sales_no, coalesce(sum(l.quantity), 0) AS units
    FROM recon r
    LEFT JOIN (SELECT l.branch, l.commodity_no, l.quantity, c.cart_date
               FROM cur_lines l JOIN cur_carts c ON c.branch = l.branch AND c.cart_no = l.cart_no) l
      ON l.branch = r.branch AND l.commodity_no = r.source_commodity_no AND l.cart_date < r.cart_date
    WHERE r.source_commodity_no IS NOT NULL GROUP BY ALL)
SELECT r.branch, CASE WHEN b.units - s.units > 0 THEN 'in_stock' ELSE 'out_of_stock' END AS stock_state,
       count(*) AS lines, CAST(coalesce(sum(r.quantity), 0) AS BIGINT) AS units,
       CAST(sum(r.net_revenue) AS DECIMAL(28, 2)) AS net_revenue
FROM recon r
JOIN bought b ON b.branch = r.branch AND b.sales_no = r.sales_no
JOIN sold s ON s.branch = r.branch AND s.sales_no = r.sales_no
GROUP BY ALL
