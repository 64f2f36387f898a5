-- Carts, lines and net revenue by hour of the cart's clock time.
WITH recon AS ({reconciled_lines})
SELECT branch,
       CASE WHEN regexp_full_match(cart_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(substr(cart_time, 1, 2) AS INTEGER) END AS hour,
       count(DISTINCT cart_no) AS carts, count(*) AS lines, CAST(sum(net_revenue) AS DECIMAL(28, 2)) AS net_revenue
FROM recon GROUP BY ALL
