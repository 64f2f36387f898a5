-- Per branch and day: parity rows and their total revenue next to reconciled lines and profit.
WITH parity AS ({parity}), recon AS ({reconciled_lines}),
p AS (SELECT branch, cart_date, count(*) AS parity_rows,
             sum(CAST(profit * quantity AS DECIMAL(28, 2))) AS total FROM parity GROUP BY ALL),
r AS (SELECT branch, cart_date, count(*) AS reconciled_lines, sum(line_profit) AS profit FROM recon GROUP BY ALL)
SELECT coalesce(p.branch, r.branch) AS branch, coalesce(p.cart_date, r.cart_date) AS cart_date,
       CAST(coalesce(p.parity_rows, 0) AS BIGINT) AS parity_rows,
       CAST(coalesce(p.total, 0) AS DECIMAL(28, 2)) AS parity_total_revenue,
       CAST(coalesce(r.reconciled_lines, 0) AS BIGINT) AS reconciled_lines,
       CAST(coalesce(r.profit, 0) AS DECIMAL(28, 2)) AS reconciled_profit,
       CAST(coalesce(p.total, 0) - coalesce(r.profit, 0) AS DECIMAL(28, 2)) AS difference
FROM p FULL JOIN r ON r.branch = p.branch AND r.cart_date = p.cart_date
