-- Each stock-out against each dealer's earliest later purchase.
{stock_moves}
, outs AS (
    SELECT branch, commodity_no, day FROM (
        SELECT *, lag(closing_stock) OVER (PARTITION BY branch, commodity_no ORDER BY day) AS stock_before FROM stocked)
    WHERE closing_stock <= 0 AND stock_before > 0),
restocks AS (
    SELECT o.branch, o.commodity_no, o.day, p.dealer_no, min(p.purchase_date) - o.day AS days
    FROM outs o JOIN cur_purchases p
      ON p.branch = o.branch AND p.commodity_no = o.commodity_no AND p.purchase_date > o.day AND p.quantity > 0
    WHERE p.dealer_no IS NOT NULL
    GROUP BY o.branch, o.commodity_no, o.day, p.dealer_no),
dealers_found AS (
    SELECT branch, dealer_no, count(*) AS restocks, avg(days) AS avg_days, min(days) AS min_days, max(days) AS max_days
    FROM restocks GROUP BY branch, dealer_no)
SELECT *, rank() OVER (PARTITION BY branch ORDER BY avg_days) AS speed_rank FROM dealers_found
