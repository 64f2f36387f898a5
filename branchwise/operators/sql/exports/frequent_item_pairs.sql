-- Every pair of distinct commodities in each basket, counted (no pruning), with support, confidence and lift.
, baskets AS (SELECT DISTINCT branch, cart_no, commodity_no FROM lines_in_range WHERE commodity_no IS NOT NULL),
totals AS (SELECT branch, count(DISTINCT cart_no) AS n FROM baskets GROUP BY 1),
items AS (SELECT branch, commodity_no, count(*) AS c FROM baskets GROUP BY ALL),
pairs AS (
    SELECT a.branch, a.commodity_no AS item_a, b.commodity_no AS item_b, count(*) AS carts
    FROM baskets a JOIN baskets b ON b.branch = a.branch AND b.cart_no = a.cart_no AND a.commodity_no < b.commodity_no
    GROUP BY ALL)
SELECT p.branch, p.item_a, p.item_b, p.carts, p.carts / t.n AS support, p.carts / ia.c AS confidence_ab,
       p.carts / ib.c AS confidence_ba, (p.carts / t.n) / ((ia.c / t.n) * (ib.c / t.n)) AS lift
FROM pairs p
JOIN totals t ON t.branch = p.branch
JOIN items ia ON ia.branch = p.branch AND ia.commodity_no = p.item_a
JOIN items ib ON ib.branch = p.branch AND ib.commodity_no = p.item_b
WHERE p.carts >= 2 AND p.carts / t.n >= 0.005
