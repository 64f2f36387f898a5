-- Source keys exported more than once, with distinct export times and contents.
SELECT 'carts' AS table_name, branch, cart_no AS row_no, count(*) AS rows, count(DISTINCT exported_at) AS exports,
       count(DISTINCT (cart_no, cart_date, cart_time, discount, branch)) AS versions
FROM carts GROUP BY branch, cart_no HAVING count(*) >= 2
UNION ALL
SELECT 'cart_lines', branch, sales_no, count(*), count(DISTINCT exported_at),
       count(DISTINCT (sales_no, commodity_no, cart_no, quantity, sales_price, branch))
FROM cart_lines GROUP BY branch, sales_no HAVING count(*) >= 2
UNION ALL
SELECT 'purchases', branch, transaction_no, count(*), count(DISTINCT exported_at),
       count(DISTINCT (transaction_no, commodity_no, dealer_no, quantity, unit_price, purchase_date, purchase_time, branch))
FROM purchases GROUP BY branch, transaction_no HAVING count(*) >= 2
UNION ALL
SELECT 'commodities', branch, commodity_no, count(*), count(DISTINCT exported_at),
       count(DISTINCT (commodity_no, commodity_name, place_of_production, branch))
FROM commodities GROUP BY branch, commodity_no HAVING count(*) >= 2
UNION ALL
SELECT 'dealers', branch, dealer_no, count(*), count(DISTINCT exported_at),
       count(DISTINCT (dealer_no, first_name, last_name, phone, branch))
FROM dealers GROUP BY branch, dealer_no HAVING count(*) >= 2
