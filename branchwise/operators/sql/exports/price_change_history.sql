-- Every change of a commodity's selling price in (cart_date, cart_no, sales_no) order.
, ordered AS (
    SELECT l.branch, l.commodity_no, l.sales_no, c.cart_date, l.sales_price,
           lag(l.sales_price) OVER (PARTITION BY l.branch, l.commodity_no ORDER BY c.cart_date, l.cart_no, l.sales_no) AS old_price
    FROM cur_lines l JOIN cur_carts c ON c.branch = l.branch AND c.cart_no = l.cart_no
    WHERE l.commodity_no IS NOT NULL AND l.sales_price IS NOT NULL AND c.cart_date IS NOT NULL)
SELECT branch, commodity_no, sales_no, cart_date AS changed_on, old_price, sales_price AS new_price
FROM ordered WHERE old_price IS NOT NULL AND old_price <> sales_price
