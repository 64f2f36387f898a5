-- Every current export row breaking a rule, with the reason.
SELECT DISTINCT * FROM (
    SELECT 'cart_lines' AS table_name, l.branch, l.sales_no AS row_no, 'orphan_cart' AS reason
    FROM cur_lines l WHERE l.cart_no IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM cur_carts c WHERE c.branch = l.branch AND c.cart_no = l.cart_no)
    UNION ALL
    SELECT 'cart_lines', l.branch, l.sales_no, 'orphan_commodity'
    FROM cur_lines l WHERE l.commodity_no IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM cur_commodities c WHERE c.branch = l.branch AND c.commodity_no = l.commodity_no)
    UNION ALL
    SELECT 'purchases', p.branch, p.transaction_no, 'orphan_commodity'
    FROM cur_purchases p WHERE p.commodity_no IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM cur_commodities c WHERE c.branch = p.branch AND c.commodity_no = p.commodity_no)
    UNION ALL
    SELECT 'purchases', p.branch, p.transaction_no, 'orphan_dealer'
    FROM cur_purchases p WHERE p.dealer_no IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM cur_dealers d WHERE d.branch = p.branch AND d.dealer_no = p.dealer_no)
    UNION ALL
    SELECT 'commodities', branch, commodity_no, 'too_long' FROM cur_commodities
    WHERE length(commodity_name) > 100 OR length(place_of_production) > 100
    UNION ALL
    SELECT 'dealers', branch, dealer_no, 'too_long' FROM cur_dealers
    WHERE length(first_name) > 50 OR length(last_name) > 50 OR length(phone) > 15
    UNION ALL
    SELECT 'carts', branch, cart_no, 'no_date' FROM cur_carts WHERE cart_date IS NULL
    UNION ALL
    SELECT 'purchases', branch, transaction_no, 'no_date' FROM cur_purchases WHERE purchase_date IS NULL)
