-- One row per distinct line delivery.
SELECT DISTINCT ON (branch, sales_no, exported_at) * FROM cart_lines
